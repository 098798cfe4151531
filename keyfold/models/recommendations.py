"""Recommend products that a user has not purchased yet.

Users are embedded from the purchase graph and clustered into segments with similar preferences.
Each user gets their segment's best sellers, followed by the global best sellers, excluding past
purchases. No step cross joins users with products or self-joins a user's products.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    asc,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    posexplode,
    sign,
    size,
    sort_array,
    struct,
)

from keyfold.functions.nulls import all_not_null
from keyfold.models.clustering import cluster_by_direction
from keyfold.models.metrics import report_metrics
from keyfold.operators.embeddings import compute_member_embeddings
from keyfold.operators.graph import BipartiteGraph
from keyfold.operators.groups import explode_range
from keyfold.operators.joins import balanced_join, union_tagged
from keyfold.operators.ordering import number_rows
from keyfold.operators.products import LINK_COLUMNS, get_buyer_links
from keyfold.operators.ranking import top_rows
from keyfold.operators.skew import distinct_pairs
from keyfold.sources.scratch import materialize
from keyfold.sources.store import Store, Table

DIMENSIONS = 32
HOPS = 7
CLUSTERING_STEPS = 5

SEGMENTS = 320

# ID of the global segment, which contains all users. It sorts after every other segment.
EVERYBODY = 2**31 - 1

# Number of top products per ranking that are also stored as one array; enough for most users.
HEAD_LENGTH = 256

RECOMMENDATIONS = Table(
    "recommendations", "user_id string, rank_no bigint, product_id string"
)


def recommend_products(
    purchases: DataFrame,
    output: str,
    *,
    n: int = 10,
    held_out_batches: int = 3,
    segments: int = SEGMENTS,
) -> DataFrame:
    """Write the top n unpurchased products per user and report hit rates on the held-out batches.

    ``segments`` is fixed regardless of the user count, so the cost is proportional to users times
    segments. The baseline recommends the global best sellers instead.
    """
    if segments < 1:
        raise ValueError(f"segments must be at least 1, got {segments}")
    valid_df = purchases.filter(all_not_null("user_id", "product_id"))
    last_batch = valid_df.agg(F.max("batch_no")).first()[0] or 0
    is_history = col("batch_no") <= last_batch - held_out_batches
    history = BipartiteGraph(
        distinct_pairs(valid_df.filter(is_history), *LINK_COLUMNS), *LINK_COLUMNS
    )
    users = segment_users(history, segments)
    rankings = SegmentRankings(history, users)

    store = Store(purchases.sparkSession, output)
    with store.commit({"job": "recommend_products"}, fresh=True) as txn:
        recs_future = txn.meanwhile(
            lambda: txn.add(RECOMMENDATIONS, rankings.best_unbought(users, n))
        )
        held_out = get_buyer_links(valid_df.filter(~is_history))
        ground_truth = txn.stage(
            held_out.join(history.links, held_out.columns, "left_anti")
        )
        test_users = txn.stage(
            users.join(ground_truth.select("user_id").distinct(), "user_id", "semi")
        )
        baseline = rankings.best_unbought(
            test_users.withColumn("segment", lit(EVERYBODY)), n
        )
        report_metrics(
            txn,
            compute_hit_rates(ground_truth, test_users, recs_future.result(), baseline),
        )
    return store.read(RECOMMENDATIONS)


def segment_users(history: BipartiteGraph, segments: int = SEGMENTS) -> DataFrame:
    """Return each user's ``degree`` (distinct product count) and ``segment`` (cluster ID)."""
    embeddings = materialize(compute_member_embeddings(history, DIMENSIONS, HOPS))
    if embeddings.isEmpty():
        return embeddings.select("user_id", "degree", lit(0).alias("segment"))
    clustered = cluster_by_direction(
        embeddings, "user_id", segments, CLUSTERING_STEPS, "segment"
    )
    return materialize(clustered)


class SegmentRankings:
    """Per-segment product rankings by buyer count, indexed by a global row number (``slot``)."""

    def __init__(self, history: BipartiteGraph, users: DataFrame) -> None:
        buyer_counts = (
            history.send(users.select("user_id", "segment"), "user_id")
            .select(
                "product_id", explode(array("segment", lit(EVERYBODY))).alias("segment")
            )
            .groupBy("segment", "product_id")
            .count()
        )
        order = [asc("segment"), desc("count"), asc("product_id")]
        self._history = history
        self._slots = number_rows(buyer_counts, order, "slot", keep_order=False)
        slot_bounds = F.min("slot").alias("first"), F.max("slot").alias("last")
        self._extents = materialize(self._slots.groupBy("segment").agg(*slot_bounds))
        self._heads = materialize(self._find_heads())

    def best_unbought(self, users: DataFrame, n: int) -> DataFrame:
        """Return each user's top ``n`` unpurchased products by segment rank, then global rank.

        For a user with d products, the top d + n slots of a ranking contain n unpurchased ones.
        Reading only those is exact, and costs at most the history plus n rows per user.
        """
        within_head = col("degree") + n <= HEAD_LENGTH
        recs = self._from_heads(users.filter(within_head), n)
        heavy_users = materialize(users.filter(~within_head))
        return (
            recs
            if heavy_users.isEmpty()
            else recs.unionByName(self._from_slots(heavy_users, n))
        )

    def _find_heads(self) -> DataFrame:
        """Build each segment's ``head``: its top distinct products, padded with the global ones."""
        entries = sort_array(collect_list(struct("slot", "product_id")))
        heads = materialize(
            balanced_join(self._slots, self._extents, "segment", right_is_unique=True)
            .filter(col("slot") < col("first") + HEAD_LENGTH)
            .groupBy("segment")
            .agg(entries["product_id"].alias("head"))
        )
        global_head = heads.filter(col("segment") == EVERYBODY).select("head").scalar()
        return heads.withColumn(
            "head", F.slice(array_union("head", global_head), 1, HEAD_LENGTH)
        )

    def _from_heads(self, users: DataFrame, n: int) -> DataFrame:
        """Build recommendations for low-degree users, using a single row per user."""
        baskets = (
            self._history.send(users.select("user_id", "segment"), "user_id")
            .groupBy("user_id", "segment")
            .agg(collect_list("product_id").alias("bought"))
        )
        unpurchased = array_except(F.slice("head", 1, size("bought") + n), "bought")
        return (
            balanced_join(
                baskets, self._heads, "segment", right_is_unique=True, skew_like=users
            )
            .select(
                "user_id",
                posexplode(F.slice(unpurchased, 1, n)).alias("place", "product_id"),
            )
            .select((col("place") + 1).cast("bigint").alias("rank_no"), *LINK_COLUMNS)
        )

    def _from_slots(self, users: DataFrame, n: int) -> DataFrame:
        """Build recommendations for users of any degree, using one row per user and slot."""
        purchased = self._history.send(users.select("user_id"), "user_id")
        depth = col("degree") + n
        ranges = balanced_join(users, self._extents, "segment", right_is_unique=True)
        fallback_users = ranges.filter(col("last") - col("first") + 1 < depth)
        fallback_ranges = balanced_join(
            fallback_users.select("user_id", "degree", lit(EVERYBODY).alias("segment")),
            self._extents,
            "segment",
            right_is_unique=True,
        )
        end = least("last", col("first") + depth - 1)
        slots = explode_range(
            ranges.unionByName(fallback_ranges), col("first"), end, "slot", spread=True
        )
        candidates = balanced_join(
            slots.select("user_id", "slot"),
            self._slots.select("slot", "product_id"),
            "slot",
            right_is_unique=True,
        )
        unpurchased = (
            candidates.unionByName(purchased.withColumn("slot", lit(0)))
            .groupBy("user_id", "product_id")
            .agg(F.min("slot").alias("slot"))
            .filter(col("slot") > 0)
        )
        return top_rows(unpurchased, n, [asc("slot")], within=["user_id"]).drop("slot")


def compute_hit_rates(
    ground_truth: DataFrame, users: DataFrame, recs: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Compute model and baseline hit rates over known users who later purchased a new product."""
    tagged_recs = union_tagged({"model": recs, "baseline": baseline})
    hits = (
        ground_truth.join(tagged_recs, ["user_id", "product_id"], "left")
        .groupBy("user_id")
        .agg(
            sign(count_if(col("source_tag") == "model")).alias("hit"),
            sign(count_if(col("source_tag") == "baseline")).alias("baseline_hit"),
        )
    )
    return hits.join(users, "user_id", "left_semi").agg(
        count("*").alias("n_test_users"),
        avg("hit").alias("hit_rate"),
        avg("baseline_hit").alias("baseline_hit_rate"),
    )
