"""Infer missing buyer locations from purchase history.

The model is naive Bayes with Jelinek-Mercer smoothing: each product has a weight, stored in
``VOTES``, for every location where it has a buyer. Buyers are hash-partitioned into blocks for
scoring. A product's weights are shuffled to a block once, regardless of how many buyers in that
block purchased it, and each task emits only the top-scoring location per buyer.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    crc32,
    desc,
    explode,
    lit,
    ln,
    log1p,
    pmod,
    struct,
    when,
    xxhash64,
)

from keyfold.models.metrics import report_metrics
from keyfold.operators.graph import BipartiteGraph
from keyfold.operators.joins import balanced_join
from keyfold.operators.ordering import number_rows
from keyfold.operators.products import get_buyer_links, get_last_locations
from keyfold.sources.scratch import materialize, eager_shuffle_cleanup
from keyfold.sources.store import Draft, Store, Table

# Location values that are treated as missing.
PLACEHOLDERS = ("", "unknown", "UNKNOWN")

TEST_ONE_IN = 5

# Smoothing weight of the per-location product distribution, as opposed to the global one.
LOCAL_SHARE = 0.3

# Log scores are fixed-point integers in these units, so sums are independent of summation order.
SCORE_UNIT = 1e-9

LINKS_PER_BLOCK = 2_000_000
MIN_BLOCKS = 24

# Buyers above this limit would pull much of the model into one block, so they are scored by a join.
MAX_LINKS_IN_BLOCK = 20_000

# Approximate number of weights and scores that a task processes per batch.
CELLS_AT_ONCE = 500_000

PRIORS = Table(
    "priors", "location_no bigint, user_location string, n_users bigint, n_links bigint"
)
VOTES = Table("votes", "product_id string, location_no bigint, weight bigint")
PREDICTIONS = Table(
    "predictions", "user_id string, cohort string, predicted_location string"
)


def infer_locations(purchases: DataFrame, users: DataFrame, output: str) -> DataFrame:
    """Train the location model, score every buyer, and store the model, predictions and metrics.

    A fifth of the labelled buyers is held out. The baseline predicts the most common location.
    """
    store = Store(purchases.sparkSession, output)
    metadata = {"job": "infer_locations"}
    with eager_shuffle_cleanup(store.spark), store.commit(
        metadata, fresh=True
    ) as draft:
        graph = BipartiteGraph(get_buyer_links(purchases), "user_id", "product_id")
        buyers = draft.stage(assign_cohorts(graph, users))
        train(draft, graph, buyers.filter(col("cohort") == "train"))
        predictions = draft.add(
            PREDICTIONS, predict(draft, graph).join(buyers, "user_id")
        )
        test_predictions = buyers.filter(col("cohort") == "test").join(
            predictions, "user_id"
        )
        label = col("user_location")
        metrics = test_predictions.withColumn(
            "baseline", _most_common_location(draft)
        ).agg(
            count("*").alias("n_test_users"),
            avg((col("predicted_location") == label).cast("int")).alias("accuracy"),
            avg((col("baseline") == label).cast("int")).alias("baseline_accuracy"),
        )
        report_metrics(draft, metrics)
    return store.read(PREDICTIONS)


def assign_cohorts(graph: BipartiteGraph, users: DataFrame) -> DataFrame:
    """Return each buyer's ``n_links``, latest ``user_location`` and ``cohort`` (by ID hash)."""
    label = col("user_location")
    cohort = (
        when(label.isNull() | label.isin(*PLACEHOLDERS), "unlabelled")
        .when(crc32(col("user_id").cast("binary")) % TEST_ONE_IN == 0, "test")
        .otherwise("train")
    )
    buyers = graph.links.groupBy("user_id").agg(count("*").alias("n_links"))
    return buyers.join(get_last_locations(users), "user_id", "left").withColumn(
        "cohort", cohort
    )


def train(draft: Draft, graph: BipartiteGraph, labelled_buyers: DataFrame) -> None:
    """Fit the model on labelled rows from :func:`assign_cohorts` and write its tables."""
    location_sizes = labelled_buyers.groupBy("user_location").agg(
        count("*").alias("n_users"), F.sum("n_links").alias("n_links")
    )
    # Number locations by descending size so that most weights fall into the first few blocks.
    sort_order = [desc("n_users"), asc("user_location")]
    priors = draft.add(
        PRIORS, number_rows(location_sizes, sort_order, "location_no", keep_order=False)
    )
    counts = (
        graph.send(labelled_buyers.select("user_id", "user_location"), "user_id")
        .groupBy("product_id", "user_location")
        .agg(count("*").alias("n_buyers"))
    )
    counts = draft.stage(counts)
    share = F.sum("n_buyers") / lit(priors.agg(F.sum("n_links")).first()[0])
    global_shares = counts.groupBy("product_id").agg(share.alias("overall"))
    lift = col("n_buyers") / col("n_links") / col("overall")
    weight = ceil(log1p(LOCAL_SHARE / (1 - LOCAL_SHARE) * lift) / SCORE_UNIT)
    with_priors = balanced_join(counts, priors, "user_location", right_is_unique=True)
    draft.add(
        VOTES,
        with_priors.join(global_shares, "product_id").withColumn("weight", weight),
    )


def predict(model: Store, graph: BipartiteGraph) -> DataFrame:
    """Predict each buyer's location from a stored model, defaulting to the most common location."""
    prior = ceil(ln("n_users") / SCORE_UNIT).alias("prior")
    places = model.read(PRIORS).select("location_no", "user_location", prior)
    weights, links = model.read(VOTES), graph.links
    buyers = materialize(links.groupBy("user_id").agg(count("*").alias("n_links")))
    heavy_buyers = materialize(
        buyers.filter(col("n_links") > MAX_LINKS_IN_BLOCK).select("user_id")
    )
    n_blocks = max(links.count() // LINKS_PER_BLOCK, MIN_BLOCKS)
    predictions = _predict_by_block(
        links.join(heavy_buyers, "user_id", "left_anti"), weights, places, n_blocks
    )
    if not heavy_buyers.isEmpty():
        predictions = predictions.unionByName(
            _predict_by_join(graph.send(heavy_buyers, "user_id"), weights, places)
        )
    location = coalesce("user_location", _most_common_location(model)).alias(
        "predicted_location"
    )
    return buyers.join(predictions, "user_id", "left").select("user_id", location)


def _predict_by_block(
    links: DataFrame, weights: DataFrame, places: DataFrame, n_blocks: int
) -> DataFrame:
    """Return each buyer's top-scoring ``user_location``, breaking ties by location name.

    Only locations with a weight for at least one of the buyer's products are candidates.
    """
    sorted_locations = (
        places.orderBy("user_location").select("location_no", "prior").toArrow()
    )
    location_nos, priors = (column.to_numpy() for column in sorted_locations.columns)
    n_locations = len(location_nos)
    batch_size = CELLS_AT_ONCE
    location_to_idx = np.zeros(location_nos.max(initial=0) + 1, np.int32)
    location_to_idx[location_nos] = np.arange(n_locations)

    def score_block(block_links: pa.Table, block_weights: pa.Table) -> pa.Table:
        product_idx = pc.index_in(
            block_links["product_id"], block_weights["product_id"].combine_chunks()
        )
        user_ids = (
            block_links["user_id"]
            .filter(product_idx.is_valid())
            .combine_chunks()
            .dictionary_encode()
        )
        best_locations = np.empty(len(user_ids.dictionary), np.int64)
        if not len(best_locations):
            return pa.table(
                {"user_id": user_ids.dictionary, "location_no": best_locations}
            )
        location_idx = location_to_idx[
            pc.list_flatten(block_weights["locations"]).to_numpy()
        ]
        flat_weights = pc.list_flatten(block_weights["weights"]).to_numpy()
        lengths = pc.list_value_length(block_weights["weights"]).to_numpy()
        user_order = np.argsort(user_ids.indices.to_numpy())
        user_idx = user_ids.indices.to_numpy()[user_order]
        product_idx = product_idx.drop_null().to_numpy()[user_order]
        weight_counts = lengths[product_idx]
        end_offsets = lengths.cumsum()[product_idx]

        # Batch by the number of weights and scores, without splitting a user across batches.
        user_starts = np.flatnonzero(np.diff(user_idx, prepend=-1))
        batch_ids = (
            np.add.reduceat(weight_counts, user_starts) + n_locations
        ).cumsum() // batch_size
        batch_bounds = [*user_starts[np.diff(batch_ids, prepend=-1) > 0], len(user_idx)]
        weight_sums = np.zeros(batch_size + n_locations, np.int64)
        for start, stop in pairwise(batch_bounds):
            counts = weight_counts[start:stop]
            weight_idx = np.repeat(
                end_offsets[start:stop] - counts.cumsum(), counts
            ) + np.arange(counts.sum())
            row = np.repeat(user_idx[start:stop] - user_idx[start], counts)
            column = location_idx[weight_idx]
            cell_idx = row.astype(np.intp) * n_locations + column
            np.add.at(weight_sums, cell_idx, flat_weights[weight_idx])
            scores = weight_sums[cell_idx] + priors[column]
            weight_sums[cell_idx] = 0
            row_starts = np.flatnonzero(np.diff(row, prepend=-1))
            is_max = scores == np.maximum.reduceat(scores, row_starts)[row]
            best_idx = np.minimum.reduceat(
                np.where(is_max, column, n_locations), row_starts
            )
            best_locations[user_idx[start] : user_idx[stop - 1] + 1] = location_nos[
                best_idx
            ]
        return pa.table({"user_id": user_ids.dictionary, "location_no": best_locations})

    links_by_block = links.withColumn("block", pmod(xxhash64("user_id"), lit(n_blocks)))
    product_blocks = links_by_block.groupBy("product_id").agg(
        collect_set("block").alias("blocks")
    )
    block_weights = (
        weights.groupBy("product_id")
        .agg(collect_list(struct("location_no", "weight")).alias("votes"))
        .join(product_blocks.hint("merge"), "product_id")
        .select(
            explode("blocks").alias("block"),
            "product_id",
            col("votes.location_no").alias("locations"),
            col("votes.weight").alias("weights"),
        )
    )
    blocks = links_by_block.groupBy("block").cogroup(block_weights.groupBy("block"))
    predictions = materialize(
        blocks.applyInArrow(score_block, "user_id string, location_no bigint")
    )
    with_location_names = balanced_join(
        predictions, places, "location_no", right_is_unique=True
    )
    return with_location_names.select("user_id", "user_location")


def _predict_by_join(
    links: DataFrame, weights: DataFrame, places: DataFrame
) -> DataFrame:
    """Predict locations for the few buyers with very many products.

    Equivalent to :func:`_predict_by_block`, but distributes the weight aggregation across tasks.
    """
    totals = materialize(
        links.join(weights.hint("merge"), "product_id")
        .groupBy("user_id", "location_no")
        .agg(F.sum("weight").alias("total"))
    )
    sort_key = struct(-col("total") - col("prior"), "user_location")
    return (
        balanced_join(totals, places, "location_no", right_is_unique=True)
        .groupBy("user_id")
        .agg(F.min(sort_key)["user_location"].alias("user_location"))
    )


def _most_common_location(model: Store) -> Column:
    sorted_priors = model.read(PRIORS).orderBy(desc("n_users"), "user_location")
    return sorted_priors.select("user_location").limit(1).scalar()
