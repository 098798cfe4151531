"""Size-balanced shards of similar documents, built with a k-d tree over their metadata.

A node covering ``n`` shards is split along its highest-variance dimension at the weighted median,
or for odd ``n`` at the quantile proportional to each side's shard count. All nodes of a level are
split in one pass using bounded-size histograms, so no task ever holds all of a node's documents.

Identical texts map to one point and share a shard, unless their total size would unbalance it.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    col,
    crc32,
    expr,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from keyfold.llm.documents import document_key, with_document_key, utf8_bytes
from keyfold.operators.joins import balanced_join
from keyfold.operators.ordering import number_rows
from keyfold.sources.scratch import materialize, eager_shuffle_cleanup

ROW_OVERHEAD_BYTES = 16

# Limits the size of the broadcast tables, which have one row per tree node.
MAX_SHARDS = 1_000_000

# Duplicates of a text are co-located as long as they fill at most this fraction of a shard.
MAX_GROUP_SHARE = 0.01

# Dimensions are normalized to quantile ranks so variances are comparable. Hash buckets break ties.
_QUANTILES = 128
_N_HASH_BUCKETS = 1024


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    *,
    n_shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Return the ``key``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of each document.

    Pass exactly one of ``n_shards`` and ``target_bytes``. A document's size is its UTF-8 byte
    length (zero for a null text) plus ``ROW_OVERHEAD_BYTES``. Slots are numbered from 0 within each
    shard in ``doc_id`` order, nulls first.

    Numeric dimensions cluster nearby values and other types cluster equal values; null counts as a
    distinct value. Ties are broken by hash, so a skewed dimension does not unbalance the shards.
    Duplicate rows get separate slots in the same shard. A text larger than a shard is never split,
    shards may be empty if they outnumber the documents, and empty input gives an empty result.
    """
    if (n_shards is None) == (target_bytes is None) or not dimensions:
        raise ValueError("give a dimension, and either n_shards or target_bytes")
    with eager_shuffle_cleanup(docs.sparkSession):
        metadata = materialize(
            docs.select(
                document_key(),
                (length(utf8_bytes()).cast("bigint") + ROW_OVERHEAD_BYTES).alias(
                    "size"
                ),
                crc32(utf8_bytes()).alias("text_crc32"),
                array(*(_coordinate(docs, name) for name in dimensions)).alias(
                    "coordinates"
                ),
            )
        )
        total_bytes = metadata.agg(F.sum("size")).first()[0] or 1
        n_shards = (
            math.ceil(total_bytes / target_bytes) if n_shards is None else n_shards
        )
        if not 1 <= n_shards <= MAX_SHARDS:
            raise ValueError(f"there must be 1 to {MAX_SHARDS} shards, got {n_shards}")
        metadata = materialize(
            _with_points(metadata, MAX_GROUP_SHARE * total_bytes / n_shards)
        )
        assigned = materialize(
            metadata.join(_build_kd_leaves(metadata, n_shards), "point").drop(
                "coordinates"
            )
        )

    numbered = number_rows(assigned, [asc("shard"), asc("key")], "row_no")
    shard_offsets = numbered.groupBy("shard").agg(F.min("row_no").alias("first_row_no"))
    return numbered.join(broadcast(shard_offsets), "shard").selectExpr(
        "key", "size", "text_crc32", "shard", "row_no - first_row_no AS slot"
    )


def write_shards(docs: DataFrame, assignment: DataFrame, folder: str) -> None:
    """Write each shard to a ``shard=<n>`` partition directory of Parquet files, in slot order.

    An existing ``shard`` column in ``docs`` is replaced.
    """
    shards = assignment.select("key", "shard").distinct()
    (
        with_document_key(docs.drop("shard"))
        .join(shards, "key")
        .repartitionByRange("shard", "key")
        .sortWithinPartitions("shard", "key")
        .select("row.*", "shard")
        .write.partitionBy("shard")
        .parquet(folder)
    )


def _coordinate(docs: DataFrame, col_name: str) -> Column:
    is_numeric = isinstance(docs.schema[col_name].dataType, NumericType)
    value = (docs[col_name] if is_numeric else F.hash(docs[col_name])).cast("double")
    lower_bound = lit(-1e300)
    upper_bound = lit(1e300)
    return least(greatest(value, lower_bound), upper_bound)


def _with_points(df: DataFrame, max_group_bytes: float) -> DataFrame:
    """Add a ``point`` id per distinct text, salted with ``doc_id`` for oversized duplicate groups."""
    df = df.withColumn("group", xxhash64("key.text_hash", "text_crc32"))
    group_sizes = df.groupBy("group").agg(F.sum("size").alias("group_bytes"))
    oversized_groups = materialize(
        group_sizes.filter(col("group_bytes") > max_group_bytes)
    )
    point = xxhash64("group", when(isnotnull("group_bytes"), col("key.doc_id")))
    return (
        balanced_join(df, oversized_groups, "group", "left", right_is_unique=True)
        .withColumn("point", point)
        .drop("group", "group_bytes")
    )


def _build_kd_leaves(df: DataFrame, n_shards: int) -> DataFrame:
    """Map each ``point`` to a ``shard``. A node is represented as (first shard, shard count)."""
    points = df.groupBy("point").agg(
        F.sum("size").alias("weight"), F.min("coordinates").alias("coordinates")
    )
    points = points.select("point", "weight", _quantile_ranks(df).alias("ranks"))
    points = points.withColumns({"shard": lit(0), "n_shards": lit(n_shards)})
    for depth in range((n_shards - 1).bit_length()):
        points = materialize(points).withColumn(
            "lot", pmod(F.hash("point", lit(depth)), _N_HASH_BUCKETS)
        )
        goes_right = f"ranks[axis] * {_N_HASH_BUCKETS} + lot > last_left"
        points = points.join(
            broadcast(materialize(_find_splits(points))), "shard", "left"
        ).selectExpr(
            "point",
            "weight",
            "ranks",
            f"shard + if({goes_right}, n_left, 0) AS shard",
            f"if({goes_right}, n_shards - n_left, coalesce(n_left, 1)) AS n_shards",
        )
    return points.select("point", "shard")


def _quantile_ranks(df: DataFrame) -> Column:
    """Return each coordinate's rank: the number of its dimension's quantiles that are below it."""

    def build_search_sql(axis: int, bounds: list[float], low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        above = build_search_sql(axis, bounds, mid + 1, high)
        below = build_search_sql(axis, bounds, low, mid)
        return f"if(coordinates[{axis}] > {bounds[mid]!r}D, {above}, {below})"

    probabilities = [step / _QUANTILES for step in range(1, _QUANTILES)]
    by_axis = df.select(posexplode("coordinates")).groupBy("pos")
    quantiles = sorted(by_axis.agg(percentile_approx("col", probabilities)).collect())
    rank_exprs = (
        expr(build_search_sql(axis, bounds, 0, len(bounds)))
        for axis, bounds in quantiles
    )
    return array(*rank_exprs).cast("array<int>")


def _find_splits(points: DataFrame) -> DataFrame:
    """Return each non-leaf node's highest-variance ``axis`` and split threshold, ``last_left``."""
    node_cols = ["shard", "n_shards"]
    histograms = (
        points.filter("n_shards > 1")
        .select(*node_cols, "weight", "lot", posexplode("ranks").alias("axis", "rank"))
        .groupBy(*node_cols, "axis", "rank", "lot")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(*node_cols, "axis")
        .agg(
            F.sum("weight").alias("total"),
            expr(
                "sum(weight * rank * rank) / sum(weight) - pow(sum(weight * rank) / sum(weight), 2)"
            ).alias("spread"),
            expr(
                f"sort_array(collect_list((rank * {_N_HASH_BUCKETS} + lot AS place, weight))) AS bins"
            ),
        )
    )
    # A bin goes left if its midpoint is within the left side's target weight, but each side keeps
    # at least one bin per shard when there are enough bins.
    n_bins_by_weight = """aggregate(bins, (0 AS n, 0L AS weight), (seen, bin) -> (
        seen.n + int(seen.weight + bin.weight / 2 <= total / n_shards * n_left) AS n,
        seen.weight + bin.weight AS weight)).n"""
    max_bins = "size(bins) - n_shards + n_left"
    min_bins = "least(n_left, size(bins))"
    n_left_bins = f"greatest(least({n_bins_by_weight}, {max_bins}), {min_bins})"
    return (
        histograms.withColumn("n_left", expr("int(n_shards div 2)"))
        .withColumn("last_left", expr(f"bins[{n_left_bins} - 1].place"))
        .groupBy("shard", "n_left")
        .agg(F.max(struct("spread", "axis", "last_left")).alias("widest"))
        .select("shard", "n_left", "widest.axis", "widest.last_left")
    )
