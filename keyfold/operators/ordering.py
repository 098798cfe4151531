"""Row numbers and running aggregates that never send a whole table or group to a single task.

Both range partition the rows, process each partition independently, and then adjust its results
using an aggregate of the preceding partitions. Spark resamples the range boundaries on every
evaluation, so the partitioned data is materialized before it is reused.
"""

import json
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from keyfold.operators.skew import HotKeys
from keyfold.sources.scratch import checkpoint, materialize

# Maps each running aggregate to its function and a null-safe combiner for two partial results.
_RUNNING_AGGREGATES = {
    "sum": (F.sum, lambda a, b: coalesce(a + b, a, b)),
    "max": (F.max, greatest),
}


def preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    """Return a window over a key's rows before the current one. Only for groups of bounded size."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def number_rows(
    df: DataFrame, order: Sequence[Column], output_col: str, *, keep_order: bool = True
) -> DataFrame:
    """Assign global row numbers from 1, sorted by ``order``, which must be unique.

    The result stays sorted. With ``keep_order=False``, it is stored as compact Parquet instead.
    """
    partitioned = (checkpoint if keep_order else materialize)(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_slice": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    # Collects only one row per shuffle partition, regardless of table size.
    stats = sorted(
        partitioned.groupBy("_slice").agg(count("*"), F.max("_id")).collect()
    )
    offsets, total_rows = {}, 0
    for partition_id, n_rows, last_id in stats:
        total_rows += n_rows
        offsets[partition_id] = total_rows - last_id
    offset_list = [
        offsets.get(partition_id) for partition_id in range(max(offsets, default=0) + 1)
    ]
    offset = get(from_json(lit(json.dumps(offset_list)), "array<bigint>"), "_slice")
    return partitioned.select((col("_id") + offset).alias(output_col), *df.columns)


def aggregate_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    how: Literal["sum", "max"],
    value_col: str,
    output_col: str,
    *,
    skew_like: DataFrame | None = None,
) -> DataFrame:
    """Add the sum or maximum of ``value_col`` over a key's preceding rows; null for its first row.

    ``order`` must be unique within a key. Only hot keys are range partitioned; the rest use a plain
    window. ``skew_like`` is a cheaper DataFrame with the same key columns, used to detect hot keys.
    """
    agg_func, _ = _RUNNING_AGGREGATES[how]
    running_agg = agg_func(value_col).over(preceding_rows_window(keys, order))
    # Detect hot keys by hash, since the key may be composite or null.
    key_hash = {"_hash": xxhash64(*keys)}
    hot_keys = HotKeys.of(
        (df if skew_like is None else skew_like).withColumns(key_hash), "_hash"
    )
    if not hot_keys.pieces:
        return df.withColumn(output_col, running_agg)
    hot_rows = df.withColumns(key_hash).filter(hot_keys.is_hot()).drop("_hash")
    other_rows = df.withColumns(key_hash).filter(~hot_keys.is_hot()).drop("_hash")
    hot_results = _aggregate_in_slices(
        hot_rows, keys, order, how, value_col, output_col
    )
    return other_rows.withColumn(output_col, running_agg).unionByName(hot_results)


def _aggregate_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    how: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    agg_func, combine = _RUNNING_AGGREGATES[how]
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn("_slice", spark_partition_id())
    )
    key = struct(*keys)
    preceding_partitions = preceding_rows_window(["_key"], ["_into"])
    # At most one row per partition, since only its first key can have rows in earlier partitions.
    prefix_aggs = (
        partitioned.groupBy(key.alias("_key"), col("_slice").alias("_into"))
        .agg(agg_func(value_col).alias("_carried"))
        .withColumn("_carried", agg_func("_carried").over(preceding_partitions))
        .filter(col("_carried").isNotNull())
    )
    local_window = preceding_rows_window([*keys, "_slice"], order)
    join_condition = (col("_slice") == col("_into")) & (key == col("_key"))
    return (
        partitioned.withColumn(output_col, agg_func(value_col).over(local_window))
        .join(broadcast(prefix_aggs), join_condition, "left")
        .select(
            *df.columns, combine(col(output_col), col("_carried")).alias(output_col)
        )
    )
