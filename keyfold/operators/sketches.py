"""Approximate aggregations using mergeable sketches of bounded size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from keyfold.operators.chunks import merge_group_id


def distinct_sketch(value: Column | str, log_size: int = 12) -> Column:
    """Aggregate the distinct non-null values into a theta sketch of ``2 ** log_size`` hashes.

    Sets up to that size are counted exactly, larger ones with a relative standard error of
    ``2 ** (-log_size / 2)``. Input order and duplicates do not affect the sketch.
    """
    # Hash first to support any data type, as well as empty strings, which the sketch would skip.
    return theta_sketch_agg(when(isnotnull(value), xxhash64(value)), log_size)


def estimate_cumulative_distinct(
    sketches: DataFrame,
    keys: Sequence[str],
    period: str,
    sketch: str,
    log_size: int,
    output_col: str,
) -> DataFrame:
    """Estimate each key's cumulative distinct count from one sketch per key and period."""
    cumulative_window = Window.partitionBy(*keys).orderBy(period)
    merged = theta_union_agg(sketch, log_size).over(cumulative_window)
    return sketches.select(
        *keys, period, theta_sketch_estimate(merged).alias(output_col)
    )


def find_frequent_keys(df: DataFrame, key: str, share: float) -> DataFrame:
    """Find keys that account for at least ``share`` of the rows with a non-null key, in one pass.

    Returns the key, ``approx_rows`` and ``approx_share``. Every such key is reported, no key below
    ``share / 2`` is reported, and the count error is under ``share / 4`` of the rows. The result
    therefore has at most ``2 / share`` rows, and memory use is independent of key cardinality.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, got {share}")
    # A sketch that tracks m items has a count error of at most 2.7 / m of the rows.
    max_items_tracked = math.ceil(11 / share)
    partial_sketches = (
        df.filter(col(key).isNotNull())
        .select(col(key).alias("item"), merge_group_id().alias("group"))
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(item, {max_items_tracked})").alias("sketch"),
            count("*").alias("n_rows"),
        )
    )
    # Group by a constant so that empty input, which has no sketch to combine, produces no row.
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("n_rows").alias("n_rows"),
    )
    top_items = expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / share)})")
    return (
        merged.select("n_rows", inline(top_items))
        .select(
            col("item").alias(key),
            col("count").alias("approx_rows"),
            (col("count") / col("n_rows")).alias("approx_share"),
        )
        .filter(col("approx_share") >= 0.75 * share)
    )


def estimate_percentile_cutoffs(
    df: DataFrame, score: str, rank_error: float = 1e-4
) -> DataFrame:
    """Estimate the score cutoff for each ``top_percent`` from 1 to 99, without sorting.

    Each ``cutoff`` is a value from the data, with a relative rank error of at most ``rank_error``.
    """
    quantiles = [(100 - percent) / 100 for percent in range(1, 100)]
    cutoffs = percentile_approx(score, quantiles, math.ceil(1 / rank_error))
    return (
        df.agg(cutoffs.alias("cutoffs"))
        .select(posexplode("cutoffs").alias("index", "cutoff"))
        .select((col("index") + 1).alias("top_percent"), "cutoff")
    )
