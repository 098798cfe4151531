"""Equi-joins with explicit handling of unmatched and duplicate keys. Null keys never match."""

from collections.abc import Mapping
from functools import reduce
from typing import Any, Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    struct,
)

from keyfold.operators.aggregates import Keep, deduplicate_by_key
from keyfold.operators.skew import HotKeys, fits_broadcast


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    how: Literal["inner", "left"] = "inner",
    *,
    right_is_unique: bool = False,
    skew_like: DataFrame | None = None,
    max_broadcast_bytes: int | None = None,
) -> DataFrame:
    """Join like ``left.join(right, on, how)``, without sending a hot key to a single task.

    ``right`` is broadcast if it is small enough. Otherwise both sides are shuffled, with their hot
    keys salted. Set ``right_is_unique`` if ``right`` has one row per key, to skip hot key detection
    on that side. ``skew_like`` is used in place of ``left`` for hot key detection: pass the source
    that ``left`` was reduced from, so that ``left`` is computed only once. ``max_broadcast_bytes``
    lowers the session's broadcast threshold for this join, for rows that are much larger in a
    hash table than on disk.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', got {how!r}")
    if fits_broadcast(right, max_broadcast_bytes):
        return left.join(broadcast(right), on, how)

    left_hot = HotKeys.of(left if skew_like is None else skew_like, on)
    right_hot = HotKeys(on, {}) if right_is_unique else HotKeys.of(right, on)
    left = left_hot.scatter(left, "_left_piece")
    right = left_hot.replicate(right, "_left_piece")
    if max_broadcast_bytes is not None:
        # Force a sort-merge join, or Spark would still broadcast under the session's threshold.
        right = right.hint("merge")
    if not right_hot.pieces:
        return left.join(right, [on, "_left_piece"], how).drop("_left_piece")

    left = right_hot.replicate(left, "_right_piece")
    right = right_hot.scatter(right, "_right_piece").withColumn("_matched", lit(True))
    # Right-side hot keys always have matches, so drop left replicas that hit an empty salt bucket.
    return (
        left.join(right, [on, "_left_piece", "_right_piece"], how)
        .filter(col("_matched") | ~right_hot.is_hot())
        .drop("_left_piece", "_right_piece", "_matched")
    )


def fill_defaults(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Replace nulls in the given columns with defaults. Unlike ``fillna``, this preserves NaN."""
    return df.withColumns(
        {name: coalesce(name, lit(default)) for name, default in defaults.items()}
    )


def join_with_defaults(
    facts: DataFrame,
    dimension: DataFrame,
    on: str,
    defaults: Mapping[str, Any],
    *,
    skew_like: DataFrame | None = None,
) -> DataFrame:
    """Left join facts to all matching dimension rows, filling nulls from ``defaults``."""
    return fill_defaults(
        balanced_join(facts, dimension, on, "left", skew_like=skew_like), defaults
    )


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str,
    order: str,
    defaults: Mapping[str, Any],
    *,
    keep: Keep = "last",
    skew_like: DataFrame | None = None,
) -> DataFrame:
    """Left join each fact to the first or last dimension row for its key, avoiding fan-out.

    Defaults apply to unmatched facts and to nulls in the selected row; there is no fallback to the
    key's other rows.
    """
    deduped = deduplicate_by_key(dimension, [on], order, keep=keep, with_order=False)
    joined = balanced_join(
        facts, deduped, on, "left", right_is_unique=True, skew_like=skew_like
    )
    return fill_defaults(joined, defaults)


def as_of_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str,
    period_col: str,
    order: str,
    defaults: Mapping[str, Any],
    *,
    grace: int = 0,
) -> DataFrame:
    """Left join each fact to the latest dimension row for its key as of the fact's period.

    Rows up to ``grace`` periods later also qualify. Both sides need the integer ``period_col``,
    such as a day or batch number. The dimension is deduplicated by key and period before the join.
    """
    value_cols = [
        name for name in dimension.columns if name not in (on, period_col, order)
    ]
    timelines = (
        deduplicate_by_key(dimension, [on, period_col], order)
        .groupBy(on)
        .agg(collect_list(struct(order, period_col, *value_cols)).alias("_timeline"))
    )
    cutoff = col(period_col).cast("bigint") + grace
    latest = array_max(F.filter("_timeline", lambda entry: entry[period_col] <= cutoff))
    joined = (
        balanced_join(facts, timelines, on, "left", right_is_unique=True)
        .withColumn("_row", latest)
        .select(*facts.columns, *(col("_row")[name].alias(name) for name in value_cols))
    )
    return fill_defaults(joined, defaults)


def union_tagged(
    sources: Mapping[str, DataFrame], tag_col: str = "source_tag"
) -> DataFrame:
    """Union DataFrames by name, tagging each row with its source. Missing columns are null."""
    tagged = [df.withColumn(tag_col, lit(label)) for label, df in sources.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
