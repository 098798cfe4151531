"""Per-key aggregations that either pre-aggregate before the shuffle or split a key across tasks."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    max_by,
    min_by,
    sort_array,
    struct,
)

from keyfold.functions.nulls import all_not_null

Keep = Literal["first", "last"]


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    *,
    keep: Keep = "last",
    with_order: bool = True,
) -> DataFrame:
    """Keep the row with the lowest (``first``) or highest (``last``) ``order`` for each key.

    ``order`` must be non-null and unique within a key. Set ``with_order=False`` to drop it.
    """
    if keep not in ("first", "last"):
        raise ValueError(f"keep must be 'first' or 'last', got {keep!r}")
    agg_func = min_by if keep == "first" else max_by
    value_cols = [
        name
        for name in df.columns
        if name not in keys and (with_order or name != order)
    ]
    grouped = df.groupBy(*keys)
    # Spark can hash-aggregate a single numeric column, but a struct forces a sort aggregate.
    if len(value_cols) == 1:
        return grouped.agg(agg_func(value_cols[0], order).alias(value_cols[0]))
    return grouped.agg(agg_func(struct(*value_cols), order).alias("_row")).select(
        *keys, "_row.*"
    )


def totals_by_key(
    df: DataFrame, keys: Sequence[str], value_col: str, name: str = "total"
) -> DataFrame:
    """Sum a column per key, skipping rows with a null key or value. Integer sums are 64-bit."""
    return (
        df.filter(all_not_null(*keys, value_col))
        .groupBy(*keys)
        .agg(F.sum(value_col).alias(name))
    )


def concat_text_by_key(
    df: DataFrame,
    keys: Sequence[str],
    text: Column,
    *,
    order: Column,
    piece: Column,
    name: str,
    count_name: str = "n_values",
    separator: str = ",",
) -> DataFrame:
    """Concatenate each key's non-null strings in order, and count them.

    ``piece`` assigns rows to range buckets and must be non-decreasing in ``order``. Buckets are
    sorted and concatenated in parallel, so a key's final task only concatenates partial results.
    The output is still a single value per key, which Spark limits to 2 GB; for longer lists, use
    :func:`keyfold.operators.groups.paged_lists`.
    """

    def concat_sorted(sort_key: Column, value: Column) -> Column:
        entries = sort_array(
            collect_list(struct(sort_key.alias("place"), value.alias("text")))
        )
        return array_join(entries["text"], separator).alias(name)

    return (
        df.filter(text.isNotNull())
        .groupBy(*keys, piece.alias("_piece"))
        .agg(count("*").alias(count_name), concat_sorted(order, text))
        .groupBy(*keys)
        .agg(
            F.sum(count_name).alias(count_name), concat_sorted(col("_piece"), col(name))
        )
    )


def concat_distinct_by_key(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *,
    name: str,
    count_name: str = "n_values",
    separator: str = ",",
) -> DataFrame:
    """Concatenate each key's distinct non-null values in ascending order, and count them.

    Also returns the key's input row count as ``n_rows``. Values are deduplicated across the cluster
    first, so a key's final task only receives distinct values.
    """
    sorted_values = sort_array(collect_list(value_col))
    return (
        df.groupBy(*keys, value_col)
        .agg(count("*").alias("n_rows"))
        .groupBy(*keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count(value_col).alias(count_name),
            array_join(sorted_values.cast("array<string>"), separator).alias(name),
        )
    )
