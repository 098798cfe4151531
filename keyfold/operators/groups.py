"""Custom per-key folds, group transforms and pagination that never load a whole group in memory."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from keyfold.operators.chunks import merge_group_id
from keyfold.operators.joins import union_tagged
from keyfold.operators.ordering import aggregate_before
from keyfold.operators.skew import get_shuffle_partitions
from keyfold.sources.scratch import materialize

RANGE_STRIDE = 4096


@dataclass(frozen=True)
class Fold:
    """A mergeable fold, defined by column expressions.

    ``start`` is the zero value and determines the state's type, ``add(state, value)`` accumulates a
    value, and ``merge(state, state)`` combines two states. The result must not depend on how the
    values are partitioned or ordered.
    """

    start: Column
    add: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def fold_by_key(df: DataFrame, key: str, value_col: str, fold: Fold) -> DataFrame:
    """Fold each key's values into one ``state``.

    Each input partition is folded separately, so no collected list is larger than a partition.
    Partial states are merged in two stages to distribute keys that occur in every partition.
    """
    values_with_nulls = collect_list(struct(value_col))[value_col]
    merged_state = aggregate(collect_list("state"), fold.start, fold.merge).alias(
        "state"
    )
    return (
        df.withColumns({"_task": spark_partition_id(), "_group": merge_group_id()})
        .groupBy(key, "_group", "_task")
        .agg(aggregate(values_with_nulls, fold.start, fold.add).alias("state"))
        .groupBy(key, "_group")
        .agg(merged_state)
        .groupBy(key)
        .agg(merged_state)
    )


@dataclass(frozen=True)
class GroupTransform:
    """A transform from an ordered group to rows that can be applied one range bucket at a time.

    ``scan`` maps the sorted array of one bucket's rows to an array of result structs. If results
    can span buckets, ``is_open(result)`` flags those that may be incomplete, and ``stitch`` maps
    the ordered, non-empty array of a group's open results to an array of final results.
    """

    scan: Callable[[Column], Column]
    is_open: Callable[[Column], Column] | None = None
    stitch: Callable[[Column], Column] | None = None

    def __post_init__(self) -> None:
        if (self.is_open is None) != (self.stitch is None):
            raise ValueError("is_open and stitch must be given together")


def flat_map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    piece: Column,
    transform: GroupTransform,
) -> DataFrame:
    """Map each group to zero or more rows containing its keys and the transform's result fields.

    ``piece`` assigns rows to range buckets of bounded size; it must be non-null and non-decreasing
    in ``order``. Only one bucket, or one group's open results, is held in memory at a time.
    """
    row = struct(order, *(name for name in df.columns if name not in (*keys, order)))
    scanned = (
        df.groupBy(*keys, piece.alias("_piece"))
        .agg(sort_array(collect_list(row)).alias("_rows"))
        .select(*keys, "_piece", transform.scan(col("_rows")).alias("_results"))
    )
    if transform.is_open is None or transform.stitch is None:
        return scanned.select(*keys, inline("_results"))

    def filter_results(is_open: bool) -> Column:
        matching = F.filter(
            "_results", lambda r: transform.is_open(r).eqNullSafe(True) == is_open
        )
        return struct(lit(is_open).alias("_open"), matching.alias("_share"))

    # Open results are collected per group; complete results stay distributed by bucket.
    sorted_results = flatten(
        sort_array(collect_list(struct("_piece", "_share")))["_share"]
    )
    final = when(col("_open"), transform.stitch(col("_results"))).otherwise(
        col("_results")
    )
    return (
        scanned.select(
            *keys, "_piece", inline(array(filter_results(True), filter_results(False)))
        )
        .filter(size("_share") > 0)
        .groupBy(*keys, "_open", when(~col("_open"), col("_piece")))
        .agg(sorted_results.alias("_results"))
        .select(*keys, inline(final))
    )


def paged_lists(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    order: Sequence[str],
    page_size: int,
) -> DataFrame:
    """Paginate each key's values, sorted by ``order`` and then by value.

    Returns the keys, a 1-based ``page_no`` and the page's ``values`` array. Duplicates are
    preserved, but are run-length encoded until their page is assembled.
    """
    entries = _build_page_entries(df, keys, value_col, order, page_size)
    return entries.groupBy(*keys, "page_no").agg(
        _expand_page_entries(col("_entry")).alias("values")
    )


def cogroup_pages(
    sources: Mapping[str, DataFrame],
    key: str,
    value_col: str,
    order: Sequence[str],
    page_size: int,
) -> DataFrame:
    """Cogroup the sources' paginated values by key and page, for keys present in any source.

    Returns the key, ``page_no`` and one array column named after each source, empty if the source
    has no values on that page. A source without the ``order`` columns is sorted by value only.
    """
    entries = _build_page_entries(
        union_tagged(sources, "_side"), [key, "_side"], value_col, order, page_size
    )
    return entries.groupBy(key, "page_no").agg(
        *(
            _expand_page_entries(when(col("_side") == s, col("_entry"))).alias(s)
            for s in sources
        )
    )


def explode_range(
    df: DataFrame, first: Column, last: Column, name: str, *, spread: bool = False
) -> DataFrame:
    """Explode each row over ``first`` to ``last`` inclusive, without building the full array.

    With ``spread``, long ranges are expanded across multiple tasks, at the cost of a shuffle.
    """
    starts = when(first <= last, sequence(first, last, lit(RANGE_STRIDE)))
    strides = df.withColumn("_stride", explode(starts))
    if spread:
        strides = strides.repartition(get_shuffle_partitions(df), *strides.columns)
    stride_values = sequence("_stride", least(col("_stride") + RANGE_STRIDE - 1, last))
    return strides.withColumn(name, explode(stride_values)).drop("_stride")


def _build_page_entries(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    order: Sequence[str],
    page_size: int,
) -> DataFrame:
    """Return one row per run of equal values and page it spans, with its length on that page."""
    if page_size < 1:
        raise ValueError(f"page_size must be at least 1, got {page_size}")
    counts = materialize(
        df.groupBy(*keys, *order, value_col).agg(count("*").alias("_copies"))
    )
    runs = aggregate_before(
        counts, keys, [*order, value_col], "sum", "_copies", "_start"
    )
    runs = runs.fillna(0, "_start").withColumn("_end", col("_start") + col("_copies"))
    first_page = expr(f"_start div {page_size} + 1")
    last_page = expr(f"(_end - 1) div {page_size} + 1")
    page_end = col("page_no") * page_size
    copies = least("_end", page_end) - greatest("_start", page_end - page_size)
    entry = struct(
        "_start", col(value_col).alias("value"), copies.cast("int").alias("copies")
    )
    pages = explode_range(runs, first_page, last_page, "page_no")
    return pages.select(*keys, "page_no", entry.alias("_entry"))


def _expand_page_entries(entry: Column) -> Column:
    entries = sort_array(collect_list(entry))
    return flatten(F.transform(entries, lambda e: array_repeat(e.value, e.copies)))
