"""Top-N operators with three ways to handle ties. For scores a=9, b=9, c=7, d=5 and n = 2:

* :func:`top_rows` keeps n rows: a, b.
* :func:`top_distinct` keeps n distinct scores with one row each: b, c.
* :func:`top_with_ties` keeps n distinct scores with all their rows: a, b, c.

Each adds a ``rank_no`` column, where 1 is the top rank.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    element_at,
    explode,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    when,
)

from keyfold.functions.nulls import all_not_null
from keyfold.operators.aggregates import Keep, deduplicate_by_key, totals_by_key
from keyfold.operators.joins import balanced_join
from keyfold.operators.ordering import aggregate_before, number_rows
from keyfold.sources.scratch import materialize

# Top-N results up to this size are finalized in one task and may be broadcast; larger ones are not.
MAX_SHORT_LIST = 10_000

PRELIMINARY_HEATS = 256


def top_rows(
    df: DataFrame, n: int, order: Sequence[Column], *, within: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows by a unique ordering, globally or ``within`` each group.

    Each task keeps only its local top ``n`` rows per group, which reduces skewed groups before
    the shuffle.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    if within:
        row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
        return (
            _prefilter_top_n(df, n, order, within)
            .select(row_number.alias("rank_no"), "*")
            .filter(col("rank_no") <= n)
            .withColumn("rank_no", col("rank_no").cast("bigint"))
        )
    if n > MAX_SHORT_LIST:
        return number_rows(df, order, "rank_no").filter(col("rank_no") <= n)
    # In a single sorted partition, row IDs are consecutive from 0 and follow the sort order.
    top_df = df.orderBy(*order).limit(n).coalesce(1).sortWithinPartitions(*order)
    return top_df.select((monotonically_increasing_id() + 1).alias("rank_no"), "*")


def top_with_ties(
    df: DataFrame, n: int, score: str, *, lowest: bool = False
) -> DataFrame:
    """Return all rows with one of the top ``n`` distinct scores, adding the tie count ``n_tied``.

    The top scores are computed from the score column alone. Rows are then filtered map-side, so
    ties of any size are neither shuffled nor collected. Rows with a null score are excluded.
    """
    scored = df.filter(all_not_null(score))
    score_counts = scored.groupBy(score).agg(count("*").alias("n_tied"))
    top_scores = top_rows(score_counts, n, [_score_sort_order(score, lowest)])
    if n <= MAX_SHORT_LIST:
        return scored.join(broadcast(top_scores), score)
    return balanced_join(scored, top_scores, score, right_is_unique=True)


def top_distinct(
    df: DataFrame,
    n: int,
    score: str,
    order: str,
    *,
    keep: Keep = "last",
    within: Sequence[str] = (),
    lowest: bool = False,
) -> DataFrame:
    """Return the first or last row by ``order`` for each of the top ``n`` distinct scores.

    For a global ranking, the top scores are computed first so only their rows are deduplicated.
    """
    if not within:
        candidates = top_with_ties(df, n, score, lowest=lowest).drop("n_tied")
        return deduplicate_by_key(candidates, ["rank_no", score], order, keep=keep)
    deduplicated = deduplicate_by_key(
        df.filter(all_not_null(score)), [*within, score], order, keep=keep
    )
    return top_rows(deduplicated, n, [_score_sort_order(score, lowest)], within=within)


def top_by_cumulative_share(
    df: DataFrame, percent: int, value: str, key: str, *, within: str
) -> DataFrame:
    """Return the fewest rows covering ``percent`` of each group's sum of positive integer values.

    Rows are ordered by descending value, then by the unique key. Adds ``running_total`` and
    ``group_total``. The result size is unbounded, so it is never processed in a single task.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be above 0 and at most 100, got {percent}")
    positive_df = materialize(df.filter(all_not_null(within) & (col(value) > 0)))
    with_sort_key = positive_df.withColumn("_negated", -col(value))
    prefix_sums = aggregate_before(
        with_sort_key, [within], ["_negated", key], "sum", value, "_before"
    )
    group_totals = positive_df.groupBy(within).agg(F.sum(value).alias("group_total"))
    preceding_total = coalesce("_before", lit(0))
    return (
        balanced_join(
            prefix_sums,
            group_totals,
            within,
            right_is_unique=True,
            skew_like=positive_df,
        )
        .filter(preceding_total * 100 < col("group_total") * percent)
        .select(
            *df.columns,
            (preceding_total + col(value)).alias("running_total"),
            "group_total",
        )
    )


def merge_top_lists(
    top_lists: Sequence[DataFrame],
    n: int,
    score: str,
    order: str,
    *,
    keep: Keep = "last",
    lowest: bool = False,
) -> DataFrame:
    """Merge :func:`top_distinct` results into the top ``n`` of their combined inputs.

    Merging is exact, associative and idempotent for row-level scores. It is not exact for
    totals of keys that occur in more than one input.
    """
    candidates = reduce(DataFrame.unionByName, top_lists).drop("rank_no")
    return top_distinct(candidates, n, score, order, keep=keep, lowest=lowest)


def rank_all(df: DataFrame, score: str, key: str) -> DataFrame:
    """Rank every row by descending score, so that any top-N query becomes a simple filter.

    Adds ``row_rank`` (ties broken by ascending unique key), ``score_rank`` (dense), ``n_tied`` and
    ``first_of_tie``. Rows with a null score are excluded.
    """
    scored = df.filter(all_not_null(score))
    ranked_rows = number_rows(scored, [desc(score), asc(key)], "row_rank")
    ties = ranked_rows.groupBy(score).agg(
        count("*").alias("n_tied"), F.min("row_rank").alias("_first")
    )
    ranked_ties = number_rows(ties, [desc(score)], "score_rank")
    return (
        balanced_join(ranked_rows, ranked_ties, score, right_is_unique=True)
        .withColumn("first_of_tie", col("row_rank") == col("_first"))
        .drop("_first")
    )


def leaderboard_history(
    df: DataFrame, n: int, key: str, value: str, period: str
) -> DataFrame:
    """Return each period's top ``n`` keys by running ``total``, with their ``previous_rank_no``.

    A key's total is valid from one period in which it has rows until the next. Only the top ``n``
    totals with the same validity interval can reach the leaderboard, so only those are exploded
    over the interval, which avoids a cross join of keys and periods. Periods, such as days or
    batches, must be few enough to fit in a single array.
    """
    period_totals = totals_by_key(df, [key, period], value)
    period_window = Window.partitionBy(key).orderBy(period)
    running_totals = period_totals.select(
        key,
        F.sum("total").over(period_window).alias("total"),
        col(period).alias("_from"),
        lead(period).over(period_window).alias("_until"),
    )
    order = [desc("total"), asc(key)]
    periods = (
        df.filter(all_not_null(key, value))
        .agg(sort_array(collect_set(period)))
        .scalar()
    )
    start_index = array_position("_periods", col("_from"))
    end_index = coalesce(
        array_position("_periods", col("_until")) - 1, size("_periods")
    )
    candidates = (
        top_rows(running_totals, n, order, within=["_from", "_until"])
        .withColumn("_periods", periods)
        .withColumn("_step", explode(sequence(start_index, end_index)))
        .withColumn(period, element_at("_periods", col("_step").cast("int")))
        .select(key, "total", "_step", period)
    )
    history_window = Window.partitionBy(key).orderBy("_step")
    ranked_in_previous_period = lag("_step").over(history_window) == col("_step") - 1
    previous_rank = when(ranked_in_previous_period, lag("rank_no").over(history_window))
    return top_rows(candidates, n, order, within=[period]).select(
        period, "rank_no", key, "total", previous_rank.alias("previous_rank_no")
    )


def _score_sort_order(score: str, lowest: bool) -> Column:
    return asc(score) if lowest else desc(score)


def _prefilter_top_n(
    df: DataFrame, n: int, order: Sequence[Column], within: Sequence[str]
) -> DataFrame:
    """Keep the top ``n`` per group and salt bucket if ``n`` exceeds Spark's window group limit."""
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return df
    salted_window = Window.partitionBy(*within, "_heat").orderBy(*order)
    return (
        df.withColumn("_heat", spark_partition_id() % PRELIMINARY_HEATS)
        .withColumn("_place", F.row_number().over(salted_window))
        .filter(col("_place") <= n)
        .drop("_heat", "_place")
    )
