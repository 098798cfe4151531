"""Streaming top-N rankings. Results are independent of micro-batch boundaries and arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from keyfold.functions.nulls import all_not_null
from keyfold.operators.aggregates import totals_by_key
from keyfold.operators.ranking import top_rows, top_with_ties
from keyfold.operators.series import POINT, TICKS_PER_HOUR, tick_to_period
from keyfold.sources.store import Draft, Table
from keyfold.streaming.runner import publish_stream

TOTALS = Table("totals", "tally_key string, total bigint", key=("tally_key",))
TOP_TOTALS = Table("top_totals", "rank_no bigint, tally_key string, total bigint")
TOP_WEIGHTS = Table(
    "top_weights",
    "rank_no bigint, weight int, n_tied bigint, seq bigint, cat_name string",
)
HOURLY_PEAKS = Table(
    "hourly_peaks",
    "hour_no int, rank_no bigint, series_name string, peak int",
    key=("hour_no", "rank_no"),
)


def track_top_totals(
    tallies: DataFrame, output: str, *, n: int = 10, interval: str | None = None
) -> StreamingQuery:
    """Maintain the top n distinct running totals, including all tied keys.

    An unchanged key outside the top n is below the cutoff (the lowest ranked total), so the new
    ranking needs only the previous one and the updated keys. All stored totals are re-ranked only
    if ``n`` changes, or if totals decrease and too few remain at or above the cutoff.
    """

    def process_batch(draft: Draft, updates: DataFrame) -> None:
        # With no cutoff, the ranking contains every key, as it does before the first micro-batch.
        previous_n, cutoff = draft.note.get(
            "list", (None if draft.has(TOTALS) else n, None)
        )
        updates = draft.add(TOTALS, updates)
        previous_top = draft.read(TOP_TOTALS).select(TOTALS.columns)
        candidates = previous_top.join(updates, "tally_key", "left_anti").unionByName(
            updates
        )
        if cutoff is not None:
            candidates = candidates.filter(col("total") >= cutoff)
        new_cutoff = _get_nth_highest_total(candidates, n)
        if previous_n != n or (cutoff is not None and new_cutoff is None):
            candidates = draft.read(TOTALS)
            new_cutoff = _get_nth_highest_total(candidates, n)
        draft.replace(TOP_TOTALS, top_with_ties(candidates, n, "total"))
        draft.note["list"] = n, new_cutoff

    totals = totals_by_key(tallies, ["tally_key"], "amount")
    return publish_stream(totals, output, "track_top_totals", process_batch, interval)


def track_top_weights(
    cat_weights: DataFrame, output: str, *, n: int = 10, interval: str | None = None
) -> StreamingQuery:
    """Maintain the top n distinct weights, each with its latest name and record count.

    A weight evicted from the top n can never re-enter, so the ranking is the only state needed.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        weights = (
            batch_df.unionByName(draft.read(TOP_WEIGHTS).drop("rank_no"))
            .groupBy("weight")
            .agg(
                F.sum("n_tied").alias("n_tied"),
                F.max("seq").alias("seq"),
                max_by("cat_name", "seq").alias("cat_name"),
            )
        )
        draft.replace(TOP_WEIGHTS, top_rows(weights, n, [desc("weight")]))

    valid_df = cat_weights.filter(all_not_null("weight"))
    records = valid_df.select("weight", lit(1).alias("n_tied"), "seq", "cat_name")
    return publish_stream(
        records, output, f"track_top_weights(n={n})", process_batch, interval
    )


def track_hourly_peaks(
    readings: DataFrame, output: str, *, n: int = 10, interval: str | None = None
) -> StreamingQuery:
    """Maintain the top n series by peak reading for each hour of event time.

    Peaks never decrease, so a series can enter the top n only through a new row. Merging an hour's
    stored ranking with the new rows therefore gives exact results, and late data is never dropped.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        existing = draft.lookup(HOURLY_PEAKS, batch_df.select("hour_no").distinct())
        peaks = (
            batch_df.unionByName(existing.drop("rank_no"))
            .groupBy("hour_no", "series_name")
            .agg(F.max("peak").alias("peak"))
        )
        order = [desc("peak"), asc("series_name")]
        draft.add(HOURLY_PEAKS, top_rows(peaks, n, order, within=["hour_no"]))

    valid_df = readings.filter(all_not_null(*POINT)).select(
        tick_to_period(TICKS_PER_HOUR).alias("hour_no"),
        "series_name",
        col("reading").alias("peak"),
    )
    return publish_stream(
        valid_df, output, f"track_hourly_peaks(n={n})", process_batch, interval
    )


def _get_nth_highest_total(totals: DataFrame, n: int) -> int | None:
    """Return the n-th highest distinct total, or ``None`` if there are fewer than n."""
    top_totals = top_rows(totals.select("total").distinct(), n, [desc("total")])
    return top_totals.filter(col("rank_no") == n).agg(F.min("total")).first()[0]
