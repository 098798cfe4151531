"""Maintain sorted time series from a stream with late and corrected readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat_ws,
    inline,
    max_by,
    size,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.streaming import StreamingQuery

from keyfold.functions.nulls import all_not_null
from keyfold.operators.series import POINT, TICKS_PER_DAY, tick_to_period
from keyfold.sources.store import Draft, Table
from keyfold.streaming.runner import publish_stream

SEGMENTS = Table(
    "segments",
    "series_name string, day_no int, points array<struct<tick: int, seq: bigint, reading: int>>",
    key=("series_name", "day_no"),
)


def track_segments(
    readings: DataFrame, output: str, *, interval: str | None = None
) -> StreamingQuery:
    """Maintain one sorted segment per series and day, upserting only those a micro-batch affects.

    A segment has at most one point per tick of its day, even for a hot key. Points retain their
    ``seq``, so a correction takes precedence even if it arrives before the row it corrects.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        affected_keys = batch_df.select(*SEGMENTS.key).distinct()
        existing = draft.lookup(SEGMENTS, affected_keys).select(
            *SEGMENTS.key, inline("points")
        )
        segments = (
            batch_df.unionByName(existing)
            .groupBy(*SEGMENTS.key, "tick")
            .agg(F.max("seq").alias("seq"), max_by("reading", "seq").alias("reading"))
            .groupBy(*SEGMENTS.key)
            .agg(
                sort_array(collect_list(struct("tick", "seq", "reading"))).alias(
                    "points"
                )
            )
        )
        draft.add(SEGMENTS, segments)

    day_no = tick_to_period(TICKS_PER_DAY).alias("day_no")
    valid_df = readings.filter(all_not_null(*POINT)).select(*POINT, "seq", day_no)
    return publish_stream(valid_df, output, "track_segments", process_batch, interval)


def format_segments(segments: DataFrame) -> DataFrame:
    """Format stored segments as ``n_points`` and a ``points`` string like ``tick:reading,...``."""
    point_strings = transform(
        "points", lambda point: concat_ws(":", point.tick, point.reading)
    )
    return segments.select(
        *SEGMENTS.key,
        size("points").cast("bigint").alias("n_points"),
        array_join(point_strings, ",").alias("points"),
    )
