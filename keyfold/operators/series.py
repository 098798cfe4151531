"""Operators for time series of integer readings.

All functions use the columns ``series_name``, ``tick`` and ``reading``. After
:func:`deduplicate_readings`, a series has one point per tick, so a block of ``BLOCK_TICKS`` ticks
holds at most that many points, and a series of 32-bit ticks has at most 65,536 blocks.
Order-dependent operations run per block and then correct for block boundaries using a few rows
from each block, so no task ever sorts a whole series.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    shiftright,
    struct,
    when,
    zip_with,
)

from keyfold.functions.arrays import sum_of
from keyfold.functions.nulls import all_not_null
from keyfold.functions.text import format_line
from keyfold.operators.aggregates import concat_text_by_key, deduplicate_by_key
from keyfold.operators.groups import GroupTransform, explode_range, flat_map_groups
from keyfold.operators.joins import balanced_join
from keyfold.operators.ordering import aggregate_before, preceding_rows_window
from keyfold.sources.scratch import materialize

BLOCK_TICKS = 65_536
TICKS_PER_HOUR = 3_600
TICKS_PER_DAY = 86_400

# Arrival numbers are unique, so dropping this many low bits also gives blocks of bounded size.
ARRIVAL_BLOCK_BITS = 20

POINT = ["series_name", "tick", "reading"]


def tick_to_period(ticks_per_period: int) -> Column:
    """Return the index of the fixed-length period containing ``tick``; tick -1 is in period -1."""
    return floor(col("tick") / ticks_per_period).cast("int")


def deduplicate_readings(readings: DataFrame, arrival: str = "seq") -> DataFrame:
    """Keep the latest complete row per series and tick, so corrections replace earlier readings."""
    valid_readings = readings.filter(all_not_null(*POINT)).select(*POINT, arrival)
    return deduplicate_by_key(
        valid_readings, ["series_name", "tick"], arrival, with_order=False
    )


def format_series(points: DataFrame) -> DataFrame:
    """Return one row per series: ``n_points`` and time-ordered ``points`` as ``tick:reading,...``."""
    return concat_text_by_key(
        points,
        ["series_name"],
        format_line("{tick}:{reading}"),
        order=col("tick"),
        piece=tick_to_period(BLOCK_TICKS),
        name="points",
        count_name="n_points",
    )


def number_points(points: DataFrame) -> DataFrame:
    """Add a 1-based ``point_no`` per series and return the rows sorted by series and tick.

    Each block starts with an offset row holding the number of points in earlier blocks. A running
    sum then numbers the block's points, reusing the shuffle that range-partitions the blocks.
    """
    block_points = points.withColumns(
        {"_block": tick_to_period(BLOCK_TICKS), "_weight": lit(1)}
    )
    preceding_blocks_window = preceding_rows_window(["series_name"], ["_block"])
    block_offsets = (
        block_points.groupBy("series_name", "_block")
        .agg(count("reading").alias("_weight"))
        .withColumn("_weight", F.sum("_weight").over(preceding_blocks_window))
    )
    block_window = Window.partitionBy("series_name", "_block").orderBy(
        asc_nulls_first("tick")
    )
    return (
        block_points.unionByName(block_offsets, allowMissingColumns=True)
        .repartitionByRange("series_name", "_block")
        .withColumn("point_no", F.sum("_weight").over(block_window))
        .filter(col("tick").isNotNull())
        .sortWithinPartitions("series_name", "_block", "tick")
        .drop("_block", "_weight")
    )


def with_lookback_columns(
    points: DataFrame,
    lookback: int,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns that read at most ``lookback`` preceding points of a series.

    Only a block's first ``lookback`` points depend on earlier blocks, and only on the last
    ``lookback`` points of those. They are computed separately from each block's boundary rows.
    """
    block_window = Window.partitionBy("series_name", "_block").orderBy("tick")
    series_window = Window.partitionBy("series_name").orderBy("tick")
    flagged = points.withColumn("_block", tick_to_period(BLOCK_TICKS)).withColumns(
        {
            "_head": lag("tick", lookback).over(block_window).isNull(),
            "_tail": lead("tick", lookback).over(block_window).isNull(),
        }
    )
    interior_rows = flagged.withColumns(dict(columns(block_window))).filter(
        ~col("_head")
    )
    boundary_rows = flagged.filter(col("_head") | col("_tail"))
    head_rows = boundary_rows.withColumns(dict(columns(series_window))).filter("_head")
    return interior_rows.unionByName(head_rows).drop("_block", "_head", "_tail")


def moving_average(points: DataFrame, size: int) -> DataFrame:
    """Add the ``moving_average`` of the last ``size`` points and the point count ``n_window``."""
    if size < 1:
        raise ValueError(f"size must be at least 1, got {size}")

    def build_rolling_columns(window: WindowSpec) -> dict[str, Column]:
        rolling_window = window.rowsBetween(1 - size, 0)
        return {
            "n_window": count("*").over(rolling_window),
            "_sum": F.sum("reading").over(rolling_window),
        }

    return (
        with_lookback_columns(points, size - 1, build_rolling_columns)
        .withColumn("moving_average", col("_sum") / col("n_window"))
        .drop("_sum")
    )


def compute_jumps(points: DataFrame) -> DataFrame:
    """Add ``jump``, the reading delta since ``previous_tick``, and drop each series' first point."""

    def build_delta_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_tick": lag("tick").over(window),
            "jump": col("reading").cast("bigint") - lag("reading").over(window),
        }

    return with_lookback_columns(points, 1, build_delta_columns).filter(
        col("previous_tick").isNotNull()
    )


def constant_runs(points: DataFrame, min_points: int = 2) -> DataFrame:
    """Find maximal runs of at least ``min_points`` consecutive points with the same reading.

    Runs are detected per block. Only a block's first and last runs can cross a block boundary.
    """

    def point_to_run(point: Column) -> Column:
        return _make_run_struct(
            point.tick, point.tick, lit(1), point.reading, lit(True), lit(True)
        )

    def is_open(run: Column) -> Column:
        return run.open_start | run.open_end

    def find_block_runs(block: Column) -> Column:
        runs = _merge_adjacent_runs(F.transform(block, point_to_run))
        return F.filter(runs, lambda run: is_open(run) | (run.n_points >= min_points))

    transform = GroupTransform(find_block_runs, is_open, stitch=_merge_adjacent_runs)
    runs = flat_map_groups(
        points, ["series_name"], "tick", tick_to_period(BLOCK_TICKS), transform
    )
    return runs.filter(col("n_points") >= min_points).drop("open_start", "open_end")


def audit_arrivals(readings: DataFrame, arrival: str = "seq") -> DataFrame:
    """Report total, overwritten and late row counts, maximum lateness and largest gap per series.

    Lateness is how far a row's tick lags the highest tick that arrived before it. Rows are split
    into blocks by arrival, each seeded with the high-water mark of the series' earlier blocks.
    """
    block = shiftright(arrival, ARRIVAL_BLOCK_BITS).alias("_block")
    valid_readings = readings.filter(all_not_null(*POINT)).select(
        "series_name", "tick", arrival, block
    )
    high_water_marks = (
        valid_readings.groupBy("series_name", "_block")
        .agg(F.max("tick").alias("tick"))
        .withColumn(
            "tick",
            F.max("tick").over(preceding_rows_window(["series_name"], ["_block"])),
        )
    )
    block_window = Window.partitionBy("series_name", "_block").orderBy(
        asc_nulls_first(arrival)
    )
    tick = col("tick").cast("bigint")
    tick_stats = (
        valid_readings.unionByName(high_water_marks, allowMissingColumns=True)
        .withColumn("lateness", F.max("tick").over(block_window) - tick)
        .filter(all_not_null(arrival))
        .groupBy("series_name", "tick")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("lateness") > 0).alias("n_late"),
            F.max("lateness").alias("lateness"),
        )
    )
    return (
        with_lookback_columns(
            tick_stats, 1, lambda window: {"gap": tick - lag("tick").over(window)}
        )
        .groupBy("series_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (F.sum("n_rows") - count("*")).alias("n_overwritten"),
            F.sum("n_late").alias("n_late"),
            F.max("lateness").alias("max_lateness"),
            coalesce(F.max("gap"), lit(0)).alias("max_gap"),
        )
    )


def resample_hourly(points: DataFrame) -> DataFrame:
    """Resample each series to one row per ``hour_no``, from its first to its last point.

    Readings are forward-filled. ``mean_reading`` is the time-weighted mean within the hour, and
    ``last_reading`` is the value at the end of the hour. Points are aggregated by hour first, and
    32-bit ticks span at most 1.2 million hours; long gaps are filled across multiple tasks.
    """
    hour_start = col("hour_no").cast("bigint") * TICKS_PER_HOUR
    hour_window = Window.partitionBy("series_name", "hour_no").orderBy("tick")
    duration = coalesce(
        lead("tick").over(hour_window), hour_start + TICKS_PER_HOUR
    ) - col("tick")
    series_window = Window.partitionBy("series_name").orderBy("hour_no")
    previous_reading = lag("last_reading").over(series_window)
    weighted_mean = coalesce(
        (col("area") + previous_reading * col("lead_in")) / TICKS_PER_HOUR,
        col("area") / (TICKS_PER_HOUR - col("lead_in")),
    )
    hourly_stats = (
        points.withColumn("hour_no", tick_to_period(TICKS_PER_HOUR))
        .withColumn("area", duration * col("reading"))
        .groupBy("series_name", "hour_no")
        .agg(
            count("*").alias("n_points"),
            max_by("reading", "tick").alias("last_reading"),
            F.sum("area").alias("area"),
            (F.min("tick") - hour_start).alias("lead_in"),
        )
        .withColumn("mean", weighted_mean)
        .withColumn(
            "until", coalesce(lead("hour_no").over(series_window) - 1, "hour_no")
        )
    )
    is_gap = col("hour") > col("hour_no")
    return explode_range(
        hourly_stats, col("hour_no"), col("until"), "hour", spread=True
    ).select(
        "series_name",
        col("hour").alias("hour_no"),
        when(is_gap, 0).otherwise(col("n_points")).alias("n_points"),
        "last_reading",
        when(is_gap, col("last_reading")).otherwise(col("mean")).alias("mean_reading"),
    )


def compute_quartiles(points: DataFrame) -> DataFrame:
    """Compute each series' ``n_points`` and exact quartiles using the nearest-rank method."""
    n_equal = count("*").alias("n_equal")
    counts = materialize(points.groupBy("series_name", "reading").agg(n_equal))
    series_sizes = counts.groupBy("series_name").agg(F.sum("n_equal").alias("n_points"))
    prefix_sums = aggregate_before(
        counts, ["series_name"], ["reading"], "sum", "n_equal", "n_lower"
    )
    cumulative_count = coalesce("n_lower", lit(0)) + col("n_equal")
    quartile_exprs = (
        F.min(
            when(4 * cumulative_count >= quartile * col("n_points"), col("reading"))
        ).alias(name)
        for quartile, name in enumerate(
            ["lower_quartile", "median_reading", "upper_quartile"], 1
        )
    )
    return (
        balanced_join(
            prefix_sums,
            series_sizes,
            "series_name",
            right_is_unique=True,
            skew_like=counts,
        )
        .groupBy("series_name", "n_points")
        .agg(*quartile_exprs)
    )


def fit_trends(points: DataFrame, horizon: int) -> DataFrame:
    """Fit a least-squares line to each series of two or more points.

    Returns ``n_points``, the ``slope`` per tick and the ``forecast`` for ``horizon`` ticks after
    the last point. The sums are exact, so the fit is independent of partitioning and does not
    lose precision for readings near the 32-bit limits.
    """
    x = col("tick").cast("bigint")
    y = col("reading").cast("bigint")
    terms = {"x": x, "y": y, "xx": x * x, "xy": x * y}
    sums = points.groupBy("series_name").agg(
        count("*").alias("n_points"),
        F.max(x).alias("last"),
        *(
            F.sum(term.cast("decimal(19,0)")).alias(name)
            for name, term in terms.items()
        ),
    )
    n = sums.n_points
    covariance = (n * sums.xy - sums.x * sums.y).cast("double")
    variance = (n * sums.xx - sums.x * sums.x).cast("double")
    scaled_x_offset = (n * (sums.last + horizon) - sums.x).cast("double")
    slope = covariance / variance
    forecast = (sums.y.cast("double") + slope * scaled_x_offset) / n
    return sums.filter(n >= 2).select(
        "series_name", "n_points", slope.alias("slope"), forecast.alias("forecast")
    )


def _make_run_struct(
    first: Column,
    last: Column,
    size: Column,
    reading: Column,
    open_start: Column,
    open_end: Column,
) -> Column:
    return struct(
        first.alias("first_tick"),
        last.alias("last_tick"),
        size.cast("bigint").alias("n_points"),
        reading.alias("reading"),
        open_start.alias("open_start"),
        open_end.alias("open_end"),
    )


def _merge_adjacent_runs(ordered_runs: Column) -> Column:
    """Merge adjacent runs that share an open boundary and the same reading, in linear time."""

    def merge(runs: Column) -> Column:
        max_index = F.size(runs) - 1

        def is_run_start(index: Column) -> Column:
            previous = get(runs, index - 1)
            current = get(runs, index)
            is_continuation = (
                previous.open_end
                & current.open_start
                & (previous.reading == current.reading)
            )
            return ~is_continuation.eqNullSafe(True)

        def merge_range(start: Column, end: Column) -> Column:
            size = sum_of(F.slice(runs, start + 1, end - start + 1).n_points)
            first_run, last_run = runs[start], runs[end]
            open_ends = start == 0, end == max_index
            return _make_run_struct(
                first_run.first_tick,
                last_run.last_tick,
                size,
                first_run.reading,
                *open_ends,
            )

        indexes = sequence(lit(0), max_index)
        start_indexes = F.filter(indexes, is_run_start)
        end_indexes = F.filter(indexes, lambda index: is_run_start(index + 1))
        return zip_with(start_indexes, end_indexes, merge_range)

    # Binding the array to a lambda variable evaluates it once instead of once per element.
    return F.transform(array(ordered_runs), merge)[0]
