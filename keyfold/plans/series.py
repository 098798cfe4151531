"""Time series queries over deduplicated gauge readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc

from keyfold.jobs import series_tables
from keyfold.jobs.tables import publish_table
from keyfold.operators import series
from keyfold.operators.ranking import top_rows
from keyfold.plans import shared_sql as sql
from keyfold.sources.feeds import read_table
from keyfold.sources.scratch import make_scratch_folder


def secondary_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per series with its points concatenated in time order."""
    return series.format_series(_read_points(spark, data_dir))


SECONDARY_SORT_SQL = f"""
SELECT series_name, count(*) AS n_points,
       string_agg(tick || ':' || reading, ',' ORDER BY tick) AS points
FROM {sql.POINTS} GROUP BY series_name
"""


def secondary_sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the points within each series and write them sorted by series and time."""
    numbered_df = series.number_points(_read_points(spark, data_dir))
    output_df = numbered_df.select("series_name", "point_no", "tick", "reading")
    return publish_table(output_df, make_scratch_folder(spark), "sorted_points")


SECONDARY_SORT_ROWS_SQL = f"""
SELECT series_name, row_number() OVER (PARTITION BY series_name ORDER BY tick) AS point_no,
       tick, reading
FROM {sql.POINTS}
"""


def flat_map_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of two or more consecutive points with the same reading in each series."""
    return series.constant_runs(_read_points(spark, data_dir))


FLAT_MAP_GROUPS_SQL = f"""
SELECT series_name, min(tick) AS first_tick, max(tick) AS last_tick, count(*) AS n_points, reading
FROM (
    SELECT *, row_number() OVER (PARTITION BY series_name ORDER BY tick)
              - row_number() OVER (PARTITION BY series_name, reading ORDER BY tick) AS run
    FROM {sql.POINTS}
)
GROUP BY series_name, reading, run HAVING count(*) >= 2
"""


def series_latest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest points per series by event time (tick), not arrival order."""
    latest_df = top_rows(
        _read_points(spark, data_dir), 10, [desc("tick")], within=["series_name"]
    )
    return latest_df.select("series_name", "rank_no", "tick", "reading")


SERIES_LATEST_POINTS_SQL = f"""
SELECT series_name, row_number() OVER (PARTITION BY series_name ORDER BY tick DESC) AS rank_no,
       tick, reading
FROM {sql.POINTS} QUALIFY rank_no <= 10
"""


def series_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average over each point and up to nine preceding points."""
    return series.moving_average(_read_points(spark, data_dir), 10)


SERIES_MOVING_AVERAGE_SQL = f"""
SELECT *, count(*) OVER recent AS n_window, sum(reading) OVER recent / n_window AS moving_average
FROM {sql.POINTS}
WINDOW recent AS (PARTITION BY series_name ORDER BY tick ROWS 9 PRECEDING)
"""


def series_top_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' ten largest changes between consecutive points, by absolute value."""
    order_by = [F.abs("jump").desc(), asc("tick")]
    top_df = top_rows(
        series.compute_jumps(_read_points(spark, data_dir)),
        10,
        order_by,
        within=["series_name"],
    )
    return top_df.select("series_name", "rank_no", "previous_tick", "tick", "jump")


SERIES_TOP_JUMPS_SQL = f"""
SELECT series_name,
       row_number() OVER (PARTITION BY series_name ORDER BY abs(jump) DESC, tick) AS rank_no,
       previous_tick, tick, jump
FROM (
    SELECT series_name, tick, lag(tick) OVER in_time AS previous_tick,
           reading::BIGINT - lag(reading) OVER in_time AS jump
    FROM {sql.POINTS} WINDOW in_time AS (PARTITION BY series_name ORDER BY tick)
)
WHERE jump IS NOT NULL QUALIFY rank_no <= 10
"""


def series_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late arrivals, overwritten rows and the longest time gap for each series."""
    return series.audit_arrivals(read_table(spark, data_dir, "readings"))


SERIES_ARRIVAL_AUDIT_SQL = """
SELECT series_name, count(*) AS n_rows, count(*) - count(DISTINCT tick) AS n_overwritten,
       count(*) FILTER (lateness > 0) AS n_late, max(lateness) AS max_lateness,
       coalesce(max(gap), 0) AS max_gap
FROM (
    SELECT *, max(tick) OVER (PARTITION BY series_name ORDER BY seq) - tick::BIGINT AS lateness,
           tick::BIGINT - lag(tick) OVER (PARTITION BY series_name ORDER BY tick) AS gap
    FROM readings WHERE series_name IS NOT NULL AND tick IS NOT NULL AND reading IS NOT NULL
)
GROUP BY series_name
"""


def series_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each series' least-squares slope per day and forecast one day past its last point."""
    trends_df = series.fit_trends(
        _read_points(spark, data_dir), horizon=series.TICKS_PER_DAY
    )
    slope_per_day = (col("slope") * series.TICKS_PER_DAY).alias("slope_per_day")
    return trends_df.select("series_name", "n_points", slope_per_day, "forecast")


SERIES_TREND_FIT_SQL = f"""
SELECT series_name, count(*) AS n_points, regr_slope(reading, tick) * 86400 AS slope_per_day,
       avg(reading) + regr_slope(reading, tick) * (max(tick) - avg(tick) + 86400) AS forecast
FROM {sql.POINTS} GROUP BY series_name HAVING count(*) >= 2
"""


def series_hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to hourly time-weighted averages and write the result."""
    readings_df = read_table(spark, data_dir, "readings")
    return series_tables.resample_series(readings_df, make_scratch_folder(spark))


SERIES_HOURLY_RESAMPLE_SQL = f"""
WITH held AS (
    SELECT series_name, tick::BIGINT AS since, reading,
           coalesce(lead(tick) OVER (PARTITION BY series_name ORDER BY tick),
                    floor(tick / 3600)::BIGINT * 3600 + 3600) AS until
    FROM {sql.POINTS}
), by_hour AS (
    SELECT *, least(until, hour_no * 3600 + 3600) - greatest(since, hour_no * 3600) AS seconds
    FROM (
        SELECT *, unnest(range(floor(since / 3600)::BIGINT, ceil(until / 3600)::BIGINT)) AS hour_no
        FROM held
    )
)
SELECT series_name, hour_no::INTEGER AS hour_no,
       count(*) FILTER (since >= hour_no * 3600) AS n_points,
       arg_max(reading, since) AS last_reading,
       sum(reading * seconds) / sum(seconds) AS mean_reading
FROM by_hour GROUP BY series_name, hour_no
"""


def remove_series_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove IQR outliers and report each series' exact quartiles, spike count and inlier range."""
    return series_tables.remove_spikes(
        read_table(spark, data_dir, "readings"), make_scratch_folder(spark)
    )


REMOVE_SERIES_SPIKES_SQL = f"""
WITH quartiles AS (
    SELECT series_name, count(*) AS n_points,
           list(reading ORDER BY reading)[(count(*) + 3) // 4] AS lower_quartile,
           list(reading ORDER BY reading)[(count(*) + 1) // 2] AS median_reading,
           list(reading ORDER BY reading)[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM {sql.POINTS} GROUP BY series_name
), judged AS (
    SELECT *, 3 * (upper_quartile::BIGINT - lower_quartile) AS reach,
           reach > 0 AND reading NOT BETWEEN lower_quartile - reach AND upper_quartile + reach
               AS spike
    FROM {sql.POINTS} JOIN quartiles USING (series_name)
)
SELECT series_name, n_points, lower_quartile, median_reading, upper_quartile,
       count(*) FILTER (spike) AS n_spikes, min(reading) FILTER (NOT spike) AS min_kept,
       max(reading) FILTER (NOT spike) AS max_kept
FROM judged GROUP BY ALL
"""


def _read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.deduplicate_readings(read_table(spark, data_dir, "readings"))
