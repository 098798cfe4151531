"""Sort files of ``name,tick,reading`` lines by time and write one line per series."""

from pyspark.sql import DataFrame, SparkSession

from keyfold.functions.text import format_line
from keyfold.jobs.runner import run_report
from keyfold.operators import series
from keyfold.sources.feeds import READINGS
from keyfold.sources.store import Draft, Table

SERIES_LINE = "{series_name},{points}"

SERIES = Table("result", "series_name string, n_points bigint, points string")


def report_sorted_series(
    spark: SparkSession, readings: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Write each series as one time-ordered line, keeping the last input record per tick."""

    def write_report(draft: Draft, readings_df: DataFrame) -> None:
        points = series.deduplicate_readings(readings_df, "position")
        stored = draft.add(SERIES, series.format_series(points))
        stored.select(format_line(SERIES_LINE)).write.text(draft.path("report"))

    inputs = {READINGS: readings}
    extras = {READINGS: ["position"]}
    store = run_report(
        spark,
        "sorted_series",
        inputs,
        output,
        write_report,
        strict=strict,
        extras=extras,
    )
    return store.read(SERIES)
