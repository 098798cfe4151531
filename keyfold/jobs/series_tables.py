"""Time series preprocessing jobs: resampling and spike removal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from keyfold.jobs.tables import publish_table
from keyfold.operators import series
from keyfold.operators.joins import balanced_join
from keyfold.sources.feeds import READINGS
from keyfold.sources.store import Store, Table

VALID_POINTS = Table("points", READINGS.schema)
SPIKES = Table("quarantine", READINGS.schema)
SPIKE_REPORT = Table(
    "result",
    "series_name string, n_points bigint, lower_quartile int, median_reading int, "
    "upper_quartile int, n_spikes bigint, min_kept int, max_kept int",
)


def resample_series(readings: DataFrame, output: str) -> DataFrame:
    """Resample each series hourly, with time weighting and gap filling, and publish the result."""
    hourly = series.resample_hourly(series.deduplicate_readings(readings))
    return publish_table(hourly, output, "resample_series")


def remove_spikes(readings: DataFrame, output: str, *, spreads: int = 3) -> DataFrame:
    """Write the non-spike readings, sorted by series and time, and return a per-series report.

    A spike is more than ``spreads`` interquartile ranges (IQR) outside its series' quartiles.
    A series with an IQR of zero has no spikes. Spikes are written to the quarantine table.
    """
    store = Store(readings.sparkSession, output)
    with store.commit({"job": "remove_spikes"}, fresh=True) as draft:
        points = draft.stage(series.deduplicate_readings(readings))
        quartiles = draft.stage(series.compute_quartiles(points))
        q1, q3 = (col(f"{side}_quartile").cast("bigint") for side in ("lower", "upper"))
        margin = spreads * (q3 - q1)
        is_valid = (q1 == q3) | col("reading").between(q1 - margin, q3 + margin)
        joined = balanced_join(points, quartiles, "series_name", right_is_unique=True)

        valid_points = (
            joined.filter(is_valid).select(series.POINT).orderBy("series_name", "tick")
        )
        draft.meanwhile(draft.add, VALID_POINTS, valid_points)
        draft.meanwhile(draft.add, SPIKES, joined.filter(~is_valid))
        report = joined.groupBy(quartiles.columns).agg(
            count_if(~is_valid).alias("n_spikes"),
            F.min(when(is_valid, col("reading"))).alias("min_kept"),
            F.max(when(is_valid, col("reading"))).alias("max_kept"),
        )
        draft.add(SPIKE_REPORT, report)
    return store.read(SPIKE_REPORT)
