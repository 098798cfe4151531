"""Incrementally update stored tables from new text files without rereading processed files.

The ``start_*`` functions initialize a table from historical records; otherwise it starts empty.
Each ``update_*`` run processes new files exactly once, writes only the affected rows, and returns
the full table. The initial version remains readable for comparison.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from keyfold.jobs import reach
from keyfold.jobs.runner import apply_new_files, initialize_table
from keyfold.operators.aggregates import totals_by_key
from keyfold.operators.joins import fill_defaults
from keyfold.operators.products import UNKNOWN, get_last_locations
from keyfold.operators.series import deduplicate_readings
from keyfold.sources.feeds import PURCHASE_PAIRS, READINGS, TALLIES, USERS
from keyfold.sources.store import Draft, Store, Table

LOCATIONS = Table("locations", "user_id string, user_location string", key=("user_id",))
TOTALS = Table("totals", "tally_key string, total bigint", key=("tally_key",))
POINTS = Table(
    "points", "series_name string, tick int, reading int", key=("series_name", "tick")
)


def start_locations(users: DataFrame, output: str) -> Store:
    """Initialize the current locations table from user records, ordered by ``seq``."""
    store = Store(users.sparkSession, output)
    return initialize_table(
        store, "locations", lambda d: d.add(LOCATIONS, get_last_locations(users))
    )


def update_locations(
    spark: SparkSession,
    users: str,
    output: str,
    *,
    strict: bool = False,
    max_files: int | None = None,
) -> DataFrame:
    """Upsert each user's latest record from new files into the current locations table."""

    def merge(draft: Draft, records: DataFrame) -> None:
        draft.add(LOCATIONS, get_last_locations(records, "position"))

    store = Store(spark, output)
    options = {
        "strict": strict,
        "max_files": max_files,
        "extras": {USERS: ["position"]},
    }
    apply_new_files(store, "locations", {USERS: users}, merge, **options)
    return store.read(LOCATIONS)


def start_totals(tallies: DataFrame, output: str) -> Store:
    """Initialize the per-key totals table from tally records."""
    totals = totals_by_key(tallies, ["tally_key"], "amount")
    store = Store(tallies.sparkSession, output)
    return initialize_table(store, "totals", lambda d: d.add(TOTALS, totals))


def update_totals(
    spark: SparkSession,
    tallies: str,
    output: str,
    *,
    strict: bool = False,
    max_files: int | None = None,
) -> DataFrame:
    """Add the amounts in new tally files to the stored totals per key."""

    def merge(draft: Draft, records: DataFrame) -> None:
        draft.accumulate(
            TOTALS, totals_by_key(records, ["tally_key"], "amount"), "total"
        )

    store = Store(spark, output)
    apply_new_files(
        store, "totals", {TALLIES: tallies}, merge, strict=strict, max_files=max_files
    )
    return store.read(TOTALS)


def start_series(readings: DataFrame, output: str) -> Store:
    """Initialize the time series table from readings, ordered by ``seq``."""
    store = Store(readings.sparkSession, output)
    return initialize_table(
        store, "series", lambda d: d.add(POINTS, deduplicate_readings(readings))
    )


def update_series(
    spark: SparkSession,
    readings: str,
    output: str,
    *,
    strict: bool = False,
    max_files: int | None = None,
) -> DataFrame:
    """Upsert new, late and corrected readings; each stored file is sorted by series and tick."""

    def merge(draft: Draft, records: DataFrame) -> None:
        draft.add(POINTS, deduplicate_readings(records, "position"))

    store = Store(spark, output)
    options = {
        "strict": strict,
        "max_files": max_files,
        "extras": {READINGS: ["position"]},
    }
    apply_new_files(store, "series", {READINGS: readings}, merge, **options)
    return store.read(POINTS)


def start_product_locations(
    users: DataFrame, purchases: DataFrame, output: str
) -> Store:
    """Initialize each product's count of current buyer locations from users and purchases."""

    def write(draft: Draft) -> None:
        update = reach.ReachUpdate(draft, purchases)
        draft.add(LOCATIONS, get_last_locations(users))
        update.finish(LOCATIONS)

    return initialize_table(
        Store(users.sparkSession, output), "product_locations", write
    )


def update_product_locations(
    spark: SparkSession,
    users: str,
    purchases: str,
    output: str,
    *,
    strict: bool = False,
    max_files: int | None = None,
) -> DataFrame:
    """Update each product's buyer location count; location changes also apply to past purchases."""

    def merge(draft: Draft, users_df: DataFrame, purchases_df: DataFrame) -> None:
        update = reach.ReachUpdate(draft, purchases_df)
        upserts = draft.add(LOCATIONS, get_last_locations(users_df, "position"))
        changes = _get_location_changes(
            store.with_stored(LOCATIONS, upserts, "user_location", "origin")
        )
        update.finish(LOCATIONS, draft.stage(changes))

    store = Store(spark, output)
    inputs = {USERS: users, PURCHASE_PAIRS: purchases}
    options = {
        "strict": strict,
        "max_files": max_files,
        "extras": {USERS: ["position"]},
    }
    apply_new_files(store, "product_locations", inputs, merge, **options)
    return store.read(reach.REACH)


def _get_location_changes(upserts: DataFrame) -> DataFrame:
    """Emit two rows per location change: ``sign`` -1 for the old location and 1 for the new one."""
    retraction = struct(col("origin").alias("user_location"), lit(-1).alias("sign"))
    insertion = struct("user_location", lit(1).alias("sign"))
    return (
        fill_defaults(upserts, {"origin": UNKNOWN})
        .filter(col("origin") != col("user_location"))
        .select("user_id", inline(array(retraction, insertion)))
    )
