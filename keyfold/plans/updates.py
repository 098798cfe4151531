"""Queries that initialize tables from historical records and merge in new files over two runs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from keyfold.jobs import incremental, ledger
from keyfold.jobs.reach import REACH
from keyfold.plans import shared_sql as sql
from keyfold.sources import feeds
from keyfold.sources.feeds import (
    read_purchases_and_users,
    read_table,
    restore_feed_files,
)
from keyfold.sources.layouts import Layout
from keyfold.sources.scratch import make_scratch_folder
from keyfold.sources.store import Store, Table
from keyfold.sources.text import list_files


def upsert_user_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new user files and return each user's current and previous location."""
    users_df = read_table(spark, data_dir, "user_locations")
    start = incremental.start_locations(users_df, make_scratch_folder(spark))
    end = _run_incremental_updates(
        start, data_dir, incremental.update_locations, feeds.USERS
    )
    return _compare_versions(
        start, end, incremental.LOCATIONS, "user_location", "previous_location"
    )


UPSERT_USER_LOCATIONS_SQL = f"""
SELECT user_id, coalesce(arrived.user_location, held.user_location) AS user_location,
       held.user_location AS previous_location,
       CASE WHEN held.user_id IS NULL THEN 'inserted'
            WHEN arrived.user_id IS NULL OR arrived.user_location = held.user_location
                THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM {sql.LAST_LOCATIONS} held
FULL JOIN {sql.user_location_sql(sql.NEW_USERS)} arrived USING (user_id)
"""


def merge_key_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's total before and after merging the new tally files."""
    start = incremental.start_totals(
        read_table(spark, data_dir, "tallies"), make_scratch_folder(spark)
    )
    end = _run_incremental_updates(
        start, data_dir, incremental.update_totals, feeds.TALLIES
    )
    diff_df = _compare_versions(
        start, end, incremental.TOTALS, "total", "previous_total"
    )
    return diff_df.select("tally_key", "previous_total", "total")


MERGE_KEY_TOTALS_SQL = f"""
SELECT tally_key, held.total AS previous_total,
       coalesce(held.total, 0) + coalesce(arrived.total, 0) AS total
FROM {sql.TOTALS} held FULL JOIN {sql.totals_sql(sql.NEW_TALLIES)} arrived USING (tally_key)
"""


def merge_series_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new reading files and label each point as inserted, updated or unchanged."""
    start = incremental.start_series(
        read_table(spark, data_dir, "readings"), make_scratch_folder(spark)
    )
    end = _run_incremental_updates(
        start, data_dir, incremental.update_series, feeds.READINGS
    )
    return _compare_versions(
        start, end, incremental.POINTS, "reading", "previous"
    ).drop("previous")


MERGE_SERIES_UPDATES_SQL = f"""
SELECT series_name, tick, coalesce(arrived.reading, held.reading) AS reading,
       CASE WHEN held.reading IS NULL THEN 'inserted'
            WHEN arrived.reading <> held.reading THEN 'updated' ELSE 'unchanged' END AS outcome
FROM {sql.POINTS} held
FULL JOIN {sql.points_sql(sql.NEW_READINGS)} arrived USING (series_name, tick)
"""


def refresh_product_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct buyer locations per product before and after purchase and user updates."""
    purchases_df, users_df = read_purchases_and_users(spark, data_dir)
    start = incremental.start_product_locations(
        users_df, purchases_df, make_scratch_folder(spark)
    )
    update_fn = incremental.update_product_locations
    end = _run_incremental_updates(
        start, data_dir, update_fn, feeds.USERS, feeds.PURCHASES
    )
    diff_df = _compare_versions(
        start, end, REACH, "n_locations", "previous_n_locations"
    )
    return diff_df.fillna(0).select("product_id", "previous_n_locations", "n_locations")


REFRESH_PRODUCT_LOCATIONS_SQL = f"""
WITH bought AS (
    SELECT product_id, user_id, true AS is_old FROM purchases WHERE product_id IS NOT NULL
    UNION ALL
    SELECT product_id, user_id, false FROM {sql.NEW_PURCHASE_PAIRS}
)
SELECT product_id,
       count(DISTINCT coalesce(held.user_location, 'unknown')) FILTER (is_old)
           AS previous_n_locations,
       count(DISTINCT coalesce(arrived.user_location, held.user_location, 'unknown')) AS n_locations
FROM bought
LEFT JOIN {sql.LAST_LOCATIONS} held USING (user_id)
LEFT JOIN {sql.user_location_sql(sql.NEW_USERS)} arrived USING (user_id)
GROUP BY product_id
"""


def apply_purchase_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply new, duplicate and corrected transactions; return sales deltas by product and batch."""
    purchases_df = read_table(spark, data_dir, "purchases")
    output_dir = make_scratch_folder(spark)
    first_run_limit = max(purchases_df.select("batch_no").distinct().count() // 2, 1)
    ledger.apply_corrections(purchases_df, output_dir, max_batches=first_run_limit)
    return ledger.apply_corrections(purchases_df, output_dir)


APPLY_PURCHASE_CORRECTIONS_SQL = """
WITH versions AS (
    SELECT *, lead(batch_no) OVER (PARTITION BY transaction_id ORDER BY batch_no) AS replaced_in
    FROM (
        FROM purchases
        WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY transaction_id, batch_no ORDER BY quantity DESC, product_id
        ) = 1
    )
), changes AS (
    SELECT product_id, batch_no, sum(sign) AS n_change, sum(sign * quantity) AS units_change
    FROM (
        SELECT product_id, batch_no, quantity, 1::BIGINT AS sign FROM versions
        UNION ALL
        SELECT product_id, replaced_in, quantity, -1 FROM versions WHERE replaced_in IS NOT NULL
    )
    GROUP BY ALL HAVING n_change <> 0 OR units_change <> 0
)
SELECT product_id, batch_no, (sum(n_change) OVER so_far)::BIGINT AS n_transactions,
       (sum(units_change) OVER so_far)::BIGINT AS units, units_change::BIGINT AS units_change
FROM changes WINDOW so_far AS (PARTITION BY product_id ORDER BY batch_no)
"""


def _run_incremental_updates(
    start: Store, data_dir: str, update_fn: Callable[..., DataFrame], *layouts: Layout
) -> DataFrame:
    """Run ``update_fn`` on the first half of the files, then again on the remaining files."""
    spark = start.spark
    paths = restore_feed_files(spark, data_dir, *layouts)
    first_run_limit = max(len(list_files(spark, paths[0])) // 2, 1)
    update_fn(spark, *paths, start.root, max_files=first_run_limit)
    return update_fn(spark, *paths, start.root)


def _compare_versions(
    start: Store, end: DataFrame, table: Table, value_col: str, prev_col: str
) -> DataFrame:
    """Add the initial value of ``value_col`` and the update ``outcome`` to the final rows."""
    initial_df = (
        start.read(table)
        .withColumnRenamed(value_col, prev_col)
        .withColumn("held", lit(True))
    )
    outcome = (
        when(col("held").isNull(), "inserted")
        .when(col(value_col).eqNullSafe(col(prev_col)), "unchanged")
        .otherwise("updated")
    )
    return (
        end.join(initial_df, list(table.key), "left")
        .withColumn("outcome", outcome)
        .drop("held")
    )
