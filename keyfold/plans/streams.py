"""Queries that replay full tables through the streaming jobs, restarting between batches."""

from pyspark.sql import DataFrame, SparkSession

from keyfold.jobs.reach import REACH
from keyfold.plans import products as product_plans
from keyfold.plans import rankings as ranking_plans
from keyfold.plans import shared_sql as sql
from keyfold.sources.feeds import PURCHASES, read_table
from keyfold.streaming import enrichment, products, series, top_lists
from keyfold.streaming.replay import replay_lines, replay_tables


def stream_top_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final top ten distinct running totals, including all tied keys."""
    store = replay_tables(spark, data_dir, ["tallies"], top_lists.track_top_totals)
    return store.read(top_lists.TOP_TOTALS)


STREAM_TOP_TOTALS_SQL = ranking_plans.TOP_N_TOTALS_WITH_TIES_SQL


def stream_top_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final top ten distinct weights, each with its latest cat name and tie count."""
    store = replay_tables(spark, data_dir, ["cat_weights"], top_lists.track_top_weights)
    return store.read(top_lists.TOP_WEIGHTS)


STREAM_TOP_WEIGHTS_SQL = """
SELECT row_number() OVER (ORDER BY weight DESC) AS rank_no, weight, count(*) AS n_tied,
       max(seq) AS seq, arg_max_null(cat_name, seq) AS cat_name
FROM cat_weights WHERE weight IS NOT NULL GROUP BY weight QUALIFY rank_no <= 10
"""


def stream_hourly_top_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten series by peak reading per hour, after all late data has arrived."""
    store = replay_tables(
        spark, data_dir, ["readings"], top_lists.track_hourly_peaks, order="seq"
    )
    return store.read(top_lists.HOURLY_PEAKS)


STREAM_HOURLY_TOP_SERIES_SQL = """
SELECT hour_no, row_number() OVER (PARTITION BY hour_no ORDER BY peak DESC, series_name) AS rank_no,
       series_name, peak
FROM (
    SELECT floor(tick / 3600)::INTEGER AS hour_no, series_name, max(reading) AS peak FROM readings
    WHERE series_name IS NOT NULL AND tick IS NOT NULL AND reading IS NOT NULL GROUP BY ALL
)
QUALIFY rank_no <= 10
"""


def stream_secondary_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one time-ordered segment per series and day, after all corrections are applied."""
    store = replay_tables(
        spark, data_dir, ["readings"], series.track_segments, order="seq"
    )
    return series.format_segments(store.read(series.SEGMENTS))


STREAM_SECONDARY_SORT_SQL = f"""
SELECT series_name, floor(tick / 86400)::INTEGER AS day_no, count(*) AS n_points,
       string_agg(tick || ':' || reading, ',' ORDER BY tick) AS points
FROM {sql.POINTS} GROUP BY series_name, day_no
"""


def stream_latest_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final lookup table of each user's first and last location."""
    store = replay_tables(
        spark, data_dir, ["user_locations"], enrichment.track_user_locations
    )
    return store.read(enrichment.USER_LOOKUP)


STREAM_LATEST_LOCATION_SQL = """
SELECT user_id, arg_min_null(user_location, seq) AS first_location,
       arg_max_null(user_location, seq) AS last_location, max(seq) AS last_seq, count(*) AS n_rows
FROM user_locations WHERE user_id IS NOT NULL GROUP BY user_id
"""


def stream_enrich_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich valid purchase lines with the buyer's location and append them as they arrive."""
    users_df = read_table(spark, data_dir, "user_locations")
    store = replay_lines(
        read_table(spark, data_dir, PURCHASES.feed),
        lambda source, output_dir: enrichment.enrich_purchase_files(
            source, users_df, output_dir
        ),
    )
    return store.read(enrichment.ENRICHED)


STREAM_ENRICH_PURCHASES_SQL = f"""
SELECT transaction_id, product_id, user_id, quantity, price,
       coalesce(user_location, 'unknown') AS user_location
FROM {sql.NEW_PURCHASES} LEFT JOIN {sql.LAST_LOCATIONS} USING (user_id)
"""


def stream_join_late_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each purchase to its buyer's latest location as of two batches later."""
    tables = ["purchases", "user_locations"]
    store = replay_tables(spark, data_dir, tables, enrichment.settle_purchases)
    return enrichment.settle_remaining(spark, store.root)


STREAM_JOIN_LATE_USERS_SQL = sql.as_of_location_join_sql(grace=2)


def stream_product_buyer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the exact number of distinct buyers per product."""
    store = replay_tables(spark, data_dir, ["purchases"], products.track_buyer_counts)
    return store.read(products.BUYER_COUNTS)


STREAM_PRODUCT_BUYER_COUNT_SQL = product_plans.PRODUCT_BUYER_COUNT_SQL


def stream_product_location_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count distinct buyer locations per product from purchase and user streams."""
    tables = ["purchases", "user_locations"]
    return replay_tables(spark, data_dir, tables, products.track_location_counts).read(
        REACH
    )


STREAM_PRODUCT_LOCATION_COUNT_SQL = product_plans.PRODUCT_LOCATION_COUNT_SQL
