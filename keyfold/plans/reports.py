"""File-to-file report jobs, run on text files restored from the archived feed lines."""

from pyspark.sql import DataFrame, SparkSession

from keyfold.jobs import product_reports, series_report, top_lists
from keyfold.plans import shared_sql as sql
from keyfold.sources.feeds import (
    PURCHASES,
    READINGS,
    TALLIES,
    USERS,
    WEIGHTS,
    restore_feed_files,
)
from keyfold.sources.scratch import make_scratch_folder


def top_weights_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten distinct weights in the weight files, each with its latest name."""
    [weights] = restore_feed_files(spark, data_dir, WEIGHTS)
    return top_lists.report_top_weights(spark, weights, make_scratch_folder(spark))


TOP_WEIGHTS_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY weight) AS line_no, weight, cat_name,
       weight || '---' || cat_name AS report_line
FROM (
    SELECT weight, arg_max(cat_name, seq) AS cat_name FROM {sql.NEW_WEIGHTS}
    GROUP BY weight ORDER BY weight DESC LIMIT 10
)
"""


def top_records_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten distinct weights, both with one full record and with all tied records."""
    [weights] = restore_feed_files(spark, data_dir, WEIGHTS)
    return top_lists.report_top_records(spark, weights, make_scratch_folder(spark))


TOP_RECORDS_REPORT_SQL = f"""
WITH best AS (
    SELECT weight, list(array_to_string(f, ',') ORDER BY seq) AS records FROM {sql.NEW_WEIGHTS}
    GROUP BY weight ORDER BY weight DESC LIMIT 10
), listed AS (
    SELECT 'one_per_weight' AS listing, row_number() OVER (ORDER BY weight) AS line_no, weight,
           records[-1] AS record_text
    FROM best
    UNION ALL
    SELECT 'all_ties', row_number() OVER (ORDER BY weight DESC), weight,
           array_to_string(records, ',')
    FROM best
)
SELECT *, weight || ' \t ' || record_text AS report_line FROM listed
"""


def top_name_totals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten distinct per-name weight totals, both with one name and with all ties."""
    [weights] = restore_feed_files(spark, data_dir, WEIGHTS)
    return top_lists.report_top_name_totals(spark, weights, make_scratch_folder(spark))


TOP_NAME_TOTALS_REPORT_SQL = f"""
WITH best AS (
    SELECT total, min(cat_name) AS smallest, string_agg(cat_name, ',' ORDER BY cat_name) AS tied
    FROM (SELECT cat_name, sum(weight)::BIGINT AS total FROM {sql.NEW_WEIGHTS} GROUP BY cat_name)
    GROUP BY total ORDER BY total DESC LIMIT 10
)
SELECT 'one_per_total' AS listing, row_number() OVER (ORDER BY total) AS line_no, total,
       smallest AS cat_names, 'finaltop10 ' || total || ' \t ' || smallest || ' ' AS report_line
FROM best
UNION ALL
SELECT 'all_ties', row_number() OVER (ORDER BY total DESC), total, tied, total || ' \t ' || tied
FROM best
"""


def top_distinct_totals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten distinct totals in the tally files, each with its smallest key."""
    [tallies] = restore_feed_files(spark, data_dir, TALLIES)
    return top_lists.report_top_distinct_totals(
        spark, tallies, make_scratch_folder(spark)
    )


TOP_DISTINCT_TOTALS_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY total) AS line_no, total, tally_key,
       total || '--' || tally_key AS report_line
FROM (
    SELECT total, min(tally_key) AS tally_key FROM {sql.totals_sql(sql.NEW_TALLIES)}
    GROUP BY total ORDER BY total DESC LIMIT 10
)
"""


def top_five_totals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five keys with the highest totals in the tally files."""
    [tallies] = restore_feed_files(spark, data_dir, TALLIES)
    return top_lists.report_top_keys(spark, tallies, make_scratch_folder(spark))


TOP_FIVE_TOTALS_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY total DESC, tally_key) AS line_no, total, tally_key,
       total || '--' || tally_key AS report_line
FROM {sql.totals_sql(sql.NEW_TALLIES)} QUALIFY line_no <= 5
"""


def product_location_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the buyer location count per product, treating unmatched buyers as ``unknown``."""
    users, purchases = restore_feed_files(spark, data_dir, USERS, PURCHASES)
    return product_reports.report_location_counts(
        spark, users, purchases, make_scratch_folder(spark)
    )


PRODUCT_LOCATION_COUNT_REPORT_SQL = f"""
SELECT product_id, count(DISTINCT coalesce(user_location, 'unknown')) AS n_locations,
       product_id || ',' || n_locations AS report_line
FROM {sql.NEW_PURCHASE_PAIRS} LEFT JOIN {sql.NEW_USERS} USING (user_id) GROUP BY product_id
"""


def product_location_set_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distinct buyer locations per product, using each user's latest record."""
    users, purchases = restore_feed_files(spark, data_dir, USERS, PURCHASES)
    return product_reports.report_location_sets(
        spark, users, purchases, make_scratch_folder(spark)
    )


PRODUCT_LOCATION_SET_REPORT_SQL = f"""
SELECT product_id, string_agg(place, ', ' ORDER BY place) AS locations, count(*) AS n_locations,
       product_id || ', [' || locations || ']' AS report_line
FROM (
    SELECT DISTINCT product_id, coalesce(user_location, 'unknown') AS place
    FROM {sql.NEW_PURCHASE_PAIRS} LEFT JOIN {sql.user_location_sql(sql.NEW_USERS)} USING (user_id)
)
GROUP BY product_id
"""


def product_buyer_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact number of distinct buyers per product in the purchase files."""
    [purchases] = restore_feed_files(spark, data_dir, PURCHASES)
    return product_reports.report_buyer_counts(
        spark, purchases, make_scratch_folder(spark)
    )


PRODUCT_BUYER_COUNT_REPORT_SQL = f"""
SELECT product_id, count(DISTINCT user_id) AS n_buyers,
       product_id || ', ' || n_buyers AS report_line
FROM {sql.NEW_PURCHASE_PAIRS} GROUP BY product_id
"""


def product_known_location_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the location count per product for matched buyers, using fully validated lines."""
    users, purchases = restore_feed_files(spark, data_dir, USERS, PURCHASES)
    return product_reports.report_known_locations(
        spark, users, purchases, make_scratch_folder(spark)
    )


PRODUCT_KNOWN_LOCATION_REPORT_SQL = f"""
SELECT product_id, count(DISTINCT user_location) AS n_locations
FROM {sql.NEW_PURCHASES} JOIN {sql.NEW_USERS} USING (user_id) GROUP BY product_id
"""


def secondary_sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series in the reading files as one line of points sorted by time."""
    [readings] = restore_feed_files(spark, data_dir, READINGS)
    return series_report.report_sorted_series(
        spark, readings, make_scratch_folder(spark)
    )


SECONDARY_SORT_REPORT_SQL = f"""
SELECT series_name, count(*) AS n_points,
       string_agg(tick || ':' || reading, ',' ORDER BY tick) AS points
FROM {sql.points_sql(sql.NEW_READINGS)} GROUP BY series_name
"""
