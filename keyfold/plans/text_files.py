"""Queries that read, validate and write the feeds as text files."""

from pyspark.sql import DataFrame, SparkSession

from keyfold.jobs import export, ingest, recovery
from keyfold.jobs.top_lists import KEY_TOTAL_LINE
from keyfold.operators.aggregates import totals_by_key
from keyfold.plans import shared_sql as sql
from keyfold.sources import feeds
from keyfold.sources.feeds import read_table, restore_feed_files, table_path
from keyfold.sources.scratch import make_scratch_folder
from keyfold.sources.text import number_lines, read_lines, with_position


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw purchase lines with their file names and line numbers."""
    lines_df = read_lines(spark, restore_feed_files(spark, data_dir, feeds.PURCHASES))
    return number_lines(with_position(lines_df)).select(
        "file_name", "line_no", "raw_line"
    )


SCAN_TEXT_LINES_SQL = """
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY seq) AS line_no, raw_line
FROM purchase_lines
"""


def scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the cat name and weight by field position, quarantining malformed lines."""
    layout = feeds.WEIGHTS.only("cat_name", "weight")
    [path] = restore_feed_files(spark, data_dir, layout)
    return ingest.load_table(spark, path, make_scratch_folder(spark), layout).select(
        *layout.names
    )


SCAN_DELIMITED_SQL = f"SELECT cat_name, weight FROM {sql.NEW_WEIGHTS}"


def scan_with_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load readings as typed, non-nullable columns plus file name, quarantining malformed lines."""
    [path] = restore_feed_files(spark, data_dir, feeds.READINGS)
    return ingest.load_table(spark, path, make_scratch_folder(spark), feeds.READINGS)


SCAN_WITH_SCHEMA_SQL = (
    f"SELECT file_name, series_name, tick, reading FROM {sql.NEW_READINGS}"
)


def load_purchases_with_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the purchase files into a typed table, quarantining malformed lines."""
    [path] = restore_feed_files(spark, data_dir, feeds.PURCHASES)
    return ingest.load_table(spark, path, make_scratch_folder(spark), feeds.PURCHASES)


LOAD_PURCHASES_WITH_SCHEMA_SQL = f"SELECT * FROM {sql.NEW_PURCHASES}"


def malformed_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines in any feed that fail strict validation, with file, line number and reason."""
    inputs = dict(
        zip(
            feeds.LAYOUTS,
            restore_feed_files(spark, data_dir, *feeds.LAYOUTS),
            strict=True,
        )
    )
    return ingest.audit_lines(spark, inputs, make_scratch_folder(spark))


MALFORMED_LINE_AUDIT_SQL = f"""
WITH checked AS (
    SELECT 'user_lines' AS feed, *, 2 AS needed, true AS parses FROM {sql.USER_FIELDS}
    UNION ALL
    SELECT 'purchase_lines', *, 5,
           {sql.integer_sql("f[4]")} IS NOT NULL AND {sql.decimal_sql("f[5]")} IS NOT NULL
    FROM {sql.PURCHASE_FIELDS}
    UNION ALL
    SELECT 'weight_lines', *, 3, {sql.integer_sql("f[3]")} IS NOT NULL FROM {sql.WEIGHT_FIELDS}
    UNION ALL
    SELECT 'tally_lines', *, 2, {sql.integer_sql("f[2]")} IS NOT NULL FROM {sql.TALLY_FIELDS}
    UNION ALL
    SELECT 'reading_lines', *, 3,
           {sql.integer_sql("f[2]")} IS NOT NULL AND {sql.integer_sql("f[3]")} IS NOT NULL
    FROM {sql.READING_FIELDS}
)
SELECT feed, file_name, row_number() OVER (PARTITION BY feed, file_name ORDER BY seq) AS line_no,
       CASE WHEN len(f) < needed THEN 'missing_field'
            WHEN NOT parses THEN 'bad_number' END AS reason,
       raw_line
FROM checked QUALIFY reason IS NOT NULL
"""


def replay_quarantined_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined purchases that pass validation after their formatting is repaired."""
    [path], output_dir = restore_feed_files(
        spark, data_dir, feeds.PURCHASES
    ), make_scratch_folder(spark)
    ingest.audit_lines(spark, {feeds.PURCHASES: path}, output_dir)
    return recovery.recover_purchases(spark, output_dir)


REPLAY_QUARANTINED_PURCHASES_SQL = rf"""
WITH quarantined AS (
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY seq) AS line_no,
           if(contains(raw_line, chr(9)), raw_line, replace(raw_line, ';', chr(9))) AS raw_line
    FROM {sql.PURCHASE_FIELDS}
    QUALIFY {sql.integer_sql("f[4]")} IS NULL OR {sql.decimal_sql("f[5]")} IS NULL
)
SELECT file_name, line_no, f[1] AS transaction_id, f[2] AS product_id, f[3] AS user_id,
       {sql.integer_sql("regexp_replace(trim(f[4], ' '), '[.]0$', '')")} AS quantity,
       {sql.decimal_sql("replace(f[5], ',', '.')")} AS price
FROM {sql.fields_sql("quarantined", chr(9))} WHERE quantity IS NOT NULL AND price IS NOT NULL
"""


def export_tallies_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tallies as ``key,amount`` lines partitioned by batch, then read them back."""
    input_path = table_path(data_dir, "tallies")
    return export.export_table(
        spark, input_path, make_scratch_folder(spark), feeds.TALLIES, "batch_no"
    )


EXPORT_TALLIES_TEXT_SQL = r"""
SELECT batch_no, tally_key || ',' || amount AS raw_line FROM tallies
WHERE amount IS NOT NULL AND NOT regexp_matches(tally_key, '[,\r\n\x{FEFF}]')
"""


def sink_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-key totals as ``total--key`` report lines, then read them back."""
    totals_df = totals_by_key(
        read_table(spark, data_dir, "tallies"), ["tally_key"], "amount"
    )
    return export.publish_lines(totals_df, KEY_TOTAL_LINE, make_scratch_folder(spark))


SINK_TEXT_LINES_SQL = rf"""
SELECT total || '--' || tally_key AS raw_line FROM {sql.TOTALS}
WHERE NOT regexp_matches(tally_key, '[\r\n\x{{FEFF}}]')
"""
