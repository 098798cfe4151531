"""Row-level transformations of records and raw lines. None of these queries requires a shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, array_join, col, get, posexplode, size

from keyfold.functions import arrays, text
from keyfold.operators.joins import fill_defaults, union_tagged
from keyfold.operators.products import DEFAULT_LOCATION, UNKNOWN
from keyfold.plans import shared_sql as sql
from keyfold.sources.feeds import PURCHASES, TALLIES, WEIGHTS, read_table
from keyfold.sources.layouts import Layout
from keyfold.sources.scratch import make_scratch_folder


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project purchases to user and product IDs, reading only the two columns the joins need."""
    return read_table(spark, data_dir, "purchases").select("user_id", "product_id")


PROJECT_COLUMNS_SQL = "SELECT user_id, product_id FROM purchases"


def tag_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape user records into key, source tag and payload for a union with other sources."""
    return _union_payloads(
        L=_read_payloads(spark, data_dir, "user_locations", "user_location")
    )


TAG_SOURCE_SQL = """
SELECT user_id, 'L' AS source_tag, user_location AS payload, batch_no FROM user_locations
"""


def tagged_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union locations (``L``) and purchased products (``P``) into one table keyed by user."""
    return _union_payloads(
        L=_read_payloads(spark, data_dir, "user_locations", "user_location"),
        P=_read_payloads(spark, data_dir, "purchases", "product_id"),
    )


TAGGED_UNION_SQL = f"""
{TAG_SOURCE_SQL} UNION ALL SELECT user_id, 'P', product_id, batch_no FROM purchases
"""


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union existing tally records with valid new tally lines, keeping duplicates."""
    existing = read_table(spark, data_dir, "tallies")
    raw_lines = read_table(spark, data_dir, TALLIES.feed)
    incoming = TALLIES.accepted(raw_lines, f"{make_scratch_folder(spark)}/lines")
    return existing.select(*TALLIES.names).unionByName(incoming)


UNION_ALL_SQL = (
    f"SELECT tally_key, amount FROM tallies UNION ALL SELECT * FROM {sql.NEW_TALLIES}"
)


def filter_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select user records with the default location (case-insensitive) and flag exact matches."""
    location = col("user_location")
    return (
        read_table(spark, data_dir, "user_locations")
        .filter(text.equals_label(location, UNKNOWN, ignore_case=True))
        .select("seq", "user_id", location)
        .withColumn("exact_match", text.equals_label(location, UNKNOWN))
    )


FILTER_BY_TAG_SQL = """
SELECT seq, user_id, user_location, user_location = 'unknown' AS exact_match
FROM user_locations WHERE lower(user_location) = 'unknown'
"""


def fill_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null locations in user records with the join default."""
    return fill_defaults(
        read_table(spark, data_dir, "user_locations"), DEFAULT_LOCATION
    )


FILL_DEFAULT_SQL = """
SELECT seq, user_id, coalesce(user_location, 'unknown') AS user_location, batch_no
FROM user_locations
"""


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each weight line into fields with zero-based positions, for inspecting a feed."""
    return _fields(spark, data_dir, WEIGHTS).select(
        "seq", posexplode("fields").alias("field_no", "field_text")
    )


SPLIT_FIELDS_SQL = f"""
SELECT seq, (generate_subscripts(f, 1) - 1)::INTEGER AS field_no, unnest(f) AS field_text
FROM {sql.WEIGHT_FIELDS}
"""


def parse_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each purchase line's quantity and price; missing or malformed values become null."""
    return _fields(spark, data_dir, PURCHASES).select(
        "seq",
        text.parse_integer(get("fields", 3)).alias("quantity"),
        text.parse_decimal(get("fields", 4)).alias("price"),
    )


PARSE_NUMBERS_SQL = f"""
SELECT seq, {sql.integer_sql("f[4]")} AS quantity, {sql.decimal_sql("f[5]")} AS price
FROM {sql.PURCHASE_FIELDS}
"""


def format_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each weight record as ``weight---name``, or null if either value is missing."""
    line = text.format_line("{weight}---{cat_name}")
    return read_table(spark, data_dir, "cat_weights").select(
        "seq", line.alias("report_line")
    )


FORMAT_LINE_SQL = (
    "SELECT seq, weight || '---' || cat_name AS report_line FROM cat_weights"
)


def array_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each purchase line's tab-separated fields with `` | ``, dropping trailing empty ones."""
    return _fields(spark, data_dir, PURCHASES).select(
        "seq", array_join("fields", " | ").alias("record_text")
    )


ARRAY_TO_STRING_SQL = f"""
SELECT seq, coalesce(array_to_string(f, ' | '), '') AS record_text FROM {sql.PURCHASE_FIELDS}
"""


def array_distinct_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and distinct fields per purchase line; duplicates may indicate corrupt data."""
    return _fields(spark, data_dir, PURCHASES).select(
        "seq",
        size("fields").cast("bigint").alias("n_fields"),
        size(array_distinct("fields")).cast("bigint").alias("n_distinct"),
    )


ARRAY_DISTINCT_SIZE_SQL = f"""
SELECT seq, len(f) AS n_fields, len(list_distinct(f)) AS n_distinct FROM {sql.PURCHASE_FIELDS}
"""


def array_first_or_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the key from each tally line, even if malformed; blank lines yield ``UNKNOWN``."""
    key = arrays.first_or_default("fields", "UNKNOWN")
    return _fields(spark, data_dir, TALLIES).select("seq", key.alias("tally_key"))


ARRAY_FIRST_OR_DEFAULT_SQL = f"""
SELECT seq, coalesce(f[1], 'UNKNOWN') AS tally_key FROM {sql.TALLY_FIELDS}
"""


def _fields(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    fields = text.split_fields("raw_line", layout.separator)
    return read_table(spark, data_dir, layout.feed).withColumn("fields", fields)


def _read_payloads(
    spark: SparkSession, data_dir: str, table: str, payload: str
) -> DataFrame:
    return read_table(spark, data_dir, table).withColumnRenamed(payload, "payload")


def _union_payloads(**sources: DataFrame) -> DataFrame:
    return union_tagged(sources).select("user_id", "source_tag", "payload", "batch_no")
