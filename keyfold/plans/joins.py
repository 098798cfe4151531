"""Joins of purchases to user records, with different handling of unmatched and duplicate users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    min_by,
    size,
    sort_array,
    struct,
)

from keyfold.functions.arrays import first_or_default, span, sum_of
from keyfold.functions.nulls import all_not_null
from keyfold.operators import products
from keyfold.operators.groups import cogroup_pages
from keyfold.operators.joins import (
    as_of_join,
    balanced_join,
    join_with_defaults,
    lookup_join,
    union_tagged,
)
from keyfold.plans import shared_sql as sql
from keyfold.sources.feeds import read_purchases_and_users, read_table

PAGE_SIZE = 1000

# Joins on a user's first location use an uppercase default.
FIRST_UNKNOWN = "UNKNOWN"


def join_left_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join purchases to all matching user records, defaulting the location to ``unknown``."""
    purchases, users = read_purchases_and_users(spark, data_dir)
    locations = users.select("user_id", "user_location")
    joined = join_with_defaults(
        purchases, locations, "user_id", products.DEFAULT_LOCATION
    )
    return joined.select(*purchases.columns, "user_location")


JOIN_LEFT_DEFAULT_SQL = """
SELECT purchases.*, coalesce(user_location, 'unknown') AS user_location
FROM purchases LEFT JOIN user_locations USING (user_id)
"""


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join purchases to all matching user records, dropping unmatched purchases."""
    purchases, users = read_purchases_and_users(spark, data_dir)
    locations = users.select(
        "user_id", "user_location", col("seq").alias("location_seq")
    )
    joined = balanced_join(purchases, locations, "user_id")
    return joined.select(*purchases.columns, "user_location", "location_seq")


JOIN_INNER_SQL = """
SELECT purchases.*, user_location, seq AS location_seq
FROM purchases JOIN user_locations USING (user_id)
"""


def join_lookup_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per purchase with the user's latest location, or ``unknown``."""
    purchases, users = read_purchases_and_users(spark, data_dir)
    return products.with_last_location(purchases, users).select(
        *purchases.columns, "user_location"
    )


JOIN_LOOKUP_LAST_SQL = f"SELECT * FROM {sql.PURCHASES_WITH_LOCATION}"


def join_lookup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per purchase with the user's first location, or ``UNKNOWN``."""
    purchases, users = read_purchases_and_users(spark, data_dir)
    enriched = _with_first_location(purchases, users, purchases)
    return enriched.select(*purchases.columns, "user_location")


JOIN_LOOKUP_FIRST_SQL = f"""
SELECT purchases.*, coalesce(user_location, 'UNKNOWN') AS user_location
FROM purchases LEFT JOIN {sql.FIRST_LOCATIONS} USING (user_id)
"""


def join_lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per purchase with the user's location as of that batch, or ``unknown``."""
    purchases, users = read_purchases_and_users(spark, data_dir)
    return as_of_join(
        purchases, users, "user_id", "batch_no", "seq", products.DEFAULT_LOCATION
    )


JOIN_LOOKUP_AS_OF_SQL = sql.as_of_location_join_sql(grace=0)


def distinct_within_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (product, first location) pairs, deduplicated per buyer but not across buyers."""
    purchases, users = read_purchases_and_users(spark, data_dir)
    enriched = _with_first_location(
        products.get_buyer_links(purchases), users, purchases
    )
    return enriched.select("product_id", "user_location")


DISTINCT_WITHIN_KEY_SQL = f"""
SELECT product_id, coalesce(user_location, 'UNKNOWN') AS user_location
FROM {sql.BUYER_LINKS} LEFT JOIN {sql.FIRST_LOCATIONS} USING (user_id)
"""


def cogroup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup each user's locations (in arrival order) and sorted products into pages of 1000."""
    purchases, users = read_purchases_and_users(spark, data_dir)
    inputs = {
        "locations": users.select(
            "user_id", "seq", col("user_location").alias("value")
        ),
        "products": purchases.select("user_id", col("product_id").alias("value")),
    }
    sides = {
        side: df.filter(all_not_null("user_id", "value")) for side, df in inputs.items()
    }
    return cogroup_pages(sides, "user_id", "value", ["seq"], PAGE_SIZE).select(
        "user_id",
        "page_no",
        size("locations").cast("bigint").alias("n_locations"),
        array_join("locations", ",").alias("locations"),
        size("products").cast("bigint").alias("n_products"),
        array_join("products", ",").alias("products"),
    )


COGROUP_BY_KEY_SQL = f"""
WITH listed AS (
    SELECT user_id, user_location, NULL AS product_id,
           row_number() OVER (PARTITION BY user_id ORDER BY seq) AS place
    FROM user_locations WHERE user_id IS NOT NULL AND user_location IS NOT NULL
    UNION ALL
    SELECT user_id, NULL, product_id, row_number() OVER (PARTITION BY user_id ORDER BY product_id)
    FROM purchases WHERE user_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT user_id, (place - 1) // {PAGE_SIZE} + 1 AS page_no,
       count(user_location) AS n_locations,
       coalesce(string_agg(user_location, ',' ORDER BY place), '') AS locations,
       count(product_id) AS n_products,
       coalesce(string_agg(product_id, ',' ORDER BY place), '') AS products
FROM listed GROUP BY user_id, page_no
"""


def array_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each user's history at the first purchase into prior locations and remaining records.

    Within a batch, locations sort before purchases. The history is pre-aggregated to one entry per
    batch and record type, so the array stays small regardless of the user's row count.
    """
    purchases, users = read_purchases_and_users(spark, data_dir)
    n_rows = count("*").alias("n_rows")
    first_location = min_by("user_location", "seq").alias("location")
    entries = union_tagged(
        {
            "L": users.groupBy("user_id", "batch_no").agg(n_rows, first_location),
            "P": purchases.groupBy("user_id", "batch_no").agg(n_rows),
        },
        "tag",
    )
    history = sort_array(collect_list(struct("batch_no", "tag", "n_rows", "location")))
    split_history = (
        entries.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(history.alias("history"))
        .select(
            "user_id", span("history", lambda entry: entry.tag == "L").alias("pieces")
        )
        .select("user_id", "pieces.*")
    )
    return split_history.select(
        "user_id",
        sum_of("prefix.n_rows").alias("n_prefix"),
        sum_of("rest.n_rows").alias("n_rest"),
        sum_of(F.filter("rest", lambda entry: entry.tag == "L").n_rows).alias(
            "n_late_locations"
        ),
        first_or_default("prefix.location", FIRST_UNKNOWN).alias("first_location"),
    )


ARRAY_SPAN_SQL = """
WITH bought AS (
    SELECT user_id, count(*) AS n_purchases, min(batch_no) AS first_batch FROM purchases
    WHERE user_id IS NOT NULL GROUP BY user_id
), records AS (
    SELECT *, seq IS NOT NULL AND (first_batch IS NULL OR batch_no <= first_batch) AS in_time
    FROM (SELECT * FROM user_locations WHERE user_id IS NOT NULL) FULL JOIN bought USING (user_id)
)
SELECT user_id, count(seq) FILTER (in_time) AS n_prefix,
       count(seq) FILTER (NOT in_time) + coalesce(max(n_purchases), 0) AS n_rest,
       count(seq) FILTER (NOT in_time) AS n_late_locations,
       coalesce((list(user_location ORDER BY batch_no, seq) FILTER (in_time))[1], 'UNKNOWN')
           AS first_location
FROM records GROUP BY user_id
"""


def user_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify users as unlisted, idle, repeated or matched, with their left join row counts."""
    return products.audit_join_matches(*read_purchases_and_users(spark, data_dir))


USER_MATCH_AUDIT_SQL = """
SELECT user_id, coalesce(bought, 0) AS n_purchases, coalesce(listed, 0) AS n_location_rows,
       CASE WHEN listed IS NULL THEN 'unlisted' WHEN bought IS NULL THEN 'idle'
            WHEN listed > 1 THEN 'repeated' ELSE 'matched' END AS match_status,
       n_purchases * coalesce(listed, 1) AS n_joined_rows
FROM (SELECT user_id, count(*) AS bought FROM purchases GROUP BY user_id)
FULL JOIN (SELECT user_id, count(*) AS listed FROM user_locations GROUP BY user_id) USING (user_id)
WHERE user_id IS NOT NULL
"""


def user_location_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the location transitions that cause the first, last and as-of lookups to differ."""
    return products.count_location_transitions(
        read_table(spark, data_dir, "user_locations")
    )


USER_LOCATION_MOVES_SQL = """
SELECT origin, destination, count(*) AS n_moves, count(DISTINCT user_id) AS n_users
FROM (
    SELECT user_id, lag(user_location) OVER (PARTITION BY user_id ORDER BY seq) AS origin,
           user_location AS destination
    FROM user_locations WHERE user_id IS NOT NULL AND user_location IS NOT NULL
)
WHERE origin <> destination GROUP BY origin, destination
"""


def _with_first_location(
    facts: DataFrame, users: DataFrame, source: DataFrame
) -> DataFrame:
    locations = users.select("user_id", "user_location", "seq")
    defaults = {"user_location": FIRST_UNKNOWN}
    return lookup_join(
        facts, locations, "user_id", "seq", defaults, keep="first", skew_like=source
    )
