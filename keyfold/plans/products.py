"""Product sales metrics by location and buyer, computed from purchase and user records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc

from keyfold.functions.nulls import all_not_null
from keyfold.operators import products
from keyfold.operators.aggregates import totals_by_key
from keyfold.operators.ranking import top_rows, top_by_cumulative_share, top_with_ties
from keyfold.plans import shared_sql as sql
from keyfold.sources.feeds import read_purchases_and_users, read_table


def product_location_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct buyer locations per product, treating unmatched buyers as ``unknown``."""
    return products.location_counts(*read_purchases_and_users(spark, data_dir))


PRODUCT_LOCATION_COUNT_SQL = """
SELECT product_id, count(DISTINCT coalesce(user_location, 'unknown')) AS n_locations
FROM purchases LEFT JOIN user_locations USING (user_id)
WHERE product_id IS NOT NULL GROUP BY product_id
"""


def product_location_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect distinct buyer locations per product, using each user's latest record."""
    purchases, users = read_purchases_and_users(spark, data_dir)
    return products.collect_location_sets(purchases, products.get_last_locations(users))


PRODUCT_LOCATION_SET_SQL = f"""
SELECT product_id, string_agg(DISTINCT user_location, ', ' ORDER BY user_location) AS locations,
       count(DISTINCT user_location) AS n_locations
FROM {sql.PURCHASES_WITH_LOCATION} WHERE product_id IS NOT NULL GROUP BY product_id
"""


def product_buyer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct buyers per product."""
    return products.count_buyers(read_table(spark, data_dir, "purchases"))


PRODUCT_BUYER_COUNT_SQL = (
    f"SELECT product_id, count(*) AS n_buyers FROM {sql.BUYER_LINKS} GROUP BY ALL"
)


def product_location_count_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct buyer locations per product, excluding buyers without a location."""
    return products.count_known_locations(*read_purchases_and_users(spark, data_dir))


PRODUCT_LOCATION_COUNT_INNER_SQL = """
SELECT product_id, count(DISTINCT user_location) AS n_locations
FROM purchases JOIN user_locations USING (user_id)
WHERE product_id IS NOT NULL AND user_location IS NOT NULL GROUP BY product_id
"""


def product_report_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four per-product counts to show the effect of each user join rule."""
    return products.compare_reports(*read_purchases_and_users(spark, data_dir))


PRODUCT_REPORT_COMPARISON_SQL = f"""
SELECT product_id, count(DISTINCT coalesce(listed.user_location, 'unknown')) AS n_all_locations,
       count(DISTINCT bought.user_location) AS n_last_locations,
       count(DISTINCT listed.user_location) AS n_known_locations,
       count(DISTINCT bought.user_id) AS n_buyers
FROM {sql.PURCHASES_WITH_LOCATION} bought LEFT JOIN user_locations listed USING (user_id)
WHERE product_id IS NOT NULL GROUP BY product_id
"""


def top_products_by_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products in the top ten dense ranks by number of distinct buyer locations."""
    ranked = top_with_ties(product_location_count(spark, data_dir), 10, "n_locations")
    return ranked.select("rank_no", "product_id", "n_locations")


TOP_PRODUCTS_BY_REACH_SQL = f"""
SELECT dense_rank() OVER (ORDER BY n_locations DESC) AS rank_no, product_id, n_locations
FROM ({PRODUCT_LOCATION_COUNT_SQL}) QUALIFY rank_no <= 10
"""


def top_products_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per buyer location by units sold, net of returns."""
    units = _sum_units_by_location(spark, data_dir)
    ranked = top_rows(
        units, 10, [desc("units"), asc("product_id")], within=["user_location"]
    )
    return ranked.select("user_location", "rank_no", "product_id", "units")


TOP_PRODUCTS_PER_LOCATION_SQL = f"""
SELECT user_location,
       row_number() OVER (PARTITION BY user_location ORDER BY sum(quantity) DESC, product_id)
           AS rank_no,
       product_id, sum(quantity)::BIGINT AS units
FROM {sql.PURCHASES_WITH_LOCATION} WHERE product_id IS NOT NULL AND quantity IS NOT NULL
GROUP BY user_location, product_id QUALIFY rank_no <= 10
"""


def core_products_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smallest set of top products covering 80% of units sold per buyer location."""
    units = _sum_units_by_location(spark, data_dir)
    ranked = top_by_cumulative_share(
        units, 80, "units", "product_id", within="user_location"
    )
    return ranked.withColumnsRenamed(
        {"running_total": "running_units", "group_total": "all_units"}
    )


CORE_PRODUCTS_PER_LOCATION_SQL = f"""
SELECT *,
       (sum(units) OVER (PARTITION BY user_location ORDER BY units DESC, product_id))::BIGINT
           AS running_units,
       (sum(units) OVER (PARTITION BY user_location))::BIGINT AS all_units
FROM (
    SELECT user_location, product_id, sum(quantity)::BIGINT AS units FROM {sql.PURCHASES_WITH_LOCATION}
    WHERE product_id IS NOT NULL GROUP BY user_location, product_id HAVING units > 0
)
QUALIFY (running_units - units) * 5 < all_units * 4
"""


def top_buyers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five buyers per product by units purchased, with their latest locations."""
    purchases, users = read_purchases_and_users(spark, data_dir)
    units = totals_by_key(purchases, ["product_id", "user_id"], "quantity", "units")
    top_buyers = top_rows(
        units, 5, [desc("units"), asc("user_id")], within=["product_id"]
    )
    enriched = products.with_last_location(top_buyers, users, skew_like=purchases)
    return enriched.select("product_id", "rank_no", "user_id", "units", "user_location")


TOP_BUYERS_PER_PRODUCT_SQL = f"""
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY sum(quantity) DESC, user_id) AS rank_no,
       user_id, sum(quantity)::BIGINT AS units, user_location
FROM {sql.PURCHASES_WITH_LOCATION}
WHERE product_id IS NOT NULL AND user_id IS NOT NULL AND quantity IS NOT NULL
GROUP BY product_id, user_id, user_location QUALIFY rank_no <= 5
"""


def location_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases, buyers, products, units and revenue per location.

    Each purchase is counted once.
    """
    return products.summarize_by_location(*read_purchases_and_users(spark, data_dir))


LOCATION_PURCHASE_SUMMARY_SQL = f"""
SELECT user_location, count(*) AS n_purchases, count(DISTINCT user_id) AS n_buyers,
       count(DISTINCT product_id) AS n_products, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(fsum(quantity * price) FILTER (isfinite(price)), 0) AS revenue
FROM {sql.PURCHASES_WITH_LOCATION} GROUP BY user_location
"""


def _sum_units_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases, users = read_purchases_and_users(spark, data_dir)
    sales = purchases.filter(all_not_null("product_id", "quantity"))
    enriched = products.with_last_location(
        sales.select("user_id", "product_id", "quantity"), users
    )
    return totals_by_key(enriched, ["user_location", "product_id"], "quantity", "units")
