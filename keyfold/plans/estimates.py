"""Sketch-based approximations of queries that would otherwise need a large shuffle or a sort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import theta_sketch_estimate

from keyfold.functions.nulls import all_not_null
from keyfold.jobs.tables import estimate_cumulative_buyers, store_buyer_sketches
from keyfold.operators import sketches
from keyfold.sources.feeds import read_purchases_and_users, read_table
from keyfold.sources.scratch import make_scratch_folder


def approx_product_buyer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per product: exact up to 4,096, typically within 2% above that."""
    approx_buyers = theta_sketch_estimate(sketches.distinct_sketch("user_id"))
    purchases = read_table(spark, data_dir, "purchases").filter(
        all_not_null("product_id", "user_id")
    )
    return purchases.groupBy("product_id").agg(approx_buyers.alias("approx_buyers"))


def approx_buyers_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative distinct buyers per location and batch, using only stored sketches."""
    purchases, users = read_purchases_and_users(spark, data_dir)
    return estimate_cumulative_buyers(
        store_buyer_sketches(purchases, users, make_scratch_folder(spark))
    )


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts for all keys with at least 0.2% of tally rows, excluding any below 0.1%."""
    frequent_keys = sketches.find_frequent_keys(
        read_table(spark, data_dir, "tallies"), "tally_key", 0.002
    )
    return frequent_keys.select("tally_key", "approx_rows")


def approx_weight_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cutoffs for the top 1%, 2%, ... 99% of recorded weights."""
    return sketches.estimate_percentile_cutoffs(
        read_table(spark, data_dir, "cat_weights"), "weight"
    )
