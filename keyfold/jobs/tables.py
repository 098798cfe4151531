"""Jobs that persist results derived from record tables: sorted copies, top-N lists and sketches."""

from pyspark.sql import DataFrame

from keyfold.functions.nulls import all_not_null
from keyfold.operators.products import with_last_location
from keyfold.operators.ranking import top_distinct
from keyfold.operators.sketches import distinct_sketch, estimate_cumulative_distinct
from keyfold.sources import files
from keyfold.sources.store import Store

# 16,384 hashes: at most 128 KB per sketch, for a relative standard error of 0.8%.
BUYER_SKETCH_LOG_SIZE = 14


def publish_table(
    df: DataFrame, output: str, job_name: str, *partition_cols: str
) -> DataFrame:
    """Publish a DataFrame as the ``result`` table of a new version and read it back.

    Files are written in partition order, so sorted input stays sorted when read in file name order.
    The output is partitioned into directories by ``partition_cols``.
    """
    store = Store(df.sparkSession, output)
    with store.commit({"job": job_name}, fresh=True) as draft:
        df.write.partitionBy(*partition_cols).parquet(draft.path("result"))
    stored = store.spark.read.schema(df.schema).parquet(
        files.literal(store.path("result"))
    )
    return stored.select(*df.columns)


def store_top_lists(weights: DataFrame, output: str, n: int = 10) -> DataFrame:
    """Store the top ``n`` distinct weights per batch, keeping the latest record for each.

    Any range of batches can then be ranked by :func:`keyfold.operators.ranking.merge_top_lists`.
    """
    top_lists = top_distinct(weights, n, "weight", "seq", within=["batch_no"])
    return publish_table(top_lists, output, "top_lists", "batch_no")


def store_buyer_sketches(
    purchases: DataFrame, users: DataFrame, output: str
) -> DataFrame:
    """Store a distinct-count sketch of buyers for each location and batch."""
    buyers = purchases.select("user_id", "batch_no").filter(all_not_null("user_id"))
    sketches = (
        with_last_location(buyers, users)
        .groupBy("user_location", "batch_no")
        .agg(distinct_sketch("user_id", BUYER_SKETCH_LOG_SIZE).alias("buyers"))
    )
    return publish_table(sketches, output, "buyer_sketches")


def estimate_cumulative_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate each location's cumulative distinct buyers (``approx_buyers``) as of each batch.

    ``sketches`` is the output of :func:`store_buyer_sketches`.
    """
    return estimate_cumulative_distinct(
        sketches,
        ["user_location"],
        "batch_no",
        "buyers",
        BUYER_SKETCH_LOG_SIZE,
        "approx_buyers",
    )
