"""Text layouts and Parquet archive tables for the five feeds."""

from pyspark.sql import DataFrame, SparkSession

from keyfold.concurrency import map_concurrently
from keyfold.sources import files
from keyfold.sources.layouts import Layout
from keyfold.sources.scratch import make_scratch_folder
from keyfold.sources.text import write_files

USERS = Layout.of("user_lines", "\t", "user_id string, user_location string")
PURCHASES = Layout.of(
    "purchase_lines",
    "\t",
    "transaction_id string, product_id string, user_id string, quantity int, price double",
)
WEIGHTS = Layout.of("weight_lines", ",", "cat_id string, cat_name string, weight int")
TALLIES = Layout.of("tally_lines", ",", "tally_key string, amount int")
READINGS = Layout.of("reading_lines", ",", "series_name string, tick int, reading int")

# For jobs that only need product-user pairs and so tolerate an invalid quantity or price.
PURCHASE_PAIRS = PURCHASES.only("product_id", "user_id")

LAYOUTS = (USERS, PURCHASES, WEIGHTS, TALLIES, READINGS)

# Line tables hold raw lines from incoming files; record tables hold historical batches, typed but
# not cleaned. seq is the arrival order and batch_no is the row's ingestion batch.
TABLE_SCHEMAS = {
    **{
        layout.feed: "seq bigint, file_name string, raw_line string"
        for layout in LAYOUTS
    },
    "user_locations": f"seq bigint, {USERS.schema}, batch_no int",
    "purchases": f"{PURCHASES.schema}, batch_no int",
    "cat_weights": f"seq bigint, {WEIGHTS.schema}, batch_no int",
    "tallies": f"{TALLIES.schema}, batch_no int",
    "readings": f"seq bigint, {READINGS.schema}",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the glob-escaped path of ``<data_dir>/<table_name>.parquet`` (a file or folder)."""
    return files.literal(f"{data_dir}/{table_name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_purchases_and_users(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the purchase and user location tables used by the joins and product reports."""
    return read_table(spark, data_dir, "purchases"), read_table(
        spark, data_dir, "user_locations"
    )


def restore_feed_files(
    spark: SparkSession, data_dir: str, *layouts: Layout
) -> list[str]:
    """Write each feed's line table as text files in a scratch folder and return the read paths."""
    scratch_dir = make_scratch_folder(spark)

    def restore_feed(layout: Layout) -> str:
        write_files(
            read_table(spark, data_dir, layout.feed), f"{scratch_dir}/{layout.feed}"
        )
        return files.literal(f"{scratch_dir}/{layout.feed}")

    return map_concurrently(spark, restore_feed, layouts)
