"""Exact per-product counts over streams of purchases and user records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from keyfold.functions.nulls import all_not_null
from keyfold.jobs.reach import ReachUpdate
from keyfold.operators.joins import fill_defaults, union_tagged
from keyfold.operators.products import DEFAULT_LOCATION, LINK_COLUMNS, UNKNOWN
from keyfold.sources.store import Draft, Table
from keyfold.streaming.runner import publish_stream

BUYER_COUNTS = Table(
    "buyer_counts", "product_id string, n_buyers bigint", key=("product_id",)
)
USER_LOCATION_PAIRS = Table(
    "residences", "user_id string, user_location string", index=("user_id",)
)


def deduplicate_stream(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of the columns once, in the first micro-batch containing it.

    ``dropDuplicates`` would shuffle every duplicate to one task, whereas an aggregation combines
    them map-side. A combination is new if all its occurrences have the same micro-batch timestamp.
    """
    return (
        stream.withColumn("_batch", current_timestamp())
        .groupBy(*columns)
        .agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
        .filter("_is_new")
        .select(*columns)
    )


def track_buyer_counts(
    purchases: DataFrame, output: str, *, interval: str | None = None
) -> StreamingQuery:
    """Maintain each product's exact distinct buyer count. Deduplication state never expires."""

    def process_batch(draft: Draft, new_pairs: DataFrame) -> None:
        deltas = new_pairs.groupBy("product_id").agg(count("*").alias("n_buyers"))
        draft.accumulate(BUYER_COUNTS, deltas, "n_buyers")

    user_products = deduplicate_stream(
        purchases.filter(all_not_null(*LINK_COLUMNS)), LINK_COLUMNS
    )
    return publish_stream(
        user_products, output, "track_buyer_counts", process_batch, interval
    )


def track_location_counts(
    purchases: DataFrame,
    user_locations: DataFrame,
    output: str,
    *,
    interval: str | None = None
) -> StreamingQuery:
    """Maintain each product's count of distinct buyer locations, over the full location history.

    A buyer's location counts as unknown until their first user record arrives and retracts it.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        update = ReachUpdate(draft, batch_df.filter(col("source_tag") == "P"))
        incoming = (
            batch_df.filter(col("source_tag") == "L")
            .select(*USER_LOCATION_PAIRS.columns)
            .distinct()
        )
        existing = draft.stage(
            draft.lookup(USER_LOCATION_PAIRS, incoming.select("user_id").distinct())
        )
        new_pairs = draft.add(
            USER_LOCATION_PAIRS,
            incoming.join(existing, USER_LOCATION_PAIRS.columns, "left_anti"),
        )
        new_users = (
            new_pairs.select("user_id")
            .distinct()
            .join(existing.select("user_id").distinct(), "user_id", "left_anti")
        )
        location_deltas = new_pairs.withColumn("sign", lit(1)).unionByName(
            new_users.withColumns({"user_location": lit(UNKNOWN), "sign": lit(-1)})
        )
        update.finish(USER_LOCATION_PAIRS, draft.stage(location_deltas))

    users = fill_defaults(
        user_locations.filter(all_not_null("user_id")), DEFAULT_LOCATION
    )
    tagged = union_tagged(
        {
            "L": users.select(*USER_LOCATION_PAIRS.columns),
            "P": purchases.select("user_id", "product_id"),
        }
    )
    return publish_stream(
        tagged, output, "track_location_counts", process_batch, interval
    )
