"""Enrich streaming purchases with the buyer's location and maintain the user lookup table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, min_by
from pyspark.sql.streaming import StreamingQuery

from keyfold.functions.nulls import all_not_null
from keyfold.jobs.runner import validate_feeds
from keyfold.operators.aggregates import deduplicate_by_key
from keyfold.operators.joins import as_of_join, union_tagged
from keyfold.operators.products import (
    DEFAULT_LOCATION,
    get_last_locations,
    with_location,
)
from keyfold.sources.feeds import PURCHASES, TABLE_SCHEMAS
from keyfold.sources.scratch import materialize
from keyfold.sources.store import Draft, Store, Table
from keyfold.streaming.runner import publish_stream

USER_LOOKUP = Table(
    "user_lookup",
    "user_id string, first_location string, last_location string, last_seq bigint, n_rows bigint",
    key=("user_id",),
)
ENRICHED = Table("enriched", f"{PURCHASES.schema}, user_location string")

USER_HISTORY = Table(
    "user_history", TABLE_SCHEMAS["user_locations"], index=("user_id",)
)
PENDING_PURCHASES = Table("waiting", TABLE_SCHEMAS["purchases"])
FINALIZED_PURCHASES = Table(
    "settled", f"{TABLE_SCHEMAS['purchases']}, user_location string"
)


def track_user_locations(
    user_locations: DataFrame, output: str, *, interval: str | None = None
) -> StreamingQuery:
    """Maintain each user's first and last location by ``seq``, however late a row arrives."""
    users = (
        user_locations.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            min_by("user_location", "seq").alias("first_location"),
            max_by("user_location", "seq").alias("last_location"),
            F.max("seq").alias("last_seq"),
            count("*").alias("n_rows"),
        )
    )

    def process_batch(draft: Draft, updates: DataFrame) -> None:
        draft.add(USER_LOOKUP, updates)

    return publish_stream(
        users, output, "track_user_locations", process_batch, interval
    )


def enrich_purchase_files(
    purchase_lines: DataFrame,
    users: DataFrame,
    output: str,
    *,
    strict: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Validate incoming purchase lines and append them with the buyer's latest location.

    The static user records are deduplicated to one location per user once, at query start.
    """
    locations = materialize(get_last_locations(users))

    def process_batch(draft: Draft, lines: DataFrame) -> None:
        [valid_df] = validate_feeds(draft, {PURCHASES: lines}, strict)
        draft.add(ENRICHED, with_location(valid_df.select(*PURCHASES.names), locations))

    return publish_stream(
        purchase_lines, output, "enrich_purchase_files", process_batch, interval
    )


def settle_purchases(
    purchases: DataFrame,
    user_locations: DataFrame,
    output: str,
    *,
    wait: int = 2,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each purchase with the buyer's location as of ``wait`` batches after it.

    A purchase is buffered until the watermark (the highest user ``batch_no`` seen) passes its grace
    period, and is never updated once finalized. A user record that arrives behind the watermark
    still applies to purchases not yet finalized, and is counted as late in the metrics. After both
    streams have ended, call :func:`settle_remaining` to flush the pending purchases.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        users = batch_df.filter(col("source_tag") == "L").select(*USER_HISTORY.columns)
        pending = batch_df.filter(col("source_tag") == "P").select(
            *PENDING_PURCHASES.columns
        )
        draft.add(
            USER_HISTORY, deduplicate_by_key(users, ["user_id", "batch_no"], "seq")
        )
        watermark = draft.note.get("user_batch_no")
        is_late = col("batch_no") < lit(watermark)
        n_late, max_batch_no = users.agg(count_if(is_late), F.max("batch_no")).first()
        n_late += draft.note.get("metrics", {}).get("n_late_user_records", 0)
        draft.note["metrics"] = {"n_late_user_records": n_late}
        # Re-read pending purchases only when the watermark advances.
        if max_batch_no is not None and (watermark is None or max_batch_no > watermark):
            watermark = max_batch_no
            pending = pending.unionByName(draft.read(PENDING_PURCHASES))
            draft.clear(PENDING_PURCHASES)
        draft.note.update(user_batch_no=watermark, wait=wait)

        # The batch at the watermark may be incomplete; all earlier batches are complete.
        is_ready = (
            lit(False) if watermark is None else col("batch_no") < watermark - wait
        )
        draft.meanwhile(draft.add, PENDING_PURCHASES, pending.filter(~is_ready))
        _finalize_purchases(draft, pending.filter(is_ready))

    tagged = union_tagged({"L": user_locations, "P": purchases})
    return publish_stream(
        tagged, output, f"settle_purchases(wait={wait})", process_batch, interval
    )


def settle_remaining(spark: SparkSession, output: str) -> DataFrame:
    """Flush the pending purchases after :func:`settle_purchases` has processed all its input."""
    store = Store(spark, output)
    pending = store.read(PENDING_PURCHASES)
    if not pending.isEmpty():
        with store.commit(store.note) as draft:
            _finalize_purchases(draft, pending)
            draft.clear(PENDING_PURCHASES)
    return store.read(FINALIZED_PURCHASES)


def _finalize_purchases(draft: Draft, purchases: DataFrame) -> None:
    history = draft.lookup(USER_HISTORY, purchases.select("user_id").distinct())
    wait = draft.note["wait"]
    enriched = as_of_join(
        purchases, history, "user_id", "batch_no", "seq", DEFAULT_LOCATION, grace=wait
    )
    draft.add(FINALIZED_PURCHASES, enriched)
