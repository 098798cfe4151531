"""Maintain a ledger of current transaction versions and a change history of sales per product.

A version from a later batch replaces the previous one, even if the product differs. Duplicates
within a batch are resolved by highest quantity, then lowest product id.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    inline,
    lag,
    lit,
    struct,
)

from keyfold.functions.nulls import all_not_null
from keyfold.operators.aggregates import deduplicate_by_key
from keyfold.sources.feeds import TABLE_SCHEMAS
from keyfold.sources.store import Draft, Store, Table

LEDGER = Table(
    "ledger",
    "transaction_id string, batch_no int, product_id string, quantity bigint",
    key=("transaction_id",),
)
SALES = Table(
    "sales",
    "product_id string, n_transactions bigint, units bigint",
    key=("product_id",),
)
CHANGES = Table(
    "changes",
    "product_id string, batch_no int, n_transactions bigint, units bigint, units_change bigint",
)
REJECTED = Table("quarantine", TABLE_SCHEMAS["purchases"])


def apply_corrections(
    purchases: DataFrame, output: str, *, max_batches: int | None = None
) -> DataFrame:
    """Apply batches newer than the last committed batch and return the full sales change history.

    Batches must arrive complete and in order; each is then applied exactly once across runs.
    Rows with a null transaction id, product id or quantity are quarantined.
    """
    if max_batches is not None and max_batches < 1:
        raise ValueError(f"max_batches must be at least 1, got {max_batches}")
    store = Store(purchases.sparkSession, output)
    store.check_job("apply_corrections")
    if store.version:
        purchases = purchases.filter(col("batch_no") > store.note["batch_no"])
    batches = purchases.select("batch_no").distinct()
    if max_batches:
        batches = batches.orderBy("batch_no").limit(max_batches)
    last_batch_no = batches.agg(F.max("batch_no")).first()[0]
    if last_batch_no is not None:
        incoming = purchases.filter(col("batch_no") <= last_batch_no)
        is_complete = all_not_null("transaction_id", "product_id", "quantity")
        with store.commit(
            {"job": "apply_corrections", "batch_no": last_batch_no}
        ) as draft:
            draft.meanwhile(draft.add, REJECTED, incoming.filter(~is_complete))
            _apply_sales_deltas(
                draft, _upsert_ledger(draft, incoming.filter(is_complete))
            )
    return store.read(CHANGES)


def _upsert_ledger(draft: Draft, purchases: DataFrame) -> DataFrame:
    """Upsert transactions and return ``n_change`` and ``units_change`` per product and batch."""
    top_row = F.min(
        struct((-col("quantity").cast("bigint")).alias("negated"), "product_id")
    )
    versions = draft.stage(
        purchases.groupBy("transaction_id", "batch_no").agg(
            top_row["product_id"].alias("product_id"),
            (-top_row["negated"]).alias("quantity"),
        )
    )
    existing = draft.lookup(LEDGER, versions.select("transaction_id").distinct())
    draft.meanwhile(
        draft.add, LEDGER, deduplicate_by_key(versions, LEDGER.key, "batch_no")
    )

    transaction_window = Window.partitionBy("transaction_id").orderBy("batch_no")
    insertion = struct("product_id", "quantity", lit(1).alias("sign"))
    retraction = lag(insertion.withField("sign", lit(-1))).over(transaction_window)
    return (
        versions.withColumn("is_new", lit(True))
        .unionByName(existing, allowMissingColumns=True)
        .withColumn("entries", array_compact(array(insertion, retraction)))
        .filter("is_new")
        .select("batch_no", inline("entries"))
        .groupBy("product_id", "batch_no")
        .agg(
            F.sum("sign").alias("n_change"),
            expr("sum(sign * quantity)").alias("units_change"),
        )
        .filter("n_change != 0 OR units_change != 0")
    )


def _apply_sales_deltas(draft: Draft, deltas: DataFrame) -> None:
    deltas = draft.stage(deltas)
    existing = draft.lookup(SALES, deltas.select("product_id").distinct())
    cumulative_window = Window.partitionBy("product_id").orderBy("batch_no")
    totals = {
        total_col: coalesce(total_col, lit(0))
        + F.sum(delta_col).over(cumulative_window)
        for total_col, delta_col in (
            ("n_transactions", "n_change"),
            ("units", "units_change"),
        )
    }
    changes = draft.add(
        CHANGES, deltas.join(existing, "product_id", "left").withColumns(totals)
    )
    draft.add(SALES, deduplicate_by_key(changes, SALES.key, "batch_no"))
