"""Per-product reports over tab-separated user and purchase files.

Each job publishes and returns a ``result`` table. Formatted report lines, if any, are written as
text to ``report`` and rejected lines to ``quarantine``. See :mod:`keyfold.operators.products` for
the differences between the four reports.
"""

from pyspark.sql import DataFrame, SparkSession

from keyfold.functions.text import format_line
from keyfold.jobs.runner import run_report
from keyfold.operators import products
from keyfold.sources.feeds import PURCHASE_PAIRS, PURCHASES, USERS
from keyfold.sources.store import Draft, Table

# Report line templates.
LOCATION_COUNT_LINE = "{product_id},{n_locations}"
LOCATION_SET_LINE = "{product_id}, [{locations}]"
BUYER_COUNT_LINE = "{product_id}, {n_buyers}"

LOCATION_COUNTS = Table(
    "result", "product_id string, n_locations bigint, report_line string"
)
LOCATION_SETS = Table(
    "result",
    "product_id string, locations string, n_locations bigint, report_line string",
)
BUYER_COUNTS = Table("result", "product_id string, n_buyers bigint, report_line string")
KNOWN_LOCATION_COUNTS = Table("result", "product_id string, n_locations bigint")


def report_location_counts(
    spark: SparkSession,
    users: str,
    purchases: str,
    output: str,
    *,
    strict: bool = False
) -> DataFrame:
    """Count distinct buyer locations per product; unmatched buyers count as one extra location."""

    def write(draft: Draft, users_df: DataFrame, purchases_df: DataFrame) -> None:
        counts = products.location_counts(purchases_df, users_df)
        _write_report(draft, LOCATION_COUNTS, counts, LOCATION_COUNT_LINE)

    inputs = {USERS: users, PURCHASE_PAIRS: purchases}
    store = run_report(spark, "location_counts", inputs, output, write, strict=strict)
    return store.read(LOCATION_COUNTS)


def report_location_sets(
    spark: SparkSession,
    users: str,
    purchases: str,
    output: str,
    *,
    strict: bool = False
) -> DataFrame:
    """List distinct buyer locations per product, using each user's latest record."""

    def write(draft: Draft, users_df: DataFrame, purchases_df: DataFrame) -> None:
        sets = products.collect_location_sets(
            purchases_df, products.get_last_locations(users_df, "position")
        )
        _write_report(draft, LOCATION_SETS, sets, LOCATION_SET_LINE)

    inputs = {USERS: users, PURCHASE_PAIRS: purchases}
    extras = {USERS: ["position"]}
    store = run_report(
        spark, "location_sets", inputs, output, write, strict=strict, extras=extras
    )
    return store.read(LOCATION_SETS)


def report_buyer_counts(
    spark: SparkSession, purchases: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Compute the exact number of distinct buyers per product."""

    def write(draft: Draft, purchases_df: DataFrame) -> None:
        _write_report(
            draft, BUYER_COUNTS, products.count_buyers(purchases_df), BUYER_COUNT_LINE
        )

    inputs = {PURCHASE_PAIRS: purchases}
    store = run_report(spark, "buyer_counts", inputs, output, write, strict=strict)
    return store.read(BUYER_COUNTS)


def report_known_locations(
    spark: SparkSession,
    users: str,
    purchases: str,
    output: str,
    *,
    strict: bool = False
) -> DataFrame:
    """Count distinct locations per product for buyers in the users feed, validating every field."""

    def write(draft: Draft, users_df: DataFrame, purchases_df: DataFrame) -> None:
        draft.add(
            KNOWN_LOCATION_COUNTS,
            products.count_known_locations(purchases_df, users_df),
        )

    inputs = {USERS: users, PURCHASES: purchases}
    store = run_report(spark, "known_locations", inputs, output, write, strict=strict)
    return store.read(KNOWN_LOCATION_COUNTS)


def _write_report(draft: Draft, table: Table, df: DataFrame, template: str) -> None:
    report_df = draft.add(table, df.withColumn("report_line", format_line(template)))
    report_df.select("report_line").write.text(draft.path("report"))
