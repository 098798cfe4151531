"""Repair formatting errors in quarantined purchase lines and reprocess them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    isnull,
    regexp_replace,
    transform,
    translate,
    trim,
    when,
)

from keyfold.functions.text import split_fields
from keyfold.jobs.ingest import REJECTED_LINES
from keyfold.sources.feeds import PURCHASES
from keyfold.sources.store import Store, Table

RECOVERED = Table("recovered", f"file_name string, line_no bigint, {PURCHASES.schema}")


def recover_purchases(spark: SparkSession, output: str) -> DataFrame:
    """Move repairable purchase lines from an audit's quarantine to a typed table.

    The output path must be an audit-feeds output; source files are not reread. Lines that are still
    invalid remain in quarantine unchanged. Both tables are committed atomically, so every line is
    in exactly one of them after an interruption or rerun.
    """
    store = Store(spark, output)
    store.check_job("audit_lines")
    rejected = store.read(REJECTED_LINES)
    candidates = rejected.withColumns(
        {"original": rejected.raw_line, "raw_line": repair_line(rejected.raw_line)}
    )
    parsed = PURCHASES.parse(candidates.withColumnRenamed("reason", "first_reason"))
    is_repaired = (col("feed") == PURCHASES.feed) & isnull("reason")
    repaired = parsed.filter(is_repaired).select("file_name", "line_no", "raw_line")
    if not repaired.isEmpty():
        still_invalid = parsed.filter(~is_repaired).withColumns(
            {"raw_line": col("original"), "reason": col("first_reason")}
        )
        with store.commit(store.note) as draft:
            draft.meanwhile(draft.replace, REJECTED_LINES, still_invalid)
            draft.add(RECOVERED, PURCHASES.checked(repaired))
    return PURCHASES.non_null(store.read(RECOVERED))


def repair_line(line: Column) -> Column:
    """Normalize spreadsheet artifacts: semicolons, padded or decimal quantities, decimal commas."""
    tab = PURCHASES.separator
    positions = {field.name: field.position for field in PURCHASES.fields}
    tsv_line = when(line.contains(tab), line).otherwise(translate(line, ";", tab))

    def repair_field(text: Column, index: Column) -> Column:
        integer_text = regexp_replace(trim(text), r"\.0\z", "")
        return (
            when(index == positions["quantity"], integer_text)
            .when(index == positions["price"], translate(text, ",", "."))
            .otherwise(text)
        )

    return array_join(transform(split_fields(tsv_line, tab), repair_field), tab)
