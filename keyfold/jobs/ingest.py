"""Load delimited text into typed tables and audit it for malformed lines."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from keyfold.jobs.runner import publish_if_changed, run_report
from keyfold.sources.layouts import Layout
from keyfold.sources.store import Draft, Table
from keyfold.sources.text import (
    number_lines,
    read_lines,
    report_skipped_files,
    with_position,
)

REJECTED_LINES = Table(
    "quarantine",
    "feed string, file_name string, line_no bigint, reason string, raw_line string",
)
FILE_COUNTS = Table(
    "file_counts", "feed string, file_name string, n_accepted bigint, n_rejected bigint"
)


def load_table(
    spark: SparkSession, path: str, output: str, layout: Layout, *, strict: bool = False
) -> DataFrame:
    """Load text files into a typed ``result`` table without nulls, quarantining invalid lines."""
    table = Table("result", f"file_name string, {layout.schema}")

    def write(draft: Draft, records: DataFrame) -> None:
        draft.add(table, records)

    inputs = {layout: path}
    extras = {layout: ["file_name"]}
    store = run_report(
        spark, "load_table", inputs, output, write, strict=strict, extras=extras
    )
    return layout.non_null(store.read(table))


def audit_lines(
    spark: SparkSession, inputs: Mapping[Layout, str], output: str
) -> DataFrame:
    """List every line that would fail in strict mode, with its line number and rejection reason.

    Also publishes per-file accepted and rejected counts to ``file_counts``. Input is scanned once.
    """

    def write(draft: Draft) -> None:
        validated = (
            _validate_lines(spark, layout, path) for layout, path in inputs.items()
        )
        audit_df = draft.stage(
            _collapse_valid_lines(reduce(DataFrame.unionByName, validated))
        )
        draft.meanwhile(draft.add, FILE_COUNTS, _count_by_file(audit_df))
        draft.add(REJECTED_LINES, _number_rejected_lines(audit_df))

    return publish_if_changed(spark, "audit_lines", inputs, output, write).read(
        REJECTED_LINES
    )


def _validate_lines(spark: SparkSession, layout: Layout, path: str) -> DataFrame:
    lines = read_lines(spark, path)
    report_skipped_files(lines, path)
    return layout.parse(lines).select(
        lit(layout.feed).alias("feed"), *lines.columns, "reason"
    )


def _collapse_valid_lines(validated: DataFrame) -> DataFrame:
    """Keep each invalid line and aggregate each split's valid lines into one row with a count."""
    failure = when(col("reason").isNotNull(), struct("position", "reason", "raw_line"))
    return (
        with_position(validated)
        .groupBy("feed", "file_name", "position.split", failure.alias("failure"))
        .agg(
            count("*").alias("n_lines"), F.min("position.row_id").alias("first_row_id")
        )
    )


def _count_by_file(audit_df: DataFrame) -> DataFrame:
    n_rejected = count("failure")
    return audit_df.groupBy("feed", "file_name", "split.file_no").agg(
        (F.sum("n_lines") - n_rejected).alias("n_accepted"),
        n_rejected.alias("n_rejected"),
    )


def _number_rejected_lines(audit_df: DataFrame) -> DataFrame:
    splits = audit_df.groupBy("split").agg(
        F.sum("n_lines").alias("n_lines"), F.min("first_row_id").alias("first_row_id")
    )
    failures = audit_df.filter(col("failure").isNotNull()).select(
        "feed", "file_name", "failure.*"
    )
    return number_lines(failures, splits)
