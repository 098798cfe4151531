"""Top-N reports over comma-separated files of weights or of keyed amounts.

Each job publishes a ``result`` table, its report lines as text (in ``report``, or in one directory
per listing) and a ``quarantine`` table of rejected lines, and returns the ``result`` table.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, rtrim

from keyfold.functions.text import format_line
from keyfold.jobs.runner import run_report
from keyfold.operators.aggregates import (
    concat_text_by_key,
    deduplicate_by_key,
    totals_by_key,
)
from keyfold.operators.joins import union_tagged
from keyfold.operators.ranking import top_distinct, top_rows, top_with_ties
from keyfold.sources.feeds import TALLIES, WEIGHTS
from keyfold.sources.store import Draft, Table

# Report line templates.
WEIGHT_LINE = "{weight}---{cat_name}"
RECORD_LINE = "{weight} \t {record_text}"
NAME_TOTAL_LINE = "finaltop10 {total} \t {cat_names} "
TIED_NAMES_LINE = "{total} \t {cat_names}"
KEY_TOTAL_LINE = "{total}--{tally_key}"

TOP_WEIGHTS = Table(
    "result", "line_no bigint, weight int, cat_name string, report_line string"
)
TOP_RECORDS = Table(
    "result",
    "listing string, line_no bigint, weight int, record_text string, report_line string",
)
TOP_NAMES = Table(
    "result",
    "listing string, line_no bigint, total bigint, cat_names string, report_line string",
)
TOP_KEYS = Table(
    "result", "line_no bigint, total bigint, tally_key string, report_line string"
)


def report_top_weights(
    spark: SparkSession, weights: str, output: str, *, n: int = 10, strict: bool = False
) -> DataFrame:
    """Report the top n distinct weights, ascending, each with the name from its last record."""

    def write_report(draft: Draft, weights_df: DataFrame) -> None:
        records = weights_df.select("weight", "cat_name", "position")
        top_n = top_distinct(records, n, "weight", "position")
        _write_listings(
            draft, TOP_WEIGHTS, {"report": _format_ascending(top_n, n, WEIGHT_LINE)}
        )

    options = {"strict": strict, "extras": {WEIGHTS: ["position"]}, "n": n}
    store = run_report(
        spark, "top_weights", {WEIGHTS: weights}, output, write_report, **options
    )
    return store.read(TOP_WEIGHTS)


def report_top_records(
    spark: SparkSession, weights: str, output: str, *, n: int = 10, strict: bool = False
) -> DataFrame:
    """Report the top n distinct weights in two listings: last full record, and all tied records."""

    def write_report(draft: Draft, weights_df: DataFrame) -> None:
        record_text = rtrim("raw_line", lit(WEIGHTS.separator)).alias("record_text")
        records = weights_df.select("weight", "position", record_text)
        ranked = draft.stage(top_with_ties(records, n, "weight"))
        latest_records = deduplicate_by_key(ranked, ["rank_no", "weight"], "position")
        all_ties = concat_text_by_key(
            ranked,
            ["rank_no", "weight"],
            ranked.record_text,
            order=ranked.position,
            piece=ranked.position["split"],
            name="record_text",
        )
        listings = {
            "one_per_weight": _format_ascending(latest_records, n, RECORD_LINE),
            "all_ties": _format_descending(all_ties, RECORD_LINE),
        }
        _write_listings(draft, TOP_RECORDS, listings)

    options = {"strict": strict, "extras": {WEIGHTS: ["position", "raw_line"]}, "n": n}
    store = run_report(
        spark, "top_records", {WEIGHTS: weights}, output, write_report, **options
    )
    return store.read(TOP_RECORDS)


def report_top_name_totals(
    spark: SparkSession, weights: str, output: str, *, n: int = 10, strict: bool = False
) -> DataFrame:
    """Report the top n distinct weight totals in two listings: smallest name, and all ties."""

    def write_report(draft: Draft, weights_df: DataFrame) -> None:
        ranked = draft.stage(
            top_with_ties(totals_by_key(weights_df, ["cat_name"], "weight"), n, "total")
        )
        min_names = ranked.groupBy("rank_no", "total").agg(
            F.min("cat_name").alias("cat_names")
        )
        all_ties = concat_text_by_key(
            ranked,
            ["rank_no", "total"],
            ranked.cat_name,
            order=ranked.cat_name,
            piece=F.ascii("cat_name"),
            name="cat_names",
        )
        listings = {
            "one_per_total": _format_ascending(min_names, n, NAME_TOTAL_LINE),
            "all_ties": _format_descending(all_ties, TIED_NAMES_LINE),
        }
        _write_listings(draft, TOP_NAMES, listings)

    store = run_report(
        spark, "top_names", {WEIGHTS: weights}, output, write_report, strict=strict, n=n
    )
    return store.read(TOP_NAMES)


def report_top_distinct_totals(
    spark: SparkSession, tallies: str, output: str, *, n: int = 10, strict: bool = False
) -> DataFrame:
    """Report the top n distinct per-key totals, ascending, each with its smallest key."""

    def write_report(draft: Draft, tallies_df: DataFrame) -> None:
        totals = totals_by_key(tallies_df, ["tally_key"], "amount")
        top_n = top_distinct(totals, n, "total", "tally_key", keep="first")
        _write_listings(
            draft, TOP_KEYS, {"report": _format_ascending(top_n, n, KEY_TOTAL_LINE)}
        )

    store = run_report(
        spark,
        "top_totals",
        {TALLIES: tallies},
        output,
        write_report,
        strict=strict,
        n=n,
    )
    return store.read(TOP_KEYS)


def report_top_keys(
    spark: SparkSession, tallies: str, output: str, *, n: int = 5, strict: bool = False
) -> DataFrame:
    """Report the top n keys by descending total, breaking ties by ascending key."""

    def write_report(draft: Draft, tallies_df: DataFrame) -> None:
        totals = totals_by_key(tallies_df, ["tally_key"], "amount")
        top_n = top_rows(totals, n, [desc("total"), asc("tally_key")])
        _write_listings(
            draft, TOP_KEYS, {"report": _format_descending(top_n, KEY_TOTAL_LINE)}
        )

    store = run_report(
        spark, "top_keys", {TALLIES: tallies}, output, write_report, strict=strict, n=n
    )
    return store.read(TOP_KEYS)


def _format_descending(ranked: DataFrame, template: str) -> DataFrame:
    return ranked.withColumns(
        {"line_no": col("rank_no"), "report_line": format_line(template)}
    )


def _format_ascending(ranked: DataFrame, n: int, template: str) -> DataFrame:
    reverse_ranked = top_rows(
        ranked.withColumnRenamed("rank_no", "place"), n, [desc("place")]
    )
    return _format_descending(reverse_ranked, template)


def _write_listings(
    draft: Draft, table: Table, listings: Mapping[str, DataFrame]
) -> None:
    stored = draft.add(table, union_tagged(listings, "listing"))
    for name in listings:
        df = stored.filter(col("listing") == name) if len(listings) > 1 else stored
        # A listing has at most n lines, but all_ties lines can be huge, so range-partition those.
        partitioned = (
            df.repartitionByRange("line_no") if name == "all_ties" else df.coalesce(1)
        )
        sorted_df = partitioned.sortWithinPartitions("line_no")
        draft.meanwhile(sorted_df.select("report_line").write.text, draft.path(name))
