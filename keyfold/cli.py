"""Command-line interface with one subcommand per job, built from its signature and docstring.

A job's positional parameters are required paths, and its keyword-only parameters are options.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from keyfold.jobs import (
    incremental,
    ingest,
    ledger,
    product_reports,
    recovery,
    series_report,
    series_tables,
    tables,
    top_lists,
)
from keyfold.jobs.export import export_table
from keyfold.jobs.runner import MalformedInputError
from keyfold.models import locations, recommendations
from keyfold.plans.catalog import QUERIES
from keyfold.session import get_or_create_session
from keyfold.sources import feeds
from keyfold.sources.layouts import Layout
from keyfold.sources.store import Store
from keyfold.streaming import enrichment
from keyfold.streaming import products as product_streams
from keyfold.streaming import series as series_streams
from keyfold.streaming import top_lists as top_streams
from keyfold.streaming.runner import read_table_stream, read_text_stream


@dataclass(frozen=True)
class Input:
    """Specifies how to read a job's input path: as a batch table, table stream or text stream."""

    table: str | None
    watched: bool = False

    def read(self, spark: SparkSession, path: str, max_files: int | None) -> DataFrame:
        if self.table is None:
            return read_text_stream(spark, path, max_files)
        if self.watched:
            return read_table_stream(spark, path, self.table, max_files)
        return spark.read.schema(feeds.TABLE_SCHEMAS[self.table]).parquet(path)


def query(spark: SparkSession, name: str, data_dir: str, output: str) -> DataFrame:
    """Run a predefined query on a directory of tables and publish the result."""
    return tables.publish_table(QUERIES[name](spark, data_dir), output, name)


def load_text(
    spark: SparkSession,
    path: str,
    output: str,
    *,
    fields: str = feeds.PURCHASES.schema,
    separator: str = feeds.PURCHASES.separator,
    strict: bool = False,
) -> DataFrame:
    """Load delimited text into a typed table; specify fields as: name type [at position], ..."""
    layout = Layout.of("lines", separator, fields)
    return ingest.load_table(spark, path, output, layout, strict=strict)


def audit_feeds(
    spark: SparkSession,
    output: str,
    *,
    users: str | None = None,
    purchases: str | None = None,
    weights: str | None = None,
    tallies: str | None = None,
    readings: str | None = None,
) -> DataFrame:
    """List malformed lines in the given feeds and count valid and invalid lines per file."""
    paths = {
        feeds.USERS: users,
        feeds.PURCHASES: purchases,
        feeds.WEIGHTS: weights,
        feeds.TALLIES: tallies,
        feeds.READINGS: readings,
    }
    inputs = {layout: path for layout, path in paths.items() if path}
    return ingest.audit_lines(spark, inputs, output)


def export_tallies(spark: SparkSession, tallies: str, output: str) -> DataFrame:
    """Export a Parquet table of tallies as "key,amount" text, partitioned by batch."""
    return export_table(spark, tallies, output, feeds.TALLIES, "batch_no")


# Maps each job to the input specs for its DataFrame parameters. Path parameters need no spec.
JOBS: dict[Callable[..., Any], dict[str, Input]] = {
    top_lists.report_top_weights: {},
    top_lists.report_top_records: {},
    top_lists.report_top_name_totals: {},
    top_lists.report_top_distinct_totals: {},
    top_lists.report_top_keys: {},
    product_reports.report_location_counts: {},
    product_reports.report_location_sets: {},
    product_reports.report_buyer_counts: {},
    product_reports.report_known_locations: {},
    series_report.report_sorted_series: {},
    load_text: {},
    audit_feeds: {},
    recovery.recover_purchases: {},
    series_tables.resample_series: {"readings": Input("readings")},
    series_tables.remove_spikes: {"readings": Input("readings")},
    export_tallies: {},
    incremental.start_locations: {"users": Input("user_locations")},
    incremental.update_locations: {},
    incremental.start_totals: {"tallies": Input("tallies")},
    incremental.update_totals: {},
    incremental.start_series: {"readings": Input("readings")},
    incremental.update_series: {},
    incremental.start_product_locations: {
        "users": Input("user_locations"),
        "purchases": Input("purchases"),
    },
    incremental.update_product_locations: {},
    ledger.apply_corrections: {"purchases": Input("purchases")},
    top_streams.track_top_totals: {"tallies": Input("tallies", watched=True)},
    top_streams.track_top_weights: {"cat_weights": Input("cat_weights", watched=True)},
    top_streams.track_hourly_peaks: {"readings": Input("readings", watched=True)},
    series_streams.track_segments: {"readings": Input("readings", watched=True)},
    enrichment.track_user_locations: {
        "user_locations": Input("user_locations", watched=True)
    },
    enrichment.enrich_purchase_files: {
        "purchase_lines": Input(None, watched=True),
        "users": Input("user_locations"),
    },
    enrichment.settle_purchases: {
        "purchases": Input("purchases", watched=True),
        "user_locations": Input("user_locations", watched=True),
    },
    enrichment.settle_remaining: {},
    product_streams.track_buyer_counts: {"purchases": Input("purchases", watched=True)},
    product_streams.track_location_counts: {
        "purchases": Input("purchases", watched=True),
        "user_locations": Input("user_locations", watched=True),
    },
    locations.infer_locations: {
        "purchases": Input("purchases"),
        "users": Input("user_locations"),
    },
    recommendations.recommend_products: {"purchases": Input("purchases")},
    query: {},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser that returns the selected ``job`` and its arguments."""
    parser = argparse.ArgumentParser(prog="keyfold")
    commands = parser.add_subparsers(required=True, metavar="job")
    for job, inputs in JOBS.items():
        description = inspect.getdoc(job) or ""
        command = commands.add_parser(
            job.__name__.replace("_", "-"),
            help=description.split("\n")[0],
            description=description,
        )
        command.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            if job is query and parameter.name == "name":
                command.add_argument(
                    "name", choices=QUERIES, metavar="name", help="%(choices)s"
                )
            elif parameter.name != "spark":
                _add_argument(command, parameter)
        if any(source.watched for source in inputs.values()):
            command.add_argument(
                "--files-per-batch", type=int, help="default: all new files"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print its output path and metrics."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    spark = get_or_create_session(f"keyfold {job.__name__}")
    files_per_batch = arguments.pop("files_per_batch", None)
    for name, source in JOBS[job].items():
        arguments[name] = source.read(spark, arguments[name], files_per_batch)
    if "spark" in inspect.signature(job).parameters:
        arguments["spark"] = spark
    try:
        result = job(**arguments)
    except MalformedInputError as error:
        raise SystemExit(f"keyfold: {error}") from None
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    store = Store(spark, arguments["output"])
    print(store.path("") if store.version else "no input yet")
    for name, value in store.note.get("metrics", {}).items():
        print(f"{name}: {value}")


def _add_argument(
    command: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = f"--{parameter.name.replace('_', '-')}"
    if parameter.kind is not parameter.KEYWORD_ONLY:
        command.add_argument(parameter.name)
    elif parameter.annotation is bool:
        command.add_argument(option, action="store_true")
    else:
        value_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        command.add_argument(
            option,
            type=value_type,
            default=parameter.default,
            help="default: %(default)r",
        )
