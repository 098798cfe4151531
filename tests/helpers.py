"""Test utilities for building inputs and comparing results."""

import itertools
import math
from collections import Counter
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from keyfold.sources.feeds import TABLE_SCHEMAS
from keyfold.sources.store import Store
from keyfold.streaming.runner import read_table_stream
from tests.made_up_tables import to_arrow_table

# Force large-data query plans on small inputs: no broadcast joins, many partitions and splits.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.files.maxPartitionBytes": "4096",
    "spark.sql.files.openCostInBytes": "64",
}


def sort_rows(rows):
    """Sort rows, ordering nulls first and NaN last."""

    def sort_key(value):
        if value is None:
            return (0, 0)
        return (2, 0) if isinstance(value, float) and math.isnan(value) else (1, value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def collect_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_same_rows(actual, expected):
    """Assert that rows are equal in any order, with a tolerance for floating-point values."""

    def values_equal(a, b):
        if isinstance(a, float) and isinstance(b, float):
            both_nan = math.isnan(a) and math.isnan(b)
            return both_nan or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
        return a == b

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        assert all(
            values_equal(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def run_duckdb(data_dir, statement):
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection.sql(statement)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def write_text(folder, files):
    """Write ``{name: lines}`` as text files in a folder, and return the folder's path."""
    for name, lines in files.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(folder)


def read_part_lines(folder):
    """Read the lines of all part files in a folder, in filename order."""
    parts = sorted(Path(folder).glob("part-*"))
    return [
        line
        for part in parts
        for line in part.read_text(encoding="utf-8").split("\n")[:-1]
    ]


def read_parquet_rows(folder):
    """Return one list of rows per Parquet part file in a folder, in filename order."""
    parts = sorted(Path(folder).glob("part-*"))
    return [
        [tuple(row.values()) for row in pq.read_table(part).to_pylist()]
        for part in parts
    ]


def list_visible_files(folder):
    """List the names in a folder, excluding hidden files such as checksums."""
    return sorted(path.name for path in Path(folder).glob("[!.]*"))


@contextmanager
def settings(spark, values):
    """Temporarily override the Spark session configuration."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class StreamHarness:
    """Test harness that runs a streaming job with one input directory per table."""

    def __init__(self, spark, folder, job, *tables, **options):
        self.spark = spark
        self.job = job
        self.options = options
        self.output = f"{folder}/output"
        self.inboxes = {table: folder / table for table in tables}
        self.numbers = itertools.count()
        for input_dir in self.inboxes.values():
            input_dir.mkdir()

    def land(self, **records_by_table):
        for table, records in records_by_table.items():
            name = f"{next(self.numbers)}"
            staging_path = self.inboxes[table].with_name(name)
            pq.write_table(to_arrow_table(table, records), staging_path)
            staging_path.rename(self.inboxes[table] / name)

    def start(self):
        streams = [
            read_table_stream(self.spark, str(path), name)
            for name, path in self.inboxes.items()
        ]
        return self.job(*streams, self.output, **self.options)

    def deliver(self, result_table, **records_by_table):
        self.land(**records_by_table)
        self.start().awaitTermination()
        return Store(self.spark, self.output).read(result_table)


@dataclass
class SparkActivity:
    """Query metrics: physical plans, rows scanned per file format and rows per broadcast."""

    plans: list = field(default_factory=list)
    rows_read: Counter = field(default_factory=Counter)
    rows_per_broadcast: list = field(default_factory=list)


@contextmanager
def watching(spark):
    """Capture plans and metrics for all queries run in the block, including those inside jobs."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    activity = SparkActivity()

    def get_last_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return executions.last().executionId() if executions.nonEmpty() else -1

    def to_list(scala_seq):
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    first_id = get_last_execution_id() + 1
    yield activity
    for execution_id in range(first_id, get_last_execution_id() + 1):
        activity.plans.append(
            status_store.execution(execution_id).get().physicalPlanDescription()
        )
        metric_values = (
            status_store.executionMetrics(execution_id).mkString("|").split("|")
        )
        metric_values = dict(entry.split(" -> ", 1) for entry in metric_values if entry)
        node_name_by_metric_id = {
            str(metric.accumulatorId()): node.name()
            for node in to_list(status_store.planGraph(execution_id).allNodes())
            if node.name().startswith(("Scan ", "BroadcastExchange"))
            for metric in to_list(node.metrics())
            if metric.name() == "number of output rows"
        }
        for metric_id, name in node_name_by_metric_id.items():
            n_rows = int(metric_values.get(metric_id, "0").replace(",", ""))
            if name.startswith("Scan "):
                activity.rows_read[name.split()[1]] += n_rows
            else:
                activity.rows_per_broadcast.append(n_rows)


def get_shuffle_write_bytes(spark):
    """Return the total shuffle bytes written by the session's tasks so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()
