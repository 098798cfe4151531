"""Tests for rows read (from Spark metrics), stored state size and physical plan operators."""

from pathlib import Path

import pytest

from keyfold.jobs import incremental
from keyfold.jobs.reach import REACH
from keyfold.plans import reports
from keyfold.plans.catalog import QUERIES
from keyfold.sources import store as store_module
from keyfold.sources.store import Store
from keyfold.streaming import enrichment, products, series, top_lists
from tests import made_up_tables
from tests.helpers import StreamHarness, collect_rows, settings, watching, write_text

HISTORY_SIZE = 60_000
REPORTS = [
    name for name, query in QUERIES.items() if query.__module__ == reports.__name__
]
LINE_TEMPLATES = {
    "user_lines": "u{n}\tplace",
    "purchase_lines": "t\tp\tu{n}\t1\t1.0",
    "weight_lines": "c,name,{n}",
    "tally_lines": "key{n},1",
    "reading_lines": "gauge,{n},1",
}
RECORD_FACTORIES = {
    "purchases": lambda n, day: ("t", f"p{n}", f"u{n}", 1, 1.0, day - 3),
    "user_locations": lambda n, day: (
        n + day * HISTORY_SIZE,
        f"u{n}",
        f"place {day}",
        day,
    ),
    "tallies": lambda n, day: (f"key{n}", n, day),
    "readings": lambda n, day: (n + day * HISTORY_SIZE, f"gauge{n}", day, 1),
}


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def assert_efficient_plans(activity):
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert activity.plans and not any(operator in plan for plan in activity.plans)


@pytest.mark.parametrize("name", REPORTS)
def test_report_reads_each_line_once(spark, tmp_path, name):
    tables = {
        feed: [(n, "f", line.format(n=n)) for n in range(50)]
        for feed, line in LINE_TEMPLATES.items()
    }
    with watching(spark) as activity:
        QUERIES[name](spark, made_up_tables.write(tmp_path, tables)).collect()
    assert activity.rows_read["text"] == (100 if "location" in name else 50)
    assert_efficient_plans(activity)


@pytest.mark.parametrize(
    "job, tables, result",
    [
        (products.track_location_counts, ["purchases", "user_locations"], REACH),
        (products.track_buyer_counts, ["purchases"], products.BUYER_COUNTS),
        (
            enrichment.settle_purchases,
            ["purchases", "user_locations"],
            enrichment.FINALIZED_PURCHASES,
        ),
        (top_lists.track_top_totals, ["tallies"], top_lists.TOP_TOTALS),
        (series.track_segments, ["readings"], series.SEGMENTS),
    ],
)
def test_small_batch_avoids_full_history_scan(spark, tmp_path, job, tables, result):
    harness = StreamHarness(spark, tmp_path, job, *tables)
    harness.deliver(
        result,
        **{t: [RECORD_FACTORIES[t](n, 1) for n in range(HISTORY_SIZE)] for t in tables},
    )
    with watching(spark) as activity:
        harness.deliver(
            result,
            **{
                t: [RECORD_FACTORIES[t](n, 2) for n in (77, HISTORY_SIZE)]
                for t in tables
            },
        )
    assert 0 < activity.rows_read["parquet"] < HISTORY_SIZE * len(tables) / 4
    assert_efficient_plans(activity)


def test_small_update_avoids_full_totals_scan(spark, tmp_path, output):
    history = spark.range(HISTORY_SIZE).selectExpr(
        "string(id) AS tally_key", "1 AS amount"
    )
    incremental.start_totals(history, output)
    with watching(spark) as activity:
        input_dir = write_text(tmp_path / "in", {"1": ["7,1"]})
        totals = incremental.update_totals(spark, input_dir, output)
    assert 0 < activity.rows_read["parquet"] < HISTORY_SIZE / 10
    assert collect_rows(totals.filter("total > 1")) == [("7", 2)]


def test_large_refresh_limits_purchase_scans(spark, tmp_path, output):
    history = spark.range(HISTORY_SIZE).selectExpr(
        "string(id % 600) AS user_id", "string(id div 600) AS product_id"
    )
    users = spark.range(600).selectExpr(
        "id AS seq", "string(id) AS user_id", "'old' user_location"
    )
    with watching(spark) as activity:
        incremental.start_product_locations(users, history, output)
    assert activity.rows_read["parquet"] < 4.5 * HISTORY_SIZE

    location_updates = write_text(
        tmp_path / "users", {"1": [f"{n}\tnew" for n in range(550)]}
    )
    lines = [f"t\t{n // 600 + 50}\t{n % 600}" for n in range(HISTORY_SIZE)]
    purchases = write_text(tmp_path / "purchases", {"1": lines})
    with watching(spark) as activity:
        report = incremental.update_product_locations(
            spark, location_updates, purchases, output
        )
    assert activity.rows_read["parquet"] < 10 * HISTORY_SIZE
    assert collect_rows(report) == sorted((str(product), 2) for product in range(150))


def test_manifest_size_stays_bounded_across_batches(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 2)
    sizes = []
    for n in range(6):
        input_dir = write_text(
            tmp_path / "in", {f"{n}.csv": ["key,1", "made-up bad line"]}
        )
        totals = incremental.update_totals(spark, input_dir, output)
        sizes.append(Path(Store(spark, output).path("_manifest.json")).stat().st_size)
    assert collect_rows(totals) == [("key", 6)]
    assert max(sizes) < 1.1 * sizes[1]


def test_arrival_audit_scans_table_at_most_twice(spark, odd_dir):
    with watching(spark) as activity:
        QUERIES["series_arrival_audit"](spark, odd_dir).collect()
    assert activity.rows_read["parquet"] <= 2 * len(
        made_up_tables.generate_edge_case_rows()["readings"]
    )
