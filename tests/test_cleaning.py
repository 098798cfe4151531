"""Tests for jobs that repair, correct or filter records. All invalid input is synthetic."""

import pytest

from keyfold.jobs import ledger, series_tables
from keyfold.jobs.ingest import REJECTED_LINES, audit_lines
from keyfold.jobs.recovery import recover_purchases
from keyfold.sources.feeds import PURCHASES, TABLE_SCHEMAS
from keyfold.sources.store import Draft, Store
from tests.helpers import collect_rows, read_parquet_rows, write_text


@pytest.fixture
def stopped_once(monkeypatch):
    """Return a helper that runs a job and interrupts it just before it publishes."""

    def interrupt(_):
        raise KeyboardInterrupt

    def run_interrupted(job, *args):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(Draft, "_publish", interrupt)
            job(*args)

    return run_interrupted


def test_recovery_is_idempotent_and_keeps_unrecoverable_lines_quarantined(
    spark, tmp_path, output, stopped_once
):
    lines = ["t1\tp\tu\t1\t1", "t2;p;;2;1,5", "t3\tp;q\tu\t 3.0 \t2"]
    lines += ["t4;p;u;4.0.0;1", "t5\tp;u;1;1"]
    input_dir = write_text(tmp_path / "in", {"f": lines})
    audit_lines(spark, {PURCHASES: input_dir}, output)
    write_text(input_dir, {"f": []})

    stopped_once(recover_purchases, spark, output)
    for _ in range(2):
        recovered = recover_purchases(spark, output)
        assert collect_rows(recovered) == [
            ("f", 2, "t2", "p", "", 2, 1.5),
            ("f", 3, "t3", "p;q", "u", 3, 2.0),
        ]
    assert not any(recovered.schema[name].nullable for name in PURCHASES.names)
    quarantined = collect_rows(
        Store(spark, output).read(REJECTED_LINES), "line_no", "reason", "raw_line"
    )
    assert quarantined == [
        (4, "missing_field", lines[3]),
        (5, "missing_field", lines[4]),
    ]


def test_corrections_reassign_sales_and_duplicates_are_ignored(
    spark, output, stopped_once
):
    events = [
        ("t1", "tea", 2, 1),
        ("t1", "jam", 1, 1),
        ("t2", "tea", -(2**31), 1),
        (None, "tea", 1, 1),
        ("t2", "tea", -(2**31), 2),
        ("t1", "tea", 5, 4),
        ("t1", "jam", 5, 4),
        ("t2", "jam", 0, 7),
    ]
    records = [
        (t, product, "u", quantity, 1.0, batch)
        for t, product, quantity, batch in events
    ]
    purchases = spark.createDataFrame(records, TABLE_SCHEMAS["purchases"]).coalesce(1)

    ledger.apply_corrections(purchases, output, max_batches=1)
    stopped_once(ledger.apply_corrections, purchases, output)
    for _ in range(2):
        assert collect_rows(ledger.apply_corrections(purchases, output)) == [
            ("jam", 4, 1, 5, 5),
            ("jam", 7, 2, 5, 0),
            ("tea", 1, 2, 2 - 2**31, 2 - 2**31),
            ("tea", 4, 1, -(2**31), -2),
            ("tea", 7, 0, 0, 2**31),
        ]
    store = Store(spark, output)
    assert collect_rows(store.read(ledger.LEDGER)) == [
        ("t1", 4, "jam", 5),
        ("t2", 7, "jam", 0),
    ]
    assert collect_rows(store.read(ledger.REJECTED)) == [records[3]]


def test_removes_spikes_more_than_three_iqrs_outside_quartiles(spark, output):
    values = {
        "a": [17, 10, 11, 12, 10, 12, 18, 19, 11, 3, 4, 11],
        "flat": [1, 1, 1, 1, 2**31 - 1],
    }
    points = [
        (name, -i, value) for name in values for i, value in enumerate(values[name])
    ]
    records = [(seq, *point) for seq, point in enumerate(points)]

    readings = spark.createDataFrame(records, TABLE_SCHEMAS["readings"])
    report = series_tables.remove_spikes(readings, output)

    assert collect_rows(report) == [
        ("a", 12, 10, 11, 12, 2, 4, 18),
        ("flat", 5, 1, 1, 1, 0, 1, 2**31 - 1),
    ]
    store = Store(spark, output)
    spikes = [("a", -9, 3), ("a", -7, 19)]
    assert collect_rows(store.read(series_tables.SPIKES)) == spikes
    assert sum(read_parquet_rows(store.path("points")), []) == sorted(
        set(points) - set(spikes)
    )
