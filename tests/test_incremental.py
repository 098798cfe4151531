"""Tests for incremental table updates with exactly-once file ingestion."""

import pytest

from keyfold.jobs import incremental
from keyfold.jobs.runner import QUARANTINE, MalformedInputError
from keyfold.sources import files
from keyfold.sources.store import Store
from tests.helpers import collect_rows, read_parquet_rows, write_text


def test_each_file_is_ingested_exactly_once(spark, tmp_path, output):
    history_df = spark.createDataFrame(
        [("a", 2**31 - 1), ("b", 5)], "tally_key string, amount int"
    )
    input_dir = write_text(
        tmp_path / "in", {"1 [x].csv": ["a,1", "a,1", ""], "2.csv": ["b,-5", "c,3"]}
    )
    incremental.start_totals(history_df, output)
    first_totals_df = incremental.update_totals(spark, input_dir, output, max_files=1)
    assert collect_rows(first_totals_df) == [("a", 2**31 + 1), ("b", 5)]

    write_text(input_dir, {"1 [x].csv": ["a,1000"]})
    for _ in range(2):
        incremental.start_totals(history_df, output)
        totals_df = incremental.update_totals(spark, input_dir, output)
        assert collect_rows(totals_df) == [("a", 2**31 + 1), ("b", 0), ("c", 3)]
    store = Store(spark, output)
    assert store.versions() == [1, 2, 3]
    assert collect_rows(store.read(QUARANTINE), "reason") == [("missing_field",)]


def test_hidden_file_is_skipped_with_warning(spark, tmp_path, output, caplog):
    input_dir = write_text(tmp_path / "in", {"a.csv": ["a,1"], "_b.csv": ["a,10"]})
    assert collect_rows(incremental.update_totals(spark, input_dir, output)) == [
        ("a", 1)
    ]
    assert "_b.csv" in caplog.text


def test_files_in_older_manifest_are_not_reprocessed(spark, tmp_path, output):
    input_dir = write_text(tmp_path / "in", {"1.csv": ["a,1"], "2.csv": ["a,10"]})
    with Store(spark, output).commit(
        {"job": "totals", "files": [f"file://{input_dir}/1.csv"]}
    ):
        pass
    assert collect_rows(incremental.update_totals(spark, input_dir, output)) == [
        ("a", 10)
    ]


@pytest.mark.parametrize("stop_at", ["_manifest.json", "_SUCCESS"])
def test_retry_after_interrupted_commit_ingests_file_exactly_once(
    spark, tmp_path, output, monkeypatch, stop_at
):
    original_write_bytes = files.write_bytes

    def write_or_interrupt(session, path, content):
        if path.endswith(stop_at):
            raise KeyboardInterrupt
        original_write_bytes(session, path, content)

    input_dir = write_text(tmp_path / "in", {"1.csv": ["a,1"], "2.csv": ["a,10"]})
    incremental.update_totals(spark, input_dir, output, max_files=1)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "write_bytes", write_or_interrupt)
        incremental.update_totals(spark, input_dir, output)
    assert collect_rows(Store(spark, output).read(incremental.TOTALS)) == [("a", 1)]
    assert collect_rows(incremental.update_totals(spark, input_dir, output)) == [
        ("a", 11)
    ]


def test_file_stays_pending_after_strict_mode_failure(spark, tmp_path, output):
    # The line without a location is synthetic test data.
    lines_by_file = {
        "2.tsv": ["u1\tsouth", "u1\teast", "u2"],
        "1.tsv": ["u1\tnorth", "u3\twest"],
    }
    input_dir = write_text(tmp_path / "in", lines_by_file)
    with pytest.raises(MalformedInputError):
        incremental.update_locations(spark, input_dir, output, strict=True)
    locations_df = incremental.update_locations(spark, input_dir, output)
    assert collect_rows(locations_df) == [("u1", "east"), ("u3", "west")]


def test_stored_series_is_sorted_within_files(spark, tmp_path, output):
    records = [(seq, "ba"[seq % 2], 50 - seq, 0) for seq in range(60)]
    schema = "seq bigint, series_name string, tick int, reading int"
    incremental.start_series(spark.createDataFrame(records, schema), output)
    input_dir = write_text(
        tmp_path / "in", {"1.csv": ["b,50,7", "a,100,1", "a,-100,2", "b,50,8"]}
    )
    points_df = incremental.update_series(spark, input_dir, output)
    assert points_df.count() == 62
    assert collect_rows(points_df.filter("reading != 0")) == [
        ("a", -100, 2),
        ("a", 100, 1),
        ("b", 50, 8),
    ]
    for version in (1, 2):
        parts = read_parquet_rows(Store(spark, output, version).path("points"))
        assert parts and all(part == sorted(part) for part in parts)


def test_location_updates_apply_to_earlier_purchases(spark, tmp_path, output):
    users_df = spark.createDataFrame(
        [(1, "u1", "north"), (2, "u2", "south")],
        "seq bigint, user_id string, user_location string",
    )
    purchase_rows = [
        ("p1", "u1"),
        ("p1", "u2"),
        ("p1", "u3"),
        ("p2", None),
        ("p2", "u3"),
    ]
    purchases_df = spark.createDataFrame(
        purchase_rows, "product_id string, user_id string"
    )
    incremental.start_product_locations(users_df, purchases_df, output)

    def run_update(user_files, purchase_files):
        paths = write_text(tmp_path / "u", user_files), write_text(
            tmp_path / "p", purchase_files
        )
        return collect_rows(incremental.update_product_locations(spark, *paths, output))

    assert run_update({"0": []}, {"1": ["t\tp1\tu2", "t\tp3\tu9"]}) == [
        ("p1", 3),
        ("p2", 1),
        ("p3", 1),
    ]
    assert run_update({"1": ["u2\tnorth", "u3\tnorth"]}, {}) == [
        ("p1", 1),
        ("p2", 2),
        ("p3", 1),
    ]
    assert run_update({"2": ["u3\tunknown"]}, {}) == [("p1", 2), ("p2", 1), ("p3", 1)]
