"""Test streaming jobs one input batch at a time, restarting from the checkpoint for each batch."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from keyfold.jobs.reach import REACH
from keyfold.jobs.runner import QUARANTINE
from keyfold.session import DEFAULT_SETTINGS
from keyfold.sources.feeds import TABLE_SCHEMAS
from keyfold.sources.store import Draft, Store
from keyfold.streaming import enrichment, products, series, top_lists
from keyfold.streaming.runner import read_text_stream
from tests.helpers import StreamHarness, collect_rows, settings, write_text


@pytest.mark.parametrize(
    "session_settings", [{}, DEFAULT_SETTINGS], ids=["heap", "rocksdb"]
)
def test_key_can_leave_and_reenter_top_totals(spark, tmp_path, session_settings):
    harness = StreamHarness(spark, tmp_path, top_lists.track_top_totals, "tallies", n=1)

    def process_batch(*tallies):
        return collect_rows(harness.deliver(top_lists.TOP_TOTALS, tallies=tallies))

    with settings(spark, session_settings):
        assert process_batch(("a", 9, 1), ("b", 5, 1), (None, 99, 1)) == [(1, "a", 9)]
        assert process_batch(("a", -6, 2)) == [(1, "b", 5)]
        assert process_batch(("a", 1, 3), ("a", 1, 3)) == [(1, "a", 5), (1, "b", 5)]


@pytest.mark.parametrize("published", [False, True])
def test_batch_is_applied_exactly_once_after_publish_crash(
    spark, tmp_path, monkeypatch, published
):
    harness = StreamHarness(spark, tmp_path, products.track_buyer_counts, "purchases")
    original_publish = Draft._publish

    def crash_on_publish(draft):
        if published:
            original_publish(draft)
        raise OSError("lost the cluster")

    def process_batch(*buyers):
        purchases = [("t", "p", buyer, 1, 1.0, 1) for buyer in buyers]
        return collect_rows(harness.deliver(products.BUYER_COUNTS, purchases=purchases))

    assert process_batch("a", "a", None) == [("p", 1)]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Draft, "_publish", crash_on_publish)
        process_batch("a", "b")
    assert process_batch("b", "c") == [("p", 3)]
    assert process_batch("a", "b", "c") == [("p", 3)]
    store = Store(spark, harness.output)
    assert (store.versions(), store.note["batch_id"]) == ([1, 2, 3, 4], 3)


def test_top_weights_breaks_ties_by_seq_not_arrival_order(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, top_lists.track_top_weights, "cat_weights", n=2
    )
    first_batch = [(9, "c", "newer", 7, 1), (8, "c", "light", 1, 1)]
    second_batch = [
        (1, "c", "older", 7, 2),
        (2, "c", None, 8, 2),
        (3, "c", "unweighed", None, 2),
    ]
    harness.deliver(top_lists.TOP_WEIGHTS, cat_weights=first_batch)
    top_df = harness.deliver(top_lists.TOP_WEIGHTS, cat_weights=second_batch)
    assert collect_rows(top_df) == [(1, 8, 1, 2, None), (2, 7, 2, 9, "newer")]

    harness.options["n"] = 3
    with pytest.raises(ValueError, match="another job"):
        harness.start()


def test_stream_rejects_existing_output_without_checkpoint(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, products.track_buyer_counts, "purchases")
    with Store(spark, harness.output).commit(
        {"job": "track_buyer_counts", "batch_id": 4}
    ):
        pass
    with pytest.raises(RuntimeError, match="_checkpoint is missing"):
        harness.start()


def test_hourly_peaks_rewrites_only_affected_hours(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, top_lists.track_hourly_peaks, "readings", n=1
    )
    first_batch = [(1, "a", -1, 5), (2, "b", -2, 4), (3, "a", 0, 1)]
    harness.deliver(top_lists.HOURLY_PEAKS, readings=first_batch)
    peaks_df = harness.deliver(
        top_lists.HOURLY_PEAKS, readings=[(4, "b", -3600, 6), (5, "a", -1, 0)]
    )
    assert collect_rows(peaks_df) == [(-1, 1, "b", 6), (0, 1, "a", 1)]
    written_df = spark.read.parquet(Store(spark, harness.output).path("hourly_peaks"))
    assert collect_rows(written_df, "hour_no") == [(-1,)]


def test_segments_keep_highest_seq_for_out_of_order_readings(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, series.track_segments, "readings")
    harness.deliver(series.SEGMENTS, readings=[(9, "x", 10, 1), (3, "x", -1, 5)])
    segments_df = harness.deliver(
        series.SEGMENTS, readings=[(1, "x", 10, 99), (2, "x", 2, 4)]
    )
    assert collect_rows(series.format_segments(segments_df)) == [
        ("x", -1, 1, "-1:5"),
        ("x", 0, 2, "2:4,10:1"),
    ]


def test_running_query_updates_user_lookup(spark, tmp_path):
    job = enrichment.track_user_locations
    harness = StreamHarness(
        spark, tmp_path, job, "user_locations", interval="100 milliseconds"
    )
    query = harness.start()
    try:
        for record in [(5, "u", "middle", 1), (9, "u", None, 2), (1, "u", "first", 3)]:
            harness.land(user_locations=[record])
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    lookup_df = Store(spark, harness.output).read(enrichment.USER_LOOKUP)
    assert collect_rows(lookup_df) == [("u", "first", None, 9, 3)]


def test_unknown_location_is_retracted_when_user_record_arrives(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, products.track_location_counts, "purchases", "user_locations"
    )
    purchases = [("t", "p", user, 1, 1.0, 1) for user in ("a", "b")]
    initial_counts_df = harness.deliver(
        REACH, purchases=purchases, user_locations=[(1, "a", "north", 1)]
    )
    assert collect_rows(initial_counts_df) == [("p", 2)]
    assert collect_rows(
        harness.deliver(REACH, user_locations=[(2, "b", "north", 2)])
    ) == [("p", 1)]
    third_batch = [(3, "b", "north", 3), (4, "b", "south", 3), (5, "a", None, 3)]
    assert collect_rows(
        harness.deliver(REACH, purchases=purchases, user_locations=third_batch)
    ) == [("p", 3)]


def test_purchases_are_buffered_until_user_batches_are_complete(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, enrichment.settle_purchases, "purchases", "user_locations"
    )

    def collect_locations(df):
        return collect_rows(df, "transaction_id", "user_location")

    def process_batch(**records):
        return collect_locations(
            harness.deliver(enrichment.FINALIZED_PURCHASES, **records)
        )

    assert (
        process_batch(
            purchases=[("t1", "p", "u", 1, 1.0, 1), ("t2", "p", "u", 1, 1.0, 9)]
        )
        == []
    )
    assert process_batch(user_locations=[(1, "u", "early", 3)]) == []
    location_updates = [(2, "u", "in time", 3), (3, "u", "late", 4)]
    assert process_batch(user_locations=location_updates) == [("t1", "in time")]
    for _ in range(2):
        finalized_df = enrichment.settle_remaining(spark, harness.output)
        assert collect_locations(finalized_df) == [("t1", "in time"), ("t2", "late")]


def test_late_user_batch_applies_to_pending_purchases(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, enrichment.settle_purchases, "purchases", "user_locations"
    )
    purchases = [("written", "p", "u", 1, 1.0, 1), ("waiting", "p", "u", 1, 1.0, 3)]
    harness.deliver(
        enrichment.FINALIZED_PURCHASES,
        purchases=purchases,
        user_locations=[(1, "other", "west", 4)],
    )
    harness.deliver(
        enrichment.FINALIZED_PURCHASES, user_locations=[(2, "u", "north", 2)]
    )
    finalized_df = harness.deliver(
        enrichment.FINALIZED_PURCHASES, user_locations=[(3, "u", "south", 9)]
    )
    actual = collect_rows(finalized_df, "transaction_id", "user_location")
    assert actual == [("waiting", "north"), ("written", "unknown")]
    assert Store(spark, harness.output).note["metrics"] == {"n_late_user_records": 1}


def test_purchase_files_are_validated_and_appended_once(spark, tmp_path, output):
    users_df = spark.createDataFrame(
        [(1, "u1", "north", 1)], TABLE_SCHEMAS["user_locations"]
    )
    input_dir = tmp_path / "inbox"
    # The truncated line is synthetic test data.
    batches = [
        {"1.tsv": ["t1\tp\tu1\t1\t2.5", "t2\tp"]},
        {},
        {"2.tsv": ["t3\tp\tu2\t1\t1"]},
    ]
    for batch in batches:
        lines_df = read_text_stream(spark, write_text(input_dir, batch))
        enrichment.enrich_purchase_files(lines_df, users_df, output).awaitTermination()
    store = Store(spark, output)
    enriched_df = store.read(enrichment.ENRICHED)
    assert collect_rows(enriched_df, "transaction_id", "user_location") == [
        ("t1", "north"),
        ("t3", "unknown"),
    ]
    [(path, line)] = collect_rows(store.read(QUARANTINE), "file_path", "raw_line")
    assert (Path(path).name, line) == ("1.tsv", "t2\tp")


def test_stream_warns_about_skipped_hidden_files(spark, tmp_path, caplog):
    input_dir = write_text(tmp_path / "in", {"a.csv": ["key,1"], "_SUCCESS": []})
    read_text_stream(spark, input_dir)
    read_text_stream(spark, f"{input_dir}/*.tsv")
    assert "hidden" not in caplog.text

    write_text(tmp_path / "in", {"_b.csv": ["key,2"]})
    read_text_stream(spark, input_dir)
    assert "1 hidden file" in caplog.text and "_b.csv" in caplog.text
