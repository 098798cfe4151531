"""Test file-to-file reports on handwritten inputs that give a different result for each variant."""

import pytest

from keyfold.jobs import product_reports, top_lists
from keyfold.jobs.runner import QUARANTINE, MalformedInputError
from keyfold.jobs.series_report import report_sorted_series
from keyfold.sources import files
from keyfold.sources.store import Store
from tests.helpers import collect_rows, read_part_lines, list_visible_files, write_text

WEIGHT_FILES = {
    "1.csv": ["1,ash,9", "2,bo,12", "5,di,+7,,"],
    "2.csv": ["3,cy,12,tabby", "4,ash,3", "6,ed,5", "7,bo,1", "8,fi,007"],
}
COUNT_FILES = {
    "1.csv": ["ash,9", "bo,12", "cy,12", "di,7"],
    "2.csv": ["ash,3", "ed,5", "bo,1", "fi,7"],
}

# u1 changes location, u2 and u3 share one, u4 has no purchases, and u8 and u9 have no user record.
USER_LINES = ["u1 north", "u2 east", "u3 east", "u4 west", "u1 south"]
PURCHASE_LINES = [
    "t1 p3 u1 1 30.0",
    "t2 p1 u1 1 12.5",
    "t3 p1 u1 2 12.5",
    "t4 p4 u1 1 8.0",
    "t5 p1 u2 1 12.5",
    "t6 p1 u3 3 12.5",
    "t7 p2 u8 1 4.0",
    "t8 p2 u9 1 4.0",
    "t9 p4 u9 1 8.0",
    "t10 p5 u2 many 1.0",
]


@pytest.fixture
def weights(tmp_path):
    return write_text(tmp_path / "weights", WEIGHT_FILES)


@pytest.fixture
def tallies(tmp_path):
    return write_text(tmp_path / "tallies", COUNT_FILES)


@pytest.fixture
def users(tmp_path):
    return write_text(
        tmp_path / "users", {"1.tsv": [line.replace(" ", "\t") for line in USER_LINES]}
    )


@pytest.fixture
def purchases(tmp_path):
    lines = [line.replace(" ", "\t") for line in PURCHASE_LINES]
    return write_text(tmp_path / "purchases", {"1.tsv": lines})


@pytest.fixture
def published(spark, output):
    return lambda name="report": read_part_lines(Store(spark, output).path(name))


def test_top_weights(spark, weights, output, published):
    top_lists.report_top_weights(spark, weights, output, n=3)
    assert published() == ["7---fi", "9---ash", "12---cy"]


def test_top_records(spark, weights, output, published):
    top_lists.report_top_records(spark, weights, output, n=3)
    assert published("one_per_weight") == [
        "7 \t 8,fi,007",
        "9 \t 1,ash,9",
        "12 \t 3,cy,12,tabby",
    ]
    assert published("all_ties") == [
        "12 \t 2,bo,12,3,cy,12,tabby",
        "9 \t 1,ash,9",
        "7 \t 5,di,+7,8,fi,007",
    ]


def test_top_name_totals(spark, weights, output, published):
    top_lists.report_top_name_totals(spark, weights, output, n=2)
    assert published("one_per_total") == [
        "finaltop10 12 \t ash ",
        "finaltop10 13 \t bo ",
    ]
    assert published("all_ties") == ["13 \t bo", "12 \t ash,cy"]


def test_top_distinct_totals_when_n_exceeds_distinct_count(
    spark, tallies, output, published
):
    top_lists.report_top_distinct_totals(spark, tallies, output)
    assert published() == ["5--ed", "7--di", "12--ash", "13--bo"]


def test_top_keys_truncates_ties_at_limit(spark, tallies, output, published):
    top_lists.report_top_keys(spark, f"{tallies}/*.csv", output, n=4)
    assert published() == ["13--bo", "12--ash", "12--cy", "7--di"]


def test_location_counts(spark, users, purchases, output, published):
    product_reports.report_location_counts(spark, users, purchases, output, strict=True)
    assert sorted(published()) == ["p1,3", "p2,1", "p3,2", "p4,3", "p5,1"]


def test_location_sets(spark, users, purchases, output, published):
    product_reports.report_location_sets(spark, users, purchases, output)
    assert sorted(published()) == [
        "p1, [east, south]",
        "p2, [unknown]",
        "p3, [south]",
        "p4, [south, unknown]",
        "p5, [east]",
    ]


def test_buyer_counts(spark, purchases, output, published):
    product_reports.report_buyer_counts(spark, purchases, output)
    assert sorted(published()) == ["p1, 3", "p2, 2", "p3, 1", "p4, 2", "p5, 1"]


def test_known_locations_validates_every_field(spark, users, purchases, output):
    counts_df = product_reports.report_known_locations(spark, users, purchases, output)
    assert collect_rows(counts_df) == [("p1", 3), ("p3", 2), ("p4", 2)]
    assert collect_rows(Store(spark, output).read(QUARANTINE)) == [
        (
            "purchase_lines",
            f"file://{purchases}/1.tsv",
            "bad_number",
            "t10\tp5\tu2\tmany\t1.0",
        )
    ]


def test_sorted_series(spark, tmp_path, output, published):
    lines = {
        "1.csv": ["x,2,8", "y,4,1", "x,-1,5", "y,3,2"],
        "2.csv": ["x,10,6", "x,+02,4"],
    }
    report_sorted_series(spark, write_text(tmp_path / "readings", lines), output)
    assert sorted(published()) == ["x,-1:5,2:4,10:6", "y,3:2,4:1"]


def test_job_requires_input_and_output_paths(spark, weights, output):
    with pytest.raises(ValueError, match="input path"):
        report_sorted_series(spark, "", output)
    with pytest.raises(ValueError, match="output folder"):
        report_sorted_series(spark, weights, "")


def test_strict_mode_publishes_nothing_until_input_is_valid(spark, tallies, output):
    # The malformed line is synthetic test data.
    write_text(tallies, {"3.csv": ["gus,n/a"]})
    error_pattern = r"1 malformed .*3\.csv \(bad_number\): 'gus,n/a'"
    with pytest.raises(MalformedInputError, match=error_pattern):
        top_lists.report_top_keys(spark, tallies, output, strict=True)
    assert list_visible_files(output) == []
    write_text(tallies, {"3.csv": ["gus,99"]})
    top_df = top_lists.report_top_keys(spark, tallies, output, n=1, strict=True)
    assert collect_rows(top_df, "report_line") == [("99--gus",)]


@pytest.mark.parametrize("pattern", ["", "/*.csv"])
def test_reports_files_skipped_by_spark(spark, tallies, output, pattern):
    write_text(tallies, {"_3.csv": ["gus,99"], "_SUCCESS": []})
    with pytest.raises(MalformedInputError, match="_3.csv"):
        top_lists.report_top_keys(spark, tallies + pattern, output, strict=True)
    top_lists.report_top_keys(spark, tallies + pattern, output)
    quarantine_df = Store(spark, output).read(QUARANTINE)
    assert collect_rows(quarantine_df, "file_path", "reason") == [
        (f"file:{tallies}/_3.csv", "skipped_file")
    ]


def test_reruns_after_interruption_are_idempotent(
    spark, tallies, output, published, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "write_json", raise_interrupt)
        top_lists.report_top_keys(spark, tallies, output, n=1)
    for _ in range(2):
        top_lists.report_top_keys(spark, tallies, output, n=1)
    assert list_visible_files(output) == ["00000001"]
    assert published() == ["13--bo"]


def test_changed_input_or_settings_create_new_version(
    spark, tallies, output, published
):
    top_lists.report_top_keys(spark, tallies, output, n=1)
    assert top_lists.report_top_keys(spark, tallies, output, n=2).count() == 2
    write_text(tallies, {"3.csv": ["ed,2147483647"]})
    top_lists.report_top_keys(spark, tallies, output, n=2)
    assert published() == ["2147483652--ed", "13--bo"]
    assert read_part_lines(Store(spark, output, version=1).path("report")) == ["13--bo"]
