import gzip

import pytest

from keyfold.jobs.ingest import FILE_COUNTS, audit_lines
from keyfold.sources.feeds import TALLIES, USERS
from keyfold.sources.store import Store
from keyfold.sources.text import (
    list_files,
    number_lines,
    read_lines,
    with_position,
    write_files,
)
from tests.helpers import collect_rows, settings, write_text


def read_numbered_rows(spark, path):
    lines_df = number_lines(with_position(read_lines(spark, path)))
    return collect_rows(lines_df, "file_name", "line_no", "raw_line")


def test_read_lines_accepts_file_folder_or_glob(spark, tmp_path):
    input_dir = write_text(
        tmp_path, {"a.csv": ["x", "", "x"], "b c%.txt": [' "y"\t'], "empty": []}
    )
    csv_rows = [("a.csv", 1, "x"), ("a.csv", 2, ""), ("a.csv", 3, "x")]
    assert read_numbered_rows(spark, input_dir) == [
        *csv_rows,
        ("b c%.txt", 1, ' "y"\t'),
    ]
    assert read_numbered_rows(spark, f"{input_dir}/a.csv") == csv_rows
    assert read_numbered_rows(spark, f"{input_dir}/*.csv") == csv_rows


@pytest.mark.usefixtures("either_size")
def test_line_numbers_and_order_do_not_depend_on_input_splits(spark, tmp_path):
    line_counts = {"a": 30, "b": 3000}
    files = {
        name: [f"{name} line {n}" for n in range(n_lines)]
        for name, n_lines in line_counts.items()
    }
    input_dir = write_text(tmp_path, files)
    expected = [
        (name, n, line) for name in files for n, line in enumerate(files[name], 1)
    ]
    assert read_numbered_rows(spark, input_dir) == expected
    sorted_rows = (
        with_position(read_lines(spark, input_dir)).orderBy("position").collect()
    )
    assert [row.raw_line for row in sorted_rows] == [line for _, _, line in expected]


def test_files_with_same_name_are_numbered_independently(spark, tmp_path):
    input_dir = write_text(tmp_path, {"day1/data": ["a", "b"], "day2/data": ["c"]})
    assert read_numbered_rows(spark, input_dir) == [
        ("data", 1, "a"),
        ("data", 1, "c"),
        ("data", 2, "b"),
    ]


def test_compression_line_endings_and_byte_order_marks(spark, tmp_path):
    (tmp_path / "a.gz").write_bytes(gzip.compress("\N{BYTE ORDER MARK}x\r\ny".encode()))
    assert read_numbered_rows(spark, str(tmp_path)) == [
        ("a.gz", 1, "x"),
        ("a.gz", 2, "y"),
    ]


def test_line_numbers_are_stable_when_split_size_changes(spark, tmp_path):
    input_dir = write_text(tmp_path, {"a": [f"line {n}" for n in range(1, 501)]})
    lines_df = number_lines(with_position(read_lines(spark, input_dir)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert collect_rows(lines_df, "line_no", "raw_line") == [
            (n, f"line {n}") for n in range(1, 501)
        ]


@pytest.mark.usefixtures("as_if_large")
def test_large_file_round_trips_through_multiple_part_files(spark, tmp_path):
    records = [(n * 7, "big one.csv", f"\N{BYTE ORDER MARK}{n}") for n in range(200)]
    lines_df = spark.createDataFrame(
        records[::-1], "seq bigint, file_name string, raw_line string"
    )
    write_files(lines_df, f"{tmp_path}/out")
    assert len(list(tmp_path.glob("out/*/part-*"))) > 1
    assert len(list_files(spark, f"{tmp_path}/out")) == 1
    expected = [(name, n, line) for n, (_, name, line) in enumerate(records, 1)]
    assert read_numbered_rows(spark, f"{tmp_path}/out") == expected


def test_audit_reports_malformed_line_numbers_and_per_file_counts(
    spark, tmp_path, output
):
    # The malformed lines are synthetic test data.
    inputs = {
        TALLIES: write_text(
            tmp_path / "t", {"1": ["a,1", "", "b,2", "c,x"], "2": ["a,1"]}
        ),
        USERS: write_text(tmp_path / "u", {"1": ["u1"]}),
    }
    assert collect_rows(audit_lines(spark, inputs, output)) == [
        ("tally_lines", "1", 2, "missing_field", ""),
        ("tally_lines", "1", 4, "bad_number", "c,x"),
        ("user_lines", "1", 1, "missing_field", "u1"),
    ]
    assert collect_rows(Store(spark, output).read(FILE_COUNTS)) == [
        ("tally_lines", "1", 2, 2),
        ("tally_lines", "2", 1, 0),
        ("user_lines", "1", 0, 1),
    ]
