import inspect

import pytest
from pyspark.sql import DataFrame

from keyfold import cli
from keyfold.sources.feeds import TABLE_SCHEMAS
from tests.helpers import collect_rows, read_part_lines, write_text


@pytest.fixture
def run(spark, capsys):
    """Return a helper that runs the CLI and returns the output directory it prints."""

    def run_cli(*argv):
        cli.main(argv)
        return capsys.readouterr().out.strip()

    return run_cli


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_job_supports_help_and_requires_paths(job, capsys):
    command = job.__name__.replace("_", "-")
    for argv, exit_code in [([command, "--help"], 0), ([command], 2)]:
        with pytest.raises(SystemExit) as exc_info:
            cli.main(argv)
        assert exc_info.value.code == exit_code
    assert "output" in capsys.readouterr().err
    parameters = inspect.signature(job).parameters.values()
    assert {p.name for p in parameters if p.annotation is DataFrame} == set(
        cli.JOBS[job]
    )


def test_report_applies_cli_options(run, tmp_path, output):
    # The blank line is deliberately malformed input.
    tallies = write_text(tmp_path / "in", {"1.csv": ["a,1", "b,2", "", "c,3"]})
    with pytest.raises(SystemExit, match="1 malformed line"):
        run("report-top-keys", tallies, output, "--strict")
    output_dir = run("report-top-keys", tallies, output, "--n", "2")
    assert read_part_lines(f"{output_dir}/report") == ["3--c", "2--b"]


def test_load_text_uses_layout_options(spark, run, tmp_path, output):
    path = write_text(tmp_path / "in", {"1.txt": ["x|7|a"]})
    layout_args = ["--separator", "|", "--fields", "name string at 2, size int at 1"]
    output_dir = run("load-text", path, output, *layout_args)
    assert collect_rows(spark.read.parquet(f"{output_dir}/result")) == [
        ("1.txt", "a", 7)
    ]


def test_stream_processes_available_files_and_stops(spark, run, tmp_path, output):
    tallies = spark.createDataFrame(
        [("a", 1, 1), ("a", 2, 1)], TABLE_SCHEMAS["tallies"]
    )
    tallies.coalesce(1).write.option("maxRecordsPerFile", 1).parquet(f"{tmp_path}/in")
    output_dir = run(
        "track-top-totals", f"{tmp_path}/in", output, "--files-per-batch", "1"
    )
    assert output_dir == f"{output}/00000002/"
    assert collect_rows(spark.read.parquet(f"{output_dir}/top_totals")) == [(1, "a", 3)]


def test_initializes_and_updates_totals_table(spark, run, tmp_path, output):
    history = spark.createDataFrame(
        [("a", 1, 1), ("b", 1, 2)], TABLE_SCHEMAS["tallies"]
    )
    history.write.parquet(f"{tmp_path}/history")
    export_dir = run("export-tallies", f"{tmp_path}/history", f"{tmp_path}/exported")
    audit_dir = run(
        "audit-feeds", f"{tmp_path}/audit", "--tallies", f"{export_dir}/text"
    )
    assert spark.read.parquet(f"{audit_dir}/quarantine").isEmpty()
    run("start-totals", f"{tmp_path}/history", output)
    output_dir = run(
        "update-totals", f"{export_dir}/text", output, "--max-files", "1", "--strict"
    )
    assert collect_rows(spark.read.parquet(f"{output_dir}/totals")) == [("a", 2)]


def test_runs_query_by_name(spark, run, sample_dir, output):
    output_dir = run("query", "bottom_n_totals", sample_dir, output)
    assert spark.read.parquet(f"{output_dir}/result").count() == 5
