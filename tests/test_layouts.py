import pytest
from pyspark.errors import PySparkException

from keyfold.jobs.export import export_table, publish_lines
from keyfold.jobs.ingest import load_table
from keyfold.sources.feeds import PURCHASE_PAIRS, PURCHASES, TALLIES
from keyfold.sources.layouts import Field, Layout
from keyfold.sources.store import Store
from tests.helpers import get_executed_plan, collect_rows


def make_lines_df(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "raw_line string")


def test_each_line_is_accepted_or_rejected_with_a_reason(spark, output):
    valid = {"a,1,extra": ("a", 1), ",2": ("", 2), "a,+5,,": ("a", 5)}
    # The malformed lines are synthetic test data.
    invalid = dict.fromkeys(["", "a", "a,", ",,,", "a\t1"], "missing_field")
    invalid |= dict.fromkeys(
        ["a,x", "a, 5", "a,5.0", "a,2147483648", '"a,b",1', "a,,1"], "bad_number"
    )
    accepted_df, rejected_df = TALLIES.sort_out(
        make_lines_df(spark, [*valid, *invalid]), output
    )
    assert collect_rows(accepted_df, "tally_key", "amount") == sorted(valid.values())
    assert collect_rows(rejected_df, "raw_line", "reason") == sorted(invalid.items())


def test_declared_fields_are_validated_even_if_unused(spark, tmp_path, caplog):
    lines_df = make_lines_df(
        spark, ["t1\tp1\tu1\t1\tfree", "t2\tp2\tu2", "t3\tp3\t\t1\t2.5"]
    )
    assert collect_rows(
        PURCHASES.accepted(lines_df, f"{tmp_path}/all"), "product_id"
    ) == [("p3",)]
    assert (
        f"2 malformed line(s) of purchase_lines are set aside in {tmp_path}/all"
        in caplog.text
    )
    pairs_df = PURCHASE_PAIRS.accepted(lines_df, f"{tmp_path}/pairs")
    assert collect_rows(pairs_df, "user_id") == [("",), ("u1",), ("u2",)]


def test_fail_fast_scan_is_non_nullable_and_validates_pruned_columns(spark):
    valid_df = PURCHASES.checked(make_lines_df(spark, ["t\tp\t\t1\t2.5"])).select(
        PURCHASES.names
    )
    assert collect_rows(valid_df) == [("t", "p", "", 1, 2.5)]
    assert ", ".join(map(" ".join, valid_df.dtypes)) == PURCHASES.schema
    assert not any(field.nullable for field in valid_df.schema)
    # The invalid price is synthetic test data.
    invalid_df = PURCHASES.checked(make_lines_df(spark, ["t\tp\tu\t1\tfree"]))
    for action in (invalid_df.count, invalid_df.select("product_id").collect):
        with pytest.raises(PySparkException, match="bad_number"):
            action()


def test_each_line_is_split_only_once(spark):
    assert (
        get_executed_plan(PURCHASES.checked(make_lines_df(spark, ["x"]))).count(
            "split("
        )
        == 1
    )


def test_fields_can_be_declared_in_any_order(spark, output):
    layout = Layout.of("feed", "|", "size bigint at 2, unit string, name string at 0")
    assert layout.fields == (
        Field("size", 2, "bigint"),
        Field("unit", 3),
        Field("name", 0),
    )
    accepted_df = layout.accepted(
        make_lines_df(spark, ["disk|?|5000000000|B", "disk|?|5"]), output
    )
    assert collect_rows(accepted_df, *layout.names) == [(5_000_000_000, "B", "disk")]


@pytest.mark.parametrize("schema", ["name", "day date", "name string at x", ""])
def test_rejects_invalid_schema(schema):
    with pytest.raises(ValueError):
        Layout.of("feed", ",", schema)


def test_rejects_field_name_collision(spark):
    with pytest.raises(ValueError, match="in use: reason"):
        Layout.of("feed", ",", "reason string").parse(make_lines_df(spark, ["x"]))


def test_export_round_trips_valid_rows_and_quarantines_invalid_rows(spark, tmp_path):
    layout = Layout.of("feed", ";", "id int, price double, label string at 3")
    valid_rows = [(1, 0.1, "a,b"), (1, 0.1, "a,b"), (-(2**31), 1e-300, ' "é" ')]
    invalid_rows = {
        (None, 1.0, "a"): "null_value",
        (2, 1.0, "a;b"): "reserved_character",
        (3, 1.0, "a\rb"): "reserved_character",
        (4, 1.0, "\N{BYTE ORDER MARK}"): "reserved_character",
        (5, float("-inf"), "a"): "bad_number",
        (6, float("nan"), "a"): "bad_number",
        (7, 1.0, ""): "missing_field",
    }
    spark.createDataFrame([*valid_rows, *invalid_rows], layout.schema).write.parquet(
        f"{tmp_path}/table"
    )
    for _ in range(2):
        export_table(spark, f"{tmp_path}/table", f"{tmp_path}/out", layout)
    export_store = Store(spark, f"{tmp_path}/out")
    assert export_store.versions() == [1]
    loaded_df = load_table(
        spark, export_store.path("text"), f"{tmp_path}/in", layout, strict=True
    )
    assert collect_rows(loaded_df, *layout.names) == sorted(valid_rows)
    quarantine_df = spark.read.parquet(export_store.path("quarantine"))
    assert collect_rows(quarantine_df, "id", "reason") == [
        (row[0], reason) for row, reason in invalid_rows.items()
    ]


def test_publish_lines_writes_one_line_per_valid_row(spark, output):
    totals_df = spark.createDataFrame(
        [("a", 1), ("b\nc", 2), (None, 3)], "key string, total int"
    )
    assert collect_rows(publish_lines(totals_df, "{total}--{key}", output)) == [
        ("1--a",)
    ]
    quarantine_df = spark.read.parquet(Store(spark, output).path("quarantine"))
    assert collect_rows(quarantine_df, "total", "reason") == [
        (2, "reserved_character"),
        (3, "null_value"),
    ]
