"""Tests for ordered and custom per-key operations, with a hot key that spans partitions."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_union, asc, desc, floor, forall, lit

from keyfold.jobs.tables import publish_table
from keyfold.operators import groups
from keyfold.operators.aggregates import (
    concat_distinct_by_key,
    concat_text_by_key,
    deduplicate_by_key,
    totals_by_key,
)
from keyfold.operators.ordering import aggregate_before, number_rows
from keyfold.sources.store import Store
from tests.helpers import sort_rows, collect_rows, read_parquet_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

KEYS = ["hot", None, "", "x", "y"]


@pytest.fixture(scope="module")
def records():
    rng = random.Random(1)
    keys = rng.choices(KEYS, weights=[12, 6, 1, 1, 1], k=400)
    return [(key, seq * 5, rng.randint(-9, 9)) for seq, key in enumerate(keys)]


@pytest.fixture(scope="module")
def values(records):
    return {key: [value for k, _, value in records if k == key] for key in KEYS}


@pytest.fixture
def frame(spark, records):
    shuffled = random.Random(2).sample(records, len(records))
    return spark.createDataFrame(shuffled, "key string, seq bigint, value int")


def test_totals_do_not_overflow_int32(spark):
    records = [("a", 2**31 - 1), ("a", 1), ("b", None), (None, 1)]
    df = spark.createDataFrame(records, "key string, value int")
    assert collect_rows(totals_by_key(df, ["key"], "value")) == [("a", 2**31)]


@pytest.mark.parametrize(("keep", "index"), [("first", 0), ("last", -1)])
def test_deduplicate_keeps_one_row_per_key(frame, values, keep, index):
    deduplicated_df = deduplicate_by_key(frame, ["key"], "seq", keep=keep)
    assert dict(collect_rows(deduplicated_df, "key", "value")) == {
        key: values[key][index] for key in KEYS
    }


def test_concat_text_preserves_order_and_duplicates_across_chunks(frame, values):
    concatenated_df = concat_text_by_key(
        frame,
        ["key"],
        frame.value.cast("string"),
        order=frame.seq,
        piece=floor(frame.seq / 100),
        name="text",
    )
    expected = [
        (key, len(values[key]), ",".join(map(str, values[key]))) for key in KEYS
    ]
    assert collect_rows(concatenated_df) == sort_rows(expected)


def test_concat_distinct_sorts_by_value(frame, values):
    text_by_key = dict(
        collect_rows(
            concat_distinct_by_key(frame, ["key"], "value", name="text"), "key", "text"
        )
    )
    assert text_by_key == {
        key: ",".join(map(str, sorted(set(values[key])))) for key in KEYS
    }


def test_numbered_rows_are_written_in_order(spark, frame, records, output):
    publish_table(
        number_rows(frame, [desc("value"), asc("seq")], "place"), output, "test"
    )
    parts = read_parquet_rows(Store(spark, output).path("result"))
    written = [(row_number, seq) for part in parts for row_number, _, seq, _ in part]
    ordered = sorted(records, key=lambda record: (-record[2], record[1]))
    assert len(parts) > 1
    assert written == [
        (row_number, seq) for row_number, (_, seq, _) in enumerate(ordered, 1)
    ]


@pytest.mark.parametrize(("how", "step"), [("sum", None), ("max", max)])
def test_running_aggregates_carry_across_partitions(frame, values, how, step):
    rows = collect_rows(
        aggregate_before(frame, ["key"], ["seq"], how, "value", "before")
    )
    for key in KEYS:
        running_values = [row[-1] for row in rows if row[0] == key]
        assert running_values == [None, *accumulate(values[key][:-1], step)]


def test_fold_state_is_independent_of_partitioning(frame, values):
    distinct_strings_fold = groups.Fold(
        start=array().cast("array<string>"),
        add=lambda acc, value: array_union(acc, array(value.cast("string"))),
        merge=lambda a, b: array_union(a, b),
    )
    folded = groups.fold_by_key(
        frame.repartition(23), "key", "value", distinct_strings_fold
    ).collect()
    assert {row.key: sorted(row.state) for row in folded} == {
        key: sorted({str(value) for value in values[key]}) for key in KEYS
    }


def test_group_transform_yields_zero_or_more_rows_per_group(frame, records):
    def find_new_maxima(items):
        def exceeds_preceding(item, index):
            return forall(
                F.slice(items, 1, index), lambda earlier: earlier.value < item.value
            )

        return F.filter(F.filter(items, exceeds_preceding), lambda item: item.value > 7)

    transform = groups.GroupTransform(
        find_new_maxima, is_open=lambda _: lit(True), stitch=find_new_maxima
    )
    result_df = groups.flat_map_groups(
        frame, ["key"], "seq", floor(frame.seq / 100), transform
    )
    max_by_key, expected = dict.fromkeys(KEYS, 7), []
    for key, seq, value in records:
        if value > max_by_key[key]:
            max_by_key[key] = value
            expected.append((key, seq, value))
    assert collect_rows(result_df) == sort_rows(expected)


def test_group_transform_without_partial_results_needs_no_merge(frame, records):
    transform = groups.GroupTransform(
        lambda items: F.filter(items, lambda item: item.value == 9)
    )
    result_df = groups.flat_map_groups(
        frame, ["key"], "seq", floor(frame.seq / 100), transform
    )
    assert collect_rows(result_df) == sort_rows(
        record for record in records if record[2] == 9
    )


@pytest.mark.parametrize("order", [["seq"], []])
def test_paged_lists_contain_each_value_once(frame, values, order):
    pages = collect_rows(
        groups.paged_lists(frame, ["key"], "value", order, page_size=4)
    )
    for key in KEYS:
        ordered_values = values[key] if order else sorted(values[key])
        expected = [
            ordered_values[start : start + 4]
            for start in range(0, len(ordered_values), 4)
        ]
        assert [page[1:] for page in pages if page[0] == key] == list(
            enumerate(expected, 1)
        )


def test_cogroup_aligns_pages_across_inputs(spark):
    location_rows = [("a", "z", 1), ("a", "y", 2), ("b", "x", 3)]
    product_rows = [("a", "q"), ("a", "p"), ("a", "q"), ("c", "r")]
    inputs = {
        "places": spark.createDataFrame(location_rows, ["k", "v", "seq"]),
        "goods": spark.createDataFrame(product_rows, ["k", "v"]),
    }
    assert collect_rows(
        groups.cogroup_pages(inputs, "k", "v", ["seq"], page_size=2)
    ) == [
        ("a", 1, ["z", "y"], ["p", "q"]),
        ("a", 2, [], ["q"]),
        ("b", 1, ["x"], []),
        ("c", 1, [], ["r"]),
    ]


@pytest.mark.parametrize("spread", [False, True])
def test_explode_range_covers_multiple_strides(spark, monkeypatch, spread):
    monkeypatch.setattr(groups, "RANGE_STRIDE", 4)
    ranges_df = spark.createDataFrame(
        [(1, 9), (20, 20), (31, 30)], "low bigint, high bigint"
    )
    exploded_df = groups.explode_range(
        ranges_df, ranges_df.low, ranges_df.high, "n", spread=spread
    )
    assert collect_rows(exploded_df, "n") == [(n,) for n in [*range(1, 10), 20]]
