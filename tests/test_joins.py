import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from keyfold.operators.joins import (
    as_of_join,
    balanced_join,
    join_with_defaults,
    lookup_join,
    union_tagged,
)
from keyfold.operators.skew import HotKeys
from tests.helpers import get_executed_plan, collect_rows


@pytest.fixture
def facts(spark):
    records = [("a", 1), ("a", 1), ("b", 2), ("z", 3), (None, 4)]
    return spark.createDataFrame(records, "k string, n int")


@pytest.fixture
def dimension(spark):
    records = [
        ("a", "new", 9),
        ("a", "old", 1),
        ("b", "old", 2),
        ("b", None, 3),
        (None, "lost", 4),
    ]
    return spark.createDataFrame(records, "k string, place string, seq int")


def make_skewed_df(spark, n_rows, hot_key, value_col):
    """Build a DataFrame where a third of the rows have ``hot_key`` and some have a null key."""
    key = when(col("id") % 3 == 0, hot_key).when(col("id") % 50 != 1, col("id") % 400)
    return spark.range(0, n_rows, numPartitions=12).select(
        key.alias("k"), col("id").alias(value_col)
    )


def largest_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("either_size")
def test_duplicate_dimension_keys_fan_out_fact_rows(facts, dimension):
    joined_df = join_with_defaults(facts, dimension, "k", {"place": "?"})
    assert collect_rows(joined_df, "n", "place") == [
        *[(1, "new")] * 2,
        *[(1, "old")] * 2,
        (2, "?"),
        (2, "old"),
        (3, "?"),
        (4, "?"),
    ]


@pytest.mark.parametrize(
    ("keep", "of_a", "of_b"), [("first", "old", "old"), ("last", "new", "?")]
)
def test_lookup_join_uses_one_row_per_key_without_skipping_nulls(
    facts, dimension, keep, of_a, of_b
):
    joined_df = lookup_join(facts, dimension, "k", "seq", {"place": "?"}, keep=keep)
    assert joined_df.columns == ["k", "n", "place"]
    assert collect_rows(joined_df, "n", "place") == [
        (1, of_a),
        (1, of_a),
        (2, of_b),
        (3, "?"),
        (4, "?"),
    ]


@pytest.mark.parametrize(
    ("grace", "places"),
    [(0, ["?", "first", "newest", "newest"]), (1, ["first", *["newest"] * 3])],
)
def test_as_of_join_uses_latest_row_available_within_grace_period(spark, grace, places):
    days_df = spark.createDataFrame(
        [("a", day) for day in (1, 2, 3, 2**31 - 1)], "k string, day int"
    )
    records = [
        ("a", 2, 1, "first"),
        ("a", 3, 9, "newest"),
        ("a", 3, 2, "old"),
        ("a", 4, 5, "late"),
    ]
    history_df = spark.createDataFrame(
        records, "k string, day int, seq int, place string"
    )
    joined_df = as_of_join(
        days_df, history_df, "k", "day", "seq", {"place": "?"}, grace=grace
    )
    assert [place for _, _, place in collect_rows(joined_df)] == places


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(("left_hot", "right_hot"), [(7, 7), (7, 8), (-1, 8), (7, -1)])
def test_balanced_join_matches_plain_join_with_skew_on_either_side(
    spark, how, left_hot, right_hot
):
    left = make_skewed_df(spark, 600, left_hot, "a")
    right = make_skewed_df(spark, 30, right_hot, "b")
    assert collect_rows(balanced_join(left, right, "k", how)) == collect_rows(
        left.join(right, "k", how)
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "case", ["hot key", "identical rows", "null key", "hot on the right"]
)
def test_hot_key_rows_are_distributed_across_partitions(spark, case):
    hot_key = None if case == "null key" else 7
    skewed_df = make_skewed_df(spark, 6000, hot_key, "a")
    skewed_df = skewed_df.drop("a") if case == "identical rows" else skewed_df
    unique_keys_df = spark.range(400).select(col("id").alias("k"), col("id").alias("b"))
    sides = (
        (unique_keys_df, skewed_df)
        if case == "hot on the right"
        else (skewed_df, unique_keys_df)
    )
    joined_df = balanced_join(*sides, "k", "left").withColumn(
        "task", spark_partition_id()
    )
    assert (
        largest_partition_share(
            joined_df.filter(col("k").eqNullSafe(hot_key) & (col("task") >= 0))
        )
        < 0.6
    )


def test_only_hot_keys_are_salted(spark):
    hot_keys = HotKeys.of(make_skewed_df(spark, 6000, 7, "a"), "k")
    assert list(hot_keys.pieces) == [7]
    assert (
        hot_keys.replicate(spark.range(10).toDF("k"), "piece").count()
        == 9 + hot_keys.pieces[7]
    )


def test_broadcasts_only_when_estimated_size_is_small(spark):
    left = spark.range(100)
    small_df = spark.range(1000)
    large_df = spark.range(10**9)
    assert "_piece" not in get_executed_plan(
        balanced_join(left, small_df, "id", "left")
    )
    shuffle_join_df = balanced_join(left, large_df, "id", "left", right_is_unique=True)
    assert "Broadcast" not in get_executed_plan(shuffle_join_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_broadcast_threshold_can_be_lowered_per_join(spark, how):
    left = make_skewed_df(spark, 600, 7, "a")
    right = make_skewed_df(spark, 30, 8, "b")
    assert "Broadcast" in get_executed_plan(
        balanced_join(left, right, "k", how, max_broadcast_bytes=10**6)
    )
    shuffle_join_df = balanced_join(left, right, "k", how, max_broadcast_bytes=10)
    assert collect_rows(shuffle_join_df) == collect_rows(left.join(right, "k", how))
    assert "Broadcast" not in get_executed_plan(shuffle_join_df)


def test_rejects_unsupported_join_type(facts, dimension):
    with pytest.raises(ValueError, match="'inner' or 'left'"):
        balanced_join(facts, dimension, "k", "full")


def test_filtering_union_by_tag_returns_source_rows(facts, dimension):
    union_df = union_tagged({"F": facts, "D": dimension})
    assert collect_rows(
        union_df.filter("source_tag = 'F'"), *facts.columns
    ) == collect_rows(facts)
    assert collect_rows(
        union_df.filter("source_tag = 'D'"), *dimension.columns
    ) == collect_rows(dimension)
