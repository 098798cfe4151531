import pytest
from hypothesis import given, strategies
from hypothesis import settings as examples
from pyspark.sql.functions import asc, col, desc

from keyfold.operators import ranking
from tests.helpers import get_executed_plan, collect_rows, settings

SCHEMA = "seq int, name string, score int"


@pytest.fixture
def scores(spark):
    records = [(1, "a", 9), (2, "b", 9), (3, "c", 7), (4, "d", 5), (5, "e", None)]
    return spark.createDataFrame(records, SCHEMA)


def test_top_n_variants_handle_ties_differently(scores):
    order_by = [desc("score"), asc("name")]
    columns = ("rank_no", "name")
    assert collect_rows(ranking.top_rows(scores, 2, order_by), *columns) == [
        (1, "a"),
        (2, "b"),
    ]
    assert collect_rows(ranking.top_distinct(scores, 2, "score", "seq"), *columns) == [
        (1, "b"),
        (2, "c"),
    ]
    with_ties_df = ranking.top_with_ties(scores, 2, "score")
    assert collect_rows(with_ties_df, *columns) == [(1, "a"), (1, "b"), (2, "c")]


def test_bottom_n_excludes_null_scores(scores):
    lowest_df = ranking.top_distinct(
        scores, 99, "score", "seq", keep="first", lowest=True
    )
    assert collect_rows(lowest_df, "rank_no", "name") == [(1, "d"), (2, "c"), (3, "a")]


def test_top_n_rejects_n_below_one(scores):
    with pytest.raises(ValueError, match="at least 1"):
        ranking.top_with_ties(scores, 0, "score")


@examples(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    values=strategies.lists(
        strategies.none() | strategies.integers(-4, 4), max_size=25
    ),
    n=strategies.integers(1, 5),
    n_parts=strategies.integers(1, 4),
)
def test_merged_top_lists_match_global_top_n(spark, values, n, n_parts):
    records = [(seq, f"part{seq % n_parts}", score) for seq, score in enumerate(values)]
    last_seq = {score: seq for seq, _, score in records if score is not None}
    top_scores = sorted(last_seq, reverse=True)[:n]
    expected = [
        (rank, score, last_seq[score]) for rank, score in enumerate(top_scores, 1)
    ]

    df = spark.createDataFrame(records, SCHEMA).coalesce(n_parts)
    group_top_df = ranking.top_distinct(df, n, "score", "seq", within=["name"])
    merged_df = ranking.merge_top_lists([group_top_df, group_top_df], n, "score", "seq")
    assert collect_rows(merged_df, "rank_no", "score", "seq") == expected
    global_top_df = ranking.top_distinct(df, n, "score", "seq")
    assert collect_rows(global_top_df, "rank_no", "score", "seq") == expected


@pytest.mark.usefixtures("as_if_large")
def test_large_top_n_avoids_single_task_and_broadcast(spark, monkeypatch):
    monkeypatch.setattr(ranking, "MAX_SHORT_LIST", 10)
    df = spark.range(300).withColumn("score", col("id") % 100)
    with_ties_df = ranking.top_with_ties(df, 40, "score")
    assert "TakeOrdered" not in get_executed_plan(with_ties_df)
    expected = sorted((100 - n % 100, n) for n in range(300) if n % 100 >= 60)
    assert collect_rows(with_ties_df, "rank_no", "id") == expected


@pytest.mark.parametrize(
    ("threshold", "safeguard"), [("1000", "Partial"), ("2", "_heat")]
)
def test_top_rows_prunes_groups_before_final_shuffle(spark, threshold, safeguard):
    df = spark.range(100).withColumn("group", col("id") < 2)
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}):
        top_df = ranking.top_rows(df, 3, [desc("id")], within=["group"])
        assert safeguard in get_executed_plan(top_df)
        assert collect_rows(top_df, "id", "rank_no") == [
            (0, 2),
            (1, 1),
            (97, 3),
            (98, 2),
            (99, 1),
        ]


def test_top_with_ties_filters_rows_without_shuffling_them(spark):
    df = spark.range(1000).select(
        col("id").alias("payload"), (col("id") % 2).alias("score")
    )
    plan = get_executed_plan(ranking.top_with_ties(df, 1, "score"))
    assert "TakeOrderedAndProject" in plan
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.usefixtures("either_size")
def test_rank_all_returns_row_number_dense_rank_and_tie_columns(scores):
    ranked_df = ranking.rank_all(scores, "score", "name")
    assert collect_rows(
        ranked_df, "name", "row_rank", "score_rank", "n_tied", "first_of_tie"
    ) == [
        ("a", 1, 1, 2, True),
        ("b", 2, 1, 2, False),
        ("c", 3, 2, 1, True),
        ("d", 4, 3, 1, True),
    ]


@pytest.mark.parametrize(
    ("percent", "names"), [(50, "a"), (51, "ab"), (75, "ab"), (100, "abc")]
)
def test_top_by_cumulative_share_stops_at_threshold(spark, percent, names):
    records = [
        (1, "a", 10),
        (1, "c", 5),
        (1, "b", 5),
        (1, "d", 0),
        (1, "e", -9),
        (1, "f", None),
    ]
    df = spark.createDataFrame(records, "shop int, name string, units int")
    top_df = ranking.top_by_cumulative_share(
        df, percent, "units", "name", within="shop"
    )
    assert collect_rows(top_df, "name", "group_total") == [(name, 20) for name in names]


def test_key_reenters_leaderboard_without_new_records(spark):
    records = [
        (10, "a", 5),
        (10, "b", 3),
        (20, "c", 9),
        (25, "d", None),
        (9000, "a", -4),
    ]
    df = spark.createDataFrame(records, "day int, key string, amount int")
    assert collect_rows(ranking.leaderboard_history(df, 2, "key", "amount", "day")) == [
        (10, 1, "a", 5, None),
        (10, 2, "b", 3, None),
        (20, 1, "c", 9, None),
        (20, 2, "a", 5, 1),
        (9000, 1, "c", 9, 1),
        (9000, 2, "b", 3, None),
    ]
