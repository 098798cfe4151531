"""Test that shuffle partitions stay balanced when one hot key accounts for half of all rows."""

from operator import add

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from keyfold.operators import groups, ordering, products, ranking, series
from keyfold.operators.joins import as_of_join
from tests.helpers import LARGE_DATA_SETTINGS, settings

N_ROWS = 120_000
N_PARTITIONS = 24


def as_points(frame):
    return frame.selectExpr(
        "key AS series_name", "int(seq * 150) AS tick", "value AS reading"
    )


def as_purchases(frame):
    return frame.selectExpr(
        "key AS user_id", "seq % 50001 AS product_id", "seq % 7 AS batch_no"
    )


def as_users(frame):
    columns = (
        "key AS user_id",
        "string(seq % 3) AS user_location",
        "seq",
        "seq % 7 AS batch_no",
    )
    return frame.selectExpr(*columns)


def running_maximum(frame):
    return ordering.aggregate_before(frame, ["key"], ["seq"], "max", "value", "highest")


def folded_sum(frame):
    return groups.fold_by_key(
        frame, "key", "seq", groups.Fold(lit(0).cast("bigint"), add, add)
    )


def located_as_of(frame):
    return as_of_join(
        as_purchases(frame), as_users(frame), "user_id", "batch_no", "seq", {}
    )


OPERATORS = {
    "top_rows": lambda df: ranking.top_rows(df, 10, [desc("seq")], within=["key"]),
    "top_distinct": lambda df: ranking.top_distinct(
        df, 10, "value", "seq", within=["key"]
    ),
    "rank_all": lambda df: ranking.rank_all(df, "key", "seq"),
    "aggregate_before": running_maximum,
    "paged_lists": lambda df: groups.paged_lists(df, ["key"], "value", ["seq"], 100),
    "fold_by_key": folded_sum,
    "number_points": lambda df: series.number_points(as_points(df)),
    "moving_average": lambda df: series.moving_average(as_points(df), 10),
    "constant_runs": lambda df: series.constant_runs(as_points(df)),
    "location_counts": lambda df: products.location_counts(
        as_purchases(df), as_users(df)
    ),
    "with_last_location": lambda df: products.with_last_location(
        as_purchases(df), as_users(df)
    ),
    "as_of_join": located_as_of,
}


@pytest.fixture
def frame(spark):
    seq = col("id")
    key = when(seq % 2 == 0, -1).otherwise(seq % 10_007)
    with settings(
        spark, {**LARGE_DATA_SETTINGS, "spark.sql.shuffle.partitions": N_PARTITIONS}
    ):
        yield spark.range(0, N_ROWS, numPartitions=6).select(
            key.alias("key"), seq.alias("seq"), F.hash(seq).alias("value")
        )


def get_shuffle_partition_sizes(node):
    """Yield the partition sizes, in bytes, of each shuffle under an executed plan node."""
    node_type = node.getClass().getSimpleName()
    if node_type == "ShuffleQueryStageExec" and node.mapStats().isDefined():
        yield list(node.mapStats().get().bytesByPartitionId())
    if node_type == "AdaptiveSparkPlanExec":
        yield from get_shuffle_partition_sizes(node.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from get_shuffle_partition_sizes(node.plan())
    for index in range(node.children().size()):
        yield from get_shuffle_partition_sizes(node.children().apply(index))


def get_max_partition_share(df):
    """Run the query and return its largest shuffle partition as a fraction of its largest shuffle."""
    df.collect()
    shuffle_sizes = list(
        get_shuffle_partition_sizes(df._jdf.queryExecution().executedPlan())
    )
    return max(map(max, shuffle_sizes)) / max(map(sum, shuffle_sizes))


@pytest.mark.parametrize("name", OPERATORS)
def test_hot_key_does_not_skew_partitions(frame, name):
    assert get_max_partition_share(OPERATORS[name](frame)) < 0.2


def test_null_hot_key_does_not_skew_partitions(frame):
    assert (
        get_max_partition_share(running_maximum(frame.replace(-1, None, "key"))) < 0.2
    )


def test_partition_share_detects_skew_from_repartition_by_key(frame):
    assert get_max_partition_share(frame.repartition("key")) > 0.4
