"""Tests comparing approximate queries with exact results."""

import pytest
from pyspark.sql.functions import col, length, theta_sketch_estimate, when

from keyfold.operators import sketches
from keyfold.plans import estimates
from keyfold.plans.products import PRODUCT_BUYER_COUNT_SQL
from keyfold.plans.shared_sql import PURCHASES_WITH_LOCATION
from tests import made_up_tables
from tests.helpers import run_duckdb, collect_rows


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close(estimated, exact):
    estimated, exact = (
        {row[:-1]: row[-1] for row in table} for table in (estimated, exact)
    )
    assert estimated == pytest.approx(exact, rel=0.05)


def test_approx_product_buyer_count(spark, data_dir):
    estimated = collect_rows(estimates.approx_product_buyer_count(spark, data_dir))
    assert_close(estimated, run_duckdb(data_dir, PRODUCT_BUYER_COUNT_SQL).fetchall())


def test_approx_buyers_to_date(spark, data_dir):
    exact_sql = f"""
        WITH seen AS (
            SELECT DISTINCT user_location, batch_no, user_id FROM {PURCHASES_WITH_LOCATION}
            WHERE user_id IS NOT NULL
        )
        SELECT a.user_location, a.batch_no, count(DISTINCT b.user_id)
        FROM (SELECT DISTINCT user_location, batch_no FROM seen) a
        JOIN seen b ON a.user_location = b.user_location AND b.batch_no <= a.batch_no GROUP BY ALL
    """
    estimated = collect_rows(estimates.approx_buyers_to_date(spark, data_dir))
    assert_close(estimated, run_duckdb(data_dir, exact_sql).fetchall())


def test_buyer_estimates_stay_accurate_beyond_sketch_capacity(spark, tmp_path):
    buyers = [(f"u{n + 30_000 * day}", day) for day in range(3) for n in range(60_000)]
    purchase_rows = [("t", "p", buyer, 1, 1.0, day) for buyer, day in buyers]
    data_dir = made_up_tables.write(tmp_path, {"purchases": purchase_rows})
    [(_, buyers)] = collect_rows(estimates.approx_product_buyer_count(spark, data_dir))
    to_date = [
        row[-1]
        for row in collect_rows(estimates.approx_buyers_to_date(spark, data_dir))
    ]
    assert 120_000 != buyers == pytest.approx(120_000, rel=0.05)
    exact = [60_000, 90_000, 120_000]
    assert exact != to_date == pytest.approx(exact, rel=0.03)


def test_approx_frequent_keys(spark, data_dir):
    counts_sql = "SELECT tally_key, count(*) FROM tallies WHERE tally_key IS NOT NULL GROUP BY ALL"
    exact = dict(run_duckdb(data_dir, counts_sql).fetchall())
    total = sum(exact.values())
    estimated = dict(collect_rows(estimates.approx_frequent_keys(spark, data_dir)))
    assert {key for key, count in exact.items() if count >= 0.002 * total} <= set(
        estimated
    )
    for key, estimate in estimated.items():
        assert exact[key] >= 0.001 * total
        assert abs(estimate - exact[key]) <= 0.001 * total


def test_approx_weight_cutoffs(spark, data_dir):
    weight_rows = run_duckdb(
        data_dir, "SELECT weight FROM cat_weights WHERE weight IS NOT NULL"
    ).fetchall()
    weights = [weight for (weight,) in weight_rows]
    percents, cutoffs = zip(
        *collect_rows(estimates.approx_weight_cutoffs(spark, data_dir)), strict=True
    )
    assert list(percents) == list(range(1, 100))
    assert list(cutoffs) == sorted(cutoffs, reverse=True)
    for percent, cutoff in zip(percents, cutoffs, strict=True):
        target_rank = percent / 100 * len(weights)
        tolerance = 0.001 * len(weights) + 1
        assert cutoff in weights
        assert sum(weight > cutoff for weight in weights) <= target_rank + tolerance
        assert sum(weight >= cutoff for weight in weights) >= target_rank - tolerance


def test_saturated_sketch_has_bounded_size_and_ignores_order_duplicates_and_nulls(
    spark,
):
    def get_estimate_and_size(df):
        sketch = sketches.distinct_sketch("id")
        return df.agg(theta_sketch_estimate(sketch), length(sketch)).first()

    unique_df = spark.range(0, 300_000, numPartitions=1)
    duplicates_df = spark.range(299_999, -1, -3, numPartitions=7).union(
        spark.sql("SELECT NULL")
    )
    estimate, n_bytes = get_estimate_and_size(unique_df)
    assert estimate == pytest.approx(300_000, rel=0.05)
    assert n_bytes < 40_000
    assert (
        get_estimate_and_size(duplicates_df.union(unique_df.repartition(5)))[0]
        == estimate
    )


def test_finds_frequent_keys_when_cardinality_exceeds_sketch_capacity(spark):
    # The key with 0.2% frequency comes first, so the many rare keys after it could evict it.
    row_id = col("id")
    key = (
        when(row_id < 1000, -1)
        .when(row_id < 1499, -2)
        .when(row_id % 3 == 0, -3)
        .otherwise(row_id)
    )
    df = spark.range(0, 500_000, numPartitions=3).select(key.alias("key"))
    estimated = dict(
        collect_rows(
            sketches.find_frequent_keys(df, "key", 0.002), "key", "approx_rows"
        )
    )
    assert estimated == pytest.approx({-1: 1000, -3: 166_167}, abs=250)
