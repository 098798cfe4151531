"""Tests for catalog queries on sample, edge-case and empty tables, with DuckDB as the reference."""

import pytest

from keyfold.concurrency import SparkThreadPool
from keyfold.plans.catalog import QUERIES, get_reference_sql
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    run_duckdb,
    get_executed_plan,
    collect_rows,
    settings,
)

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]

# Most series in the edge-case tables span the full tick range (1.2 million hours), so resampling is
# tested separately on fewer series.
EDGE_CASE_QUERIES_WITH_SQL = [
    name for name in QUERIES_WITH_SQL if name != "series_hourly_resample"
]


def run_selected_queries(request, spark, data_dir):
    """Run the queries for all selected tests that use the fixture and return futures by name.

    Queries are submitted concurrently because small Spark jobs parallelize well.
    """

    def run_query(name):
        result_df = QUERIES[name](spark, data_dir)
        return result_df, collect_rows(result_df)

    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    query_names = [item.callspec.params["name"] for item in selected_tests]
    with SparkThreadPool(spark) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    return run_selected_queries(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_odd(request, spark, odd_dir):
    with settings(spark, LARGE_DATA_SETTINGS):
        return run_selected_queries(request, spark, odd_dir)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    return run_selected_queries(request, spark, empty_dir)


def assert_query_result(future, name, data_dir):
    result_df, actual_rows = future.result()
    expected = run_duckdb(data_dir, get_reference_sql(name))
    assert result_df.columns == expected.columns
    assert_same_rows(actual_rows, expected.fetchall())
    plan = get_executed_plan(result_df)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_duckdb_on_sample_tables(on_sample, sample_dir, name):
    assert_query_result(on_sample[name], name, sample_dir)


@pytest.mark.parametrize("name", EDGE_CASE_QUERIES_WITH_SQL)
def test_matches_duckdb_on_edge_case_tables_with_large_data_settings(
    on_odd, odd_dir, name
):
    assert_query_result(on_odd[name], name, odd_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_returns_no_rows_on_empty_tables(on_empty, name):
    _, actual_rows = on_empty[name].result()
    assert actual_rows == []


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(QUERIES["product_location_count"](spark, sample_dir))
    assert "ReadSchema: struct<product_id:string,user_id:string>" in plan
    assert "PushedFilters: [IsNotNull(product_id)]" in plan


@pytest.mark.parametrize(
    "query",
    ["top_n_totals_with_ties", "top_cats_by_latest_weight", "series_moving_average"],
)
def test_reused_input_is_scanned_once(spark, sample_dir, query):
    result_df = QUERIES[query](spark, sample_dir)
    result_df.collect()
    final_plan, *_ = get_executed_plan(result_df).split("== Initial Plan ==")
    assert final_plan.count("FileScan") == 1
