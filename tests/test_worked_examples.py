"""Test catalog queries on small synthetic datasets against hand-computed results."""

import pytest

from keyfold.concurrency import map_concurrently
from keyfold.plans.catalog import QUERIES, get_reference_sql
from tests import made_up_tables
from tests.helpers import run_duckdb, collect_rows

# Ann changes location, Bob is in her previous one, Cy has no purchases, and Di has no user record.
SHOP_TABLES = {
    "user_locations": [
        (1, "ann", "north", 1),
        (2, "bob", "north", 1),
        (3, "cy", "west", 1),
        (4, "ann", "south", 3),
    ],
    "purchases": [
        ("t1", "tea", "ann", 2, 1.5, 2),
        ("t1", "tea", "ann", 2, 1.5, 3),
        ("t2", "tea", "bob", 5, 1.0, 1),
        ("t3", "tea", "di", 4, 2.0, 1),
        ("t4", "jam", "ann", -1, 3.0, 4),
    ],
}
SHOP_EXPECTED_RESULTS = {
    "product_report_comparison": [("jam", 2, 1, 2, 1), ("tea", 3, 3, 2, 3)],
    "location_purchase_summary": [
        ("north", 1, 1, 1, 5, 5.0),
        ("south", 3, 1, 2, 3, 3.0),
        ("unknown", 1, 1, 1, 4, 8.0),
    ],
    "user_match_audit": [
        ("ann", 3, 2, "repeated", 6),
        ("bob", 1, 1, "matched", 1),
        ("cy", 0, 1, "idle", 0),
        ("di", 1, 0, "unlisted", 1),
    ],
    "user_location_moves": [("north", "south", 1, 1)],
    "distinct_rows": [
        ("t1", "tea", "ann", 2, 1.5, 2, 2),
        ("t2", "tea", "bob", 5, 1.0, 1, 1),
        ("t3", "tea", "di", 4, 2.0, 1, 1),
        ("t4", "jam", "ann", -1, 3.0, 1, 4),
    ],
    "top_buyers_per_product": [
        ("jam", 1, "ann", -1, "south"),
        ("tea", 1, "bob", 5, "north"),
        ("tea", 2, "ann", 4, "south"),
        ("tea", 3, "di", 4, "unknown"),
    ],
    "array_span": [
        ("ann", 1, 4, 1, "north"),
        ("bob", 1, 1, 0, "north"),
        ("cy", 1, 0, 0, "west"),
        ("di", 0, 1, 0, "UNKNOWN"),
    ],
}

# Per feed: a line from the earlier file, then the line from the later file that overrides it.
CONFLICTING_INPUTS = {
    "weight_lines": ["1,old,9", "2,new,9"],
    "user_lines": ["u\told", "u\tunknown"],
    "reading_lines": ["x,1,10", "x,1,20"],
    "purchase_lines": ["t\tp\tu\t1\t1", "t\tp\tstranger\t1\t1"],
}
LAST_WRITE_WINS_RESULTS = {
    "top_weights_report": ("report_line", ["9---new"]),
    "top_records_report": ("record_text", ["1,old,9,2,new,9", "2,new,9"]),
    "product_location_set_report": ("locations", ["unknown"]),
    "secondary_sort_report": ("points", ["1:20"]),
    "upsert_user_locations": ("user_location", ["unknown"]),
    "merge_series_updates": ("reading", [20]),
    "refresh_product_locations": ("n_locations", [1]),
}


@pytest.mark.parametrize("name", SHOP_EXPECTED_RESULTS)
def test_shop_queries_match_expected_results(spark, tmp_path, name):
    assert (
        collect_rows(QUERIES[name](spark, made_up_tables.write(tmp_path, SHOP_TABLES)))
        == SHOP_EXPECTED_RESULTS[name]
    )


@pytest.mark.parametrize("file_names", [("f.csv", "f[1].csv"), ("d-1", "d=2")])
def test_files_are_ordered_by_unescaped_name(spark, tmp_path, file_names):
    tables = {
        feed: [*zip((1, 2), file_names, lines, strict=True)]
        for feed, lines in CONFLICTING_INPUTS.items()
    }
    data_dir = made_up_tables.write(tmp_path, tables)

    def run_query(name):
        column, _ = LAST_WRITE_WINS_RESULTS[name]
        return name, (
            column,
            [
                value
                for (value,) in collect_rows(QUERIES[name](spark, data_dir), column)
            ],
        )

    assert (
        dict(map_concurrently(spark, run_query, LAST_WRITE_WINS_RESULTS))
        == LAST_WRITE_WINS_RESULTS
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_pages_concatenate_to_full_list(spark, tmp_path):
    weight_records = [
        (n, "c", f"n{n % 7},", 0 if n % 3 == 0 else n, 1) for n in range(6300)
    ]
    data_dir = made_up_tables.write(tmp_path, {"cat_weights": weight_records})
    pages = collect_rows(
        QUERIES["collect_by_key_pages"](spark, data_dir).filter("weight = 0")
    )
    [(_, _, full_list)] = collect_rows(
        QUERIES["collect_by_key"](spark, data_dir).filter("weight = 0")
    )
    assert [page[1:3] for page in pages] == [(1, 1000), (2, 1000), (3, 100)]
    assert ",".join(page[3] for page in pages) == full_list


def test_resampling_computes_time_weighted_average_and_forward_fills_gaps(
    spark, tmp_path
):
    readings = [
        (1, "x", -900, 99),
        (2, "x", -900, 4),
        (3, "x", -300, 10),
        (4, "x", 4500, 2),
    ]
    data_dir = made_up_tables.write(
        tmp_path, {"readings": [*readings, (5, "x", 9999, None)]}
    )
    assert collect_rows(QUERIES["series_hourly_resample"](spark, data_dir)) == [
        ("x", -1, 2, 10, 6.0),
        ("x", 0, 0, 10, 10.0),
        ("x", 1, 1, 2, 4.0),
    ]


def test_resampling_skewed_series_matches_reference_over_full_tick_range(
    spark, tmp_path
):
    readings = [
        r
        for r in made_up_tables.generate_edge_case_rows()["readings"]
        if r[1] in ("gaugehot", None)
    ]
    data_dir = made_up_tables.write(tmp_path, {"readings": readings})
    actual = (
        QUERIES["series_hourly_resample"](spark, data_dir).toArrow().sort_by("hour_no")
    )
    expected = (
        run_duckdb(data_dir, get_reference_sql("series_hourly_resample"))
        .order("hour_no")
        .fetchnumpy()
    )
    assert len(actual) > 1_000_000
    assert all(
        (actual[name].to_numpy() == values).all() for name, values in expected.items()
    )
