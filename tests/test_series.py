"""Test series operators against plain Python, using small blocks to exercise block boundaries."""

import random
from fractions import Fraction
from itertools import groupby, pairwise

import pytest

from keyfold.jobs.tables import publish_table
from keyfold.operators import series
from keyfold.sources.store import Store
from tests.helpers import assert_same_rows, collect_rows, read_parquet_rows
from tests.made_up_tables import INT_MAX, INT_MIN

pytestmark = pytest.mark.usefixtures("as_if_large")

READINGS_SCHEMA = "seq bigint, series_name string, tick int, reading int"


@pytest.fixture(scope="module")
def by_name():
    rng = random.Random(3)

    def generate_points(ticks, readings):
        return [(tick, rng.choice(readings)) for tick in sorted(ticks)]

    return {
        "": generate_points(rng.sample(range(-400, 400), 40), [1, 2]),
        "dense": generate_points(rng.sample(range(-60, 120), 150), [0, 0, 0, 1]),
        "extreme": generate_points([INT_MIN, -1, 0, 1, INT_MAX], [INT_MIN, INT_MAX]),
        "flat": generate_points(range(0, 200, 3), [INT_MAX]),
        "single": [(5, 5)],
    }


@pytest.fixture(params=[1, 16, 65_536])
def points(request, spark, by_name, monkeypatch):
    monkeypatch.setattr(series, "BLOCK_TICKS", request.param)
    records = [
        (name, *point)
        for name, series_points in by_name.items()
        for point in series_points
    ]
    random.Random(4).shuffle(records)
    return spark.createDataFrame(records, "series_name string, tick int, reading int")


def test_deduplication_keeps_latest_complete_row_per_tick(spark):
    records = [
        (6, "x", 2, 4),
        (1, "x", 2, 8),
        (7, "x", 2, None),
        (2, "x", 10, 6),
        (3, "x", -1, 5),
        (4, None, 1, 1),
        (5, "y", None, 1),
    ]
    lines_df = series.format_series(
        series.deduplicate_readings(spark.createDataFrame(records, READINGS_SCHEMA))
    )
    assert collect_rows(lines_df) == [("x", 3, "-1:5,2:4,10:6")]


def test_numbered_points_are_written_in_order(spark, points, by_name, output):
    publish_table(series.number_points(points), output, "test")
    written_rows = [
        row
        for part in read_parquet_rows(Store(spark, output).path("result"))
        for row in part
    ]
    assert written_rows == [
        (name, *point, number)
        for name in by_name
        for number, point in enumerate(by_name[name], 1)
    ]


@pytest.mark.parametrize("size", [1, 4])
def test_moving_averages(points, by_name, size):
    expected = []
    for name, series_points in by_name.items():
        for index, point in enumerate(series_points):
            window = [reading for _, reading in series_points[: index + 1][-size:]]
            expected.append((name, *point, len(window), sum(window) / len(window)))
    assert collect_rows(series.moving_average(points, size)) == expected


def test_jumps(points, by_name):
    assert collect_rows(series.compute_jumps(points)) == [
        (name, tick, reading, prev_tick, reading - prev_reading)
        for name, series_points in by_name.items()
        for (prev_tick, prev_reading), (tick, reading) in pairwise(series_points)
    ]


@pytest.mark.parametrize("min_points", [1, 3])
def test_constant_runs(points, by_name, min_points):
    expected = []
    for name, series_points in by_name.items():
        for reading, run in groupby(series_points, key=lambda point: point[1]):
            ticks = [tick for tick, _ in run]
            if len(ticks) >= min_points:
                expected.append((name, ticks[0], ticks[-1], len(ticks), reading))
    assert collect_rows(series.constant_runs(points, min_points)) == expected


def test_trends_match_exact_least_squares_fit(points, by_name):
    expected = []
    for name, series_points in by_name.items():
        if len(series_points) > 1:
            mean_x, mean_y = (
                Fraction(sum(axis), len(axis))
                for axis in zip(*series_points, strict=True)
            )
            sum_squares_x = sum((x - mean_x) ** 2 for x, _ in series_points)
            slope = (
                sum((x - mean_x) * (y - mean_y) for x, y in series_points)
                / sum_squares_x
            )
            forecast = mean_y + slope * (series_points[-1][0] + 100 - mean_x)
            expected.append((name, len(series_points), float(slope), float(forecast)))
    actual = collect_rows(series.fit_trends(points, horizon=100))
    assert_same_rows(actual, expected)
    assert ("flat", 67, 0.0, float(INT_MAX)) in actual


def test_arrival_audit_measures_lateness_overwrites_and_gaps(spark):
    arrivals = {"a": [10, 30, 30, 5, 29, 31], "b": [INT_MAX, INT_MIN], "c": [7]}
    ticks = [(name, tick) for name in arrivals for tick in arrivals[name]]
    records = [(seq, name, tick, 0) for seq, (name, tick) in enumerate(ticks)]
    assert collect_rows(
        series.audit_arrivals(spark.createDataFrame(records[::-1], READINGS_SCHEMA))
    ) == [
        ("a", 6, 1, 2, 25, 19),
        ("b", 2, 0, 1, 2**32 - 1, 2**32 - 1),
        ("c", 1, 0, 0, 0, 0),
    ]
