"""Model tests, with holdout metrics recomputed in plain Python."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, crc32, when

from keyfold.models import locations
from keyfold.models.clustering import cluster_by_direction
from keyfold.models.recommendations import recommend_products
from keyfold.operators.graph import BipartiteGraph
from keyfold.plans.shared_sql import LAST_LOCATIONS, BUYER_LINKS
from keyfold.sources.feeds import read_purchases_and_users, read_table
from keyfold.sources.store import Store
from tests.helpers import run_duckdb, collect_rows, settings, get_shuffle_write_bytes
from tests.made_up_tables import BATCHES

PURCHASES_SCHEMA = "user_id string, product_id string, batch_no int"
USERS_SCHEMA = "seq bigint, user_id string, user_location string"


def expected_cohort(user, label):
    if label in (None, "", "unknown", "UNKNOWN"):
        return "unlabelled"
    return "train" if zlib.crc32(user.encode()) % 5 else "test"


def evaluate_location_predictions(spark, data_dir, output):
    """Validate the predictions and return the model and majority-class baseline accuracies."""
    predictions = collect_rows(
        locations.infer_locations(*read_purchases_and_users(spark, data_dir), output)
    )
    labels = dict(run_duckdb(data_dir, f"FROM {LAST_LOCATIONS}").fetchall())
    buyers = sorted(
        {user for user, _ in run_duckdb(data_dir, f"FROM {BUYER_LINKS}").fetchall()}
    )
    assert [row[:2] for row in predictions] == [
        (u, expected_cohort(u, labels.get(u))) for u in buyers
    ]
    train_counts = Counter(
        labels[user] for user, cohort, _ in predictions if cohort == "train"
    )
    assert {location for _, _, location in predictions} <= set(train_counts)

    test_pairs = [
        (labels[user], location)
        for user, cohort, location in predictions
        if cohort == "test"
    ]
    majority_class = min(
        train_counts, key=lambda location: (-train_counts[location], location)
    )
    accuracy = sum(label == location for label, location in test_pairs) / len(
        test_pairs
    )
    baseline = sum(label == majority_class for label, _ in test_pairs) / len(test_pairs)
    assert Store(spark, output).note["metrics"] == pytest.approx(
        {
            "n_test_users": len(test_pairs),
            "accuracy": accuracy,
            "baseline_accuracy": baseline,
        }
    )
    return accuracy, baseline


def evaluate_recommendations(spark, data_dir, output):
    """Validate the recommendations and return the model and popularity baseline hit rates."""
    non_null_sql = "FROM purchases WHERE user_id IS NOT NULL AND product_id IS NOT NULL"
    purchase_rows = run_duckdb(
        data_dir, f"SELECT user_id, product_id, batch_no {non_null_sql}"
    ).fetchall()
    cutoff_batch = max(batch for _, _, batch in purchase_rows) - 3
    history = defaultdict(set)
    holdout = defaultdict(set)
    for user, product, batch in purchase_rows:
        (history if batch <= cutoff_batch else holdout)[user].add(product)
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommendations = {user: [] for user in history}
    purchases_df = read_table(spark, data_dir, "purchases")
    for user, rank, product in collect_rows(recommend_products(purchases_df, output)):
        recommendations[user].append(product)
        assert rank == len(recommendations[user])
    hits = []
    for user, purchased in history.items():
        candidates = [product for product in best_sellers if product not in purchased]
        assert (
            len(set(recommendations[user]))
            == len(recommendations[user])
            == min(10, len(candidates))
        )
        assert set(recommendations[user]) <= set(candidates)
        if relevant := holdout[user] - purchased:
            hits.append(
                (
                    not relevant.isdisjoint(recommendations[user]),
                    not relevant.isdisjoint(candidates[:10]),
                )
            )
    hit_rate, baseline = (sum(column) / len(hits) for column in zip(*hits, strict=True))
    assert Store(spark, output).note["metrics"] == pytest.approx(
        {"n_test_users": len(hits), "hit_rate": hit_rate, "baseline_hit_rate": baseline}
    )
    return hit_rate, baseline


def test_location_model_outperforms_majority_class_baseline(spark, sample_dir, output):
    accuracy, baseline = evaluate_location_predictions(spark, sample_dir, output)
    assert accuracy >= 5 * baseline


@pytest.mark.usefixtures("as_if_large")
def test_location_model_on_edge_case_tables(spark, odd_dir, output):
    evaluate_location_predictions(spark, odd_dir, output)


def test_holdout_labels_do_not_leak_into_predictions(spark, odd_dir, tmp_path):
    purchases_df, users_df = read_purchases_and_users(spark, odd_dir)
    is_holdout = crc32(col("user_id").cast("binary")) % 5 == 0
    new_location = when(is_holdout, "elsewhere").otherwise(users_df.user_location)
    relabelled_df = users_df.withColumn("user_location", new_location)
    before_df = locations.infer_locations(purchases_df, users_df, f"{tmp_path}/before")
    after_df = locations.infer_locations(
        purchases_df, relabelled_df, f"{tmp_path}/after"
    )
    assert collect_rows(before_df.drop("cohort")) == collect_rows(
        after_df.drop("cohort")
    )


def test_saved_model_predicts_locations_for_new_buyers(spark, output):
    train_users = [
        user for user in "abcdefghij" if expected_cohort(user, "somewhere") == "train"
    ][:3]
    user_locations = zip(train_users, ["coast", "coast", "hills"], strict=True)
    products = {"coast": ["net", "oar"], "hills": ["ski", "sled"]}
    user_rows = [
        (seq, user, location) for seq, (user, location) in enumerate(user_locations)
    ]
    purchase_rows = [
        (user, product, 1)
        for _, user, location in user_rows
        for product in products[location]
    ]
    locations.infer_locations(
        spark.createDataFrame(purchase_rows, PURCHASES_SCHEMA),
        spark.createDataFrame(user_rows, USERS_SCHEMA),
        output,
    )
    new_buyer_rows = [("skier", "ski", 2), ("skier", "sled", 2), ("reader", "book", 2)]
    graph = BipartiteGraph(
        spark.createDataFrame(new_buyer_rows, PURCHASES_SCHEMA), "user_id", "product_id"
    )
    predictions_df = locations.predict(Store(spark, output), graph)
    assert collect_rows(predictions_df) == [("reader", "coast"), ("skier", "hills")]


@pytest.mark.parametrize("n_places", [20, 70])
def test_uniformly_purchased_product_has_positive_weight_for_every_location(
    spark, output, n_places
):
    train_users = [
        user
        for n in range(200)
        if expected_cohort(user := f"u{n}", "somewhere") == "train"
    ]
    user_rows = [
        (n, user, f"place {n}") for n, user in enumerate(train_users[:n_places])
    ]
    purchase_rows = [
        (user, product, 1)
        for _, user, location in user_rows
        for product in ("bread", location)
    ]
    predictions_df = locations.infer_locations(
        spark.createDataFrame(purchase_rows, PURCHASES_SCHEMA),
        spark.createDataFrame(user_rows, USERS_SCHEMA),
        output,
    )
    weights_df = Store(spark, output).read(locations.VOTES)
    assert weights_df.filter("product_id = 'bread' AND weight > 0").count() == n_places
    assert collect_rows(predictions_df.drop("cohort")) == sorted(
        row[1:] for row in user_rows
    )


def make_popular_product_data(spark, n_users, n_places):
    """Generate synthetic purchases and users, where each user buys 1 to 6 of the same 12 products."""
    rng = random.Random(1)
    user_rows = [
        (n, f"u{n}", f"place {rng.randrange(n_places)}") for n in range(n_users)
    ]
    purchase_rows = [
        (user, f"p{product}", 1)
        for _, user, _ in user_rows
        for product in rng.sample(range(12), rng.randint(1, 6))
    ]
    return spark.createDataFrame(
        purchase_rows, PURCHASES_SCHEMA
    ), spark.createDataFrame(user_rows, USERS_SCHEMA)


def test_buyer_location_score_matrix_is_not_shuffled(spark, output):
    n_users = 20_000
    purchases_df, users_df = make_popular_product_data(spark, n_users, n_places=400)
    bytes_before = get_shuffle_write_bytes(spark)
    assert locations.infer_locations(purchases_df, users_df, output).count() == n_users
    assert get_shuffle_write_bytes(spark) - bytes_before < 500 * n_users


def test_predicts_highest_scoring_location_for_low_and_high_degree_buyers(
    spark, output, monkeypatch
):
    monkeypatch.setattr(locations, "MAX_LINKS_IN_BLOCK", 4)
    monkeypatch.setattr(locations, "CELLS_AT_ONCE", 700)
    purchases_df, users_df = make_popular_product_data(spark, n_users=400, n_places=300)
    predictions = collect_rows(
        locations.infer_locations(purchases_df, users_df, output).drop("cohort")
    )
    model = Store(spark, output)
    priors = {
        location_id: (name, size)
        for location_id, name, size, _ in collect_rows(model.read(locations.PRIORS))
    }
    weights = defaultdict(dict)
    scores = defaultdict(Counter)
    for product, location_id, weight in collect_rows(model.read(locations.VOTES)):
        weights[product][priors[location_id]] = weight
    for user, product, _ in collect_rows(purchases_df):
        scores[user].update(weights[product])

    def get_top_location(totals):
        return min(
            (-total - math.ceil(math.log(size) / locations.SCORE_UNIT), name)
            for (name, size), total in totals.items()
        )[1]

    assert predictions == sorted(
        (user, get_top_location(totals)) for user, totals in scores.items()
    )


def test_prediction_is_null_without_training_labels(spark, output):
    purchases_df = spark.createDataFrame([("a", "net", 1)], PURCHASES_SCHEMA)
    predictions_df = locations.infer_locations(
        purchases_df, spark.createDataFrame([], USERS_SCHEMA), output
    )
    assert collect_rows(predictions_df) == [("a", "unlabelled", None)]


def test_recommendations_outperform_popularity_baseline(spark, sample_dir, output):
    hit_rate, baseline = evaluate_recommendations(spark, sample_dir, output)
    assert hit_rate > 1.4 * baseline


@pytest.mark.usefixtures("as_if_large")
def test_recommendations_on_edge_case_tables(spark, odd_dir, output):
    evaluate_recommendations(spark, odd_dir, output)


def test_recommendations_are_independent_of_holdout_rows_and_partitioning(
    spark, odd_dir, tmp_path
):
    purchases_df = read_table(spark, odd_dir, "purchases")
    new_product_id = when(purchases_df.batch_no > max(BATCHES) - 3, "p1").otherwise(
        purchases_df.product_id
    )
    modified_df = purchases_df.withColumn("product_id", new_product_id).repartition(3)
    expected = collect_rows(recommend_products(purchases_df, f"{tmp_path}/before"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            collect_rows(recommend_products(modified_df, f"{tmp_path}/after"))
            == expected
        )


def test_clusters_by_direction_regardless_of_magnitude(spark):
    directions = {"east": (9, 0), "north": (0, 9), "south": (0, -9), "west": (-9, 0)}
    points = [
        (f"{name}{scale}", name, [500 + x * scale, 500 + y * scale])
        for name, (x, y) in directions.items()
        for scale in range(1, 11)
    ]
    df = spark.createDataFrame(points, "id string, direction string, vector array<int>")
    clustered_df = cluster_by_direction(
        df.coalesce(2), "id", k=31, steps=2, name="cluster"
    )
    pairs = set(collect_rows(clustered_df, "direction", "cluster"))
    assert len(pairs) == len({cluster for _, cluster in pairs}) == 4


@pytest.mark.parametrize(
    ("bought", "expected"),
    [
        (
            [
                ("a", "x", 1),
                ("a", "y", 1),
                ("b", "x", 1),
                ("b", "late", 2),
                ("c", "x", 4),
            ],
            [("b", 1, "y")],
        ),
        ([("a", "x", 1), ("a", "y", 9)], []),
        ([("a", "x", 1), ("b", "y", 3)], []),
    ],
)
def test_returns_fewer_recommendations_only_when_candidates_are_exhausted(
    spark, output, bought, expected
):
    assert (
        collect_rows(
            recommend_products(spark.createDataFrame(bought, PURCHASES_SCHEMA), output)
        )
        == expected
    )
