"""Tests for exact values and shuffle cost of embeddings and the resulting recommendations."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, lit, xxhash64

from keyfold.models import recommendations
from keyfold.operators import embeddings
from keyfold.operators.graph import BipartiteGraph
from tests.helpers import collect_rows, get_shuffle_write_bytes


def random_baskets(n_users, n_products, max_size):
    rng = random.Random(1)
    products = [f"p{n}" for n in range(n_products)]
    return {
        f"u{n}": rng.sample(products, rng.randint(1, max_size)) for n in range(n_users)
    }


def make_graph(spark, baskets):
    edges = [
        (user, product) for user, products in baskets.items() for product in products
    ]
    df = spark.createDataFrame(edges, "user_id string, product_id string")
    return BipartiteGraph(df, "user_id", "product_id")


def average_neighbour_vectors(vectors, adjacency):
    return {
        node: [
            int(sum(axis) / len(axis))
            for axis in zip(*map(vectors.get, neighbours), strict=True)
        ]
        for node, neighbours in adjacency.items()
    }


@pytest.mark.parametrize(("n_users", "hops"), [(2, 1), (70, 5)])
def test_embeddings_match_iterative_neighbour_averaging_of_sign_vectors(
    spark, n_users, hops
):
    baskets = random_baskets(n_users, 40, 6)
    buyers = defaultdict(list)
    for user, products in baskets.items():
        for product in products:
            buyers[product].append(user)
    graph = make_graph(spark, baskets)
    scale = embeddings.VECTOR_SCALE
    hashes = array(*(xxhash64(lit(axis), "product_id") for axis in range(5)))
    signs = {
        product: [-scale if value < 0 else scale for value in values]
        for product, values in collect_rows(graph.links, "product_id", hashes)
    }
    vectors = average_neighbour_vectors(signs, baskets)
    for _ in range(hops // 2):
        vectors = average_neighbour_vectors(
            average_neighbour_vectors(vectors, buyers), baskets
        )
    expected = sorted(
        (user, len(baskets[user]), vector) for user, vector in vectors.items()
    )
    assert (
        collect_rows(embeddings.compute_member_embeddings(graph, 5, hops)) == expected
    )


def test_segmentation_avoids_shuffling_a_vector_per_edge_per_hop(spark):
    baskets = random_baskets(10_000, 200, 19)
    repartitioned_edges = make_graph(spark, baskets).links.repartition(8, "product_id")
    graph = BipartiteGraph(repartitioned_edges, "user_id", "product_id")
    bytes_before = get_shuffle_write_bytes(spark)
    assert recommendations.segment_users(graph, 4).count() == len(baskets)
    assert get_shuffle_write_bytes(spark) - bytes_before < 100 * sum(
        map(len, baskets.values())
    )


def test_recommendations_follow_rankings_within_and_beyond_head_length(
    spark, monkeypatch
):
    monkeypatch.setattr(recommendations, "HEAD_LENGTH", 8)
    baskets = random_baskets(60, 14, 12) | {"loner": ["p3"]}
    segments = {user: n % 9 for n, user in enumerate(baskets)} | {"loner": 9}

    def rank_products(users):
        sales = Counter(product for user in users for product in baskets[user])
        return sorted(sales, key=lambda product: (-sales[product], product))

    expected = []
    for user, basket in baskets.items():
        peers = [other for other in baskets if segments[other] == segments[user]]
        candidates = [
            p
            for p in dict.fromkeys(rank_products(peers) + rank_products(baskets))
            if p not in basket
        ]
        expected += [
            (rank, user, product) for rank, product in enumerate(candidates[:3], 1)
        ]
    users = spark.createDataFrame(
        [(user, len(basket), segments[user]) for user, basket in baskets.items()],
        "user_id string, degree bigint, segment int",
    )
    rankings = recommendations.SegmentRankings(make_graph(spark, baskets), users)
    assert collect_rows(rankings.best_unbought(users, 3)) == sorted(expected)
