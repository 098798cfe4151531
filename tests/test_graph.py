"""Tests comparing graph algorithms with brute-force reference implementations."""

import random
from collections import Counter, defaultdict

import pytest

from keyfold.operators import chunks, graph
from keyfold.plans.network import purchase_communities
from keyfold.plans.shared_sql import BUYER_LINKS
from tests.helpers import assert_same_rows, run_duckdb, collect_rows, settings


def make_graph(spark, edges):
    return graph.BipartiteGraph(
        spark.createDataFrame(edges, "user string, item string"), "user", "item"
    )


def build_adjacency(edges):
    neighbours = defaultdict(set)
    for user, item in edges:
        neighbours["user", user].add(("item", item))
        neighbours["item", item].add(("user", user))
    return neighbours


def flood_fill_communities(edges):
    neighbours, expected = build_adjacency(edges), []
    unvisited = set(neighbours)
    while unvisited:
        members = [unvisited.pop()]
        for node in members:
            discovered = neighbours[node] & unvisited
            unvisited -= discovered
            members += discovered
        items = [name for side, name in members if side == "item"]
        summary = (min(items), len(items), len(members) - len(items))
        expected += [(item, *summary) for item in items]
    return sorted(expected)


@pytest.fixture(scope="module")
def links():
    """Return sparse random edges plus a high-degree user, with overlapping user and item IDs."""
    rng = random.Random(5)
    random_edges = {(str(rng.randrange(70)), str(rng.randrange(90))) for _ in range(80)}
    return sorted(
        random_edges | {("guest", str(item)) for item in range(0, 90, 4)} | {("", "")}
    )


@pytest.mark.usefixtures("either_size")
def test_communities_match_flood_fill(spark, links):
    assert collect_rows(
        graph.find_communities(make_graph(spark, links))
    ) == flood_fill_communities(links)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_purchase_communities_match_flood_fill(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = flood_fill_communities(
        run_duckdb(data_dir, f"FROM {BUYER_LINKS}").fetchall()
    )
    assert collect_rows(purchase_communities(spark, data_dir)) == expected


def test_connected_components_converges_quickly_on_long_chain_with_single_edge_chunks(
    spark, monkeypatch
):
    iteration_seeds = []
    original_choose_targets = graph._choose_targets

    def choose_targets_spy(edges, seed):
        iteration_seeds.append(seed)
        return original_choose_targets(edges, seed)

    monkeypatch.setattr(graph, "_choose_targets", choose_targets_spy)
    monkeypatch.setattr(chunks, "CHUNK_ROWS", 1)
    chain_df = spark.range(500).filter("id != 200").selectExpr("id AS a", "id + 1 AS b")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        labels = dict(collect_rows(graph.connected_components(chain_df)))
    assert labels == {node: labels[0 if node <= 200 else 500] for node in range(501)}
    assert labels[0] != labels[500]
    assert 3 < len(iteration_seeds) < 15


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("steps", [0, 1, 4])
def test_pagerank_matches_synchronous_updates(spark, links, steps, monkeypatch):
    monkeypatch.setattr(graph, "STEPS_PER_CHECKPOINT", 3)
    neighbours = build_adjacency(links)
    scores = dict.fromkeys(neighbours, 1.0)
    for _ in range(steps):
        contributions = {
            node: score / len(neighbours[node]) for node, score in scores.items()
        }
        scores = {
            node: 0.15 + 0.85 * sum(map(contributions.get, neighbours[node]))
            for node in scores
        }
    items = [node for node in scores if node[0] == "item"]
    expected = [(node[1], len(neighbours[node]), scores[node]) for node in items]
    assert_same_rows(
        collect_rows(graph.compute_pagerank(make_graph(spark, links), steps)), expected
    )


def test_top_cooccurring_items(spark, links):
    def get_top_n(counts, n):
        return sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[:n]

    expected = []
    for top_item, _ in get_top_n(Counter(item for _, item in links), 3):
        cooccurrences = Counter(
            item
            for user, item in links
            if (user, top_item) in links and item != top_item
        )
        expected += [
            (top_item, rank, *entry)
            for rank, entry in enumerate(get_top_n(cooccurrences, 4), 1)
        ]
    result_df = graph.top_cooccurring_items(make_graph(spark, links), n_leaders=3, n=4)
    assert collect_rows(result_df, "leader", "rank_no", "item", "n_shared") == sorted(
        expected
    )
