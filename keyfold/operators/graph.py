"""Algorithms on bipartite graphs, such as buyers and products.

``links`` has one row per distinct, non-null pair of a ``member`` (a buyer) and an ``item`` (a
product). Cost scales with the number of links, because a member's items are never self-joined.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from keyfold.operators.chunks import map_chunks
from keyfold.operators.joins import balanced_join
from keyfold.operators.ranking import top_rows
from keyfold.operators.skew import HotKeys, fits_broadcast
from keyfold.sources.scratch import materialize

STEPS_PER_CHECKPOINT = 10


def connected_components(
    edges: DataFrame, max_broadcast_bytes: int | None = None
) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with its ``component``.

    Randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020): each node is merged into the lowest-hashed node it is known to be connected to, until no
    edges remain. Merging neighbours alone shrinks the graph by a constant factor per iteration on
    average, so even a long chain takes logarithmically many iterations. Tasks also resolve
    connectivity within their own partition, which eliminates most of those iterations.

    ``max_broadcast_bytes`` applies to every join, as in :func:`balanced_join`.
    """
    join = partial(
        balanced_join, right_is_unique=True, max_broadcast_bytes=max_broadcast_bytes
    )
    mappings: list[DataFrame] = []
    edges = materialize(edges)
    while not mappings or not edges.isEmpty():
        mappings.append(materialize(_choose_targets(edges, seed=len(mappings))))
        edges = materialize(_contract_edges(edges, mappings[-1], join))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        next_targets = labels.select(
            col("node").alias("target"), col("target").alias("onward")
        )
        joined = join(mapping, next_targets, "target", "left")
        final_target = coalesce("onward", "target").alias("target")
        labels = materialize(joined.select("node", final_target))
    return labels.withColumnRenamed("target", "component")


class BipartiteGraph:
    """A member-item edge list, materialized once for reuse across multiple passes."""

    def __init__(self, links: DataFrame, member: str, item: str) -> None:
        self.links = materialize(links.select(member, item))
        self.member = member
        self.item = item
        self._hot_keys: dict[str, HotKeys] = {}

    def send(self, values: DataFrame, side: str) -> DataFrame:
        """Join ``values``, which has one row per node of ``side``, onto each node's links."""
        if fits_broadcast(values):
            return self.links.join(broadcast(values), side)
        if side not in self._hot_keys:
            self._hot_keys[side] = HotKeys.of(self.links, side)
        hot_keys = self._hot_keys[side]
        salted = hot_keys.scatter(self.links, "_piece")
        return salted.join(hot_keys.replicate(values, "_piece"), [side, "_piece"]).drop(
            "_piece"
        )

    def other(self, side: str) -> str:
        """Return the column name of the opposite side."""
        return self.item if side == self.member else self.member


def find_communities(graph: BipartiteGraph) -> DataFrame:
    """Group items that are transitively connected through shared members.

    Returns each item with its ``community_id``, which is the community's smallest item, and the
    community's ``n_items`` and ``n_members``.
    """
    member_col, item_col = graph.member, graph.item
    anchors = materialize(
        graph.links.groupBy(member_col).agg(F.min(item_col).alias("anchor"))
    )
    # Linking a member's items to one anchor item gives the same components as linking all pairs.
    edges = graph.send(anchors, member_col).select(
        col(item_col).alias("a"), col("anchor").alias("b")
    )
    labels = connected_components(edges.distinct()).withColumnRenamed("node", item_col)
    member_counts = anchors.groupBy(col("anchor").alias(item_col)).agg(
        count("*").alias("n_members")
    )
    summaries = materialize(
        labels.join(member_counts, item_col, "left")
        .groupBy("component")
        .agg(
            F.min(item_col).alias("community_id"),
            count("*").alias("n_items"),
            F.sum("n_members").alias("n_members"),
        )
    )
    return balanced_join(labels, summaries, "component", right_is_unique=True).drop(
        "component"
    )


def compute_pagerank(
    graph: BipartiteGraph, steps: int, damping: float = 0.85
) -> DataFrame:
    """Return each item's ``degree`` and PageRank ``score`` after ``steps`` iterations.

    All scores start at 1. Item scores depend only on the previous member scores and vice versa, so
    each iteration updates only the side that the final item scores need, which halves the work.
    """
    if steps < 0:
        raise ValueError(f"steps must not be negative, got {steps}")
    side = graph.member if steps % 2 else graph.item
    degree = count("*").alias("degree")
    scores = graph.links.groupBy(side).agg(degree, lit(1.0).alias("score"))
    for step in range(steps):
        if step and step % STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
        contributions = scores.select(
            side, (col("score") / col("degree")).alias("share")
        )
        messages = graph.send(contributions, side)
        side = graph.other(side)
        score = 1 - damping + damping * F.sum("share")
        scores = messages.groupBy(side).agg(degree, score.alias("score"))
    return scores


def top_cooccurring_items(graph: BipartiteGraph, n_leaders: int, n: int) -> DataFrame:
    """Return the top ``n`` co-occurring items for each of the ``n_leaders`` highest-degree items.

    The columns are ``leader``, ``rank_no``, the other item and ``n_shared`` (members in common).
    Ties are broken by ascending item. A link is counted once per leader linked to its member, so at
    most ``n_leaders`` times.
    """
    member_col, item_col = graph.member, graph.item
    degrees = graph.links.groupBy(item_col).count()
    leaders = top_rows(degrees, n_leaders, [desc("count"), asc(item_col)]).select(
        item_col
    )
    member_leaders = (
        graph.send(leaders, item_col)
        .groupBy(member_col)
        .agg(collect_list(item_col).alias("leaders"))
    )
    cooccurrences = (
        graph.send(member_leaders, member_col)
        .select(item_col, explode("leaders").alias("leader"))
        .filter(col("leader") != col(item_col))
        .groupBy("leader", item_col)
        .agg(count("*").alias("n_shared"))
    )
    return top_rows(
        cooccurrences, n, [desc("n_shared"), asc(item_col)], within=["leader"]
    )


def _choose_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the lowest-hashed ``target`` reachable within any one chunk of edges."""

    def find_local_roots(chunk: pa.RecordBatch) -> pa.Table:
        endpoints = pa.concat_arrays([chunk["a"], chunk["b"]])
        hashes = pa.concat_arrays([chunk["lot_a"], chunk["lot_b"]])
        hash_order = pc.sort_indices(hashes).to_numpy()
        # Node IDs are assigned in hash order, so the lowest ID has the lowest hash.
        encoded = endpoints.take(hash_order).dictionary_encode()
        node_ids = np.empty(len(endpoints), np.int64)
        node_ids[hash_order] = encoded.indices
        node_hashes = np.empty(len(encoded.dictionary), np.int64)
        node_hashes[node_ids] = hashes
        a, b = np.split(node_ids, 2)
        root = np.arange(len(node_hashes))
        while (a != b).any():
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
            a, b = root[a], root[b]
        nodes = encoded.dictionary
        return pa.table(
            {"node": nodes, "lot": node_hashes[root], "target": nodes.take(root)}
        )

    hashed_edges = edges.withColumns(
        {f"lot_{end}": xxhash64(lit(seed), end) for end in "ab"}
    )
    schema = hashed_edges.selectExpr("a AS node", "lot_a AS lot", "a AS target").schema
    return (
        map_chunks(hashed_edges, find_local_roots, schema)
        .groupBy("node")
        .agg(F.min(struct("lot", "target"))["target"].alias("target"))
    )


def _contract_edges(
    edges: DataFrame, mapping: DataFrame, join: Callable[..., DataFrame]
) -> DataFrame:
    remapped = edges
    for end in "ab":
        targets = mapping.select(
            col("node").alias(end), col("target").alias(f"new_{end}")
        )
        remapped = join(remapped, targets, end, skew_like=edges)
    return (
        remapped.filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
