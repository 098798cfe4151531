"""Member embeddings for a bipartite graph. Members with similar items get similar vectors.

Item vectors are initialised with random signs and propagated by neighbour averaging (Chen et al.,
"Fast and accurate network embeddings via very sparse random projection", 2019). The vectors are
integers, so results do not depend on summation order.

The sparse adjacency matrix is split into *tiles*: one row per member block and item block. A tile
stores one vector per item rather than per link, and is shuffled alternately by member block and
item block. Intermediate member vectors stay within their block; only the final ones are shuffled.
"""

import math
import sys
from collections.abc import Iterator
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, spark_partition_id, xxhash64

from keyfold.operators.graph import BipartiteGraph
from keyfold.operators.ordering import number_rows

# Pickle this module's functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VECTOR_SCALE = 2**20

# An item's vector is replicated to every block containing one of its members, so use a few large
# member blocks. A task needs 8 bytes per sum and about 4 per link.
MIN_BLOCKS = 8
SUMS_PER_MEMBER_BLOCK = 64_000_000
LINKS_PER_MEMBER_BLOCK = 32_000_000
LINKS_PER_ITEM_BLOCK = 2_000_000

# Nodes are identified by block-local index; ``n_item_seats`` is the item block's item count.
# ``members`` holds each link's member index, grouped by item. ``items``, ``sizes`` and ``vectors``
# hold each item's index, link count and vector.
TILE_SCHEMA = (
    "member_block bigint, item_block bigint, n_item_seats bigint, "
    "members binary, items binary, sizes binary, vectors binary"
)

Batches = Iterator[pa.RecordBatch]
Tile = dict[str, Any]


def compute_member_embeddings(
    graph: BipartiteGraph, dimensions: int, hops: int
) -> DataFrame:
    """Return each member's ``degree`` and embedding ``vector``.

    ``hops`` is the number of averaging steps; it must be odd to end on the member side.
    """
    if hops < 1 or hops % 2 == 0:
        raise ValueError(f"hops must be odd and positive, got {hops}")
    member_col, item_col = graph.member, graph.item
    degrees = graph.links.groupBy(member_col).agg(count("*").alias("degree"))
    members = number_rows(degrees, [col(member_col)], "_no", keep_order=False)
    n_members = members.count()
    n_links = graph.links.count()
    n_blocks = max(
        math.ceil(n_members * dimensions / SUMS_PER_MEMBER_BLOCK),
        math.ceil(n_links / LINKS_PER_MEMBER_BLOCK),
        MIN_BLOCKS,
    )
    n_item_blocks = max(math.ceil(n_links / LINKS_PER_ITEM_BLOCK), MIN_BLOCKS)
    shape = dimensions, n_members // n_blocks + 1
    by_member = n_blocks, col("member_block").cast("int")
    by_item = n_item_blocks, col("item_block").cast("int")

    is_negative = array(*(xxhash64(lit(dim), "item") < 0 for dim in range(dimensions)))
    tiles = (
        graph.send(members.drop("degree"), member_col)
        .select("_no", col(item_col).alias("item"))
        .repartitionById(n_item_blocks, F.hash("item"))
        .withColumns({"negative": is_negative, "item_block": spark_partition_id()})
        .mapInArrow(partial(_build_tiles, n_blocks=n_blocks), TILE_SCHEMA)
    )
    for _ in range(hops // 2):
        tiles = tiles.repartitionById(*by_member).mapInArrow(
            partial(_propagate_via_members, shape), TILE_SCHEMA
        )
        tiles = tiles.repartitionById(*by_item).mapInArrow(
            partial(_propagate_via_items, dimensions), TILE_SCHEMA
        )
    emit = partial(_emit_member_vectors, shape, n_blocks)
    vectors = tiles.repartitionById(*by_member).mapInArrow(
        emit, "_no bigint, vector array<int>"
    )
    return members.join(vectors.hint("merge"), "_no").drop("_no")


def _build_tiles(batches: Batches, n_blocks: int) -> Batches:
    """Convert one item block's links into tiles initialised with the items' random sign vectors."""
    if not (all_batches := list(batches)):
        return
    links = pa.Table.from_batches(all_batches)
    # Index items in sorted order rather than row order so that task retries are deterministic.
    item_idx = pc.index_in(links["item"], links["item"].unique().sort()).to_numpy()
    first_rows = np.unique(item_idx, return_index=True)[1]
    is_negative = (
        pc.list_flatten(links["negative"].take(first_rows))
        .to_numpy()
        .reshape(len(first_rows), -1)
    )
    member_idx, member_block = np.divmod(links["_no"].to_numpy(), n_blocks)
    order = np.argsort(member_block * len(first_rows) + item_idx)
    for tile_rows in np.split(order, np.flatnonzero(np.diff(member_block[order])) + 1):
        items, sizes = np.unique(item_idx[tile_rows], return_counts=True)
        tile = {
            "member_block": int(member_block[tile_rows[0]]),
            "item_block": links["item_block"][0].as_py(),
            "n_item_seats": len(first_rows),
            "members": _pack(member_idx[tile_rows]),
            "items": _pack(items),
            "sizes": _pack(sizes),
        }
        yield _tile_to_batch(
            tile, np.where(is_negative[items].T, -VECTOR_SCALE, VECTOR_SCALE)
        )


def _propagate_via_members(shape: tuple[int, int], batches: Batches) -> Batches:
    """Average item vectors per member of a block, then sum those member vectors per item."""
    tiles, means = _compute_member_means(shape, batches)
    for tile in tiles:
        members, sizes = _unpack(tile["members"]), _unpack(tile["sizes"])
        offsets = sizes.cumsum() - sizes
        yield _tile_to_batch(
            tile, np.stack([np.add.reduceat(row[members], offsets) for row in means])
        )


def _propagate_via_items(dimensions: int, batches: Batches) -> Batches:
    """Replace each item's per-block partial sums with the mean over all of its members."""
    tiles: list[Tile] = []
    for tile in _iter_tiles(batches):
        if not tiles:
            sums = np.zeros((dimensions, tile["n_item_seats"]), np.int64)
            degrees = np.zeros(tile["n_item_seats"], np.int64)
        items = _unpack(tile["items"])
        sums[:, items] += _unpack(tile.pop("vectors")).reshape(dimensions, -1)
        degrees[items] += _unpack(tile["sizes"])
        tiles.append(tile)
    if tiles:
        means = _divide_in_place(sums, degrees)
        yield from (
            _tile_to_batch(tile, means.take(_unpack(tile["items"]), axis=1))
            for tile in tiles
        )


def _emit_member_vectors(
    shape: tuple[int, int], n_blocks: int, batches: Batches
) -> Batches:
    """Yield the global member number and vector for each local index in a member block."""
    tiles, means = _compute_member_means(shape, batches)
    if not tiles:
        return
    for local_idx in np.array_split(np.arange(shape[1]), math.ceil(shape[1] / 10_000)):
        values = means[:, local_idx].T.astype(np.int32).ravel()
        offsets = np.arange(0, len(values) + 1, shape[0], dtype=np.int32)
        global_idx = local_idx * n_blocks + tiles[0]["member_block"]
        yield pa.record_batch(
            {"_no": global_idx, "vector": pa.ListArray.from_arrays(offsets, values)}
        )


def _compute_member_means(
    shape: tuple[int, int], batches: Batches
) -> tuple[list[Tile], np.ndarray]:
    """Return a block's tiles without their vectors, and each member's mean item vector.

    The means are indexed by dimension, then by local member index.
    """
    tiles = []
    sums = np.zeros(shape, np.int64)
    degrees = np.zeros(shape[1], np.int64)
    for tile in _iter_tiles(batches):
        members = _unpack(tile["members"])
        sizes = _unpack(tile["sizes"])
        vectors = _unpack(tile.pop("vectors")).reshape(shape[0], -1)
        item_idx = np.repeat(np.arange(len(sizes)), sizes)
        for dim_sums, values in zip(sums, vectors, strict=True):
            np.add.at(dim_sums, members, values[item_idx])
        np.add.at(degrees, members, 1)
        tiles.append(tile)
    return tiles, _divide_in_place(sums, np.maximum(degrees, 1))


def _divide_in_place(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Divide each row of ``sums`` by ``counts`` in place, rounding towards zero."""
    for dim_sums in sums:
        dim_sums[:] = np.sign(dim_sums) * (np.abs(dim_sums) // counts)
    return sums


def _iter_tiles(batches: Batches) -> Iterator[Tile]:
    return (tile for batch in batches for tile in batch.to_pylist())


def _tile_to_batch(tile: Tile, vectors: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{**tile, "vectors": _pack(vectors)}])


def _pack(values: np.ndarray) -> bytes:
    """Compress integers with frame-of-reference encoding, byte shuffling and zstd.

    Spark's built-in compression does not exploit the narrow value range.
    """
    min_value = int(values.min())
    width = (int(values.max()) - min_value).bit_length() // 8 + 1
    byte_matrix = (
        (values.ravel() - min_value)
        .astype("<i8", copy=False)
        .view(np.uint8)
        .reshape(-1, 8)
    )
    planes = b"".join(byte_matrix[:, byte_idx].copy().data for byte_idx in range(width))
    header = np.array([min_value, width, values.size], "<i8").tobytes()
    return header + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    header = np.frombuffer(packed, "<i8", 3)
    min_value, width, size = header.tolist()
    planes = pa.decompress(packed[header.nbytes :], width * size, "zstd")
    byte_matrix = np.zeros((size, 8), np.uint8)
    for byte_idx, plane in enumerate(
        np.frombuffer(planes, np.uint8).reshape(width, size)
    ):
        byte_matrix[:, byte_idx] = plane
    return byte_matrix.view("<i8").ravel() + min_value
