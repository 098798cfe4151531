"""Deterministic spherical k-means for integer vectors.

All sums use integers and the initial centroids are chosen by hash, so the clusters depend only on
the rows, not on how they are partitioned. MLlib's k-means does not guarantee this.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, get, xxhash64
from pyspark.sql.types import IntegerType, StructType

from keyfold.operators.chunks import map_chunks

# Vectors are normalized to this length, then rounded to integers.
RADIUS = 4096

# Maximum number of row-to-centroid similarities that a task holds in memory at once.
MAX_SIMILARITIES = 4_000_000

AssignFn = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def cluster_by_direction(
    points: DataFrame, key: str, k: int, steps: int, name: str
) -> DataFrame:
    """Replace each row's ``vector`` with its cluster id, from 0 to ``k - 1``.

    Rows are compared by the cosine similarity of their mean-centred vectors. ``points`` must not be
    empty, and is scanned once per iteration, so it should be materialized.
    """
    seeds = points.orderBy(xxhash64(key), key).limit(k).select("vector").collect()
    seed_vectors = np.array([seed.vector for seed in seeds], dtype=np.int64)
    axis_sums = array(
        *(F.sum(get("vector", axis)) for axis in range(seed_vectors.shape[1]))
    )
    n_rows, sums = points.agg(count("*"), axis_sums).first()
    mean = np.array(sums) // n_rows

    centroids = seed_vectors - mean
    for _ in range(steps):
        centroids = _sum_clusters(
            points, _make_centroid_assigner(mean, centroids), centroids.shape
        )
    assign = _make_centroid_assigner(mean, centroids)

    def add_cluster_id(chunk: pa.RecordBatch) -> pa.Table:
        return (
            pa.table(chunk)
            .drop_columns("vector")
            .append_column(name, [assign(chunk)[0]])
        )

    schema = StructType([*points.drop("vector").schema]).add(name, IntegerType())
    return map_chunks(points, add_cluster_id, schema)


def _make_centroid_assigner(mean: np.ndarray, centroids: np.ndarray) -> AssignFn:
    """Build a function that returns each row's nearest centroid index and normalized vector."""
    radius = RADIUS
    rows_per_block = max(MAX_SIMILARITIES // len(centroids), 1)

    def normalize(vectors: np.ndarray) -> np.ndarray:
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.rint(vectors * (radius / np.maximum(norms, 1)))

    centroid_matrix = normalize(centroids).T

    def assign(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        vectors = chunk["vector"].flatten().to_numpy().reshape(len(chunk), -1)
        normalized = normalize(vectors - mean)
        blocks = np.split(normalized, range(rows_per_block, len(chunk), rows_per_block))
        cluster_ids = np.concatenate(
            [(block @ centroid_matrix).argmax(axis=1) for block in blocks]
        )
        return cluster_ids.astype(np.int32), normalized.astype(np.int64)

    return assign


def _sum_clusters(
    points: DataFrame, assign: AssignFn, shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the normalized vectors per cluster. Only the ``k`` sums are collected to the driver."""

    def compute_partial_sums(chunk: pa.RecordBatch) -> pa.Table:
        sums = np.zeros(shape, np.int64)
        np.add.at(sums, *assign(chunk))
        cells = np.flatnonzero(sums)
        return pa.table({"cell": cells, "total": sums.ravel()[cells]})

    schema = StructType.fromDDL("cell bigint, total bigint")
    partial_sums = map_chunks(points.select("vector"), compute_partial_sums, schema)
    totals = partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros(shape, np.int64)
    sums.put(totals["cell"].to_numpy(), totals["total"].to_numpy())
    return sums
