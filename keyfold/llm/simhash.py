"""Near-duplicate detection using SimHash and deletion-variant signatures.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, at least
one segment differs by at most one bit. Each distinct segment value is indexed once per bit with
that bit as a wildcard, and an equi-join on those signatures finds the values that are one bit apart
(Zhang et al., "HmSearch", 2013). Fingerprints that share a value or a signature form a *cell*, a
candidate bucket in which the full distances are verified.

Fingerprints are deduplicated first, at most two values share a signature, oversized cells are split
further by the pigeonhole principle, and each cell emits a spanning forest instead of all its pairs.
As a result, no task or output grows quadratically with group size, and connectivity is preserved.
"""

from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from keyfold.llm.documents import KEY_TYPE, document_key, with_document_key, utf8_bytes
from keyfold.llm.tasks import Batches, map_batches, rebatch_by_key
from keyfold.operators.graph import connected_components
from keyfold.operators.joins import balanced_join
from keyfold.sources.scratch import materialize, eager_shuffle_cleanup

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_CELL_SIZE = 1024

# A fingerprint row takes about 16 bytes on disk but about 100 in a broadcast hash table. The
# session's threshold is based on file size, so it would allow broadcasting a whole corpus's groups.
MAX_BROADCAST_BYTES = 256 * 2**10

HASH_SEED = 42
_ALL_BITS = -1


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of a UTF-8 text as a signed 64-bit integer.

    Words are split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes. A text with fewer than ``shingle_words`` words forms a
    single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id in the document's connected component, where edges link
    fingerprints within Hamming distance ``max_distance``. Null and empty texts have fingerprint
    zero and are matched like any other. Duplicate rows are preserved. Rows with a null id are also
    matched, and a group with only null ids gets a null ``component_id``. Other columns are ignored,
    and empty input gives an empty result.
    """
    clustered = _cluster_documents(docs, shingle_words, max_distance)
    return clustered.select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`find_near_duplicate_groups` group.

    The row with the smallest id is kept. A null id is chosen only if all ids in the group are null.
    """
    representatives = (
        _cluster_documents(docs, shingle_words, max_distance)
        .filter("key = first")
        .select("key")
    )
    retained = with_document_key(docs).join(
        representatives.hint("merge"), "key", "left_semi"
    )
    return retained.dropDuplicates(["key"]).select("row.*")


def find_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_cell_size: int = MAX_CELL_SIZE,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connectivity as all pairs within ``max_distance``.

    The ``fingerprint`` column of ``fingerprints`` must be unique. ``max_cell_size`` limits the work
    per task and does not affect connectivity.
    """
    if not 0 <= max_distance < 16:
        raise ValueError(f"max_distance must be from 0 to 15, got {max_distance}")
    segment_masks = _split_mask(_ALL_BITS, max_distance // 2 + 1)
    cells = _assign_signature_cells(fingerprints, segment_masks)
    # A cell with at most max_distance free bits cannot be split, but it always fits this limit.
    size_limit = max(max_cell_size, 2 ** (max_distance + 1))
    cells = _split_oversized_cells(
        cells, [~mask for mask in segment_masks], max_distance, size_limit
    )
    sorted_cells = (
        cells.select("cell", "fingerprint")
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    verify = partial(_verify_cells, max_distance=max_distance)
    return map_batches(sorted_cells, verify, "a bigint, b bigint").distinct()


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and its group's representative key, ``first``."""
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be positive, got {shingle_words}")
    hashed = map_batches(
        docs.select(document_key(), utf8_bytes().alias("text")),
        partial(_fingerprint_batches, shingle_words=shingle_words),
        f"key {KEY_TYPE}, fingerprint bigint",
    )
    lookup_join = partial(
        balanced_join, right_is_unique=True, max_broadcast_bytes=MAX_BROADCAST_BYTES
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        doc_fingerprints = materialize(hashed)
        distinct = materialize(
            doc_fingerprints.groupBy("fingerprint").agg(
                _representative_key().alias("key")
            )
        )
        components = connected_components(
            find_similarity_edges(distinct, max_distance), MAX_BROADCAST_BYTES
        )
        joined = distinct.join(
            components.hint("merge"), col("fingerprint") == col("node"), "left"
        )
        labelled = materialize(
            joined.select(
                "fingerprint",
                "key",
                coalesce("component", "fingerprint").alias("component"),
            )
        )
        representatives = labelled.groupBy("component").agg(
            _representative_key().alias("first")
        )
        clusters = materialize(
            lookup_join(labelled.drop("key"), representatives, "component").drop(
                "component"
            )
        )
    return lookup_join(doc_fingerprints, clusters, "fingerprint")


def _representative_key() -> Column:
    return F.min(struct(isnull("key.doc_id").alias("lacks_id"), "key"))["key"]


def _fingerprint_batches(batches: Batches, shingle_words: int) -> Batches:
    for batch in batches:
        fingerprints = [
            fingerprint(text.as_py(), shingle_words) for text in batch["text"]
        ]
        yield pa.record_batch(
            {"key": batch["key"], "fingerprint": pa.array(fingerprints, pa.int64())}
        )


def _split_mask(mask: int, n_parts: int) -> list[int]:
    """Split the set bits of a signed 64-bit mask into ``n_parts`` masks of nearly equal size."""
    bits = np.int64(1) << np.arange(64)
    return [int(part.sum()) for part in np.array_split(bits[bits & mask != 0], n_parts)]


def _mask_array(masks: list[int]) -> Column:
    return array(*map(lit, masks)).cast("array<bigint>")


def _assign_signature_cells(
    fingerprints: DataFrame, segment_masks: list[int]
) -> DataFrame:
    """Assign each ``fingerprint`` to its cells. ``free`` masks the bits outside a cell's segment."""
    members = fingerprints.select(
        "fingerprint", explode(_mask_array(segment_masks)).alias("segment")
    )
    members = members.withColumn("value", expr("fingerprint & segment"))
    variants = (
        members.select("segment", "value")
        .distinct()
        .withColumn("wildcard", explode(sequence(lit(0), lit(63))))
        .filter("bit_get(segment, wildcard) = 1")
        .withColumn("signature", expr("value & ~shiftleft(1L, wildcard)"))
    )
    bit_unset = variants.filter("value = signature").select(
        "signature", "wildcard", "segment"
    )
    bit_set = variants.filter("value != signature").select("signature", "wildcard")
    # Force sort-merge joins: Spark estimates the size of exploded rows from their source table and
    # would otherwise broadcast millions of them.
    shared_signatures = bit_unset.join(
        bit_set.hint("merge"), ["signature", "wildcard"]
    ).select(
        "segment",
        expr("explode(array(signature, signature | shiftleft(1L, wildcard)))").alias(
            "value"
        ),
        xxhash64("signature", "wildcard").alias("cell"),
    )
    one_bit_matches = members.join(
        shared_signatures.hint("merge"), ["value", "segment"]
    )
    exact_matches = members.withColumn("cell", xxhash64("value", "segment"))
    return exact_matches.unionByName(one_bit_matches).selectExpr(
        "cell", "fingerprint", "~segment AS free"
    )


def _split_oversized_cells(
    cells: DataFrame, free_masks: list[int], max_distance: int, size_limit: int
) -> DataFrame:
    """Split cells until none exceeds ``size_limit``, keeping every matching pair in a common cell.

    Fingerprints within ``max_distance`` agree on at least one of any ``max_distance + 1`` parts of
    their free bits. Each part yields a cell with fewer free bits, so the loop terminates after a
    few iterations.
    """
    finalized = []
    while True:
        cells = materialize(cells)
        cell_sizes = cells.groupBy("cell").count()
        oversized = materialize(
            cell_sizes.filter(col("count") > size_limit).select("cell")
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalized, cells)
        finalized.append(cells.join(oversized, "cell", "left_anti"))
        splits = {
            (free, part)
            for free in free_masks
            for part in _split_mask(free, max_distance + 1)
        }
        splits_df = cells.sparkSession.createDataFrame(
            sorted(splits), "free bigint, part bigint"
        )
        cells = (
            cells.join(oversized, "cell", "left_semi")
            .join(broadcast(splits_df), "free")
            .selectExpr(
                "xxhash64(cell, part, fingerprint & part) AS cell",
                "fingerprint",
                "free & ~part AS free",
            )
        )
        free_masks = sorted({free & ~part for free, part in splits})


def _verify_cells(batches: Batches, max_distance: int) -> Batches:
    """Check Hamming distances within each cell and emit a spanning forest of the matching pairs."""
    for batch in rebatch_by_key(batches, "cell"):
        cell_ids = batch["cell"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        nodes, node_ids = np.unique(fingerprints, return_inverse=True)
        bits = fingerprints.view(np.uint64)
        roots = np.arange(len(nodes))
        cell_ends = np.searchsorted(cell_ids, cell_ids, side="right")
        rows, offset = np.arange(len(cell_ids)), 1
        while len(rows := rows[rows + offset < cell_ends[rows]]):
            matches = rows[
                np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
            ]
            roots = _union_sets(roots, node_ids[matches], node_ids[matches + offset])
            offset += 1
        has_parent = roots != np.arange(len(nodes))
        yield pa.record_batch({"a": nodes[roots[has_parent]], "b": nodes[has_parent]})


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge each node pair's sets (union-find). ``roots`` maps a node to the smallest in its set."""
    while ((a := roots[a]) != (b := roots[b])).any():
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
