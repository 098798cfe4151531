"""SimHash fingerprints of sliding word windows, and a multi-index for Hamming distance search."""

import math
from collections import deque
from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    lit,
)

# One less than a power of two, so the most significant bit of the vote count gives the majority.
MAX_WINDOW_WORDS = 63

# Words up to this length are so frequent that hashing them alone would make all windows similar.
SHORT_WORD_LENGTH = 3

N_BLOCKS = 5
_BLOCK_BITS = math.ceil(64 / N_BLOCKS)

# Long texts are split into tiles first to bound the row size.
_TILE_WORDS = 2048


class WindowShape(NamedTuple):
    """Windows of ``size`` words that start every ``stride`` words."""

    size: int
    stride: int


def get_window_shape(n_words: int) -> WindowShape:
    """Return the window shape used to search for an item of ``n_words`` words.

    Lengths are bucketed in steps of about 25%, so a few shapes cover any benchmark.
    The stride is one word, so each of the item's windows aligns with its counterpart in a copy.
    """
    length = 1
    while (next_length := length + max(length // 4, 1)) <= min(
        n_words, 2 * MAX_WINDOW_WORDS
    ):
        length = next_length
    return WindowShape(min(length + 1 - max(length // 4, 1), MAX_WINDOW_WORDS), 1)


def compute_window_fingerprints(texts: DataFrame, shapes: Column) -> DataFrame:
    """Return ``key``, ``size``, ``start`` and SimHash ``fingerprint`` for each sliding window.

    ``texts`` has ``key`` and ``words`` columns, and ``shapes`` is an array of sizes and strides.
    A fingerprint is the bitwise majority of the window's word hashes. A short word is hashed
    together with the next word in the window.
    """
    bigram_hash = "xxhash64(word, get(words, at + 1))"
    word_hash = (
        f"if(length(word) <= {SHORT_WORD_LENGTH}, {bigram_hash}, xxhash64(word))"
    )
    last_word_hash = "array(xxhash64(tile_words[offset + size - 1]))"
    tile_starts = f"sequence(0, greatest(size(hashes) - 1, 0), {_TILE_WORDS})"
    slice_args = f"tile_start + 1, {_TILE_WORDS + MAX_WINDOW_WORDS}"
    tile = f"(slice(hashes, {slice_args}) AS tile, slice(words, {slice_args}) AS tile_words)"
    last_offset = f"least(size(tile) - size, {_TILE_WORDS - 1})"
    offsets = f"if(size(tile) >= size, sequence(0, {last_offset}, stride), NULL)"
    # Pad to MAX_WINDOW_WORDS votes, balancing ones and zeros so that the majority is unchanged.
    n_ones = f"{MAX_WINDOW_WORDS // 2} - int(size div 2)"
    n_zeros = f"{MAX_WINDOW_WORDS} - size - ({n_ones})"
    padding = f"array_repeat(-1L, {n_ones}) || array_repeat(0L, {n_zeros})"
    # Generator output (explode, inline) is evaluated once instead of recomputed for every window.
    windows = (
        texts.select("key", "words", shapes.alias("shapes"))
        .selectExpr("*", f"transform(words, (word, at) -> {word_hash}) AS hashes")
        .selectExpr("*", f"explode({tile_starts}) AS tile_start")
        .selectExpr("key", "shapes", "tile_start", f"inline(array({tile}))")
        .selectExpr("key", "tile_start", "tile", "tile_words", "inline(shapes)")
        .selectExpr("*", f"explode(array({padding})) AS padding")
        .selectExpr("*", f"explode({offsets}) AS offset")
        .selectExpr(
            "key",
            "size",
            "tile_start + offset AS start",
            f"concat(slice(tile, offset + 1, size - 1), {last_word_hash}, padding) AS votes",
        )
    )
    return _bitwise_majority(windows, ["key", "size", "start"])


def with_block_keys(windows: DataFrame) -> DataFrame:
    """Explode each window into one row per ``fingerprint`` block, keyed by ``block_key``."""
    block_exprs = (
        f"(shiftleft(bigint(size * {N_BLOCKS} + {block}), {_BLOCK_BITS})"
        f" | shiftrightunsigned(fingerprint, {block * _BLOCK_BITS}) & {2**_BLOCK_BITS - 1}"
        " AS block_key, fingerprint)"
        for block in range(N_BLOCKS)
    )
    other_cols = (name for name in windows.columns if name != "fingerprint")
    return windows.selectExpr(*other_cols, f"inline(array({', '.join(block_exprs)}))")


def entries_per_fingerprint(radius: int) -> int:
    """Return the number of :func:`build_multi_index` buckets that each fingerprint appears in."""
    return N_BLOCKS * len(_bit_flip_masks(radius))


def build_multi_index(windows: DataFrame, radius: int) -> DataFrame:
    """Build an index that maps each ``block_key`` to a ``bucket`` of candidate fingerprints.

    Fingerprints within a radius have a block that differs in at most ``radius // N_BLOCKS`` bits,
    so each is indexed under every such variant of its blocks (Norouzi, Punjani and Fleet, "Fast
    search in Hamming space with multi-index hashing", 2012). Each entry takes eight bytes.
    """
    return (
        with_block_keys(windows.select("size", "fingerprint"))
        .groupBy("block_key")
        .agg(collect_set("fingerprint").alias("bucket"))
        .withColumn("flip", explode(lit(_bit_flip_masks(radius))))
        .groupBy(expr("block_key ^ flip").alias("block_key"))
        .agg(flatten(collect_list("bucket")).alias("bucket"))
    )


def match_fingerprints(windows: DataFrame, index: DataFrame, radius: int) -> DataFrame:
    """Match windows to indexed fingerprints of the same window size within the Hamming radius.

    The output ``fingerprint`` is the indexed one, with one row per matching block. The index is
    broadcast, so the caller must bound its size.
    """
    return (
        with_block_keys(windows)
        .join(broadcast(index), "block_key")
        .withColumn("listed", explode("bucket"))
        .filter(f"bit_count(fingerprint ^ listed) <= {radius}")
        .selectExpr("key", "size", "start", "listed AS fingerprint")
    )


def _bit_flip_masks(radius: int) -> list[int]:
    flip_counts = range(radius // N_BLOCKS + 1)
    bit_sets = (
        bits
        for count in flip_counts
        for bits in combinations(range(_BLOCK_BITS), count)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_sets]


def _bitwise_majority(windows: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Compute the bitwise majority of ``votes`` for all 64 bits at once using carry-save adders.

    Each adder layer is a separate projection, so shared subexpressions are computed once. Votes are
    made non-nullable because null checks would make the generated method too large to compile.
    """
    terms_by_weight = [
        deque(f"coalesce(votes[{i}], 0)" for i in range(MAX_WINDOW_WORDS))
    ]
    while any(len(terms) > 1 for terms in terms_by_weight):
        layer: list[list[str]] = [[] for _ in range(len(terms_by_weight) + 1)]
        for weight, terms in enumerate(terms_by_weight):
            while len(terms) >= 3:
                a, b, c = (terms.popleft() for _ in range(3))
                layer[weight].append(f"{a} ^ {b} ^ {c}")
                layer[weight + 1].append(f"{a} & {b} | ({a} ^ {b}) & {c}")
            layer[weight].extend(terms)
        aliased_terms = [
            {f"w{weight}_{n}": term for n, term in enumerate(terms)}
            for weight, terms in enumerate(layer)
        ]
        columns = (
            f"{term} AS {name}"
            for terms in aliased_terms
            for name, term in terms.items()
        )
        windows = windows.selectExpr(*keep_cols, *columns)
        terms_by_weight = [deque(terms) for terms in aliased_terms if terms]
    return windows.selectExpr(*keep_cols, f"{terms_by_weight[-1][0]} AS fingerprint")
