"""Anchor shingles: any passage similar enough to an item contains at least one of its anchors.

This is the prefix filter of Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity
joins in data cleaning", 2006.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    length,
    lit,
    pmod,
    size,
    split,
    xxhash64,
)

from keyfold.operators.joins import balanced_join
from keyfold.sources.scratch import materialize

# Approximate memory footprint of one broadcast table key, in 8-byte entries.
_ENTRIES_PER_ANCHOR = 8


def select_anchors(weights: DataFrame, min_similarity: float) -> DataFrame:
    """Select each item's rarest shingles until the rest combined fall below ``min_similarity``."""
    cumulative_window = (
        Window.partitionBy("item")
        .orderBy(desc("rarity"), length("shingle").desc(), "shingle")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    remaining_weight = (
        col("total") - F.sum("weight").over(cumulative_window) + col("weight")
    )
    words = split("shingle", " ")
    return (
        weights.withColumn("reachable", remaining_weight / col("total"))
        .filter(col("reachable") >= min_similarity)
        .select(
            "item",
            "n_words",
            size(words).alias("width"),
            xxhash64(words).alias("anchor"),
        )
    )


def find_anchor_positions(
    texts: DataFrame, anchors: DataFrame, max_entries: int
) -> DataFrame:
    """Return ``key``, ``item``, ``n_words`` and ``start`` for each anchor found in ``words``."""
    widths = [width for (width,) in anchors.select("width").distinct().collect()] or [1]
    # xxhash64 skips nulls, so hashing these equals hashing an array of the first `width` words.
    word_exprs = (
        f"if({n} < width, words[start + {n}], NULL)" for n in range(max(widths))
    )
    starts = "if(size(words) >= width, sequence(0, size(words) - width), NULL)"
    shingles = (
        texts.select("key", "words", explode(lit(widths)).alias("width"))
        .selectExpr("*", f"explode({starts}) AS start")
        .selectExpr("key", "start", f"xxhash64({', '.join(word_exprs)}) AS anchor")
    )
    n_shards = math.ceil(anchors.count() * _ENTRIES_PER_ANCHOR / max_entries) or 1
    shard_id = pmod("anchor", lit(n_shards))
    shards = (anchors.select("anchor").filter(shard_id == n) for n in range(n_shards))
    hits = (
        materialize(shingles.join(broadcast(shard), "anchor", "left_semi"))
        for shard in shards
    )
    positions = balanced_join(reduce(DataFrame.unionByName, hits), anchors, "anchor")
    return positions.select("key", "item", "n_words", "start")
