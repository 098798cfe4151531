"""Detect documents that contain an exact or near-duplicate copy of a benchmark item.

A *passage* is the item's length plus one eighth at each end, to allow for inserted words. Its
*similarity* is the IDF-weighted fraction of the item's shingles that it contains, so shingles
shared by many items weigh less. Every document with a passage that reaches ``min_similarity`` is
found, regardless of how it was edited.

Such a passage must contain one of the item's anchors, so only documents with an anchor become
candidates. These are fingerprinted with a sliding window at every word, and a Hamming multi-index
finds each window whose SimHash is within ``radius`` of an item's window. All passages near those
windows are scored exactly. Passages near the anchors are scored too, since a few edits can push
every window of a copy outside the radius.

Text is tokenized into uppercased runs of letters and digits, so a copy that differs only in case,
punctuation or whitespace is always found. An item shorter than a shingle must appear in full, and
an item with no words matches nothing. Null and empty texts never match. Rows with null ids and
duplicate rows are scored like any others; duplicate items count once. Extra input columns never
cause name collisions.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    create_map,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lag,
    least,
    lit,
    log1p,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from keyfold.llm.decontamination.anchors import find_anchor_positions, select_anchors
from keyfold.llm.decontamination.windows import (
    MAX_WINDOW_WORDS,
    match_fingerprints,
    entries_per_fingerprint,
    build_multi_index,
    get_window_shape,
    compute_window_fingerprints,
)
from keyfold.llm.documents import document_key, with_document_key, text_or_empty
from keyfold.operators.joins import balanced_join
from keyfold.operators.skew import get_shuffle_partitions
from keyfold.sources.scratch import materialize, eager_shuffle_cleanup

RADIUS = 9
SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8

# Larger indexes are broadcast in shards of about this many entries, with one text scan per shard.
MAX_INDEX_ENTRIES = 20_000_000


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    radius: int = RADIUS,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    max_index_entries: int = MAX_INDEX_ENTRIES,
) -> DataFrame:
    """Return the best ``similarity`` and its ``start`` per matching ``key`` and ``item_id``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``start`` is the zero-based word
    offset in the document of the passage's first matching shingle.
    """
    items = (
        benchmark.select("item_id", _words().alias("words"))
        .filter("size(words) > 0")
        .distinct()
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        items = materialize(items.withColumn("item", xxhash64("item_id", "words")))
        # A benchmark is small on disk, but each item explodes into many windows and shingles.
        items = items.repartition(get_shuffle_partitions(items), "item")
        weights = materialize(_compute_shingle_weights(items, shingle_words))
        anchors = materialize(select_anchors(weights, min_similarity))
        texts = docs.select(document_key(), "text")
        words = _words().alias("words")
        positions = materialize(
            find_anchor_positions(
                texts.select("key", words), anchors, max_index_entries
            )
        )
        candidate_docs = materialize(
            texts.join(positions.select("key").distinct(), "key", "left_semi").select(
                "key", words
            )
        )
        positions = positions.unionByName(
            _find_candidates(candidate_docs, items, radius, max_index_entries)
        )
        nearby_shingles = materialize(
            _get_nearby_shingles(candidate_docs, positions, shingle_words)
        )
        matches = balanced_join(
            nearby_shingles, weights, "item_shingle", right_is_unique=True
        )
        return materialize(
            _score_passages(matches, shingle_words)
            .filter(col("similarity") >= min_similarity)
            .groupBy("key", "item_id")
            .agg(F.max(struct("similarity", "start")))
            .toDF("key", "item_id", "best")
            .select("key", "item_id", "best.*")
        )


def build_leak_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, best ``similarity`` and leaked ``item_ids`` per doc."""
    leaks_by_doc = leaks.groupBy("key").agg(
        F.max("similarity").alias("similarity"),
        collect_list("item_id").alias("item_ids"),
    )
    return (
        docs.select(document_key())
        .join(leaks_by_doc, "key", "left")
        .selectExpr(
            "key.doc_id",
            "similarity IS NOT NULL AS contaminated",
            "coalesce(similarity, 0) AS similarity",
            "sort_array(coalesce(item_ids, array())) AS item_ids",
        )
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the documents that appear in ``leaks``, preserving all input columns."""
    return (
        with_document_key(docs)
        .join(leaks.select("key"), "key", "left_anti")
        .select("row.*")
    )


def _words() -> Column:
    # Unlike lowercasing, uppercasing also equates "ß" with "SS" and the two forms of sigma.
    return regexp_extract_all(upper(text_or_empty()), lit(r"[\p{L}\p{N}\p{M}]+"), 0)


def _find_candidates(
    texts: DataFrame, items: DataFrame, radius: int, max_entries: int
) -> DataFrame:
    """Return SimHash candidate matches as document ``key``, ``item``, ``n_words`` and ``start``."""
    length = least(F.size("words"), lit(2 * MAX_WINDOW_WORDS))
    shapes = {
        n: get_window_shape(n)
        for (n,) in items.select(length).distinct().collect() or [(1,)]
    }
    size_by_length = create_map(
        *(lit(value) for n in shapes for value in (n, shapes[n].size))
    )
    item_windows = materialize(
        compute_window_fingerprints(
            items.select(
                struct("item", F.size("words").alias("n_words")).alias("key"), "words"
            ),
            array(_window_shape_struct(size_by_length[length], 1)),
        )
    )
    doc_windows = compute_window_fingerprints(
        texts,
        array(
            *(_window_shape_struct(*shape) for shape in sorted(set(shapes.values())))
        ),
    )
    n_shards = (
        math.ceil(item_windows.count() * entries_per_fingerprint(radius) / max_entries)
        or 1
    )
    shard_id = pmod(F.hash("fingerprint"), n_shards)
    indexes = (
        build_multi_index(item_windows.filter(shard_id == n), radius)
        for n in range(n_shards)
    )
    hits = (
        materialize(match_fingerprints(doc_windows, index, radius)) for index in indexes
    )

    join_key = concat_ws(" ", "size", "fingerprint").alias("window")
    return balanced_join(
        reduce(DataFrame.unionByName, hits).select("key", "start", join_key).distinct(),
        item_windows.select("key.*", col("start").alias("offset"), join_key),
        "window",
    ).selectExpr("key", "item", "n_words", "start - offset AS start")


def _window_shape_struct(size: Column | int, stride: int) -> Column:
    return struct(lit(size).alias("size"), lit(stride).alias("stride"))


def _passage_length() -> Column:
    return col("n_words") + 2 * (col("n_words") / 8).cast("int")


def _get_nearby_shingles(
    texts: DataFrame, positions: DataFrame, shingle_words: int
) -> DataFrame:
    """Return shingles within one passage length of a candidate position, with word offset ``at``.

    Texts are split into passage-length segments so that nearby candidates share their shingles.
    """
    segment_id = (col("start") / _passage_length()).cast("int")
    segments = (
        positions.withColumn(
            "stretch",
            explode(sequence(greatest(segment_id - 1, lit(0)), segment_id + 1)),
        )
        .withColumn("first", col("stretch") * _passage_length())
        .groupBy("key")
        .agg(collect_set(struct("item", "n_words", "first")).alias("stretches"))
    )
    width = least("n_words", lit(shingle_words))
    segment = F.slice("words", col("first") + 1, _passage_length() + width - 1)
    item_shingle = concat_ws(" ", "item", "shingle").alias("item_shingle")
    return (
        texts.join(segments, "key")
        .select("key", "words", inline("stretches"))
        .select(
            "key", "item", "n_words", "first", explode(array(segment)).alias("stretch")
        )
        .select(
            "*",
            posexplode(_build_shingles("stretch", width)).alias("offset", "shingle"),
        )
        .select("key", (col("first") + col("offset")).alias("at"), item_shingle)
    )


def _score_passages(matches: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the ``similarity`` of each passage whose ``start`` is a matching shingle.

    The maximum similarity is always reached by one of these passages. A sweep over the text adds a
    shingle's weight when it enters the passage and subtracts it when the start moves past it. A
    repeated shingle counts only after its previous occurrence has left the passage.
    """
    pair_window = Window.partitionBy("key", "item")
    max_offset = _passage_length() - least("n_words", lit(shingle_words))
    shingle_window = pair_window.orderBy("shingle", "at")
    prev_position = when(
        lag("shingle").over(shingle_window) == col("shingle"),
        lag("at").over(shingle_window),
    )
    weight_deltas = (
        "array((enters AS start, weight AS change), (at AS start, -weight AS change))"
    )
    preceding_rows = pair_window.orderBy("start", desc("change")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        matches.withColumn(
            "enters", greatest(col("at") - max_offset, prev_position + 1)
        )
        # Drop duplicate matches caused by duplicate input rows.
        .filter("enters <= at")
        .selectExpr("key", "item", "item_id", "total", f"inline({weight_deltas})")
        .withColumn("similarity", F.sum("change").over(preceding_rows) / col("total"))
        .filter("change < 0")
    )


def _compute_shingle_weights(items: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the integer TF-IDF ``weight`` of each ``item_shingle`` and its item's ``total``."""
    shingles = _build_shingles("words", least(F.size("words"), lit(shingle_words)))
    counts = materialize(
        items.withColumn("n_words", F.size("words"))
        .select("item", "item_id", "n_words", explode(shingles).alias("shingle"))
        .groupBy("item", "item_id", "n_words", "shingle")
        .count()
    )
    idf = ceil(1000 * log1p(items.count() / count("*")))
    shingle_idfs = counts.groupBy("shingle").agg(idf.alias("rarity"))
    weighted = counts.join(shingle_idfs, "shingle").withColumn(
        "weight", expr("count * rarity")
    )
    totals = weighted.groupBy("item").agg(F.sum("weight").alias("total"))
    item_shingle = concat_ws(" ", "item", "shingle").alias("item_shingle")
    return weighted.join(totals, "item").select("*", item_shingle).drop("count")


def _build_shingles(words_col: str, width: Column) -> Column:
    starts = when(
        F.size(words_col) >= width, sequence(lit(1), F.size(words_col) - width + 1)
    )
    return transform(
        starts, lambda start: array_join(F.slice(words_col, start, width), " ")
    )
