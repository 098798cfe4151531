"""Remove every byte that is part of a long repeated substring.

A byte is removed if a substring of ``min_repeat_bytes`` bytes containing it also occurs elsewhere,
in the same document or another. All occurrences are removed, including the first. Repeats are
detected on the original input, may overlap, and never cross document boundaries.

Null texts are treated as empty. Duplicate rows count as repeats of each other, and each gets its
own output row. Rows with a null id are handled like any other. Texts of any length are indexed in
full, in chunks.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    isnotnull,
    lit,
    octet_length,
    percentile_approx,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)

from keyfold.llm.documents import document_key, with_document_key, utf8_bytes
from keyfold.llm.suffixes.arrays import SPAN_SCHEMA, head_length, repeated_windows
from keyfold.llm.suffixes.index import MIN_REPEAT_BYTES, SuffixIndex
from keyfold.llm.tasks import Batches, map_batches, ship_package, slice_by_bytes
from keyfold.operators.skew import get_shuffle_partitions
from keyfold.sources.scratch import (
    materialize,
    eager_shuffle_cleanup,
    make_scratch_folder,
)

N_BATCHES = 4

# Bounds on the skew threshold, which defaults to the average number of matches per task. A head
# within the threshold is scanned by a single task. The threshold does not affect the result.
MIN_CROWD, MAX_CROWD = 500, 50_000

_KEY_COLUMNS = ["doc_id", "text_hash"]
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_SLICE_BYTES = 4 * 2**20


def index_in_batches(
    docs: DataFrame,
    min_repeat_bytes: int = MIN_REPEAT_BYTES,
    n_batches: int = N_BATCHES,
) -> SuffixIndex:
    """Index all documents in a scratch folder, in batches of consecutive id ranges.

    Only one batch is shuffled at a time. ``n_batches`` does not affect the result.
    """
    index = SuffixIndex(
        docs.sparkSession, make_scratch_folder(docs.sparkSession), min_repeat_bytes
    )
    for batch_id, batch in enumerate(_split_by_id_range(docs, n_batches)):
        index.add(str(batch_id), batch)
    return index


def build_repeat_report(docs: DataFrame, index: SuffixIndex | None = None) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, removed ``spans`` and ``kept`` bytes.

    Spans are maximal, sorted and given as UTF-8 byte offsets, so one may end mid-character. If
    given, ``index`` must contain exactly these documents; otherwise an index is built first.
    """
    deduplicated = _with_repeats_removed(
        docs.select("doc_id", "text"), index, whole_characters=False
    )
    return deduplicated.select(
        "row.doc_id",
        octet_length(utf8_bytes("row.text")).cast("bigint").alias("n_bytes"),
        coalesce("cut.spans", array().cast(_SPANS_TYPE)).alias("spans"),
        coalesce("cut.kept", utf8_bytes("row.text")).alias("kept"),
    )


def remove_repeats(
    docs: DataFrame, index: SuffixIndex | None = None, length_column: str | None = None
) -> DataFrame:
    """Remove repeated substrings from ``text``, preserving all columns.

    A character is removed if any of its bytes is, and ``length_column`` is updated to the remaining
    character count. A document left empty or with only whitespace is dropped. A document without
    repeats is unchanged, even if its text is null or empty.
    """
    text = col("cut.kept").cast("string")
    updated_row = col("row").withField("text", text)
    if length_column:
        length = F.length(text).cast(docs.schema[length_column].dataType)
        updated_row = updated_row.withField(length_column, length)
    return (
        _with_repeats_removed(docs, index, whole_characters=True)
        .filter(text.isNull() | text.rlike(r"\S"))
        .select(inline(array(when(text.isNull(), col("row")).otherwise(updated_row))))
    )


def find_repeated_spans(
    docs: DataFrame, index: SuffixIndex, crowd: int | None = None
) -> DataFrame:
    """Extend the index's matches to exact, possibly overlapping byte spans in ``SPAN_SCHEMA``.

    ``crowd`` is the skew threshold: heads with more matches than this are compared window by
    window, distributed across all tasks.
    """
    window = index.min_repeat_bytes
    matches = index.matches()
    spans = matches.filter("before IS NULL").selectExpr(
        *_KEY_COLUMNS, "position AS start", "position + after AS end"
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        segments = materialize(
            _extract_segments(docs, matches.filter("before IS NOT NULL"))
        )
        segments = segments.withColumn(
            "head", substring("suffix", 1, head_length(window))
        )
        rows_per_partition = segments.count() // get_shuffle_partitions(docs)
        crowd = crowd or min(max(rows_per_partition, MIN_CROWD), MAX_CROWD)
        head_counts = segments.groupBy("head").count()
        hot_keys = materialize(head_counts.filter(col("count") > crowd).select("head"))
    if not hot_keys.isEmpty():
        spans = spans.unionByName(
            _find_repeated_windows(segments.join(hot_keys, "head", "left_semi"), window)
        )
        segments = segments.join(hot_keys, "head", "left_anti")
    sorted_segments = segments.repartition("head").sortWithinPartitions("suffix")
    scanned_spans = map_batches(
        sorted_segments, partial(repeated_windows, window=window), SPAN_SCHEMA
    )
    return spans.unionByName(scanned_spans)


def _split_by_id_range(docs: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    """Split documents into id ranges with similar row counts. Null ids go into the first batch."""
    if n_batches < 1:
        raise ValueError(f"n_batches must be positive, got {n_batches}")
    probabilities = [step / n_batches for step in range(1, n_batches + 1)]
    quantiles = docs.agg(percentile_approx("doc_id", probabilities)).first()[0] or []
    doc_id = col("doc_id")
    for low, high in pairwise([None, *sorted(set(quantiles))[:-1], None]):
        batch = docs if low is None else docs.filter(doc_id > low)
        yield (
            batch if high is None else batch.filter((doc_id <= high) | doc_id.isNull())
        )


def _extract_segments(docs: DataFrame, positions: DataFrame) -> DataFrame:
    """Extract the segment bytes before (``lead_in``) and starting at (``suffix``) each position."""
    positions_by_doc = positions.groupBy(struct(*_KEY_COLUMNS).alias("key")).agg(
        collect_set(struct("position", "before", "after")).alias("places")
    )
    texts = docs.select(document_key(), utf8_bytes().alias("text")).join(
        positions_by_doc, "key"
    )
    return map_batches(
        texts.select("key.*", "text", "places"),
        _slice_segments,
        "doc_id bigint, text_hash int, position int, lead_in binary, suffix binary",
    )


def _slice_segments(batches: Batches) -> Batches:
    for batch in (
        b[rows] for b in batches for rows in slice_by_bytes(b["text"], _SLICE_BYTES)
    ):
        texts, parent_indices = (
            batch["text"].to_pylist(),
            batch["places"].value_parent_indices(),
        )
        position, before, after = batch["places"].flatten().flatten()
        columns = (
            column.to_pylist() for column in (parent_indices, position, before, after)
        )
        lead_ins, suffixes = [], []
        for parent_idx, anchor, n_before, n_after in zip(*columns, strict=True):
            lead_ins.append(texts[parent_idx][anchor - n_before : anchor])
            suffixes.append(texts[parent_idx][anchor : anchor + n_after])
        segments = {
            **{name: batch[name].take(parent_indices) for name in _KEY_COLUMNS},
            "position": position,
            "lead_in": pa.array(lead_ins, pa.binary()),
            "suffix": pa.array(suffixes, pa.binary()),
        }
        yield pa.record_batch(segments)


def _find_repeated_windows(segments: DataFrame, window: int) -> DataFrame:
    """Find repeated windows by counting their digests, so no task has to hold an entire group."""
    segment = concat("lead_in", "suffix")
    offsets = sequence(lit(0), F.length(segment) - window)
    windows = segments.select("*", explode(offsets).alias("window_no")).select(
        *_KEY_COLUMNS,
        (col("position") - F.length("lead_in") + col("window_no")).alias("start"),
        unhex(sha2(substring(segment, col("window_no") + 1, window), 256)).alias(
            "digest"
        ),
    )
    duplicates = windows.groupBy("digest").count().filter("count > 1")
    # Materialize so that AQE can split skewed join partitions when one window is very common.
    matches = windows.join(
        materialize(duplicates.select("digest")), "digest", "left_semi"
    )
    return matches.select(*_KEY_COLUMNS, "start", (col("start") + window).alias("end"))


def _with_repeats_removed(
    docs: DataFrame, index: SuffixIndex | None, whole_characters: bool
) -> DataFrame:
    """Return each ``row`` with ``cut``: its merged spans and kept bytes, or null without repeats."""
    spans = find_repeated_spans(docs, index or index_in_batches(docs))
    spans_by_doc = spans.groupBy(struct(*_KEY_COLUMNS).alias("key")).agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans")
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        spans_by_doc = materialize(spans_by_doc)

    @arrow_udf(f"spans {_SPANS_TYPE}, kept binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
        results = [
            (
                _remove_spans(text.as_py(), doc_spans.values, whole_characters)
                if text.is_valid
                else None
            )
            for text, doc_spans in zip(texts, spans, strict=True)
        ]
        return pa.array(
            results, pa.struct({"spans": pa.list_(span_type), "kept": pa.binary()})
        )

    ship_package(docs.sparkSession)
    # Only send texts with repeats to Python. The UDF is marked nondeterministic so that a filter on
    # its result does not evaluate it again.
    affected_text = when(isnotnull("spans"), utf8_bytes("row.text"))
    result = remove_spans_udf.asNondeterministic()(affected_text, "spans")
    return (
        with_document_key(docs)
        .join(spans_by_doc, "key", "left")
        .select("row", result.alias("cut"))
    )


def _remove_spans(text: bytes, spans: pa.StructArray, whole_characters: bool) -> dict:
    def splits_character(position: int) -> bool:
        return (
            whole_characters
            and 0 < position < len(text)
            and text[position] & 0xC0 == 0x80
        )

    merged: list[tuple[int, int]] = []
    for start, end in zip(
        *(field.to_pylist() for field in spans.flatten()), strict=True
    ):
        while splits_character(start):
            start -= 1
        while splits_character(end):
            end += 1
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    gaps = pairwise([(0, 0), *merged, (len(text), len(text))])
    return {
        "spans": merged,
        "kept": b"".join(text[end:start] for (_, end), (start, _) in gaps),
    }
