"""Sparse suffix arrays and longest common prefix (LCP) scans over one task's bounded input.

A *window* is a substring of the minimum repeat length. Each window selects one *anchor*, its
minimizer: the position with the lowest hash (Grabowski and Raniszewski, "Sampling the suffix array
with minimizers", 2015). Identical windows select the same offset, so sorting only the suffixes at
anchors finds every repeat and needs about one entry per 75 bytes for 200-byte windows. Arrays are
sorted by each suffix's *head*, a fixed-length prefix that always lies inside the window. Windows
that share an anchor are consecutive, and the text they cover is that anchor's *segment*.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from keyfold.llm.tasks import Batches, rebatch_by_key

# Locates a segment, which covers the bytes from ``position - before`` up to ``position + after``.
POSITION_SCHEMA = "doc_id bigint, text_hash int, position int, before int, after int"
RUN_SCHEMA = f"{POSITION_SCHEMA}, head binary, matched boolean"
SPAN_SCHEMA = "doc_id bigint, text_hash int, start int, end int"

RUN_BYTES = 2 * 2**20
_CACHE_CHUNK_SIZE = 2**15
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class _TextChunk(NamedTuple):
    doc_id: int | None
    text_hash: int
    offset: int
    text: bytes


def head_length(window: int) -> int:
    """Return the length in bytes of the prefix used as each suffix's sort key."""
    return max(window // 4, 1)


def sorted_runs(batches: Batches, window: int, run_bytes: int = RUN_BYTES) -> Batches:
    """Build suffix arrays covering about ``run_bytes`` of text each, as ``RUN_SCHEMA`` rows.

    Repeats within a run are resolved locally, so even a passage found in a third of all documents
    contributes only one suffix per head and run to the shuffle. Those suffixes are the rows with a
    non-null ``head``. Rows flagged ``matched`` share their head with another position or, if
    ``before`` is null, describe a span already known to be repeated in full.
    """
    chunks, n_bytes = [], 0
    for chunk in _chunk_texts(batches, window, run_bytes):
        chunks.append(chunk)
        n_bytes += len(chunk.text)
        if n_bytes >= run_bytes:
            yield from _build_sorted_run(chunks, window)
            chunks, n_bytes = [], 0
    if chunks:
        yield from _build_sorted_run(chunks, window)


def repeated_windows(batches: Batches, window: int) -> Batches:
    """For each segment, yield the span of its windows that also occur in another segment.

    Input rows are anchor positions sorted by ``suffix`` within each ``head``, with the preceding
    bytes in ``lead_in``. A window starting ``n`` bytes before the anchor is repeated if a single
    other row matches both ``n`` bytes backwards and the rest of the window forwards.
    """
    for batch in rebatch_by_key(batches, "head"):
        forward_lcp = _common_prefix_lengths(batch["suffix"], window)
        group_ids = np.cumsum(forward_lcp < head_length(window))
        reversed_lead_ins = pc.binary_reverse(batch["lead_in"])
        order = pc.sort_indices(
            pa.table({"group": group_ids, "mirrored": reversed_lead_ins}),
            [("group", "ascending"), ("mirrored", "ascending")],
        ).to_numpy()
        backward_lcp = _common_prefix_lengths(reversed_lead_ins.take(order), window)
        backward_lcp[forward_lcp < head_length(window)] = 0
        rank = np.argsort(order)
        min_lookback = window - _max_neighbour_lcp(forward_lcp)
        max_lookback = _max_neighbour_lcp(backward_lcp)[rank]

        nearest_match = np.full(len(batch), window)
        farthest_match = np.full(len(batch), -1)
        for lookback in range(window - head_length(window) + 1):
            rows = np.flatnonzero(
                (min_lookback <= lookback) & (lookback <= max_lookback)
            )
            suffix_groups = np.cumsum(forward_lcp < window - lookback)[rows]
            lead_in_groups = np.cumsum(backward_lcp < lookback)[rank[rows]]
            rows = rows[
                _is_duplicated(suffix_groups * (len(batch) + 1) + lead_in_groups)
            ]
            nearest_match[rows] = np.minimum(nearest_match[rows], lookback)
            farthest_match[rows] = lookback

        position = batch["position"].to_numpy()
        spans = {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "start": (position - farthest_match).astype(np.int32),
            "end": (position - nearest_match + window).astype(np.int32),
        }
        yield pa.record_batch(spans).filter(farthest_match >= 0)


def find_anchors(text: bytes, window: int) -> np.ndarray:
    """Return the anchor (minimizer) of each window: the leftmost position with the lowest hash."""
    head_len = head_length(window)
    n_candidates = window - head_len + 1
    n_windows = len(text) - window + 1
    ngrams = np.ndarray(len(text), "<u8", text + bytes(8), strides=(1,))
    excess_bits = np.uint64(8 * max(8 - head_len, 0))
    offsets = np.arange(_CACHE_CHUNK_SIZE + n_candidates, dtype=np.uint64)
    offset_mask = np.uint64(2**32 - 1)
    anchors = np.empty(n_windows, np.int32)
    for start in range(0, n_windows, _CACHE_CHUNK_SIZE):
        count = min(_CACHE_CHUNK_SIZE, n_windows - start)
        hashes = (
            ngrams[start : start + count + n_candidates - 1] << excess_bits
        ) * _GOLDEN_RATIO
        rolling_min = (hashes & ~offset_mask) | offsets[: len(hashes)]
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        anchors[start : start + count] = (rolling_min & offset_mask) + start
    return anchors


def _chunk_texts(
    batches: Batches, window: int, max_windows: int
) -> Iterator[_TextChunk]:
    """Split texts into overlapping chunks so that each window is in exactly one chunk."""
    for batch in batches:
        keys = zip(
            batch["doc_id"].to_pylist(), batch["text_hash"].to_pylist(), strict=True
        )
        for (doc_id, text_hash), value in zip(keys, batch["text"], strict=True):
            text = value.as_py()
            for offset in range(0, len(text) - window + 1, max_windows):
                end = offset + max_windows + window - 1
                yield _TextChunk(doc_id, text_hash, offset, text[offset:end])


def _build_sorted_run(chunks: list[_TextChunk], window: int) -> Batches:
    doc_ids, text_hashes, offsets, texts = zip(*chunks, strict=True)
    text = b"".join(texts)
    lengths = np.array([len(chunk_text) for chunk_text in texts])
    chunk_ends = np.cumsum(lengths)
    position_shifts = np.array(offsets) - (chunk_ends - lengths)

    def build_batch(position, before, after, head, matched) -> pa.RecordBatch:
        chunk_idx = np.searchsorted(chunk_ends, position, side="right")
        columns = {
            "doc_id": pa.array(doc_ids, pa.int64()).take(chunk_idx),
            "text_hash": pa.array(text_hashes, pa.int32()).take(chunk_idx),
            "position": pa.array(position + position_shifts[chunk_idx], pa.int32()),
            "before": pa.array(before, pa.int32()),
            "after": pa.array(after, pa.int32()),
            "head": pa.array(head, pa.binary()),
            "matched": pa.array(matched, pa.bool_()),
        }
        return pa.record_batch(columns)

    starts, anchors, ends = _find_segments(text, chunk_ends, window)
    first_occurrences = _find_first_occurrences(text, starts, ends)
    is_duplicate = np.bincount(first_occurrences)[first_occurrences] > 1
    span_starts, span_ends = _merge_overlapping(
        starts[is_duplicate], ends[is_duplicate]
    )
    nulls = [None] * len(span_starts)
    yield build_batch(
        span_starts, nulls, span_ends - span_starts, nulls, [True] * len(span_starts)
    )

    unique_idx = np.flatnonzero(first_occurrences == np.arange(len(first_occurrences)))
    head_len = head_length(window)
    heads = sliding_window_view(np.frombuffer(text, np.uint8), head_len)[
        anchors[unique_idx]
    ]
    order = np.argsort(heads.view(f"S{head_len}").ravel(), kind="stable")
    unique_idx = unique_idx[order]
    heads = heads[order].view(f"V{head_len}").ravel()
    equals_previous = np.concatenate([[False], heads[1:] == heads[:-1]])
    first_heads = pa.array(heads.tolist(), pa.binary(), mask=equals_previous)
    matched = _max_neighbour_lcp(equals_previous)
    starts = starts[unique_idx]
    anchors = anchors[unique_idx]
    ends = ends[unique_idx]
    yield build_batch(anchors, anchors - starts, ends - anchors, first_heads, matched)


def _find_segments(
    text: bytes, chunk_ends: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's start, anchor and end, ignoring windows that cross a chunk boundary."""
    anchors = find_anchors(text, window)
    for chunk_end in chunk_ends.tolist():
        anchors[chunk_end - window + 1 : chunk_end] = -1
    boundaries = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    first_window = np.append(0, boundaries)
    last_window = np.append(boundaries, len(anchors)) - 1
    is_valid = anchors[first_window] >= 0
    return (
        first_window[is_valid],
        anchors[first_window[is_valid]],
        last_window[is_valid] + window,
    )


def _find_first_occurrences(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """For each segment, return the index of the first segment with identical bytes."""
    segments = map(text.__getitem__, map(slice, starts.data, ends.data))
    return np.fromiter(
        map({}.setdefault, segments, range(len(starts))), np.int64, len(starts)
    )


def _merge_overlapping(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted spans that overlap, but not adjacent ones, which may be in different documents."""
    is_disjoint = starts[1:] >= ends[:-1]
    return np.append(starts[:1], starts[1:][is_disjoint]), np.append(
        ends[:-1][is_disjoint], ends[-1:]
    )


def _common_prefix_lengths(strings: pa.Array, width: int) -> np.ndarray:
    """Return each string's LCP length with its predecessor. Strings are at most ``width`` bytes."""
    padded = (
        np.array(strings.to_pylist(), f"S{width + 1}")
        .view(np.uint8)
        .reshape(-1, width + 1)
    )
    mismatches = padded[1:] != padded[:-1]
    mismatches[:, -1] = True
    lengths = pc.binary_length(strings).to_numpy()
    return np.append(
        0, np.minimum.reduce([mismatches.argmax(axis=1), lengths[1:], lengths[:-1]])
    )


def _max_neighbour_lcp(lcp: np.ndarray) -> np.ndarray:
    """Return the larger of each row's LCP lengths with the previous row and the next row."""
    return np.maximum(lcp, np.roll(lcp, -1))


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1
