import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from keyfold.llm import queries
from keyfold.llm.suffixes.arrays import sorted_runs
from keyfold.llm.suffixes.index import SuffixIndex
from keyfold.llm.suffixes.repeats import (
    build_repeat_report,
    index_in_batches,
    remove_repeats,
    find_repeated_spans,
)
from tests.helpers import sort_rows, collect_rows, read_parquet_rows
from tests.llm.corpus import make_documents_df, random_text, read_table_rows


def brute_force_deduplicate(pairs, window):
    """Yield each document's ID, removed spans and retained bytes by counting every window."""
    texts = [(text or "").encode() for _, text in pairs]
    counts = Counter(
        hash(t[i : i + window]) for t in texts for i in range(len(t) - window + 1)
    )
    for (doc_id, _), text in zip(pairs, texts, strict=True):
        mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if counts[hash(text[i : i + window])] > 1:
                mask[i : i + window] = b"\1" * window
        retained = bytes(
            byte for byte, is_removed in zip(text, mask, strict=True) if not is_removed
        )
        yield doc_id, [match.span() for match in re.finditer(b"\1+", mask)], retained


def collect_removed_spans(df):
    return sort_rows(
        (row.doc_id, list(map(tuple, row.spans)), row.kept) for row in df.collect()
    )


def make_overlapping_texts(seed, alphabet, window):
    """Build texts from overlapping slices of one source so that repeats end at every offset."""
    rng = random.Random(seed)
    source = "".join(rng.choices(alphabet, k=40 * window))

    def random_fragment():
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(1, 2 * window)] + rng.choice(alphabet)

    return [
        (i, "".join(random_fragment() for _ in range(rng.randint(0, 6))))
        for i in range(80)
    ]


@pytest.mark.parametrize(
    "alphabet, window", [("ab\0", 12), ("abcdé ", 200), ("abcdefghij", 3)]
)
def test_removed_spans_match_brute_force(spark, alphabet, window):
    pairs = make_overlapping_texts(window, alphabet, window)
    docs = make_documents_df(spark, pairs)
    actual = collect_removed_spans(
        build_repeat_report(docs, index_in_batches(docs, window, n_batches=3))
    )
    assert actual == sort_rows(brute_force_deduplicate(pairs, window))


def test_repeated_bytes_match_brute_force_with_skewed_prefixes(spark):
    pairs = make_overlapping_texts(1, "abc", 24)
    docs = make_documents_df(spark, pairs)
    spans = find_repeated_spans(docs, index_in_batches(docs, 24, n_batches=1), crowd=3)
    actual = {(r.doc_id, i) for r in spans.collect() for i in range(r.start, r.end)}
    expected = [
        (doc_id, span)
        for doc_id, spans, _ in brute_force_deduplicate(pairs, 24)
        for span in spans
    ]
    assert actual == {(doc_id, i) for doc_id, span in expected for i in range(*span)}


def test_levels_merge_like_binary_counter_and_persist_after_reopening(spark, tmp_path):
    shared_text = random_text(0, 60)
    pairs = [
        (i, random_text(i + 1, 4000) + (shared_text if i in (0, 4) else ""))
        for i in range(5)
    ]
    level_counts = []
    for batch_id, pair in [*enumerate(pairs), (4, pairs[4])]:
        index = SuffixIndex(spark, str(tmp_path / "it's 1"), n_buckets=2)
        index.add(str(batch_id), make_documents_df(spark, [pair]))
        level_counts.append(len(index.levels))

    assert level_counts == [1, 1, 2, 1, 2, 2]
    buckets = read_parquet_rows(tmp_path / "it's 1" / index.levels[0].folder)
    assert len(buckets) == 2
    assert all(
        [row[5] for row in bucket] == sorted(row[5] for row in bucket)
        for bucket in buckets
    )
    assert collect_removed_spans(
        build_repeat_report(make_documents_df(spark, pairs), index)
    ) == list(brute_force_deduplicate(pairs, 200))
    assert not [
        table for table in spark.catalog.listTables() if "suffixes" in table.name
    ]


def test_rejects_index_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="glob"):
        SuffixIndex(spark, str(tmp_path / "[1]"))


def test_duplicate_suffixes_are_emitted_once_per_run():
    def count_suffixes(n_copies):
        texts = [random_text(1, 300).encode()] * n_copies
        ones = [1] * n_copies
        batch = pa.record_batch({"doc_id": ones, "text_hash": ones, "text": texts})
        return sum(
            len(run["head"].drop_null()) for run in sorted_runs(iter([batch]), 200)
        )

    assert count_suffixes(500) == count_suffixes(1)


def test_query_matches_brute_force(spark, sample_dir):
    pairs = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = []
    for doc_id, spans, retained in brute_force_deduplicate(pairs, 200):
        n_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(retained).hexdigest()
        expected.append(
            (doc_id, len(retained) + n_removed, n_removed, len(spans), digest)
        )
    assert collect_rows(queries.repeated_substrings(spark, sample_dir)) == sort_rows(
        expected
    )


def test_handles_edge_case_rows_and_utf8_boundaries(spark):
    shared_text = random_text(1, 80)
    long_text = random_text(2, 400_000)
    pairs = [
        (1, None),
        (2, ""),
        (3, f"one ǩ{shared_text}é two"),
        (3, f"three é{shared_text}è four"),
        (None, f"{long_text}<{shared_text}>"),
        (4, random_text(3, 80)),
        (4, random_text(3, 80)),
        (5, "[" + "a" * 201 + "]"),
        (6, "[" + "b" * 200 + "]"),
        (7, "c" * 3_000_000),
    ]
    docs = make_documents_df(spark, pairs).withColumns(
        dict.fromkeys(["key", "spans", "cut"], lit(0))
    )
    cleaned = remove_repeats(docs, index_in_batches(docs, n_batches=2))
    assert cleaned.columns == docs.columns
    assert collect_rows(cleaned, "doc_id", "text") == [
        (None, f"{long_text}<>"),
        (1, None),
        (2, ""),
        (3, "one  two"),
        (3, "three  four"),
        (5, "[]"),
        pairs[8],
    ]


def test_empty_input_produces_no_removed_spans(spark):
    assert (
        collect_removed_spans(build_repeat_report(make_documents_df(spark, []))) == []
    )
