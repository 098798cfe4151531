import math
import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
import xxhash
from pyspark.sql.functions import expr, lit

from keyfold.llm import queries
from keyfold.llm.decontamination.leaks import (
    RADIUS,
    drop_contaminated,
    find_leaks,
    build_leak_report,
)
from keyfold.llm.decontamination.windows import (
    match_fingerprints,
    build_multi_index,
    get_window_shape,
    compute_window_fingerprints,
    with_block_keys,
)
from tests.helpers import collect_rows, settings
from tests.llm.corpus import make_documents_df, random_text, read_table_rows


def make_benchmark_df(spark, rows):
    return make_documents_df(spark, rows).toDF("item_id", "text")


def reference_simhash(words):
    hashes = [xxhash.xxh64_intdigest(word.encode(), 42) for word in words]
    for i, (word, next_word) in enumerate(pairwise(words)):
        if len(word) <= 3:
            hashes[i] = xxhash.xxh64_intdigest(next_word.encode(), hashes[i])
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def shingles(words, width):
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def leaks_by_brute_force(doc_rows, items):
    """Find leaks by scoring each benchmark item at every word offset of every document."""
    items = {item_id: text.upper().split() for item_id, text in items}
    counts_by_item = {
        n: Counter(shingles(words, min(len(words), 5))) for n, words in items.items()
    }
    item_freq = Counter(
        shingle for counts in counts_by_item.values() for shingle in counts
    )
    idf = {
        s: math.ceil(1000 * math.log1p(len(items) / n)) for s, n in item_freq.items()
    }
    leaks = []
    for doc_id, text in doc_rows:
        shingles_by_width = {
            width: shingles(text.upper().split(), width) for width in range(1, 6)
        }
        for item_id, words in items.items():
            width, counts = min(len(words), 5), counts_by_item[item_id]
            doc_shingles, span = (
                shingles_by_width[width],
                len(words) + 2 * (len(words) // 8) - width + 1,
            )
            if counts.keys().isdisjoint(doc_shingles):
                continue
            matched_weight, start = max(
                (
                    sum(
                        counts[s] * idf[s]
                        for s in counts.keys() & doc_shingles[i : i + span]
                    ),
                    i,
                )
                for i in range(len(doc_shingles))
            )
            if (
                similarity := matched_weight / sum(counts[s] * idf[s] for s in counts)
            ) >= 0.8:
                leaks.append((doc_id, item_id, similarity, start))
    return sorted(leaks)


def make_edited_copies(items, edits):
    """Generate synthetic leaks by editing a phrase at each item's midpoint or a random offset."""
    rng, doc_rows = random.Random(4), []
    for _, item in items:
        for n_dropped, n_added in edits:
            words = item.split()
            for offset in (len(words) // 2, rng.randrange(len(words))):
                prefix, phrase, suffix = (
                    random_text(rng.random(), n)
                    for n in (rng.randrange(150), n_added, len(doc_rows) % 9)
                )
                parts = [
                    prefix,
                    *words[:offset],
                    phrase,
                    *words[offset + n_dropped :],
                    suffix,
                ]
                doc_rows.append((len(doc_rows), " ".join(parts)))
    return doc_rows


def test_window_stride_is_one():
    assert {get_window_shape(n).stride for n in range(1, 1000)} == {1}


def test_copy_of_any_length_contains_full_window():
    shapes = {n: get_window_shape(n) for n in range(1, 1000)}
    assert all(
        min(n / 2, 63) <= size <= n + 1 - stride for n, (size, stride) in shapes.items()
    )
    assert len(set(shapes.values())) < 25


def test_window_fingerprints_match_reference_simhash_across_tiles(spark):
    words = random_text(1, 2200).split()
    texts_df = spark.createDataFrame(
        [(1, words), (2, [])], "key int, words array<string>"
    )
    shapes = expr(
        "array((1 AS size, 700 AS stride), (10 size, 50 stride), (63 size, 21 stride))"
    )
    actual = collect_rows(
        compute_window_fingerprints(texts_df, shapes), "size", "start", "fingerprint"
    )

    assert all(
        value % 2**64 == reference_simhash(words[start : start + size])
        for size, start, value in actual
    )
    starts = [start for size, start, _ in actual if size == 63]
    assert all(
        0 < b - a <= 21
        for a, b in zip([-1, *starts], [*starts, 2200 - 62], strict=True)
    )


def test_window_codegen_stays_below_jit_method_size_limit(spark):
    texts_df = spark.range(1).selectExpr("id AS key", "array(string(id)) AS words")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        probes_df = with_block_keys(
            compute_window_fingerprints(texts_df, expr("array((9 size, 3 stride))"))
        )
        code = spark._jvm.PythonSQLUtils.explainString(
            probes_df._jdf.queryExecution(), "codegen"
        )
    method_sizes = [
        int(part.partition(";")[0]) for part in code.split("maxMethodCodeSize:")[1:]
    ]
    assert max(method_sizes) < 7000


@pytest.mark.parametrize("radius", [0, 4, RADIUS, 12])
def test_index_returns_exactly_the_fingerprints_within_hamming_radius(spark, radius):
    rng = random.Random(1)
    bit_masks = [-(2**63), *(1 << bit for bit in range(63))]
    values = [rng.getrandbits(64) - 2**63 for _ in range(600)]
    pairs = [
        (n, v, v ^ sum(rng.sample(bit_masks, radius + n % 2)))
        for n, v in enumerate(values)
    ]
    df = spark.createDataFrame(pairs, "key int, a bigint, b bigint")
    probes_df, indexed_df = (
        df.selectExpr("key", "0 start", "9 size", f"{side} fingerprint")
        for side in "ab"
    )

    matches_df = match_fingerprints(
        probes_df, build_multi_index(indexed_df, radius), radius
    ).distinct()

    assert collect_rows(matches_df, "key", "fingerprint") == sorted(
        (n, indexed_value)
        for n, value, _ in pairs
        for _, _, indexed_value in pairs
        if ((value ^ indexed_value) % 2**64).bit_count() <= radius
    )


def test_stop_words_do_not_cause_false_fingerprint_matches(spark):
    rng = random.Random(2)
    stop_words = ["the"] * 9 + ["of"] * 6 + ["and"] * 3
    texts = [
        (n, rng.sample(stop_words + random_text(n, 27).split(), 45)) for n in range(300)
    ]
    df = spark.createDataFrame(texts, "key int, words array<string>")
    fingerprints = collect_rows(
        compute_window_fingerprints(df, expr("array((45 size, 1 stride))")),
        "fingerprint",
    )
    assert len(fingerprints) == len(texts)
    assert all(
        ((a ^ b) % 2**64).bit_count() > RADIUS
        for (a,), (b,) in combinations(fingerprints, 2)
    )


def test_detects_full_copies_but_not_reversed_or_truncated_items(spark):
    items = {n: random_text(n, n) for n in (3, 14, 15, 23, 40, 59, 64, 300)}
    doc_rows, expected = [], []
    for n, item in items.items():
        for offset in (0, 1, 2, 2041):
            variant = item.upper().replace(" ", "!\n") if offset % 2 else item
            expected.append((len(doc_rows), n, 1.0))
            prefix = random_text(offset + 1000, offset)
            suffix = random_text(999, offset % 2)
            doc_rows.append((len(doc_rows), f"{prefix} {variant} {suffix}"))
        words = item.split()
        doc_rows.append((len(doc_rows), " ".join(words[::-1])))
        doc_rows.append(
            (len(doc_rows), " ".join(words[: n * 2 // 3]) + " " + random_text(998, n))
        )

    docs_df = make_documents_df(spark, doc_rows)
    leaks_df = find_leaks(
        docs_df, make_benchmark_df(spark, [*items.items()]), max_index_entries=15_000
    )

    assert collect_rows(leaks_df, "key.doc_id", "item_id", "similarity") == expected


def test_detects_most_copies_with_single_word_edit(spark):
    rng, items, edited_docs = random.Random(3), [], []
    for n in range(150):
        words = random_text(n, rng.randint(35, 90)).split()
        items.append((n, " ".join(words)))
        offset = rng.randrange(len(words))
        words[offset : offset + (n % 3 > 0)] = ["edit"] * (n % 3 < 2)
        edited_docs.append(
            (n, " ".join([random_text(n + 500, n), *words, random_text(n + 900, 30)]))
        )
    leaks_df = find_leaks(
        make_documents_df(spark, edited_docs), make_benchmark_df(spark, items)
    )
    matches = collect_rows(leaks_df, "key.doc_id", "item_id")
    assert all(doc_id == item_id for doc_id, item_id in matches)
    assert len(matches) >= 0.95 * len(items)


def test_leaks_with_edited_phrases_match_brute_force(spark):
    items = [(n, random_text(n, n)) for n in (3, 5, *range(14, 100, 3), 300)]
    items += [
        (400 + n, f"{random_text(400, 30)} {random_text(401 + n, 4 * n)}")
        for n in range(5)
    ]
    items.append((500, " ".join([random_text(500, 12)] * 3 + [random_text(501, 15)])))
    doc_rows = make_edited_copies(
        items, [(0, 3), (0, 5), (0, 20), (3, 3), (5, 5), (4, 0)]
    )

    leaks_df = find_leaks(
        make_documents_df(spark, doc_rows + doc_rows[::7]),
        make_benchmark_df(spark, items),
    )

    expected = leaks_by_brute_force(doc_rows, items)
    assert len(doc_rows) / 2 < len({doc_id for doc_id, *_ in expected}) < len(doc_rows)
    assert (
        collect_rows(leaks_df, "key.doc_id", "item_id", "similarity", "start")
        == expected
    )


def test_template_shared_by_many_items_is_downweighted(spark):
    template = random_text(0, 52)
    benchmark_df = make_benchmark_df(
        spark, [(n, f"{template} {random_text(n, 8)}") for n in range(1, 40)]
    )
    docs_df = make_documents_df(
        spark,
        [
            (1, f"{template} {random_text(99, 8)}"),
            (2, f"{template} {random_text(7, 8)}"),
        ],
    )
    assert collect_rows(find_leaks(docs_df, benchmark_df), "key.doc_id", "item_id") == [
        (2, 7)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_handles_edge_case_rows(spark):
    item = random_text(1, 20)
    clean_rows = [
        (None, random_text(2, 30)),
        (1, None),
        (2, ""),
        (3, random_text(3, 30)),
    ]
    contaminated_rows = [
        (None, item),
        (3, item),
        (3, item),
        (4, f"{random_text(4, 100_000)} {item}"),
    ]
    docs_df = make_documents_df(spark, clean_rows + contaminated_rows).withColumns(
        dict.fromkeys(["key", "words"], lit(0))
    )
    items = [(7, item), (7, item), (None, item), (8, None), (9, "?")]
    leaks_df = find_leaks(docs_df, make_benchmark_df(spark, items))

    assert drop_contaminated(docs_df, leaks_df).columns == docs_df.columns
    assert (
        collect_rows(drop_contaminated(docs_df, leaks_df), "doc_id", "text")
        == clean_rows
    )
    flagged_df = build_leak_report(docs_df, leaks_df).filter("contaminated")
    assert collect_rows(flagged_df, "doc_id", "item_ids") == [
        (doc_id, [7]) for doc_id, _ in contaminated_rows
    ]


def test_empty_benchmark_returns_no_leaks(spark):
    assert (
        collect_rows(
            find_leaks(
                make_documents_df(spark, [(1, "text")]), make_benchmark_df(spark, [])
            )
        )
        == []
    )


def test_query_matches_substring_search(spark, sample_dir):
    items = sorted(read_table_rows(sample_dir, "benchmark", "item_id", "text"))
    expected = [
        (doc_id, [item_id for item_id, item in items if item.upper() in text.upper()])
        for doc_id, text in sorted(
            read_table_rows(sample_dir, "documents", "doc_id", "text")
        )
    ]
    assert (
        collect_rows(queries.benchmark_leaks(spark, sample_dir), "doc_id", "item_ids")
        == expected
    )
