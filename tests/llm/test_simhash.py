import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from keyfold.llm import queries
from keyfold.llm.simhash import (
    find_similarity_edges,
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from keyfold.sources.scratch import materialize
from tests.helpers import sort_rows, collect_rows, watching
from tests.llm.corpus import make_documents_df, random_text, read_table_rows


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def partition(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def brute_force_close_pairs(values, max_distance):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\n",
        "One",
        "one TWO",
        "a b c d",
        "É é\x0bx\x0cy\xa0z \x1c\x85 q",
        random_text(1, 500),
    ],
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(
    "distance, max_cell_size", [(3, 1024), (3, 40), (0, 1024), (4, 1024)]
)
def test_connected_components_match_brute_force(spark, distance, max_cell_size):
    rng, values = random.Random(distance), set()
    for noisy_bits in (range(64), range(0, 64, 5), range(32, 64), range(20, 44)):
        centre = rng.getrandbits(64)
        for _ in range(150):
            flip_mask = sum(
                1 << bit for bit in rng.sample(noisy_bits, rng.randint(0, 6))
            )
            values.add((centre ^ flip_mask) - 2**63)
    df = spark.createDataFrame([(value,) for value in values], "fingerprint bigint")

    edges = collect_rows(find_similarity_edges(df, distance, max_cell_size))

    assert partition(values, edges) == partition(
        values, brute_force_close_pairs(values, distance)
    )


def test_dense_cluster_is_connected_without_generating_all_pairs(spark):
    fingerprints = spark.range(2**11).selectExpr("id AS fingerprint")
    edges = collect_rows(find_similarity_edges(fingerprints))
    assert len(edges) < 20 * 2**11
    assert len(partition(range(2**11), edges)[0]) == 2**11


def test_query_matches_brute_force(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in docs}
    components = partition(
        fingerprints.values(), brute_force_close_pairs(set(fingerprints.values()), 3)
    )
    min_doc_ids = {}
    for doc_id in sorted(fingerprints):
        min_doc_ids.setdefault(components[fingerprints[doc_id]], doc_id)
    expected = [
        (i, f"{value:016x}", min_doc_ids[components[value]])
        for i, value in fingerprints.items()
    ]

    assert collect_rows(queries.simhash_groups(spark, sample_dir)) == sort_rows(
        expected
    )


LONG_TEXT = random_text(3, 200_000)
EDGE_CASE_DOCUMENTS = [
    (5, None),
    (6, ""),
    (7, random_text(1, 50)),
    (7, random_text(1, 50)),
    (None, random_text(1, 50)),
    (7, random_text(2, 50)),
    (None, random_text(4, 50)),
    (9, LONG_TEXT),
    (8, f"{LONG_TEXT} END"),
]


def test_assigns_every_edge_case_row_to_a_group(spark):
    actual = collect_rows(
        find_near_duplicate_groups(make_documents_df(spark, EDGE_CASE_DOCUMENTS)),
        "doc_id",
        "component_id",
    )
    assert actual == [
        (None, None),
        (None, 7),
        (5, 5),
        (6, 5),
        *[(7, 7)] * 3,
        (8, 8),
        (9, 8),
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    conflicting_columns = dict.fromkeys(
        ["key", "row", "fingerprint", "first"], lit("mine")
    )
    docs = make_documents_df(spark, EDGE_CASE_DOCUMENTS).withColumns(
        conflicting_columns
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_rows(deduplicated_df) == sort_rows(
        (*EDGE_CASE_DOCUMENTS[i], *["mine"] * 4) for i in (0, 2, 5, 6, 8)
    )


def test_empty_input_produces_no_groups(spark):
    assert collect_rows(find_near_duplicate_groups(make_documents_df(spark, []))) == []


def test_signatures_are_not_broadcast_despite_small_size_estimate(spark):
    fingerprints = materialize(
        spark.range(2000).select(xxhash64("id").alias("fingerprint"))
    )
    with watching(spark) as activity:
        assert collect_rows(find_similarity_edges(fingerprints)) == []
    plans = [plan for plan in activity.plans if "wildcard" in plan]
    assert plans and not any("BroadcastExchange" in plan for plan in plans)


def test_signatures_are_not_broadcast_for_parquet_corpus(spark, tmp_path):
    docs = make_documents_df(spark, [(n, random_text(n // 2, 50)) for n in range(20)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    with watching(spark) as activity:
        actual = collect_rows(
            queries.simhash_groups(spark, str(tmp_path)), "doc_id", "component_id"
        )
    assert actual == [(n, n - n % 2) for n in range(20)]
    plans = [plan for plan in activity.plans if "wildcard" in plan]
    assert plans and not any("BroadcastExchange" in plan for plan in plans)


@pytest.fixture(scope="module")
def twins(spark):
    """Return synthetic document pairs differing by a trailing word, and expected component IDs."""
    texts = [" ".join(f"{n}.{word}" for word in range(200)) for n in range(25_000)]
    texts = [text + suffix for text in texts for suffix in ("", " end")]
    fingerprints = [fingerprint(text.encode()) for text in texts]
    component_ids = [
        n - len(brute_force_close_pairs(fingerprints[n - n % 2 : n + 1], 3))
        for n in range(len(texts))
    ]
    return make_documents_df(spark, list(enumerate(texts)), partitions=8), component_ids


def test_edges_and_components_are_not_broadcast(spark, twins):
    docs, component_ids = twins
    with watching(spark) as activity:
        actual = collect_rows(
            find_near_duplicate_groups(docs), "doc_id", "component_id"
        )
    assert actual == list(enumerate(component_ids))
    assert sum(activity.rows_per_broadcast) < len(component_ids) / 10


def test_retained_ids_are_not_broadcast(spark, twins):
    docs, component_ids = twins
    with watching(spark) as activity:
        retained_ids = collect_rows(drop_near_duplicates(docs), "doc_id")
    assert retained_ids == [(doc_id,) for doc_id in sorted(set(component_ids))]
    assert sum(activity.rows_per_broadcast) < len(component_ids) / 10
