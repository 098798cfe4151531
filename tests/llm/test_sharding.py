import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from keyfold.llm import queries
from keyfold.llm.sharding import assign_shards, write_shards
from tests.helpers import sort_rows, collect_rows, read_parquet_rows
from tests.llm.corpus import make_documents_df, random_text, read_table_rows


def validate_shard_sizes(assignment):
    """Assert that each shard's slots are contiguous from zero and return bytes per shard."""
    sizes, slots = Counter(), defaultdict(list)
    for row in assignment:
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sizes


def test_query_produces_balanced_shards(spark, sample_dir):
    actual = queries.kd_tree_shards(spark, sample_dir).collect()
    docs = read_table_rows(sample_dir, "documents", "doc_id", "text")
    encoded = [(doc_id, text.encode()) for doc_id, text in docs]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes") for doc_id, text in encoded
    ]
    assert sort_rows(row[:4] for row in actual) == sort_rows(expected)
    sizes = validate_shard_sizes(actual)
    assert sizes == pytest.approx(
        dict.fromkeys(range(40), sizes.total() / 40), rel=0.15
    )


def test_shards_stay_balanced_with_skew_and_duplicates(spark):
    docs = spark.range(9000, numPartitions=3).selectExpr(
        "id AS doc_id",
        "if(id % 3 = 0, 'a third are copies', string(id % 4500)) AS text",
        "'same' AS source",
        "id % 4500 AS age",
    )
    actual = assign_shards(docs, ["source", "age"], target_bytes=45_000).collect()

    sizes = validate_shard_sizes(actual)
    assert sizes == pytest.approx(dict.fromkeys(range(5), sizes.total() / 5), rel=0.01)
    by_age = sorted(
        {(row.key.doc_id % 4500, row.shard) for row in actual if row.key.doc_id % 3}
    )
    assert len(by_age) == 3000, "the two copies of each text share a shard"
    assert all(a[1] <= b[1] for a, b in zip(by_age, by_age[60:], strict=False))


def test_assigns_and_writes_edge_case_rows(spark, tmp_path):
    pairs = [
        (None, "é"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, random_text(1, 100_000)),
    ]
    score = when(col("doc_id") > 2, float("nan")).when(col("doc_id") > 1, float("-inf"))
    docs = make_documents_df(spark, pairs).withColumns(
        {"size": score, "key": lit(None).cast("string")}
    )
    assignment = assign_shards(docs, ["size", "key"], n_shards=2)
    write_shards(docs, assignment, str(tmp_path / "shards"))

    assert validate_shard_sizes(assignment.collect()).keys() == {0, 1}
    sizes = [(doc_id, len((text or "").encode()) + 16) for doc_id, text in pairs]
    assert collect_rows(assignment, "key.doc_id", "size") == sizes
    parts = [
        part
        for shard in "01"
        for part in read_parquet_rows(tmp_path / f"shards/shard={shard}")
    ]
    written_ids = [row[0] for part in parts for row in part]
    assert written_ids == [
        row[2] for row in collect_rows(assignment, "shard", "slot", "key.doc_id")
    ]


@pytest.mark.parametrize("pairs", [[], [(1, "alone")]])
def test_fewer_documents_than_shards(spark, pairs):
    actual = collect_rows(
        assign_shards(make_documents_df(spark, pairs), ["doc_id"], n_shards=3),
        "shard",
        "slot",
    )
    assert actual == [(0, 0)] * len(pairs)
