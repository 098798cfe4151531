import base64
import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest
from pyspark.sql import datasource as ds
from pyspark.sql.types import BinaryType, StringType, StructType

from keyfold.llm import queries
from keyfold.llm.documents import TABLE_SCHEMAS
from keyfold.llm.warc.archive import archive_pages, list_captures
from keyfold.llm.warc.records import MalformedWarcError, RecordReader, digest, pack
from keyfold.llm.warc.source import WarcReader, read_warc, write_warc
from tests.helpers import sort_rows, get_executed_plan, collect_rows
from tests.llm.corpus import random_text, read_table_rows

# Synthetic content blocks, one of which looks like a WARC record itself.
BLOCKS = [
    b"",
    b"\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\nx",
    random.Random(1).randbytes(300_000),
    b"last",
]
GZIP_MEMBERS = [
    pack({"WARC-Type": "resource", "Number": str(n)}, b) for n, b in enumerate(BLOCKS)
]
FILE_VARIANTS = {
    "own": b"".join(GZIP_MEMBERS),
    "plain": gzip.decompress(b"".join(GZIP_MEMBERS)),
    "foreign members": b"".join(
        gzip.compress(gzip.decompress(member)) for member in GZIP_MEMBERS
    ),
    "one member": gzip.compress(gzip.decompress(b"".join(GZIP_MEMBERS))),
}


class ByteCountingReader(io.BytesIO):
    n_read = 0

    def read(self, size=-1):
        content = super().read(size)
        self.n_read += len(content)
        return content


def sha1_base32(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def scan(path, *filters, partition_bytes=2**27):
    schema = StructType().add("number", StringType()).add("payload", BinaryType())
    reader = WarcReader(str(path), schema, partition_bytes, pushdown=True)
    assert list(reader.pushFilters(list(filters))) == []
    return [
        [
            number
            for batch in reader.read(partition)
            for number in batch["number"].tolist()
        ]
        for partition in reader.partitions()
    ]


@pytest.mark.parametrize("form", FILE_VARIANTS)
@pytest.mark.parametrize("wanted", ["0123", "13", "02", ""])
def test_reads_selected_blocks_and_skips_others(form, wanted):
    reader = RecordReader(io.BytesIO(FILE_VARIANTS[form]), 0, len(FILE_VARIANTS[form]))
    actual = [
        reader.block() if headers["number"] in wanted else None for headers in reader
    ]
    assert actual == [
        block if str(n) in wanted else None for n, block in enumerate(BLOCKS)
    ]


@pytest.mark.parametrize("form", ["own", "plain"])
def test_skipped_blocks_are_not_read_from_file(form):
    file = ByteCountingReader(FILE_VARIANTS[form])
    assert len(list(RecordReader(file, 0, len(FILE_VARIANTS[form])))) == len(BLOCKS)
    assert file.n_read < 10_000


@pytest.mark.parametrize("form", FILE_VARIANTS)
@pytest.mark.parametrize("reads_blocks", [True, False])
def test_truncated_file_raises(form, reads_blocks):
    reader = RecordReader(io.BytesIO(FILE_VARIANTS[form][:100_000]), 0, 100_000)
    with pytest.raises(MalformedWarcError):
        [reads_blocks and reader.block() for _ in reader]


def test_payload_digest_mismatch_raises(tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        pack({"WARC-Payload-Digest": digest(b"one")}, b"other")
    )
    with pytest.raises(MalformedWarcError, match="a.warc.gz.*digest"):
        scan(tmp_path)


@pytest.mark.parametrize(
    "wanted, expected",
    [
        (ds.EqualTo(("record_type",), "resource"), "0123"),
        (ds.In(("number",), ("1", "3")), "13"),
        (ds.Not(ds.In(("number",), ("1", None))), ""),
        (ds.Not(ds.StringStartsWith(("target_uri",), "http")), ""),
        (ds.IsNull(("target_uri",)), "0123"),
        (ds.GreaterThan(("content_length",), 5), "12"),
    ],
)
def test_predicate_pushdown_follows_sql_semantics(tmp_path, wanted, expected):
    (tmp_path / "a.warc").write_bytes(FILE_VARIANTS["plain"])
    assert scan(tmp_path, wanted) == [list(expected)]


def test_small_files_share_partitions_and_uncommitted_files_are_ignored(tmp_path):
    for name in ("a.warc.gz", "b.warc.gz", "c.warc.gz", "_lost.warc.gz", "notes.txt"):
        (tmp_path / name).write_bytes(GZIP_MEMBERS[3])
    assert scan(tmp_path, partition_bytes=2 * len(GZIP_MEMBERS[3])) == [
        ["3", "3"],
        ["3"],
    ]


def test_large_file_is_split_and_filters_are_pushed_down(spark, output):
    rng = random.Random(2)
    records = [
        (str(n), ["metadata", "resource"][n % 2], rng.randbytes(2**18))
        for n in range(16)
    ]
    schema = "number string, record_type string, block binary"
    write_warc(spark.createDataFrame(records, schema).coalesce(1), output)
    partitions = scan(output, partition_bytes=2**20)
    assert len(list(filter(None, partitions))) == 4
    assert sum(partitions, []) == [number for number, *_ in records]

    resources = read_warc(
        spark, output, ["number", "record_type"], "record_type = 'resource'"
    )
    assert "resource" not in get_executed_plan(
        resources
    ), "the scan filters, so Spark need not"
    assert collect_rows(resources.filter("number = '1'"), "number") == [("1",)]
    assert resources.count() == 8, "one query's filter must not stick to the frame"


def test_round_trip_matches_source_table(spark, sample_dir):
    pages = read_table_rows(sample_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, len(html.encode()), sha1_base32(html), "response", None, url)
        for page_id, url, html in pages
    ]
    assert collect_rows(queries.warc_round_trip(spark, sample_dir)) == sort_rows(
        expected
    )


def test_duplicate_payloads_become_revisit_records_referencing_max_id(
    spark, output, as_if_large
):
    long_text = random_text(1, 300_000)
    pages = [
        (1, "a\r\nWARC-Type: made up", None, 2),
        (2, None, "", None),
        (None, "b", "é", 5),
        (3, "c", "é", 5),
        (3, "c", "é", 5),
        (5, "d", "é", None),
        (5, "d", "é", None),
        (6, "e", long_text, None),
    ]
    df = spark.createDataFrame(pages, f"{TABLE_SCHEMAS['pages']}, sha1 int").coalesce(2)
    archive_pages(df, output)

    expected = [
        (
            i,
            len((html or "").encode()),
            sha1_base32(html),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for i, _, html, refers_to in pages
    ]
    assert collect_rows(list_captures(spark, output).drop("url")) == sort_rows(expected)
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(output).glob("*.gz")
    )
    assert content.count("\r\n\r\né\r\n".encode()) == 2


def test_empty_input_produces_no_records(spark, output):
    archive_pages(spark.createDataFrame([], TABLE_SCHEMAS["pages"]), output)
    assert collect_rows(list_captures(spark, output)) == []
