"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from keyfold.llm.documents import TABLE_SCHEMAS

SYLLABLES = "an ber co dé en fa ñi ot pru quo ri ßa tu ven wo".split()


def random_text(seed, n_words):
    """Generate seeded random text. Different seeds share no long word sequences."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


EDGE_CASE_TEXTS = [
    "",
    " ",
    "\n",
    " leading and  trailing ",
    "it's 's\n'll ' s 12 345.67",
    "tabs\tand\r\nbreaks \n \n\n  x\x0b\x0c\x1c\x85\xa0\u2003y",
    "ΟΔΟΣ ΟΔΟΣ. İ ẞ ﬁ ① e\u0301 \u0301e",
    "<|endoftext|> a<|startoftext|>b <s> </s><unk> <0x41>",
    "▁ ▁▁  ▁a▁ b",
    "日本語のテキスト 😀 \0 \ufffd",
    "x" * 3000,
    random_text(0, 400),
]


def get_tokenizer_file(name):
    """Return the path to a public tokenizer file in ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def make_documents_df(spark, rows, partitions=2):
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    ids, texts = zip(*rows, strict=True) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(partitions)


def read_table_rows(data_dir, name, *columns):
    """Read the given columns of a Parquet table as a list of tuples."""
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def run_duckdb(data_dir, statement):
    """Run a DuckDB statement against the corpus tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection.sql(statement)


def write_tables(spark, folder, **rows_by_table):
    """Write all corpus tables to a folder as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = spark.createDataFrame(rows_by_table.get(name, []), schema).toArrow()
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)
