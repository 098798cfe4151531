"""Corpus table schemas and conventions shared by all operators.

Documents have a ``doc_id`` and a ``text``. Null text is treated as empty. Ids should be unique and
non-null, but this is not required: rows are keyed by id plus a 32-bit hash of the text, which
distinguishes rows with duplicate or null ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from keyfold.sources.feeds import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

KEY_TYPE = "struct<doc_id: bigint, text_hash: int>"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``data_dir`` using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def text_or_empty(column: str = "text") -> Column:
    """Replace nulls in a text column with the empty string."""
    return coalesce(col(column), lit(""))


def utf8_bytes(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def document_key() -> Column:
    """Build the composite document key. As a struct, it matches in joins even if the id is null."""
    # Match the stored key type so that joins add no implicit cast and preserve the partitioning.
    return struct("doc_id", F.hash(text_or_empty())).cast(KEY_TYPE).alias("key")


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add the document ``key`` and nest all input columns in ``row`` to avoid name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))
