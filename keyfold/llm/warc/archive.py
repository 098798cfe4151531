"""Archive pages with payload deduplication, and list the contents of an archive."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    count,
    length,
    lit,
    lpad,
    md5,
    regexp_replace,
    sha1,
    struct,
    substring,
    substring_index,
    to_json,
    translate,
    when,
)

from keyfold.llm.documents import utf8_bytes
from keyfold.llm.warc.source import read_warc, write_warc
from keyfold.operators.joins import balanced_join
from keyfold.sources import files
from keyfold.sources.scratch import materialize, eager_shuffle_cleanup

# The value that WARC 1.1 prescribes for a revisit with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)

# The base32 alphabets used by Spark and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
) -> None:
    """Write a WARC record for each row of ``page_id``, ``url`` and ``html``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is the
    response, and the others are revisits of it. A null html becomes an empty payload, and a null id
    or url omits that header; null ids sort lowest. Duplicate rows produce duplicate records. Other
    columns are ignored, and empty input produces an empty folder.
    """
    spark = pages.sparkSession
    captures = pages.select("page_id", "url", utf8_bytes("html").alias("payload"))
    captures = captures.withColumn("sha1", sha1("payload"))
    captures = captures.withColumn("record_id", _record_id("page_id", "url", "sha1"))
    with eager_shuffle_cleanup(spark):
        eligible = captures.filter(length("payload") >= min_revisit_bytes)
        digests = materialize(eligible.select("sha1", "page_id", "record_id"))
        originals = materialize(
            digests.groupBy("sha1")
            .agg(
                F.max(struct("page_id", "record_id")).alias("last"),
                count("*").alias("n"),
            )
            .filter("n > 1")
            .select("sha1", col("last.record_id").alias("original"))
        )
        joined = balanced_join(
            captures, originals, "sha1", "left", right_is_unique=True, skew_like=digests
        )
        write_warc(_to_warc_records(joined, fetched_at), files.absolute(spark, folder))


def list_captures(spark: SparkSession, folder: str) -> DataFrame:
    """List archived pages with their full payload length and digest, verifying each payload.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` (for
    a revisit, the ``page_id`` of its response) and ``url``.
    """
    folder = files.absolute(spark, folder)
    common_cols = ["page_id", "record_type", "target_uri"]
    response_cols = [*common_cols, "record_id", "payload_digest", "payload"]
    responses = materialize(
        read_warc(spark, folder, response_cols, where="record_type = 'response'")
        .withColumn("payload_bytes", length("payload").cast("bigint"))
        .drop("payload")
    )
    revisits = materialize(
        read_warc(
            spark, folder, [*common_cols, "refers_to"], where="record_type = 'revisit'"
        )
    )
    originals = responses.selectExpr(
        "record_id AS refers_to",
        "page_id AS original",
        "payload_bytes",
        "payload_digest",
    ).distinct()
    resolved = balanced_join(
        revisits, originals, "refers_to", "left", right_is_unique=True
    )
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        col("page_id").cast("bigint"),
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        col("original").cast("bigint").alias("refers_to"),
        col("target_uri").alias("url"),
    )


def _to_warc_records(captures: DataFrame, fetched_at: datetime | None) -> DataFrame:
    timestamp = (fetched_at or datetime.now()).astimezone(timezone.utc)
    is_revisit = col("original") != col("record_id")
    header = concat(lit(_HTTP_HEAD), length("payload"), lit("\r\n\r\n")).cast("binary")
    return captures.select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "record_id",
        lit(f"{timestamp:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        col("url").alias("target_uri"),
        concat(lit("sha1:"), _base32("sha1")).alias("payload_digest"),
        when(is_revisit, col("original")).alias("refers_to"),
        when(is_revisit, REVISIT_PROFILE).alias("profile"),
        lit("application/http; msgtype=response").alias("content_type"),
        "page_id",
        when(is_revisit, header).otherwise(concat(header, "payload")).alias("block"),
    )


def _record_id(*columns: str) -> Column:
    """Build a name-based UUID, so ids are deterministic across task retries."""
    hex_digest = md5(to_json(struct(*columns)))
    pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(hex_digest, pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _base32(hex_column: str) -> Column:
    """Convert a 160-bit hex digest to base32, 40 bits at a time."""
    groups = (conv(substring(hex_column, 1 + 10 * i, 10), 16, 32) for i in range(4))
    digits = concat(*(lpad(group, 8, "0") for group in groups))
    return translate(digits, _SPARK_DIGITS, _BASE32_DIGITS)
