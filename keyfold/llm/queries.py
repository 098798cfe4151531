"""Queries that take ``(spark, data_dir)`` and run one corpus operator over its full input table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, length, lit, lower, lpad, sha2, size

from keyfold.llm.decontamination.leaks import find_leaks, build_leak_report
from keyfold.llm.documents import read_table
from keyfold.llm.extraction.main_text import extract_main_text
from keyfold.llm.licenses.scan import scan_licenses
from keyfold.llm.quality.rules import evaluate_quality, learn_rules
from keyfold.llm.sharding import assign_shards
from keyfold.llm.simhash import find_near_duplicate_groups
from keyfold.llm.suffixes.repeats import build_repeat_report
from keyfold.llm.tokens.id_files import read_id_files, write_id_files
from keyfold.llm.tokens.pieces import encode_documents
from keyfold.llm.tokens.words import vocabulary_path
from keyfold.llm.warc.archive import archive_pages, list_captures
from keyfold.sources.scratch import make_scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 1

N_SHARDS = 40
SHARD_DIMENSIONS = ("lang", "source", "n_chars")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group.

    Groups are the connected components formed by pairs with a Hamming distance of at most 3.
    """
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings and hash the remaining text."""
    n_removed = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return build_repeat_report(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC response and revisit records, then list the archived captures."""
    folder = make_scratch_folder(spark)
    archive_pages(read_table(spark, data_dir, "pages"), folder)
    return list_captures(spark, folder)


def kd_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of 40 shards balanced by byte size.

    Adding a shard incrementally is not supported, so ``grown_shard`` is always null.
    """
    docs = read_table(spark, data_dir, "documents")
    return assign_shards(docs, SHARD_DIMENSIONS, n_shards=N_SHARDS).select(
        "key.doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document contains, if any, and how closely they match."""
    docs = read_table(spark, data_dir, "documents")
    return build_leak_report(
        docs, find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main content as plain text, with its length in code points."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts and whether it passes the base and learned rules."""
    docs = read_table(spark, data_dir, "documents")
    rules = learn_rules(docs, read_table(spark, data_dir, "labels"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluate_quality(docs, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


BASE_QUALITY_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
         range(5) steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(whole, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_repeat_words, 0) AS n_repeat_words,
       n_words < 10 OR 100 * coalesce(n_repeat_words, 0) > 20 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and their most restrictive category."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents as range-coded token ids and read back their locations, lengths and CRCs."""
    folder = make_scratch_folder(spark)
    docs = read_table(spark, data_dir, "documents")
    write_id_files(docs, folder, vocabulary_path(WORD_TOKENIZER), END_ID)
    return read_id_files(spark, folder, with_ids=False)


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids with parity and round-trip check results."""
    return encode_documents(
        read_table(spark, data_dir, "documents"), vocabulary_path(PIECE_MODEL)
    )
