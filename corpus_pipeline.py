"""Corpus pipeline: quality filtering, near and exact deduplication, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables. Every
stage except the last preserves its input columns, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from keyfold.llm.decontamination.leaks import drop_contaminated, find_leaks
from keyfold.llm.documents import read_table
from keyfold.llm.quality.rules import drop_low_quality, learn_rules
from keyfold.llm.queries import PIECE_MODEL
from keyfold.llm.simhash import drop_near_duplicates
from keyfold.llm.suffixes.repeats import remove_repeats
from keyfold.llm.tokens.pieces import encode_documents
from keyfold.llm.tokens.words import vocabulary_path
from keyfold.sources.scratch import materialize, eager_shuffle_cleanup


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null text or that fail the base rules or rules learned from labels."""
    return drop_low_quality(
        docs, learn_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate to one row per SimHash cluster (Hamming distance <= 3), keeping the lowest id."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and drop documents that become empty.

    ``n_chars`` is recomputed for modified texts. Null and empty texts pass through unchanged.
    """
    return remove_repeats(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents as verified SentencePiece ids; null and empty texts produce no tokens."""
    return encode_documents(docs, vocabulary_path(PIECE_MODEL))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    with eager_shuffle_cleanup(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
