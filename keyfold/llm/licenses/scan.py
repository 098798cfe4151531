"""Match documents to known licences by canonical digest, using only built-in Spark functions.

Following the SPDX matching guidelines, normalisation ignores case, punctuation, whitespace, comment
markers, list numbers, copyright lines, spelling variants and the copyright holder's name in a
disclaimer. Any other change in wording produces a different digest, so a modified licence does not
match the original.

Matching a document's full text identifies licence files. Matching each complete paragraph, line and
sentence finds licence notices embedded in other documents.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    when,
)

from keyfold.llm.documents import document_key, text_or_empty
from keyfold.llm.licenses.catalog import CATEGORIES, builtin_digests, builtin_licenses
from keyfold.sources.scratch import materialize

MAX_BROADCAST_DIGESTS = 1_000_000

# Spelling variants and their canonical forms, applied after stripping spaces and punctuation.
CANONICAL_REPLACEMENTS = {
    "licenc": "licens",
    "acknowledgement": "acknowledgment",
    "judgement": "judgment",
    "authoris": "authoriz",
    "organis": "organiz",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "programme": "program",
    "favour": "favor",
    "whilst": "while",
    "wilful": "willful",
    "https": "http",
}

# Treat only line feeds as line terminators, so a long run of other line breaks is scanned once.
_LINE_START = r"(?md)^[^\p{L}\p{N}\n]*?"
_COPYRIGHT = r"(?:copyright\W*(?:\(c\)|©|\d{4}|[<\[{]y)|\(c\) *\d{4}|©)"
_NOTICE_FOLLOWS = (
    r"(?= all rights reserved|(?<=\.) (?:licen[cs]ed|released|permission|this) |$)"
)
_LIST_NUMBER = r"(?:\d{1,2}|[a-z])[.)](?= )"
_IGNORED_CHARS = r"[^\p{L}\p{N}\n.]+|\.(?=[\p{L}\p{N}])"

# Normalised text before and after each place where a licensor inserts its own name.
_HOLDER_DELIMITERS = {
    "neitherthenameof": "northenames",
    "softwareisprovidedby": "asisand",
    "softwareisprovidedasisand": "disclaim",
    "innoeventshall": "beliable",
}
_HOLDER = "|".join(
    f"(?<={start}).{{1,80}}?(?={end})" for start, end in _HOLDER_DELIMITERS.items()
)


def scan_licenses(
    docs: DataFrame, known_licenses: DataFrame | None = None
) -> DataFrame:
    """Detect known licences in each document.

    Returns one row per document with ``doc_id``, sorted ``licenses``, ``is_license_text`` and
    ``category``. ``is_license_text`` is true if the full text matches a known text. ``category`` is
    the most restrictive match in ``CATEGORIES``, or ``none``; any licence takes precedence over an
    "all rights reserved" notice. ``known_licenses`` must have ``license_id`` and ``text`` columns,
    and defaults to the built-in licences.

    Null and empty texts in either input never match. Duplicate rows and rows with a null id each
    produce an output row. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    digests = _get_known_digests(docs.sparkSession, known_licenses)
    parts = (split("canonical", delimiter) for delimiter in ("\n\n", "\n", r"\."))
    candidates = concat(array("canonical"), *parts)
    matches = (
        docs.select(document_key(), _normalize_text())
        .select("key", posexplode(candidates).alias("part_no", "part"))
        .select("key", "part_no", _digest("part"))
        .join(digests, "digest")
        .groupBy("key")
        .agg(
            collect_set("license_id").alias("licenses"),
            F.min("part_no").alias("first_part"),
        )
    )
    category_exprs = (
        when(
            exists("licenses", lambda license_id: license_id.rlike(f"^(?:{prefix})")),
            category,
        )
        for category, prefix in CATEGORIES.items()
    )
    return (
        docs.select(document_key())
        .join(matches, "key", "left")
        .select(
            "key.doc_id",
            sort_array(coalesce("licenses", array())).alias("licenses"),
            col("first_part").eqNullSafe(0).alias("is_license_text"),
            coalesce(*category_exprs, lit("none")).alias("category"),
        )
    )


def compute_license_digests(licenses: DataFrame) -> DataFrame:
    """Hash each licence's normalised ``text`` and return ``license_id`` and ``digest``.

    Rows with a null id or no alphanumeric characters in their text are dropped.
    """
    non_empty = licenses.select("license_id", _normalize_text()).filter(
        col("canonical").rlike(r"[^\n.]")
    )
    return non_empty.select("license_id", _digest("canonical")).dropna()


def _get_known_digests(
    spark: SparkSession, known_licenses: DataFrame | None
) -> DataFrame:
    if known_licenses is None:
        digests = compute_license_digests(builtin_licenses(spark)).unionByName(
            builtin_digests(spark)
        )
    else:
        digests = compute_license_digests(known_licenses)
    digests = materialize(digests.distinct())
    return broadcast(digests) if digests.count() <= MAX_BROADCAST_DIGESTS else digests


def _normalize_text() -> Column:
    """Normalise text to alphanumerics, keeping line feeds and full stops as split delimiters."""
    strip_pattern = f"{_LINE_START}(?:{_COPYRIGHT}.*?{_NOTICE_FOLLOWS}|{_LIST_NUMBER})"
    text = regexp_replace(lower(text_or_empty()), strip_pattern, "")
    text = regexp_replace(replace(text, lit("&"), lit("and")), _IGNORED_CHARS, "")
    for variant, replacement in CANONICAL_REPLACEMENTS.items():
        text = replace(text, lit(variant), lit(replacement))
    # The generator stops Spark from inlining this expression, so each text is normalised only once.
    return explode(array(text)).alias("canonical")


def _digest(text_col: str) -> Column:
    """Return the SHA-256 digest of a normalised text column.

    Phrases are normalised here, after line breaks are removed, so that they match across lines.
    """
    text = replace(replace(text_col, lit("\n")), lit("."))
    text = replace(text, lit("copyrightowner"), lit("copyrightholder"))
    without_holder = when(
        text.contains("innoeventshall"), regexp_replace(text, _HOLDER, "")
    )
    return sha2(without_holder.otherwise(text), 256).alias("digest")
