"""Document-level text counts and the ratio features used by quality rules."""

import string
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, greatest, lit, struct

from keyfold.llm.documents import utf8_bytes
from keyfold.llm.stop_words import STOP_WORDS
from keyfold.llm.tasks import ship_package

REPEAT_WORDS = 5
SYMBOLS = "#*$%&|<>"

# Maps each ratio feature to its (numerator, denominator) count columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "punctuation_per_word": ("n_punctuation", "n_words"),
    "upper_case_share": ("n_upper_case", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "echo_word_share": ("n_echo_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}
FEATURES = ("n_words", *RATIOS)

_STOP_WORDS = {form.encode() for word in STOP_WORDS for form in (word, word.title())}

# One byte mask per character class. A UTF-8 code point has exactly one byte outside 0x80-0xBF.
_BYTE_CLASSES = np.array(
    [
        [byte >> 6 != 2 and chr(byte) not in string.whitespace for byte in range(256)],
        *(
            [chr(byte) in characters for byte in range(256)]
            for characters in (
                SYMBOLS,
                string.punctuation,
                string.ascii_uppercase,
                string.digits,
            )
        ),
    ],
    np.int64,
)


class Counts(NamedTuple):
    """Word, line and character counts for one text.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines
    identical to an earlier line. ``n_repeat_words`` counts words in any n-gram of ``REPEAT_WORDS``
    words that occurs at least twice, including its first occurrence. ``n_echo_words`` counts words
    identical to the previous word.
    """

    n_words: int
    n_distinct_words: int
    n_stop_words: int
    n_repeat_words: int
    n_echo_words: int
    n_lines: int
    n_dup_lines: int
    word_chars: int
    n_symbols: int
    n_punctuation: int
    n_upper_case: int
    n_digits: int

    @classmethod
    def of(cls, text: bytes) -> "Counts":
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip()]
        char_counts = _BYTE_CLASSES @ np.bincount(
            np.frombuffer(text, np.uint8), minlength=256
        )
        word_to_id: dict[bytes, int] = {}
        word_ids = np.fromiter(
            map(word_to_id.setdefault, words, count()), np.int64, len(words)
        )
        return cls(
            len(words),
            len(word_to_id),
            sum(map(_STOP_WORDS.__contains__, words)),
            _count_repeated_words(word_ids),
            int(np.count_nonzero(word_ids[1:] == word_ids[:-1])),
            len(lines),
            len(lines) - len(set(lines)),
            *char_counts.tolist(),
        )


def compute_features(docs: DataFrame) -> DataFrame:
    """Compute :class:`Counts` and ``FEATURES`` per document, nesting the input columns in ``row``.

    All counts are zero for null text. A ratio is zero when its denominator is zero.
    """

    @arrow_udf(", ".join(f"{name} bigint" for name in Counts._fields))
    def compute_counts_udf(texts: pa.Array) -> pa.Array:
        counts = [Counts.of(text.as_py()) for text in texts]
        return pa.array(counts, pa.struct(dict.fromkeys(Counts._fields, pa.int64())))

    ship_package(docs.sparkSession)
    # Mark the UDF as nondeterministic so a filter on the counts does not make Spark run it twice.
    counts = compute_counts_udf.asNondeterministic()(utf8_bytes())
    return (
        docs.select(struct("*").alias("row"), counts.alias("counts"))
        .select("row", "counts.*")
        .withColumns(
            {name: _safe_ratio(*operands) for name, operands in RATIOS.items()}
        )
    )


def _safe_ratio(numerator: str, denominator: str) -> Column:
    return col(numerator) / greatest(col(denominator), lit(1))


def _count_repeated_words(word_ids: np.ndarray) -> int:
    """Count the words in repeated n-grams, encoding each n-gram incrementally as an integer."""
    if len(word_ids) <= REPEAT_WORDS:
        return 0
    ngram_ids, bound = word_ids, len(word_ids)
    for offset in range(1, REPEAT_WORDS):
        if bound * len(word_ids) >= 2**63:
            ngram_ids = np.unique(ngram_ids, return_inverse=True)[1]
            bound = len(word_ids)
        ngram_ids = ngram_ids[:-1] * len(word_ids) + word_ids[offset:]
        bound = bound * len(word_ids)
    sorted_ids = np.sort(ngram_ids)
    duplicates = sorted_ids[1:][sorted_ids[1:] == sorted_ids[:-1]]
    if not len(duplicates):
        return 0
    return int(
        np.count_nonzero(
            np.convolve(np.isin(ngram_ids, duplicates), np.ones(REPEAT_WORDS))
        )
    )
