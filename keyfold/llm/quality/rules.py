"""Learn quality rules from labels and apply them to documents.

Two fixed *base* rules apply first: a document must have at least ``MIN_WORDS`` words, and at most
``MAX_REPEAT_PERCENT`` percent of them may be in repeated n-grams. Null and empty texts therefore
fail. Rows are evaluated independently, so null ids and duplicate rows are treated like any other.
Empty input returns an empty DataFrame.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, xxhash64

from keyfold.llm.quality.decision_list import DecisionList, fit_decision_list
from keyfold.llm.quality.statistics import FEATURES, compute_features

MAX_EXAMPLES = 20_000
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def learn_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DecisionList:
    """Learn rules that reject documents with quality 0 in ``labels`` (``doc_id``, ``quality``).

    Samples up to ``max_examples`` labelled documents by id hash and trains on those that pass the
    base rules. Null labels and labels with no matching document are ignored. If an id has multiple
    labels, the lowest is used. No rules are learned unless both classes are present.
    """
    sampled_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("is_bad"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = (
        compute_features(
            docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
        )
        .filter(~_fails_base_rules())
        .select(xxhash64("row.doc_id").alias("draw"), "row.is_bad", *FEATURES)
        .orderBy("draw", *FEATURES)
        .limit(max_examples)
        .toArrow()
    )
    features = {name: examples[name].to_numpy().astype(float) for name in FEATURES}
    return fit_decision_list(features, examples["is_bad"].to_numpy().astype(bool))


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return each document's ``doc_id``, statistics, ``base_failed``, ``rejected_by`` and ``kept``.

    ``rejected_by`` describes the first matching learned rule, or is null if none matches.
    """
    return _apply_rules(docs, rules).select("row.doc_id", "*").drop("row")


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the documents that pass both the base and learned rules, preserving all columns."""
    return _apply_rules(docs, rules).filter("kept").select("row.*")


def _apply_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    rule_cols = {"base_failed": _fails_base_rules(), "rejected_by": rules.first_match()}
    passes_rules = ~col("base_failed") & isnull("rejected_by")
    return (
        compute_features(docs).withColumns(rule_cols).withColumn("kept", passes_rules)
    )


def _fails_base_rules() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
