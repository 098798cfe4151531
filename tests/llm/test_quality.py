import numpy as np
import pytest
from pyspark.sql.functions import lit

from keyfold.llm import queries
from keyfold.llm.documents import read_table
from keyfold.llm.quality.decision_list import Condition, DecisionList, fit_decision_list
from keyfold.llm.quality.rules import evaluate_quality, drop_low_quality, learn_rules
from keyfold.llm.quality.statistics import Counts
from tests.helpers import sort_rows, get_executed_plan, collect_rows
from tests.llm.corpus import make_documents_df, run_duckdb, random_text, read_table_rows


@pytest.mark.parametrize(
    "text, expected",
    [
        ("", (0, 0, 0, 0, 0)),
        ("é😀 a\xa0b\x0b#<|", (3, 8, 3, 0, 0)),
        ("a\n \n \na\na \na", (4, 4, 0, 2, 0)),
        ("a a a a a", (5, 5, 0, 0, 0)),
        ("a a a a a a", (6, 6, 0, 0, 6)),
        ("x a b c d e y a b c d\ne A b c d e", (17, 17, 0, 0, 10)),
    ],
)
def test_base_counts(text, expected):
    c = Counts.of(text.encode())
    assert (
        c.n_words,
        c.word_chars,
        c.n_symbols,
        c.n_dup_lines,
        c.n_repeat_words,
    ) == expected


def test_repeated_word_count_is_exact_for_long_text():
    words = [str(n) for n in range(100_000)]
    assert (
        Counts.of(" ".join(words + words[-9:-2] + words[:4]).encode()).n_repeat_words
        == 14
    )


def test_sequential_covering_recovers_rules_from_noisy_labels():
    rng = np.random.default_rng(1)
    features = {name: rng.random(6000) for name in "abcd"}
    is_bad = (features["a"] > 0.8) | (features["b"] <= 0.3) & (features["c"] > 0.6)

    rules = fit_decision_list(features, is_bad ^ (rng.random(6000) < 0.03)).rules

    rounded = [
        {(cond.feature, cond.above, round(cond.threshold, 1)) for cond in r}
        for r in rules
    ]
    assert rounded == [{("a", True, 0.8)}, {("b", False, 0.3), ("c", True, 0.6)}]


@pytest.mark.parametrize("labels", [[], [True] * 9, [False] * 9])
def test_empty_or_single_class_labels_produce_no_rules(labels):
    assert (
        fit_decision_list({"a": np.arange(len(labels))}, np.array(labels, bool)).rules
        == ()
    )


def test_constant_feature_produces_no_rules():
    assert fit_decision_list({"a": np.zeros(10)}, np.arange(10) < 5).rules == ()


def test_first_match_returns_first_matching_rule(spark):
    rules = DecisionList(((Condition("id", True, 2),), (Condition("id", True, 0.5),)))
    actual = collect_rows(spark.range(4).select("id", rules.first_match()))
    assert actual == [(0, None), (1, "id > 0.5"), (2, "id > 0.5"), (3, "id > 2")]


def test_learned_rules_generalize_to_holdout_set(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    rules = learn_rules(docs, labels.filter("doc_id % 2 = 0"))
    predictions = dict(
        collect_rows(
            evaluate_quality(docs, rules).filter("NOT base_failed"), "doc_id", "kept"
        )
    )
    holdout = [
        row
        for row in read_table_rows(sample_dir, "labels", "doc_id", "quality")
        if row[0] % 2
    ]
    for quality in (0, 1):
        correct = [
            predictions[i] == quality
            for i, label in holdout
            if label == quality and i in predictions
        ]
        assert np.mean(correct) > 0.9


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb(sample_dir, queries.BASE_QUALITY_COUNTS_SQL)
    actual = collect_rows(
        queries.quality_verdicts(spark, sample_dir), *expected.columns, "kept"
    )
    assert [row[:-1] for row in actual] == sort_rows(expected.fetchall())
    assert not any(base_failed and kept for *_, base_failed, kept in actual)


def test_handles_edge_case_rows_and_labels(spark):
    valid_rows = [
        (None, random_text(1, 20)),
        (3, random_text(2, 20)),
        (3, random_text(2, 20)),
        (4, random_text(3, 200_000)),
    ]
    docs = make_documents_df(spark, [(1, None), (2, ""), *valid_rows])
    docs = docs.withColumns(
        dict.fromkeys(["kept", "n_words", "row", "is_bad"], lit("mine"))
    )
    labels = [(None, 0), (3, None), (3, 1), (3, 1), (1, 0), (99, 0)]
    rules = learn_rules(
        docs, spark.createDataFrame(labels, "doc_id bigint, quality int")
    )

    filtered_df = drop_low_quality(docs, rules)

    assert filtered_df.columns == docs.columns
    assert collect_rows(filtered_df, "doc_id", "text") == valid_rows
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    assert collect_rows(evaluate_quality(docs.limit(0), rules)) == []
