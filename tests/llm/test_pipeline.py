from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from keyfold.llm.documents import TABLE_SCHEMAS
from keyfold.llm.queries import PIECE_MODEL
from tests.helpers import collect_rows
from tests.llm.corpus import random_text, get_tokenizer_file, write_tables

PASSAGE = random_text(100, 60)
ITEM = random_text(101, 20)


def make_document_row(doc_id, text):
    return doc_id, text, None, "made up", len(text or "")


def test_pipeline_removes_low_quality_duplicate_and_contaminated_text(spark, tmp_path):
    clean_docs = {n: random_text(n, 100) for n in range(12)}
    low_quality_docs = {
        n: random_text(n, 100).replace(" ", "### ") for n in range(20, 32)
    }
    dirty_docs = {
        40: None,
        41: clean_docs[1].replace("a", "A"),
        42: f"{random_text(42, 90)}[{PASSAGE}]",
        43: f"({PASSAGE}){random_text(43, 90)}",
        44: f"{random_text(44, 90)} {ITEM}",
    }
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=[
            make_document_row(*pair)
            for pair in (clean_docs | low_quality_docs | dirty_docs).items()
        ],
        labels=[
            (n, int(n in clean_docs), 0) for n in [*clean_docs, *low_quality_docs][2:-2]
        ],
        benchmark=[(1, ITEM)],
    )

    actual = corpus_pipeline.run(spark, data_dir).collect()

    decode = SentencePieceProcessor(
        model_file=str(get_tokenizer_file(PIECE_MODEL))
    ).decode
    deduplicated_docs = {n: dirty_docs[n].replace(PASSAGE, "") for n in (42, 43)}
    assert {
        row.doc_id: decode(row.token_ids) for row in actual
    } == clean_docs | deduplicated_docs
    assert all(row.has_parity and row.round_trips for row in actual)


def test_recomputes_document_length_after_passage_deduplication(spark):
    pairs = [(1, f"é[{PASSAGE}]"), (2, PASSAGE), (3, None)]
    docs_df = spark.createDataFrame(
        [make_document_row(*pair) for pair in pairs], TABLE_SCHEMAS["documents"]
    )
    deduplicated_df = corpus_pipeline.cut_repeated_passages(
        spark, docs_df.coalesce(1), ""
    )
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_rows(deduplicated_df) == [
        make_document_row(1, "é[]"),
        make_document_row(3, None),
    ]


def test_empty_tables_produce_no_rows(spark, tmp_path):
    assert collect_rows(corpus_pipeline.run(spark, write_tables(spark, tmp_path))) == []
