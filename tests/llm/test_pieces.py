import random
import struct

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from keyfold.llm import queries
from keyfold.llm.tokens.piece_model import Algorithm, PieceType, PieceModel
from keyfold.llm.tokens.pieces import PieceCodec, decode_documents, encode_documents
from tests.helpers import sort_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    random_text,
    read_table_rows,
    get_tokenizer_file,
)

PIECE_BPE = "piece_bpe_32k.model"


def encode_varint(number):
    return (
        bytes([number])
        if number < 128
        else bytes([number % 128 + 128]) + encode_varint(number >> 7)
    )


def encode_field(field_number, value):
    if isinstance(value, float):
        return encode_varint(field_number * 8 + 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return encode_varint(field_number * 8) + encode_varint(value)
    return encode_varint(field_number * 8 + 2) + encode_varint(len(value)) + value


def make_unigram_model(byte_fallback, normalizer):
    """Build a serialized SentencePiece unigram model with synthetic pieces and scores."""
    rng = random.Random(1)
    vocab = {
        "▁",
        *"".join(SYLLABLES),
        *SYLLABLES,
        *(f"▁{syllable}" for syllable in SYLLABLES),
    }
    pieces = [
        ("<unk>", 0.0, PieceType.UNKNOWN),
        ("<s>", 0.0, PieceType.CONTROL),
        ("</s>", 0.0, PieceType.CONTROL),
    ]
    pieces += [("<sep>", 0.0, PieceType.USER_DEFINED)]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, PieceType.BYTE) for byte in range(256) if byte_fallback
    ]
    pieces += [(text, -rng.uniform(2, 9), PieceType.NORMAL) for text in sorted(vocab)]
    encoded_pieces = (
        encode_field(
            1, encode_field(1, t.encode()) + encode_field(2, s) + encode_field(3, k)
        )
        for t, s, k in pieces
    )
    trainer_spec = encode_field(3, Algorithm.UNIGRAM) + encode_field(35, byte_fallback)
    return b"".join(encoded_pieces) + encode_field(2, trainer_spec) + normalizer


@pytest.fixture(scope="module", params=["bpe", "unigram", "normalising unigram"])
def model(request):
    if request.param == "bpe":
        return get_tokenizer_file(PIECE_BPE).read_bytes()
    if request.param == "unigram":
        return make_unigram_model(
            True, encode_field(3, encode_field(3, False) + encode_field(4, False))
        )
    nfkc = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    return make_unigram_model(
        False,
        nfkc
        + encode_field(
            3, encode_field(3, True) + encode_field(4, True) + encode_field(5, True)
        ),
    )


def test_encode_matches_sentencepiece(model):
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"an{' ' * n}co{' ' * n}" for n in range(70)),
        "an<sep>co <sep>",
    ]
    actual = PieceCodec(model).encode(pa.array(texts, pa.binary()))
    assert actual.tolist() == SentencePieceProcessor(model_proto=model).encode(texts)


def test_decode_matches_sentencepiece_on_random_ids(model):
    processor = SentencePieceProcessor(model_proto=model)
    rng = random.Random(2)
    weighted_ids = [0, 1, 2, processor.piece_to_id("▁")] * 40 + [
        *range(min(300, len(processor)))
    ]
    id_lists = [rng.choices(weighted_ids, k=rng.randint(1, 8)) for _ in range(500)]
    actual = PieceCodec(model).decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert actual.tolist() == processor.decode(id_lists)


def test_parity_check_fails_for_mismatched_ids():
    codec = PieceCodec(get_tokenizer_file(PIECE_BPE).read_bytes())
    id_lists = codec.encode(pa.array([b"one", b"two"]))
    assert codec.has_parity(pa.array([b"one", b"three"]), id_lists) == [True, False]


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"{}",
        make_unigram_model(True, b"")[:-1],
        make_unigram_model(True, encode_field(2, encode_field(3, 3))),
    ],
    ids=["empty", "other format", "cut short", "word model"],
)
def test_rejects_invalid_or_unsupported_models(content):
    with pytest.raises(ValueError):
        PieceModel.parse(content)


def test_query_matches_sentencepiece(spark, sample_dir):
    processor = SentencePieceProcessor(model_file=str(get_tokenizer_file(PIECE_BPE)))
    expected = [
        (doc_id, len(ids := processor.encode(text)), ids, True, True)
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert collect_rows(queries.sentence_pieces(spark, sample_dir)) == sort_rows(
        expected
    )


def test_edge_case_rows_round_trip(spark):
    model_path = str(get_tokenizer_file(PIECE_BPE))
    doc_rows = [
        (None, " a "),
        (1, None),
        (2, ""),
        (3, "😀\n"),
        (3, "😀\n"),
        (4, random_text(1, 300_000)),
    ]
    docs_df = make_documents_df(spark, doc_rows).withColumn("token_ids", lit("mine"))
    decoded_df = decode_documents(
        encode_documents(docs_df, model_path, verify=False), model_path
    )
    assert collect_rows(decoded_df) == [
        (doc_id, text or "") for doc_id, text in doc_rows
    ]

    null_tokens_df = spark.createDataFrame(
        [(1, None), (2, [None])], "doc_id int, token_ids array<bigint>"
    )
    assert collect_rows(decode_documents(null_tokens_df, model_path)) == [
        (1, ""),
        (2, ""),
    ]
    assert (
        collect_rows(encode_documents(make_documents_df(spark, []), model_path)) == []
    )
