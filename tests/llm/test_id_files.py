import cProfile
import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from keyfold.llm import queries
from keyfold.llm.tokens.id_files import FRAME_IDS, read_id_files, write_id_files
from keyfold.llm.tokens.range_coder import (
    BLOCK_IDS,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from keyfold.llm.tokens.tokenizer_files import word_encoder
from keyfold.llm.tokens.words import WordEncoder, make_threaded_tokenizer
from tests.helpers import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_table_rows,
    get_tokenizer_file,
)

WORD_BPE = "word_bpe_49k.json"
rng = np.random.default_rng(1)


def reference_token_ids(tokenizer_name, texts):
    encodings = Tokenizer.from_file(
        str(get_tokenizer_file(tokenizer_name))
    ).encode_batch([text or "" for text in texts], add_special_tokens=False)
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize(
    "ids",
    [
        [],
        [0],
        [7] * (BLOCK_IDS + 1),
        range(2 * BLOCK_IDS),
        [2**32 - 1, 0, 2**16] * 50,
        rng.integers(0, 3, 3 * BLOCK_IDS - 1),
        rng.zipf(1.3, 40 * BLOCK_IDS + 17) % 50_000,
    ],
    ids=["none", "one", "constant", "all new", "wide", "narrow", "skewed"],
)
def test_blocks_round_trip(ids):
    ids = np.array(ids, np.uint32)
    assert np.array_equal(decode_blocks(encode_blocks(ids)), ids)


@settings(max_examples=40, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 5), min_size=1, max_size=150), min_size=1, max_size=4
    )
)
def test_decodes_variable_length_blocks_in_one_batch(id_lists):
    blocks = [block for ids in id_lists for block in encode_blocks(np.array(ids))]
    assert decode_blocks(blocks).tolist() == sum(id_lists, [])


def test_blocks_are_encoded_independently():
    ids = rng.zipf(1.2, 3 * BLOCK_IDS) % 1000
    assert encode_blocks(ids)[1:2] == encode_blocks(ids[BLOCK_IDS : 2 * BLOCK_IDS])


def test_each_context_order_improves_compression():
    def bits_per_id(ids):
        return 8 * len(encode_blocks(np.array(ids))[0]) / BLOCK_IDS

    second_order_ids = [0, 1]
    while len(second_order_ids) < BLOCK_IDS:
        second_order_ids.append(sum(second_order_ids[-2:]) % 10)

    assert bits_per_id(rng.choice(4, BLOCK_IDS, p=[0.85, 0.05, 0.05, 0.05])) < 1.1
    assert bits_per_id(np.arange(BLOCK_IDS) % 32) < 0.6
    assert bits_per_id(second_order_ids) < 0.6


@pytest.mark.parametrize(
    ("late", "most_bits"),
    [
        (np.arange(BLOCK_IDS // 2) % 32, 0.6),
        (np.random.default_rng(3).integers(0, 8, BLOCK_IDS // 2), 4.5),
    ],
    ids=["weights", "counts"],
)
def test_model_adapts_to_distribution_shift_within_block(late, most_bits):
    early = np.random.default_rng(2).integers(0, 32, BLOCK_IDS // 2)
    (half_block,), (full_block,) = encode_blocks(early), encode_blocks(
        np.append(early, late)
    )
    assert 8 * (len(full_block) - len(half_block)) / len(late) < most_bits


def test_encoding_avoids_per_id_table_lookups():
    ids = np.random.default_rng(4).zipf(1.3, BLOCK_IDS) % 50_000
    with cProfile.Profile() as profile:
        encode_blocks(ids)
    n_lookups = sum(
        entry.callcount for entry in profile.getstats() if "'take'" in str(entry.code)
    )
    assert 0 < n_lookups < BLOCK_IDS / 16


def test_block_binary_format_is_stable():
    n = np.arange(3 * BLOCK_IDS + 100)
    ids = np.concatenate(
        [np.arange(BLOCK_IDS), n * n // 977 % (1 + n % 7 * 400), n % 50]
    )
    blocks = encode_blocks(ids)
    digest = hashlib.sha256(b"".join(blocks)).hexdigest()
    assert digest == "73125d212f700924326a6660863d9672634ec7bc94ee9c3c4c5e0e4634d3bc6d"
    assert np.array_equal(decode_blocks(blocks), ids)


def test_detects_corruption_at_every_byte_offset():
    (block,) = encode_blocks(rng.integers(0, 9, 60))
    for i in range(len(block)):
        with pytest.raises(CorruptBlockError):
            decode_blocks([block[:i] + bytes([block[i] ^ 4]) + block[i + 1 :]])


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
def test_word_encoder_matches_full_text_tokenization(name):
    encoder = word_encoder(get_tokenizer_file(name).read_bytes())
    actual = encoder.encode(pa.array(["skipped", *EDGE_CASE_TEXTS], pa.binary())[1:])
    assert actual.tolist() == reference_token_ids(name, EDGE_CASE_TEXTS)


def test_word_encoder_matches_reference_on_random_strings():
    alphabet = [*map(chr, range(0x310)), *"    \n..,,''stre" * 30, "<|endoftext|>"]
    texts = ["".join(rng.choice(alphabet, 40)) for _ in range(3000)]
    actual = word_encoder(get_tokenizer_file(WORD_BPE).read_bytes()).encode(
        pa.array(texts)
    )
    assert actual.tolist() == reference_token_ids(WORD_BPE, texts)


def test_cache_eviction_does_not_change_token_ids():
    tokenizer = Tokenizer.from_file(str(get_tokenizer_file(WORD_BPE)))
    encoder = WordEncoder(
        make_threaded_tokenizer(tokenizer, 1), b" \n", cache_bytes=2000
    )
    texts = ["", *(random_text(seed % 3, 200) for seed in range(8))]
    actual = [encoder.encode(pa.array([text])).tolist()[0] for text in texts]
    assert actual == reference_token_ids(WORD_BPE, texts)


def test_query_matches_reference_tokenizer(spark, sample_dir, as_if_large):
    doc_rows = sorted(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    doc_ids, texts = zip(*doc_rows, strict=True)
    expected, start = [], 0
    for doc_id, ids in zip(doc_ids, reference_token_ids(WORD_BPE, texts), strict=True):
        expected.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4")))
        )
        start += len(ids) + 1
    assert collect_rows(queries.token_id_files(spark, sample_dir)) == expected


def test_edge_case_rows_round_trip_in_order(spark, output):
    doc_rows = [
        (None, "no id"),
        (-1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (5, "last"),
    ]
    docs_df = make_documents_df(spark, [(4, "a " * FRAME_IDS), *doc_rows]).withColumn(
        "text_hash", lit("mine")
    )
    write_id_files(docs_df, output, str(get_tokenizer_file(WORD_BPE)), end_id=9)

    actual = collect_rows(
        read_id_files(spark, output),
        "start",
        "doc_id",
        "n_tokens",
        F.slice("ids", 1, 9),
    )

    assert actual.pop(5)[1:3] == (4, FRAME_IDS + 1)
    expected = reference_token_ids(WORD_BPE, [text for _, text in doc_rows])
    assert [row[3] for row in actual] == [[*ids, 9] for ids in expected]
    assert [row[1] for row in actual] == [doc_id for doc_id, _ in doc_rows]


def test_rejects_overwrite_ignores_orphan_files_and_detects_truncation(spark, tmp_path):
    docs_df = make_documents_df(spark, [(1, random_text(1, 99))])
    tokenizer_path = str(get_tokenizer_file(WORD_BPE))
    write_id_files(docs_df, str(tmp_path), tokenizer_path, end_id=1)
    (part_file,) = tmp_path.glob("part-*")
    (tmp_path / "part-000000-of-a-lost-task.ids").write_bytes(b"KFT1")
    with pytest.raises(AnalysisException):
        write_id_files(docs_df, str(tmp_path), tokenizer_path, end_id=1)
    assert read_id_files(spark, str(tmp_path)).count() == 1

    part_file.write_bytes(part_file.read_bytes()[:-9])
    with pytest.raises(PythonException, match="checksum"):
        read_id_files(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_token_ids(spark, output):
    write_id_files(
        make_documents_df(spark, []),
        output,
        str(get_tokenizer_file(WORD_BPE)),
        end_id=1,
    )
    assert collect_rows(read_id_files(spark, output)) == []
