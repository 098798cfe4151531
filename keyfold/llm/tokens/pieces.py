"""Distributed SentencePiece encoding and decoding, built on the ``tokenizers`` library."""

import re
from collections.abc import Iterator
from functools import cached_property, lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from keyfold.llm.documents import utf8_bytes
from keyfold.llm.tasks import Batches, map_batches, slice_by_bytes
from keyfold.llm.tokens.piece_model import SPACE_MARKER, PieceType, Piece, PieceModel
from keyfold.llm.tokens.words import (
    SLICE_BYTES,
    WordEncoder,
    make_threaded_tokenizer,
    broadcast_model,
)

THREADS = 2

_CHUNK_ROWS = 64

# A control piece produces no text but terminates a UTF-8 sequence, so the invalid byte 0xFF is
# used as a placeholder and removed after decoding.
_CONTROL_BYTE, _DECODED_CONTROL = 0xFF, "\udcff"
_UNDECODABLE_BYTE = re.compile("[\udc80-\udcfe]")


def encode_documents(
    docs: DataFrame, model_path: str, *, verify: bool = True, threads: int = THREADS
) -> DataFrame:
    """Encode each document's full text into a row of ``doc_id``, ``n_tokens`` and ``token_ids``.

    ``verify`` adds the columns ``has_parity`` (the SentencePiece runtime produces the same ids)
    and ``round_trips`` (the ids decode to the exact input, which is not guaranteed if the model
    normalizes text). Verification more than doubles the cost.

    Null and empty texts produce no tokens. Rows are processed independently, so null ids and
    duplicates are preserved. Other columns are ignored, and empty input produces empty output.
    ``threads`` is the number of threads per task.
    """
    schema = "doc_id bigint, n_tokens bigint, token_ids array<int>"
    model = broadcast_model(docs.sparkSession, model_path)
    return map_batches(
        docs.select(docs["doc_id"].cast("bigint"), utf8_bytes().alias("text")),
        partial(_encode_batches, model=model, verify=verify, threads=threads),
        f"{schema}, has_parity boolean, round_trips boolean" if verify else schema,
    )


def decode_documents(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``token_ids`` into ``doc_id`` and ``text``.

    Null arrays decode to empty strings, null token ids are skipped, and each invalid UTF-8 byte
    becomes U+FFFD. An out-of-vocabulary id fails the job.
    """
    decode = partial(
        _decode_batches, model=broadcast_model(encoded_df.sparkSession, model_path)
    )
    token_ids_df = encoded_df.selectExpr(
        "CAST(doc_id AS bigint)",
        "CAST(coalesce(array_compact(token_ids), array()) AS array<int>) AS token_ids",
    )
    return map_batches(token_ids_df, decode, "doc_id bigint, text string")


class PieceCodec:
    """Encodes and decodes Arrow arrays of text with a SentencePiece model."""

    def __init__(self, serialized: bytes, threads: int = THREADS) -> None:
        self._serialized = serialized
        self._model = model = PieceModel.parse(serialized)
        self._normalizer = model.normalizer()
        self._words = WordEncoder(
            make_threaded_tokenizer(model.tokenizer(), threads), model.separators()
        )
        self._surfaces = pa.array(map(self._surface, model.pieces), pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each UTF-8 text as a list of token ids."""
        if self._normalizer:
            strings = (text.decode(errors="replace") for text in texts.tolist())
            texts = pa.array(
                [self._normalizer.normalize_str(s) for s in strings], pa.binary()
            )
        if self._model.add_dummy_prefix:
            prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
            texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, prefixed)
        return self._words.encode(pc.replace_substring(texts, SPACE_MARKER, " "))

    def decode(self, token_ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text."""
        texts = []
        for chunk in _iter_chunks(token_ids):
            offsets = pc.subtract(chunk.offsets, chunk.offsets[0])
            surfaces = pa.ListArray.from_arrays(
                offsets, self._surfaces.take(chunk.flatten())
            )
            for ids, data in zip(
                chunk, pc.binary_join(surfaces, b"").tolist(), strict=True
            ):
                text = data.decode(errors="surrogateescape").replace(
                    _DECODED_CONTROL, ""
                )
                texts.append(
                    _UNDECODABLE_BYTE.sub("\ufffd", text[self._n_added_spaces(ids) :])
                )
        return pa.array(texts, pa.string())

    def has_parity(self, texts: pa.Array, token_ids: pa.ListArray) -> list[bool]:
        """Check whether the SentencePiece runtime produces the same ids for each full text."""
        actual_ids = token_ids.values.to_numpy()
        bounds = pairwise(token_ids.offsets.tolist())
        return [
            np.array_equal(self._runtime.encode(text.as_py()), actual_ids[start:stop])
            for text, (start, stop) in zip(texts, bounds, strict=True)
        ]

    @cached_property
    def _runtime(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)

    def _surface(self, piece: Piece) -> bytes:
        match piece.kind:
            case PieceType.BYTE:
                return bytes([min(int(piece.text[1:-1], 16), _CONTROL_BYTE - 1)])
            case PieceType.CONTROL:
                return bytes([_CONTROL_BYTE])
            case PieceType.UNKNOWN:
                return self._model.unknown_surface.encode()
        return piece.text.replace(SPACE_MARKER, " ").encode()

    def _n_added_spaces(self, ids: pa.ListScalar) -> int:
        """Count the leading spaces that come from the dummy prefix rather than the text."""
        model, count = self._model, 0
        if model.add_dummy_prefix or model.remove_extra_spaces:
            pieces = (model.pieces[piece_id.as_py()] for piece_id in ids)
            for piece in (piece for piece in pieces if piece.kind != PieceType.CONTROL):
                count += piece.text.startswith(SPACE_MARKER)
                if piece.text != SPACE_MARKER or not model.remove_extra_spaces:
                    break
        return count


_get_codec = lru_cache(maxsize=1)(PieceCodec)


def _iter_chunks(token_ids: pa.ListArray) -> Iterator[pa.ListArray]:
    return (
        token_ids.slice(start, _CHUNK_ROWS)
        for start in range(0, len(token_ids), _CHUNK_ROWS)
    )


def _encode_batches(
    batches: Batches, model: Broadcast, verify: bool, threads: int
) -> Batches:
    for batch in (
        b[rows] for b in batches for rows in slice_by_bytes(b["text"], SLICE_BYTES)
    ):
        codec = _get_codec(model.value, threads)
        texts = batch["text"]
        token_ids = codec.encode(texts)
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": token_ids.value_lengths().cast(pa.int64()),
            "token_ids": token_ids,
        }
        if verify:
            columns["has_parity"] = codec.has_parity(texts, token_ids)
            columns["round_trips"] = pc.equal(
                codec.decode(token_ids).cast(texts.type), texts
            )
        yield pa.record_batch(columns)


def _decode_batches(batches: Batches, model: Broadcast) -> Batches:
    for batch in batches:
        texts = _get_codec(model.value, THREADS).decode(batch["token_ids"])
        yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})
