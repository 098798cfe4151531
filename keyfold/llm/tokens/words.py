"""Word-level tokenization with caching, so each distinct word is tokenized only once."""

import os
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from keyfold.sources import files

MAX_MODEL_BYTES = 64 * 2**20
CACHE_BYTES = 48 * 2**20

# Bytes of text to pass to an encoder per call.
SLICE_BYTES = 6 * 2**20

Tokenize = Callable[[list[str]], list[list[int]]]


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file. ``folder`` defaults to the local ``TOKENIZER_DIR``."""
    return f"{folder or 'file:' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def broadcast_model(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a tokenizer file, so executors do not need access to it."""
    if files.get_size_bytes(spark, path) > MAX_MODEL_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    return spark.sparkContext.broadcast(files.read_bytes(spark, path))


def make_threaded_tokenizer(tokenizer: Tokenizer, threads: int) -> Tokenize:
    """Return a multithreaded function that encodes a batch of texts without special tokens."""
    # The library sizes its thread pool on first use, by default to all cores of the machine.
    os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    return lambda texts: [encoding.ids for encoding in encode(texts)]


class WordEncoder:
    """Encodes texts word by word, matching ``tokenize`` as long as no token spans a word boundary.

    A word starts at a run of one of the ``separators`` and includes that run. It also starts at
    any of the ``stops`` that follows an ASCII letter. Token ids are kept in an LRU cache of up to
    ``cache_bytes``, and only cache misses are tokenized.
    """

    def __init__(
        self,
        tokenize: Tokenize,
        separators: bytes,
        stops: bytes = b"",
        cache_bytes: int = CACHE_BYTES,
    ) -> None:
        self._tokenize_texts = tokenize
        self._cache_bytes = cache_bytes
        self._separators, self._stops = separators, stops
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._last_used = np.empty(0, np.int32)
        self._n_calls = 0

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each UTF-8 text. ``texts`` must not contain nulls."""
        words, first_word_indices = self._split(texts.cast(pa.binary()))
        encoded_words = words.dictionary_encode()
        ids = self._look_up(encoded_words.dictionary).take(encoded_words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(first_word_indices), ids.values
        )

    def _split(self, texts: pa.BinaryArray) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return the words as a zero-copy view, and the index of each text's first word."""
        _, offsets, content = texts.buffers()
        bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
        content = content[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        data = np.frombuffer(content, np.uint8)
        is_word_start = np.zeros(len(data) + 1, bool)
        for separator in self._separators:
            is_separator = data == separator
            is_word_start[1:-1] |= is_separator[1:] > is_separator[:-1]
        for stop in self._stops:
            prev_indices = np.flatnonzero(data[1:] == stop)
            is_word_start[prev_indices + 1] |= (data[prev_indices] | 0x20) - ord(
                "a"
            ) < 26
        is_word_start[bounds] = True
        word_offsets = np.flatnonzero(is_word_start).astype(np.int32)
        buffers = [None, pa.py_buffer(word_offsets), content]
        words = pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
        return words, np.searchsorted(word_offsets, bounds)

    def _look_up(self, words: pa.BinaryArray) -> pa.ListArray:
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hit_slots = np.flatnonzero(input_indices >= 0)
        slots = np.full(len(words), -1)
        slots[input_indices[hit_slots]] = hit_slots
        new_words = words.filter(slots < 0)
        slots[slots < 0] = len(self._words) + np.arange(len(new_words))

        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *self._tokenize(new_words)])
        self._last_used = np.pad(self._last_used, (0, len(new_words)))
        self._n_calls += 1
        self._last_used[slots] = self._n_calls
        ids = self._ids.take(slots)
        while (
            len(self._words)
            and self._words.nbytes + self._ids.nbytes > self._cache_bytes
        ):
            self._forget_oldest()
        return ids

    def _tokenize(
        self, words: pa.BinaryArray, batch_size: int = 4096
    ) -> list[pa.ListArray]:
        id_batches = []
        for start in range(0, len(words), batch_size):
            # Convert via NumPy, because ``tolist`` would create an Arrow scalar for every word.
            word_bytes = words.slice(start, batch_size).to_numpy(zero_copy_only=False)
            texts = [word.decode(errors="replace") for word in word_bytes]
            id_batches.append(pa.array(self._tokenize_texts(texts), self._ids.type))
        return id_batches

    def _forget_oldest(self) -> None:
        recent_slots = np.sort(
            np.argsort(-self._last_used)[: len(self._words) * 3 // 4]
        )
        self._words, self._ids = self._words.take(recent_slots), self._ids.take(
            recent_slots
        )
        self._last_used = self._last_used[recent_slots]
