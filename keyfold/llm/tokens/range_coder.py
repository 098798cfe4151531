"""Lossless compression of token ids using a range coder with adaptive context mixing.

Ids are split into blocks. Each block starts from a fresh model and has its own checksums, so it can
be decoded independently and corruption does not affect other blocks. This also allows many blocks
to be coded in lockstep, one array element each, so NumPy can vectorize a sequential coder.

Block layout (little-endian)::

    n_ids u16 | n_distinct u16 | id_width u8 | CRC-32 of the ids u32
    distinct ids in order of first occurrence | range code | CRC-32 of all preceding bytes u32

The coder operates on *symbols*: indices into the block's distinct ids. All coder arithmetic is on
integers below 2**52, which doubles represent exactly, and the mixer uses only basic IEEE 754
operations, so decoding is deterministic across platforms.
"""

import struct
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_IDS = 4096
BLOCKS_PER_BATCH = 2048

_HEADER = struct.Struct("<HHBI")

# The coder renormalizes by shifting its 48-bit window one 24-bit digit at a time.
_RADIX = float(2**24)

# The mass of the order-0 counts, and the bounds and learning rate for the other models' weights.
_ORDER0_MASS = 2**16
_MIN_WEIGHT = 2.0**8
_MAX_WEIGHT = 2.0**21
_LEARNING_RATE = 2.0**12
_FIRST_RECOUNT, _RECOUNT_EVERY = 32, 256
_ORDER2_SLOTS = 2048


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


def checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Compress ids in the range 0 to 2**32 - 1 into blocks. Empty input produces no blocks."""
    chunks = [ids[i : i + BLOCK_IDS] for i in range(0, len(ids), BLOCK_IDS)]
    starts = range(0, len(chunks), BLOCKS_PER_BATCH)
    return [
        block
        for i in starts
        for block in _encode_batch(chunks[i : i + BLOCKS_PER_BATCH])
    ]


def decode_blocks(blocks: Sequence[bytes]) -> np.ndarray:
    """Decode any sequence of blocks and concatenate their ids."""
    starts = range(0, len(blocks), BLOCKS_PER_BATCH)
    chunks = [
        ids for i in starts for ids in _decode_batch(blocks[i : i + BLOCKS_PER_BATCH])
    ]
    return np.concatenate([np.empty(0, np.uint32), *chunks])


class _Order0Model:
    """Per-block symbol frequencies, with a minimum count of one."""

    def __init__(self, n_blocks: int, n_symbols: int) -> None:
        self._seen = np.zeros((n_blocks, n_symbols + 2), np.int16)
        self._n_counted = self._n_used = 0
        self.add(np.empty((n_blocks, 0), np.int16))

    def add(self, symbols: np.ndarray) -> None:
        """Update the frequencies from ``symbols``, which has one row per block."""
        block_indices = np.arange(len(symbols))
        flat_indices = block_indices[:, None] * self._seen.shape[1] + symbols
        np.add.at(self._seen.ravel(), flat_indices.ravel(), np.int16(1))
        self._n_counted += symbols.shape[1]
        self._n_used = max(self._n_used, int(symbols.max(initial=-1)) + 1)
        # Higher symbols cannot occur before the next update.
        reachable_counts = self._seen[:, : self._n_used + _RECOUNT_EVERY + 1]
        self._own = reachable_counts + (reachable_counts == 0)
        self.below = np.cumsum(self._own, axis=1, dtype=np.int16)
        self.below -= self._own
        self.row = block_indices * reachable_counts.shape[1]
        self.unit = np.int32(_ORDER0_MASS // max(self._n_counted, _FIRST_RECOUNT))

    def at(self, flat_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cumulative and individual frequencies at the ``row + symbol`` indices."""
        cum_freq = self.below.take(flat_indices)
        return cum_freq, self.below.ravel()[1:].take(flat_indices) - cum_freq

    def inverse(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a cumulative-frequency-to-symbol lookup table and each block's offset into it."""
        n_blocks, width = self._own.shape
        symbols = np.tile(np.arange(width, dtype=np.int16), n_blocks)
        totals = self.below[:, -1] + self._own[:, -1]
        return np.repeat(symbols, self._own.ravel()), np.cumsum(totals) - totals


class _ContextModel:
    """Order-1 and order-2 predictors, updated one symbol at a time. -1 means no prediction."""

    def __init__(self, n_blocks: int, n_symbols: int) -> None:
        self._order1_row = np.arange(n_blocks) * (n_symbols + 1)
        self._order2_row = np.arange(n_blocks) * _ORDER2_SLOTS
        self._order1 = np.full(n_blocks * (n_symbols + 1), -1, np.int16)
        self._order2 = np.full(n_blocks * _ORDER2_SLOTS, -1, np.int32)
        self._last = self._second_last = np.zeros(n_blocks, np.int32)
        self._at1, self._at2 = self._order1_row, self._order2_row
        self.guesses = np.full((2, n_blocks), -1, np.int16)

    def observe(self, symbol: np.ndarray) -> None:
        """Record each block's symbol under its current context and predict the next symbol."""
        self.guesses = np.empty_like(self.guesses)
        self._order1[self._at1] = symbol
        self._at1 = self._order1_row + symbol
        self.guesses[0] = self._order1.take(self._at1)

        second_last = self._last
        last = symbol.astype(np.int32)
        self._order2[self._at2] = self._second_last << 16 | last
        self._at2 = self._order2_row + _order2_slot(second_last, last)
        entry = self._order2.take(self._at2)
        self.guesses[1] = _mask_context_mismatches(
            entry >> 16 != second_last, entry.astype(np.int16)
        )
        self._second_last, self._last = second_last, last


def _precompute_predictions(symbols: np.ndarray) -> np.ndarray:
    """Compute all ``_ContextModel`` predictions for a known block by sorting on the context."""
    padded = np.append(np.zeros(2, np.int16), symbols)
    second_last, last = padded[:-2], padded[1:-1]
    predictions = np.full((2, len(symbols)), -1, np.int16)
    contexts = [last], [_order2_slot(second_last, last), second_last]
    for prediction, keys in zip(predictions, contexts, strict=True):
        sort_indices = keys[0].argsort(kind="stable")
        successors = symbols.take(sort_indices[:-1])
        for key in keys:
            sorted_key = key.take(sort_indices)
            successors = _mask_context_mismatches(
                sorted_key[1:] != sorted_key[:-1], successors
            )
        prediction[sort_indices[1:]] = successors
    return predictions


def _order2_slot(second_last: np.ndarray, last: np.ndarray) -> np.ndarray:
    return (second_last * 1237 + last) & _ORDER2_SLOTS - 1


def _mask_context_mismatches(
    is_mismatch: np.ndarray, predictions: np.ndarray
) -> np.ndarray:
    """Replace predictions learned in a different context with -1."""
    return predictions | -is_mismatch.astype(np.int16)


class _Mixer:
    """Models each block's next-symbol distribution as a weighted sum of four predictors.

    Order 0 uses symbol frequencies, updated every 256 symbols and more often at the start of a
    block. The others each predict one symbol: the next unseen symbol, the most recent successor of
    the last symbol (order 1), and that of the last two symbols (order 2). After every symbol, their
    weights take a gradient descent step to reduce the code length.
    """

    def __init__(self, n_blocks: int) -> None:
        self._weights = np.outer([1, 1 / 4, 1 / 2], np.full(n_blocks, _ORDER0_MASS))
        self._unused = np.zeros(n_blocks, np.int16)
        self._right = np.empty((3, n_blocks), bool)

    def use(self, order0: _Order0Model) -> None:
        """Set the order-0 model to use until the next frequency update."""
        self._counts, self._inverse = order0, None
        self._below_unused = order0.below.take(order0.row + self._unused)

    def predict(self, predictions: np.ndarray) -> np.ndarray:
        """Mix the predictions for the next symbol and return their total mass."""
        self._guesses = predictions
        self._masses = masses = self._weights.astype(np.int32)
        masses[1:] *= predictions >= 0
        order0_mass = (self._below_unused + 1) * self._counts.unit
        self._total = (order0_mass + masses[0] + masses[1] + masses[2]).astype(float)
        return self._total

    def symbol_at(self, target: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains each target."""
        order0, (order1_symbol, order2_symbol), masses = (
            self._counts,
            self._guesses,
            self._masses[1:],
        )
        symbol_lookup, block_offsets = self._inverse = self._inverse or order0.inverse()
        ctx_mass = target - order0.below.take(order0.row + self._guesses) * order0.unit
        order2_is_lower = order2_symbol < order1_symbol
        ctx_mass[0] -= masses[1] * order2_is_lower
        ctx_mass[1] -= masses[0] * ~order2_is_lower
        np.minimum(np.maximum(ctx_mass, np.zeros_like(ctx_mass)), masses, out=ctx_mass)
        cum_freq = np.minimum(
            (target - ctx_mass[0] - ctx_mass[1]) // order0.unit, self._below_unused
        )
        return symbol_lookup.take(block_offsets + cum_freq)

    def observe(
        self, symbol: np.ndarray, cum_freq: np.ndarray, freq: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the start and size of each symbol's interval, then update the model.

        ``cum_freq`` is the total frequency of all lower symbols; ``freq`` is the symbol's own.
        """
        masses = self._masses
        is_hit = self._right
        unit = self._counts.unit
        np.equal(self._unused, symbol, out=is_hit[0])
        np.equal(self._guesses, symbol, out=is_hit[1:])
        hit_mass = masses * is_hit
        lower_mass = masses[1:] * (self._guesses < symbol)
        start = cum_freq * unit + lower_mass[0] + lower_mass[1]
        size = (freq * unit + hit_mass[0] + hit_mass[1] + hit_mass[2]).astype(float)

        self._weights += hit_mass.astype(float) * (_LEARNING_RATE / size)
        self._weights -= masses.astype(float) * (_LEARNING_RATE / self._total)
        self._weights.clip(_MIN_WEIGHT, _MAX_WEIGHT, out=self._weights)
        self._unused += is_hit[0]
        self._below_unused += is_hit[0]
        return start, size


def _iter_step_ranges(n_steps: int) -> Iterator[slice]:
    """Yield the ranges of steps between order-0 frequency updates."""
    start = 0
    while start < n_steps:
        stop = min(start + min(max(start, _FIRST_RECOUNT), _RECOUNT_EVERY), n_steps)
        yield slice(start, stop)
        start = stop


def _transpose_in_chunks(table: np.ndarray, at_once: int = 32) -> np.ndarray:
    """Transpose ``table``, copying ``at_once`` rows at a time for CPU cache locality."""
    transposed = np.empty(table.shape[::-1], table.dtype)
    for start in range(0, len(table), at_once):
        transposed[:, start : start + at_once] = table[start : start + at_once].T
    return transposed


class _Block(NamedTuple):
    n_ids: int
    ids_checksum: int
    distinct: np.ndarray
    code: bytes

    def pack(self) -> bytes:
        distinct = self.distinct.astype("<u2" if self.distinct.max() < 2**16 else "<u4")
        header = _HEADER.pack(
            self.n_ids, len(distinct), distinct.itemsize, self.ids_checksum
        )
        body = header + distinct.tobytes() + self.code
        return body + zlib.crc32(body).to_bytes(4, "little")

    @classmethod
    def unpack(cls, data: bytes) -> "_Block":
        body = data[:-4]
        if len(body) < _HEADER.size or zlib.crc32(body) != int.from_bytes(
            data[-4:], "little"
        ):
            raise CorruptBlockError("a block's bytes do not match their checksum")
        n_ids, n_distinct, id_width, ids_checksum = _HEADER.unpack_from(body)
        distinct = np.frombuffer(body, f"<u{id_width}", n_distinct, _HEADER.size)
        return cls(
            n_ids, ids_checksum, distinct, body[_HEADER.size + distinct.nbytes :]
        )


def _encode_batch(chunks: Sequence[np.ndarray]) -> list[bytes]:
    lengths = np.array([len(chunk) for chunk in chunks])
    dict_arrays = [pa.array(chunk).dictionary_encode() for chunk in chunks]
    symbols = np.zeros((len(chunks), lengths.max()), np.int16)
    for row, chunk in zip(symbols, dict_arrays, strict=True):
        row[: len(chunk)] = chunk.indices.to_numpy()

    low, width = np.zeros(len(chunks)), np.full(len(chunks), _RADIX**2)
    digits = np.zeros((lengths.max() + 2, len(chunks)), np.int32)
    next_digit = np.arange(len(chunks))

    def renormalize(blocks: np.ndarray) -> None:
        pos, old_low = next_digit[blocks], low[blocks]
        digits.ravel()[pos] = top_digit = np.floor(old_low / _RADIX)
        next_digit[blocks], low[blocks] = (
            pos + len(chunks),
            (old_low - top_digit * _RADIX) * _RADIX,
        )
        width[blocks] *= _RADIX

    for step, (total, start, size) in enumerate(_iter_intervals(symbols)):
        unit = np.floor(width / total)
        # Finished blocks are padded with symbol 0, whose interval starts at 0.
        low += start * unit
        np.multiply(size, unit, out=width, where=step < lengths)
        renormalize((width < _RADIX).nonzero()[0])
    for _ in range(2):
        renormalize(np.arange(len(chunks)))

    codes = _serialize_digits(digits, next_digit // len(chunks))
    return [
        _Block(
            len(chunk), checksum(chunk), dict_array.dictionary.to_numpy(), code
        ).pack()
        for chunk, dict_array, code in zip(chunks, dict_arrays, codes, strict=True)
    ]


def _iter_intervals(
    symbols: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each block's total mass, interval start and interval size at every step.

    The symbols are known in advance, so predictions and frequencies are precomputed per block.
    This is much cheaper than accessing every block's tables at every step.
    """
    n_blocks, n_steps = symbols.shape
    predictions = np.empty((2, n_blocks, n_steps), np.int16)
    for block, row in enumerate(symbols):
        predictions[:, block] = _precompute_predictions(row)
    mixer = _Mixer(n_blocks)
    order0 = _Order0Model(n_blocks, int(symbols.max()) + 1)
    for steps in _iter_step_ranges(n_steps):
        mixer.use(order0)
        actual = symbols[:, steps]
        predicted = predictions.reshape(-1, n_steps)[:, steps]
        tables = actual, predicted, *order0.at(order0.row[:, None] + actual)
        for symbol, pred, cum_freq, freq in zip(
            *map(_transpose_in_chunks, tables), strict=True
        ):
            yield mixer.predict(pred.reshape(2, -1)), *mixer.observe(
                symbol, cum_freq, freq
            )
        order0.add(actual)


def _serialize_digits(digits: np.ndarray, n_digits: np.ndarray) -> list[bytes]:
    """Propagate carries within each column and serialize each digit as 3 bytes."""
    digits = digits[: n_digits.max()]
    for pos in range(len(digits) - 1, 0, -1):
        digits[pos - 1] += digits[pos] >> 24
    octets = (
        np.ascontiguousarray(digits.T, "<i4")
        .view(np.uint8)
        .reshape(len(n_digits), -1, 4)
    )
    return [
        row[:length, :3].tobytes() for row, length in zip(octets, n_digits, strict=True)
    ]


def _decode_batch(packed: Sequence[bytes]) -> list[np.ndarray]:
    blocks = [_Block.unpack(data) for data in packed]
    lengths = np.array([block.n_ids for block in blocks])
    shape = len(blocks), max(len(block.distinct) for block in blocks)
    mixer = _Mixer(len(blocks))
    order0 = _Order0Model(*shape)
    context_model = _ContextModel(*shape)

    payload = b"".join(block.code for block in blocks)
    digits = (
        np.ndarray(len(payload) // 3, "<i4", payload + b"\0", strides=(3,)) & 0xFFFFFF
    )
    next_digit = np.cumsum([2, *(len(block.code) // 3 for block in blocks[:-1])])
    code = digits[next_digit - 2] * _RADIX + digits[next_digit - 1]
    width = np.full(len(blocks), _RADIX**2)

    def decode_next_symbol(is_active: np.ndarray) -> np.ndarray:
        unit = np.floor(width / mixer.predict(context_model.guesses))
        symbol = mixer.symbol_at((code / unit).astype(np.int32)) * is_active
        context_model.observe(symbol)
        start, size = mixer.observe(symbol, *order0.at(order0.row + symbol))
        np.subtract(code, start * unit, out=code)
        np.multiply(size, unit, out=width, where=is_active)
        to_renorm = (width < _RADIX).nonzero()[0]
        pos = next_digit[to_renorm]
        code[to_renorm], next_digit[to_renorm] = (
            code[to_renorm] * _RADIX + digits[pos],
            pos + 1,
        )
        width[to_renorm] *= _RADIX
        return symbol

    history = np.empty((len(blocks), lengths.max()), np.int16)
    for steps in _iter_step_ranges(lengths.max()):
        mixer.use(order0)
        decoded = [
            decode_next_symbol(step < lengths)
            for step in range(steps.start, steps.stop)
        ]
        history[:, steps] = _transpose_in_chunks(np.array(decoded))
        order0.add(history[:, steps])

    by_block = zip(blocks, history, strict=True)
    chunks = [
        block.distinct.take(symbols[: block.n_ids]) for block, symbols in by_block
    ]
    if [*map(checksum, chunks)] != [block.ids_checksum for block in blocks]:
        raise CorruptBlockError("a block's ids do not match their checksum")
    return chunks
