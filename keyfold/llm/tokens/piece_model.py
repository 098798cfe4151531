"""Parse a SentencePiece model file and rebuild it from ``tokenizers`` components."""

import re
import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers, pre_tokenizers

# Represents a space within a piece.
SPACE_MARKER = "▁"


class Algorithm(IntEnum):
    UNIGRAM = 1
    BPE = 2
    WORD = 3
    CHARACTER = 4


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and settings of a SentencePiece model. A piece's id is its list index."""

    pieces: list[Piece]
    algorithm: Algorithm
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse a unigram or BPE model, looking up fields by their protobuf field numbers."""
        model = _Message(serialized)
        trainer = model.message(2)
        normalizer = model.message(3)
        pieces = [
            Piece(
                piece.get(1, b"").decode(),
                piece.get(2, 0.0),
                PieceType(piece.get(3, PieceType.NORMAL)),
            )
            for piece in map(_Message, model.fields[1])
        ]
        algorithm = Algorithm(trainer.get(3, Algorithm.UNIGRAM))
        marks_word_starts = normalizer.get(5, True) and not trainer.get(24, False)
        if not pieces or algorithm > Algorithm.BPE or not marks_word_starts:
            raise ValueError(
                "only unigram and BPE models that mark word starts are supported"
            )
        return cls(
            pieces,
            algorithm,
            byte_fallback=bool(trainer.get(35, False)),
            unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
            character_map=normalizer.get(2, b""),
            add_dummy_prefix=bool(normalizer.get(3, True)),
            remove_extra_spaces=bool(normalizer.get(4, True)),
        )

    def normalizer(self) -> normalizers.Normalizer | None:
        """Build the normalizer, if any, to run on the full text before adding the dummy prefix."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.remove_extra_spaces:
            steps.append(normalizers.Replace(Regex(" +"), " "))
            steps.append(normalizers.Replace(Regex(rf"\A |[ {SPACE_MARKER}]+\z"), ""))
        return normalizers.Sequence(steps) if steps else None

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer for normalized text. Control pieces like ``<s>`` are plain text."""
        tokenizer = Tokenizer(
            self._bpe() if self.algorithm == Algorithm.BPE else self._unigram()
        )
        tokenizer.normalizer = normalizers.Replace(" ", SPACE_MARKER)
        if self.algorithm == Algorithm.UNIGRAM and self.byte_fallback:
            byte_literal = Regex("<(?=0x[0-9A-F]{2}>)")
            tokenizer.pre_tokenizer = pre_tokenizers.Split(
                byte_literal, "merged_with_previous"
            )
        user_defined = [
            piece.text for piece in self.pieces if piece.kind == PieceType.USER_DEFINED
        ]
        tokenizer.add_tokens(
            [AddedToken(text, normalized=True) for text in user_defined]
        )
        return tokenizer

    def separators(self) -> bytes:
        """Return the separators (space, newline) that never follow another character in a piece."""
        piece_texts = [piece.text.replace(SPACE_MARKER, " ") for piece in self.pieces]
        safe = (
            s
            for s in " \n"
            if not any(map(re.compile(f"[^{s}]{s}").search, piece_texts))
        )
        return "".join(safe).encode()

    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)

    def _unigram(self) -> models.Unigram:
        # Normalized text has no spaces, so a leading space prevents these pieces from matching.
        excluded = (PieceType.UNKNOWN, PieceType.CONTROL, PieceType.UNUSED)
        vocab = [
            (f" {p.text}" if p.kind in excluded else p.text, p.score)
            for p in self.pieces
        ]
        return models.Unigram(vocab, self._unknown_id(), self.byte_fallback)

    def _bpe(self) -> models.BPE:
        """Build a BPE model, deriving the merges because the model file does not store them.

        Two pieces merge if their concatenation is also a piece, highest score first. Ties go to
        the leftmost pair, which is the one with the longer left part.
        """
        scores = {
            piece.text: piece.score
            for piece in self.pieces
            if piece.kind == PieceType.NORMAL
        }
        splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
        return models.BPE(
            {piece.text: piece_id for piece_id, piece in enumerate(self.pieces)},
            merges,
            unk_token=self.pieces[self._unknown_id()].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


class _Message:
    """A minimal protobuf parser that maps field numbers to integers, floats or raw bytes."""

    def __init__(self, data: bytes) -> None:
        self.fields: dict[int, list] = defaultdict(list)
        self._data, self._position = data, 0
        while self._position < len(data):
            field_number, wire_type = divmod(self._varint(), 8)
            self.fields[field_number].append(self._value(wire_type))

    def get(self, field_number: int, default):
        return self.fields[field_number][-1] if self.fields[field_number] else default

    def message(self, field_number: int) -> "_Message":
        return _Message(b"".join(self.fields[field_number]))

    def _value(self, wire_type: int) -> int | float | bytes:
        match wire_type:
            case 0:
                return self._varint()
            case 1:
                return self._take(8)
            case 2:
                return self._take(self._varint())
            case 5:
                return struct.unpack("<f", self._take(4))[0]
        raise ValueError("not a SentencePiece model")

    def _varint(self) -> int:
        value = shift = 0
        while (byte := self._take(1)[0]) >= 0x80:
            value = value | (byte & 0x7F) << shift
            shift = shift + 7
        return value | byte << shift

    def _take(self, n_bytes: int) -> bytes:
        start, self._position = self._position, self._position + n_bytes
        if self._position > len(self._data):
            raise ValueError("the SentencePiece model is cut short")
        return self._data[start : self._position]
