"""Load a ``tokenizers`` JSON file and detect which fast paths preserve its exact output."""

import string
from functools import lru_cache, partial
from itertools import chain

from tokenizers import Tokenizer

from keyfold.llm.tokens.words import Tokenize, WordEncoder, make_threaded_tokenizer

# No Unicode normalization form combines two of these letters, and none has context-dependent case.
_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]

_PUNCTUATION = ".,"


@lru_cache(maxsize=1)
def word_encoder(definition: bytes, threads: int = 1) -> WordEncoder:
    """Build an encoder from a tokenizer's JSON definition, with truncation and padding disabled.

    Text is encoded word by word if the tokenizer splits on whitespace, discards it, and separates
    periods and commas from words. Otherwise each text is encoded as a whole.
    """
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenize = make_threaded_tokenizer(tokenizer, threads)
    if not _splits_into_words(tokenizer):
        return WordEncoder(tokenize, separators=b"")
    fast_tokenize = partial(
        _tokenize_words, tokenizer, _build_letter_map(tokenizer), tokenize
    )
    return WordEncoder(fast_tokenize, b" \n", _PUNCTUATION.encode())


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalize and pre-tokenize text into the pieces passed to the tokenizer's model."""
    text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]


def _splits_into_words(tokenizer: Tokenizer) -> bool:
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    delimiters = set(string.whitespace + _PUNCTUATION)
    if not tokenizer.pre_tokenizer or any(
        t.isalpha() or delimiters & set(t) for t in added_tokens
    ):
        return False
    words = ["to", ",", " get", ".", "\nher", " ", "\n", "  1", " 2", " .", " .", " "]
    per_word_pieces = chain.from_iterable(
        _pre_tokenize(tokenizer, word.strip()) for word in words
    )
    return _pre_tokenize(tokenizer, "".join(words)) == [*per_word_pieces]


def _build_letter_map(tokenizer: Tokenizer) -> dict[str, str]:
    """Map each Latin letter to its normalized, pre-tokenized form, if position-independent."""
    spellings = {}
    a = "".join(_pre_tokenize(tokenizer, "a"))
    for letter in _LATIN_LETTERS:
        mapped = "".join(_pre_tokenize(tokenizer, letter))
        if _pre_tokenize(tokenizer, f"{letter}a{letter}{letter}") == [
            f"{mapped}{a}{mapped}{mapped}"
        ]:
            spellings[letter] = mapped
    return spellings


def _tokenize_words(
    tokenizer: Tokenizer,
    spellings: dict[str, str],
    tokenize: Tokenize,
    words: list[str],
) -> list[list[int]]:
    """Tokenize words, calling the model directly when every letter is in ``spellings``.

    This fast path costs a third of a full encoding. Other words fall back to ``tokenize``.
    """
    table = str.maketrans(spellings)
    is_mappable = frozenset(spellings).issuperset
    words = [word.lstrip(" \n") for word in words]
    mask = [*map(is_mappable, words)]
    model_tokenize = tokenizer.model.tokenize
    fallback = iter(
        tokenize([word for word, fast in zip(words, mask, strict=True) if not fast])
    )
    return [
        (
            [token.id for token in model_tokenize(word.translate(table))]
            if fast
            else next(fallback)
        )
        for word, fast in zip(words, mask, strict=True)
    ]
