"""Vectorized word tokenization that avoids allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rimecast.llm.arrays import as_bytes, binary_array, lengths_to_offsets

SPACE = 0x20


def _build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a translation table that lowercases A-Z and maps separators to spaces."""
    separator_set = set(separators)
    return bytes(
        SPACE if byte in separator_set else byte for byte in range(256)
    ).lower()


# Translation tables that define word separators. Non-ASCII bytes are always part of a word.
SPLIT_ON_WHITESPACE = _build_translation_table(b" \t\n\v\f\r")
SPLIT_ON_PUNCTUATION = _build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)
SPLIT_ON_NON_LETTERS = _build_translation_table(
    byte for byte in range(128) if not chr(byte).isalpha()
)


class Words(NamedTuple):
    """A batch of tokenized texts. Each word in ``data`` is followed by one space, so any n-gram is a slice."""

    data: bytes
    word_offsets: np.ndarray
    text_offsets: np.ndarray

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words as (indices, vocabulary). Vocabulary entries keep their trailing space."""
        encoded = binary_array(self.data, self.word_offsets).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Split each text into words, lowercasing A-Z. Null texts produce no words."""
    raw = as_bytes(texts)
    data = np.frombuffer(b" ".join([*raw, b""]).translate(translation_table), np.uint8)
    in_word = data != SPACE
    prev_in_word = np.roll(in_word, 1)
    text_offsets = np.searchsorted(
        np.flatnonzero(in_word & ~prev_in_word),
        lengths_to_offsets([len(text) + 1 for text in raw]),
    )
    data = data[in_word | prev_in_word]
    return Words(
        data.tobytes(), np.append(0, np.flatnonzero(data == SPACE) + 1), text_offsets
    )
