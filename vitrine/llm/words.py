"""Vectorized word tokenization for batches of UTF-8 texts, with no per-word Python overhead."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vitrine.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    from_binary_array,
    mix64,
    concat_ranges,
    reduce_rows,
)

# Sets of word separator bytes. Non-ASCII bytes are always part of a word.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
NOT_ALPHABETIC = bytes(code for code in range(128) if not chr(code).isalpha())

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def byte_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte sliding window at each position as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def pad_texts(texts: pa.Array, prefix: bytes, suffix: bytes) -> pa.BinaryArray:
    return pc.binary_join_element_wise(prefix, texts.cast(pa.binary()), suffix, b"")


@dataclass(frozen=True)
class Words:
    """The ASCII-lowercased words of a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at byte ``text_starts[t]`` and has
    the words from ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    data: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> Self:
        raw, text_starts = from_binary_array(texts)
        lowered = raw.tobytes().lower()
        word_byte_table = bytes(code not in separators for code in range(256))
        in_word = np.frombuffer(lowered.translate(word_byte_table), bool)
        continues_word = np.zeros(len(raw) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_starts] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        bounds = np.searchsorted(starts, text_starts)
        return cls(
            np.frombuffer(lowered, np.uint8), in_word, starts, ends, text_starts, bounds
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def spellings(self) -> pa.BinaryArray:
        return to_binary_array(
            self.data.compress(self.in_word), sizes_to_offsets(self.ends - self.starts)
        )

    def joined(self) -> pa.BinaryArray:
        """Return each text's words joined by single spaces."""
        return pc.binary_join(
            to_list_array(self.spellings(), self.bounds), pa.scalar(b" ")
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, stable across processes."""
        n_blocks = (self.ends - self.starts + 7) // 8
        block_starts = np.repeat(self.starts, n_blocks) + 8 * concat_ranges(0, n_blocks)
        remaining = (np.repeat(self.ends, n_blocks) - block_starts).astype(np.uint64)
        blocks = byte_windows(self.data)[block_starts] << (
            64 - 8 * np.minimum(remaining, 8)
        )
        block_hashes = mix64(mix64(blocks) + remaining * _GOLDEN_RATIO)
        return reduce_rows(np.add, block_hashes, sizes_to_offsets(n_blocks))


def shingle_hashes(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every shingle of ``width`` words, and return the hashes with their per-text offsets.

    A non-empty text with fewer than ``width`` words produces a single shingle.
    """
    counts = np.diff(offsets)
    starts = sizes_to_offsets(counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], counts)] = hashes
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        rolling_hashes *= _GOLDEN_RATIO
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    n_shingles = np.maximum(counts - width + 1, counts > 0)
    return mix64(
        rolling_hashes[concat_ranges(starts[:-1], n_shingles)]
    ), sizes_to_offsets(n_shingles)
