"""Surface-level text features that separate prose from junk in any alphabetic language."""

import string

import numpy as np
import pyarrow as pa

from vitrine.llm.arrays import (
    distinct_in_rows,
    from_binary_array,
    offsets_to_row_indices,
    reduce_rows,
)
from vitrine.llm.words import Words, shingle_hashes

# Byte classes whose proportions are features. Other bytes are lowercase letters or non-ASCII.
_BYTE_KINDS = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".",
    ",;:",
    "!?",
    "\"'()-/@_",
    "#$%&*+<=>[\\]^`{|}~",
)
_BYTE_KIND_TABLE = bytes(
    next((kind for kind, chars in enumerate(_BYTE_KINDS, 1) if chr(code) in chars), 0)
    for code in range(256)
)
# Inclusive upper bound, in bytes, of each word-length bucket except the last.
_WORD_LENGTHS = (1, 3, 6, 10, 20)
N_FEATURES = len(_BYTE_KINDS) + len(_WORD_LENGTHS) + 7


def surface_features(texts: pa.Array) -> np.ndarray:
    """Return ``N_FEATURES`` values per text: byte-class, word-length and repetition ratios."""
    raw, byte_offsets = from_binary_array(texts)
    byte_classes = np.frombuffer(raw.tobytes().translate(_BYTE_KIND_TABLE), np.uint8)
    words = Words.of(texts)
    hashes = words.hashes()
    n_words = np.maximum(words.counts, 1)
    length_buckets = np.searchsorted(_WORD_LENGTHS, words.ends - words.starts)
    _, frequencies, distinct_offsets = distinct_in_rows(hashes, words.bounds)
    trigrams, trigram_offsets = shingle_hashes(hashes, words.bounds, 3)
    repeats_previous = hashes == np.roll(hashes, 1)
    repeats_previous[words.bounds[words.bounds < len(hashes)]] = False
    repeat_counts = [
        words.counts - np.diff(distinct_offsets),
        reduce_rows(np.maximum, frequencies - 1, distinct_offsets),
        reduce_rows(np.add, repeats_previous, words.bounds),
        np.diff(trigram_offsets)
        - np.diff(distinct_in_rows(trigrams, trigram_offsets)[2]),
    ]
    proportions = np.column_stack(
        [
            _class_proportions(byte_classes, byte_offsets, len(_BYTE_KINDS) + 1),
            _class_proportions(length_buckets, words.bounds, len(_WORD_LENGTHS) + 1),
            np.transpose(repeat_counts) / n_words[:, None],
            1 / (words.counts + 1),
        ]
    )
    # The square root spreads out small proportions, where most of the variation is.
    return np.sqrt(proportions).astype(np.float32)


def _class_proportions(
    classes: np.ndarray, offsets: np.ndarray, n_classes: int
) -> np.ndarray:
    n_rows = len(offsets) - 1
    counts = np.bincount(
        offsets_to_row_indices(offsets) * n_classes + classes,
        minlength=n_rows * n_classes,
    )
    return counts.reshape(n_rows, n_classes) / np.maximum(np.diff(offsets), 1)[:, None]
