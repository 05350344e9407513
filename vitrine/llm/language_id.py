"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent byte n-grams of lowercased words in descending frequency. The
out-of-place distance from a document to a language sums the rank differences over the n-grams in
the document's profile. An n-gram missing from the language profile costs the full profile size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.arrays import (
    sizes_to_offsets,
    from_binary_array,
    offsets_to_row_indices,
    concat_ranges,
    mark_run_starts,
)
from vitrine.llm.batches import sanitize_text, with_arrow_columns
from vitrine.llm.units import partial_counts
from vitrine.llm.words import NOT_ALPHABETIC, Words, byte_windows, pad_texts

UNDETERMINED = "und"
# Limits total profile size, since profiles are collected to the driver and sent to every task.
MAX_PROFILE_ENTRIES = 2_000_000

_LONGEST_NGRAM = 4
_NGRAM_BITS = 8 * _LONGEST_NGRAM
_CHUNK_BYTES = 128 << 10
_RANKING_SALTS = 256


@dataclass(frozen=True)
class LanguageProfiles:
    """The profiles of all ``languages``, stored as one list of entries sorted by n-gram."""

    languages: list[str]
    ngrams: np.ndarray
    bounds: np.ndarray
    language_of: np.ndarray
    rank_of: np.ndarray
    size: int
    document_size: int

    def distances(self, texts: pa.Array) -> np.ndarray:
        """Return each text's distance to each language, normalized by the maximum possible."""
        doc_idx, ngram, rank = _build_document_profiles(texts, self.document_size)
        pos = np.searchsorted(self.ngrams, ngram)
        matched = np.flatnonzero(np.append(self.ngrams, 0)[pos] == ngram)
        n_entries = np.diff(self.bounds)[pos[matched]]
        lang_entry = concat_ranges(self.bounds[pos[matched]], n_entries)
        doc_entry = np.repeat(matched, n_entries)
        shape = len(texts), len(self.languages)
        similarity = np.bincount(
            doc_idx[doc_entry] * shape[1] + self.language_of[lang_entry],
            weights=self.size - np.abs(rank[doc_entry] - self.rank_of[lang_entry]),
            minlength=shape[0] * shape[1],
        )
        max_distance = self.size * np.maximum(
            np.bincount(doc_idx, minlength=len(texts)), 1
        )
        return 1 - similarity.reshape(shape) / max_distance[:, None]

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's nearest language and relative margin (0 to 1) over the runner-up."""
        distances = np.column_stack([self.distances(texts), np.ones((len(texts), 2))])
        nearest, second_nearest = np.partition(distances, 1, axis=1).T[:2]
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        lang_idx = np.where(has_letter, distances.argmin(axis=1), len(self.languages))
        margin = (second_nearest - nearest) / np.maximum(second_nearest, 1e-12)
        return (
            pa.array([*self.languages, UNDETERMINED]).take(lang_idx),
            margin * has_letter,
        )


def learn_profiles(
    examples: DataFrame, size: int = 3000, document_size: int = 400
) -> LanguageProfiles:
    """Train profiles of the top ``size`` n-grams on ``(text, lang)`` rows with a non-null ``lang``.

    Frequency ties are broken by n-gram bytes. Duplicate rows are each counted. A language gets no
    profile if none of its texts contains a letter.
    """
    labelled = examples.select(F.col("lang").cast("string").alias("label"), "text")
    counts = partial_counts(labelled, "long", _extract_ngrams, 4 * _CHUNK_BYTES)
    top_ngrams = counts.groupBy("label", "unit").agg(F.sum("n").alias("n"))
    # Rank within salted partitions first to limit the rows sent to each language's single task.
    for keys in (
        ["label", F.pmod(F.xxhash64("unit"), F.lit(_RANKING_SALTS))],
        ["label"],
    ):
        rank = (
            F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("n"), "unit"))
            - 1
        )
        top_ngrams = top_ngrams.withColumn("rank", rank).where(F.col("rank") < size)
    entries = top_ngrams.limit(MAX_PROFILE_ENTRIES + 1).toArrow().sort_by("unit")
    if len(entries) > MAX_PROFILE_ENTRIES:
        raise ValueError(
            f"the profiles need over {MAX_PROFILE_ENTRIES} entries: lower size"
        )
    languages = entries["label"].unique().sort()
    ngrams, n_entries = np.unique(entries["unit"].to_numpy(), return_counts=True)
    return LanguageProfiles(
        languages=languages.to_pylist(),
        ngrams=ngrams,
        bounds=sizes_to_offsets(n_entries),
        language_of=pc.index_in(entries["label"], languages).to_numpy(),
        rank_of=entries["rank"].to_numpy(),
        size=size,
        document_size=min(document_size, size),
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score``, computed from each row's full ``text``.

    The score is the nearest language's relative margin, from 0 to 1. Ties score 0 and resolve to
    the first language by name. Texts that are null or contain no letters get ``und`` with score 0,
    as do all texts if ``profiles`` is empty. Duplicate rows get identical results, and empty input
    produces empty output. No shuffle is required.
    """
    schema = "lang_pred string, score double"
    text = sanitize_text("text")
    return with_arrow_columns(
        docs, schema, profiles.predict, text, chunk_bytes=_CHUNK_BYTES
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    wanted: Sequence[str] | None = None,
    min_score: float = 0.05,
) -> DataFrame:
    """Return the unmodified rows identified as a ``wanted`` language with at least ``min_score``.

    ``wanted`` defaults to all languages in ``profiles``. If it is None and ``profiles`` is empty,
    only texts without letters are dropped.
    """
    if wanted is None and not profiles.languages:
        return docs.where(sanitize_text("text").rlike(r"\pL"))
    predictions = identify_languages(
        docs.select("text", F.struct("*").alias("row")), profiles
    )
    is_wanted = F.col("lang_pred").isin(
        *(profiles.languages if wanted is None else wanted)
    )
    return predictions.where(is_wanted & (F.col("score") >= min_score)).select("row.*")


def _ngrams_by_length(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the n-grams of each length as packed integers, with the text index in the high bits."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM]+", " "
    )
    words = Words.of(normalized, NOT_ALPHABETIC)
    padded = pad_texts(words.joined(), b" ", b" " + bytes(_LONGEST_NGRAM))
    data, offsets = from_binary_array(pc.if_else(words.counts > 0, padded, b""))
    windows = byte_windows(data).astype(np.int64)
    doc_bits = offsets_to_row_indices(offsets) << _NGRAM_BITS
    is_text = data != 0
    for length in range(1, _LONGEST_NGRAM + 1):
        is_complete = is_text & np.roll(is_text, 1 - length)
        yield (windows & ((1 << 8 * length) - 1) | doc_bits)[is_complete]


def _extract_ngrams(texts: pa.Array) -> pa.Array:
    return pa.array(
        np.concatenate(list(_ngrams_by_length(texts))) & ((1 << _NGRAM_BITS) - 1)
    )


def _build_document_profiles(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(text index, n-gram, rank)`` for the ``size`` most frequent n-grams of each text."""
    keys, counts = [], []
    for ngrams in _ngrams_by_length(texts):
        ngrams.sort()
        run_starts = np.flatnonzero(mark_run_starts(ngrams))
        keys.append(ngrams[run_starts])
        counts.append(np.diff(run_starts, append=len(ngrams)))
    keys = np.concatenate(keys)
    counts = np.concatenate(counts)
    # Use a packed integer key so one sort orders by text, then descending count, then n-gram.
    max_count = counts.max(initial=0)
    index_bits = len(keys).bit_length()
    sort_key = (keys >> _NGRAM_BITS) * max_count + (max_count - counts)
    ranked = keys[
        np.sort(sort_key << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)
    ]
    offsets = np.searchsorted(ranked >> _NGRAM_BITS, np.arange(len(texts) + 1))
    profile_sizes = np.minimum(np.diff(offsets), size)
    top = ranked[concat_ranges(offsets[:-1], profile_sizes)]
    return (
        top >> _NGRAM_BITS,
        top & ((1 << _NGRAM_BITS) - 1),
        concat_ranges(0, profile_sizes),
    )
