"""Shingle sets, MinHash signatures and sequential Bayesian pruning of candidate pairs."""

from dataclasses import dataclass
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa

from vitrine.llm.arrays import (
    matrix_to_binary_array,
    sizes_to_offsets,
    distinct_in_rows,
    from_binary_array,
    mix64,
    concat_ranges,
    reduce_rows,
)
from vitrine.llm.words import Words, shingle_hashes

# A signature stores the lowest 16 bits of each minimum hash value.
VALUE_BYTES = 2


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent``. Pairs that match on a band of ``band_width`` of their
    ``n_hashes`` values are candidates. Their signatures are compared ``batch_size`` values at a
    time, and a candidate is pruned once its posterior probability of meeting the threshold falls
    below ``miss_probability`` (BayesLSH-Lite; Satuluri and Parthasarathy, 2012).
    """

    percent: int = 75
    shingle_words: int = 5
    n_hashes: int = 256
    band_width: int = 5
    batch_size: int = 32
    miss_probability: float = 1e-6

    def __post_init__(self):
        if not 0 < self.percent < 100:
            raise ValueError(
                "the similarity must lie strictly between 0 and 100 percent"
            )

    @property
    def n_bands(self) -> int:
        return self.n_hashes // self.band_width

    def least_matches(self) -> dict[int, int]:
        """Map each number of compared hash values to the minimum matches needed to avoid pruning.

        Under a uniform prior, ``m`` matches out of ``n`` give a Beta(m + 1, n - m + 1) posterior on
        the similarity. Its mass above the threshold ``t`` is the Binomial(n + 1, t) CDF at ``m``.
        """
        t, min_matches = self.percent / 100, {}
        for n in [
            *range(self.batch_size, self.n_hashes, self.batch_size),
            self.n_hashes,
        ]:
            posterior = 0.0
            for m in range(n + 1):
                log_binom_coeff = lgamma(n + 2) - lgamma(m + 1) - lgamma(n + 2 - m)
                posterior += exp(
                    log_binom_coeff + m * log(t) + (n + 1 - m) * log(1 - t)
                )
                if posterior >= self.miss_probability:
                    break
            min_matches[n] = m
        return min_matches

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, and the row offsets."""
        words = Words.of(texts)
        shingles = shingle_hashes(words.hashes(), words.bounds, self.shingle_words)
        hashes, _, offsets = distinct_in_rows(*shingles)
        return hashes, offsets

    def sketch(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Return the size, 128-bit fingerprint and MinHash signature of each text's shingle set."""
        hashes, offsets = self.shingle_sets(texts)
        sums = [
            reduce_rows(np.add, values, offsets) for values in (hashes, mix64(hashes))
        ]
        return (
            np.diff(offsets),
            matrix_to_binary_array(np.column_stack(sums)),
            self.signatures(hashes, offsets),
        )

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
        """Compute each set's MinHash signature with ``n_hashes`` odd multipliers modulo 2 ** 32."""
        nonempty = np.flatnonzero(np.diff(offsets))
        starts = offsets[nonempty]
        hashes32 = (hashes >> 32).astype(np.uint32)
        coeffs = (
            mix64(np.arange(1, self.n_hashes + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        minima = np.zeros((len(offsets) - 1, self.n_hashes), np.uint16)
        minima[nonempty] = np.transpose(
            [np.minimum.reduceat(hashes32 * a, starts) for a in coeffs]
        )
        return matrix_to_binary_array(minima)

    def signature_rows(self, signatures: pa.Array) -> np.ndarray:
        return from_binary_array(signatures, np.uint16)[0].reshape(-1, self.n_hashes)

    def survivors(
        self,
        sizes: np.ndarray,
        signatures: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Return indices of the ``(left, right)`` pairs that pass the size and BayesLSH filters."""
        pair_sizes = sizes[left], sizes[right]
        active = np.flatnonzero(
            100 * np.minimum(*pair_sizes) >= self.percent * np.maximum(*pair_sizes)
        )
        matches = np.zeros(len(active), np.int64)
        batch_start = 0
        for batch_end, min_matches in self.least_matches().items():
            batch = signatures[:, batch_start:batch_end]
            matches += np.count_nonzero(
                batch[left[active]] == batch[right[active]], axis=1
            )
            passed = matches >= min_matches
            active = active[passed]
            matches = matches[passed]
            batch_start = batch_end
        return active

    def first_shared_band(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index of the first matching band for each pair of signatures."""
        equal = (left == right)[:, : self.n_bands * self.band_width]
        return (
            equal.reshape(-1, self.n_bands, self.band_width).all(axis=2).argmax(axis=1)
        )

    def are_linked(
        self, hashes: np.ndarray, offsets: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return whether each candidate's exact Jaccard similarity to ``row`` meets the threshold.

        The shingle set of ``row`` must not be empty.
        """
        query = hashes[offsets[row] : offsets[row + 1]]
        sizes = offsets[candidates + 1] - offsets[candidates]
        candidate_hashes = hashes[concat_ranges(offsets[candidates], sizes)]
        is_shared = (
            query.take(np.searchsorted(query, candidate_hashes), mode="clip")
            == candidate_hashes
        )
        intersection_sizes = reduce_rows(np.add, is_shared, sizes_to_offsets(sizes))
        return 100 * intersection_sizes >= self.percent * (
            len(query) + sizes - intersection_sizes
        )
