"""FM-index over the symbols of one shard, with batched queries (Ferragina and Manzini, 2000)."""

import numpy as np

from vitrine.llm.arrays import sizes_to_offsets, mark_run_starts


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 + -len(packed) % 8)).view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - self._ones_before[-1]

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return (self._words[places >> 6] >> (places & 63).astype(np.uint64)) & 1 == 1

    def rank(self, places: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position in ``places``."""
        word_idx = places >> 6
        low_mask = (np.uint64(1) << (places & 63).astype(np.uint64)) - 1
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask
        )


class WaveletTree:
    """A wavelet tree stored as one bit vector per level, as in a wavelet matrix.

    It branches on the least significant bit first, so the leaves are sorted by symbol. A traversal
    therefore ends at the symbol's rank plus the number of smaller symbols.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for depth in range(int(symbols.max()).bit_length()):
            is_right = symbols & (1 << depth) != 0
            self._levels.append(BitVector(is_right))
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )

    def leaf_rank(
        self, places: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map the positions in ``places`` to leaf positions by following the bits of ``symbols``.

        ``symbols`` defaults to the symbols stored at those positions.
        """
        for depth, level in enumerate(self._levels):
            is_right = level[places] if symbols is None else symbols & (1 << depth) != 0
            n_ones = level.rank(places)
            places = np.where(is_right, level.n_zeros + n_ones, places - n_ones)
        return places


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes. The last symbol must be unique.

    Uses prefix doubling, with each pass sorting only the suffixes that are still tied.
    """
    size = len(symbols)
    order, tied = np.arange(size), np.arange(size)
    rank, prefix_len = symbols.astype(np.int64), 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] << 32 | rank[np.minimum(suffixes + prefix_len, size - 1)]
        sort_idx = np.argsort(keys)
        suffixes = suffixes[sort_idx]
        is_run_start = mark_run_starts(keys[sort_idx])
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied.compress(~(is_run_start & np.append(is_run_start[1:], True)))
        prefix_len *= 2
    return order


class FMIndex:
    """A phrase index over ``symbols``, which must be non-negative and end with a unique sentinel.

    Stores the Burrows-Wheeler transform as a wavelet tree and samples the suffix array at text
    positions that are multiples of ``sample_every``.
    """

    def __init__(self, symbols: np.ndarray, sample_every: int = 8):
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % sample_every == 0
        self._size = len(symbols)
        self._preceding = WaveletTree(symbols[suffixes - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes.compress(is_sampled)

    def search(
        self, phrases: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and match count for each ``phrases[start:start + length]``.

        A negative value represents a symbol that does not occur in the indexed text.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        missing_cumsum = sizes_to_offsets(phrases < 0)
        high[missing_cumsum[starts + lengths] > missing_cumsum[starts]] = 0
        for n_matched in range(lengths.max(initial=0)):
            active = np.flatnonzero((low < high) & (lengths > n_matched))
            symbols = phrases[starts[active] + lengths[active] - 1 - n_matched]
            low[active] = self._preceding.leaf_rank(low[active], symbols)
            high[active] = self._preceding.leaf_rank(high[active], symbols)
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by applying LF-mapping until a sampled row is reached."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            sampled = self._sampled[rows]
            positions[pending[sampled]] = (
                self._samples[self._sampled.rank(rows[sampled])] + steps
            )
            rows = self._preceding.leaf_rank(rows[~sampled])
            pending = pending[~sampled]
            steps += 1
        return positions
