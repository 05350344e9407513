"""Task-local verification of candidate pairs within tiles of documents.

Rows must be sorted by ``tile`` and ``side``. Side -1 rows are paired with side 1 rows, and side 0
rows with each other. A pair is skipped if both rows share a ``group``, or if they collide in a band
before the tile's ``band``, since a tile of that earlier band already covers the pair.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from vitrine.llm.arrays import (
    bounded_slices,
    from_binary_array,
    concat_ranges,
    mark_run_starts,
)
from vitrine.llm.minhash import MinHash

_MAX_PAIRS_PER_CHUNK = 1 << 15

Batches = Iterator[pa.RecordBatch]


def plausible_rows(minhash: MinHash, columns: list[str], batches: Batches) -> Batches:
    """Yield ``columns`` for rows in at least one pair that passes the Bayesian filter."""
    for batch in _align_batches_to_tiles(batches):
        is_candidate = np.zeros(len(batch), bool)
        for pairs in _iter_filtered_pairs(minhash, batch):
            is_candidate[pairs] = True
        yield batch.select(columns).filter(is_candidate)


def confirmed_links(minhash: MinHash, batches: Batches) -> Batches:
    """Yield edges ``(a, b)`` between groups, verified against the full shingle sets.

    Linked groups are merged immediately to avoid redundant comparisons.
    """
    for batch in _align_batches_to_tiles(batches):
        shingles = from_binary_array(batch["shingles"], np.uint64)
        tile_ends = _tile_end_offsets(batch)
        group = batch["group"].to_numpy().copy()
        edges = []
        for left_rows, right_rows in _iter_filtered_pairs(minhash, batch):
            run_starts = np.flatnonzero(mark_run_starts(left_rows))
            for row, candidates in zip(
                left_rows[run_starts], np.split(right_rows, run_starts[1:])
            ):
                candidates = candidates[group[candidates] != group[row]]
                tail_groups = group[row : tile_ends[row]]
                for linked_group in set(
                    group[candidates[minhash.are_linked(*shingles, row, candidates)]]
                ):
                    edges.append((group[row], linked_group))
                    tail_groups[tail_groups == linked_group] = group[row]
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
        )


def _align_batches_to_tiles(batches: Batches) -> Batches:
    """Rebatch rows so that no tile spans two batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        tiles = combined["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending


def _tile_end_offsets(batch: pa.RecordBatch) -> np.ndarray:
    tiles = batch["tile"].to_numpy()
    return np.searchsorted(tiles, tiles, "right")


def _iter_filtered_pairs(
    minhash: MinHash, batch: pa.RecordBatch
) -> Iterator[np.ndarray]:
    """Yield the left and right row indices of pairs that pass the filters, in bounded chunks."""
    side, group, band, sizes = (
        batch[x].to_numpy() for x in ("side", "group", "band", "n_shingles")
    )
    signatures = minhash.signature_rows(batch["signature"])
    row = np.arange(len(batch))
    stop = _tile_end_offsets(batch)
    tile_side_key = 3 * stop + side
    start = np.where(
        side == 0, row + 1, np.searchsorted(tile_side_key, tile_side_key, "right")
    )
    n_pairs = stop - start
    for chunk in bounded_slices(n_pairs, _MAX_PAIRS_PER_CHUNK):
        a = np.repeat(row[chunk], n_pairs[chunk])
        b = concat_ranges(start[chunk], n_pairs[chunk])
        pairs = np.array([a, b]).compress(group[a] != group[b], axis=1)
        a, b = pairs = pairs[:, minhash.survivors(sizes, signatures, *pairs)]
        yield pairs[
            :, minhash.first_shared_band(signatures[a], signatures[b]) >= band[a]
        ]
