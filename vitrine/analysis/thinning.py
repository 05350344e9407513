"""Price history downsampling that keeps every price recoverable to within 2%."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.observations import TIME_ORDER, observed_price, price_series
from vitrine.operators.series import Series, lead_measure, lag_measure
from vitrine.operators.slicing import SLICE

# Prices are quantized into log-scale cells, and a row is kept when it is more than _MAX_CELL_OFFSET
# cells away from the last kept row. A dropped price is therefore off by less than 1.9%, and a kept
# one has changed by more than 1.1%.
_CELL_WIDTH = 0.006
_MAX_CELL_OFFSET = 2
_ENTRY_STATES = range(-_MAX_CELL_OFFSET, _MAX_CELL_OFFSET + 1)


def downsample_prices(observations: DataFrame) -> DataFrame:
    """Keep each link's first and last rows, and those whose price change exceeds the threshold.

    Whether a row is kept depends on the last kept row, which would normally require a sequential
    scan of the whole link. However, the last kept row is always within ``_MAX_CELL_OFFSET`` cells
    of the previous row, so a slice has only five possible entry states. All five are evaluated in
    one pass, and the actual state is resolved afterwards.
    """
    cell = F.floor(F.ln("cents") / _CELL_WIDTH)
    series = price_series(observations).transform(
        lambda df: df.withColumn("cell", cell)
    )
    is_last = F.isnull("next_id")
    cell_changes = series.scan(
        previous_cell=lag_measure("cell"), next_id=lead_measure("id")
    ).where(~F.col("cell").eqNullSafe(F.col("previous_cell")) | is_last)
    scanned = cell_changes.transform(lambda df: _scan_slices(df, series))
    if series.cuts:
        resolved_df = _resolve_entry_states(scanned.settled())
    else:
        resolved_df = scanned.rows.withColumn("entry", F.lit(0))
    return resolved_df.where(_is_kept_for_state(F.col("entry")) | is_last).select(
        "id", "link", *observed_price()
    )


def _is_kept_for_state(entry_state: Column) -> Column:
    return F.bit_get("kept", entry_state) == 1


def _scan_slices(df: DataFrame, series: Series) -> DataFrame:
    """Add ``kept``, a bitmask of the slice entry states under which the row is kept."""

    @F.arrow_udf("int")
    def compute_keep_masks(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        states = np.arange(len(_ENTRY_STATES))
        for cell_deltas, is_slice_start in batches:
            keep_masks, states = _scan_batch(
                cell_deltas.to_numpy(),
                is_slice_start.to_numpy(zero_copy_only=False),
                states,
            )
            yield pa.array(keep_masks, pa.int32())

    cell_delta = F.coalesce(
        F.col("cell") - F.col("previous_cell"), F.lit(2 * _MAX_CELL_OFFSET + 1)
    )
    sorted_df = df.withColumn("opens", F.row_number().over(series.slice_window) == 1)
    sorted_df = sorted_df.sortWithinPartitions(*series.slice_keys, *TIME_ORDER)
    # The UDF depends on earlier rows. Mark it nondeterministic to block filter pushdown and
    # preserve the sort.
    return sorted_df.withColumn(
        "kept", compute_keep_masks.asNondeterministic()(cell_delta, "opens")
    )


def _scan_batch(
    cell_deltas: np.ndarray, is_slice_start: np.ndarray, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's ``kept`` bitmasks and the final state reached from each entry state.

    A state encodes the cell offset to the last kept row, and each row is a transition function
    over the five states. A prefix scan composes the transitions with a doubling stride, so the
    whole batch takes only a few vectorized operations.
    """
    offsets = np.array(_ENTRY_STATES) - cell_deltas[:, None]
    is_kept = np.abs(offsets) > _MAX_CELL_OFFSET
    identity = np.arange(len(_ENTRY_STATES))
    transitions = np.where(is_kept, 0, offsets) + _MAX_CELL_OFFSET
    prior_states = np.where(
        is_slice_start[:, None], identity, np.vstack([states, transitions[:-1]])
    )
    indices = np.arange(len(cell_deltas))
    slice_positions = indices - np.maximum.accumulate(indices * is_slice_start)
    stride = 1
    while len(indices := indices[slice_positions[indices] >= stride]):
        prior_states[indices] = np.take_along_axis(
            prior_states[indices], prior_states[indices - stride], axis=1
        )
        stride *= 2
    return (
        np.take_along_axis(is_kept, prior_states, axis=1) @ (1 << identity),
        transitions[-1, prior_states[-1]],
    )


def _resolve_entry_states(scanned: Series) -> DataFrame:
    """For each split link, derive every slice's entry state from the last kept cell before it."""

    def propagate_states(slices_pdf: pd.DataFrame) -> pd.DataFrame:
        slices_pdf = slices_pdf.sort_values(SLICE)
        last_kept_cell, entry_states = None, []
        for previous_cell, exit_cells in zip(slices_pdf["before"], slices_pdf["exits"]):
            entry_states.append(
                0
                if last_kept_cell is None
                else _ENTRY_STATES.index(last_kept_cell - previous_cell)
            )
            last_kept_cell = (
                last_kept_cell
                if pd.isna(exit_cells[entry_states[-1]])
                else exit_cells[entry_states[-1]]
            )
        return slices_pdf[["link", SLICE]].assign(entry=entry_states)

    sort_key = F.struct(*TIME_ORDER)
    exit_cell_exprs = [
        F.max_by("cell", F.when(_is_kept_for_state(F.lit(state)), sort_key))
        for state in range(len(_ENTRY_STATES))
    ]
    entry_states_df = (
        scanned.rows.where(scanned.cuts.in_cut_group())
        .groupBy("link", SLICE)
        .agg(
            F.min_by("previous_cell", sort_key).alias("before"),
            F.array(*exit_cell_exprs).alias("exits"),
        )
        .groupBy("link")
        .applyInPandas(propagate_states, f"link string, {SLICE} int, entry int")
    )
    # Safe to broadcast: one row per slice of a split link, and the number of splits is bounded.
    return scanned.rows.join(
        F.broadcast(entry_states_df), ["link", SLICE], "left"
    ).fillna({"entry": 0})
