"""Two-way fixed effects least squares: ``value = group effect + period effect``.

Supports any number of groups and periods. Demeaning within each group removes the group effects
and leaves one equation per period. The system matrix is a sum of terms, each a weighted set of
periods, and is never materialized: the conjugate gradient solver only multiplies it by vectors
with one entry per period.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.settings import MAX_BROADCAST_BYTES
from vitrine.sources.scratch import materialize, materialize_with_metrics, scratch_scope

# Groups confined to this many of the most frequent periods are aggregated into period pairs.
_BUSY_PERIODS = 512
# Terms up to this size are always solved on the driver; it fits all pairs of frequent periods.
_BUSY_BYTES = 8 * _BUSY_PERIODS**2
_TOLERANCE = 1e-13


@dataclass(frozen=True)
class _TermBatch:
    """A batch of terms, flattened to one entry per (term, period)."""

    period: np.ndarray
    term: np.ndarray
    starts: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Self:
        sizes = batch["places"].value_lengths().to_numpy()
        term = np.repeat(np.arange(len(batch)), sizes)
        weight = batch["weight"].to_numpy()[term]
        return cls(
            batch["places"].flatten().to_numpy(), term, np.cumsum(sizes) - sizes, weight
        )

    def deviations(self, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each entry's period index and its contribution to the matrix-vector product."""
        values = vector[self.period]
        means = np.bincount(self.term, values) / np.bincount(self.term)
        return self.period, self.weight * (values - means[self.term])

    def least_labels(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each entry's label and the minimum label in its term."""
        entry_labels = labels[self.period]
        return (
            entry_labels.astype(int),
            np.minimum.reduceat(entry_labels, self.starts)[self.term],
        )


@scratch_scope()
def period_effects(cells: DataFrame) -> pa.Table:
    """Estimate ``(period, n_groups, effect)`` from ``(group, period, value)``, sorted by period.

    Effects are relative to the first period, and null for periods not connected to it through
    shared groups. Periods must be integers and few enough to fit in one vector, like calendar weeks.
    """
    grouped_cells = cells.groupBy("group").agg(
        F.collect_list(F.struct("period", "value")).alias("cells"),
        F.avg("value").alias("mean"),
    )
    groups = materialize(grouped_cells.drop("group"))
    periods = (
        groups.select("mean", F.inline("cells"))
        .groupBy("period")
        .agg(
            F.count("*").alias("n_groups"),
            F.sum(F.col("value") - F.col("mean")).alias("target"),
        )
        .toArrow()
        .sort_by("period")
    )
    period_ids, n_groups, rhs = (column.to_numpy() for column in periods.columns)
    top_periods = np.argsort(-n_groups, kind="stable")[:_BUSY_PERIODS]
    aggregate = _make_term_aggregator(
        groups.where(F.size("cells") > 1).select("cells.period"),
        period_ids,
        top_periods,
    )
    is_connected = _find_connected_components(aggregate, len(period_ids)) == 0
    matvec = partial(
        aggregate, _TermBatch.deviations, np.add, np.zeros(len(period_ids))
    )
    effects = _conjugate_gradients(matvec, rhs, n_groups, is_connected)
    effect = pa.array(effects - effects[:1], mask=~is_connected)
    return periods.drop_columns("target").append_column("effect", effect)


def _make_term_aggregator(
    groups: DataFrame, names: np.ndarray, busy: np.ndarray
) -> Callable[..., np.ndarray]:
    """Build a function that applies all terms to a vector and reduces the results by sum or min.

    Terms whose measured size is small are collected to the driver once. Otherwise each call runs
    a Spark job.
    """
    terms = groups.mapInArrow(
        partial(_as_terms, names, busy), "places array<int>, weight double"
    )
    terms = terms.groupBy("places").agg(F.sum("weight").alias("weight"))
    terms, metrics = materialize_with_metrics(
        terms, bytes=F.sum(4 * F.size("places") + 8)
    )
    fits_on_driver = (metrics["bytes"] or 0) <= max(
        _BUSY_BYTES, MAX_BROADCAST_BYTES.read(terms.sparkSession)
    )
    local_terms = (
        [_TermBatch.of(batch) for batch in terms.toArrow().to_batches()]
        if fits_on_driver
        else None
    )

    def aggregate(
        mapper: Callable, reducer: np.ufunc, initial: np.ndarray, vector: np.ndarray
    ) -> np.ndarray:
        def reduce_batches(batches: Iterator[_TermBatch]) -> np.ndarray:
            result = initial.copy()
            for batch in batches:
                reducer.at(result, *mapper(batch, vector))
            return result

        def emit_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            result = reduce_batches(map(_TermBatch.of, batches))
            indices = np.flatnonzero(result != initial)
            yield pa.record_batch({"place": indices, "value": result[indices]})

        if fits_on_driver:
            return reduce_batches(local_terms)
        updates = terms.mapInArrow(emit_updates, "place long, value double").groupBy(
            "place"
        )
        indices, values = (
            updates.agg((F.sum if reducer is np.add else F.min)("value"))
            .toArrow()
            .columns
        )
        result = initial.copy()
        result[indices.to_numpy()] = values.to_numpy()
        return result

    return aggregate


def _as_terms(
    names: np.ndarray, busy: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert each group to a term of weight 1, or to equivalent period pairs of weight 2 / size.

    ``names`` holds the sorted period IDs, and ``busy`` the indices of the most frequent periods.
    """
    period_to_column = np.full(len(names), len(busy))
    period_to_column[busy] = np.arange(len(busy))
    pair_weights = np.zeros((len(busy), len(busy)))
    for batch in batches:
        sizes = batch["period"].value_lengths().to_numpy()
        indices = np.searchsorted(names, batch["period"].flatten().to_numpy())
        incidence = np.zeros((len(batch), len(busy) + 1), bool)
        incidence[
            np.repeat(np.arange(len(batch)), sizes), period_to_column[indices]
        ] = True
        has_rare_period = incidence[:, -1]
        frequent_incidence = incidence[~has_rare_period, :-1].astype(float)
        pair_weights += (
            2 * frequent_incidence / sizes[~has_rare_period, None]
        ).T @ frequent_incidence
        yield _build_term_batch(
            indices[np.repeat(has_rare_period, sizes)],
            sizes[has_rare_period],
            np.ones(has_rare_period.sum()),
        )
    pairs = np.argwhere(np.triu(pair_weights, 1))
    yield _build_term_batch(
        busy[pairs].ravel(), np.full(len(pairs), 2), pair_weights[tuple(pairs.T)]
    )


def _build_term_batch(
    places: np.ndarray, sizes: np.ndarray, weights: np.ndarray
) -> pa.RecordBatch:
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    period_lists = pa.ListArray.from_arrays(offsets, places.astype(np.int32))
    return pa.record_batch({"places": period_lists, "weight": weights})


def _find_connected_components(
    aggregate: Callable[..., np.ndarray], n_periods: int
) -> np.ndarray:
    """Label each period with the smallest period index in its connected component."""
    labels = np.arange(n_periods, dtype=float)
    while (
        (propagated := aggregate(_TermBatch.least_labels, np.minimum, labels, labels))
        != labels
    ).any():
        labels = propagated
        while ((compressed := labels[labels.astype(int)]) != labels).any():
            labels = compressed
    return labels


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    preconditioner: np.ndarray,
    is_connected: np.ndarray,
) -> np.ndarray:
    """Solve for the connected periods, fixing the most frequent one at zero."""
    is_free = is_connected & (
        np.arange(len(is_connected))
        != np.argmax(np.append(preconditioner * is_connected, 0))
    )
    solution = np.zeros(len(rhs))
    residual = rhs * is_free
    direction = residual / preconditioner
    error = initial_error = residual @ direction
    while error > _TOLERANCE**2 * initial_error:
        product = matvec(direction) * is_free
        step = error / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        error, previous_error = residual @ (residual / preconditioner), error
        direction = residual / preconditioner + direction * error / previous_error
    return solution
