"""Skew-tolerant window functions over ordered groups of any size.

A regular window processes each group in a single task. A ``Series`` splits large groups into
slices, evaluates the window per slice, and merges in one summary row from each of the other slices.
All rows are shuffled once, as usual. If no group needs splitting, it uses a regular window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vitrine.functions.columns import ColumnOrName, col, alias_columns
from vitrine.functions.folds import MergeableAggregate, max_aggregate, total
from vitrine.operators.slicing import (
    GROUP,
    SLICE,
    SliceBoundaries,
    Transform,
    unchanged,
)
from vitrine.sources.scratch import materialize

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into steps so it can be computed per slice and merged."""

    within_slice: Callable[[WindowSpec], Column]
    summarise_slice: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]
    backwards: bool = False


def _offset_measure(
    value_col: Column, offset_fn: Callable, boundary_fn: Callable
) -> WindowMeasure:
    return WindowMeasure(
        within_slice=lambda window: offset_fn(value_col).over(window),
        summarise_slice=lambda order: boundary_fn(value_col, order),
        across_slices=lambda summary, window: offset_fn(summary).over(window),
        merge=F.coalesce,
    )


def lag_measure(value_col: ColumnOrName) -> WindowMeasure:
    """Get the previous row's value (null in a group's first row). Values must be non-null."""
    return _offset_measure(col(value_col), F.lag, F.max_by)


def lead_measure(value_col: ColumnOrName) -> WindowMeasure:
    """Get the next row's value (null in a group's last row). Values must be non-null."""
    return _offset_measure(col(value_col), F.lead, F.min_by)


def _cumulative_measure(
    fold: MergeableAggregate, row_frame_end: int, slice_frame_end: int, merge: Callable
) -> WindowMeasure:
    def aggregate_frame(
        value_col: Column, window: WindowSpec, frame_end: int
    ) -> Column:
        return fold.aggregate(value_col).over(window.rowsBetween(_START, frame_end))

    return WindowMeasure(
        within_slice=lambda window: aggregate_frame(fold.value, window, row_frame_end),
        summarise_slice=lambda order: fold.aggregate(fold.value),
        across_slices=lambda summary, window: aggregate_frame(
            summary, window, slice_frame_end
        ),
        merge=merge,
    )


def running(fold: MergeableAggregate) -> WindowMeasure:
    """Aggregate over the current row and all preceding rows."""
    return _cumulative_measure(fold, 0, -1, fold.merge)


def before(fold: MergeableAggregate) -> WindowMeasure:
    """Aggregate over all preceding rows, excluding the current row."""
    return _cumulative_measure(fold, -1, -1, fold.merge)


def reverse_cumulative(fold: MergeableAggregate) -> WindowMeasure:
    """Aggregate over the current row and all following rows.

    Rows are sorted in reverse because Spark evaluates a shrinking frame in quadratic time.
    """
    return replace(running(fold), backwards=True)


def over_group(fold: MergeableAggregate) -> WindowMeasure:
    """Aggregate over the entire group."""
    return _cumulative_measure(
        fold,
        _END,
        _END,
        lambda slice_value, group_value: F.coalesce(group_value, slice_value),
    )


def _window(
    partition_cols: Sequence[str], order: Sequence[str], descending: bool = False
) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy(
        *map(F.desc if descending else F.asc, order)
    )


@dataclass(frozen=True)
class Series:
    """Rows grouped by key and strictly ordered within each group. Keys must not be null."""

    rows: DataFrame
    cuts: SliceBoundaries

    @classmethod
    def over(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        prepare: Transform = unchanged,
    ) -> Self:
        """Build a series from ``prepare(df)``, preparing only a sample to find slice boundaries."""
        boundaries = SliceBoundaries.find(df, keys, order, prepare)
        return cls(boundaries.apply(prepare(df)), boundaries)

    @classmethod
    def of_short_groups(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Self:
        """Build an unsliced series for groups known to be small, such as one row per week."""
        return cls(df, SliceBoundaries(keys, order))

    @property
    def slice_keys(self) -> list[str]:
        """The columns that identify a slice."""
        return [GROUP, SLICE, *self.cuts.keys] if self.cuts else list(self.cuts.keys)

    @property
    def slice_window(self) -> WindowSpec:
        """The window over a single slice, for computations that do not need the whole group."""
        return _window(self.slice_keys, self.cuts.order)

    def transform(self, func: Transform) -> Self:
        """Apply a transformation that filters rows or adds columns."""
        return replace(self, rows=func(self.rows))

    def where(self, condition: Column) -> Self:
        return replace(self, rows=self.rows.where(condition))

    def settled(self) -> Self:
        """Materialize the rows if any group is split, so ``scan`` does not compute them twice."""
        return self.transform(materialize) if self.cuts else self

    def scan(self, **measures: WindowMeasure) -> Self:
        """Add a column for each measure."""
        within_slice_cols = {
            name: measure.within_slice(
                _window(self.slice_keys, self.cuts.order, measure.backwards)
            )
            for name, measure in measures.items()
        }
        windowed_df = self.rows.withColumns(within_slice_cols)
        if not self.cuts:
            return replace(self, rows=windowed_df)
        merged_cols = {
            name: measure.merge(F.col(name), F.col("_others")[name])
            for name, measure in measures.items()
        }
        # Safe to broadcast: the number of boundaries is limited, with at most two slices for each.
        cross_slice_df = F.broadcast(self._other_slices(measures))
        merged_df = (
            windowed_df.join(cross_slice_df, self.slice_keys, "left")
            .withColumns(merged_cols)
            .drop("_others")
        )
        return replace(self, rows=merged_df)

    def resume(
        self,
        prior_state: DataFrame | None,
        aggs: Mapping[str, MergeableAggregate],
        frame: Callable[[MergeableAggregate], WindowMeasure],
    ) -> Self:
        """Compute ``aggs`` as if the rows summarized in ``prior_state`` came first in each group.

        ``prior_state`` holds the keys and one column per aggregate to resume. Its rows are unioned
        into the series with null ordering columns, which sort first. This avoids a skewed join.
        """
        if prior_state is None:
            return self.scan(**{name: frame(fold) for name, fold in aggs.items()})
        schema = self.rows.schema
        seeded_aggs = {
            name: replace(fold, value=F.coalesce(F.col("_seed")[name], fold.value))
            for name, fold in aggs.items()
            if name in prior_state.columns
        }
        seeds = prior_state.select(
            *self.cuts.keys,
            *(
                F.lit(None).cast(schema[name].dataType).alias(name)
                for name in self.cuts.order
            ),
            F.struct(*seeded_aggs).alias("_seed"),
        )
        seeded_df = self.rows.unionByName(
            self.cuts.apply(seeds), allowMissingColumns=True
        )
        measures = {name: frame(fold) for name, fold in {**aggs, **seeded_aggs}.items()}
        scanned = (
            replace(self, rows=seeded_df)
            .scan(**measures)
            .where(F.col("_seed").isNull())
        )
        return scanned.transform(lambda df: df.drop("_seed"))

    def _other_slices(self, measures: Mapping[str, WindowMeasure]) -> DataFrame:
        """Compute each measure's cross-slice contribution for every slice of a split group."""
        order = F.struct(*self.cuts.order)
        summaries = {
            name: measure.summarise_slice(order) for name, measure in measures.items()
        }
        cross_slice_cols = {
            name: measure.across_slices(
                F.col(name), _window(self.cuts.keys, [SLICE], measure.backwards)
            )
            for name, measure in measures.items()
        }
        return (
            self.rows.where(self.cuts.in_cut_group())
            .groupBy(*self.slice_keys)
            .agg(*alias_columns(summaries))
            .select(
                *self.slice_keys,
                F.struct(*alias_columns(cross_slice_cols)).alias("_others"),
            )
        )


def find_value_runs(series: Series, value_col: str, time_col: str) -> DataFrame:
    """Return the first row of each run of consecutive equal values (gaps and islands).

    Adds the run's ``n_rows`` and ``last_time``, ``previous_value`` from the preceding run, and
    ``next_value`` and ``next_time`` from the following run.
    """
    row_count = total(F.lit(1))
    annotated = series.scan(
        previous_value=lag_measure(value_col),
        _previous_time=lag_measure(time_col),
        _position=running(row_count),
        _size=over_group(row_count),
        _final_time=over_group(max_aggregate(time_col)),
    )
    run_starts = annotated.where(
        ~F.col(value_col).eqNullSafe(F.col("previous_value"))
    ).settled()
    runs = run_starts.scan(
        next_value=lead_measure(value_col),
        next_time=lead_measure(time_col),
        _next_position=lead_measure("_position"),
        _time_before_next=lead_measure("_previous_time"),
    )
    return runs.rows.withColumns(
        {
            "n_rows": F.coalesce("_next_position", F.col("_size") + 1)
            - F.col("_position"),
            "last_time": F.coalesce("_time_before_next", "_final_time"),
        }
    )
