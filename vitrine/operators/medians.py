"""Compute exact medians from value counts, without collecting a group's rows in memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.columns import ColumnOrName, col
from vitrine.functions.folds import MergeableAggregate, build_agg_exprs, total
from vitrine.operators.series import WindowMeasure, Series, over_group, running
from vitrine.sources.scratch import materialize


def histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> Series:
    """Return each group's distinct values in ascending order, with their row count ``n``.

    ``extra_aggs`` are also computed per group and value.
    """
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("n"), *extra_aggs)
    return Series.over(materialize(counts), keys, [value_col])


def with_ranks(counts: Series, **extra_measures: WindowMeasure) -> Series:
    """Add the cumulative counts that ``twice_median`` needs to a ``histogram``.

    The group's total row count (``n_obs``) and any ``extra_measures`` are added in the same pass.
    """
    return counts.scan(
        _reached=running(total("n")), n_obs=over_group(total("n")), **extra_measures
    )


def twice_median(value_col: ColumnOrName) -> MergeableAggregate:
    """Sum a group's two middle values, giving twice the median so the result stays an integer."""
    # The zero-based middle positions are (n - 1) div 2 and n div 2.
    middle_positions = (F.shiftright(F.col("n_obs") - offset, 1) for offset in (1, 0))
    first_pos = F.col("_reached") - F.col("n")
    last_pos = F.col("_reached") - 1
    return total(
        col(value_col)
        * sum(pos.between(first_pos, last_pos).cast("long") for pos in middle_positions)
    )


def medians(counts: Series, **extra_aggs: MergeableAggregate) -> DataFrame:
    """Aggregate a ``histogram`` to one row per group, with ``twice_median`` and ``extra_aggs``."""
    aggs = {"twice_median": twice_median(counts.cuts.order[0]), **extra_aggs}
    return (
        with_ranks(counts).rows.groupBy(*counts.cuts.keys).agg(*build_agg_exprs(aggs))
    )


def with_median(counts: Series) -> DataFrame:
    """Add the group's ``n_obs`` and ``twice_median`` to every row of a ``histogram``."""
    ranked = with_ranks(counts).settled()
    return ranked.scan(twice_median=over_group(twice_median(counts.cuts.order[0]))).rows


def median_to_price(twice_cents: ColumnOrName = "twice_median") -> Column:
    return col(twice_cents) / 200
