"""Small helpers for building projections and aggregations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [col(column).alias(name) for name, column in columns.items()]


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but block predicate pushdown on the added columns.

    Catalyst pushes a filter through a projection by inlining the projected expressions, so an
    expensive expression is re-evaluated for every reference. It does not push a filter through a
    generator. Filters on the other columns are still pushed down to the scan.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.select(
        *passthrough_cols, F.inline(F.array(F.struct(*alias_columns(columns))))
    )


def empty_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null. Whitespace-only strings are left unchanged."""
    return F.nullif(col(text), F.lit(""))


def zero_if_null(number: ColumnOrName) -> Column:
    return F.coalesce(col(number), F.lit(0))


def array_median_high(values: Column) -> Column:
    """Return the median of a small array, taking the higher middle value for even lengths."""
    return F.get(F.sort_array(values), F.shiftright(F.size(values), 1))


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(F.when(condition, col(value)).otherwise(0))
