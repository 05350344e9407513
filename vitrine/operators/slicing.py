"""Range-partition skewed groups into consecutive slices that can be processed in parallel.

A single link, or even one day or second of it, can account for a large share of all observations,
so fixed buckets such as days do not remove the skew. Slice boundaries are instead estimated from a
bounded sample. The sample affects only how balanced the slices are, never a job's result. The
boundaries are embedded in the plan as literals, so slice assignment is stable across task retries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from math import ceil
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from vitrine.settings import MIN_SLICE_ROWS, shuffle_partitions

GROUP = "_group"
SLICE = "_slice"

# Caps the number of boundaries, and therefore the size of every table with one row per slice.
MAX_SLICES = 32_768
_SLICES_PER_PARTITION = 4
_SAMPLED_PER_SLICE = 32

Transform = Callable[[DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


def rows_per_slice(
    spark: SparkSession, n_rows: int, at_least: int | None = None
) -> int:
    """Return the target slice size for ``n_rows``: a fraction of a balanced shuffle partition."""
    n_slices = min(_SLICES_PER_PARTITION * shuffle_partitions(spark), MAX_SLICES)
    return max(at_least or MIN_SLICE_ROWS.read(spark), ceil(n_rows / n_slices))


def _group_hash(keys: Sequence[str]) -> Column:
    # Hash collisions are harmless: the colliding groups just share their boundaries.
    return F.xxhash64(*keys) if keys else F.lit(0).cast("long")


@dataclass(frozen=True)
class SliceBoundaries:
    """Range boundaries on the ``order`` columns that split the skewed groups of ``keys``."""

    keys: Sequence[str]
    order: Sequence[str]
    groups: frozenset[int] = frozenset()
    points: list[str] = field(default_factory=list)
    point_type: DataType | None = None

    @classmethod
    def find(
        cls,
        table: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        prepare: Transform = unchanged,
        min_rows: int | None = None,
        n_rows: int | None = None,
    ) -> Self:
        """Find boundaries for ``prepare(table)``. ``table`` should be cheap to scan and count."""
        n_rows = table.count() if n_rows is None else n_rows
        slice_size = rows_per_slice(table.sparkSession, n_rows, min_rows)
        if n_rows <= slice_size:
            return cls(keys, order)
        step = min(slice_size, _SAMPLED_PER_SLICE)
        sample = prepare(table.sample(fraction=step / slice_size, seed=1))
        sample = sample.select(_group_hash(keys).alias(GROUP), *order)
        rank = F.row_number().over(Window.partitionBy(GROUP).orderBy(*order)) - 1
        boundaries = sorted(
            sample.withColumn("_rank", rank)
            .where((F.col("_rank") > 0) & (F.col("_rank") % step == 0))
            .select(GROUP, "_rank", F.to_json(F.struct(GROUP, *order)).alias("point"))
            .collect()
        )
        groups = frozenset(row[GROUP] for row in boundaries)
        return cls(
            keys, order, groups, [row.point for row in boundaries], sample.schema
        )

    def __len__(self) -> int:
        return len(self.points)

    def apply(self, rows: DataFrame) -> DataFrame:
        """Add ``GROUP`` and ``SLICE``. Within a group, ``SLICE`` is non-decreasing in sort order.

        ``SLICE`` is the number of boundaries at or before the row. It is computed by binary search,
        unrolled into one projection per bit so that it stays within Spark's code generation.
        """
        if not self:
            return rows
        sort_key = F.when(self.in_cut_group(), F.struct(GROUP, *self.order))
        rows = rows.withColumn(GROUP, _group_hash(self.keys))
        rows = rows.withColumns({"_here": sort_key, SLICE: F.lit(0)})
        for bit in reversed(range(len(self).bit_length())):
            points_json = ",".join(self.points[(1 << bit) - 1 :: 2 << bit])
            midpoints = F.from_json(
                F.lit(f"[{points_json}]"), ArrayType(self.point_type)
            )
            next_bit = F.when(F.col("_here") >= F.get(midpoints, SLICE), 1).otherwise(0)
            rows = rows.withColumn(SLICE, 2 * F.col(SLICE) + next_bit)
        return rows.drop("_here")

    def will_cut(self) -> Column:
        """Return the equivalent of ``in_cut_group`` for use before ``apply``."""
        return _group_hash(self.keys).isin(*self.groups) if self else F.lit(False)

    def in_cut_group(self) -> Column:
        """Return whether a row's group has multiple slices. Use after ``apply``."""
        return F.col(GROUP).isin(*self.groups) if self else F.lit(False)
