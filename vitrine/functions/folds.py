"""Aggregates whose partial results can be merged, across slices of a group or across runs."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.columns import ColumnOrName, col
from vitrine.functions.prices import cents_to_amount, rounded_mean_amount


@dataclass(frozen=True)
class MergeableAggregate:
    """An ``aggregate`` over ``value``. ``merge`` combines two nullable partial results."""

    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    value: Column


def min_aggregate(value: ColumnOrName) -> MergeableAggregate:
    return MergeableAggregate(F.min, F.least, col(value))


def max_aggregate(value: ColumnOrName) -> MergeableAggregate:
    return MergeableAggregate(F.max, F.greatest, col(value))


def total(value: ColumnOrName) -> MergeableAggregate:
    return MergeableAggregate(F.sum, lambda a, b: F.coalesce(a + b, a, b), col(value))


def build_agg_exprs(aggregates: Mapping[str, MergeableAggregate]) -> list[Column]:
    """Build the expressions that compute each aggregate from input rows."""
    return [agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]


def build_merge_exprs(aggregates: Mapping[str, MergeableAggregate]) -> list[Column]:
    """Build the expressions that merge each aggregate's partial results."""
    return [agg.aggregate(F.col(name)).alias(name) for name, agg in aggregates.items()]


def aggregate_by_link(df: DataFrame, agg_exprs: list[Column]) -> DataFrame:
    """Group by ``link`` and compute ``agg_exprs``.

    Spark uses sort-based aggregation for struct and string values. Links share long prefixes and
    are slow to compare, so a hash of the link is used as the leading grouping key.
    """
    return (
        df.groupBy(F.xxhash64("link").alias("_hash"), "link")
        .agg(*agg_exprs)
        .drop("_hash")
    )


def price_totals(cents: ColumnOrName = "cents") -> dict[str, MergeableAggregate]:
    """Return the aggregates needed for the min, mean and max price. Null prices are ignored."""
    return {
        "n_obs": total(col(cents).isNotNull().cast("long")),
        "total": total(cents),
        "low": min_aggregate(cents),
        "high": max_aggregate(cents),
    }


def mart_statistics() -> dict[str, Column]:
    """Derive the mart columns from ``price_totals``, with the mean rounded to cents."""
    return {
        "min_valor": cents_to_amount("low"),
        "avg_valor": rounded_mean_amount("total", "n_obs"),
        "max_valor": cents_to_amount("high"),
    }


def report_statistics() -> dict[str, Column]:
    """Derive the report columns from ``price_totals``, with an unrounded mean."""
    return {
        "low_price": cents_to_amount("low"),
        "mean_price": F.col("total") / (F.col("n_obs") * 100),
        "high_price": cents_to_amount("high"),
    }
