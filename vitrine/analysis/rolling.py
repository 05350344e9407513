"""Price statistics over a rolling time window."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.columns import alias_columns
from vitrine.functions.folds import MergeableAggregate, report_statistics, price_totals
from vitrine.functions.stamps import DAY
from vitrine.operators.observations import observed_price, timed_prices
from vitrine.operators.series import WindowMeasure, Series, reverse_cumulative, running
from vitrine.operators.slicing import SliceBoundaries

# Roles of a row's copies, in sort order within a second: time-shifted copy (_ECHO), aggregate
# input (_COUNTS), both input and output (_COUNTS_AND_ASKS), and output only (_ASKS).
_ECHO, _COUNTS, _COUNTS_AND_ASKS, _ASKS = range(4)


def compute_rolling_stats(
    observations: DataFrame, window_seconds: int = 30 * DAY
) -> DataFrame:
    """Return each observation with its link's statistics over the trailing ``window_seconds``.

    A sliding frame would re-aggregate the whole window for every row. Instead, time is bucketed
    into window-sized blocks, and each row gets a copy shifted forward by one window length. A row's
    window then consists of exactly the original rows up to it and the shifted copies after it in
    its block, which takes two cumulative aggregates and linear time.

    Rows with the same timestamp share a result. Where such ties may be split across slices, each
    row is emitted twice: as an aggregate input, and as an output row sorted after all tied inputs.
    """
    effective_time, role = F.col("at"), F.col("part")

    def add_shifted_copies(df: DataFrame, may_be_split: Column) -> DataFrame:
        roles = (
            F.when(effective_time > F.col("second"), F.lit([_ECHO]))
            .when(may_be_split, F.lit([_COUNTS, _ASKS]))
            .otherwise(F.lit([_COUNTS_AND_ASKS]))
        )
        return (
            timed_prices(df)
            .withColumn(
                "at", F.explode(F.array("second", F.col("second") + window_seconds))
            )
            .withColumn("block", F.floor(effective_time / window_seconds))
            .select(
                "id", "link", "cents", "at", "block", F.explode(roles).alias("part")
            )
        )

    partition_cols = ["link", "block"]
    order_cols = ["at", "part", "id"]
    boundaries = SliceBoundaries.find(
        observations,
        partition_cols,
        order_cols,
        lambda df: add_shifted_copies(df, F.lit(True)),
    )
    block_aggs = price_totals(
        F.when(role.isin(_COUNTS, _COUNTS_AND_ASKS), F.col("cents"))
    )
    shifted_aggs = price_totals(F.when(role == _ECHO, F.col("cents")))
    series = Series(
        boundaries.apply(add_shifted_copies(observations, boundaries.will_cut())),
        boundaries,
    ).scan(
        **{name: _running_with_ties(agg) for name, agg in block_aggs.items()},
        **{
            f"echo_{name}": reverse_cumulative(agg)
            for name, agg in shifted_aggs.items()
        },
    )
    totals = {
        name: agg.merge(F.col(name), F.col(f"echo_{name}"))
        for name, agg in shifted_aggs.items()
    }
    stats_df = series.rows.where(role >= _COUNTS_AND_ASKS).withColumns(
        {**totals, "second": effective_time}
    )
    return stats_df.select(
        "id", *observed_price(), "n_obs", *alias_columns(report_statistics())
    )


def _running_with_ties(agg: MergeableAggregate) -> WindowMeasure:
    """Like ``running``, but also include later rows in the slice with the same timestamp."""
    agg_expr = agg.aggregate(agg.value)
    return replace(
        running(agg), within_slice=lambda window: agg_expr.over(window.orderBy("at"))
    )
