"""Percentile ranks and outliers within each link's price distribution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.columns import sum_if
from vitrine.functions.folds import build_agg_exprs, max_aggregate
from vitrine.functions.prices import cents_to_amount
from vitrine.functions.stamps import seconds_to_timestamp_ntz
from vitrine.operators.lookup import join_lookup
from vitrine.operators.medians import (
    histogram,
    median_to_price,
    medians,
    twice_median,
    with_median,
    with_ranks,
)
from vitrine.operators.observations import observed_price, filter_priced, timed_prices
from vitrine.operators.series import Series, over_group
from vitrine.sources.scratch import materialize


def compute_current_percentiles(observations: DataFrame) -> DataFrame:
    """Return each link's latest and median prices, and how often and when it was last cheaper."""
    latest_observation = F.max(F.struct("second", "id", "cents")).alias("newest")
    price_histogram = histogram(
        timed_prices(observations), ["link"], "cents", latest_observation
    )
    is_cheaper = F.col("cents") < F.col("now.cents")
    link_stats = (
        with_ranks(price_histogram, now=over_group(max_aggregate("newest")))
        .rows.groupBy("link", "now", "n_obs")
        .agg(
            *build_agg_exprs({"twice_median": twice_median("cents")}),
            sum_if(is_cheaper, "n").alias("n_cheaper"),
            F.max(F.when(is_cheaper, F.col("newest.second"))).alias("last_cheaper"),
        )
    )
    return link_stats.select("*", "now.*").select(
        "link",
        *observed_price(),
        "n_obs",
        median_to_price().alias("median_price"),
        (F.col("n_cheaper") / F.col("n_obs")).alias("cheaper_share"),
        seconds_to_timestamp_ntz("last_cheaper").alias("last_cheaper_at"),
    )


def find_outliers(
    observations: DataFrame, mad_multiplier: int = 6, min_rows: int = 5
) -> DataFrame:
    """Find outlier prices for each link using the median absolute deviation (MAD).

    An outlier's deviation from the median exceeds both half the median and ``mad_multiplier`` times
    the MAD. Deviations are in half cents and the MAD in quarter cents, so comparisons are exact.
    """
    abs_deviation = F.abs(2 * F.col("cents") - F.col("centre"))

    def is_outlier(price_deviation: Column) -> Column:
        return 2 * price_deviation > F.greatest(
            mad_multiplier * F.col("deviation"), "centre"
        )

    deviations = materialize(
        with_median(histogram(filter_priced(observations), ["link"], "cents"))
        .where(F.col("n_obs") >= min_rows)
        .withColumnRenamed("twice_median", "centre")
        .select("link", "cents", "n", "centre", abs_deviation.alias("away"))
    )
    deviation_series = Series.over(deviations, ["link", "centre"], ["away", "cents"])
    link_stats = medians(deviation_series, furthest=max_aggregate("away"))
    # Only links whose maximum deviation is an outlier need to be joined back to the observations.
    outlier_links = link_stats.withColumnRenamed("twice_median", "deviation").where(
        is_outlier(F.col("furthest"))
    )
    return (
        join_lookup(
            filter_priced(observations).select("id", "link", "cents"),
            outlier_links,
            ["link"],
        )
        .where(is_outlier(abs_deviation))
        .select(
            "id",
            "link",
            cents_to_amount("cents").alias("price"),
            median_to_price("centre").alias("median_price"),
            (F.col("deviation") / 400).alias("median_deviation"),
        )
    )
