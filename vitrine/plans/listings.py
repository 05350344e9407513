"""Listing-level price reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vitrine.analysis import (
    discounts,
    distribution,
    levels,
    listings,
    movements,
    periods,
)
from vitrine.analysis.clipping import compute_sigma_clipped_stats
from vitrine.analysis.rolling import compute_rolling_stats
from vitrine.analysis.thinning import downsample_prices
from vitrine.plans.workspaces import open_workspace
from vitrine.sources.dataset import Dataset

SALE_DAY = date(2023, 11, 24)


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listing's price changes, with their size and the time since the previous price."""
    return movements.find_price_changes(Dataset(spark, data_dir).observations)


def price_spells(spark: SparkSession, data_dir: str, work_dir: str = "") -> DataFrame:
    """Write each listing's history as one validity interval per price and return the table."""
    dataset = Dataset(spark, data_dir)
    table = open_workspace(dataset, work_dir).table(
        "price_spells", movements.PRICE_INTERVAL_SCHEMA
    )
    table.replace(movements.build_price_intervals(dataset.observations))
    return table.read()


def record_low_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listing's new all-time lows and how long the previous low lasted."""
    return movements.find_record_lows(Dataset(spark, data_dir).observations)


def price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's price change frequency and magnitude, and its maximum drawdown."""
    return movements.compute_volatility(Dataset(spark, data_dir).observations)


def weekday_price_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each shop's price levels and price cuts by weekday and hour."""
    return movements.compute_weekday_pattern(Dataset(spark, data_dir).observations)


def time_weighted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's time-weighted monthly mean price, unbiased by polling frequency."""
    return movements.compute_time_weighted_means(Dataset(spark, data_dir).observations)


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation with its listing's trailing 30-day min, mean and max price."""
    return compute_rolling_stats(Dataset(spark, data_dir).observations)


def daily_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's daily open, high, low, close and mean price for charting."""
    return periods.compute_daily_bars(Dataset(spark, data_dir).observations)


def daily_prices_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one price per listing and calendar day, forward-filling missing days."""
    return periods.forward_fill_daily_prices(Dataset(spark, data_dir).observations)


def biggest_weekly_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 listings with the largest week-over-week price drop for each week."""
    return periods.find_top_weekly_drops(Dataset(spark, data_dir).observations)


def thin_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample observations so that every price can be reconstructed to within 2%."""
    return downsample_prices(Dataset(spark, data_dir).observations)


def price_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each listing's history into sustained price levels, ignoring short dips."""
    return levels.segment_price_levels(Dataset(spark, data_dir).observations)


def price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each listing's prices to estimate the direction and rate of change."""
    return levels.fit_linear_trends(Dataset(spark, data_dir).observations)


def current_price_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentile of each listing's latest price in its own history, as a buy signal."""
    return distribution.compute_current_percentiles(
        Dataset(spark, data_dir).observations
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers per listing, such as an instalment parsed as the full price."""
    return distribution.find_outliers(Dataset(spark, data_dir).observations)


def clipped_link_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each link's min, mean and max price after sigma-clipping misparsed outliers."""
    return compute_sigma_clipped_stats(Dataset(spark, data_dir).observations)


def temporary_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find short promotions: price drops of at least 5% that revert within a week."""
    return discounts.find_promotions(Dataset(spark, data_dir).observations)


def sale_day_discount_check(
    spark: SparkSession, data_dir: str, day: date = SALE_DAY
) -> DataFrame:
    """Classify sale-day discounts as genuine or as the result of a recent price increase."""
    return discounts.classify_sale_day_discounts(
        Dataset(spark, data_dir).observations, day
    )


def advertised_discount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each strikethrough price with the listing's prices over the previous 30 days."""
    dataset = Dataset(spark, data_dir)
    return discounts.audit_former_prices(dataset.pages, dataset.observations)


def canonical_link_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics per canonical URL, ignoring tracking parameters."""
    return listings.compute_address_stats(Dataset(spark, data_dir).observations)


def resolve_redirect_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirected URL to its final destination, for updating lists and rules."""
    return listings.resolve_final_addresses(
        Dataset(spark, data_dir).read("redirect_hops")
    )


def merge_relisted_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics for each group of links connected by redirects."""
    dataset = Dataset(spark, data_dir)
    return listings.compute_redirect_group_stats(
        dataset.observations, dataset.read("redirect_hops")
    )
