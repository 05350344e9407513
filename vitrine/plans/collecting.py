"""Price extraction from captured pages into the lakes, and collection monitoring reports."""

from pyspark.sql import DataFrame, SparkSession

from vitrine.analysis import coverage, polling
from vitrine.jobs.collect import collect_to_lake
from vitrine.operators.extract import extract_fields
from vitrine.plans.workspaces import open_workspace
from vitrine.shops import (
    BROWSER_SHOPS,
    CRAWLER_SHOPS,
    SELLER_CSS_CLASSES,
    STOCK_CSS_CLASSES,
    TITLE_CSS_CLASSES,
)
from vitrine.sources.dataset import Dataset


def crawl_prices_to_lake(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Append prices from watched pages to the headerless crawler lake and return its contents."""
    dataset = Dataset(spark, data_dir)
    lake = open_workspace(dataset, work_dir).crawler_lake
    collect_to_lake(dataset.pages, lake, CRAWLER_SHOPS, dataset.read("watchlist"))
    return lake.read()


def browser_prices_to_lake(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Append both shops' prices to the browser lake (with headers) and return its contents."""
    dataset = Dataset(spark, data_dir)
    lake = open_workspace(dataset, work_dir).browser_lake
    collect_to_lake(dataset.pages, lake, BROWSER_SHOPS)
    return lake.read()


def extract_page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, seller and stock from each page capture."""
    fields = {
        "title": TITLE_CSS_CLASSES,
        "seller": SELLER_CSS_CLASSES,
        "stock": STOCK_CSS_CLASSES,
    }
    return extract_fields(Dataset(spark, data_dir).pages, fields).select(
        "capture_id", *fields
    )


def extraction_yield_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count captures that yield a price per shop and day, to detect blocking and redesigns."""
    return coverage.compute_daily_extraction_yield(Dataset(spark, data_dir).pages)


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each watchlist URL is fetched and has prices in the observation table."""
    dataset = Dataset(spark, data_dir)
    watchlist = dataset.read("watchlist")
    captures = dataset.read("page_captures")
    return coverage.compute_watchlist_coverage(
        watchlist, captures, dataset.observations
    )


def sold_out_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listing's sold-out periods, which explain gaps in its price history."""
    return coverage.find_sold_out_periods(Dataset(spark, data_dir).pages)


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than three days in each link's observations."""
    return coverage.find_observation_gaps(Dataset(spark, data_dir).observations)


def approx_active_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct active links per shop and date over a trailing 30-day window."""
    return coverage.estimate_active_links(Dataset(spark, data_dir).observations)


def most_polled_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the links that account for at least 0.1% of all observations."""
    return coverage.find_heavy_hitter_links(Dataset(spark, data_dir).observations)


def suggest_polling_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each link's price change frequency and suggest a polling interval."""
    return polling.estimate_polling_intervals(Dataset(spark, data_dir).observations)


def refresh_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the watchlist, strip tracking and resolve ended listings to their successors."""
    dataset = Dataset(spark, data_dir)
    return polling.resolve_watchlist(
        dataset.read("watchlist"), dataset.read("redirect_hops")
    )
