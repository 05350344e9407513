"""Individual pipeline steps, for debugging missing prices and tracing a price to its source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.analysis.coverage import compare_extracted_prices
from vitrine.functions.columns import alias_columns
from vitrine.functions.folds import mart_statistics
from vitrine.operators import extract, ingest, marts, observations, repeats
from vitrine.operators.catalog import Catalog
from vitrine.operators.series import Series
from vitrine.plans.workspaces import open_workspace
from vitrine.schemas import LAKE_FIELDS
from vitrine.sources.dataset import Dataset


def watched_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page captures for watchlist URLs, tagged with their shop."""
    dataset = Dataset(spark, data_dir)
    captures = dataset.read("page_captures").drop("html")
    return extract.tag_site(
        extract.filter_watched_pages(captures, dataset.read("watchlist"))
    )


def page_price_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the prices extracted by the crawler and browser with each capture's main price."""
    return compare_extracted_prices(Dataset(spark, data_dir).pages)


def collect_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract unvalidated observations from both shops' page captures."""
    return extract.collect_prices(Dataset(spark, data_dir).pages)


def read_lake(spark: SparkSession, data_dir: str, work_dir: str = "") -> DataFrame:
    """Read the records from both lakes, with a rejection reason for those that fail validation."""
    workspace = open_workspace(
        Dataset(spark, data_dir), work_dir, "crawler_lake", "browser_lake"
    )
    lines = ingest.union_feeds(
        workspace.crawler_lake.lines(), workspace.browser_lake.lines()
    )
    return ingest.check_records(lines).select(*LAKE_FIELDS, "reason")


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the crawler lake's records, keeping the first valid record per key."""
    lines = Dataset(spark, data_dir).read("crawler_lake")
    valid = ingest.check_records(lines).where(F.isnull("reason"))
    return ingest.dedup_first(valid, F.struct("file_name", "line_no"))


def new_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load, returning the crawler records not yet in the observation table."""
    existing = Dataset(spark, data_dir).observations
    return ingest.new_observations(dedup_first(spark, data_dir), existing).select(
        LAKE_FIELDS
    )


def key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and prices for each key in the observation table."""
    return repeats.key_counts(Dataset(spark, data_dir).observations)


def parse_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each observation's price, time and mart labels; unparseable values become null."""
    return observations.parsed_values(Dataset(spark, data_dir).observations)


def classify_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each observation with its product."""
    dataset = Dataset(spark, data_dir)
    labelled = Catalog(dataset.rules).label(dataset.observations.select("id", "link"))
    return labelled.select("id", "link", "produto")


def latest_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values a snapshot refresh would write per product, with the source observation."""
    dataset = Dataset(spark, data_dir)
    return marts.snapshot_updates(dataset.observations, Catalog(dataset.rules))


def running_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each history row's running statistics with its link and observation count."""
    table = Dataset(spark, data_dir).observations
    series = marts.running_stats(
        Series.over(table, ["link"], ["id"], observations.mart_rows)
    )
    return series.rows.select("id", "link", "n_obs", *alias_columns(mart_statistics()))
