"""Replay stored tables through the streaming jobs in batches, restarting the job after each."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators.catalog import Catalog
from vitrine.plans.workspaces import open_workspace
from vitrine.schemas import SNAPSHOT
from vitrine.sources.dataset import Dataset
from vitrine.streaming import alerts, boards, evidence, ingest, marts
from vitrine.streaming.replay import split_by_range, replay


def stream_page_prices(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Stream both shops' prices from page captures into the lake, once per fetch."""
    dataset = Dataset(spark, data_dir)
    workspace = open_workspace(dataset, work_dir)
    replay(ingest.start_collecting, workspace, pages=dataset.pages)
    return workspace.crawler_lake.read()


def stream_lake_ingest(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Ingest lake files as they arrive, deduplicating by key, and return the inserted rows."""
    dataset = Dataset(spark, data_dir)
    workspace = open_workspace(dataset, work_dir)
    batches = split_by_range(dataset.read("crawler_lake"), "file_name", "line_no")
    for batch_index, lines in enumerate(batches):
        workspace.crawler_lake.restore(lines, f"part-{batch_index}")
        ingest.start_ingestion(workspace).awaitTermination()
    return workspace.observations.rows_of(*workspace.observations.live_commits())


def stream_snapshot_upsert(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Incrementally upsert into the snapshot without rescanning the observations."""
    dataset = Dataset(spark, data_dir)
    workspace = open_workspace(dataset, work_dir)
    start_query = partial(marts.start_snapshot, catalog=Catalog(dataset.rules))
    replay(start_query, workspace, observations=dataset.observations)
    return marts.live_snapshot(workspace).read().select(SNAPSHOT.names)


def stream_price_history(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Append to the history table, preserving per-link statistics across batches and restarts."""
    dataset = Dataset(spark, data_dir)
    workspace = open_workspace(dataset, work_dir)
    start_query = partial(marts.start_history, catalog=Catalog(dataset.rules))
    replay(start_query, workspace, observations=dataset.observations)
    return workspace.history.read()


def stream_price_drop_alerts(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Emit an alert whenever a price drops by 10%, ignoring late and duplicate rows."""
    dataset = Dataset(spark, data_dir)
    workspace = open_workspace(dataset, work_dir)
    replay(alerts.start_alerts, workspace, observations=dataset.observations)
    return alerts.get_alerts_table(workspace).read()


def stream_sliding_product_prices(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Compute each product's price range over 24-hour windows that slide every six hours."""
    dataset = Dataset(spark, data_dir)
    workspace = open_workspace(dataset, work_dir)
    start_query = partial(boards.start_product_windows, catalog=Catalog(dataset.rules))
    replay(start_query, workspace, observations=dataset.observations)
    return boards.read_product_windows(workspace)


def stream_collection_runs(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Sessionize each shop's observations into collection runs, with their duration and yield."""
    dataset = Dataset(spark, data_dir)
    workspace = open_workspace(dataset, work_dir)
    replay(boards.start_collection_runs, workspace, observations=dataset.observations)
    return boards.get_collection_runs_table(workspace).read()


def stream_link_observations_to_pages(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Join each observation to its source page captures, as evidence for disputed prices."""
    dataset = Dataset(spark, data_dir)
    workspace = open_workspace(dataset, work_dir)
    pages = dataset.read("page_captures")
    replay(
        evidence.start_page_evidence,
        workspace,
        observations=dataset.observations,
        pages=pages,
    )
    return evidence.page_evidence(workspace).read()
