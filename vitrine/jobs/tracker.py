"""End-to-end pipelines for the price tracker."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.columns import zero_if_null
from vitrine.jobs.collect import collect_to_lake
from vitrine.jobs.load import load_browser_lake, load_crawler_lake
from vitrine.jobs.marts import update_marts
from vitrine.jobs.workspace import Workspace
from vitrine.operators.catalog import Catalog
from vitrine.operators.marts import union_marts
from vitrine.schemas import SNAPSHOT
from vitrine.shops import CRAWLER_SHOPS, Shop


def crawl(
    pages: DataFrame,
    watchlist: DataFrame,
    workspace: Workspace,
    shops: Sequence[Shop] = CRAWLER_SHOPS,
) -> DataFrame:
    """Collect prices from watchlist pages into the crawler lake, load it, and return the new rows."""
    collect_to_lake(pages, workspace.crawler_lake, shops, watchlist)
    return load_crawler_lake(workspace)


def run_tracker(
    pages: DataFrame,
    watchlist: DataFrame,
    catalog: Catalog,
    workspace: Workspace,
    shops: Sequence[Shop] = CRAWLER_SHOPS,
    browser_shops: Sequence[Shop] = (),
) -> None:
    """Collect prices into the lakes, load both into the observation table, and update both marts.

    The crawler processes the watchlist pages of ``shops``, and the browser processes all pages of
    ``browser_shops``. If both extract a price from the same capture, the crawler's takes precedence.
    Each stage tracks its own progress, so an interrupted run can simply be restarted.
    """
    workspace.ensure_tables()
    crawl(pages, watchlist, workspace, shops)
    if browser_shops:
        collect_to_lake(pages, workspace.browser_lake, browser_shops)
    load_browser_lake(workspace)
    update_marts(catalog, workspace)


def get_marts_with_sources(workspace: Workspace) -> DataFrame:
    """Return the union of both marts, with history rows enriched with their source shop and link."""
    sources = workspace.observations.read().select("id", "site", "link")
    history = workspace.history.read().join(sources, "id", "left")
    return union_marts(workspace.snapshot.read(), history)


def build_mart_overview(workspace: Workspace) -> DataFrame:
    """Return every snapshot row with its product's history row count and highest history id."""
    history_stats = (
        workspace.history.read()
        .groupBy("produto")
        .agg(F.count("*").alias("rows"), F.max("id").alias("last_history_id"))
    )
    return (
        workspace.snapshot.read()
        .join(history_stats, "produto", "left")
        .select(
            *SNAPSHOT.names,
            zero_if_null("rows").alias("history_rows"),
            "last_history_id"
        )
    )
