"""Collecting and loading as streams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions.prices import is_price
from vitrine.jobs.load import load_lines
from vitrine.jobs.workspace import Workspace
from vitrine.operators.extract import collect_prices
from vitrine.operators.ingest import (
    collect_distinct_dates,
    dedup_first,
    new_observations,
)
from vitrine.shops import SHOPS, Shop
from vitrine.sources.feeds import Stream
from vitrine.sources.scratch import materialize
from vitrine.streaming.batches import for_each_batch


def start_collecting(
    pages: Stream,
    workspace: Workspace,
    shops: Sequence[Shop] = SHOPS,
    every: str | None = None,
) -> StreamingQuery:
    """Land the well-formed price of each fetch in the crawler's lake once; its first capture wins.

    The lake is its own memory. It has a folder per date, and a batch opens only those it touches.
    """
    lake = workspace.crawler_lake

    def land(batch: DataFrame, label: str) -> None:
        observations = collect_prices(batch, shops).where(is_price("valor"))
        firsts = materialize(dedup_first(observations, "capture_id"))
        unseen = new_observations(firsts, lake.read(collect_distinct_dates(firsts)))
        lake.append(unseen.hint("rebalance", "data"), label, by_date=True)

    return for_each_batch(pages, workspace.checkpoint("collecting"), land, every)


def start_ingestion(
    workspace: Workspace, every: str | None = None, files_per_batch: int | None = None
) -> StreamingQuery:
    """Load the files that appear in the crawler's lake. A restart reads only the new ones."""

    def load(batch: DataFrame, _: str) -> None:
        load_lines(batch, workspace)

    lines = workspace.crawler_lake.stream_lines(files_per_batch)
    return for_each_batch(lines, workspace.checkpoint("loading"), load, every)
