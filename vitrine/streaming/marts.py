"""Incremental updates to the snapshot and history marts from a stream of observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.jobs.marts import append_history, stored_summaries
from vitrine.jobs.workspace import Workspace
from vitrine.operators.catalog import Catalog
from vitrine.operators.marts import latest_per_product, upsert_snapshot
from vitrine.schemas import LONG, SNAPSHOT, schema_of
from vitrine.sources.feeds import Stream
from vitrine.sources.tables import Table
from vitrine.streaming.batches import for_each_batch


def live_snapshot(workspace: Workspace) -> Table:
    """Return the streaming snapshot table. ``last_id`` identifies each row's source observation."""
    return workspace.table("live_snapshot", schema_of(SNAPSHOT, last_id=LONG))


def start_snapshot(
    observations: Stream,
    catalog: Catalog,
    workspace: Workspace,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the snapshot after every batch. Observations may arrive in any order.

    Per-link summaries are stored in a table, and each batch reads only those it updates. A link's
    summary overwrites its product's row unless that row already holds a later observation.
    """
    snapshot_table = live_snapshot(workspace)
    summaries = stored_summaries(workspace, "live_links")

    def upsert_batch(batch: DataFrame, label: str) -> None:
        summaries.take_in(batch, label)
        latest = latest_per_product(summaries.read(links_of=batch), catalog)
        current = snapshot_table.read()
        current_ids = current.select("produto", F.col("last_id").alias("shown_id"))
        updates = current_ids.join(latest, "produto", "right").where(
            F.isnull("shown_id") | (F.col("last_id") >= F.col("shown_id"))
        )
        snapshot_table.replace(upsert_snapshot(current, updates), label)

    return for_each_batch(
        observations, workspace.checkpoint("snapshot"), upsert_batch, every
    )


def start_history(
    observations: Stream,
    catalog: Catalog,
    workspace: Workspace,
    every: str | None = None,
) -> StreamingQuery:
    """Append every batch to the history. A batch's ids must exceed those of earlier batches.

    Per-link totals are stored in a table rather than in grouped state, which would send all rows
    for a hot key through a single task.
    """

    def append_batch(batch: DataFrame, label: str) -> None:
        append_history(batch, catalog, workspace, label)

    return for_each_batch(
        observations, workspace.checkpoint("history"), append_batch, every
    )
