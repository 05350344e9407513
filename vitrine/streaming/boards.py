"""Streaming aggregate tables that incorporate late-arriving observations.

Table size depends on the date range and the number of products or shops, not on the number of
observations. Each batch is therefore pre-aggregated and merged with the stored aggregates, and the
result overwrites the table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions.columns import alias_columns
from vitrine.functions.folds import (
    build_merge_exprs,
    build_agg_exprs,
    max_aggregate,
    min_aggregate,
    report_statistics,
    price_totals,
    total,
)
from vitrine.functions.links import site_or_unknown
from vitrine.functions.prices import is_price
from vitrine.functions.stamps import DAY, HOUR, seconds_to_timestamp_ntz
from vitrine.jobs.workspace import Workspace
from vitrine.operators.catalog import Catalog
from vitrine.operators.observations import timed, timed_prices
from vitrine.schemas import LONG, PRICE_TOTALS, TEXT, TIMESTAMP_NTZ, schema_of
from vitrine.sources.feeds import Stream
from vitrine.sources.tables import Table
from vitrine.streaming.batches import for_each_batch

_WINDOW_SCHEMA = schema_of(produto=TEXT, window_start=TIMESTAMP_NTZ, **PRICE_TOTALS)
_RUN_SCHEMA = schema_of(
    site=TEXT,
    started_at=TIMESTAMP_NTZ,
    ended_at=TIMESTAMP_NTZ,
    n_obs=LONG,
    n_bad_price=LONG,
)


def _get_window_totals_table(workspace: Workspace) -> Table:
    return workspace.table("product_windows", _WINDOW_SCHEMA)


def read_product_windows(workspace: Workspace) -> DataFrame:
    """Read the price statistics per product and window maintained by ``start_product_windows``."""
    totals_df = _get_window_totals_table(workspace).read()
    return totals_df.select(
        "produto", "window_start", "n_obs", *alias_columns(report_statistics())
    )


def start_product_windows(
    observations: Stream,
    catalog: Catalog,
    workspace: Workspace,
    length: int = DAY,
    step: int = 6 * HOUR,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains sliding-window price aggregates for each product.

    Windows last ``length`` seconds, which must be a multiple of the slide interval ``step``.
    """
    table = _get_window_totals_table(workspace)

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        step_start = seconds_to_timestamp_ntz(
            F.floor(F.col("second") / step) * step
        ).alias("step_start")
        window = F.window("step_start", f"{length} seconds", f"{step} seconds")
        batch_totals_df = (
            timed_prices(catalog.label(batch_df))
            .groupBy("produto", step_start)
            .agg(*build_agg_exprs(price_totals()))
            .select("produto", window["start"].alias("window_start"), *price_totals())
        )
        grouped = (
            table.read().unionByName(batch_totals_df).groupBy("produto", "window_start")
        )
        table.replace(grouped.agg(*build_merge_exprs(price_totals())), label)

    return for_each_batch(
        observations, workspace.checkpoint("product_windows"), merge_batch, every
    )


def get_collection_runs_table(workspace: Workspace) -> Table:
    return workspace.table("collection_runs", _RUN_SCHEMA)


def start_collection_runs(
    observations: Stream,
    workspace: Workspace,
    max_pause: int = 1_800,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each shop's observations into runs with gaps of at most ``max_pause`` seconds.

    Rows in the same ``max_pause``-second time bucket always belong to the same run, so each batch
    is pre-aggregated by bucket. Buckets and stored runs are then merged with a session window,
    which allows a late row to merge two runs.
    """
    table = get_collection_runs_table(workspace)

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        aggregates = {
            "started_at": min_aggregate(seconds_to_timestamp_ntz("second")),
            "ended_at": max_aggregate(seconds_to_timestamp_ntz("second")),
            "n_obs": total(F.lit(1)),
            "n_bad_price": total((~is_price("valor")).cast("long")),
        }
        buckets_df = (
            timed(batch_df)
            .groupBy(
                site_or_unknown().alias("site"), F.floor(F.col("second") / max_pause)
            )
            .agg(*build_agg_exprs(aggregates))
        )
        duration = (F.col("ended_at") - F.col("started_at")).cast("long")
        session_window = F.session_window(
            "started_at", F.make_interval(secs=duration + max_pause)
        )
        grouped = (
            table.read()
            .unionByName(buckets_df.select(_RUN_SCHEMA.names))
            .groupBy("site", session_window)
        )
        table.replace(grouped.agg(*build_merge_exprs(aggregates)), label)

    return for_each_batch(
        observations, workspace.checkpoint("collection_runs"), merge_batch, every
    )
