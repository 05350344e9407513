"""Price drop alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions.folds import MergeableAggregate, max_aggregate
from vitrine.functions.prices import at_most_percent, cents_to_amount
from vitrine.jobs.link_state import LinkState
from vitrine.jobs.workspace import Workspace
from vitrine.operators.observations import observed_price, price_series, timed_prices
from vitrine.operators.series import before
from vitrine.schemas import DOUBLE, LONG, TEXT, TIMESTAMP_NTZ, schema_of
from vitrine.sources.feeds import Stream
from vitrine.sources.tables import Table
from vitrine.streaming.batches import for_each_batch

_ALERT_SCHEMA = schema_of(
    id=LONG,
    link=TEXT,
    observed_at=TIMESTAMP_NTZ,
    price=DOUBLE,
    previous_id=LONG,
    previous_price=DOUBLE,
)
_LATEST_ROW_SCHEMA = schema_of(second=LONG, not_id=LONG, cents=LONG)
_STATE_SCHEMA = schema_of(link=TEXT, freshest=_LATEST_ROW_SCHEMA, last_id=LONG)


def get_alerts_table(workspace: Workspace) -> Table:
    return workspace.table("price_drop_alerts", _ALERT_SCHEMA)


def _build_latest_row_aggregates() -> dict[str, MergeableAggregate]:
    """Build the aggregate for a link's latest row by event time, breaking ties by lowest id."""
    return {
        "freshest": max_aggregate(
            F.struct("second", F.bitwise_not("id").alias("not_id"), "cents")
        )
    }


def detect_price_drops(
    observations: DataFrame,
    previous_state_df: DataFrame | None = None,
    percent: int = 90,
) -> DataFrame:
    """Return in-order rows priced at most ``percent`` percent of the link's previous in-order row.

    A row is in order if its event time is later than that of all earlier arrivals for its link.
    Late and duplicate rows neither trigger an alert nor become the baseline price.
    """
    series = price_series(observations, order=["id"]).resume(
        previous_state_df, _build_latest_row_aggregates(), before
    )
    is_in_order = F.col("second") > F.col("freshest.second")
    return series.rows.where(
        is_in_order & at_most_percent("cents", percent, "freshest.cents")
    ).select(
        "id",
        "link",
        *observed_price(),
        F.bitwise_not("freshest.not_id").alias("previous_id"),
        cents_to_amount("freshest.cents").alias("previous_price"),
    )


def start_alerts(
    observations: Stream,
    workspace: Workspace,
    percent: int = 90,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that appends each ``detect_price_drops`` alert exactly once.

    Observations must arrive in id order.
    """
    table = get_alerts_table(workspace)
    state = LinkState(
        workspace.table("freshest_prices", _STATE_SCHEMA),
        timed_prices,
        _build_latest_row_aggregates(),
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        def append_alerts(
            new_df: DataFrame, previous_state_df: DataFrame | None, links_df: DataFrame
        ) -> None:
            table.append(detect_price_drops(new_df, previous_state_df, percent), label)

        state.advance(batch_df, append_alerts, label)

    return for_each_batch(
        observations, workspace.checkpoint("alerts"), process_batch, every
    )
