"""Incremental join of streaming observations to the captures they were extracted from."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions.columns import empty_to_null
from vitrine.functions.stamps import format_capture_timestamp
from vitrine.jobs.workspace import Workspace
from vitrine.operators.lookup import join_many
from vitrine.schemas import BOOLEAN, LONG, OBSERVATION_KEY, TEXT, schema_of
from vitrine.sources.dates import DateCoverage
from vitrine.sources.feeds import StreamSource, Stream
from vitrine.sources.tables import Table
from vitrine.streaming.batches import for_each_batch

_PAIR_SCHEMA = schema_of(
    id=LONG, capture_id=LONG, link=TEXT, valor=TEXT, has_html=BOOLEAN
)
_ARRIVAL_SCHEMA = schema_of(
    link=TEXT,
    data=TEXT,
    hora=TEXT,
    id=LONG,
    valor=TEXT,
    capture_id=LONG,
    has_html=BOOLEAN,
)


def page_evidence(workspace: Workspace) -> Table:
    return workspace.table("page_evidence", _PAIR_SCHEMA)


def _select_observations(arrivals: DataFrame) -> DataFrame:
    return arrivals.where(F.isnotnull("id")).drop("capture_id", "has_html")


def _select_captures(arrivals: DataFrame) -> DataFrame:
    return arrivals.where(F.isnotnull("capture_id")).drop("id", "valor")


def _join_new_pairs(new: DataFrame, existing: DataFrame) -> DataFrame:
    """Match new observations to all captures and existing ones to new captures, in one join."""

    def tagged_union(first: DataFrame, second: DataFrame) -> DataFrame:
        return first.withColumn("turn", F.lit(1)).unionByName(
            second.withColumn("turn", F.lit(2))
        )

    observations = _select_observations(tagged_union(new, existing))
    captures = _select_captures(tagged_union(existing.unionByName(new), new))
    return join_many(observations, captures, [*OBSERVATION_KEY, "turn"])


def _get_join_candidates(new: DataFrame, arrivals: Table, as_of: int) -> DataFrame:
    """Read existing observations for the dates of new captures, and vice versa."""
    observations = _select_observations(
        DateCoverage.of(_select_captures(new)).read(arrivals, as_of)
    )
    captures = _select_captures(
        DateCoverage.of(_select_observations(new)).read(arrivals, as_of)
    )
    return observations.unionByName(captures, allowMissingColumns=True)


def _extract_capture_keys(pages: DataFrame) -> DataFrame:
    return pages.where(F.isnotnull("fetched_at")).select(
        F.col("url").alias("link"),
        *format_capture_timestamp("fetched_at"),
        "capture_id",
        empty_to_null("html").isNotNull().alias("has_html"),
    )


def start_page_evidence(
    observations: Stream, pages: Stream, workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Join observations to captures on link and time (to the second), appending each pair once.

    Either side may arrive arbitrarily late, so a stream-stream join would need unbounded state.
    Instead, their keys are stored in a table partitioned by month, without the page HTML, and
    each side of a micro-batch is joined only to the other side's rows for the same dates.
    """
    arrivals = workspace.table("evidence_arrivals", _ARRIVAL_SCHEMA, dated_by="data")
    pairs = page_evidence(workspace)

    def join_batch(batch: DataFrame, label: str) -> None:
        commit = arrivals.append(batch, label)
        new = arrivals.rows_of(commit)
        pairs.append(
            _join_new_pairs(
                new, _get_join_candidates(new, arrivals, commit.number - 1)
            ),
            label,
        )

    combined = StreamSource.of(observations).union(
        StreamSource.of(pages.transform(_extract_capture_keys))
    )
    return for_each_batch(
        combined, workspace.checkpoint("page_evidence"), join_batch, every
    )
