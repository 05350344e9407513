"""Migrations and corrections for the observation table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine import schemas
from vitrine.functions.columns import empty_to_null, with_columns_no_pushdown
from vitrine.functions.prices import (
    valid_price_to_cents,
    parse_price_lenient,
    parse_price,
)
from vitrine.functions.stamps import (
    format_capture_timestamp,
    repair_date,
    parse_epoch_seconds,
    seconds_to_timestamp_ntz,
)
from vitrine.jobs.workspace import Workspace
from vitrine.operators.extract import dated_block_prices
from vitrine.operators.ingest import ID_ORDER
from vitrine.operators.lookup import join_lookup
from vitrine.operators.numbering import assign_ids
from vitrine.operators.repeats import flag_duplicates
from vitrine.schemas import LONG, OBSERVATION_KEY, schema_of
from vitrine.shops import MAIN_PRICE_BLOCK
from vitrine.sources.dates import DateCoverage
from vitrine.sources.scratch import materialize_with_metrics
from vitrine.sources.tables import Table

_RENUMBERED_SCHEMA = schema_of(schema_of(old_id=LONG, new_id=LONG), schemas.LAKE_RECORD)


def reassign_ids(observations: DataFrame, workspace: Workspace) -> Table:
    """Write a copy of the observations with consecutive ids, ordered by date, time and link."""
    table = workspace.table("renumbered_observations", _RENUMBERED_SCHEMA)
    with_ids = assign_ids(observations, [*ID_ORDER, "id"], name="new_id")
    table.replace(with_ids.withColumnRenamed("id", "old_id"))
    return table


def _with_repaired_values(observations: DataFrame) -> DataFrame:
    """Add ``cents`` and ``second``, parsed after format repairs. Unparseable values become null."""
    epoch_seconds = F.coalesce(
        parse_epoch_seconds(), parse_epoch_seconds(repair_date("data"))
    )
    return with_columns_no_pushdown(
        observations, cents=parse_price_lenient("valor"), second=epoch_seconds
    )


def migrate_to_typed(observations: DataFrame, workspace: Workspace) -> Table:
    """Write a typed copy of the observations, with price and date formats repaired.

    Every row is either migrated or rejected as ``bad_price``, ``bad_stamp`` or ``repeated_key``.
    """
    reject_reason = F.when(F.isnull("cents"), "bad_price").when(
        F.isnull("second"), "bad_stamp"
    )
    invalid_rows = (
        _with_repaired_values(observations)
        .withColumn("reason", reject_reason)
        .where(reject_reason.isNotNull())
    )
    valid_rows = flag_duplicates(
        observations,
        ["link", "second"],
        lambda df: _with_repaired_values(df).where(reject_reason.isNull()),
    )
    duplicates = valid_rows.where("repeated").withColumn(
        "reason", F.lit("repeated_key")
    )
    reject_table = workspace.table("untyped_observations", schemas.REJECTED_OBSERVATION)
    reject_table.replace(
        invalid_rows.unionByName(duplicates.select(invalid_rows.columns))
    )

    accepted_rows = observations.join(
        reject_table.read().select("id"), "id", "left_anti"
    )
    table = workspace.table("typed_observations", schemas.TYPED_OBSERVATION)
    table.replace(
        _with_repaired_values(accepted_rows).select(
            "id",
            empty_to_null("site").alias("site"),
            "link",
            seconds_to_timestamp_ntz("second").alias("observed_at"),
            (F.col("cents").cast("decimal(12,0)") * F.expr("0.01BD")).alias("valor"),
        )
    )
    return table


def find_corrections(observations: Table, pages: DataFrame) -> DataFrame:
    """Return the observations whose price differs from the main price on their source page."""
    page_prices = dated_block_prices(pages, MAIN_PRICE_BLOCK)
    first_captures, date_coverage = DateCoverage.store(
        page_prices.groupBy(
            F.col("url").alias("link"), *format_capture_timestamp("fetched_at")
        ).agg(
            F.min("capture_id").alias("capture_id"),
            F.min_by("amount", "capture_id").alias("new_valor"),
        )
    )
    return (
        join_lookup(date_coverage.read(observations), first_captures, OBSERVATION_KEY)
        .where(~parse_price("valor").eqNullSafe(valid_price_to_cents("new_valor")))
        .withColumnRenamed("valor", "old_valor")
    )


def correct_prices(pages: DataFrame, workspace: Workspace) -> DataFrame:
    """Log the corrections from ``find_corrections``, merge them atomically, and return them.

    Only the affected monthly partitions are rewritten. The history mart is updated on its next run.
    """
    table = workspace.observations
    corrections, metrics = materialize_with_metrics(
        find_corrections(table, pages), rows=F.count("*")
    )
    if metrics["rows"]:
        audit_log = workspace.table("price_corrections", schemas.CORRECTION)
        audit_log.append_missing(corrections, ["id", "capture_id"])
        table.merge(corrections.withColumnRenamed("new_valor", "valor"))
    return corrections.select(schemas.CORRECTION.names)
