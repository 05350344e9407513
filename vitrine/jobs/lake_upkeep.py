"""Lake maintenance jobs. The source files are never modified."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.stamps import parse_date
from vitrine.jobs.workspace import Workspace
from vitrine.operators.ingest import (
    check_records,
    count_rejects,
    split_records,
    union_feeds,
)
from vitrine.schemas import (
    COMPACTED_RECORD,
    LAKE_FIELDS,
    QUARANTINED_LINE,
    REJECTED_LINE,
)
from vitrine.sources.lake import CsvLake
from vitrine.sources.scratch import materialize, scratch_scope
from vitrine.sources.tables import Table

UNKNOWN_MONTH = "unknown"


def quarantine_lines(lines: DataFrame, workspace: Workspace) -> Table:
    """Idempotently quarantine lines ``(lake, file_name, line_no, raw_line)`` that fail load validation."""
    quarantine = workspace.table("quarantine", QUARANTINED_LINE)
    rejected_lines = check_records(lines).where(F.col("reason").isNotNull())
    quarantine.append_missing(rejected_lines, ["lake", "file_name", "line_no"])
    return quarantine


@scratch_scope()
def compact(lakes: Sequence[CsvLake], workspace: Workspace) -> Table:
    """Compact the lakes into one deduplicated table with a ``copies`` count, partitioned by month.

    Records are not validated or repaired. Lines without exactly five fields go to a reject table.
    """
    is_well_formed = F.col("n_fields") == len(LAKE_FIELDS)
    lines = union_feeds(*(lake.lines() for lake in lakes)).where(
        F.col("raw_line") != ""
    )
    lines = split_records(lines).withColumn(
        "raw_line", F.when(~is_well_formed, F.col("raw_line"))
    )
    lines = materialize(lines)

    malformed_lines = lines.where(~is_well_formed).withColumn(
        "reason", F.lit("bad_record")
    )
    workspace.table("uncompacted_lines", REJECTED_LINE).replace(
        count_rejects(malformed_lines)
    )

    is_header = F.array(*LAKE_FIELDS) == F.lit(LAKE_FIELDS)
    month = F.when(parse_date("data").isNotNull(), F.substring("data", 1, 7))
    records = (
        lines.where(is_well_formed & ~is_header)
        .groupBy(*LAKE_FIELDS)
        .agg(F.count("*").alias("copies"))
        .withColumn("obs_month", month.otherwise(UNKNOWN_MONTH))
    )
    table = workspace.table(
        "compacted_lakes", COMPACTED_RECORD, partition_by=["obs_month"]
    )
    # Rebalancing coalesces a small partition into one file and splits a large one across several.
    table.replace(records.hint("rebalance", "obs_month"))
    return table
