"""Load lake lines into the observation table."""

from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.prices import decimal_point, repair_price
from vitrine.jobs.overlap import meanwhile
from vitrine.jobs.workspace import Workspace
from vitrine.operators.ingest import (
    PriceNormalizer,
    load_observations,
    assign_ids_to_new_records,
)
from vitrine.operators.recovery import FRAGMENT_KEY, recover_fragments
from vitrine.schemas import LAKE_FIELDS, LAKE_FILE, UNRECOVERED_FRAGMENT
from vitrine.sources.dates import DateCoverage
from vitrine.sources.lake import CsvLake
from vitrine.sources.scratch import materialize, scratch_scope


@scratch_scope()
def load_lines(
    lines: DataFrame, workspace: Workspace, spelling: PriceNormalizer = decimal_point
) -> DataFrame:
    """Append new valid records, write invalid lines to the reject table, and return the new rows.

    Records are deduplicated against the target table itself, so reloading the same lines is
    idempotent.
    """
    table = workspace.observations
    table.create_if_absent()
    result = load_observations(lines, table, spelling)
    append_rejects = workspace.rejected_lines.append_missing
    with meanwhile(
        workspace.spark, append_rejects, result.rejects, ["source_file", "raw_line"]
    ):
        commit = table.append(result.new)
    return table.rows_of(commit)


@scratch_scope()
def load_lake(
    lake: CsvLake, workspace: Workspace, spelling: PriceNormalizer = decimal_point
) -> DataFrame:
    """Run ``load_lines`` on the lake's commits since the last load and on new or changed files."""
    job_name = f"lake-{crc32(lake.folder.path.encode()):08x}"
    progress = workspace.progress(job_name)
    loaded_files = workspace.table("loaded_files", LAKE_FILE)
    last_commit_number = int(progress.last() or 0)
    commits = [
        commit for commit in lake.folder.commits() if commit.number > last_commit_number
    ]
    paths = []
    if (files := lake.outside_files()) is not None:
        files = materialize(
            files.join(loaded_files.read(), LAKE_FILE.names, "left_anti")
        )
        paths = [file.path for file in files.collect()]
    if not commits and not paths:
        return workspace.observations.rows_of()
    new_records = load_lines(lake.lines_of(commits, paths), workspace, spelling)
    if paths:
        loaded_files.append(files)
    if commits:
        progress.record(commits[-1].number)
    return new_records


def load_crawler_lake(workspace: Workspace) -> DataFrame:
    """Load the crawler lake, whose files have no header."""
    return load_lake(workspace.crawler_lake, workspace)


def load_browser_lake(workspace: Workspace) -> DataFrame:
    """Load the browser lake, whose files have headers and may use dots as thousands separators."""
    return load_lake(workspace.browser_lake, workspace, repair_price)


def load_recovered(lines: DataFrame, workspace: Workspace) -> DataFrame:
    """Load the records that ``recover_fragments`` extracts from lines ``(file_name, line_no, raw_line)``.

    Load the source lake first so that its valid records take precedence. Returns every recovered
    fragment with the ``id`` assigned in this run, if any. Unrecovered fragments go to a reject table.
    """
    table = workspace.observations
    is_valid = F.col("reason").isNull()
    fragments, date_coverage = DateCoverage.store(recover_fragments(lines), is_valid)
    reject_table = workspace.table("unrecovered_pieces", UNRECOVERED_FRAGMENT)
    reject_table.append_missing(fragments.where(~is_valid), FRAGMENT_KEY)
    recovered = fragments.where(is_valid).select(*FRAGMENT_KEY, *LAKE_FIELDS)
    new_records = materialize(
        assign_ids_to_new_records(
            recovered, F.struct(*FRAGMENT_KEY), date_coverage, table, also=FRAGMENT_KEY
        )
    )
    table.append(new_records)
    with_ids = recovered.join(
        new_records.select(*FRAGMENT_KEY, "id"), FRAGMENT_KEY, "left"
    )
    return with_ids.select(*FRAGMENT_KEY, "id", *LAKE_FIELDS)
