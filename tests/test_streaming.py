"""Tests for streaming queries with out-of-order data, restarts and replayed batches."""

import os
import shutil
import time
from dataclasses import replace
from datetime import datetime
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    rows_of,
    fetch_sql_rows,
)
from tests.made_up import make_daily_observations, create_df
from vitrine.operators.catalog import Catalog
from vitrine.operators.lookup import join_many
from vitrine.plans import streams
from vitrine.plans.index import sql_of
from vitrine.schemas import LAKE_RECORD, PAGE_CAPTURE
from vitrine.sources.dataset import Dataset
from vitrine.sources.folders import CommitFolder
from vitrine.streaming import alerts, boards, evidence, ingest, marts
from vitrine.streaming.batches import for_each_batch
from vitrine.streaming.replay import split_by_range, replay

SNAPSHOT_VALUES = "SELECT * EXCLUDE (first_id, last_id) FROM snapshot_updates"


@pytest.fixture
def data(spark, awkward_dir) -> Dataset:
    return Dataset(spark, awkward_dir)


def randomize_arrival_order(df):
    """Prepend a hash column to spread rows over batches, as ``replay`` splits on the first column."""
    return df.select(F.xxhash64(df.columns[0]).alias("arrival"), "*")


def test_split_by_range_covers_all_rows_in_order(spark):
    parts = [sorted(rows_of(part)) for part in split_by_range(spark.range(5_000), "id")]
    assert len(parts) == 3 and sum(parts, []) == [(n,) for n in range(5_000)]
    assert [part.count() for part in split_by_range(spark.range(3), "id")] == [1, 1, 1]


def test_snapshot_ids_are_stable_with_out_of_order_data(data, workspace):
    start_query = partial(marts.start_snapshot, catalog=Catalog(data.rules))
    replay(
        start_query, workspace, observations=randomize_arrival_order(data.observations)
    )
    table = marts.live_snapshot(workspace)
    assert_same_rows(
        table.read().drop("id", "last_id"), fetch_sql_rows(data.folder, SNAPSHOT_VALUES)
    )
    assigned_ids_df = (
        table.rows_of(*table.folder.commits()).select("id", "produto").distinct()
    )
    assert sorted(row_id for row_id, _ in rows_of(assigned_ids_df)) == [1, 2, 3, 4, 5]


def test_product_windows_handle_out_of_order_data(data, workspace):
    start_query = partial(boards.start_product_windows, catalog=Catalog(data.rules))
    replay(
        start_query, workspace, observations=randomize_arrival_order(data.observations)
    )
    result_df = boards.read_product_windows(workspace)
    assert_matches_sql(result_df, data.folder, sql_of("stream_sliding_product_prices"))


def test_late_rows_are_merged_into_collection_runs(data, workspace):
    replay(
        boards.start_collection_runs,
        workspace,
        observations=randomize_arrival_order(data.observations),
    )
    result_df = boards.get_collection_runs_table(workspace).read()
    assert_matches_sql(result_df, data.folder, sql_of("stream_collection_runs"))


def test_pages_and_observations_join_in_any_arrival_order(data, workspace):
    sources = {
        "observations": randomize_arrival_order(data.observations),
        "pages": randomize_arrival_order(data.pages),
    }
    replay(evidence.start_page_evidence, workspace, **sources)
    result_df = evidence.page_evidence(workspace).read()
    assert_matches_sql(
        result_df, data.folder, sql_of("stream_link_observations_to_pages")
    )


def test_earlier_observations_are_joined_only_on_the_dates_of_new_pages(
    spark, workspace
):
    observations = workspace.observations
    pages = workspace.table("pages", PAGE_CAPTURE)
    joined_ids = []

    def join_spy(left, right, key):
        joined_ids.append(sorted(row_id for (row_id,) in rows_of(left.select("id"))))
        return join_many(left, right, key)

    def process_available() -> None:
        with patch.object(evidence, "join_many", join_spy):
            sources = observations.stream(), pages.stream()
            evidence.start_page_evidence(*sources, workspace).awaitTermination()

    observations.append(create_df(spark, make_daily_observations("a", [10, 11])))
    process_available()
    observations.append(
        create_df(spark, make_daily_observations("b", [20, 21], first_id=3))
    )
    pages.append(
        create_df(spark, [(7, "a", "<p>", datetime(2024, 1, 2))], PAGE_CAPTURE)
    )
    process_available()
    assert joined_ids == [[1, 2], [2, 3, 4]]
    assert rows_of(evidence.page_evidence(workspace).read()) == [
        (2, 7, "a", "11", True)
    ]


def test_alert_stream_raises_on_out_of_order_ids(spark, workspace):
    table = workspace.observations
    table.append(create_df(spark, make_daily_observations("a", [10, 5], first_id=10)))
    alerts.start_alerts(table.stream(), workspace).awaitTermination()
    table.append(create_df(spark, make_daily_observations("a", [1], first_id=3)))
    with pytest.raises(StreamingQueryException, match="id order"):
        alerts.start_alerts(table.stream(), workspace).awaitTermination()


def test_lake_files_are_ingested_regardless_of_age(workspace):
    workspace.ensure_tables()
    for link, mtime in (("new", time.time()), ("old", 0)):
        file = Path(workspace.path("crawler_lake"), f"{link}.csv")
        file.write_text(f"A,{link},2024-01-01,10:00:00,1.00\n")
        os.utime(file, (mtime, mtime))
        ingest.start_ingestion(workspace).awaitTermination()
    assert_same_rows(
        workspace.observations.read().select("id", "link"), [(1, "new"), (2, "old")]
    )


def collect_stream_ids(stream, workspace) -> list[int]:
    """Resume a stream from its checkpoint and return the ids it emits, sorted."""
    ids = []

    def collect_batch(batch_df, label: str) -> None:
        ids.extend(row[0] for row in rows_of(batch_df))

    for_each_batch(
        stream, workspace.checkpoint("test"), collect_batch
    ).awaitTermination()
    return sorted(ids)


def test_table_stream_emits_committed_rows_exactly_once(
    spark, workspace, tmp_path, fail_once_at
):
    def make_df(*ids: int):
        return create_df(
            spark, [make_daily_observations("a", [1], row_id)[0] for row_id in ids]
        )

    make_df(1, 2).write.parquet(str(tmp_path / "first"))
    table = replace(workspace, observations_from=str(tmp_path / "first")).observations
    table.append(make_df(3))
    assert collect_stream_ids(table.stream(), workspace) == [1, 2, 3]
    existing_stream = table.stream()
    fail_once_at("observations", midway=True)
    with pytest.raises(InterruptedError):
        table.append(make_df(4))
    table.append(make_df(4))
    table.merge(make_df(2))
    table.compact()
    table.append(make_df(5))
    for file in Path(table.folder.path).rglob("*"):
        os.utime(file, (0, 0))
    assert collect_stream_ids(existing_stream, workspace) == [4, 5]
    table.replace(make_df(6))
    with pytest.raises(StreamingQueryException, match="was replaced"):
        collect_stream_ids(table.stream(), workspace)


def test_lake_stream_ignores_uncommitted_append(spark, workspace, fail_once_at):
    def make_record_df(price: str):
        return create_df(
            spark, [("A", "a", "2024-01-01", "10:00:00", price)], LAKE_RECORD
        )

    fail_once_at("crawler_lake", midway=True)
    with pytest.raises(InterruptedError):
        workspace.crawler_lake.append(make_record_df("12"))
    ingest.start_ingestion(workspace).awaitTermination()
    workspace.crawler_lake.append(make_record_df("1249.90"))
    ingest.start_ingestion(workspace).awaitTermination()
    assert rows_of(workspace.observations.read().select("valor")) == [("1249.90",)]


def test_interrupted_input_write_is_not_double_counted(data, workspace, fail_once_at):
    fail_once_at("inbox/observations", write=2, midway=True)
    with pytest.raises(InterruptedError):
        streams.stream_collection_runs(data.spark, data.folder, workspace.root)
    result_df = streams.stream_collection_runs(data.spark, data.folder, workspace.root)
    assert_matches_sql(result_df, data.folder, sql_of("stream_collection_runs"))


def run_with_restart(plan, data, workspace, fail_once_at, table_name):
    """Fail a plan just after its second batch writes to ``table_name``, then rerun it.

    On the rerun, the inputs also contain an uncommitted write, and the modification time of
    every new file is backdated to the epoch.
    """
    fail_once_at(table_name, write=2, after=True)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        plan(data.spark, data.folder, workspace.root)
    for first_commit_dir in list(Path(workspace.root).rglob("commit=*-part-0/")):
        uncommitted_dir = first_commit_dir.with_name("commit=00000009-append")
        shutil.copytree(
            first_commit_dir,
            uncommitted_dir,
            ignore=shutil.ignore_patterns("*_SUCCESS*"),
        )
    original_write = CommitFolder.write

    def write_backdated(folder: CommitFolder, *args):
        commit = original_write(folder, *args)
        for file in Path(folder.path).rglob("*"):
            os.utime(file, (0, 0))
        return commit

    with patch.object(CommitFolder, "write", write_backdated):
        return plan(data.spark, data.folder, workspace.root)


def test_snapshot_upsert_is_idempotent_on_batch_replay(data, workspace, fail_once_at):
    result_df = run_with_restart(
        streams.stream_snapshot_upsert, data, workspace, fail_once_at, "live_snapshot"
    )
    assert_same_rows(result_df.drop("id"), fetch_sql_rows(data.folder, SNAPSHOT_VALUES))


def test_replayed_load_stores_each_key_once(data, workspace, fail_once_at):
    result_df = run_with_restart(
        streams.stream_lake_ingest, data, workspace, fail_once_at, "observations"
    )
    assert_matches_sql(result_df.drop("id"), data.folder, sql_of("new_observations"))
    first_id = data.observations.agg(F.max("id")).first()[0] + 1
    new_ids = sorted(row_id for (row_id,) in rows_of(result_df.select("id")))
    assert new_ids == list(range(first_id, first_id + len(new_ids)))
