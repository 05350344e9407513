"""Tests for tables, lakes, scratch space and the database."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, rows_of
from tests.made_up import make_daily_observations, create_df
from vitrine.schemas import LAKE_RECORD, LONG, OBSERVATION, schema_of
from vitrine.sources.lake import CsvLake
from vitrine.sources.scratch import (
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_dir,
)

ID_SCHEMA = schema_of(id=LONG)


def collect_ids(df) -> list[int]:
    return sorted(row[0] for row in rows_of(df))


def test_table_reads_latest_replacement_and_later_appends(spark, workspace, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "old"))
    table = workspace.table("numbers", ID_SCHEMA, starts_as=str(tmp_path / "old"))
    table.append(spark.range(0))
    assert table.greatest("id") == 1
    table.append(spark.range(2, 4))
    before_replace_df = table.read()
    table.replace(table.read().where("id > 2"))
    table.append_missing(spark.range(3, 5), ["id"])
    assert collect_ids(table.read()) == [3, 4]
    assert collect_ids(before_replace_df) == [0, 1, 2, 3]


def test_failed_write_leaves_table_unchanged(spark, workspace):
    table = workspace.table("numbers", ID_SCHEMA)
    table.append(spark.range(2))
    failing_df = spark.range(9).select(
        F.when(F.col("id") == 8, F.raise_error("lost")).alias("id")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    table.append(spark.range(2, 3))
    assert collect_ids(table.read()) == [0, 1, 2]


def test_merge_can_empty_a_month_partition(spark, workspace):
    rows = make_daily_observations("a", range(40))
    table = workspace.observations
    table.append(create_df(spark, rows))
    table.merge(create_df(spark, []), dropping=create_df(spark, rows[:31]))
    assert_same_rows(table.read(), rows[31:])
    assert_same_rows(table.read(as_of=1), rows)


def test_labelled_write_is_idempotent(spark, workspace):
    table = workspace.table("numbers", ID_SCHEMA)
    assert table.append(spark.range(2), "batch-1") == table.append(
        spark.range(5), "batch-1"
    )
    assert collect_ids(table.read()) == [0, 1]


@pytest.mark.parametrize("header", [False, True])
def test_text_round_trips_through_lake(spark, tmp_path, header):
    records = [
        ("Feirazul", 'a,"b"\\ é ', "2024-01-01", "10:00:00", " \t1249,90"),
        ("#first", '"quoted"', "2024-01-02", "10:00:00", "1\n2\r\n3\r"),
        (None, " ", "2024-01-02", "10:00:00", None),
    ]
    lake = CsvLake(spark, str(tmp_path / "lake"), header)
    assert lake.read().isEmpty() and lake.lines().isEmpty()
    lake.append(create_df(spark, records, LAKE_RECORD))
    lake.append(create_df(spark, records, LAKE_RECORD), by_date=True)
    assert_same_rows(lake.read(), records * 2)
    assert_same_rows(lake.read(["2024-01-01"]), records[:1] * 2)
    first_lines = {
        file.read_text().split("\n")[0] for file in (tmp_path / "lake").rglob("*.csv")
    }
    assert (first_lines == {"site,link,data,hora,valor"}) == header


def test_lake_preserves_line_order_across_file_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": 2_000})
    (tmp_path / "z.csv").write_text("".join(f"{n}\r\n" for n in range(3_000, 6_000)))
    (tmp_path / "y.csv").write_text("".join(f"{n}\n" for n in range(3_000)))
    lake = CsvLake(spark, str(tmp_path))
    lake.append(create_df(spark, [("a", "b", "c", "d", "e")], LAKE_RECORD))
    rows = rows_of(lake.lines().orderBy("position").select("raw_line"))
    assert [line for (line,) in rows] == [*map(str, range(6_000)), "a,b,c,d,e"]


def test_lake_ignores_uncommitted_append(spark, tmp_path):
    uncommitted_dir = tmp_path / "commit=00000001-append"
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.csv").write_text("half,a,line")
    lake = CsvLake(spark, str(tmp_path))
    lake.append(create_df(spark, [("a", "b", "c", "d", "e")], LAKE_RECORD))
    assert lake.read().count() == lake.lines().count() == 1


def test_scratch_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    unscoped_dir = create_scratch_folder(spark)
    with scratch_scope():
        scoped_dir = create_scratch_folder(spark)
    assert unscoped_dir.startswith(get_checkpoint_dir(spark))
    assert Path(unscoped_dir.removeprefix("file:")).exists()
    assert not Path(scoped_dir.removeprefix("file:")).exists()
