"""Parquet tables with atomic append, merge and overwrite operations."""

from collections.abc import Callable, Collection, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.functions.stamps import month_sql
from vitrine.schemas import TEXT, schema_of
from vitrine.sources.dataset import create_empty_df
from vitrine.sources.feeds import StreamSource
from vitrine.sources.folders import (
    COMMIT_COLUMN,
    PARQUET_OPTIONS,
    Commit,
    CommitFolder,
    WriteMode,
)
from vitrine.sources.scratch import materialize_with_metrics, scratch_scope

MONTH_COLUMN = "month"


class Table:
    """A Parquet table made up of the latest full overwrite and all subsequent commits.

    ``starts_as`` is the path of existing Parquet files with the table's initial data. They are read
    in place and never modified, so adopting a large table requires no copy. If ``dated_by`` names
    a string column that starts with a date, every commit is partitioned by month.
    ``after_write`` is called with the table after each completed write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        starts_as: str | None = None,
        partition_by: Sequence[str] = (),
        dated_by: str | None = None,
        after_write: Callable[[Self], object] | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.folder = CommitFolder(spark, path)
        self.starts_as = starts_as
        self.folder_columns = (
            [COMMIT_COLUMN, MONTH_COLUMN] if dated_by else [COMMIT_COLUMN]
        )
        self._partition_by = [*self.folder_columns[1:], *partition_by]
        self._month = dated_by and month_sql(dated_by)
        self._after_write = after_write

    def create_if_absent(self) -> None:
        self.folder.create()

    def has(self, label: str) -> bool:
        """Return whether a completed commit has this label."""
        return self.folder.has(label)

    def commits_after(self, commit_number: int, *modes: WriteMode) -> list[Commit]:
        """Return completed commits after ``commit_number``, optionally filtered by write mode."""
        later_commits = (
            commit for commit in self.folder.commits() if commit.number > commit_number
        )
        return [commit for commit in later_commits if not modes or commit.kind in modes]

    def live_commits(self, as_of: int | None = None) -> list[Commit]:
        """Return the commits in the current snapshot, or in the snapshot at commit ``as_of``."""
        commits = [
            c for c in self.folder.commits() if as_of is None or c.number <= as_of
        ]
        start_index = max(
            (i for i, commit in enumerate(commits) if commit.replaces), default=0
        )
        return commits[start_index:]

    def months_of(self, *commits: Commit) -> set[str]:
        partition_paths = (
            self.folder.matching(f"{commit.name}/{MONTH_COLUMN}=*")
            for commit in commits
        )
        return {path.rpartition("=")[2] for paths in partition_paths for path in paths}

    def read(
        self, months: Collection[str] | None = None, as_of: int | None = None
    ) -> DataFrame:
        """Read a snapshot, optionally limited to ``months``. Later writes do not affect it."""
        commits = self.live_commits(as_of)
        initial_predicate, commit_predicate = self.live_conditions(commits, months)
        committed_df = (
            self._scan(commits).where(commit_predicate).select(self.schema.names)
        )
        if initial_predicate is None:
            return committed_df
        initial_df = self.spark.read.schema(self.schema).parquet(self.starts_as)
        return (
            initial_df.where(initial_predicate)
            .select(self.schema.names)
            .union(committed_df)
        )

    def live_conditions(
        self, commits: list[Commit], months: Collection[str] | None = None
    ) -> tuple[str | None, str]:
        """Return SQL predicates for the live rows in ``starts_as`` and in the commit folders.

        The first predicate is None if there is no initial data or it has been superseded.
        """
        initial_filters = ["TRUE"]
        commit_filters = [
            _build_in_predicate(COMMIT_COLUMN, [commit.value for commit in commits])
        ]
        if months is not None:
            initial_filters.append(_build_in_predicate(self._month, months))
            commit_filters.append(_build_in_predicate(MONTH_COLUMN, months))
        rewrites = (commit for commit in commits if commit.kind is WriteMode.REWRITE)
        latest_rewrites = {
            month: commit.value
            for commit in rewrites
            for month in self.months_of(commit)
        }
        if latest_rewrites:
            initial_filters.append(
                f"NOT {_build_in_predicate(self._month, latest_rewrites)}"
            )
            commit_filters += [
                f"({MONTH_COLUMN} != '{m}' OR {COMMIT_COLUMN} >= '{c}')"
                for m, c in latest_rewrites.items()
            ]
        has_initial_data = self.starts_as and not (commits and commits[0].replaces)
        return (
            " AND ".join(initial_filters) if has_initial_data else None
        ), " AND ".join(commit_filters)

    def stream(self) -> StreamSource:
        """Stream the current snapshot, followed by each append once it is committed.

        Partition rewrites and compactions are treated as adding no rows and are skipped. A full
        overwrite fails the stream, since rows already emitted may no longer be in the table.
        """

        def read_batch(batch_df: DataFrame) -> DataFrame:
            commits, is_first_batch = self.folder.announced(batch_df)
            if is_first_batch:
                return self.read(
                    as_of=max((commit.number for commit in commits), default=0)
                )
            if any(commit.kind is WriteMode.REPLACE for commit in commits):
                raise ValueError(
                    f"{self.folder.path} was replaced: start its streams afresh"
                )
            return self.rows_of(
                *(commit for commit in commits if commit.kind is WriteMode.APPEND)
            )

        return StreamSource(self.folder.announcements(), read_batch)

    def rows_of(self, *commits: Commit, label_column: str | None = None) -> DataFrame:
        """Read the given commits, adding each commit's label as ``label_column`` if specified."""
        label = F.regexp_replace(COMMIT_COLUMN, r"\A\d+-[a-z]+-?", "")
        extra_columns = [label.alias(label_column)] if label_column else []
        return self._scan(commits).select(*self.schema.names, *extra_columns)

    def greatest(self, column: str) -> int | None:
        """Return the maximum of a column that increases with each append, such as an id.

        Commits are scanned newest first, stopping at the latest non-empty append.
        """

        def collect_max(df: DataFrame) -> list[int]:
            top_rows = df.select(column).dropna().orderBy(F.desc(column)).take(1)
            return [value for (value,) in top_rows]

        commits, max_values = self.live_commits(), []
        for commit in reversed(commits):
            max_values += (commit_max := collect_max(self.rows_of(commit)))
            if commit.replaces or (commit_max and commit.kind is WriteMode.APPEND):
                break
        else:
            max_values += collect_max(self.read(as_of=0)) if self.starts_as else []
        return max(max_values, default=None)

    def append(self, rows: DataFrame, label: str = "") -> Commit:
        """Append ``rows`` atomically. A repeated write with the same label is a no-op."""
        return self._write(rows, label, WriteMode.APPEND)

    def append_missing(self, rows: DataFrame, key_columns: Sequence[str]) -> Commit:
        """Append only the rows whose key is not already in the table."""
        return self.append(
            rows.join(self.read().select(*key_columns), list(key_columns), "left_anti")
        )

    def replace(self, rows: DataFrame, label: str = "") -> Commit:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        return self._write(rows, label, WriteMode.REPLACE)

    def compact(self) -> Commit:
        """Compact the table, including the ``starts_as`` data, into a few evenly sized files."""
        return self._write(self.read(), "", WriteMode.COMPACT)

    @scratch_scope()
    def merge(self, rows: DataFrame, dropping: DataFrame | None = None) -> None:
        """Upsert ``rows`` by id and delete the rows in ``dropping``. Requires ``dated_by``.

        If a row moves to another month, its old version must be included in ``dropping``. Only the
        affected month partitions are rewritten, in a single atomic commit.
        """
        changes_df = rows.select(*self.schema.names, F.lit(True).alias("stays"))
        if dropping is not None:
            changes_df = changes_df.union(
                dropping.select(*self.schema.names, F.lit(False))
            )
        changes_df, metrics = materialize_with_metrics(
            changes_df, months=F.collect_set(F.expr(self._month))
        )
        if months := metrics["months"]:
            unchanged_df = self.read(months).join(
                changes_df.select("id"), "id", "left_anti"
            )
            merged_df = unchanged_df.unionByName(
                changes_df.where("stays").drop("stays")
            )
            self._write(merged_df, "", WriteMode.REWRITE, months)

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        read_schema = schema_of(self.schema, **dict.fromkeys(self.folder_columns, TEXT))
        if not commits:
            return create_empty_df(self.spark, read_schema)
        reader = self.spark.read.schema(read_schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(
            *(f"{self.folder.path}/{commit.name}" for commit in commits)
        )

    def _write(
        self, rows: DataFrame, label: str, mode: WriteMode, months: Collection[str] = ()
    ) -> Commit:
        rows = rows.select(self.schema.names).to(self.schema)
        if self._month:
            rows = rows.withColumn(MONTH_COLUMN, F.expr(self._month))
        if mode is WriteMode.COMPACT:
            rows = rows.hint("rebalance", *self._partition_by)
        writer = rows.write.format("parquet").options(**PARQUET_OPTIONS)
        if self._partition_by:
            writer = writer.partitionBy(*self._partition_by)
        commit = self.folder.write(
            writer, label, mode, [f"{MONTH_COLUMN}={month}" for month in months]
        )
        if self._after_write:
            self._after_write(self)
        return commit


def _build_in_predicate(expression: str, values: Collection[str]) -> str:
    """Build a SQL ``IN`` predicate for a table's partition values, which need no escaping."""
    return (
        f"{expression} IN ({', '.join(map(repr, sorted(values)))})"
        if values
        else "FALSE"
    )
