"""CSV data lakes that serve as landing zones for the collectors' observations."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.schemas import BOOLEAN, LAKE_FIELDS, LAKE_RECORD, LONG, TEXT, schema_of
from vitrine.sources.dataset import create_empty_df
from vitrine.sources.feeds import StreamSource
from vitrine.sources.folders import (
    UNLIMITED_FILE_AGE_OPTIONS,
    COMMIT_COLUMN,
    Commit,
    CommitFolder,
)

_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TEXT_READ_OPTIONS = {"recursiveFileLookup": True, "lineSep": "\n"}
_SOURCE_LINE_SCHEMA = schema_of(
    raw_line=TEXT, appended=BOOLEAN, source_file=TEXT, block_start=LONG
)


def with_position(lines: DataFrame) -> DataFrame:
    """Add a ``position`` sort key that preserves source order. Apply it directly after the scan.

    A task reads each file block sequentially, so a counter orders the lines within a block. Use
    the position only for ordering: its value depends on how the files are split.
    """
    counter = F.monotonically_increasing_id().alias("counter")
    position = F.struct("appended", "source_file", "block_start", counter)
    return lines.select("raw_line", position.alias("position"))


class CsvLake:
    """A folder of UTF-8 CSV files with the fields ``site,link,data,hora,valor``.

    Files that other programs put into the folder come first, in the order of their paths. The
    lake's own appends follow in the order in which they were made. A missing folder is empty.
    """

    def __init__(self, spark: SparkSession, path: str, header: bool = False):
        self.spark = spark
        self.header = header
        self.folder = CommitFolder(spark, path)

    def create_if_absent(self) -> None:
        self.folder.create()

    def append(
        self, observations: DataFrame, label: str = "", by_date: bool = False
    ) -> Commit:
        """Append observations as new files, partitioned by date if ``by_date`` is set."""
        records_df = observations.select(LAKE_FIELDS)
        if by_date:
            writer = records_df.withColumn("day", F.col("data")).write.partitionBy(
                "day"
            )
        else:
            writer = records_df.write
        return self.folder.write(
            writer.format("csv").options(header=self.header, **_CSV_OPTIONS), label
        )

    def restore(self, lines: DataFrame, label: str = "restored") -> Commit:
        """Restore archived lines ``(file_name, line_no, raw_line)`` to text files.

        The lines are range-partitioned into evenly sized part files whose names sort in line
        order, so they are read back unchanged.
        """
        sorted_df = lines.orderBy("file_name", "line_no").select("raw_line")
        return self.folder.write(sorted_df.write.format("text"), label)

    def read(self, dates: list[str] | None = None) -> DataFrame:
        """Read the lake's records. Files must be well-formed CSV, such as the lake's own appends.

        If ``dates`` is given, only those dates are returned and other date partitions are pruned.
        """
        if not self.folder.exists():
            return create_empty_df(self.spark, LAKE_RECORD)
        reader = self.spark.read.schema(LAKE_RECORD).options(
            recursiveFileLookup=True, **_CSV_OPTIONS
        )
        records_df = self._finished(
            reader.csv(self.folder.path, header=self.header, multiLine=True)
        )
        if dates is None:
            return records_df
        partition_day = F.regexp_extract(
            "_metadata.file_path", "/day=([^/]*)/[^/]*$", 1
        )
        return records_df.where(
            partition_day.isin("", *dates) & F.col("data").isin(dates)
        )

    def lines(self) -> DataFrame:
        """Read all lines, even malformed ones, as ``(raw_line, position)``.

        Large files are split across tasks.
        """
        if not self.folder.exists():
            return with_position(create_empty_df(self.spark, _SOURCE_LINE_SCHEMA))
        raw_df = self.spark.read.options(**_TEXT_READ_OPTIONS).text(self.folder.path)
        return with_position(self._located(self._finished(raw_df)))

    def lines_of(
        self, commits: Sequence[Commit], paths: Sequence[str] = ()
    ) -> DataFrame:
        """Like ``lines``, but read only the given commits and paths from ``outside_files``."""
        return with_position(self._located_in(commits, paths))

    def outside_files(self) -> DataFrame | None:
        """List external files as ``(path, length, modified)``, or return None if there are none."""
        excluded_prefixes = f"{COMMIT_COLUMN}=", "_", "."
        if all(
            name.startswith(excluded_prefixes) for name in self.folder.matching("*")
        ):
            return None
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load(self.folder.path)
        modified = F.unix_micros("modificationTime").alias("modified")
        return files_df.where(~_is_appended(F.col("path"))).select(
            "path", "length", modified
        )

    def stream_lines(self, files_per_batch: int | None = None) -> StreamSource:
        """Stream ``lines`` from external files as they arrive and from appends once committed."""

        def read_appended_lines(batch_df: DataFrame) -> DataFrame:
            return self._located_in(self.folder.announced(batch_df)[0])

        append_source = StreamSource(self.folder.announcements(), read_appended_lines)
        reader = self.spark.readStream.options(
            **_TEXT_READ_OPTIONS, **UNLIMITED_FILE_AGE_OPTIONS
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        external_df = self._located(reader.text(self.folder.path)).where(
            ~F.col("appended")
        )
        return (
            StreamSource.of(external_df).union(append_source).transform(with_position)
        )

    def _located_in(
        self, commits: Sequence[Commit], paths: Sequence[str] = ()
    ) -> DataFrame:
        escaped_paths = [re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path) for path in paths]
        source_paths = [
            *escaped_paths,
            *(f"{self.folder.path}/{commit.name}" for commit in commits),
        ]
        if not source_paths:
            return create_empty_df(self.spark, _SOURCE_LINE_SCHEMA)
        return self._located(
            self.spark.read.options(**_TEXT_READ_OPTIONS).text(source_paths)
        )

    def _finished(self, df: DataFrame) -> DataFrame:
        """Filter out rows from incomplete commits."""
        for commit in set(self.folder.started()) - set(self.folder.commits()):
            df = df.where(~F.col("_metadata.file_path").contains(f"/{commit.name}/"))
        return df

    @staticmethod
    def _located(df: DataFrame) -> DataFrame:
        """Select each line with its source file metadata.

        Trailing carriage returns are stripped only from external files, which may use CRLF line
        endings. In the lake's own files, a carriage return is data.
        """
        path = F.col("_metadata.file_path")
        line = F.col("value")
        has_crlf = line.endswith("\r") & ~_is_appended(path)
        return df.select(
            F.when(has_crlf, F.rtrim(line, F.lit("\r")))
            .otherwise(line)
            .alias("raw_line"),
            _is_appended(path).alias("appended"),
            path.alias("source_file"),
            F.col("_metadata.file_block_start").alias("block_start"),
        )


def _is_appended(path: Column) -> Column:
    return path.contains(f"/{COMMIT_COLUMN}=")
