"""Folder operations and atomic writes on any Hadoop-compatible file system."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from enum import StrEnum, auto
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

COMMIT_COLUMN = "commit"
_COMMIT_NAME_PATTERN = re.compile(rf"{COMMIT_COLUMN}=(\d+)-([a-z]+)-?(.*)")
_LABEL_PATTERN = re.compile(r"[\w-]*")
# Spark's readers skip a folder whose name starts with an underscore.
_ANNOUNCEMENTS, _OPENING = "_announced", "opening"

# Repeated links compress so well that a default-sized row group would hold tens of millions of
# rows. A row group cannot be split across tasks or partially skipped by an id or date filter.
PARQUET_OPTIONS = {"parquet.block.size": 4 << 20}
# By default, a file stream ignores files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem that the session uses for its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def qualified_path(self) -> str:
        return self._files.makeQualified(self._location).toString()

    def exists(self, name: str = ".") -> bool:
        return self._files.exists(self._inside(name))

    def create(self, name: str = ".") -> None:
        self._files.mkdirs(self._inside(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to the folder."""
        statuses = self._files.globStatus(self._inside(pattern)) or []
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def put(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._inside(f"_draft-{uuid4().hex}")
        output_stream = self._files.create(temp_path, False)
        output_stream.write(text.encode())
        output_stream.close()
        self._files.rename(temp_path, self._inside(name))

    def _inside(self, name: str):
        return self._hadoop_path(self._location, name)


class ProgressMarker(HadoopFolder):
    """Tracks a job's progress as a short value. The most recently recorded value is current."""

    def last(self) -> str | None:
        return max(self.matching("[0-9]*"), default="").partition("-")[2] or None

    def record(self, value: int | str) -> None:
        if str(value) != self.last():
            last_sequence_number = max(self.matching("[0-9]*"), default="0").partition(
                "-"
            )[0]
            self.create(f"{int(last_sequence_number) + 1:08d}-{value}")


class WriteMode(StrEnum):
    """How a write affects existing rows."""

    APPEND = auto()
    # Overwrites all rows.
    REPLACE = auto()
    # Rewrites the existing rows into fewer files without changing them.
    COMPACT = auto()
    # Overwrites only the partitions that have a folder in the commit.
    REWRITE = auto()


@dataclass(frozen=True, order=True)
class Commit:
    """A single write. ``label`` identifies its contents and is the idempotency key for reruns."""

    number: int
    kind: WriteMode
    label: str

    @classmethod
    def from_name(cls, name: str) -> Self:
        number, mode, label = _COMMIT_NAME_PATTERN.fullmatch(name).groups()
        return cls(int(number), WriteMode(mode), label)

    @property
    def value(self) -> str:
        """The ``COMMIT_COLUMN`` value for this commit's rows. Values sort in commit order."""
        return "-".join(filter(None, [f"{self.number:08d}", self.kind, self.label]))

    @property
    def name(self) -> str:
        return f"{COMMIT_COLUMN}={self.value}"

    @property
    def replaces(self) -> bool:
        return self.kind in (WriteMode.REPLACE, WriteMode.COMPACT)


class CommitFolder(HadoopFolder):
    """Stores each write in a new numbered subfolder. Concurrent writers are not supported.

    A commit is complete once Spark writes its ``_SUCCESS`` marker, so readers never see partial
    writes. Data is never renamed, overwritten or deleted, so this is also safe on object stores.
    """

    def commits(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        markers = self.matching(f"{COMMIT_COLUMN}=*/_SUCCESS")
        return sorted(Commit.from_name(marker.split("/")[0]) for marker in markers)

    def started(self) -> list[Commit]:
        """Return all commits, including incomplete ones."""
        return sorted(map(Commit.from_name, self.matching(f"{COMMIT_COLUMN}=*")))

    def has(self, label: str) -> bool:
        return any(commit.label == label for commit in self.commits())

    def write(
        self,
        writer: DataFrameWriter,
        label: str = "",
        mode: WriteMode = WriteMode.APPEND,
        partitions: Iterable[str] = (),
    ) -> Commit:
        """Write to a new commit folder, unless a completed commit already has this label.

        The folders listed in ``partitions`` are created even if they receive no rows.
        """
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label may hold only letters, digits, '_' and '-': {label!r}"
            )
        commit = (
            next((c for c in self.commits() if c.label == label), None)
            if label
            else None
        )
        if commit is None:
            commit = Commit(
                max((c.number for c in self.started()), default=0) + 1, mode, label
            )
            for partition in partitions:
                self.create(f"{commit.name}/{partition}")
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            writer.mode("append" if partitions else "errorifexists")
            writer.save(f"{self.path}/{commit.name}")
        if self.exists(_ANNOUNCEMENTS):
            self._announce()
        return commit

    def announcements(self) -> DataFrame:
        """Stream one notification per completed commit. Parse each batch with ``announced``.

        Streaming the data files directly would also pick up files from writes that never complete.
        """
        self.create(_ANNOUNCEMENTS)
        self._announce()
        return self.spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS).text(
            f"{self.path}/{_ANNOUNCEMENTS}"
        )

    @staticmethod
    def announced(batch_df: DataFrame) -> tuple[list[Commit], bool]:
        """Return the commits in an ``announcements`` batch and whether it is the first batch."""
        names = {row.value for row in batch_df.collect()}
        return sorted(map(Commit.from_name, names - {_OPENING})), _OPENING in names

    def _announce(self) -> None:
        """Publish missing notifications, including any a job missed by stopping after a commit."""
        notification_folder = HadoopFolder(self.spark, f"{self.path}/{_ANNOUNCEMENTS}")
        published_names = set(notification_folder.matching("*"))
        for name in (_OPENING, *(commit.name for commit in self.commits())):
            if name not in published_names:
                notification_folder.put(name, name)
