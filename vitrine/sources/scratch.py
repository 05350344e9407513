"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from vitrine.functions.columns import alias_columns
from vitrine.sources.folders import PARQUET_OPTIONS, HadoopFolder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="vitrine-"))
    return sc.getCheckpointDir()


class _ScratchFolder(HadoopFolder):
    """A uniquely named temporary folder for this run. The library deletes no other folders."""

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{get_checkpoint_dir(spark).rstrip('/')}/vitrine-{uuid4().hex}"
        )
        self.rows: DataFrame | None = None
        self.create()
        self._files.deleteOnExit(self._location)
        if scope := _current_scope.get():
            scope.folders.append(self)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._location)
        self._files.delete(self._location, True)


@dataclass
class ScratchScope:
    """Tracks the scratch folders created within a ``scratch_scope``."""

    outer: Self | None
    folders: list[_ScratchFolder] = field(default_factory=list)

    def free_all_but(self, *retained_dfs: DataFrame) -> None:
        """Delete this scope's folders, except those backing the given ``materialize`` results."""
        for folder in list(self.folders):
            if not any(folder.rows is df for df in retained_dfs):
                self.folders.remove(folder)
                folder.remove()

    def hand_on(self, rows: DataFrame) -> DataFrame:
        """Keep a ``materialize`` result beyond this scope, moving it to the outer scope if any."""
        folder = next(folder for folder in self.folders if folder.rows is rows)
        self.folders.remove(folder)
        if self.outer:
            self.outer.folders.append(folder)
        return rows


_current_scope: ContextVar[ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)


@contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """Delete this scope's scratch folders on exit. Intended for jobs that persist their results."""
    scope = ScratchScope(_current_scope.get())
    token = _current_scope.set(scope)
    try:
        yield scope
    finally:
        _current_scope.reset(token)
        scope.free_all_but()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder that is deleted when the ``scratch_scope`` or application ends."""
    return _ScratchFolder(spark).path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage.

    The result is written as Parquet rather than checkpointed, so downstream steps benefit from
    column pruning, predicate pushdown and accurate size statistics for join planning.
    """
    folder = _ScratchFolder(rows.sparkSession)
    rows.write.options(**PARQUET_OPTIONS).parquet(f"{folder.path}/rows")
    folder.rows = rows.sparkSession.read.schema(rows.schema).parquet(
        f"{folder.path}/rows"
    )
    return folder.rows


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and collect aggregate metrics during the write."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, *alias_columns(metrics))),
        observation.get,
    )
