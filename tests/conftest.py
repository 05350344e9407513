import os
from collections.abc import Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.made_up import generate_edge_case_tables, write_tables
from vitrine.jobs.workspace import Workspace
from vitrine.settings import MAX_BROADCAST_BYTES, MIN_SLICE_ROWS, local_session
from vitrine.sources.folders import CommitFolder


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = local_session(memory="4g", partitions=2)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function mapping a scale factor such as ``"0.01"`` to its sample data folder."""
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], f"sf{scale}")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def configure(spark) -> Iterator:
    """Yield a function that overrides Spark session options for the duration of one test."""
    original_conf = {}

    def set_options(options: dict) -> None:
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def fail_once_at(monkeypatch):
    """Return a function that injects a failure into one write to the named table or lake.

    The failure occurs before the write (the default), just ``after`` it, or ``midway``, which
    leaves the data files in place without the ``_SUCCESS`` marker that commits them.
    """
    original_write = CommitFolder.write

    def inject_failure(
        name: str, write: int = 1, after: bool = False, midway: bool = False
    ) -> None:
        write_counter = count(1)

        def failing_write(folder: CommitFolder, writer: DataFrameWriter, *args):
            def save_without_marker(path: str) -> None:
                DataFrameWriter.save(writer, path)
                Path(path, "_SUCCESS").unlink()
                raise InterruptedError(name)

            if folder.path.endswith(f"/{name}") and next(write_counter) == write:
                if midway:
                    writer.save = save_without_marker
                if after or midway:
                    original_write(folder, writer, *args)
                raise InterruptedError(name)
            return original_write(folder, writer, *args)

        monkeypatch.setattr(CommitFolder, "write", failing_write)

    return inject_failure


@pytest.fixture
def as_if_large(configure) -> None:
    """Force small tables through the large-table code paths, under adverse session settings."""
    configure(
        {
            MIN_SLICE_ROWS.key: 1,
            MAX_BROADCAST_BYTES.key: 0,
            "spark.sql.shuffle.partitions": 4,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 10,
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.ansi.enabled": False,
        }
    )
