"""Replay a stored table through an incremental job to backfill it or test checkpoint recovery."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.jobs.workspace import Workspace

_SAMPLE_ROWS = 1_000


def split_by_range(
    df: DataFrame, column: str, *secondary_keys: str, num_splits: int = 3
) -> list[DataFrame]:
    """Split ``df`` into ranges of ``column`` with roughly equal row counts.

    ``column`` and ``secondary_keys`` together form a unique key. Range bounds come from a sample
    selected by hashing that key, so the splits are deterministic regardless of file layout.
    """
    fraction = _SAMPLE_ROWS / max(df.count(), 1)
    sample_df = df.where(F.hash(column, *secondary_keys) / 2**32 + 0.5 < fraction)
    values = sorted({value for (value,) in sample_df.select(column).collect()})
    lower_bounds = (
        sorted({values[len(values) * n // num_splits] for n in range(num_splits)})
        if values
        else []
    )
    splits = []
    for start, end in pairwise([None, *lower_bounds[1:], None]):
        split_df = df if start is None else df.where(F.col(column) >= start)
        splits.append(split_df if end is None else split_df.where(F.col(column) < end))
    return splits


def replay(
    start: Callable[..., StreamingQuery], workspace: Workspace, **tables: DataFrame
) -> None:
    """Split each table by its first column and run the job on one split per table at a time.

    ``start`` receives the workspace and a stream for each table, under the same keyword. The job
    stops between splits and resumes from its checkpoint.
    """
    staging_tables = {
        name: workspace.table(f"inbox/{name}", df.schema) for name, df in tables.items()
    }
    splits = {name: split_by_range(df, df.columns[0]) for name, df in tables.items()}
    for index in range(max(map(len, splits.values()))):
        for name, staging_table in staging_tables.items():
            for split_df in splits[name][index : index + 1]:
                staging_table.append(split_df, f"part-{index}")
        streams = {
            name: staging_table.stream()
            for name, staging_table in staging_tables.items()
        }
        start(workspace=workspace, **streams).awaitTermination()
