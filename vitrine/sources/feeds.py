"""Streams whose batches name rows instead of holding them."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class StreamSource:
    """A streaming DataFrame paired with a function that loads the rows of each micro-batch.

    A table's stream emits the names of completed commits, and ``rows_in`` reads their files.
    Spark's checkpoint records the names, so a replayed batch yields the same rows.
    """

    stream: DataFrame
    rows_in: Callable[[DataFrame], DataFrame]

    @classmethod
    def of(cls, source: Self | DataFrame) -> Self:
        """Wrap a streaming DataFrame as a pass-through source, or return a source unchanged."""
        return (
            source
            if isinstance(source, cls)
            else cls(source, lambda batch_df: batch_df)
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        return StreamSource(self.stream, lambda batch_df: func(self.rows_in(batch_df)))

    def union(self, other: Self) -> Self:
        """Union two sources by column name, filling missing columns with nulls."""
        sources = {"first": self, "second": other}

        def read_batch(batch_df: DataFrame) -> DataFrame:
            first_df, second_df = (
                source.rows_in(batch_df.where(F.isnotnull(alias)).select(f"{alias}.*"))
                for alias, source in sources.items()
            )
            return first_df.unionByName(second_df, allowMissingColumns=True)

        streams = [
            source.stream.select(F.struct("*").alias(alias))
            for alias, source in sources.items()
        ]
        return StreamSource(
            streams[0].unionByName(streams[1], allowMissingColumns=True), read_batch
        )


Stream = StreamSource | DataFrame
