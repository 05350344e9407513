"""Joins that handle skewed join keys."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import isqrt
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from vitrine.operators.slicing import rows_per_slice
from vitrine.settings import MAX_BROADCAST_BYTES
from vitrine.sources.scratch import materialize_with_metrics

_BYTES_PER_FIELD = 8


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``df`` in bytes."""
    non_numeric_cols = [
        field.name for field in df.schema if not isinstance(field.dataType, NumericType)
    ]
    lengths = (
        F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0))
        for name in non_numeric_cols
    )
    row_bytes = sum(lengths, F.lit(_BYTES_PER_FIELD * (len(df.columns) + 1)))
    return F.coalesce(F.sum(row_bytes), F.lit(0))


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup ``table`` with one or a few rows per key, and its estimated size."""

    table: DataFrame
    n_bytes: int

    @classmethod
    def store(cls, df: DataFrame) -> Self:
        materialized_df, metrics = materialize_with_metrics(df, bytes=total_bytes(df))
        return cls(materialized_df, metrics["bytes"])

    @property
    def is_empty(self) -> bool:
        return self.n_bytes == 0

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough for ``join`` to broadcast."""
        return self.n_bytes <= MAX_BROADCAST_BYTES.read(self.table.sparkSession)

    def select(self, *columns: Column | str) -> Self:
        """Project the table onto ``columns``, keeping the original size estimate."""
        return replace(self, table=self.table.select(*columns))

    def join(
        self,
        df: DataFrame,
        join_keys: Sequence[str],
        how: str = "inner",
        counted_in: str | None = None,
    ) -> DataFrame:
        """Join ``df`` with the lookup table, broadcasting the table if it is small enough.

        Otherwise, use a salted shuffle join: each hot key is spread over several tasks, and its
        lookup rows are replicated to each. ``how`` is ``inner``, ``left``, ``left_semi`` or
        ``left_anti``. If a lookup column already holds the row count per key in ``df``, pass its
        name as ``counted_in`` to avoid recounting.
        """
        join_keys = list(join_keys)
        if self.is_small:
            return df.join(F.broadcast(self.table), join_keys, how)
        if counted_in:
            counts = self.table.select(*join_keys, F.col(counted_in).alias("count"))
            metrics = counts.agg(F.sum("count").alias("rows")).first()
        else:
            counts, metrics = materialize_with_metrics(
                df.groupBy(*join_keys).count(), rows=F.sum("count")
            )
        slice_size = rows_per_slice(df.sparkSession, metrics["rows"] or 0)
        # Safe to broadcast: each hot key exceeds a slice, so there are fewer hot keys than slices.
        hot_keys = counts.where(F.col("count") > slice_size)
        hot_keys = F.broadcast(
            hot_keys.select(
                *join_keys, F.ceil(F.col("count") / slice_size).alias("_salts")
            )
        )
        return _join_salted(df, self.table, join_keys, how, hot_keys)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    counted_in: str | None = None,
) -> DataFrame:
    """Materialize ``lookup_df`` and join it to ``df`` using ``Lookup.join``."""
    return Lookup.store(lookup_df).join(df, join_keys, how, counted_in)


def join_many(left: DataFrame, right: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join that handles skew on both sides.

    Both inputs are scanned more than once, so they should be cheap to read.

    Adaptive query execution (AQE) considers only input size, not output size. Here, a key that
    produces more than one slice of output is salted over a grid of tasks, with each cell joining a
    subset of each side.

    Keys are counted by hash. If the hashes common to both sides are small enough to broadcast, all
    other rows are filtered out before the shuffle. The join still uses the actual keys, so a hash
    collision only makes two keys share a grid.
    """
    join_keys = list(join_keys)
    # Cast keys to a common type, since equal values of different types can hash differently.
    key_schema = left.select(*join_keys).union(right.select(*join_keys)).schema
    key_hash = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in key_schema)
    )
    sides = {
        "_row": left.withColumn("_hash", key_hash),
        "_column": right.withColumn("_hash", key_hash),
    }
    hash_dfs = [
        df.select("_hash", F.lit(name).alias("side")) for name, df in sides.items()
    ]
    count_exprs = [F.count_if(F.col("side") == name).alias(name) for name in sides]
    n_pairs = F.col("_row").cast("double") * F.col("_column")
    counts = (
        hash_dfs[0]
        .union(hash_dfs[1])
        .groupBy("_hash")
        .agg(*count_exprs)
        .where(n_pairs > 0)
    )
    counts, metrics = materialize_with_metrics(
        counts, pairs=F.sum(n_pairs), bytes=total_bytes(counts.select("_hash"))
    )
    common_hashes = Lookup(counts.select("_hash"), metrics["bytes"])
    slice_size = rows_per_slice(left.sparkSession, int(metrics["pairs"] or 0))
    grid_shape = F.struct(
        *(F.ceil(F.col(name) / isqrt(slice_size)).alias(name) for name in sides)
    )
    hot_keys = F.broadcast(
        counts.where(n_pairs > float(slice_size)).select(
            "_hash", grid_shape.alias("_grid")
        )
    )

    def salt_side(side: str, other_side: str) -> DataFrame:
        n_salts, n_replicas = (
            F.coalesce(F.col("_grid")[name], F.lit(1)) for name in (side, other_side)
        )
        df = (
            common_hashes.join(sides[side], ["_hash"], "left_semi")
            if common_hashes.is_small
            else sides[side]
        )
        df = df.join(hot_keys, "_hash", "left")
        df = df.withColumn(
            side, F.pmod(F.xxhash64(*sides[side].columns), n_salts)
        ).drop("_hash")
        return df.withColumn(
            other_side, F.explode(F.sequence(F.lit(0), n_replicas - 1))
        ).drop("_grid")

    salted_right = salt_side("_column", "_row").hint("merge")
    return (
        salt_side("_row", "_column")
        .join(salted_right, [*join_keys, *sides])
        .drop(*sides)
    )


def _join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    how: str,
    hot_keys: DataFrame,
) -> DataFrame:
    n_salts = F.coalesce("_salts", F.lit(1))
    # Null keys never match, so they can go to any partition. Spark can hash maps only as strings.
    hashable_cols = (
        F.to_json(name) if "map<" in dtype else name for name, dtype in df.dtypes
    )
    row_hash = F.xxhash64(*hashable_cols)
    has_null_key = F.array_contains(F.array(*map(F.isnull, join_keys)), True)
    salt = (
        F.when(has_null_key, row_hash)
        .when(n_salts > 1, F.pmod(row_hash, n_salts))
        .otherwise(0)
    )
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    salted_df = (
        df.join(hot_keys, join_keys, "left").withColumn("_salt", salt).drop("_salts")
    )
    replicated_df = (
        lookup_df.join(hot_keys, join_keys, "left")
        .withColumn("_salt", all_salts)
        .drop("_salts")
    )
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )
