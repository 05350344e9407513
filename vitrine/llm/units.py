"""Count text units, such as words or n-grams, and sum per-unit values for each text."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.arrays import to_list_array, from_binary_array, mix64, reduce_rows
from vitrine.llm.batches import (
    small_batches,
    iter_text_chunks,
    sanitize_text,
    with_arrow_columns,
)
from vitrine.sources.scratch import materialize

_CHUNK_BYTES = 1 << 20
# A task flushes its counts above this size, which bounds its memory use for any kind of unit.
_MAX_BUFFER_BYTES = 16 << 20
_SHARDS = 8
# Fixed overhead per table, so that many small tables also count towards the limit.
_TABLE_BYTES = 2 << 10
# Longer units are never broadcast, however frequent they are.
_LONGEST_COMMON_UNIT = 1024


@dataclass(frozen=True)
class Units:
    """A tokenizer. ``cut`` returns the units of a batch of texts and each text's offsets."""

    sql_type: str
    cut: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

    def of(self, texts: pa.Array) -> pa.Array:
        return self.cut(texts)[0]


class _ShardedCountBuffer:
    """A buffer of ``(label, unit, n)`` rows.

    Rows are sharded by unit because aggregating them takes several times their size in memory.
    """

    def __init__(self):
        self.shards: dict[int, list[pa.Table]] = defaultdict(list)
        self.nbytes = 0

    def add(self, counts: pa.Table) -> None:
        shard_ids = _shard_of(counts["unit"].combine_chunks())
        for shard in range(_SHARDS):
            self.shards[shard].append(counts.take(np.flatnonzero(shard_ids == shard)))
        self.nbytes += counts.nbytes + _SHARDS * _TABLE_BYTES

    def sum_up(self) -> None:
        for tables in self.shards.values():
            groups = pa.concat_tables(tables).group_by(
                ["label", "unit"], use_threads=False
            )
            sums = groups.aggregate([("n", "sum")]).select(["label", "unit", "n_sum"])
            tables[:] = [sums.rename_columns(["label", "unit", "n"])]
        self.nbytes = sum(table.nbytes for (table,) in self.shards.values())
        # Arrow's pool retains freed memory, and workers are reused across tasks.
        pa.default_memory_pool().release_unused()

    def hand_on(self) -> Iterator[pa.RecordBatch]:
        while self.shards:
            yield from _copied_batches(pa.concat_tables(self.shards.popitem()[1]))
        self.nbytes = 0
        pa.default_memory_pool().release_unused()


def partial_counts(
    labelled_df: DataFrame,
    sql_type: str,
    tokenize: Callable[[pa.Array], pa.Array],
    chunk_bytes: int = _CHUNK_BYTES,
) -> DataFrame:
    """Return partial counts ``(label, unit, n)`` for ``(label, text)`` rows with a non-null label.

    Each task pre-aggregates its input, so a frequent unit produces few output rows. The caller
    performs the final aggregation.
    """

    def iter_chunk_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"], chunk_bytes):
                labels = batch["label"][chunk]
                texts = batch["text"][chunk]
                for label in labels.unique():
                    unit, n = _value_counts(
                        tokenize(texts.filter(pc.equal(labels, label)))
                    )
                    yield pa.table(
                        {"label": pa.repeat(label, len(n)), "unit": unit, "n": n}
                    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = _ShardedCountBuffer()
        for counts in iter_chunk_counts(batches):
            buffer.add(counts)
            if buffer.nbytes > 2 * _MAX_BUFFER_BYTES:
                buffer.sum_up()
                if buffer.nbytes > _MAX_BUFFER_BYTES:
                    yield from buffer.hand_on()
        buffer.sum_up()
        yield from buffer.hand_on()

    df = labelled_df.where(F.col("label").isNotNull()).select(
        "label", sanitize_text("text").alias("text")
    )
    return df.mapInArrow(
        count_partition, f"label {df.dtypes[0][1]}, unit {sql_type}, n long"
    )


@dataclass(frozen=True)
class UnitValues:
    """A materialized ``table`` of each corpus ``unit``, its frequency (``seen``) and its values."""

    units: Units
    table: DataFrame

    @property
    def names(self) -> list[str]:
        return [name for name in self.table.columns if name not in ("unit", "seen")]

    def most_common(self, max_bytes: int) -> pa.Table:
        """Collect the most frequent units and their values, up to a measured ``max_bytes``."""
        size = F.octet_length("unit") if self.units.sql_type == "binary" else F.lit(8)
        table = self.table.where(size <= _LONGEST_COMMON_UNIT)
        freq_bucket = F.floor(8 * F.log2("seen"))
        bucket_sizes = (
            table.groupBy(freq_bucket).agg(F.sum(size + 8 * len(self.names))).collect()
        )
        min_bucket = float("inf")
        for bucket, n_bytes in sorted(bucket_sizes, reverse=True):
            if (max_bytes := max_bytes - n_bytes) < 0:
                break
            min_bucket = bucket
        values = (F.col(name).cast("double") for name in self.names)
        return (
            table.where(freq_bucket >= min_bucket)
            .select("unit", *values)
            .toArrow()
            .combine_chunks()
        )


@dataclass(frozen=True)
class _CommonUnits:
    """An in-memory ``table`` of frequent units and their values, indexed once per task."""

    units: Units
    table: pa.Table

    @cached_property
    def index(self) -> pd.Index:
        return _to_index_keys(self.table["unit"])

    @cached_property
    def values(self) -> list[np.ndarray]:
        """The value columns, each with a trailing zero for units missing from the table."""
        return [np.append(column, 0.0) for column in self.table.columns[1:]]

    def places(self, units: pa.Array) -> np.ndarray:
        """Return each unit's row index, or -1. Only distinct words become Python objects."""
        if pa.types.is_integer(units.type):
            return self.index.get_indexer(_to_index_keys(units))
        words = units.dictionary_encode()
        return self.index.get_indexer(_to_index_keys(words.dictionary)).take(
            words.indices.to_numpy()
        )


def sum_per_text(
    docs: DataFrame, lookups: Sequence[UnitValues], broadcast_bytes: int = 8 << 20
) -> DataFrame:
    """Replace each row's ``text`` with the sum of each value column over that text's units.

    Up to ``broadcast_bytes`` of each lookup's most frequent units are broadcast and summed
    map-side. The rest go through an exact join; they are rare, so they cannot cause skew.
    """
    names = [name for lookup in lookups for name in lookup.names]
    passthrough = F.struct("*").withField("text", F.lit("")).alias("row")
    df = docs.drop(*names).select(passthrough, "text")
    schema_fields = [f"{name} double" for name in names]
    schema_fields += [
        f"rare_{n} array<{lookup.units.sql_type}>" for n, lookup in enumerate(lookups)
    ]
    common = [
        _CommonUnits(lookup.units, lookup.most_common(broadcast_bytes))
        for lookup in lookups
    ]
    sum_common_units = partial(_sum_common, common)
    df = with_arrow_columns(
        df, ",".join(schema_fields), sum_common_units, sanitize_text("text")
    )
    with small_batches(docs.sparkSession):
        # Materialize the non-deterministic join key before use, so a task retry cannot change it.
        df = materialize(
            df.drop("text").withColumn("key", F.monotonically_increasing_id())
        )

    def add_rare_sums(sums: DataFrame, n: int) -> DataFrame:
        lookup = lookups[n]
        rare = df.select("key", F.explode(f"rare_{n}").alias("unit")).join(
            lookup.table, "unit"
        )
        rare_sums = F.struct(*(F.sum(name).alias(name) for name in lookup.names))
        totals = {
            x: F.col(x) + F.coalesce(F.col("rest")[x], F.lit(0)) for x in lookup.names
        }
        joined = sums.join(
            rare.groupBy("key").agg(rare_sums.alias("rest")), "key", "left"
        )
        return joined.withColumns(totals).drop("rest")

    return (
        reduce(add_rare_sums, range(len(lookups)), df)
        .select("row.*", *names)
        .drop("text")
    )


def _value_counts(units: pa.Array) -> Sequence:
    """Return distinct units and their counts. For integers, sorting is much faster than hashing."""
    if pa.types.is_integer(units.type):
        return np.unique(units.to_numpy(), return_counts=True)
    return units.value_counts().flatten()


def _shard_of(units: pa.Array) -> np.ndarray:
    if pa.types.is_integer(units.type):
        keys = units.to_numpy()
    else:
        keys = reduce_rows(np.bitwise_xor, *from_binary_array(units))
    return mix64(keys.astype(np.uint64)) % _SHARDS


def _copied_batches(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Copy the table into small batches.

    Spark retains the last batch, so a zero-copy slice would keep the whole table in memory.
    """
    n_rows = 1 + len(table) * _CHUNK_BYTES // max(table.nbytes, 1)
    return (pa.concat_batches([batch]) for batch in table.to_batches(n_rows))


def _to_index_keys(units: pa.Array | pa.ChunkedArray) -> pd.Index:
    """Convert units to index keys.

    Integers are mixed bijectively because pandas hashes packed bytes poorly.
    """
    keys = units.to_numpy(zero_copy_only=False)
    if pa.types.is_integer(units.type):
        keys = mix64(keys.astype(np.uint64))
    return pd.Index(keys, dtype=keys.dtype, copy=False)


def _sum_common(common: list[_CommonUnits], texts: pa.Array) -> list:
    """Return per-text sums over common units, followed by per-text lists of rare units."""
    sums, rare_units = [], []
    for lookup in common:
        units, offsets = lookup.units.cut(texts)
        indices = lookup.places(units)
        sums += [
            reduce_rows(np.add, values.take(indices), offsets)
            for values in lookup.values
        ]
        rare = np.flatnonzero(indices < 0)
        rare_units.append(
            to_list_array(units.take(rare), np.searchsorted(rare, offsets))
        )
    return sums + rare_units
