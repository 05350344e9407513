"""Run vectorised code over a text column in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from vitrine.llm.arrays import bounded_slices
from vitrine.sources.scratch import materialize, scratch_scope

CHUNK_BYTES = 512 << 10
# Per-row overhead added to the text size, so that a chunk of empty strings is bounded too.
_ROW_BYTES = 64
_BATCH_BYTES = 4 << 20
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(name: str) -> Column:
    """Cast a column to valid UTF-8, replacing nulls with the empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts totalling about ``chunk_bytes``. A longer text gets its own."""
    return bounded_slices(pc.binary_length(texts).to_numpy() + _ROW_BYTES, chunk_bytes)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the Arrow batches sent to Python to a few megabytes.

    Each batch is held twice in the JVM and once in Python, all off-heap, where Spark cannot
    spill it. The previous session setting is restored on exit.
    """
    previous = spark.conf.get(_BATCH_BYTES_KEY, None)
    spark.conf.set(_BATCH_BYTES_KEY, _BATCH_BYTES)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(_BATCH_BYTES_KEY)
        else:
            spark.conf.set(_BATCH_BYTES_KEY, previous)


def with_arrow_columns(
    df: DataFrame,
    schema_ddl: str,
    compute: Callable[..., Sequence],
    *inputs: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema_ddl`` using an Arrow UDF, without a shuffle.

    ``compute`` takes a chunk of each of the ``inputs`` as Arrow arrays and returns one array per
    new column. The first input must be a non-null string or binary column, and determines the
    chunk boundaries. The other columns of ``df`` never leave the JVM.
    """
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    def compute_chunk(arrays: list[pa.Array]) -> pa.StructArray:
        results = [
            pa.array(values, field.type)
            for values, field in zip(compute(*arrays), fields)
        ]
        return pa.StructArray.from_arrays(results, fields=fields)

    @F.arrow_udf(schema)
    def compute_batch(*arrays: pa.Array) -> pa.Array:
        slices = iter_text_chunks(arrays[0], chunk_bytes)
        chunks = [
            compute_chunk([array[row_slice] for array in arrays])
            for row_slice in slices
        ]
        return pa.chunked_array(chunks, pa.struct(fields)).combine_chunks()

    # Unpack through a generator so that filter pushdown cannot evaluate the UDF a second time.
    temp_column = make_unique_column_name(df, "_computed")
    df = df.withColumn(temp_column, F.array(compute_batch(*inputs))).drop(*schema.names)
    return df.select("*", F.inline_outer(temp_column)).drop(temp_column)


def apply_in_passes(
    df: DataFrame, passes: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply transforms with large task payloads in separate passes, so a task holds only one.

    Results are materialized between passes, and only the latest intermediate result is retained.
    """
    with scratch_scope() as scope:
        materialized = None
        for pass_index, transform in enumerate(passes):
            if pass_index:
                df = materialized = materialize(df)
                scope.free_all_but(materialized)
            df = transform(df)
        if materialized is not None:
            scope.hand_on(materialized)
    return df
