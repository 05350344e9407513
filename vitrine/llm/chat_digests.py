"""Compute counts and SHA-256 digests of conversations by parsing their formatted transcripts.

Matching digests of the source rows prove that formatting was lossless. A digest covers the whole
conversation in order, but Spark's ``sha2`` hashes only a single value. Single-part conversations
are therefore hashed without a shuffle, and longer ones are hashed incrementally, part by part.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitrine.llm.chat import parse_turns, extract_loss_text
from vitrine.operators.lookup import Lookup
from vitrine.sources.scratch import materialize_with_metrics


def compute_transcript_digests(transcripts: DataFrame) -> DataFrame:
    """Summarise the output of ``format_conversations`` in one row per ``conv_id``, including null.

    - ``n_turns``, and ``turns_sha256`` of each turn's role and text, each newline-terminated;
    - ``loss_chars`` and ``loss_sha256`` of all unescaped text covered by the loss mask;
    - ``formatted_chars``: the total length of all parts.

    Other columns are ignored, and empty input produces empty output. Only multi-part conversations
    are shuffled, and they are streamed rather than fully loaded into memory.
    """
    materialized, metrics = materialize_with_metrics(
        transcripts.select("conv_id", "part", "formatted", "loss_spans"),
        last_part=F.max("part"),
    )
    if not metrics["last_part"]:
        return _digest_single_part(_parse_transcripts(materialized))
    join_key = F.struct("conv_id").alias("conversation")
    multi_part_keys = Lookup.store(
        materialized.where(F.col("part") == 1).select(join_key)
    )
    parts = _parse_transcripts(materialized).select("*", join_key)
    single_part_digests = _digest_single_part(
        multi_part_keys.join(parts, ["conversation"], "left_anti")
    )
    multi_part_df = multi_part_keys.join(parts, ["conversation"], "left_semi").drop(
        "conversation"
    )
    return single_part_digests.union(
        _digest_sorted_parts(multi_part_df, single_part_digests.schema)
    )


def _parse_transcripts(transcripts: DataFrame) -> DataFrame:
    """Return each part's counts, and the ``turns`` and ``loss`` text to be hashed."""
    formatted = F.col("formatted")
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return transcripts.withColumn("turns", parse_turns(formatted)).select(
        "conv_id",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(lines, "").alias("turns"),
        extract_loss_text(formatted, F.col("loss_spans")).alias("loss"),
        F.length(formatted).alias("formatted_chars"),
    )


def _digest_single_part(conversations: DataFrame) -> DataFrame:
    return conversations.select(
        "conv_id",
        F.col("n_turns").cast("long"),
        F.sha2("turns", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long"),
    )


def _digest_sorted_parts(parts: DataFrame, schema: StructType) -> DataFrame:
    """Compute counts and digests incrementally. Spark sorts the parts, spilling if necessary."""
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, conv_parts in groupby(rows, itemgetter("conv_id")):
            turns_hash = sha256()
            loss_hash = sha256()
            n_turns = 0
            loss_chars = 0
            formatted_chars = 0
            for part in conv_parts:
                turns_hash.update(part["turns"].encode())
                loss_hash.update(part["loss"].encode())
                n_turns += part["n_turns"]
                loss_chars += len(part["loss"])
                formatted_chars += part["formatted_chars"]
            row = (
                conv_id,
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
                formatted_chars,
            )
            yield pa.record_batch([[value] for value in row], schema=arrow_schema)

    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(digest_partition, schema)
