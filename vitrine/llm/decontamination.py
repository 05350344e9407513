"""Find and remove benchmark contamination in training documents.

Each task splits its documents into shards and builds a word-level FM-index over each. Benchmark
n-grams are matched by backward search, their occurrences are located, and overlapping or adjacent
matches are merged into spans. Documents are never shuffled, and no word is hashed, so the result
is exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    reduce_rows,
)
from vitrine.llm.batches import (
    apply_in_passes,
    sanitize_text,
    make_unique_column_name,
    with_arrow_columns,
)
from vitrine.llm.fm_index import FMIndex
from vitrine.llm.words import NOT_ALPHANUMERIC, Words

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_FINDINGS_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_TYPE}"
)


@dataclass(frozen=True)
class _BenchmarkNgrams:
    """The n-grams of a block of benchmark items, as sequences of indices into ``vocabulary``."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window: int) -> Self:
        words = Words.of(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
        encoded = words.spellings().dictionary_encode()
        ngram_counts = np.maximum(words.counts - window + 1, words.counts > 0)
        return cls(
            vocabulary=encoded.dictionary,
            words=encoded.indices.to_numpy(),
            starts=concat_ranges(words.bounds[:-1], ngram_counts),
            lengths=np.repeat(np.minimum(words.counts, window), ngram_counts),
            items=offsets_to_row_indices(sizes_to_offsets(ngram_counts)),
            item_ids=items["item_id"].combine_chunks(),
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Flag the words of each ``text`` that match an n-gram of a benchmark ``(item_id, text)``.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared with A-Z lowercased.
    An n-gram is ``window`` consecutive words of an item, or all words of a shorter item.
    Every row of ``docs`` is returned, with these columns added or replaced:

    - ``n_words``, and ``n_hit`` for the number of words covered by a matching n-gram;
    - ``item_ids``: the matched items, as sorted distinct strings;
    - ``spans``: each maximal run of matched words, as UTF-8 byte offsets ``[start, end)``.

    A null text has no words, in either input. An item with a null id is matched but not listed.
    Duplicate documents get identical results, and duplicate items count once. An empty benchmark
    matches nothing, and empty ``docs`` produces empty output.

    A document longer than ``shard_bytes`` gets its own shard. The benchmark is measured and sent
    to the tasks in blocks of about ``block_bytes``, each of which costs a pass over the documents.
    """

    def search_block(items: pa.Table, df: DataFrame) -> DataFrame:
        search = partial(_search_shard, _BenchmarkNgrams.of(items, window))
        inputs = sanitize_text("text"), F.col("item_ids"), F.col("spans")
        return with_arrow_columns(
            df, _FINDINGS_SCHEMA, search, *inputs, chunk_bytes=shard_bytes
        )

    empty_findings = {
        "item_ids": F.array().cast("array<string>"),
        "spans": F.array().cast(_SPANS_TYPE),
    }
    passes = (
        partial(search_block, items)
        for items in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    return apply_in_passes(docs.withColumns(empty_findings), passes)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs``, unchanged, in which ``find_contamination`` finds no match."""
    packed_docs = docs.select("text", F.struct("*").alias("row"))
    findings = find_contamination(packed_docs, benchmark, **options)
    return findings.where(F.col("n_hit") == 0).select("row.*")


def remove_spans(df: DataFrame) -> DataFrame:
    """Remove the ``spans`` of ``find_contamination`` from ``text``. A null text stays null."""
    bytes_col = make_unique_column_name(df, "_bytes")
    starts = F.array_prepend(F.col("spans.end"), F.lit(0).cast("long"))
    ends = F.array_append(F.col("spans.start"), F.length(bytes_col).cast("long"))
    segments = F.zip_with(
        starts, ends, lambda a, b: F.substring(bytes_col, a + 1, b - a).cast("string")
    )
    text = F.when(F.size("spans") > 0, F.array_join(segments, "")).otherwise(
        F.col("text")
    )
    return (
        df.withColumn(bytes_col, sanitize_text("text").cast("binary"))
        .withColumn("text", text)
        .drop(bytes_col)
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text("text").alias("text")
    )
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    n_blocks = ceil((items.agg(F.sum(item_bytes)).first()[0] or 1) / block_bytes)
    for block in range(n_blocks):
        in_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        yield items.where(in_block).distinct().toArrow()


def _search_shard(
    phrases: _BenchmarkNgrams,
    texts: pa.Array,
    known_items: pa.ListArray,
    known_spans: pa.ListArray,
) -> tuple:
    """Search one shard and merge its findings with those from earlier benchmark blocks."""
    words = Words.of(texts, NOT_ALPHANUMERIC)
    encoded = words.spellings().dictionary_encode()
    # End each document with a unique sentinel so that matches cannot cross document boundaries.
    sentinels = len(encoded.dictionary) + np.arange(len(texts))
    index = FMIndex(np.insert(encoded.indices.to_numpy(), words.bounds[1:], sentinels))

    symbols = (
        pc.index_in(phrases.vocabulary, encoded.dictionary).fill_null(-1).to_numpy()
    )
    rows, counts = index.search(symbols[phrases.words], phrases.starts, phrases.lengths)
    matched = np.flatnonzero(counts)
    # Deduplicate n-grams shared by several items so that each is located only once.
    ngram_keys = rows[matched] << 32 | phrases.lengths[matched]
    _, first_indices, inverse = np.unique(
        ngram_keys, return_index=True, return_inverse=True
    )
    distinct = matched[first_indices]
    positions = index.locate(concat_ranges(rows[distinct], counts[distinct]))
    ngram_indices = offsets_to_row_indices(sizes_to_offsets(counts[distinct]))
    doc_indices = (
        np.searchsorted(sizes_to_offsets(words.counts + 1), positions, "right") - 1
    )

    match_starts = positions - doc_indices
    n_hit, spans = _merge_spans(
        words,
        match_starts,
        match_starts + phrases.lengths[distinct][ngram_indices],
        known_spans,
    )
    ngram_docs = pd.DataFrame(
        {"phrase": ngram_indices, "doc": doc_indices}
    ).drop_duplicates()
    ngram_items = pd.DataFrame({"phrase": inverse, "item": phrases.items[matched]})
    pairs = ngram_docs.merge(ngram_items.drop_duplicates())[
        ["doc", "item"]
    ].drop_duplicates()
    item_ids = [set(known) for known in known_items.to_pylist()]
    for row, item_id in zip(
        pairs["doc"], phrases.item_ids.take(pairs["item"].values).to_pylist()
    ):
        item_ids[row].add(item_id)
    return words.counts, n_hit, [sorted(ids - {None}) for ids in item_ids], spans


def _merge_spans(
    words: Words, starts: np.ndarray, stops: np.ndarray, known_spans: pa.ListArray
) -> tuple[np.ndarray, pa.ListArray]:
    """Merge the word ranges ``[start, stop)`` with ``known_spans``.

    Return the matched word count and the byte spans for each text.
    """
    shift = words.text_starts[
        offsets_to_row_indices(sizes_to_offsets(known_spans.value_lengths().to_numpy()))
    ]
    known_starts, known_stops = (
        np.searchsorted(words.starts, edge.to_numpy() + shift)
        for edge in known_spans.flatten().flatten()
    )
    size = len(words.starts) + 1
    start_counts = np.bincount(np.concatenate([starts, known_starts]), minlength=size)
    stop_counts = np.bincount(np.concatenate([stops, known_stops]), minlength=size)
    hits = np.flatnonzero(np.cumsum(start_counts - stop_counts))
    doc_indices = np.searchsorted(words.bounds, hits, "right") - 1
    is_start = np.diff(hits + doc_indices, prepend=-2) > 1
    shift = words.text_starts[doc_indices[is_start]]
    edges = [
        words.starts[hits[is_start]] - shift,
        words.ends[hits[np.roll(is_start, -1)]] - shift,
    ]
    spans = pa.StructArray.from_arrays(edges, ["start", "end"])
    hit_offsets = np.searchsorted(hits, words.bounds)
    return np.diff(hit_offsets), to_list_array(
        spans, sizes_to_offsets(reduce_rows(np.add, is_start, hit_offsets))
    )
