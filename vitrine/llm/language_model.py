"""Document scoring using prediction by partial matching (PPM; Cleary and Witten, 1984).

The model is a trie of byte contexts built from all training texts. It is stored as one table per
depth, with one row per trie edge ``(context, next byte)``, so it can scale to any size. A byte is
encoded in the longest context in which it was observed. Each longer context adds an escape cost,
estimated by method D, and excludes its observed bytes from the shorter contexts.

An edge is packed into an integer with the oldest byte in the lowest bits. Shifting right by one
byte gives the same symbol in the parent context, and masking off the top byte gives the context.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.arrays import from_binary_array
from vitrine.llm.batches import small_batches
from vitrine.llm.units import Units, UnitValues, partial_counts, sum_per_text
from vitrine.llm.words import Words, byte_windows, pad_texts
from vitrine.sources.scratch import materialize, materialize_with_metrics

# Sentinel bytes that never occur in UTF-8: start-of-text padding and the end-of-text marker.
_START, _END = b"\xfe", b"\xff"
_ALPHABET_SIZE = 256
_MAX_ORDER = 6


def score_documents(
    docs: DataFrame,
    learn_from: Column,
    order: int = 5,
    smoothing: float = 0.1,
    broadcast_bytes: int = 8 << 20,
) -> DataFrame:
    """Score every ``text`` with models trained on the rows for which ``learn_from`` is true.

    Each text is normalized to words separated by single spaces, with A-Z lowercased and an end
    marker appended. The output drops ``text`` and adds or replaces these columns:

    - ``score``: the log10 probability of the text under the model with ``order`` bytes of context;
    - ``n_symbols``: the number of bytes encoded, including the end marker, and ``bits_per_symbol``;
    - ``base_score``: the baseline log10 probability under a word unigram model with additive
      ``smoothing`` and one extra class for out-of-vocabulary words;
    - ``n_tokens``: the word count plus the end marker; ``n_known``: how many of those tokens occur
      in the training data; ``train_tokens``: the total number of training tokens.

    A null text is treated as empty and a null ``learn_from`` as false. Duplicate rows are each
    counted and scored. Without training data, every symbol costs eight bits. Texts are never
    truncated, and empty input produces empty output. ``broadcast_bytes`` affects only the query
    plan.
    """
    labelled = docs.select(F.coalesce(learn_from, F.lit(False)).alias("label"), "text")
    word_probs, train_tokens = word_probabilities(labelled, smoothing)
    scored = sum_per_text(
        docs, [symbol_probabilities(labelled, order), word_probs], broadcast_bytes
    )
    return scored.withColumns(
        {
            **{
                name: F.col(name).cast("long")
                for name in ("n_symbols", "n_tokens", "n_known")
            },
            "train_tokens": F.lit(train_tokens).cast("long"),
            "bits_per_symbol": -F.col("score")
            * F.log2(F.lit(10.0))
            / F.col("n_symbols"),
        }
    )


def word_probabilities(labelled: DataFrame, smoothing: float) -> tuple[UnitValues, int]:
    """Fit a smoothed unigram model from ``(label, text)`` rows.

    Return each token's log10 probability and the total number of training tokens.
    """
    units = Units("binary", _tokenize)
    with small_batches(labelled.sparkSession):
        counts, metrics = materialize_with_metrics(
            _count_unit_frequencies(labelled, units),
            tokens=F.sum("n"),
            distinct=F.count_if(F.col("n") > 0),
        )
    n_tokens = metrics["tokens"] or 0
    probability = (F.col("n") + smoothing) / (
        n_tokens + smoothing * (metrics["distinct"] + 1)
    )
    columns = {
        "base_score": F.log10(probability),
        "n_tokens": F.lit(1),
        "n_known": F.signum("n"),
    }
    return UnitValues(units, counts.withColumns(columns).drop("n")), n_tokens


def symbol_probabilities(labelled: DataFrame, order: int) -> UnitValues:
    """Return the log10 probability of each byte in ``(label, text)`` rows.

    Each probability is conditioned on the preceding ``order`` bytes.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"the order must be between 0 and {_MAX_ORDER}")
    units = Units("long", partial(_extract_edges, order))
    with small_batches(labelled.sparkSession):
        levels = [materialize(_count_unit_frequencies(labelled, units))]
    for _ in range(order):
        levels.append(materialize(_aggregate_parent_counts(levels[-1])))
    edges = _build_root_level(levels.pop())
    for depth in range(1, order + 1):
        edges = _build_child_level(edges, levels.pop(), depth)
    score = _ppmd_log_probability(
        *map(F.col, ("n", "total", "distinct", "after_escape"))
    )
    edge_scores = materialize(edges.select("unit", "seen", score.alias("score")))
    return UnitValues(units, edge_scores.withColumn("n_symbols", F.lit(1)))


def _count_unit_frequencies(labelled: DataFrame, units: Units) -> DataFrame:
    """Count each ``unit`` in the training texts (``n``) and in all texts (``seen``)."""
    train_count = F.sum(F.when(F.col("label"), F.col("n")).otherwise(0))
    counts = partial_counts(labelled, units.sql_type, units.of).groupBy("unit")
    return counts.agg(train_count.alias("n"), F.sum("n").alias("seen"))


def _aggregate_parent_counts(edges: DataFrame) -> DataFrame:
    """Count each symbol once per child context in which it was observed (update exclusion)."""
    parents = edges.groupBy(F.shiftright("unit", 8).alias("unit"))
    return parents.agg(F.count_if(F.col("n") > 0).alias("n"))


def _sum_over_context(value: Column, depth: int) -> Column:
    """Sum ``value`` over each context's observed symbols. Each window has at most 256 rows."""
    context = F.col("unit").bitwiseAND((1 << 8 * depth) - 1)
    return F.sum(F.when(F.col("n") > 0, value).otherwise(0)).over(
        Window.partitionBy(context)
    )


def _with_totals(edges: DataFrame, depth: int) -> DataFrame:
    total = _sum_over_context(F.col("n"), depth)
    distinct = _sum_over_context(F.lit(1), depth)
    return edges.withColumns({"total": total, "distinct": distinct})


def _build_root_level(edges: DataFrame) -> DataFrame:
    """Build the empty context's edges, escaping to a uniform distribution over unseen bytes."""
    uniform_log_prob = -F.log10(_ALPHABET_SIZE - F.col("distinct"))
    return _with_totals(edges, 0).withColumn("after_escape", uniform_log_prob)


def _build_child_level(parents: DataFrame, edges: DataFrame, depth: int) -> DataFrame:
    """Add ``after_escape``, each symbol's log10 probability after escaping from its context.

    Every symbol observed in a child context is also observed in its parent, so only the child's
    symbols need to be excluded.
    """
    parent_stats = F.struct("n", "total", "distinct", "after_escape").alias("parent")
    parents = parents.select(F.col("unit").alias("suffix"), parent_stats)
    edges = edges.withColumn("suffix", F.shiftright("unit", 8)).join(parents, "suffix")
    edges = _with_totals(edges, depth).withColumn(
        "excluded", _sum_over_context(F.col("parent.n"), depth)
    )
    parent_log_prob = _ppmd_log_probability(
        F.col("parent.n"),
        F.col("parent.total") - F.col("excluded"),
        F.col("parent.distinct") - F.col("distinct"),
        F.col("parent.after_escape"),
    )
    return edges.withColumn("after_escape", parent_log_prob).drop(
        "suffix", "parent", "excluded"
    )


def _ppmd_log_probability(
    n: Column, total: Column, distinct: Column, after_escape: Column
) -> Column:
    """Return a symbol's log10 probability under PPM escape method D.

    Each distinct observed symbol contributes half a count to the escape. If there are none, the
    escape has no cost.
    """
    return (
        F.when(n > 0, F.log10(n - 0.5) - F.log10(total))
        .when(distinct > 0, F.log10(0.5 * distinct) - F.log10(total) + after_escape)
        .otherwise(after_escape)
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = Words.of(pad_texts(texts, b"", b" " + _END))
    return words.spellings(), words.bounds


def _extract_edges(order: int, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = from_binary_array(
        pad_texts(Words.of(texts).joined(), _START * order, _END)
    )
    windows = byte_windows(data)[: len(data) - order] & ((1 << 8 * (order + 1)) - 1)
    edges = windows[data[order:] != _START[0]].view(np.int64)
    return pa.array(edges), offsets - order * np.arange(len(offsets))
