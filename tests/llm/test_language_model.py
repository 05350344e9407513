import re
from collections import Counter, defaultdict
from math import log10

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import (
    LOWER_CASE,
    create_documents_df,
    generate_edge_case_documents,
)
from vitrine.llm import plans
from vitrine.llm.language_model import score_documents

END_SYMBOL = 255


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", (text or "").translate(LOWER_CASE))


class ReferenceCoder:
    """Reference PPM model that updates counts one symbol at a time, with update exclusion."""

    def __init__(self, order: int, texts: list):
        self.order = order
        self.counts = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.steps(text):
                for start in range(order + 1):
                    self.counts[context[start:]][symbol] += 1
                    if self.counts[context[start:]][symbol] > 1:
                        break

    def steps(self, text: str | None) -> list[tuple]:
        symbols = (*[-1] * self.order, *" ".join(tokenize(text)).encode(), END_SYMBOL)
        return [
            (symbols[n - self.order : n], symbols[n])
            for n in range(self.order, len(symbols))
        ]

    def probability(self, context: tuple, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            seen = {
                s: n
                for s, n in self.counts[context[start:]].items()
                if s not in excluded
            }
            if symbol in seen:
                return escape_prob * (seen[symbol] - 0.5) / sum(seen.values())
            escape_prob *= len(seen) / 2 / sum(seen.values()) if seen else 1
            excluded |= set(seen)
        return escape_prob / (256 - len(excluded))

    def score(self, text: str | None) -> float:
        step_counts = Counter(self.steps(text))
        return sum(
            n * log10(self.probability(*step)) for step, n in step_counts.items()
        )


def compute_expected_scores(
    rows: list[tuple], train_texts: list, order: int
) -> list[tuple]:
    model = ReferenceCoder(order, train_texts)
    counts = Counter(
        token for text in train_texts for token in [*tokenize(text), END_SYMBOL]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, text, *_ in rows:
        token_counts = [counts[token] for token in [*tokenize(text), END_SYMBOL]]
        base_score = sum(log10((n + 0.1) / smoothed_total) for n in token_counts)
        n_known = sum(n > 0 for n in token_counts)
        expected.append(
            (
                doc_id,
                len(token_counts),
                n_known,
                counts.total(),
                base_score,
                model.score(text),
            )
        )
    return expected


RESULT_COLUMNS = [
    "doc_id",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
    "score",
]


def test_reference_probabilities_sum_to_one():
    model = ReferenceCoder(3, ["abracadabra", "cab"])
    for context, _ in model.steps("a cabra"):
        assert sum(
            model.probability(context, symbol) for symbol in range(256)
        ) == pytest.approx(1)


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_scores_match_reference_with_low_broadcast_limit(spark):
    rows = generate_edge_case_documents()
    docs = create_documents_df(spark, rows, "score", "label", "key", "unit")
    scored_df = score_documents(
        docs, F.col("doc_id") % 5 > 0, order=3, broadcast_bytes=900
    )
    train_texts = [text for doc_id, text, *_ in rows if doc_id and doc_id % 5]
    assert_same_rows(
        scored_df.select(RESULT_COLUMNS),
        compute_expected_scores(rows, train_texts, order=3),
    )
    assert {"key", "row", "odd.name"} < set(scored_df.columns)


def test_plan_scores_match_reference(spark, sample_dir):
    data_dir = sample_dir("0.001")
    scored_df = plans.language_model_scores(spark, data_dir)
    docs = plans.read_table(spark, data_dir, "documents")
    rows = rows_of(docs.select("doc_id", "text", plans.in_fold(0, 10)))
    train_texts = [text for _, text, held_out in rows if not held_out]
    assert_same_rows(
        scored_df.select(RESULT_COLUMNS),
        compute_expected_scores(rows, train_texts, order=5),
    )


def test_untrained_model_scores_eight_bits_per_symbol(spark):
    scored_df = score_documents(
        create_documents_df(spark, [(1, "Ab"), (2, None)]), F.lit(False), order=1
    )
    assert_same_rows(
        scored_df.select("n_symbols", "bits_per_symbol"), [(3, 8.0), (1, 8.0)]
    )
    assert score_documents(
        create_documents_df(spark, []), F.lit(True), order=0
    ).isEmpty()
