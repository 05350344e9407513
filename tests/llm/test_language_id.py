from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpus import create_documents_df, generate_edge_case_documents
from vitrine.llm import plans
from vitrine.llm.language_id import (
    identify_languages,
    filter_by_language,
    learn_profiles,
)


def build_ngram_profile(texts: list, size: int) -> dict[bytes, int]:
    counts = Counter()
    for text in texts:
        runs = groupby((text or "").lower(), str.isalpha)
        if words := ["".join(run) for is_word, run in runs if is_word]:
            data = f" {' '.join(words)} ".encode()
            counts.update(
                data[n : n + k] for k in range(1, 5) for n in range(len(data) - k + 1)
            )
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram[::-1]))
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


def find_nearest_language(
    text: str | None, profiles: dict, size: int, document_size: int
) -> tuple:
    if not (doc_profile := build_ngram_profile([text], document_size)):
        return "und", 0.0
    (best_distance, lang), (second_distance, _) = sorted(
        (
            sum(
                abs(rank - ranks[x]) if x in ranks else size
                for x, rank in doc_profile.items()
            ),
            lang,
        )
        for lang, ranks in profiles.items()
    )
    return lang, (second_distance - best_distance) / second_distance


def test_predictions_match_reference_out_of_place_distance(spark):
    rows = generate_edge_case_documents() + [
        (90, "Привет — мир", None),
        (91, "…—", "no letters"),
    ]
    docs = create_documents_df(spark, rows, "score", "lang_pred", "label", "unit")
    profiles = learn_profiles(docs, size=120, document_size=50)
    reference_profiles = {
        lang: build_ngram_profile([row[1] for row in rows if row[2] == lang], 120)
        for lang in ("aa", "bb")
    }
    expected = [
        (row[0], *find_nearest_language(row[1], reference_profiles, 120, 50))
        for row in rows
    ]
    actual_df = identify_languages(docs, profiles).select(
        "doc_id", "lang_pred", "score"
    )
    assert_same_rows(actual_df, expected)

    filtered_df = filter_by_language(docs, profiles, wanted=["bb"], min_score=0.3)
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        filtered_df.select("doc_id"), [row[:1] for row in rows if row[2] == "bb"]
    )


@pytest.mark.parametrize("rows", [[], [(1, "some text"), (2, "12")]])
def test_language_is_undetermined_without_labelled_examples(spark, rows):
    docs = create_documents_df(spark, rows)
    profiles = learn_profiles(docs)
    actual_df = identify_languages(docs, profiles).select("lang_pred", "score")
    assert_same_rows(actual_df, [("und", 0.0)] * len(rows))
    assert_same_rows(
        filter_by_language(docs, profiles).select("doc_id", "text"), rows[:1]
    )


def test_held_out_accuracy(spark, sample_dir):
    data_dir = sample_dir("0.01")
    held_out_df = plans.document_languages(spark, data_dir).where("held_out")
    labelled_df = held_out_df.join(
        plans.read_table(spark, data_dir, "documents"), "doc_id"
    )
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("int")
    accuracy, min_score, max_score = labelled_df.agg(
        F.avg(is_correct), F.min("score"), F.max("score")
    ).first()
    assert accuracy > 0.98 and 0 <= min_score < max_score <= 1
