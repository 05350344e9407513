import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import (
    create_documents_df,
    generate_edge_case_documents,
    generate_text,
)
from tests.made_up import create_df
from vitrine.llm import plans
from vitrine.llm.quality import (
    filter_by_quality,
    train_quality_model,
    non_negative_risk,
    score_quality,
)


def test_filters_low_quality_docs_and_estimates_prior_without_negative_labels(spark):
    rng = random.Random(8)
    # Synthetic low-quality text: uppercased, repetitive or pipe-delimited like a navigation menu.
    transforms = [
        str.upper,
        lambda text: text[:9] * 40,
        lambda text: text.replace(" ", " | "),
    ]
    transforms += [str] * 7
    rows = [
        (n, transforms[n % 10](generate_text(rng, rng.randint(30, 90))))
        for n in range(2_000)
    ]
    docs_df = create_documents_df(spark, rows, "score", "features", "predicted")
    clean_ids = [(n,) for n in range(2_000) if n % 10 >= 3]
    trusted_df = create_df(
        spark, [*clean_ids[:600], clean_ids[0], (None,), (-1,)], "doc_id long"
    )
    model = train_quality_model(docs_df, trusted_df, max_examples=400)
    assert model.prior == pytest.approx(0.7, abs=0.03)
    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(filtered_df.select("doc_id"), clean_ids)

    edge_cases = generate_edge_case_documents()
    scores = rows_of(
        score_quality(create_documents_df(spark, edge_cases), model).select(
            "text", "score"
        )
    )
    assert len(scores) == len(edge_cases) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert (
        len(set(scores)) == len(dict(scores)) and dict(scores)[None] == dict(scores)[""]
    )


@pytest.mark.parametrize("rows", [[], [(1, "a text"), (2, None)]])
def test_accepts_all_docs_when_trusted_set_is_empty(spark, rows):
    docs_df = create_documents_df(spark, rows)
    scored_df = score_quality(
        docs_df, train_quality_model(docs_df, create_df(spark, [], "doc_id long"))
    )
    assert_same_rows(scored_df.select("score", "predicted"), [(0.5, 1)] * len(rows))


@pytest.mark.parametrize("sign", [1, -1])
def test_risk_is_non_negative_and_gradient_matches_finite_differences(sign):
    rng = np.random.default_rng(1)
    positive = rng.normal(2, 1, (50, 3))
    unlabelled = rng.normal(-2, 1, (80, 3))
    weights = np.full(3, 0.5 * sign)
    risk, gradient = non_negative_risk(weights, positive, unlabelled, prior=0.9)
    perturbed_weights = weights + 1e-7 * np.eye(3)
    perturbed_risks = [
        non_negative_risk(w, positive, unlabelled, 0.9)[0] for w in perturbed_weights
    ]
    assert risk > 0 and gradient == pytest.approx(
        (np.array(perturbed_risks) - risk) / 1e-7, abs=1e-5
    )


def test_held_out_accuracy(spark, sample_dir):
    data_dir = sample_dir("0.01")
    held_out_df = plans.document_quality(spark, data_dir).where("held_out")
    labelled_df = held_out_df.join(
        plans.read_table(spark, data_dir, "labels"), "doc_id"
    )
    acceptance_rates = dict(
        rows_of(labelled_df.groupBy("quality").agg(F.avg("predicted")))
    )
    assert acceptance_rates[1] > 0.97 and acceptance_rates[0] < 0.1
