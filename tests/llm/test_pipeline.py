import random

import pytest

import corpus_pipeline
from tests.comparing import rows_of
from tests.llm.corpus import (
    create_documents_df,
    generate_edge_case_documents,
    generate_text,
)
from tests.made_up import create_df


def write_corpus(
    spark, data_dir, docs, trusted_ids: list[int], benchmark_texts: list[str]
) -> str:
    labels_df = create_df(
        spark, [(doc_id, 1) for doc_id in trusted_ids], "doc_id long, quality int"
    )
    benchmark_df = create_df(
        spark, list(enumerate(benchmark_texts)), "item_id long, text string"
    )
    for name, df in {
        "documents": docs,
        "labels": labels_df,
        "benchmark": benchmark_df,
    }.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_pipeline_removes_injected_bad_documents(spark, tmp_path):
    rng = random.Random(10)
    texts = [generate_text(rng, rng.randint(20, 160)) for _ in range(200)]
    clean_rows = [(n, text, "aa", f"s{n % 3}") for n, text in enumerate(texts, 100)]
    longest_text = max((row[1] for row in clean_rows), key=len)
    benchmark_text = generate_text(rng, 15)
    # Synthetic bad texts: no language, low quality, exact and near duplicates, a benchmark passage.
    bad_texts = [
        "1234 5678",
        *(generate_text(rng, 60).upper().replace(" ", "!! ") for _ in range(30)),
    ]
    bad_texts += [
        clean_rows[0][1],
        f"{longest_text} the",
        f"{generate_text(rng, 40)} {benchmark_text}",
    ]
    rows = [
        *generate_edge_case_documents(),
        *clean_rows,
        *((n, x, "aa", "s0") for n, x in enumerate(bad_texts, 1_000)),
    ]
    docs = create_documents_df(spark, rows, "score", "kept", "n_hit")
    data_dir = write_corpus(
        spark, tmp_path, docs, [*range(30), *range(100, 300, 2)], [benchmark_text]
    )
    mixed_df = corpus_pipeline.run_pipeline(spark, data_dir)
    assert mixed_df.dtypes[: len(docs.columns)] == docs.dtypes
    actual = rows_of(
        mixed_df.where("epoch = 0").select("doc_id", "text", "lang", "source")
    )
    assert (
        len(actual) == len(set(actual))
        and set(actual) <= set(rows)
        and rows[0] in actual
    )
    assert {row for row in actual if (row[0] or 0) >= 100} == set(clean_rows)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_empty_input(spark, tmp_path, stage):
    data_dir = write_corpus(spark, tmp_path, create_documents_df(spark, []), [], [])
    assert stage(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    ).isEmpty()
