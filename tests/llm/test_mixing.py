import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_documents_df, generate_edge_case_documents
from vitrine.llm import plans
from vitrine.llm.mixing import mix_sources, tempered_weights

# Ordering by deadline alone would let the first source run several blocks ahead.
WEIGHTS = {"big": 14, "a": 1, "b": 1, "c": 1, "d": 2, None: 4}


def assert_balanced_mix(segments: list, weights: dict) -> None:
    """Assert contiguous slots, blocks within their windows, and per-source drift below one block."""
    blocks = sorted(
        {(x.slot, x.source, x.block, x.release, x.deadline) for x in segments}
    )
    assert [block[0] for block in blocks] == list(range(len(blocks)))
    block_counts = Counter()
    for slot, source, block, release, deadline in blocks:
        assert block == block_counts[source] and release <= slot < deadline
        block_counts[source] += 1
        for name, weight in weights.items():
            assert (
                abs(
                    block_counts[name]
                    - (slot + 1) * Fraction(weight, sum(weights.values()))
                )
                < 1
            )


@pytest.fixture
def docs(spark):
    sources = [*WEIGHTS, "big", "big", "unweighted"]
    return create_documents_df(
        spark, [(n, "x" * (n % 40), None, sources[n % 9]) for n in range(900)], "slot"
    )


def test_packs_all_text_into_full_blocks_at_target_weights(docs):
    weights = {source: weight / 100 for source, weight in WEIGHTS.items()} | {
        "absent": 0.77
    }
    mixed_df = mix_sources(docs, weights, F.length("text"), block_size=25)
    segments = mixed_df.orderBy("position").collect()
    assert_balanced_mix(segments, WEIGHTS)
    position, units_used = 0, Counter()
    for segment in segments:
        assert (
            segment.position == position
            and segment.slot == (position + segment.units - 1) // 25
        )
        assert segment.offset == units_used[segment.doc_id, segment.epoch]
        units_used[segment.doc_id, segment.epoch] += segment.units
        position += segment.units
    assert all(units_used[n, 0] == (n % 40 if n % 9 < 8 else 0) for n in range(900))


def test_mix_without_repeat_stops_at_first_exhausted_source(docs, configure):
    segments = mix_sources(docs, WEIGHTS, repeat=False).orderBy("slot").collect()
    assert_balanced_mix(segments, WEIGHTS)
    assert len({segment.doc_id for segment in segments}) == len(segments)
    assert segments[-1].source == "big" and segments[-1].block == 299
    configure({"spark.sql.shuffle.partitions": 7})
    assert (
        mix_sources(docs, WEIGHTS, repeat=False).orderBy("slot").collect() == segments
    )


def test_first_epoch_includes_all_edge_case_rows(spark):
    rows = generate_edge_case_documents()
    docs = create_documents_df(spark, rows, "size", "number", "name", "bucket", "epoch")
    weights = tempered_weights(docs, parts=20)
    segments = mix_sources(docs, weights).collect()
    assert_balanced_mix(segments, weights)
    assert Counter(
        segment[:4] for segment in segments if segment.epoch == 0
    ) == Counter(rows)


def test_null_id_rows_are_distributed_across_stream(spark, configure):
    rows = [(n if n % 3 else None, f"text {n}", None, "web") for n in range(900)]
    docs = create_documents_df(spark, rows).withColumn(
        "tags", F.create_map(F.lit("kind"), "source")
    )
    segments = mix_sources(docs, {"web": 1}).orderBy("position").collect()
    assert Counter(segment[:4] for segment in segments) == Counter(rows)
    null_ids_per_bucket = Counter(
        segment.position // 100 for segment in segments if segment.doc_id is None
    )
    assert len(null_ids_per_bucket) == 9 and max(null_ids_per_bucket.values()) < 50
    configure({"spark.sql.shuffle.partitions": 7})
    assert (
        mix_sources(docs.repartition(5), {"web": 1}).orderBy("position").collect()
        == segments
    )


@pytest.mark.parametrize("weights", [{}, WEIGHTS])
def test_empty_input_returns_empty_mix(spark, weights):
    assert tempered_weights(create_documents_df(spark, [])) == {}
    assert mix_sources(create_documents_df(spark, []), weights).isEmpty()


def test_plan_is_balanced_and_avoids_python_udfs(spark, sample_dir, capsys):
    mixed_df = plans.source_mixture(spark, sample_dir("0.01"))
    docs = plans.read_table(spark, sample_dir("0.01"), "documents")
    assert_balanced_mix(mixed_df.collect(), tempered_weights(docs, F.length("text")))
    mixed_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|RDD|NestedLoop|Cartesian", capsys.readouterr().out
    )
