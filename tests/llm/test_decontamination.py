import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_matches_sql,
    create_documents_df,
    generate_edge_case_documents,
    generate_text,
)
from tests.made_up import create_df
from vitrine.llm import plans, plans_sql
from vitrine.llm.decontamination import (
    remove_spans,
    drop_contaminated,
    find_contamination,
)
from vitrine.llm.fm_index import FMIndex, suffix_array

BENCHMARK_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = ["n_words", "n_hit", "item_ids", "spans"]


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=200),
    st.lists(st.integers(-1, 2), min_size=1, max_size=5),
)
def test_fm_index_finds_all_occurrences(symbols, pattern):
    text = [*symbols, 3]
    assert list(suffix_array(np.array(text))) == sorted(
        range(len(text)), key=lambda n: text[n:]
    )
    index = FMIndex(np.array(text), sample_every=5)
    (row,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [n for n in range(len(text)) if text[n : n + len(pattern)] == pattern]
    assert sorted(index.locate(np.arange(row, row + count))) == expected


def brute_force_contamination(text: str | None, items: list[tuple]) -> tuple:
    def find_words(text: str | None) -> list[re.Match]:
        return list(re.finditer(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    matches, ngram_index = find_words(text), {}
    for item_id, item_text in items:
        words = tuple(match[0] for match in find_words(item_text))
        for n in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(words[n : n + 10], set()).add(item_id)
    words = tuple(match[0] for match in matches)
    hit_positions = set()
    matched_ids = set()
    spans = []
    for width in set(map(len, ngram_index)):
        for n in range(len(words) - width + 1):
            if item_ids := ngram_index.get(words[n : n + width]):
                hit_positions.update(range(n, n + width))
                matched_ids |= item_ids
    for n in sorted(hit_positions):
        start = spans.pop()["start"] if n - 1 in hit_positions else matches[n].start()
        spans.append({"start": start, "end": matches[n].end()})
    return len(words), len(hit_positions), sorted(map(str, matched_ids - {None})), spans


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 500, "block_bytes": 400}])
def test_contamination_matches_brute_force(spark, sizes):
    rng, rows = random.Random(2), generate_edge_case_documents()
    passage = generate_text(rng, 25)
    items = [
        (9, passage),
        (10, passage),
        (10, passage),
        (11, "É é"),
        (12, "12, 34"),
        (None, "x"),
    ]
    items += [(13, None), (14, "?!"), (15, "the sho win"), (16, rows[3][1][20:140])]
    fragments = passage.split()[:9], passage.split()[9:18]
    rows += [
        (100, f"é {passage.upper()}; gap {passage}"),
        *enumerate(map(" ".join, fragments), 101),
    ]
    actual_df = find_contamination(
        create_documents_df(spark, rows, *RESULT_COLUMNS),
        create_df(spark, items, BENCHMARK_SCHEMA),
        **sizes,
    )
    expected = [(row[0], *brute_force_contamination(row[1], items)) for row in rows]
    assert_same_rows(actual_df.select("doc_id", *RESULT_COLUMNS), expected)


def test_removes_contaminated_spans_or_documents(spark):
    rows = [(1, "é: One two, three! ü one two"), (2, "two one"), (3, None)]
    docs = create_documents_df(spark, rows, "n_hit")
    benchmark_df = create_df(spark, [(1, "one two"), (2, "three")], BENCHMARK_SCHEMA)
    redacted_df = remove_spans(find_contamination(docs, benchmark_df))
    assert_same_rows(redacted_df.select("doc_id", "text"), [(1, "é: ! ü "), *rows[1:]])
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.dtypes == docs.dtypes
    assert_same_rows(clean_df.select("doc_id", "text"), rows[1:])


def test_handles_empty_benchmark_corpus_or_shard(spark):
    docs = create_documents_df(spark, [(1, ""), (2, "a")])
    benchmark_df = create_df(spark, [(1, "a")], BENCHMARK_SCHEMA)
    actual_df = find_contamination(docs, benchmark_df.limit(0), shard_bytes=1)
    assert_same_rows(actual_df.select(RESULT_COLUMNS), [(0, 0, [], []), (1, 0, [], [])])
    assert find_contamination(docs.limit(0), benchmark_df).isEmpty()


def test_plan_matches_reference_sql(spark, sample_dir):
    data_dir = sample_dir("0.001")
    actual_df = plans.benchmark_contamination(spark, data_dir)
    assert_matches_sql(actual_df, data_dir, plans_sql.BENCHMARK_CONTAMINATION)
