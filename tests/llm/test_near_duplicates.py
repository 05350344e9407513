import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import (
    LOWER_CASE,
    assert_matches_sql,
    create_documents_df,
    generate_edge_case_documents,
)
from vitrine.llm import near_duplicates, plans, plans_sql
from vitrine.llm.minhash import MinHash
from vitrine.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(LOWER_CASE))
    return (
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_duplicate_clusters(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [(row[0], shingles(row[1])) for row in rows]
    clusters = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (a, x), (b, y) in combinations(shingle_sets, 2):
        if (
            None not in (a, b)
            and x
            and 100 * len(x & y) >= 75 * (len(x) + len(y) - len(x & y))
        ):
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    return [
        (a, len(x), min(clusters[a]), a == min(clusters[a])) for a, x in shingle_sets
    ]


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    positions = rng.sample(range(len(words)), n_edits)
    return [
        f"new{rng.random()}" if n in positions else word for n, word in enumerate(words)
    ]


def generate_near_duplicate_texts() -> list[str]:
    """Generate borderline variants, an edit chain, shared passages and pairs at/below 75% Jaccard."""
    rng = random.Random(4)
    base_words, chain_words = ([f"{letter}{n}" for n in range(120)] for letter in "ab")
    texts = [
        replace_random_words(rng, base_words, rng.randint(1, 5)) for _ in range(150)
    ]
    texts += [
        chain_words := replace_random_words(rng, chain_words, 3) for _ in range(25)
    ]
    passage = [f"p{n}" for n in range(60)]
    texts += [
        passage + [f"own{n}.{k}" for k in range(rng.randint(6, 25))] for n in range(60)
    ]
    texts += [[f"c{n}" for n in range(size)] for size in (44, 34)]
    texts += [[f"d{n}" for n in range(size)] for size in (45, 34)]
    rng.shuffle(texts)
    return [
        *map(" ".join, texts),
        "Two  WORDS",
        "two\nwords",
        "two words more",
        "",
        None,
    ]


@pytest.mark.usefixtures("as_if_large")
def test_clusters_match_brute_force(spark):
    rows = generate_edge_case_documents() + list(
        enumerate(generate_near_duplicate_texts(), 100)
    )
    rows += [(3, rows[4][1]), (3, ""), (5, ""), (None, rows[5][1])]
    docs = create_documents_df(spark, rows, "id", "signature", "n_shingles")
    assert_same_rows(
        near_duplicate_groups(docs, block_shingles=20_000),
        brute_force_duplicate_clusters(rows),
    )


def test_plan_matches_reference_sql(spark, sample_dir):
    data_dir = sample_dir("0.001")
    assert_matches_sql(
        plans.near_duplicates(spark, data_dir), data_dir, plans_sql.NEAR_DUPLICATES
    )


def test_keeps_one_unmodified_row_per_cluster(spark):
    rows = [
        (2, "a b"),
        (1, "A b"),
        (1, "A b"),
        (3, None),
        (4, ""),
        (None, "a b"),
        (None, "a b"),
    ]
    docs = create_documents_df(spark, rows, "kept", "count")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), rows[2:])


def test_large_cluster_has_bounded_tiles_with_linear_total_size(spark, monkeypatch):
    rng = random.Random(5)
    base_words = [f"w{n}" for n in range(200)]
    rows = [
        (n, " ".join(replace_random_words(rng, base_words, 1))) for n in range(1_500)
    ]
    tile_sizes = []
    original_links = near_duplicates._links

    def record_tile_sizes(tiles, **kwargs):
        tile_sizes.extend(n for _, n in rows_of(tiles.groupBy("tile").count()))
        return original_links(tiles, **kwargs)

    monkeypatch.setattr(near_duplicates, "_links", record_tile_sizes)
    clusters_df = near_duplicate_groups(
        create_documents_df(spark, rows), block_shingles=200_000
    )
    assert clusters_df.agg(F.max("component_id")).first()[0] == 0
    # Each document is paired with about five distinct pivots across LSH bands, at any cluster size.
    assert max(tile_sizes) < 150 and sum(tile_sizes) < 7 * len(rows)


def test_pruning_keeps_near_duplicates_and_drops_dissimilar_pairs():
    minhash, rng = MinHash(), random.Random(6)

    def compute_pass_rate(n_shared: int, n_unique: int) -> float:
        texts = []
        for _ in range(400):
            prefix, *suffixes = (
                [str(rng.random()) for _ in range(n)]
                for n in (n_shared, n_unique, n_unique)
            )
            texts += [" ".join(prefix + suffix) for suffix in suffixes]
        sizes, _, signatures = minhash.sketch(pa.array(texts))
        left = np.arange(0, len(texts), 2)
        candidates = minhash.survivors(
            sizes, minhash.signature_rows(signatures), left, left + 1
        )
        return len(candidates) / len(left)

    assert compute_pass_rate(n_shared=64, n_unique=10) == 1
    assert compute_pass_rate(n_shared=44, n_unique=20) < 0.01


def test_minimum_match_counts_agree_with_posterior():
    similarity = np.linspace(0, 1, 200_001)

    def compute_duplicate_prob(n_matches: int, n_compared: int) -> float:
        density = similarity**n_matches * (1 - similarity) ** (n_compared - n_matches)
        return density[similarity >= 0.75].sum() / density.sum()

    for n_compared, min_matches in (
        MinHash(miss_probability=1e-4).least_matches().items()
    ):
        assert (
            compute_duplicate_prob(min_matches - 1, n_compared)
            < 1e-4
            <= compute_duplicate_prob(min_matches, n_compared)
        )
