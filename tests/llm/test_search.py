import random
from math import inf, nan

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import assert_matches_sql, with_conflicting_columns
from tests.made_up import create_df
from vitrine.llm import plans, plans_sql
from vitrine.llm.search import top_k

INTEGER_EMBEDDING_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        costs = [
            (-sum(map(int.__mul__, query, v)), n)
            for n, v in candidates
            if n != query_id
        ]
        results += [
            (query_id, rank, n, -cost)
            for rank, (cost, n) in enumerate(sorted(costs)[:k], 1)
        ]
    return results


@pytest.mark.parametrize("plan", [{}, {"part_bytes": 15_000, "fan_in": 4}])
def test_top_k_matches_brute_force_with_ties_and_many_duplicates(spark, plan):
    rng = random.Random(3)
    vectors = [
        (n, rng.choices(range(-9, 9), k=3) if n % 3 else [9] * 3) for n in range(4_500)
    ]
    rng.shuffle(vectors)
    input_dfs = (
        create_df(spark, rows, INTEGER_EMBEDDING_SCHEMA)
        for rows in (vectors[:270], vectors)
    )
    result_df = top_k(*input_dfs, k=4, exclude_own_id=True, **plan)
    assert_same_rows(result_df, brute_force_top_k(vectors[:270], vectors, 4))


def test_top_k_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [2**31 + 1, 3]),
        (2, [2**31 - 1, 5]),
        (3, []),
        (4, [1, 1, 1]),
        (5, [-1]),
    ]
    ignored_rows = [
        (4, [1, 1, 1]),
        (5, [7]),
        (6, None),
        (7, [1, None]),
        (None, [1]),
        (8, [2**40]),
    ]
    vectors_df = with_conflicting_columns(
        create_df(spark, valid_rows + ignored_rows, INTEGER_EMBEDDING_SCHEMA),
        "id",
        "score",
        "shard",
    )
    result_df = top_k(vectors_df, vectors_df, k=9, exclude_own_id=True, part_bytes=60)
    assert_same_rows(result_df, brute_force_top_k(valid_rows, valid_rows, 9))


def test_top_k_handles_float_vectors_and_empty_inputs(spark):
    rows = [(1, [0.5, 1.0]), (2, [2.0, 0.25]), (3, [nan, 1.0]), (4, [inf, 1.0])]
    vectors_df = create_df(spark, rows, "vec_id long, embedding array<float>")
    assert_same_rows(
        top_k(vectors_df, vectors_df, k=1), [(1, 1, 1, 1.25), (2, 1, 2, 4.0625)]
    )
    assert top_k(vectors_df, vectors_df.limit(0), k=1).isEmpty()
    assert top_k(vectors_df.limit(0), vectors_df, k=1).isEmpty()


def test_plan_matches_sql(spark, sample_dir):
    data_dir = sample_dir("0.01")
    assert_matches_sql(
        plans.nearest_vectors(spark, data_dir), data_dir, plans_sql.NEAREST_VECTORS
    )
