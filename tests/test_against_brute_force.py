"""Check reports that cannot be expressed in SQL against brute-force Python implementations."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from statistics import mean, variance

import numpy as np
import pytest

from tests.comparing import assert_same_rows, rows_of, fetch_sql_rows
from tests.made_up import (
    make_daily_observations,
    create_df,
    format_date_time,
    write_tables,
)
from vitrine.operators import effects, similarity
from vitrine.operators.similarity import match_by_jaccard
from vitrine.plans import collecting, listings, products


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, sample_dir, awkward_dir) -> str:
    if request.param == "sample":
        return sample_dir("0.01")
    request.getfixturevalue("as_if_large")
    return awkward_dir


def sigma_clip(prices: list[int]) -> tuple[list[int], int]:
    for passes in range(len(prices)):
        exact_prices = list(map(Fraction, prices))
        mean_price, threshold = mean(exact_prices), (
            9 * variance(exact_prices) if len(exact_prices) > 1 else 0
        )
        inliers = [price for price in prices if (price - mean_price) ** 2 <= threshold]
        if inliers == prices:
            break
        prices = inliers
    return prices, passes


def test_clipped_link_stats(spark, data_dir):
    expected = []
    for link, prices in fetch_sql_rows(
        data_dir, "SELECT link, list(cents) FROM priced GROUP BY link"
    ):
        inliers, passes = sigma_clip(prices)
        average = math.floor(Fraction(sum(inliers), len(inliers)) + Fraction(1, 2))
        statistics = min(inliers) / 100, average / 100, max(inliers) / 100
        expected.append(
            (link, len(inliers), len(prices) - len(inliers), passes, *statistics)
        )
    assert_same_rows(listings.clipped_link_stats(spark, data_dir), expected)


def test_price_at_exactly_three_sigma_is_not_clipped(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, produtos=make_daily_observations("a", [9, *[10] * 17, 11])
    )
    assert rows_of(listings.clipped_link_stats(spark, data_dir)) == [
        ("a", 19, 0, 0, 9, 10, 11)
    ]


def split_segments(points: list[tuple]) -> list[list[tuple]]:
    prices = [price for _, price in points]

    def segment_means(k: int) -> list[Fraction]:
        return [
            Fraction(sum(segment), len(segment)) for segment in (prices[:k], prices[k:])
        ]

    def squared_error(k: int) -> Fraction:
        left, right = segment_means(k)
        return (
            sum(price**2 for price in prices)
            - k * left**2
            - (len(prices) - k) * right**2
        )

    k = min(range(7, len(prices) - 6), key=squared_error, default=None)
    if k is None or min(segment_means(k)) > Fraction(95, 100) * max(segment_means(k)):
        return [points]
    return split_segments(points[:k]) + split_segments(points[k:])


def test_price_level_shifts(spark, data_dir):
    daily_lows = defaultdict(list)
    query = "SELECT link, price_date, min(cents) FROM timed_prices GROUP BY ALL"
    for link, *point in fetch_sql_rows(data_dir, query):
        daily_lows[link].append(point)
    expected = [
        (
            link,
            segment[0][0],
            segment[-1][0],
            len(segment),
            mean(price for _, price in segment) / 100,
        )
        for link, points in daily_lows.items()
        for segment in split_segments(sorted(points))
    ]
    assert_same_rows(listings.price_level_shifts(spark, data_dir), expected)


def test_change_point_ties_resolve_to_earliest(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, produtos=make_daily_observations("a", [10] * 7 + [15] + [20] * 7)
    )
    actual = sorted(rows_of(listings.price_level_shifts(spark, data_dir)))
    assert [n_points for *_, n_points, _ in actual] == [7, 8]


def assert_thinned(thinned_rows: list[tuple], data_dir: str) -> None:
    retained_ids = {row[0] for row in thinned_rows}
    all_rows = fetch_sql_rows(
        data_dir, "SELECT id, link, observed_at, price FROM timed_prices"
    )
    assert len(retained_ids) == len(thinned_rows) and set(thinned_rows) <= set(all_rows)
    query = "SELECT list([id, cents] ORDER BY step) FROM timed_prices GROUP BY link"
    for (series,) in fetch_sql_rows(data_dir, query):
        assert {series[0][0], series[-1][0]} <= retained_ids
        anchor = series[0][1]
        for row_id, cents in series[1:-1]:
            if row_id in retained_ids:
                assert abs(cents - anchor) * 100 > anchor
                anchor = cents
            else:
                assert abs(cents - anchor) * 50 <= anchor


def test_thin_price_history(spark, data_dir):
    assert_thinned(rows_of(listings.thin_price_history(spark, data_dir)), data_dir)


def test_thinning_slow_drift_is_independent_of_partitioning(spark, tmp_path, request):
    log_returns = np.random.default_rng(3).normal(0, 0.003, 1_500)
    prices = [f"{price:.2f}" for price in 500 * np.exp(np.cumsum(log_returns))]
    prices[600:900] = [prices[600]] * 300
    data_dir = write_tables(tmp_path, produtos=make_daily_observations("a", prices))
    baseline_rows = rows_of(listings.thin_price_history(spark, data_dir))
    assert_thinned(baseline_rows, data_dir)
    request.getfixturevalue("as_if_large")
    assert_same_rows(listings.thin_price_history(spark, data_dir), baseline_rows)


def test_fixed_effects_price_index(spark, data_dir):
    query = "SELECT link, week_start, ln(avg(price)) FROM timed_prices GROUP BY ALL"
    cells = fetch_sql_rows(data_dir, query)
    links, weeks, log_prices = zip(*cells)
    columns = {name: n for n, name in enumerate([*sorted(set(weeks)), *set(links)])}
    design_matrix = np.zeros((len(cells), len(columns)))
    for row, (link, week, _) in enumerate(cells):
        design_matrix[row, [columns[link], columns[week]]] = 1
    effects = np.linalg.lstsq(design_matrix, np.array(log_prices))[0]
    expected = [
        (week, weeks.count(week), 100 * math.exp(effects[columns[week]] - effects[0]))
        for week in set(weeks)
    ]
    assert_same_rows(products.fixed_effects_price_index(spark, data_dir), expected)


def test_index_is_null_for_weeks_without_shared_link(spark, tmp_path):
    rows = make_daily_observations("a", [10] * 7 + [20]) + make_daily_observations(
        "b", [5] * 8, 50, datetime(2024, 2, 5)
    )
    result_df = products.fixed_effects_price_index(
        spark, write_tables(tmp_path, produtos=rows)
    )
    assert [row[2] for row in sorted(rows_of(result_df))] == [
        100,
        pytest.approx(200),
        None,
        None,
    ]


def test_index_is_null_for_many_disconnected_weeks(spark, tmp_path):
    weeks = [
        format_date_time(datetime(2030, 1, 1) + timedelta(weeks=n))
        for n in range(50_000)
    ]
    disconnected_rows = [
        (100 + n, "A", f"stray {n % 2 * n}", *week, "5") for n, week in enumerate(weeks)
    ]
    data_dir = write_tables(
        tmp_path,
        produtos=make_daily_observations("a", [10] * 7 + [20]) + disconnected_rows,
    )
    actual = [
        row[2]
        for row in sorted(rows_of(products.fixed_effects_price_index(spark, data_dir)))
    ]
    assert actual == [100, pytest.approx(200), *[None] * 50_000]


def test_period_effects_on_long_chain_of_groups(spark):
    cells = [
        (n, n + step, n * 7.0 + (n + step) / 1_000)
        for n in range(3_000)
        for step in (0, 1)
    ]
    result = effects.period_effects(
        create_df(spark, cells, "group long, period int, value double")
    )
    assert result["effect"].to_numpy() == pytest.approx(np.arange(3_001) / 1_000)


@pytest.mark.usefixtures("as_if_large")
def test_period_effects_with_distributed_terms(spark, monkeypatch):
    monkeypatch.setattr(effects, "_BUSY_BYTES", 0)
    monkeypatch.setattr(effects, "_BUSY_PERIODS", 2)
    cells = [(1, 0, 5.0), (1, 1, 6.0), (2, 0, 1.0), (2, 1, 2.0), (2, 2, 5.0)]
    cells += [(3, 7, 1.0), (3, 8, 2.0)]
    result = effects.period_effects(
        create_df(spark, cells, "group long, period int, value double")
    )
    assert result["effect"].to_pylist() == [
        0,
        pytest.approx(1),
        pytest.approx(4),
        None,
        None,
    ]


def test_approx_price_quantiles(spark, data_dir):
    query = """
        SELECT produto, month_start, list(price)
        FROM timed_prices JOIN link_products USING (link) GROUP BY ALL
    """
    groups = {
        (product, month): prices
        for product, month, prices in fetch_sql_rows(data_dir, query)
    }
    result_df = products.approx_price_quantiles(spark, data_dir)
    for product, month, n_obs, *quantiles in rows_of(result_df):
        prices = groups.pop((product, month))
        assert n_obs == len(prices)
        for probability, quantile in zip((0.1, 0.5, 0.9), quantiles):
            assert quantile in prices
            assert (
                sum(price < quantile for price in prices)
                <= (probability + 0.01) * n_obs + 1
            )
            assert (
                sum(price <= quantile for price in prices)
                >= (probability - 0.01) * n_obs - 1
            )
    assert not groups


def test_approx_active_links(spark, data_dir):
    query = """
        WITH days AS (SELECT shop, observed_at::DATE AS day, count(*) AS n FROM timed GROUP BY ALL)
        SELECT days.shop, day, n, count(DISTINCT link)
        FROM days JOIN timed ON timed.shop = days.shop AND day - observed_at::DATE BETWEEN 0 AND 29
        GROUP BY ALL
    """
    exact_counts = {
        tuple(key): n_links for *key, n_links in fetch_sql_rows(data_dir, query)
    }
    for *key, estimate in rows_of(collecting.approx_active_links(spark, data_dir)):
        assert estimate == pytest.approx(exact_counts.pop(tuple(key)), rel=0.03, abs=2)
    assert not exact_counts


def assert_best_matches(
    matches: list[tuple], sources: set[str], candidates: set[str]
) -> None:
    def jaccard(a: str, b: str) -> float:
        return len(set(a.split()) & set(b.split())) / len(
            set(a.split()) | set(b.split())
        )

    best_scores = {
        a: max((jaccard(a, b) for b in candidates), default=0) for a in sources
    }
    expected = [(a, score) for a, score in best_scores.items() if score >= 0.6]
    assert_same_rows([(a, score) for a, _, score in matches], expected)
    assert all(b in candidates and jaccard(a, b) == score for a, b, score in matches)


def test_match_titles_across_sites(spark, sample_dir):
    query = """
        SELECT site, array_to_string(list_sort(list_distinct(
            regexp_extract_all(lower(strip_accents(arg_min(text, position))), '[a-z0-9]+')
        )), ' ')
        FROM page_tags JOIN visible_pages USING (capture_id)
        WHERE list_contains(classes, 'titulo')
        GROUP BY capture_id, site
    """
    titles = defaultdict(set)
    for site, title in fetch_sql_rows(sample_dir("0.1"), query):
        titles[site].add(title)
    matches = rows_of(products.match_titles_across_sites(spark, sample_dir("0.1")))
    assert_best_matches(matches, titles["Lojavento"], titles["Feirazul"])


@pytest.mark.usefixtures("as_if_large")
def test_match_by_jaccard_on_highly_overlapping_short_and_long_sets(spark):
    rng = random.Random(5)

    def generate_titles(token_prefix: str) -> set[str]:
        titles = set()
        for n in range(240):
            vocab_size = rng.choice([3, 12, 12, 40])
            token_ids = rng.sample(range(vocab_size), rng.randint(1, vocab_size))
            titles.add(
                " ".join(
                    [*map(str, sorted(token_ids)), *[f"{token_prefix}{n}"] * (n % 2)]
                )
            )
        return titles

    sources = generate_titles("s")
    candidates = generate_titles("c")
    input_dfs = (
        create_df(
            spark,
            [(title, title.split()) for title in side],
            "key string, words array<string>",
        )
        for side in (sources, candidates)
    )
    assert_best_matches(
        rows_of(match_by_jaccard(*input_dfs, Fraction(3, 5))), sources, candidates
    )


def test_similar_long_titles_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(6)
    original_compare = similarity._compared
    pair_counts = []

    def spy_compare(pairs, identity: str):
        pair_counts[-1] += pairs.count()
        return original_compare(pairs, identity)

    def generate_title() -> str:
        return " ".join(map(str, [*range(10), *sorted(rng.sample(range(10, 210), 6))]))

    monkeypatch.setattr(similarity, "_compared", spy_compare)
    for size in (300, 600):
        pair_counts.append(0)
        titles = [{generate_title() for _ in range(size)} for _ in range(2)]
        schema = "key string, words array<string>"
        input_dfs = (
            create_df(spark, [(key, key.split()) for key in side], schema)
            for side in titles
        )
        assert_best_matches(
            rows_of(match_by_jaccard(*input_dfs, Fraction(3, 5))), *titles
        )
    assert pair_counts[1] < 2.6 * pair_counts[0] and pair_counts[1] < 30 * 600
