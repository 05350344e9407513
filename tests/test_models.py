"""Tests for the ML models: input correctness, held-out accuracy and reproducibility."""

import re
import zlib
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, rows_of, fetch_sql_rows
from tests.made_up import make_daily_observations, write_tables
from vitrine.learning.drops import predict_drop_probabilities
from vitrine.learning.forecast import forecasts
from vitrine.plans import models
from vitrine.sources.dataset import Dataset

DAILY_CLOSES_SQL = "(SELECT link, price_date, arg_max(cents, step) AS cents FROM timed_prices GROUP BY ALL)"


def test_forecasts_beat_last_close_baseline(spark, sample_dir):
    forecast_df = models.forecast_prices(spark, sample_dir("0.1"))
    query = f"""
        WITH closes AS {DAILY_CLOSES_SQL},
        active AS (
            SELECT link, arg_max(cents, price_date) AS last FROM closes
            WHERE price_date < '2024-03-17' GROUP BY link HAVING max(price_date) >= '2024-03-03'
        )
        SELECT link, price_date, cents / 100, last / 100
        FROM (SELECT *, DATE '2024-03-17' + unnest(range(14))::INT AS price_date FROM active)
        LEFT JOIN closes USING (link, price_date)
    """
    assert_same_rows(
        forecast_df.drop("forecast"), fetch_sql_rows(sample_dir("0.1"), query)
    )
    errors = (
        F.avg(F.abs(F.ln(F.col(c) / F.col("actual"))))
        for c in ("forecast", "last_close")
    )
    min_forecast, error, naive_error = forecast_df.agg(
        F.min(F.nvl("forecast", F.lit(0))), *errors
    ).first()
    assert min_forecast > 0
    assert error <= 0.8 * naive_error


def test_forecasts_do_not_leak_future_data(spark, sample_dir):
    observations = Dataset(spark, sample_dir("0.01")).observations
    start_date = date(2024, 3, 17)
    expected_df = forecasts(
        observations.where(F.col("data") < str(start_date)), start_date
    ).drop("actual")
    assert_same_rows(
        forecasts(observations, start_date).drop("actual"), rows_of(expected_df)
    )


def test_drop_probabilities_meet_auc_and_brier_thresholds(spark, sample_dir):
    query = f"""
        WITH closes AS {DAILY_CLOSES_SQL}
        SELECT now.link, now.price_date, 100 * min(later.cents) <= 95 * now.cents
        FROM closes now
        JOIN closes later
            ON later.link = now.link AND later.price_date - now.price_date BETWEEN 1 AND 7
        GROUP BY now.link, now.price_date, now.cents
    """
    examples = fetch_sql_rows(sample_dir("0.1"), query)
    predictions = rows_of(models.predict_price_drops(spark, sample_dir("0.1")))
    test_examples = [
        row for row in examples if "2024-03-01" <= str(row[1]) <= "2024-03-24"
    ]
    assert_same_rows([row[:3] for row in predictions], test_examples)

    dropped, probability = (np.array([row[n] for row in predictions]) for n in (2, 3))
    base_rate = np.mean([row[2] for row in examples if str(row[1]) <= "2024-02-22"])
    auc = (
        np.sign(probability[dropped][:, None] - probability[~dropped]).mean() / 2 + 0.5
    )
    assert auc >= 0.7
    assert np.mean((probability - dropped) ** 2) < 0.9 * np.mean(
        (base_rate - dropped) ** 2
    )


def test_drop_probabilities_do_not_leak_future_prices(spark, sample_dir):
    observations = Dataset(spark, sample_dir("0.01")).observations
    dates = date(2024, 2, 22), date(2024, 3, 1), date(2024, 3, 10)
    lowered_future_price = F.when(
        F.col("data") > "2024-03-10", F.regexp_replace("valor", "^[2-9]", "1")
    )
    modified_df = observations.withColumn(
        "valor", lowered_future_price.otherwise(F.col("valor"))
    )
    before_df, after_df = (
        predict_drop_probabilities(df, *dates) for df in (observations, modified_df)
    )
    assert_same_rows(after_df.drop("dropped"), rows_of(before_df.drop("dropped")))


STYLE_SHARES_SQL = """
    SELECT
        link,
        count(*) FILTER (cents <> was) / count(*),
        count(*) FILTER (100 * cents <= 95 * middle) / count(*),
        count(*) FILTER (100 * cents >= 105 * middle) / count(*)
    FROM (SELECT *, median(cents) OVER (PARTITION BY link) AS middle FROM timed_prices)
    GROUP BY link HAVING count(*) >= 20
"""


@pytest.mark.parametrize("scale", ["0.01", "0.1"])
def test_pricing_styles_form_compact_clusters(spark, sample_dir, scale):
    rows = rows_of(models.cluster_pricing_styles(spark, sample_dir(scale)))
    assert_same_rows(
        [row[:4] for row in rows], fetch_sql_rows(sample_dir(scale), STYLE_SHARES_SQL)
    )
    points = np.array([row[1:4] for row in rows])
    cluster_ids = np.array([row[4] for row in rows])
    centroids = np.array([points[cluster_ids == n].mean(axis=0) for n in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.98
    assert ((points - centroids[cluster_ids]) ** 2).sum() <= 0.4 * len(
        points
    ) * points.var(axis=0).sum()


@pytest.mark.parametrize("scale", ["0.01", "0.1"])
def test_products_are_predicted_from_links(spark, sample_dir, scale):
    query = """
        SELECT address, arg_min(produto, priority)
        FROM (SELECT DISTINCT split_part(link, '#', 1) AS address FROM produtos)
        LEFT JOIN product_rules ON contains(address, pattern)
        GROUP BY address
    """

    def assign_split(address: str, product: str | None) -> str:
        held_out = zlib.crc32(address.encode()) % 5 == 0
        return "unlabelled" if product is None else "test" if held_out else "train"

    predictions = models.learn_product_from_link(spark, sample_dir(scale)).collect()
    labels = fetch_sql_rows(sample_dir(scale), query)
    assert_same_rows(
        [row[:3] for row in predictions],
        [(a, assign_split(a, p), p) for a, p in labels],
    )
    train_counts = Counter(
        row.rule_produto for row in predictions if row.role == "train"
    )
    assert all(
        row.predicted in train_counts and 0 <= row.confidence <= 1
        for row in predictions
    )
    test_rows = [
        row
        for row in predictions
        if row.role == "test" and train_counts[row.rule_produto] >= 5
    ]
    assert np.mean([row.predicted == row.rule_produto for row in test_rows]) >= 0.75
    # A catch-all such as "used part" cannot be learned: only its masked rule pattern identifies it.
    model_code_rows = [row for row in test_rows if re.search(r"\d", row.rule_produto)]
    assert (
        np.mean([row.predicted == row.rule_produto for row in model_code_rows]) >= 0.95
    )


@pytest.mark.parametrize(
    "plan",
    [
        models.forecast_prices,
        models.predict_price_drops,
        models.cluster_pricing_styles,
        models.learn_product_from_link,
    ],
)
def test_models_do_not_depend_on_partitioning(spark, awkward_dir, request, plan):
    baseline_rows = rows_of(plan(spark, awkward_dir))
    request.getfixturevalue("as_if_large")
    assert baseline_rows
    assert_same_rows(plan(spark, awkward_dir), baseline_rows)


def test_new_products_are_grouped_named_and_given_a_rule(spark, tmp_path):
    fan_links = [
        "https://www.feirazul.example/ventoinha-rapida-orux-w8912-novo/p/FZ700?oferta=1",
        "https://www.feirazul.example/ventoinha-rapida-orux-usado/p/FZ700?oferta=2",
        "https://www.lojavento.example/ventoinha-rapida-orux-w8912/item/LV800",
        "https://anuncio.feirazul.example/FZ-1000000001-ventoinha-rapida-orux-w8912",
        "https://anuncio.feirazul.example/FZ-1000000002-ventoinha-rapida-orux-lacrado",
    ]
    known_product_links = [
        "https://www.feirazul.example/monitor-curvo-q4394/p/FZ100",
        "https://www.lojavento.example/monitor-curvo-q4394-novo/item/LV900",
    ]
    data_dir = write_tables(
        tmp_path,
        produtos=[
            make_daily_observations(link, [5], n)[0]
            for n, link in enumerate([*fan_links, *known_product_links, " "])
        ],
        product_rules=[(1, "/p/FZ100", "Monitor Curvo")],
        page_captures=[
            (
                1,
                fan_links[0],
                '<h1 class="titulo">Ventoinha rápida W8912 novo</h1>',
                None,
            )
        ],
    )
    result_df = models.discover_new_products(spark, data_dir)
    expected = [
        (link, "Ventoinha rápida Orux W8912", "w8912", "w8912" in link)
        for link in fan_links
    ]
    assert_same_rows(
        result_df.select("link", "produto", "pattern", "covered"), expected
    )


def test_every_missing_product_is_discovered_once(spark, sample_dir):
    def extract_model_codes(texts) -> set[str]:
        return set(re.findall(r"\b[A-Z]\d{4}\b", " ".join(texts).upper()))

    def fetch_column(query: str) -> list[str]:
        return [value for (value,) in fetch_sql_rows(sample_dir("0.1"), query)]

    rows = models.discover_new_products(spark, sample_dir("0.1")).collect()
    unmatched_links = fetch_column(
        "SELECT link FROM link_products WHERE priority IS NULL"
    )
    missing_codes = extract_model_codes(unmatched_links) - extract_model_codes(
        fetch_column("SELECT produto FROM product_rules")
    )
    proposals = {(row.produto, row.pattern) for row in rows}
    codes_per_product = [
        extract_model_codes(row.link for row in rows if row.produto == p)
        for p, _ in proposals
    ]
    assert max(map(len, codes_per_product)) == 1
    assert sorted(code for codes in codes_per_product for code in codes) == sorted(
        missing_codes
    )

    known_model_links = fetch_column(
        "SELECT link FROM rule_matches WHERE regexp_matches(produto, '[0-9]')"
    )
    assert all(
        pattern and pattern not in " ".join(known_model_links)
        for _, pattern in proposals
    )
    assert np.mean([row.covered for row in rows]) >= 0.75


def test_learned_markup_recovers_the_main_price(spark, sample_dir):
    query = """
        WITH blocks AS (
            SELECT capture_id, regexp_extract(markup, '(?s)class="preco">(.*?)</div>', 1) AS block
            FROM visible_pages
        ),
        numbers AS (
            SELECT
                capture_id,
                regexp_extract_all(regexp_replace(block, '<[^>]*>', ' ', 'g'), '[0-9][0-9.]*')
                    AS parts
            FROM blocks
            WHERE NOT regexp_matches(block, 'andes-money|a-price|></span>$')
                OR regexp_matches(block, '(pv2|valor)-[^>]*>[^<]+</span>$')
        )
        SELECT capture_id, replace(parts[1], '.', '') || '.' || coalesce(parts[2], '00')
        FROM numbers WHERE len(parts) > 0
    """
    expected = set(fetch_sql_rows(sample_dir("0.1"), query))
    recovered_df = models.learn_price_markup(spark, sample_dir("0.1"))
    actual = set(rows_of(recovered_df.select("capture_id", "valor")))
    assert len(expected) > 500
    assert len(actual & expected) >= 0.98 * max(len(expected), len(actual))


def test_unknown_shop_markup_is_learned_from_other_shops_prices(spark, tmp_path):
    def make_page(price: int) -> str:
        return f"""
            <i class="was">R$ {price + 40},00</i><i class="monthly">{price // 10},90</i>
            <div class="buy"><b class="now">R$ {price},50</b></div><p class="left">3</p>
        """

    price_by_slug = {f"fonte-j{100 + n}": 200 + 30 * n for n in range(8)}
    observations = [
        make_daily_observations(f"https://www.feirazul.example/{slug}", [price - 5], n)[
            0
        ]
        for n, (slug, price) in enumerate(list(price_by_slug.items())[:6])
    ]
    pages = [
        (price, f"https://nova.example.net/{slug}", make_page(price), None)
        for slug, price in price_by_slug.items()
    ]
    data_dir = write_tables(tmp_path, produtos=observations, page_captures=pages)
    result_df = models.learn_price_markup(spark, data_dir)
    expected = [(price, "now", f"{price}.50") for price in price_by_slug.values()]
    assert_same_rows(result_df.select("capture_id", "whole_class", "valor"), expected)
