"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from tests.made_up import make_daily_observations, create_df
from vitrine.operators.extract import collect_prices
from vitrine.plans import listings, products
from vitrine.shops import SHOPS
from vitrine.sources.dataset import Dataset
from vitrine.sources.dates import DateCoverage
from vitrine.sources.tables import Table


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": 1_000})

    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_collect_prices_scans_once_without_shuffle_or_python_udfs(
    spark, awkward_dir, plan_of
):
    plan = plan_of(collect_prices(Dataset(spark, awkward_dir).read("page_captures")))
    assert plan.count("FileScan") == 1 and not re.search("Exchange|Python", plan)
    assert plan.count("script|style") == 1


def test_collect_prices_runs_one_regex_per_price_part(spark, awkward_dir, plan_of):
    plan = plan_of(collect_prices(Dataset(spark, awkward_dir).read("page_captures")))
    assert plan.count("regexp_extract(") == 2 * len(SHOPS)


def test_scans_prune_unused_columns(spark, awkward_dir, plan_of):
    assert "ReadSchema: struct<link:string>" in plan_of(
        products.classify_links(spark, awkward_dir)
    )
    assert "site" not in plan_of(listings.daily_price_bars(spark, awkward_dir))


def test_load_prunes_month_partitions(spark, workspace, plan_of):
    workspace.observations.append(
        create_df(spark, make_daily_observations("a", range(90)))
    )
    stored_df = DateCoverage.of(
        create_df(spark, make_daily_observations("a", [1, 2]))
    ).read(workspace.observations)
    assert re.search(
        r"PartitionFilters: \[[^]]*month#\d+ = 2024-01", plan_of(stored_df)
    )
    assert stored_df.count() == 2


@pytest.mark.usefixtures("as_if_large")
def test_rolling_stats_scan_twice_for_skewed_link(spark, awkward_dir, plan_of):
    plan = plan_of(listings.rolling_price_stats(spark, awkward_dir))
    assert "_slice" in plan and plan.count("FileScan") == 2


def test_weekly_rankings_apply_group_limit_before_shuffle(spark, awkward_dir, plan_of):
    plan = plan_of(listings.biggest_weekly_drops(spark, awkward_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)
