"""Tests that every plan with a reference SQL query returns exactly the same result."""

import pytest

from tests.comparing import assert_matches_sql
from tests.made_up import write_tables
from vitrine.plans.index import all_plans, sql_of

PLANS = all_plans()
parametrize_sql_plans = pytest.mark.parametrize(
    "name", [name for name in PLANS if sql_of(name)]
)


@parametrize_sql_plans
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    data_dir = sample_dir("0.001")
    assert_matches_sql(PLANS[name](spark, data_dir), data_dir, sql_of(name))


@parametrize_sql_plans
@pytest.mark.usefixtures("as_if_large")
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    assert_matches_sql(PLANS[name](spark, awkward_dir), awkward_dir, sql_of(name))


@pytest.mark.parametrize("name", [name for name in PLANS if not sql_of(name)])
def test_plans_without_sql_return_no_rows_for_empty_tables(spark, tmp_path, name):
    assert PLANS[name](spark, write_tables(tmp_path)).isEmpty()
