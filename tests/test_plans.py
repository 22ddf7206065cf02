"""Tests that compare each plan's output with its reference SQL."""

import pytest

from sluicebox.plans.catalogue import PLANS, get_reference_sql
from tests.awkward import write_empty_tables
from tests.support import assert_matches_sql

PLANS_WITH_SQL = [name for name in PLANS if get_reference_sql(name)]


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_sql_on_recorded_tables(spark, recorded, name):
    assert_matches_sql(PLANS[name](spark, recorded), recorded, get_reference_sql(name))


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_sql_on_edge_cases_in_non_utc_time_zone(
    spark, awkward_data, far_time_zone, name
):
    assert_matches_sql(
        PLANS[name](spark, awkward_data), awkward_data, get_reference_sql(name)
    )


@pytest.mark.parametrize("name", PLANS)
def test_plan_handles_empty_tables(spark, empty_data, name):
    result_df = PLANS[name](spark, empty_data)
    if get_reference_sql(name):
        assert_matches_sql(result_df, empty_data, get_reference_sql(name))
    else:
        assert result_df.isEmpty()
