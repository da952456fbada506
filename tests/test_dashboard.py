"""Tests for dashboard parameters. Default results are checked against reference SQL elsewhere."""

from collections import Counter

import pytest

from starmart.dashboard.charts import subscription_trend
from starmart.dashboard.filters import apply_dashboard_filter
from starmart.sources.datasets import load
from starmart.warehouse.columns import START
from starmart.warehouse.queries import clean_subscriptions
from tests.support import to_multiset, run_reference_sql


@pytest.fixture(scope="module")
def rows(spark, awkward_data):
    return clean_subscriptions(spark, awkward_data)


def test_ad_hoc_filter_counts_match_saved_filters(spark, awkward_data, rows):
    expected = dict(
        run_reference_sql(
            "SELECT filter_id, subscriptions FROM filtered_dashboard_kpis", awkward_data
        )
    )
    for filter_id, *filter_values, date_range in load(
        spark, awkward_data, "dashboard_filters"
    ).collect():
        assert (
            apply_dashboard_filter(rows, *filter_values, *(date_range or ())).count()
            == expected[filter_id]
        )


@pytest.mark.parametrize("grain", ["week", "quarter", "year"])
def test_trend_matches_sql_for_non_default_grains(awkward_data, rows, grain):
    sql = f"SELECT date_trunc('{grain}', {START})::DATE, count(*) FROM clean_subscriptions GROUP BY 1"
    assert to_multiset(subscription_trend(rows, grain)) == Counter(
        run_reference_sql(sql, awkward_data)
    )


def test_trend_rejects_unsupported_grain(rows):
    with pytest.raises(ValueError, match="fortnight"):
        subscription_trend(rows, "fortnight")
