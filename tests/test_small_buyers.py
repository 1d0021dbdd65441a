"""KPIs, buckets, rankings and filters on a five-row buyers table worked out by hand.

The rows are made up for the test: one repeat buyer, a worded bracket, a refund, and a
row without email or revenue.
"""

from __future__ import annotations

import datetime as dt

import pytest

from funnelspark.operators.filters import filter_date_range
from funnelspark.operators.kpis import (
    buyer_kpis,
    first_seen,
    new_vs_returning,
    revenue_kpis,
    visitor_kpis,
)
from funnelspark.operators.rankings import channel_performance
from funnelspark.operators.timeseries import conversions_over_time

COLUMNS = ("row_id long, upload_id long, email string, order_date string, revenue string, "
           "ad_spend string, source string, gender string, personal_state string, "
           "income_range string, age_range string")
ROWS = [
    (1, 7, "a", "2024-01-01 10:00:00", "100", None, "search", "M", "CA", None, None),
    (2, 7, "a", "2024-03-01 09:00:00", "$200", None, "mail", "male", "CA", None, None),
    (3, 7, "b", "2024-03-03 23:00:00", "100 to 300", None, "search", " F ", "NY", None, None),
    (4, 7, "c", "2024-03-04 00:00:00", "-50", None, "social", "woman", "NY", None, None),
    (5, 7, None, "2024-03-04 12:00:00", None, None, "search", "U", "TX", None, None),
]
AS_OF = dt.datetime(2024, 4, 15)


@pytest.fixture(scope="module")
def buyers(spark):
    return spark.createDataFrame(ROWS, COLUMNS)


def test_revenue_kpis(buyers):
    k = revenue_kpis(buyers, as_of=AS_OF).collect()[0]
    assert k.total_revenue == pytest.approx(450)
    assert k.average_order_value == pytest.approx(500 / 3)
    assert k.repeat_rate == pytest.approx(100 / 3)
    assert k.ltv_90d == pytest.approx(350 / 3) and k.ltv_method == "window"
    assert (k.gross, k.refunded, k.net) == pytest.approx((500, 50, 450))
    assert k.new_customers == 4 and k.cac_method == "estimated"
    assert k.acquisition_cost == pytest.approx(28.125)


def test_ltv_falls_back_without_recent_orders(buyers):
    k = revenue_kpis(buyers, as_of=dt.datetime(2030, 1, 1)).collect()[0]
    assert k.ltv_method == "fallback" and k.ltv_90d == pytest.approx(450 / 5)


def test_buyer_kpis(buyers):
    k = buyer_kpis(buyers).collect()[0]
    assert (k.total_rows, k.unique_buyers) == (5, 3)
    assert (k.male_pct, k.female_pct, k.other_pct) == pytest.approx((40, 40, 20))
    assert (k.repeat_buyers, k.top_state, k.top_income) == (1, "CA", "N/A")


def test_visitor_kpis_do_not_trim_gender(buyers):
    k = visitor_kpis(buyers).collect()[0]
    assert (k.male_pct, k.female_pct) == pytest.approx((40, 0))
    n = new_vs_returning(buyers).collect()[0]
    assert (n.new_visitors, n.returning_visitors) == (2, 1)


def test_first_seen_flags_one_row_per_identity(buyers):
    got = {r.row_id: r.is_first for r in first_seen(buyers).collect()}
    assert got == {1: True, 2: False, 3: True, 4: True, 5: True}


def test_weekly_buckets_are_labelled_by_sunday(buyers):
    got = {(r.bucket.strftime("%Y-%m-%d"), r.conversions, r.grain)
           for r in conversions_over_time(buyers).collect()}
    assert got == {("2024-01-07", 1, "week"), ("2024-03-03", 2, "week"),
                   ("2024-03-10", 2, "week")}


def test_channel_performance_counts_zero_amounts(buyers):
    got = {r.channel: (r.rank, r.total_revenue, r.conversions, r.avg_order_value)
           for r in channel_performance(buyers).collect()}
    assert got["search"] == (1, pytest.approx(300), 3, pytest.approx(100))
    assert got["social"][0] == 3


def test_end_day_is_inclusive(buyers):
    got = sorted(r.row_id for r in filter_date_range(
        buyers, dt.date(2024, 3, 1), dt.date(2024, 3, 4)).collect())
    assert got == [2, 3, 4, 5]
