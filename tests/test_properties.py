"""Properties that must hold whatever the data: partitioning, and sums that must agree."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from funnelspark.functions.timestamps import with_timestamp
from funnelspark.operators.kpis import revenue_kpis, visitor_core_kpis
from funnelspark.operators.timeseries import activity_over_time, conversions_over_time


@pytest.fixture(scope="module")
def buyers(spark, sf001):
    return spark.read.parquet(f"{sf001}/buyer_rows.parquet")


@pytest.fixture(scope="module")
def visitors(spark, sf001):
    return spark.read.parquet(f"{sf001}/visitor_rows.parquet")


def _rows(df):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_kpis_do_not_depend_on_partitioning(buyers):
    base = {r.upload_id: r.asDict() for r in revenue_kpis(buyers).collect()}
    for other in (buyers.repartition(17, "email"), buyers.coalesce(1)):
        got = {r.upload_id: r.asDict() for r in revenue_kpis(other).collect()}
        assert set(got) == set(base)
        for key, row in got.items():
            for col, value in row.items():
                want = base[key][col]
                if isinstance(value, float):
                    assert value == pytest.approx(want, rel=1e-9, abs=1e-9), (key, col)
                else:
                    assert value == want, (key, col)


def test_gross_minus_refunded_is_net(buyers):
    for r in revenue_kpis(buyers).collect():
        assert r.gross - r.refunded == pytest.approx(r.net)
        assert r.gross >= 0 and r.refunded >= 0


def test_new_plus_returning_is_identities(visitors):
    for r in visitor_core_kpis(visitors).collect():
        assert r.new_visitors + r.returning_visitors == r.unique_visitors


def test_buckets_sum_to_dated_rows(buyers, visitors):
    dated = with_timestamp(buyers, "order_date").filter(F.col("ts").isNotNull()) \
        .groupBy("upload_id").count()
    summed = conversions_over_time(buyers).groupBy("upload_id").agg(
        F.sum("conversions").alias("count"))
    assert _rows(dated) == _rows(summed)
    dated_v = with_timestamp(visitors, "visit_date").filter(F.col("ts").isNotNull()) \
        .groupBy("upload_id").count()
    summed_v = activity_over_time(visitors).groupBy("upload_id").agg(F.sum("rows").alias("count"))
    assert _rows(dated_v) == _rows(summed_v)
