"""Every query that has reference SQL agrees with DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from compare import diff
from funnelspark.oracle import REFERENCE_SQL

NAMES = sorted(REFERENCE_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_at_sf001(spark, sf001, name):
    job, sql = REFERENCE_SQL[name]
    assert diff(job(spark, sf001), sql, sf001) == []


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows tables next to the scale folders")
    job, sql = REFERENCE_SQL[name]
    assert diff(job(spark, odd), sql, odd) == []
