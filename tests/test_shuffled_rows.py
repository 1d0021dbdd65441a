"""Rows and cells stay where they are when a few short rows say which of them count."""

from __future__ import annotations

import pytest

from funnelspark.operators.datasets import current_rows
from funnelspark.operators.rankings import geo_distribution
from funnelspark.plans.summary import dataset_card


@pytest.fixture
def unhinted(spark):
    """No join broadcasts a table unless it is told to."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield spark
    spark.conf.set(name, before)


def _tables(spark):
    log = spark.createDataFrame([(1, "2026-01-01"), (2, "2026-01-02"), (3, "2026-01-01")],
                                "upload_id long, uploaded_at string")
    rows = spark.createDataFrame(
        [(i, 1 + i % 3, 7 if i % 3 < 2 else 8, f"city {i % 2}", None) for i in range(12)],
        "row_id long, upload_id long, workspace_id long, personal_city string, personal_state string")
    return log, rows


def _top_join(df) -> str:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return next(line for line in plan.splitlines() if "Join" in line)


def test_current_rows_are_not_shuffled(unhinted):
    log, rows = _tables(unhinted)
    current = current_rows(log, rows, "buyers")
    assert {r.upload_id for r in current.collect()} == {2, 3} and current.count() == 8
    assert "BroadcastHashJoin" in _top_join(current)


def test_cells_of_other_columns_are_not_shuffled(unhinted):
    found = geo_distribution(_tables(unhinted)[1])
    assert {(r.upload_id, r.value, r["count"]) for r in found.collect()} == {
        (u, f"city {c}", 2) for u in (1, 2, 3) for c in (0, 1)}
    assert "BroadcastHashJoin" in _top_join(found)


def test_card_shows_the_current_upload(unhinted):
    log, rows = _tables(unhinted)
    cards = {r.workspace_id: r for r in dataset_card(log, rows, rows).collect()}
    assert (cards[7].buyers_upload_id, cards[8].visitors_upload_id) == (2, 3)
    assert "Buyers dataset: 4 rows x 2 columns" in cards[7].card
    assert "personal_city=city 1" in cards[7].card
