"""CSV export round trip, and plan properties that keep the jobs scalable."""

from __future__ import annotations

import datetime as dt
import tempfile

from funnelspark.functions.ranking import top_k
from funnelspark.operators.filters import filter_exact
from funnelspark.operators.kpis import revenue_kpis
from funnelspark.operators.rankings import channel_performance
from funnelspark.plans.ingest import export_csv


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_export_reads_back_the_same_rows(spark):
    # Made-up values with separators, quotes, line breaks, padding and non-ASCII text.
    rows = [(1, 10, "a, b", ' "q" ', "line\nbreak", "Zoë"), (2, 10, "", None, "  x", "tab\t"),
            (3, 11, "plain", "x", "y", "z")]
    df = spark.createDataFrame(rows, "row_id long, upload_id long, a string, b string, "
                               "c string, d string")
    back = export_csv(df, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    got = sorted(tuple(r) for r in back.collect())
    want = sorted(tuple(None if v == "" else (str(v) if v is not None else None) for v in r)
                  for r in rows)
    assert got == want


def test_top_k_limits_rows_before_the_shuffle(spark, sf0001):
    df = spark.read.parquet(f"{sf0001}/visitor_rows.parquet")
    plan = _plan(top_k(df, ["upload_id"], ["row_id"], 5))
    assert "WindowGroupLimit" in plan


def test_kpis_aggregate_partially_without_python(spark, sf0001):
    plan = _plan(revenue_kpis(spark.read.parquet(f"{sf0001}/buyer_rows.parquet")))
    assert plan.count("HashAggregate") >= 4
    assert "Python" not in plan and "ArrowEval" not in plan


def test_exact_filters_reach_the_scan(spark, sf0001):
    df = filter_exact(spark.read.parquet(f"{sf0001}/buyer_rows.parquet"), "source", ["email"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(source), EqualTo(source,email)]" in plan or \
        "In(source" in plan or "EqualTo(source,email)" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    df = channel_performance(spark.read.parquet(f"{sf0001}/buyer_rows.parquet"))
    plan = _plan(df)
    assert "ReadSchema: struct<upload_id:bigint,revenue:string,source:string>" in plan


def test_merging_change_batches_equals_folding_the_whole_log(spark, sf001):
    from pyspark.sql import functions as F

    from funnelspark.operators.catalog import (
        current_settings, last_changes, latest_settings, merge_settings)

    changes = spark.read.parquet(f"{sf001}/setting_changes.parquet")
    want = sorted(tuple(r) for r in latest_settings(changes).collect())
    for order in ((0, 1, 2), (2, 0, 1)):
        first, second, third = (changes.filter(F.col("change_id") % 3 == part) for part in order)
        merged = current_settings(merge_settings(merge_settings(last_changes(first), second), third))
        assert sorted(tuple(r) for r in merged.collect()) == want


def test_a_late_save_does_not_undo_a_newer_deletion(spark):
    from funnelspark.operators.catalog import current_settings, last_changes, merge_settings

    schema = ("change_id long, entity string, workspace_id long, user_id long, file_type string, op string, "
              "payload string, changed_at timestamp")
    at = [dt.datetime(2026, 1, day) for day in (1, 2, 3)]
    save, delete, again = (
        spark.createDataFrame([(i, "column_mapping", 1, None, "buyers", op, payload, time)], schema)
        for i, op, payload, time in ((1, "save", "{}", at[0]), (2, "delete", None, at[1]), (3, "save", "{}", at[2])))
    deleted = merge_settings(last_changes(delete), save)
    assert current_settings(deleted).count() == 0
    assert [r.change_id for r in current_settings(merge_settings(deleted, again)).collect()] == [3]


def test_no_python_and_no_global_windows_in_table_jobs(spark, sf0001):
    import re

    from funnelspark.oracle import REFERENCE_SQL

    for name, (job, _) in sorted(REFERENCE_SQL.items()):
        plan = _plan(job(spark, sf0001))
        for marker in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsIn"):
            assert marker not in plan, (name, marker)
        for partition_spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
            assert partition_spec.strip(), (name, "window without partition key")
