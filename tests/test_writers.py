"""Jobs that store results: each writes what its query returns, and reruns add nothing."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from funnelspark.operators.catalog import (
    KEPT_TABLES,
    PURGED_TABLES,
    purge_workspaces,
    write_purged,
)
from funnelspark.operators.datasets import current_dataset_rows, write_current_rows
from funnelspark.plans import store as stores
from funnelspark.plans.ingest import (
    profile_snapshot,
    upload_ingest,
    write_profile_snapshot,
)


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def test_profile_snapshot_is_written_once_per_dataset(spark, sf0001):
    buyers = spark.read.parquet(f"{sf0001}/buyer_rows.parquet")
    visitors = spark.read.parquet(f"{sf0001}/visitor_rows.parquet")
    path = f"{_scratch()}/profiles"
    first_uploads = [r.upload_id for r in buyers.select("upload_id").distinct().limit(2).collect()]
    write_profile_snapshot(spark, buyers.filter(F.col("upload_id").isin(first_uploads)),
                           visitors, path)
    write_profile_snapshot(spark, buyers, visitors, path)
    write_profile_snapshot(spark, buyers, visitors, path)
    stored = spark.read.parquet(path)
    want = profile_snapshot(buyers, visitors)
    assert stored.count() == want.count()
    keys = ["file_type", "upload_id", "column_name"]
    assert stored.select(*keys).distinct().count() == stored.count()


def test_upload_ingest_run_stores_the_query_result(spark, sf0001):
    exports = spark.read.parquet(f"{sf0001}/export_files.parquet")
    store = _scratch()
    stores.store_files(spark, exports, store)
    stores.store_files(spark, exports, store)
    stored = spark.read.parquet(f"{store}/datasets").select(
        F.col("workspace_id").cast("bigint"), "file_type", "file_id", "row_id", "column_name",
        "value")
    assert _rows(stored) == _rows(upload_ingest(exports))
    records = spark.read.parquet(f"{store}/upload_records")
    assert records.count() == records.select("file_id").distinct().count()
    assert stores.profiles(spark, store).count() > 0


def _files(spark, *files):
    """Landed files of workspace 1 with contents made up for the test: (file_id, hour, content)."""
    rows = [(i, 1, "buyers", f"{i}.csv", dt.datetime(2026, 1, 1, hour), text.encode()) for i, hour, text in files]
    return spark.createDataFrame(rows, "file_id long, workspace_id long, file_type string, file_name string, "
                                       "landed_at timestamp, content binary")


def _stored(spark, store):
    return {(r.file_id, r.column_name, r.value) for r in stores.stored_datasets(spark, store).collect()}


def test_later_runs_add_to_the_store(spark):
    store = _scratch()
    newest = {(2, "a", "2")}
    stores.store_files(spark, _files(spark, (1, 5, "a\n1\n"), (2, 9, "a\n2\n"), (3, 9, "")), store)
    assert _stored(spark, store) == newest
    # Only new files, all of them older than the stored one.
    stores.store_files(spark, _files(spark, (4, 8, "a\n4\n"), (5, 1, "a\n")), store)
    assert _stored(spark, store) == newest
    stores.store_files(spark, _files(spark, (1, 5, "a\n1\n"), (4, 8, "a\n4\n")), store)
    assert _stored(spark, store) == newest
    stores.store_files(spark, _files(spark, (6, 10, "a, ,b\nx,,y\n")), store)
    assert _stored(spark, store) == {(6, "a", "x"), (6, "b", "y")}
    assert sorted(r.file_id for r in stores.upload_records(spark, store).collect()) == [1, 2, 4, 6]
    assert sorted(r.details for r in stores.upload_events(spark, store).collect()) == [
        f"uploaded {i}.csv" for i in (1, 2, 4, 6)]
    assert sorted(r.file_id for r in stores.rejected(spark, store).collect()) == [3, 5]
    positions = {(r.upload_id, r.column_name): r.position for r in stores.profiles(spark, store).collect()}
    assert positions == {(2, "a"): 1, (6, "a"): 1, (6, "b"): 2}


def test_a_batch_that_was_cut_off_can_be_repeated(spark, monkeypatch):
    store, files = _scratch(), _files(spark, (1, 5, "a\n1\n"), (2, 4, ""))
    commit = DataFrameWriter.parquet

    def fails(self, path, *args, **options):
        if "upload_records" in path:
            raise OSError("made up for the test")
        commit(self, path, *args, **options)

    for batch in (None, "b"):
        monkeypatch.setattr(DataFrameWriter, "parquet", fails)
        with pytest.raises(OSError):
            stores.store_files(spark, files, store, batch)
        monkeypatch.setattr(DataFrameWriter, "parquet", commit)
        assert stores.upload_records(spark, store).count() == 0
    for _ in range(2):
        stores.store_files(spark, files, store, "b")
        assert _stored(spark, store) == {(1, "a", "1")}
        assert stores.upload_records(spark, store).count() == stores.rejected(spark, store).count() == 1
        assert stores.profiles(spark, store).count() == 1


def test_profiles_of_stored_datasets_are_whole(spark):
    store = _scratch()
    names = [f"c{i}" for i in range(25)]
    text = ",".join(["", *names]) + "\n" + "".join(",".join(["x", *[str(i + j) for j in range(25)]]) + "\n" for i in range(4))
    stores.store_files(spark, _files(spark, (1, 5, text)), store)
    found = {r.column_name: r for r in stores.profiles(spark, store).collect()}
    assert set(found) == set(names[:20])
    assert (found["c3"].total_rows, found["c3"].median_value, found["c3"].sum_value) == (4, 4.5, 18.0)


def test_current_rows_are_stored_by_workspace_and_kind(spark, sf0001):
    cur = current_dataset_rows(spark.read.parquet(f"{sf0001}/upload_log.parquet"),
                               spark.read.parquet(f"{sf0001}/buyer_rows.parquet"),
                               spark.read.parquet(f"{sf0001}/visitor_rows.parquet"))
    path = f"{_scratch()}/current"
    write_current_rows(cur, path)
    back = spark.read.parquet(path).select("file_type", F.col("workspace_id").cast("bigint"),
                                           "upload_id", "row_id")
    assert _rows(back) == _rows(cur)


def test_purge_rewrites_tables_and_reports_counts(spark, sf0001):
    names = PURGED_TABLES + KEPT_TABLES
    tables = {n: spark.read.parquet(f"{sf0001}/{n}.parquet") for n in names}
    workspaces = spark.read.parquet(f"{sf0001}/workspaces.parquet")
    out = _scratch()
    write_purged(workspaces, tables, out)
    report = {r.table_name: (r.rows_kept, r.rows_removed)
              for r in purge_workspaces(workspaces, tables).collect()}
    for n in names:
        kept = spark.read.parquet(f"{out}/{n}").count()
        assert report[n][0] == kept
        assert sum(report[n]) == tables[n].count()
    assert report["activity_log"][1] == 0


def test_a_small_dataset_is_stored_as_one_file(spark, many_tasks):
    store = _scratch()
    text = "a,b\n" + "".join(f"{i},x\n" for i in range(50))
    stores.store_files(spark, _files(spark, (1, 5, text)), store)
    assert stores.stored_datasets(spark, store).count() == 100
    assert len(stores.stored_datasets(spark, store).inputFiles()) == 1
