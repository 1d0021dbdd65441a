"""The store of uploaded datasets, filled by batch runs and by the ingest stream alike.

A store folder holds

* ``datasets``: the cells of the newest accepted file of every workspace and kind, partitioned by both;
* ``profiles``: the profile of every file that became a current dataset;
* ``rejected_files``: files that were turned away, with the reason;
* ``upload_records``: one record per accepted file.

The upload record is written last and is what commits a file.  A run leaves committed files alone and
does everything else again, so a run that was cut off can simply be repeated: datasets are replaced as
a whole, and repeated profiles and rejections are the same rows, which readers see once.  Audit events
follow from the upload records, so there is exactly one for each.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelspark.plans.ingest import current_files, profile_of_cells
from funnelspark.session import checkpoint_dir
from funnelspark.sources.files import clean_table, file_checks, parse_exports
from funnelspark.sources.tables import read_if_written, read_table

KEY = ["workspace_id", "file_type"]
CELLS = ("file_id bigint, row_id bigint, col_pos int, column_name string, value string, "
         "workspace_id bigint, file_type string")
RECORDS = ("file_id bigint, workspace_id bigint, filename string, file_type string, "
           "row_count bigint, uploaded_at timestamp, batch string")


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored table, empty if nothing was written to it yet."""
    if read_if_written(spark, path) is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def upload_records(spark: SparkSession, store_dir: str) -> DataFrame:
    """One row per accepted file, with the batch that brought it."""
    return _table(spark, f"{store_dir.rstrip('/')}/upload_records", RECORDS)


def upload_events(spark: SparkSession, store_dir: str) -> DataFrame:
    """The audit event of every upload record."""
    return upload_records(spark, store_dir).select(
        "file_id", "workspace_id", F.lit("upload").alias("action"),
        F.concat(F.lit("uploaded "), F.col("filename")).alias("details"),
        F.col("uploaded_at").alias("created_at"))


def rejected(spark: SparkSession, store_dir: str) -> DataFrame:
    """file_id, workspace_id, file_type, file_name, reason of the files turned away."""
    schema = "file_id bigint, workspace_id bigint, file_type string, file_name string, reason string"
    return _table(spark, f"{store_dir.rstrip('/')}/rejected_files", schema).distinct()


def profiles(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """The stored dataset profiles; ``upload_id`` is the file.  None before the first one."""
    found = read_if_written(spark, f"{store_dir.rstrip('/')}/profiles")
    return found.drop("batch").dropDuplicates(["upload_id", "column_name"]) if found else None


def stored_datasets(spark: SparkSession, store_dir: str) -> DataFrame:
    """The cells of all current datasets."""
    return _table(spark, f"{store_dir.rstrip('/')}/datasets", CELLS).select(
        *KEY, "file_id", "row_id", "col_pos", "column_name", "value")


def _profile(cells: DataFrame) -> DataFrame:
    """Profiles of datasets in cells; columns are numbered without those that cleaning removed."""
    cells = cells.withColumnRenamed("file_id", "upload_id")
    place = F.row_number().over(Window.partitionBy("upload_id").orderBy("col_pos"))
    columns = cells.select("upload_id", "col_pos").distinct().withColumn("position", place)
    cells = cells.join(columns, ["upload_id", "col_pos"]).select(
        "file_type", "upload_id", "row_id", "column_name", "position", "value")
    # Every row has a cell in the first column.
    rows = cells.filter("position = 1").groupBy("file_type", "upload_id").agg(
        F.count(F.lit(1)).alias("rows"))
    return profile_of_cells(cells, rows)


def store_files(spark: SparkSession, export_files: DataFrame, store_dir: str,
                batch: str | None = None) -> None:
    """Bring landed files into the store.

    A dataset is replaced only by a file that is newer, by (landed_at, file_id), than all accepted
    before, so the result does not depend on how files are divided into runs.  Running a named
    ``batch`` again replaces what it wrote before.  One run at a time may write to a store.
    """
    store, batch = store_dir.rstrip("/"), batch or uuid.uuid4().hex
    checkpoint_dir(spark)
    earlier = upload_records(spark, store).filter(F.col("batch") != batch)
    known = earlier.select("file_id").union(rejected(spark, store).select("file_id"))
    if batch_rejected := read_if_written(spark, f"{store}/rejected_files/batch={batch}"):
        known = known.join(batch_rejected, "file_id", "left_anti")
    files = export_files.join(known, "file_id", "left_anti")
    parsed = parse_exports(files).checkpoint()
    checks = file_checks(files, parsed).checkpoint()
    accepted = checks.filter(F.col("status") == "ok")

    seen = accepted.select(*KEY, "file_id", "landed_at", "status").union(
        earlier.select(*KEY, "file_id", "uploaded_at", F.lit("ok")))
    current = current_files(seen).join(accepted.select("file_id"), "file_id", "left_semi")
    cells = clean_table(parsed).join(current, "file_id").select(
        *KEY, "file_id", "row_id", "col_pos", "column_name", "value").checkpoint()
    # A dataset's cells come together first, or every task would write a file for every dataset.
    (cells.hint("rebalance", *KEY).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*KEY).parquet(f"{store}/datasets"))
    _profile(cells).write.mode("overwrite").parquet(f"{store}/profiles/batch={batch}")
    checks.filter(F.col("status") != "ok").select(
        "file_id", *KEY, "file_name", "reason").write.mode("overwrite").parquet(
        f"{store}/rejected_files/batch={batch}")
    accepted.select(
        "file_id", "workspace_id", F.col("file_name").alias("filename"), "file_type",
        F.col("rows").alias("row_count"), F.col("landed_at").cast("timestamp").alias("uploaded_at")
    ).write.mode("overwrite").parquet(f"{store}/upload_records/batch={batch}")


def store_dataset_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring the landed files into a fresh store, and return its datasets as read back."""
    store = f"{checkpoint_dir(spark).rstrip('/')}/store-{uuid.uuid4().hex}"
    store_files(spark, read_table(spark, base_dir, "export_files"), store)
    return stored_datasets(spark, store)
