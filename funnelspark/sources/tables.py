"""Loading the stored tables and the shapes shared by many jobs.

A *dataset* is the rows of one upload: ``buyer_rows`` or ``visitor_rows`` grouped by
``upload_id``.  Every metric takes the whole table and groups by ``upload_id``, so one
job serves every dataset of every workspace.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.session import use_utc

BUYERS = "buyers"
VISITORS = "visitors"

# Bookkeeping columns that are not part of an uploaded export.
META_COLUMNS = ("row_id", "upload_id", "workspace_id", "line_no", "loaded_at")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table ``<base_dir>/<name>.parquet`` (session set to UTC)."""
    use_utc(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet.

    Any other failure is raised, so that a storage error never passes for an empty store.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def buyer_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "buyer_rows")


def visitor_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "visitor_rows")


def export_columns(df: DataFrame) -> list[str]:
    """The columns of an uploaded export, in table order."""
    return [c for c in df.columns if c not in META_COLUMNS]


def long_cells(df: DataFrame, file_type: str, columns: list[str] | None = None) -> DataFrame:
    """Unpivot a dataset table into one row per cell.

    Output: file_type, upload_id, row_id, column_name, position (1-based in table
    order), value (string).  Used by the profiling jobs so that every column of every
    dataset is profiled in a single scan and a single shuffle.
    """
    cols = columns if columns is not None else export_columns(df)
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.lit(pos).alias("position"),
                    F.col(name).cast("string").alias("value"),
                )
                for pos, name in enumerate(cols, start=1)
            ]
        )
    )
    return df.select(
        F.lit(file_type).alias("file_type"), "upload_id", "row_id", cells.alias("c")
    ).select("file_type", "upload_id", "row_id", "c.column_name", "c.position", "c.value")


def both_long_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells of every buyers and visitors dataset, stacked."""
    return long_cells(buyer_rows(spark, base_dir), BUYERS).unionByName(
        long_cells(visitor_rows(spark, base_dir), VISITORS)
    )
