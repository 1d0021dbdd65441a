"""Repeated records in buyers and visitors datasets.

Exports are delivered more than once, so a dataset can hold the same record under several row
ids.  Two rows are copies if they agree in every export column, compared as exact text.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.session import checkpoint_dir
from funnelspark.sources.tables import BUYERS, VISITORS, buyer_rows, export_columns, visitor_rows


def first_copies(rows: DataFrame) -> DataFrame:
    """The row with the smallest row_id of each record, and ``copies``, how many rows it has.

    Copies are combined before the shuffle, so a record repeated very often is no hot key, and
    the kept row's other columns travel with it instead of being joined back.
    """
    record = ["upload_id", *export_columns(rows)]
    own = ["row_id", *(c for c in rows.columns if c not in record and c != "row_id")]
    return (
        rows.groupBy(*record)
        .agg(F.min(F.struct(*own)).alias("kept"), F.count(F.lit(1)).alias("copies"))
        .select(*(f"kept.{c}" if c in own else c for c in rows.columns), "copies")
    )


def write_without_repeats(datasets: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each kind's datasets without repeated rows, and a report; returns the kept records.

    ``folder/<kind>`` has the kept rows with their ``copies``; ``folder/removed`` has the rows,
    kept rows and removed rows of every dataset.
    """
    spark = next(iter(datasets.values())).sparkSession
    kept = None
    for kind, rows in datasets.items():
        first_copies(rows).write.parquet(f"{folder}/{kind}")
        stored = spark.read.parquet(f"{folder}/{kind}").select(
            F.lit(kind).alias("file_type"), "upload_id", "row_id", "copies")
        kept = stored if kept is None else kept.unionByName(stored)
    kept.groupBy("file_type", "upload_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("kept_rows"),
        F.sum(F.col("copies") - 1).alias("removed_rows"),
    ).write.parquet(f"{folder}/removed")
    return kept


def remove_duplicates_job(spark: SparkSession, base_dir: str):
    folder = f"{checkpoint_dir(spark).rstrip('/')}/distinct-{uuid.uuid4().hex}"
    return write_without_repeats(
        {BUYERS: buyer_rows(spark, base_dir), VISITORS: visitor_rows(spark, base_dir)}, folder)


# Reference SQL (DuckDB) used by the tests as an independent second implementation.
_COPIES = """SELECT '{kind}' AS file_type, upload_id, min(row_id) AS row_id, count(*) AS copies
FROM (SELECT upload_id, row_id, row(*COLUMNS(* EXCLUDE ({own}))) AS record FROM {table})
GROUP BY upload_id, record"""
_OWN = "row_id, upload_id, workspace_id, line_no"
REMOVE_DUPLICATES_SQL = " UNION ALL ".join((
    _COPIES.format(kind=BUYERS, table="buyer_rows", own=_OWN),
    _COPIES.format(kind=VISITORS, table="visitor_rows", own=f"{_OWN}, loaded_at")))
