"""Paged views of datasets: the first rows in a sort order, or whole tables, filtered and sorted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.functions.ranking import running_total, top_k
from funnelspark.sources.tables import BUYERS, VISITORS, buyer_rows, visitor_rows

PREVIEW_ROWS = 100
PAGE_SIZE = 20
VIEW_FILTERS = {"source": "social", "email": "example"}
VIEW_SORT = {"personal_state": "desc", "email": "asc"}


def preview_page(rows: DataFrame, sort_column: str = "email", limit: int = PREVIEW_ROWS,
                 page_size: int = PAGE_SIZE) -> DataFrame:
    """upload_id, position, page, row_id, total_rows of the first rows of each dataset.

    The whole dataset is ordered (text in code point order, nulls last, then row_id);
    the per-dataset top-``limit`` keeps at most ``limit`` rows per task before the
    shuffle, so a large dataset is never sorted in one place.
    """
    key = F.col(sort_column).cast("string")
    first = top_k(rows.select("upload_id", "row_id", key.alias("__k")), ["upload_id"],
                  [F.col("__k").asc_nulls_last(), F.col("row_id").asc()], limit, "position")
    totals = rows.groupBy("upload_id").agg(F.count(F.lit(1)).alias("total_rows"))
    return first.join(totals, "upload_id").select(
        "upload_id", F.col("position").cast("int").alias("position"),
        (F.floor((F.col("position") - 1) / page_size) + 1).cast("int").alias("page"),
        "row_id", "total_rows")


def table_view(tables: dict[str, DataFrame], filters: dict[str, str], sort: dict[str, str],
               page_size: int = PAGE_SIZE) -> DataFrame:
    """Every matching row of each dataset with its place in the chosen order, and its page.

    ``tables`` maps a kind to its rows.  A row matches when each filtered column contains its text, case
    and white space included; null never matches.  ``sort`` maps columns to 'asc' or 'desc'; text sorts
    in code point order, nulls last either way, then by row_id.  The rows are numbered in ranges, so a
    large dataset is sorted by many tasks.
    """
    keys = [f"sort_{i}" for i in range(len(sort))]
    dataset = ["file_type", "upload_id"]
    matches = F.lit(True)
    for column, text in filters.items():
        matches = matches & F.coalesce(F.contains(F.col(column).cast("string"), F.lit(text)), F.lit(False))
    rows = reduce(DataFrame.union, (
        table.select(F.lit(kind).alias("file_type"), "upload_id", "row_id", matches.alias("matches"),
                     *(F.col(c).cast("string").alias(k) for c, k in zip(sort, keys)))
        for kind, table in tables.items()))
    order = [F.desc_nulls_last(k) if direction == "desc" else F.asc_nulls_last(k)
             for k, direction in zip(keys, sort.values())]
    placed = running_total(rows.filter("matches").drop("matches"), dataset, [*order, F.asc("row_id")],
                           F.lit(1), "position")
    sizes = rows.groupBy(*dataset).agg(F.count_if("matches").alias("matched_rows"),
                                       F.count(F.lit(1)).alias("total_rows"))
    return placed.join(sizes, dataset).select(
        *dataset, "row_id", F.col("position").cast("bigint").alias("position"),
        (F.floor((F.col("position") - 1) / page_size) + 1).cast("bigint").alias("page"),
        "matched_rows", "total_rows")


def table_view_job(spark: SparkSession, base_dir: str, filters: dict[str, str] | None = None,
                   sort: dict[str, str] | None = None) -> DataFrame:
    tables = {BUYERS: buyer_rows(spark, base_dir), VISITORS: visitor_rows(spark, base_dir)}
    return table_view(tables, VIEW_FILTERS if filters is None else filters,
                      VIEW_SORT if sort is None else sort)


def preview_page_job(spark: SparkSession, base_dir: str, sort_column: str = "email"):
    return preview_page(visitor_rows(spark, base_dir), sort_column)


# Reference SQL (DuckDB) used by the tests as an independent second implementation.
PREVIEW_PAGE_SQL = """SELECT upload_id, position, CAST((position - 1) // 20 + 1 AS INTEGER) AS page,
  row_id, total_rows FROM (
  SELECT upload_id, row_id, CAST(row_number() OVER (PARTITION BY upload_id
    ORDER BY CAST(email AS VARCHAR) ASC NULLS LAST, row_id) AS INTEGER) AS position,
    CAST(count(*) OVER (PARTITION BY upload_id) AS BIGINT) AS total_rows
  FROM visitor_rows) WHERE position <= 100"""

TABLE_VIEW_SQL = """WITH r AS (
  SELECT 'buyers' AS file_type, upload_id, row_id, source, email, personal_state FROM buyer_rows
  UNION ALL SELECT 'visitors', upload_id, row_id, source, email, personal_state FROM visitor_rows),
m AS (SELECT *, contains(source, 'social') AND contains(email, 'example') IS TRUE AS hit,
  count(*) OVER (PARTITION BY file_type, upload_id) AS total_rows FROM r),
n AS (SELECT *, row_number() OVER (PARTITION BY file_type, upload_id ORDER BY
    personal_state DESC NULLS LAST, email ASC NULLS LAST, row_id) AS position,
  count(*) OVER (PARTITION BY file_type, upload_id) AS matched_rows FROM m WHERE hit)
SELECT file_type, upload_id, row_id, position, (position - 1) // 20 + 1 AS page, matched_rows,
  total_rows FROM n"""
