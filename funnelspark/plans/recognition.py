"""Recognising what the columns of uploaded files hold by the values they share with stored data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.functions.text import strip_ws
from funnelspark.plans.ingest import upload_ingest
from funnelspark.sources.tables import (
    BUYERS,
    VISITORS,
    buyer_rows,
    export_columns,
    long_cells,
    read_table,
    visitor_rows,
)


def _comparable(value: str) -> Column:
    return F.lower(strip_ws(F.col(value)))


def match_columns_by_values(cells: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """For each column of each file, the stored field that holds most of its distinct values.

    ``cells`` are those of uploaded files, ``stored`` maps a kind to its stored rows.  Values compare
    without regard to case and outer white space, blank ones are ignored, and headers play no part.
    Equal overlaps go to the first field in table order; ``field`` is null if no value is known.

    Every known value carries the few fields that hold it, so it is one row of the join, and all overlaps
    of a column come from one aggregation.
    """
    fields = {kind: export_columns(rows) for kind, rows in stored.items()}
    known = reduce(DataFrame.union, (
        long_cells(rows, kind).select("file_type", _comparable("value").alias("value"), "position")
        for kind, rows in stored.items())).filter("value <> ''").groupBy("file_type", "value").agg(
        F.collect_set("position").alias("positions"))
    column = ["workspace_id", "file_type", "file_id", "column_name"]
    values = cells.select(*column, _comparable("value").alias("value")).filter("value <> ''").distinct()
    shared = values.join(known, ["file_type", "value"], "left").groupBy(*column).agg(
        F.count(F.lit(1)).alias("distinct_count"),
        F.array(*(F.count_if(F.array_contains("positions", i + 1))
                  for i in range(max(map(len, fields.values()))))).alias("shared"))
    most = F.array_max("shared")
    names = F.create_map(*(x for kind, columns in fields.items()
                           for x in (F.lit(kind), F.array(*map(F.lit, columns)))))
    field = F.element_at(F.try_element_at(names, F.col("file_type")),
                         F.array_position("shared", most).cast("int"))
    return shared.select(*column, "distinct_count", F.when(most > 0, field).alias("field"),
                         (most / F.col("distinct_count")).alias("overlap"))


def match_columns_by_values_job(spark: SparkSession, base_dir: str) -> DataFrame:
    cells = upload_ingest(read_table(spark, base_dir, "export_files"))
    return match_columns_by_values(
        cells, {BUYERS: buyer_rows(spark, base_dir), VISITORS: visitor_rows(spark, base_dir)})
