"""Who buys against who visits, by demographic value and channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.functions.amounts import sql_strip
from funnelspark.functions.text import strip_ws
from funnelspark.operators.cleaning import GENDER_LABELS, gender_label
from funnelspark.operators.datasets import _sql_current, current_rows, current_uploads
from funnelspark.sources.tables import BUYERS, VISITORS, buyer_rows, read_table, visitor_rows

DIMENSIONS = ["gender", "age_range", "income_range", "personal_state", "source"]


def audience_index(upload_log: DataFrame, buyers: DataFrame, visitors: DataFrame) -> DataFrame:
    """Per workspace, dimension and value: its share of the buyers against its share of the visitors.

    An index above 100 marks people who buy more than they visit.  It covers the current datasets of
    workspaces that have both kinds.  Values count without regard to case and outer white space; null
    and blank ones are left out.
    """
    sides = {BUYERS: buyers, VISITORS: visitors}

    def counted(kind: str) -> DataFrame:
        rows = current_rows(upload_log, sides[kind].select("workspace_id", "upload_id", *DIMENSIONS), kind)
        rows = rows.withColumn("gender", gender_label(F.col("gender")))
        cells = rows.unpivot("workspace_id", DIMENSIONS, "dimension", "value")
        return cells.withColumn("value", F.lower(strip_ws(F.col("value")))).filter("value <> ''").groupBy(
            "workspace_id", "dimension", "value").agg(F.count(F.lit(1)).alias(kind))

    both = current_uploads(upload_log, buyers, BUYERS).select("workspace_id").join(
        current_uploads(upload_log, visitors, VISITORS).select("workspace_id"), "workspace_id")
    values = counted(BUYERS).join(counted(VISITORS), ["workspace_id", "dimension", "value"], "full")
    values = values.fillna(0, list(sides)).join(both, "workspace_id", "left_semi")
    totals = values.groupBy("workspace_id", "dimension").agg(
        *(F.sum(kind).alias(f"all_{kind}") for kind in sides))
    shares = values.join(totals, ["workspace_id", "dimension"]).select("*", *(
        F.coalesce(F.try_divide(100.0 * F.col(kind), f"all_{kind}"), F.lit(0.0)).alias(f"{kind}_pct")
        for kind in sides))
    return shares.select("workspace_id", "dimension", "value", *sides, "buyers_pct", "visitors_pct",
                         F.try_divide(100.0 * F.col("buyers_pct"), "visitors_pct").alias("index"))


def audience_index_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return audience_index(read_table(spark, base_dir, "upload_log"), buyer_rows(spark, base_dir),
                          visitor_rows(spark, base_dir))


# Reference SQL (DuckDB) used by the tests as an independent second implementation.
def _sql_side(table: str) -> str:
    labels = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in GENDER_LABELS.items())
    return f"""SELECT workspace_id, dimension, value, count(*) AS n,
  sum(count(*)) OVER (PARTITION BY workspace_id, dimension) AS total
FROM (SELECT workspace_id, dimension, lower({sql_strip('raw')}) AS value FROM (
  SELECT workspace_id, COALESCE(CASE upper({sql_strip('gender')}) {labels} END, gender) AS gender,
    age_range, income_range, personal_state, source
  FROM {table} JOIN ({_sql_current(table)}) USING (workspace_id, upload_id))
  UNPIVOT (raw FOR dimension IN (gender, age_range, income_range, personal_state, source)))
WHERE value <> '' GROUP BY workspace_id, dimension, value"""


AUDIENCE_INDEX_SQL = f"""WITH b AS ({_sql_side('buyer_rows')}), v AS ({_sql_side('visitor_rows')}),
j AS (SELECT workspace_id, dimension, value, COALESCE(b.n, 0) AS buyers, COALESCE(v.n, 0) AS visitors,
  COALESCE(100.0 * b.n / b.total, 0) AS buyers_pct, COALESCE(100.0 * v.n / v.total, 0) AS visitors_pct
  FROM b FULL JOIN v USING (workspace_id, dimension, value))
SELECT *, 100.0 * buyers_pct / NULLIF(visitors_pct, 0) AS index FROM j
WHERE workspace_id IN (SELECT workspace_id FROM ({_sql_current('buyer_rows')}))
  AND workspace_id IN (SELECT workspace_id FROM ({_sql_current('visitor_rows')}))"""
