"""The current dataset of each workspace and kind, and metrics across both kinds.

Every upload replaces the dataset of its (workspace, kind).  Instead of deleting older
uploads, the current one is selected at read time: the upload with the latest upload
time (ties to the greater id) among those that have rows.  The selection is computed
from the distinct (workspace, upload) pairs of the row tables, which a partial
aggregation reduces to one row per upload before any shuffle; the rows are then kept
by a semi join against that per-upload table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.functions.ranking import number_all
from funnelspark.functions.timestamps import sql_timestamp, with_timestamp
from funnelspark.sources.tables import BUYERS, VISITORS, buyer_rows, read_table, visitor_rows


def current_uploads(upload_log: DataFrame, rows: DataFrame, kind: str) -> DataFrame:
    """file_type, workspace_id, upload_id of the current upload per workspace of a kind."""
    present = rows.groupBy("workspace_id", "upload_id").agg(F.lit(1).alias("__x")).drop("__x")
    logged = present.join(upload_log.select("upload_id", "uploaded_at"), "upload_id")
    best = logged.groupBy("workspace_id").agg(
        F.max(F.struct("uploaded_at", "upload_id")).alias("b")
    )
    return best.select(F.lit(kind).alias("file_type"), "workspace_id",
                       F.col("b.upload_id").alias("upload_id"))


def current_rows(upload_log: DataFrame, rows: DataFrame, kind: str) -> DataFrame:
    """Rows of one kind's table that belong to the current upload of their workspace."""
    return rows_of_uploads(rows, current_uploads(upload_log, rows, kind))


def rows_of_uploads(rows: DataFrame, uploads: DataFrame) -> DataFrame:
    """The rows of the given uploads, which travel to the rows: one short row per workspace."""
    keys = ["workspace_id", "upload_id"]
    return rows.join(F.broadcast(uploads.select(*keys)), keys, "left_semi")


def current_dataset_rows(upload_log: DataFrame, buyers: DataFrame,
                         visitors: DataFrame) -> DataFrame:
    """file_type, workspace_id, upload_id, row_id of every current row of either kind."""
    cols = ["workspace_id", "upload_id", "row_id"]
    b = current_rows(upload_log, buyers.select(*cols), BUYERS)
    v = current_rows(upload_log, visitors.select(*cols), VISITORS)
    return b.select(F.lit(BUYERS).alias("file_type"), *cols).unionByName(
        v.select(F.lit(VISITORS).alias("file_type"), *cols)
    )


def write_current_rows(current: DataFrame, path: str) -> None:
    """Store the current rows partitioned by workspace and kind, replacing those pairs."""
    (current.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("workspace_id", "file_type").parquet(path))


def conversion_rate(upload_log: DataFrame, buyers: DataFrame, visitors: DataFrame) -> DataFrame:
    """Distinct buyer emails over distinct visitor emails per workspace (no matching)."""

    def distinct_people(rows: DataFrame, kind: str, name: str) -> DataFrame:
        cur = current_rows(upload_log, rows.select("workspace_id", "upload_id", "email"), kind)
        per_person = cur.filter(F.col("email").isNotNull()).groupBy("workspace_id", "email").agg(
            F.lit(1).alias("__x"))
        counted = per_person.groupBy("workspace_id").agg(F.count(F.lit(1)).alias(name))
        workspaces = current_uploads(upload_log, rows, kind).select("workspace_id")
        return workspaces.join(counted, "workspace_id", "left").fillna(0, [name])

    b = distinct_people(buyers, BUYERS, "buyers")
    v = distinct_people(visitors, VISITORS, "visitors")
    both = b.join(v, "workspace_id", "full").fillna(0, ["buyers", "visitors"])
    return both.select(
        "workspace_id", "buyers", "visitors",
        F.coalesce(F.try_divide(100.0 * F.col("buyers"), F.col("visitors")), F.lit(0.0))
        .alias("conversion_rate"),
    )


def visitors_vs_buyers_daily(upload_log: DataFrame, buyers: DataFrame,
                             visitors: DataFrame) -> DataFrame:
    """workspace_id, day, visitors, buyers: daily row counts of the current datasets."""

    def daily(rows: DataFrame, kind: str, date_col: str, name: str) -> DataFrame:
        cur = current_rows(upload_log, rows.select("workspace_id", "upload_id", date_col), kind)
        timed = with_timestamp(cur, date_col).filter(F.col("ts").isNotNull())
        return timed.groupBy("workspace_id", F.to_date("ts").alias("day")).agg(
            F.count(F.lit(1)).alias(name))

    v = daily(visitors, VISITORS, "visit_date", "visitors")
    b = daily(buyers, BUYERS, "order_date", "buyers")
    return v.join(b, ["workspace_id", "day"], "full").fillna(0, ["visitors", "buyers"]).select(
        "workspace_id", "day", "visitors", "buyers")


def upload_history(upload_log: DataFrame, buyers: DataFrame, visitors: DataFrame) -> DataFrame:
    """Every upload with its place in its workspace's history of that kind, its stored rows,
    whether it is current, and the upload it replaced.

    An upload with stored rows replaces the one before it that has stored rows.
    """
    kinds = {BUYERS: buyers, VISITORS: visitors}
    stored, current = (
        reduce(DataFrame.unionByName, parts) for parts in (
            [rows.groupBy("upload_id").agg(F.count(F.lit(1)).alias("stored_rows"))
             .withColumn("file_type", F.lit(kind)) for kind, rows in kinds.items()],
            [current_uploads(upload_log, rows, kind).select("file_type", "upload_id").distinct()
             .withColumn("is_current", F.lit(True)) for kind, rows in kinds.items()]))
    log = upload_log.select(
        "upload_id", "workspace_id", "file_type", "filename", "uploaded_at", "row_count",
        # One text per history, in which a missing workspace or kind is a value like any other.
        F.to_json(F.struct("workspace_id", "file_type")).alias("history"))
    key = ["file_type", "upload_id"]
    full = log.join(stored, key, "left").join(current, key, "left").fillna(
        {"stored_rows": 0, "is_current": False})
    order = [F.col("uploaded_at").asc_nulls_first(), "upload_id", "filename", "row_count"]
    placed = number_all(full, ["history"], order, "position")
    turns = number_all(placed.filter("stored_rows > 0"), ["history"], ["position"], "turn")
    before = turns.select("history", (F.col("turn") + 1).alias("turn"),
                          F.col("upload_id").alias("replaced_upload_id"),
                          F.col("filename").alias("replaced_filename"))
    replaced = turns.select("history", "position", "turn").join(before, ["history", "turn"])
    return placed.join(replaced, ["history", "position"], "left").select(
        "upload_id", "workspace_id", "file_type", "position", "filename", "uploaded_at",
        "row_count", "stored_rows", "is_current", "replaced_upload_id", "replaced_filename")


def dataset_status(workspaces: DataFrame, upload_log: DataFrame, buyers: DataFrame,
                   visitors: DataFrame) -> DataFrame:
    """Per live workspace: whether each kind is loaded and its current row count."""
    live = workspaces.filter(F.col("deleted_at").isNull()).select("workspace_id").distinct()

    def counts(rows: DataFrame, kind: str, prefix: str) -> DataFrame:
        cur = current_rows(upload_log, rows.select("workspace_id", "upload_id"), kind)
        return cur.groupBy("workspace_id").agg(F.count(F.lit(1)).alias(f"{prefix}_rows"))

    out = live.join(counts(buyers, BUYERS, "buyers"), "workspace_id", "left").join(
        counts(visitors, VISITORS, "visitors"), "workspace_id", "left")
    return out.select(
        "workspace_id",
        F.col("buyers_rows").isNotNull().alias("buyers_loaded"),
        F.coalesce("buyers_rows", F.lit(0)).cast("bigint").alias("buyers_rows"),
        F.col("visitors_rows").isNotNull().alias("visitors_loaded"),
        F.coalesce("visitors_rows", F.lit(0)).cast("bigint").alias("visitors_rows"),
    )


def current_dataset_rows_job(spark: SparkSession, base_dir: str):
    return current_dataset_rows(read_table(spark, base_dir, "upload_log"),
                                buyer_rows(spark, base_dir), visitor_rows(spark, base_dir))


def conversion_rate_job(spark: SparkSession, base_dir: str):
    return conversion_rate(read_table(spark, base_dir, "upload_log"),
                           buyer_rows(spark, base_dir), visitor_rows(spark, base_dir))


def visitors_vs_buyers_daily_job(spark: SparkSession, base_dir: str):
    return visitors_vs_buyers_daily(read_table(spark, base_dir, "upload_log"),
                                    buyer_rows(spark, base_dir), visitor_rows(spark, base_dir))


def upload_history_job(spark: SparkSession, base_dir: str):
    return upload_history(read_table(spark, base_dir, "upload_log"), buyer_rows(spark, base_dir),
                          visitor_rows(spark, base_dir))


def dataset_status_job(spark: SparkSession, base_dir: str):
    return dataset_status(read_table(spark, base_dir, "workspaces"),
                          read_table(spark, base_dir, "upload_log"),
                          buyer_rows(spark, base_dir), visitor_rows(spark, base_dir))


# Reference SQL (DuckDB) used by the tests as an independent second implementation.
def _sql_current(table: str) -> str:
    return f"""SELECT workspace_id, upload_id FROM (
  SELECT p.workspace_id, p.upload_id, row_number() OVER (PARTITION BY p.workspace_id
    ORDER BY l.uploaded_at DESC NULLS LAST, p.upload_id DESC) AS n
  FROM (SELECT DISTINCT workspace_id, upload_id FROM {table}) p
  JOIN upload_log l ON l.upload_id = p.upload_id) WHERE n = 1"""


CURRENT_DATASET_ROWS_SQL = f"""SELECT 'buyers' AS file_type, workspace_id, upload_id, row_id
FROM buyer_rows JOIN ({_sql_current('buyer_rows')}) USING (workspace_id, upload_id)
UNION ALL SELECT 'visitors', workspace_id, upload_id, row_id
FROM visitor_rows JOIN ({_sql_current('visitor_rows')}) USING (workspace_id, upload_id)"""

CONVERSION_RATE_SQL = f"""WITH b AS (SELECT c.workspace_id, count(DISTINCT r.email) AS buyers
    FROM ({_sql_current('buyer_rows')}) c JOIN buyer_rows r USING (workspace_id, upload_id)
    GROUP BY c.workspace_id),
v AS (SELECT c.workspace_id, count(DISTINCT r.email) AS visitors
    FROM ({_sql_current('visitor_rows')}) c JOIN visitor_rows r USING (workspace_id, upload_id)
    GROUP BY c.workspace_id)
SELECT workspace_id, CAST(COALESCE(buyers, 0) AS BIGINT) AS buyers,
  CAST(COALESCE(visitors, 0) AS BIGINT) AS visitors,
  COALESCE(100.0 * COALESCE(buyers, 0) / NULLIF(visitors, 0), 0.0) AS conversion_rate
FROM b FULL JOIN v USING (workspace_id)"""

VISITORS_VS_BUYERS_DAILY_SQL = f"""WITH v AS (
  SELECT workspace_id, CAST({sql_timestamp('visit_date')} AS DATE) AS day, count(*) AS visitors
  FROM visitor_rows JOIN ({_sql_current('visitor_rows')}) USING (workspace_id, upload_id)
  WHERE {sql_timestamp('visit_date')} IS NOT NULL GROUP BY ALL),
b AS (SELECT workspace_id, CAST({sql_timestamp('order_date')} AS DATE) AS day, count(*) AS buyers
  FROM buyer_rows JOIN ({_sql_current('buyer_rows')}) USING (workspace_id, upload_id)
  WHERE {sql_timestamp('order_date')} IS NOT NULL GROUP BY ALL)
SELECT workspace_id, day, CAST(COALESCE(visitors, 0) AS BIGINT) AS visitors,
  CAST(COALESCE(buyers, 0) AS BIGINT) AS buyers FROM v FULL JOIN b USING (workspace_id, day)"""

DATASET_STATUS_SQL = f"""WITH b AS (SELECT workspace_id, count(*) AS n FROM buyer_rows
    JOIN ({_sql_current('buyer_rows')}) USING (workspace_id, upload_id) GROUP BY ALL),
v AS (SELECT workspace_id, count(*) AS n FROM visitor_rows
    JOIN ({_sql_current('visitor_rows')}) USING (workspace_id, upload_id) GROUP BY ALL)
SELECT w.workspace_id, b.n IS NOT NULL AS buyers_loaded, CAST(COALESCE(b.n, 0) AS BIGINT)
  AS buyers_rows, v.n IS NOT NULL AS visitors_loaded, CAST(COALESCE(v.n, 0) AS BIGINT)
  AS visitors_rows
FROM (SELECT DISTINCT workspace_id FROM workspaces WHERE deleted_at IS NULL) w
LEFT JOIN b USING (workspace_id) LEFT JOIN v USING (workspace_id)"""

UPLOAD_HISTORY_SQL = f"""WITH n AS (
  SELECT 'buyers' AS file_type, upload_id, count(*) AS n FROM buyer_rows GROUP BY upload_id
  UNION ALL SELECT 'visitors', upload_id, count(*) FROM visitor_rows GROUP BY upload_id),
c AS (SELECT DISTINCT 'buyers' AS file_type, upload_id FROM ({_sql_current('buyer_rows')})
  UNION ALL SELECT DISTINCT 'visitors', upload_id FROM ({_sql_current('visitor_rows')})),
u AS (SELECT l.*, COALESCE(n.n, 0) AS stored_rows, c.upload_id IS NOT NULL AS is_current,
    CAST(row_number() OVER (PARTITION BY l.workspace_id, l.file_type ORDER BY l.uploaded_at
      NULLS FIRST, l.upload_id NULLS FIRST, l.filename NULLS FIRST, l.row_count NULLS FIRST)
      AS INTEGER) AS position
  FROM upload_log l LEFT JOIN n ON n.file_type = l.file_type AND n.upload_id = l.upload_id
    LEFT JOIN c ON c.file_type = l.file_type AND c.upload_id = l.upload_id)
SELECT upload_id, workspace_id, file_type, position, filename, uploaded_at, row_count, stored_rows,
  is_current, CASE WHEN stored_rows > 0 THEN lag(upload_id) OVER h END AS replaced_upload_id,
  CASE WHEN stored_rows > 0 THEN lag(filename) OVER h END AS replaced_filename
FROM u WINDOW h AS (PARTITION BY workspace_id, file_type, stored_rows > 0 ORDER BY position)"""
