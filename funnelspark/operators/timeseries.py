"""Counts per time bucket, with the bucket grain chosen per dataset from its time span.

The span of each dataset is one partial aggregation (min and max per upload); it is
joined back on ``upload_id``.  That side holds one row per dataset, so adaptive query
execution broadcasts it when its measured size is small and otherwise falls back to a
shuffle join with skew splitting; the row side is never collapsed to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelspark.functions.timestamps import (
    bucket_start,
    grain_for_span,
    whole_days_between,
    with_timestamp,
)
from funnelspark.functions.timestamps import sql_timestamp
from funnelspark.operators.kpis import FIRST_SEEN_SQL, first_rows
from funnelspark.sources.tables import buyer_rows, visitor_rows

# (hour_max, day_max): grain thresholds in whole days of span.
CONVERSION_GRAINS = (7, 60)
ACTIVITY_GRAINS = (1, 30)


def with_buckets(timed: DataFrame, hour_max: int, day_max: int | None,
                 group_col: str = "upload_id") -> DataFrame:
    """Rows having a ``ts`` with their dataset's ``grain`` and their ``bucket``."""
    rows = timed.filter(F.col("ts").isNotNull())
    spans = rows.groupBy(group_col).agg(
        grain_for_span(whole_days_between(F.min("ts"), F.max("ts")), hour_max, day_max).alias(
            "grain"
        )
    )
    return rows.join(spans, group_col).withColumn(
        "bucket", bucket_start(F.col("ts"), F.col("grain"))
    )


def bucket_counts(timed: DataFrame, hour_max: int, day_max: int | None, count_name: str,
                  group_col: str = "upload_id") -> DataFrame:
    bucketed = with_buckets(timed, hour_max, day_max, group_col)
    return bucketed.groupBy(group_col, "grain", "bucket").agg(
        F.count(F.lit(1)).alias(count_name)
    )


def conversions_over_time(buyers: DataFrame) -> DataFrame:
    """upload_id, grain, bucket, conversions: orders per hour, day or week bucket."""
    timed = with_timestamp(buyers.select("upload_id", "order_date"), "order_date")
    return bucket_counts(timed, *CONVERSION_GRAINS, "conversions")


def conversion_trend(conversions: DataFrame) -> DataFrame:
    """upload_id, n_buckets, slope, intercept of the least-squares line by bucket position."""
    # A dataset has few buckets, however many rows it has.
    order = Window.partitionBy("upload_id").orderBy("bucket")
    positioned = conversions.withColumn("pos", F.row_number().over(order))
    x = (F.col("pos") - 1).cast("double")
    y = F.col("conversions").cast("double")
    fit = positioned.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("n_buckets"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
    )
    return fit.filter(F.col("n_buckets") > 3)


def new_vs_returning_over_time(buyers: DataFrame) -> DataFrame:
    """Per bucket: rows of first-time buyers, all rows, and rows of returning buyers.

    All rows and first rows are counted per bucket on their own, so only bucket counts are joined.
    """
    timed = with_timestamp(buyers.select("row_id", "upload_id", "email", "order_date"),
                           "order_date")
    totals = bucket_counts(timed, CONVERSION_GRAINS[0], None, "total_customers")
    grains = totals.select("upload_id", "grain").distinct()
    firsts = (
        first_rows(timed)
        .filter(F.col("ts").isNotNull())
        .join(grains, "upload_id")
        .groupBy("upload_id", bucket_start(F.col("ts"), F.col("grain")).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )
    new = F.coalesce("new_customers", F.lit(0).cast("long"))
    return totals.join(firsts, ["upload_id", "bucket"], "left").select(
        "upload_id", "grain", "bucket", new.alias("new_customers"), "total_customers",
        (F.col("total_customers") - new).alias("returning_customers"))


def activity_over_time(visitors: DataFrame) -> DataFrame:
    """upload_id, grain, bucket, rows: visits per bucket with the insight thresholds."""
    timed = with_timestamp(visitors.select("upload_id", "visit_date"), "visit_date")
    return bucket_counts(timed, *ACTIVITY_GRAINS, "rows")


def conversions_over_time_job(spark: SparkSession, base_dir: str):
    return conversions_over_time(buyer_rows(spark, base_dir))


def conversion_trend_job(spark: SparkSession, base_dir: str):
    return conversion_trend(conversions_over_time(buyer_rows(spark, base_dir)))


def new_vs_returning_over_time_job(spark: SparkSession, base_dir: str):
    return new_vs_returning_over_time(buyer_rows(spark, base_dir))


def activity_over_time_job(spark: SparkSession, base_dir: str):
    return activity_over_time(visitor_rows(spark, base_dir))


# Reference SQL (DuckDB) used by the tests as an independent second implementation.
def _sql_buckets(source: str, ts: str, hour_max: int, day_max: int | None, count: str) -> str:
    day = f"WHEN span <= {day_max} THEN 'day' " if day_max is not None else ""
    week = "'week'" if day_max is not None else "'day'"
    return f"""WITH t AS ({source}),
s AS (SELECT upload_id, CASE WHEN span <= {hour_max} THEN 'hour' {day}ELSE {week} END AS grain
      FROM (SELECT upload_id, CAST(floor((epoch(max({ts})) - epoch(min({ts}))) / 86400) AS BIGINT)
              AS span FROM t WHERE {ts} IS NOT NULL GROUP BY upload_id))
SELECT upload_id, grain, bucket, CAST(count(*) AS BIGINT) AS {count} FROM (
  SELECT t.upload_id, grain, CASE grain WHEN 'hour' THEN date_trunc('hour', {ts})
    WHEN 'day' THEN date_trunc('day', {ts})
    ELSE date_trunc('week', {ts}) + INTERVAL 6 DAY END AS bucket
  FROM t JOIN s USING (upload_id) WHERE {ts} IS NOT NULL) GROUP BY ALL"""


CONVERSIONS_OVER_TIME_SQL = _sql_buckets(
    f"SELECT upload_id, {sql_timestamp('order_date')} AS ts FROM buyer_rows", "ts",
    *CONVERSION_GRAINS, "conversions")
ACTIVITY_OVER_TIME_SQL = _sql_buckets(
    f"SELECT upload_id, {sql_timestamp('visit_date')} AS ts FROM visitor_rows", "ts",
    *ACTIVITY_GRAINS, "rows")
CONVERSION_TREND_SQL = f"""WITH c AS ({CONVERSIONS_OVER_TIME_SQL}),
p AS (SELECT upload_id, conversions,
        row_number() OVER (PARTITION BY upload_id ORDER BY bucket) - 1 AS x FROM c)
SELECT upload_id, CAST(count(*) AS BIGINT) AS n_buckets, regr_slope(conversions, x) AS slope,
  regr_intercept(conversions, x) AS intercept FROM p GROUP BY upload_id HAVING count(*) > 3"""
NEW_VS_RETURNING_OVER_TIME_SQL = f"""WITH f AS ({FIRST_SEEN_SQL}),
t AS (SELECT upload_id, row_id, {sql_timestamp('order_date')} AS ts FROM buyer_rows),
s AS (SELECT upload_id, CASE WHEN CAST(floor((epoch(max(ts)) - epoch(min(ts))) / 86400) AS BIGINT)
        <= {CONVERSION_GRAINS[0]} THEN 'hour' ELSE 'day' END AS grain
      FROM t WHERE ts IS NOT NULL GROUP BY upload_id)
SELECT upload_id, grain, bucket, CAST(count(*) FILTER (WHERE is_first) AS BIGINT) AS new_customers,
  CAST(count(*) AS BIGINT) AS total_customers,
  CAST(count(*) - count(*) FILTER (WHERE is_first) AS BIGINT) AS returning_customers
FROM (SELECT t.upload_id, grain, date_trunc(grain, ts) AS bucket, is_first
      FROM t JOIN s USING (upload_id) JOIN f USING (row_id) WHERE ts IS NOT NULL)
GROUP BY ALL"""
