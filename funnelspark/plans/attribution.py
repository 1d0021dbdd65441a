"""Which visit channels brought a workspace's orders.

Buyers and visitors files are matched by person.  Orders and visits of a person stand in one sequence
by time, and every order takes the channel of the last visit before it.  The sequence is spread over
tasks even if one person holds a large share of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.functions.amounts import with_amount
from funnelspark.functions.ranking import latest_value
from funnelspark.functions.timestamps import with_timestamp
from funnelspark.plans.landed import Landed, landed_job, person
from funnelspark.sources.tables import BUYERS, VISITORS


def channel_attribution(landed: Landed) -> DataFrame:
    """workspace_id, channel, orders, buyers, revenue: every order of the current buyers datasets,
    by the channel of its person's latest earlier visit (null without one)."""
    rows = with_timestamp(landed.rows, "event_time", "ts").withColumn("person", person("email"))
    orders = with_amount(rows.filter(F.col("file_type") == BUYERS), "revenue").select(
        "workspace_id", "person", "ts", F.lit(True).alias("is_order"), "row_id",
        F.lit(None).cast("string").alias("channel"), "amount")
    visits = rows.filter((F.col("file_type") == VISITORS) & F.col("channel").isNotNull()).select(
        "workspace_id", "person", "ts", F.lit(False).alias("is_order"), "row_id", "channel",
        F.lit(0.0).alias("amount"))
    known = F.col("person").isNotNull() & F.col("ts").isNotNull()
    credited = latest_value(
        orders.union(visits).filter(known), ["workspace_id", "person"],
        ["ts", "is_order", "row_id"], "channel", "credited").filter("is_order")
    columns = ["workspace_id", "person", "credited", "amount"]
    unknown = orders.filter(~known).withColumn("credited", F.col("channel"))
    return (
        credited.select(*columns)
        .union(unknown.select(*columns))
        .groupBy("workspace_id", "credited", "person")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue"))
        .groupBy("workspace_id", F.col("credited").alias("channel"))
        .agg(F.sum("orders").alias("orders"), F.count("person").alias("buyers"),
             F.sum("revenue").alias("revenue"))
    )


def channel_attribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return channel_attribution(landed_job(spark, base_dir))
