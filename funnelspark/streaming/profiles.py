"""Column profiles of every workspace, kept current from new rows alone.

A profile is a set of sketches that merge: distinct values, frequent values and the ranks of numbers.
Each micro-batch sketches its own rows, merges them with the profiles before it, and writes the result
under its batch id.  A batch that runs again after a stop starts from the same earlier profiles and
replaces what it wrote, so no row counts twice, and no earlier row is ever read again.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.functions.text import is_missing, plain_decimal
from funnelspark.session import checkpoint_dir
from funnelspark.sources.tables import BUYERS, VISITORS, export_columns, read_if_written, read_table
from funnelspark.streaming.visits import stream_table

COLUMN = ["workspace_id", "column_name"]
# Standard error of distinct counts: 1.04 / sqrt(2 ** 14), or 0.8%.
DISTINCT_LOG_BUCKETS = 14
# Counts of frequent values are off by at most 0.2% of all values.
TRACKED_VALUES = 1000
# Values above this share are frequent; at most 1 / share of them exist.
FREQUENT_SHARE = 0.015
# Ranks of numbers are off by about 0.25% of their count.
RANK_ITEMS = 2000


def sketch_columns(rows: DataFrame) -> DataFrame:
    """The mergeable profile of each workspace and export column in ``rows``."""
    columns = export_columns(rows)
    cells = rows.select("workspace_id", *(F.col(c).cast("string").alias(c) for c in columns)).unpivot(
        "workspace_id", columns, "column_name", "value")
    present = F.when(~is_missing(F.col("value")), F.col("value"))
    cells = cells.select(*COLUMN, present.alias("value"), plain_decimal(present).alias("number"))
    return cells.groupBy(*COLUMN).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count("value").alias("present"),
        F.count("number").alias("numbers"),
        F.hll_sketch_agg("value", DISTINCT_LOG_BUCKETS).alias("distinct"),
        F.expr(f"approx_top_k_accumulate(value, {TRACKED_VALUES}) FILTER (WHERE value IS NOT NULL)")
        .alias("frequent"),
        F.kll_sketch_agg_double("number", RANK_ITEMS).alias("ranks"))


def merge_sketches(profiles: DataFrame) -> DataFrame:
    """One profile per workspace and column from any number of them."""
    return profiles.groupBy(*COLUMN).agg(
        *(F.sum(c).alias(c) for c in ("total_rows", "present", "numbers")),
        F.hll_union_agg("distinct").alias("distinct"),
        F.expr(f"approx_top_k_combine(frequent, {TRACKED_VALUES})").alias("frequent"),
        F.kll_merge_agg_double("ranks", RANK_ITEMS).alias("ranks"))


def read_profiles(profiles: DataFrame) -> DataFrame:
    """Figures of merged profiles: row and null counts (exact), distinct values, frequent values, median."""
    likely = F.expr(f"approx_top_k_estimate(frequent, {int(1 / FREQUENT_SHARE) + 1})")
    frequent = F.filter(likely, lambda x: x["count"] > FREQUENT_SHARE * F.col("present"))
    return profiles.select(
        *COLUMN, "total_rows", (F.col("total_rows") - F.col("present")).alias("null_count"),
        F.hll_sketch_estimate("distinct").alias("distinct_count"),
        F.when(F.col("present") > 0, F.transform(frequent, lambda x: x["item"])).otherwise(
            F.array().cast("array<string>")).alias("top_values"),
        F.when(F.col("numbers") > 0, F.kll_sketch_get_quantile_double("ranks", F.lit(0.5)))
        .alias("median"))


def latest_profiles(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame | None:
    """The profiles written by the last batch (of those before ``before``), or None if there are none."""
    written = read_if_written(spark, f"{folder}/profiles")
    if written is None:
        return None
    batches = written if before is None else written.filter(F.col("batch") < before)
    last = batches.agg(F.max("batch")).first()[0]
    return None if last is None else written.filter(F.col("batch") == last).drop("batch")


def run_column_profiles(spark: SparkSession, source: DataFrame, folder: str,
                        wait_seconds: int | None = None):
    """Bring the profiles in ``folder`` up to date with all rows that have arrived at ``source``."""
    def update(batch: DataFrame, number: int) -> None:
        profiles, earlier = sketch_columns(batch), latest_profiles(spark, folder, number)
        if earlier is not None:
            profiles = merge_sketches(profiles.unionByName(earlier))
        profiles.write.mode("overwrite").parquet(f"{folder}/profiles/batch={number}")

    query = (source.writeStream.foreachBatch(update)
             .option("checkpointLocation", f"{folder}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination(wait_seconds)
    return query


def stream_column_profiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    store = f"{checkpoint_dir(spark).rstrip('/')}/column-profiles-{uuid.uuid4().hex}"
    kinds = {BUYERS: "buyer_rows", VISITORS: "visitor_rows"}
    for kind, table in kinds.items():
        schema = read_table(spark, base_dir, table).schema
        run_column_profiles(spark, stream_table(spark, base_dir, f"{table}.parquet", schema),
                            f"{store}/{kind}")
    return reduce(DataFrame.union, (
        read_profiles(latest_profiles(spark, f"{store}/{kind}")).select(
            "workspace_id", F.lit(kind).alias("file_type"), "column_name", "total_rows", "null_count",
            "distinct_count", "top_values", "median") for kind in kinds))
