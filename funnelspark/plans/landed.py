"""From landed export files to dashboard figures, whatever the files' columns are called.

The newest accepted file of every workspace and kind is renamed by the workspace's saved column
mapping.  Then each dataset's columns are bound to the roles that figures need (person, time, revenue,
channel and so on), and its cells become rows with one column per role.  All datasets go through one
plan: which column plays a role is data, joined to the cells, not code.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelspark.functions.amounts import with_amount
from funnelspark.functions.ranking import most_frequent, top_k
from funnelspark.functions.text import plain_decimal, strip_ws
from funnelspark.functions.timestamps import with_timestamp
from funnelspark.operators.kpis import (
    DEFAULT_AS_OF,
    ESTIMATED_SPEND_SHARE,
    prepare_buyers,
    revenue_kpis,
    visitor_core_kpis,
)
from funnelspark.operators.profile import (
    DEFAULT_ROLES,
    REVENUE_NAME_HINTS,
    counts_of_cells,
    detect_channel_campaign,
    resolve_roles,
    traits_from_values,
)
from funnelspark.operators.rankings import TOP_CHANNELS
from funnelspark.operators.timeseries import CONVERSION_GRAINS, bucket_counts
from funnelspark.plans.ingest import apply_mapping, current_files
from funnelspark.session import checkpoint_dir
from funnelspark.sources.files import file_checks, parse_exports
from funnelspark.sources.tables import BUYERS, VISITORS, read_table

DATASET = ["workspace_id", "file_type", "upload_id"]

# Ordered names by which the columns of further roles are found.
ROLE_NAMES = {
    "identity": DEFAULT_ROLES["identity"],
    "date": DEFAULT_ROLES["date"],
    "gender": ["gender", "sex", "customer_gender"],
    "state": ["state", "personal_state", "region", "province", "customer_state", "billing_state",
              "location_state"],
    "spend": ["ad_spend", "marketing_cost", "campaign_cost", "advertising", "marketing_budget",
              "spend", "cost", "cpc", "cpm", "ad_cost"],
}
# The columns of bound rows: the names that the KPI functions know, and the role behind each.
ROW_COLUMNS = {"email": "identity", "event_time": "date", "gender": "gender",
               "personal_state": "state", "ad_spend": "spend", "revenue": "revenue",
               "channel": "channel"}


class Landed(NamedTuple):
    """The current datasets, bound to roles.

    ``datasets`` has workspace_id, file_type, upload_id (the file), total_rows, and for each role
    the name of its column, or null.  ``rows`` has the dataset's keys, row_id and ``ROW_COLUMNS``
    as text, one row for every row of the files; a role without a column is null in all of them.
    """

    datasets: DataFrame
    rows: DataFrame


def current_cells(export_files: DataFrame, changes: DataFrame) -> DataFrame:
    """The renamed cells of the newest accepted file of every workspace and kind."""
    parsed = parse_exports(export_files)
    current = current_files(file_checks(export_files, parsed))
    return apply_mapping(export_files, parsed, changes).join(current, "file_id").select(
        "workspace_id", "file_type", F.col("file_id").alias("upload_id"), "row_id", "column_name",
        F.col("col_pos").alias("position"), "value")


def revenue_columns(values: DataFrame, rows: DataFrame) -> DataFrame:
    """file_type, upload_id, column_name: the revenue column of each dataset that has one.

    It is the first with a revenue name whose values are plain positive numbers in over a tenth of
    the rows.
    """
    named = F.exists(F.array(*map(F.lit, REVENUE_NAME_HINTS)),
                     lambda hint: F.contains(F.lower("column_name"), hint))
    keys = ["file_type", "upload_id"]
    positive = values.filter(named).groupBy(*keys, "column_name", "position").agg(
        F.sum(F.when(plain_decimal(F.col("value")) > 0, F.col("n"))).alias("positive"))
    return positive.join(rows, keys).filter(F.col("positive") > 0.1 * F.col("rows")).groupBy(
        *keys).agg(F.min_by("column_name", "position").alias("column_name"))


def bind_roles(cells: DataFrame) -> Landed:
    """Datasets and rows with their roles, from cells of any columns."""
    keys = ["file_type", "upload_id"]
    checkpoint_dir(cells.sparkSession)
    cells = cells.checkpoint()
    values = counts_of_cells(cells).checkpoint()
    # Every row has a cell in each column, so any column's cells count the rows.
    rows = values.groupBy(*keys, "position").agg(F.sum("n").alias("rows")).groupBy(*keys).agg(
        F.max("rows").alias("rows"))
    traits = traits_from_values(values, rows)
    chosen = resolve_roles(traits, ROLE_NAMES).select(*keys, "role", "column_name").union(
        revenue_columns(values, rows).select(*keys, F.lit("revenue"), "column_name")).union(
        detect_channel_campaign(cells, traits).select(*keys, F.lit("channel"), "channel_column"))
    chosen = chosen.filter(F.col("column_name").isNotNull()).checkpoint()

    roles = list(ROW_COLUMNS.values())
    named = chosen.groupBy(*keys).pivot("role", roles).agg(F.first("column_name"))
    workspaces = cells.groupBy(*DATASET).agg(F.max("row_id"))
    datasets = workspaces.select(*DATASET).join(rows, keys).join(named, keys, "left").select(
        *DATASET, F.col("rows").alias("total_rows"), *roles)

    # A column may play several roles; one without any still shows that its row exists.
    played = chosen.groupBy(*keys, "column_name").agg(F.collect_set("role").alias("roles"))
    bound = cells.join(played, [*keys, "column_name"], "left").groupBy(*DATASET, "row_id").agg(*(
        F.max(F.when(F.array_contains("roles", role), F.col("value"))).alias(name)
        for name, role in ROW_COLUMNS.items()))
    return Landed(datasets, bound)


def landed_datasets(export_files: DataFrame, changes: DataFrame) -> Landed:
    """The current dataset of every workspace and kind, bound to roles."""
    landed = bind_roles(current_cells(export_files, changes))
    return Landed(landed.datasets.checkpoint(), landed.rows.checkpoint())


def landed_kpi_panel(landed: Landed, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Headline KPIs of every current dataset; revenue KPIs where a buyers dataset has revenue."""
    buyers = prepare_buyers(landed.rows.filter(F.col("file_type") == BUYERS)
                            .withColumnRenamed("event_time", "order_date"))
    of_buyers = revenue_kpis(buyers, DATASET, as_of, prepared=True)
    share = {g: (100.0 * F.col(f"{g}_n") / F.col("total_rows")).alias(f"{g}_pct")
             for g in ("male", "female")}
    money = ["total_revenue", "average_order_value", "ltv_90d", "net"]
    of_buyers = of_buyers.select(*DATASET, F.col("identities").alias("people"), "repeat_rate",
                                 share["male"], share["female"], *money, "acquisition_cost",
                                 "amount_sum", "spend")
    visitors = landed.rows.filter(F.col("file_type") == VISITORS)
    of_visitors = visitor_core_kpis(visitors, DATASET).select(
        *DATASET, F.col("unique_visitors").alias("people"), "repeat_rate", "male_pct", "female_pct")
    kpis = of_buyers.unionByName(of_visitors, allowMissingColumns=True)
    states = most_frequent(landed.rows, DATASET, "personal_state", "top_state")
    datasets = landed.datasets.withColumnRenamed("spend", "spend_column")
    nobody = F.col("identity").isNull()
    has_revenue = (F.col("file_type") == BUYERS) & F.col("revenue").isNotNull()
    # Without identities, every row counts as a new customer.
    cost = F.when(F.col("spend") > 0, F.col("spend")).otherwise(
        F.greatest(ESTIMATED_SPEND_SHARE * F.col("amount_sum"), F.lit(0.0)))
    cost = F.when(nobody, cost / F.col("total_rows")).otherwise(F.col("acquisition_cost"))
    return datasets.join(kpis, DATASET).join(states, DATASET, "left").select(
        "workspace_id", "file_type", F.col("upload_id").alias("file_id"), "total_rows",
        F.when(nobody, F.col("total_rows")).otherwise(F.col("people")).alias("people"),
        "repeat_rate", "male_pct", "female_pct",
        F.coalesce("top_state", F.lit("N/A")).alias("top_state"), has_revenue.alias("has_revenue"),
        *(F.when(has_revenue, F.col(c)).alias(c) for c in money),
        F.when(has_revenue, cost).alias("acquisition_cost"))


def landed_charts(landed: Landed, limit: int = TOP_CHANNELS) -> DataFrame:
    """Chart points of every current dataset: rows over time, and its top channels.

    Channels rank by revenue in a buyers dataset that has a revenue column, otherwise by rows.
    """
    timed = with_timestamp(landed.rows.select("upload_id", "event_time"), "event_time")
    buckets = bucket_counts(timed, *CONVERSION_GRAINS, "n")
    # A dataset has few buckets, however many rows it has.
    place = F.row_number().over(Window.partitionBy("upload_id").orderBy("bucket"))
    over_time = buckets.select(
        "upload_id", F.lit("over_time").alias("chart"), F.lit("conversions").alias("measure"),
        F.date_format("bucket", "yyyy-MM-dd HH:mm:ss").alias("label"),
        F.col("n").cast("double").alias("value"), place.alias("position"))

    has_revenue = (F.col("file_type") == BUYERS) & F.col("revenue").isNotNull()
    measure = landed.datasets.select(
        "upload_id", F.when(has_revenue, "revenue").otherwise("conversions").alias("measure"))
    counted = with_amount(landed.rows.filter(F.col("channel").isNotNull()), "revenue").groupBy(
        "upload_id", F.col("channel").alias("label")).agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).cast("double").alias("n"))
    valued = counted.join(measure, "upload_id").withColumn(
        "value", F.when(F.col("measure") == "revenue", F.col("revenue")).otherwise(F.col("n")))
    channels = top_k(valued, ["upload_id"], [F.desc("value"), "label"], limit, "position").select(
        "upload_id", F.lit("channels").alias("chart"), "measure", "label", "value", "position")
    return landed.datasets.select(*DATASET).join(over_time.union(channels), "upload_id").select(
        "workspace_id", "file_type", F.col("upload_id").alias("file_id"), "chart", "measure",
        "label", "value", "position")


def person(identity: str):
    """An identity without regard to case and outer white space; null if blank."""
    return F.nullif(F.lower(strip_ws(F.col(identity))), F.lit(""))


def landed_job(spark: SparkSession, base_dir: str) -> Landed:
    return landed_datasets(read_table(spark, base_dir, "export_files"),
                           read_table(spark, base_dir, "setting_changes"))


def landed_kpi_panel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return landed_kpi_panel(landed_job(spark, base_dir))


def landed_charts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return landed_charts(landed_job(spark, base_dir))
