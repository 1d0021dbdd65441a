"""Dashboard pages as single plans: the KPI panel, the chart data, saved segments and the
visitor page.

Each page filters once, then reuses the shared two-level KPI aggregation.  Saved
segments evaluate every user's filter set in one job: the filter sets are joined to the
rows of their workspace's current dataset and the predicate is evaluated per row from
the joined columns, so there is one pass over the rows however many users saved a
segment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.functions.amounts import sql_strip
from funnelspark.functions.ranking import most_frequent
from funnelspark.functions.text import strip_ws
from funnelspark.functions.timestamps import sql_timestamp, with_timestamp
from funnelspark.operators.catalog import FILTERS, latest_settings
from funnelspark.operators.datasets import _sql_current, current_rows, current_uploads
from funnelspark.operators.filters import (
    DEMOGRAPHIC_COLUMNS,
    EXAMPLE_SEGMENT,
    FilterSet,
    date_range_predicate,
    exact_predicate,
    folded_predicate,
    segment_predicate,
)
from funnelspark.operators.kpis import (
    DEFAULT_AS_OF,
    NEW_VS_RETURNING_SQL,
    VISITOR_KPIS_SQL,
    prepare_buyers,
    revenue_kpis,
    visitor_kpis,
)
from funnelspark.operators.profile import has_revenue_direct
from funnelspark.operators.rankings import channel_performance, visitor_distributions
from funnelspark.operators.timeseries import CONVERSION_GRAINS, bucket_counts
from funnelspark.sources.tables import BUYERS, VISITORS, buyer_rows, read_table, visitor_rows

REVENUE_KPIS = ["total_revenue", "average_order_value", "repeat_rate", "ltv_90d", "net",
                "acquisition_cost"]
BUYER_KPIS = ["unique_buyers", "male_pct", "female_pct", "top_state"]


def kpi_panel(buyers: DataFrame, fs: FilterSet = EXAMPLE_SEGMENT,
              as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per buyers dataset: matched rows, whether it has revenue, and the panel's KPIs."""
    revenue = has_revenue_direct(buyers, BUYERS).select("upload_id", "has_revenue")
    prepared = prepare_buyers(buyers).withColumn("matched", segment_predicate(fs, F.col("ts")))
    coverage = prepared.groupBy("upload_id").agg(F.count_if("matched").alias("matched_rows"))
    matched = prepared.filter("matched")
    k = revenue_kpis(matched, ["upload_id"], as_of, prepared=True)
    buyer = k.select(
        "upload_id",
        F.col("identities").alias("unique_buyers"),
        (100.0 * F.col("male_n") / F.col("total_rows")).alias("male_pct"),
        (100.0 * F.col("female_n") / F.col("total_rows")).alias("female_pct"),
    ).join(most_frequent(matched, ["upload_id"], "personal_state", "top_state"), "upload_id",
           "left")
    out = coverage.join(revenue, "upload_id", "left").join(
        k.select("upload_id", *REVENUE_KPIS), "upload_id", "left").join(
        buyer, "upload_id", "left")
    has_rev = F.coalesce(F.col("has_revenue"), F.lit(False))
    cols = [F.col("upload_id"), F.col("matched_rows"), has_rev.alias("has_revenue")]
    for c in REVENUE_KPIS:
        cols.append(F.when(has_rev, F.coalesce(F.col(c), F.lit(0.0))).alias(c))
    for c in BUYER_KPIS:
        zero = F.lit("N/A") if c == "top_state" else F.lit(0)
        value = F.coalesce(F.col(c), zero)
        if c != "top_state":
            value = value.cast("bigint" if c == "unique_buyers" else "double")
        cols.append(F.when(~has_rev, value).alias(c))
    return out.select(*cols)


def visitor_kpi_panel(visitors: DataFrame, fs: FilterSet = EXAMPLE_SEGMENT) -> DataFrame:
    """Per visitors dataset: all rows, matched rows, and the visitor KPIs of the matched rows.

    Filters on columns that visitor exports don't have are left out.
    """
    ts = with_timestamp(visitors, "visit_date")
    match = date_range_predicate(F.col("ts"), fs.start_date, fs.end_date)
    match = match & exact_predicate(F.col("source"), fs.channels)
    match = match & exact_predicate(F.col("utm_campaign"), fs.campaigns)
    for key in ("gender", "age", "income", "state"):
        match = match & folded_predicate(F.col(DEMOGRAPHIC_COLUMNS[key]), getattr(fs, key))
    flagged = ts.withColumn("matched", match)
    coverage = flagged.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if("matched").alias("matched_rows"))
    kpis = visitor_kpis(flagged.filter("matched")).drop("total_rows")
    tops = ["top_state", "top_income", "top_age"]
    return coverage.join(kpis, "upload_id", "left").fillna("N/A", tops).fillna(
        0, ["unique_visitors", "unique_pct", "male_pct", "female_pct", "repeat_rate"])


def dashboard_charts(buyers: DataFrame, fs: FilterSet = EXAMPLE_SEGMENT) -> DataFrame:
    """upload_id, chart, label, value: coverage, conversions over time and top channels."""
    prepared = prepare_buyers(buyers).withColumn("matched", segment_predicate(fs, F.col("ts")))
    coverage = prepared.groupBy("upload_id").agg(
        F.count_if("matched").alias("matched"), F.count(F.lit(1)).alias("total"))
    cov = coverage.select("upload_id", F.explode(F.array(
        F.struct(F.lit("matched").alias("label"), F.col("matched").cast("double").alias("value")),
        F.struct(F.lit("total").alias("label"), F.col("total").cast("double").alias("value")),
    )).alias("p")).select("upload_id", F.lit("coverage").alias("chart"), "p.label", "p.value")
    matched = prepared.filter("matched")
    conv = bucket_counts(matched.select("upload_id", "ts"), *CONVERSION_GRAINS, "conversions")
    conv = conv.select("upload_id", F.lit("conversions").alias("chart"),
                       F.date_format("bucket", "yyyy-MM-dd HH:mm:ss").alias("label"),
                       F.col("conversions").cast("double").alias("value"))
    chan = channel_performance(matched.drop("amount")).select(
        "upload_id", F.lit("channels").alias("chart"), F.col("channel").alias("label"),
        F.col("total_revenue").alias("value"))
    return cov.unionByName(conv).unionByName(chan)


# Keys of a saved filter payload: value lists and the column each filters.
SAVED_LISTS = {"channels": "source", "campaigns": "campaign",
               **{k: v for k, v in DEMOGRAPHIC_COLUMNS.items()}}
FILTER_SCHEMA = ("start_date string, end_date string, "
                 + ", ".join(f"{k} array<string>" for k in SAVED_LISTS))


def parsed_filter_sets(changes: DataFrame) -> DataFrame:
    """Current saved filter sets: user_id, workspace_id and one column per filter part.

    Lists of the folded (case-blind) filters are normalised once per filter set here,
    so rows are matched with a plain ``array_contains``.
    """
    saved = latest_settings(changes).filter(F.col("entity") == FILTERS)
    f = F.from_json("payload", FILTER_SCHEMA)
    cols = [F.col("user_id"), F.col("workspace_id"),
            F.try_to_date(f["start_date"]).alias("f_start"),
            F.try_to_date(f["end_date"]).alias("f_end")]
    for key in SAVED_LISTS:
        values = F.coalesce(f[key], F.array().cast("array<string>"))
        if key not in ("channels", "campaigns"):
            values = F.transform(values, lambda x: F.upper(strip_ws(x)))
        cols.append(values.alias(f"f_{key}"))
    return saved.select(*cols)


def saved_segment_predicate() -> Column:
    """Row predicate reading the filter-set columns joined to each row."""
    both = F.col("f_start").isNotNull() & F.col("f_end").isNotNull()
    start = F.col("f_start").cast("timestamp")
    stop = F.date_add(F.col("f_end"), 1).cast("timestamp")
    pred = ~both | F.coalesce((F.col("ts") >= start) & (F.col("ts") < stop), F.lit(False))
    for key, column in SAVED_LISTS.items():
        values = F.col(f"f_{key}")
        value = F.col(column) if key in ("channels", "campaigns") else F.upper(
            strip_ws(F.col(column)))
        pred = pred & ((F.size(values) == 0) | F.coalesce(F.array_contains(values, value),
                                                          F.lit(False)))
    return pred


def active_filter_count() -> Column:
    n = F.when(F.col("f_start").isNotNull() & F.col("f_end").isNotNull(), 1).otherwise(0)
    for key in SAVED_LISTS:
        n = n + F.when(F.size(F.col(f"f_{key}")) > 0, 1).otherwise(0)
    return n.cast("int")


def saved_segment_kpis(changes: DataFrame, upload_log: DataFrame, buyers: DataFrame,
                       as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Coverage and revenue KPIs of every user's saved segment on the current buyers data."""
    cur = current_uploads(upload_log, buyers, BUYERS).select("workspace_id", "upload_id")
    targets = parsed_filter_sets(changes).join(cur, "workspace_id")
    dataset = ["workspace_id", "upload_id"]
    rows = prepare_buyers(current_rows(upload_log, buyers, BUYERS))
    totals = rows.groupBy(*dataset).agg(F.count(F.lit(1)).alias("total_rows"))
    # The filter becomes part of the join condition, so only matching pairs leave the join.
    matched = rows.join(targets, dataset).filter(saved_segment_predicate())
    kpis = ["total_revenue", "average_order_value", "repeat_rate", "ltv_90d", "acquisition_cost"]
    k = revenue_kpis(matched, ["user_id", *dataset], as_of, prepared=True).select(
        F.col("user_id").alias("k_user"), *dataset, F.col("total_rows").alias("matched"), *kpis)
    segments = targets.join(totals, dataset).select(
        "user_id", *dataset, "total_rows", active_filter_count().alias("active_filters"))
    same = F.col("s.user_id").eqNullSafe(F.col("k.k_user"))
    for name in dataset:
        same = same & (F.col(f"s.{name}") == F.col(f"k.{name}"))
    matched_rows = F.coalesce("k.matched", F.lit(0).cast("long"))
    return segments.alias("s").join(k.alias("k"), same, "left").select(
        "s.user_id", "s.workspace_id", "s.upload_id", matched_rows.alias("matched_rows"),
        "total_rows", (100.0 * matched_rows / F.col("total_rows")).alias("match_pct"),
        "active_filters", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in kpis])


def visitor_page(upload_log: DataFrame, visitors: DataFrame) -> DataFrame:
    """KPIs and new/returning counts of each workspace's current visitors dataset."""
    cur = current_rows(upload_log, visitors, VISITORS)
    page = visitor_kpis(cur, with_new_returning=True)
    ws = current_uploads(upload_log, visitors, VISITORS).select("workspace_id", "upload_id")
    return ws.join(page, "upload_id").select(
        "workspace_id", "upload_id", "total_rows", "unique_visitors", "unique_pct", "male_pct",
        "female_pct", "repeat_rate", "top_state", "top_income", "top_age", "new_visitors",
        "returning_visitors")


def write_visitor_page(upload_log: DataFrame, visitors: DataFrame, out_dir: str) -> None:
    """Store the page and, as a side table, the distribution charts of the same uploads."""
    cur = current_rows(upload_log, visitors, VISITORS)
    visitor_page(upload_log, visitors).write.mode("overwrite").parquet(f"{out_dir}/visitor_page")
    visitor_distributions(cur).write.mode("overwrite").parquet(
        f"{out_dir}/visitor_distributions")


def kpi_panel_job(spark: SparkSession, base_dir: str):
    return kpi_panel(buyer_rows(spark, base_dir))


def visitor_kpi_panel_job(spark: SparkSession, base_dir: str):
    return visitor_kpi_panel(visitor_rows(spark, base_dir))


def dashboard_charts_job(spark: SparkSession, base_dir: str):
    return dashboard_charts(buyer_rows(spark, base_dir))


def saved_segment_kpis_job(spark: SparkSession, base_dir: str):
    return saved_segment_kpis(read_table(spark, base_dir, "setting_changes"),
                              read_table(spark, base_dir, "upload_log"),
                              buyer_rows(spark, base_dir))


def visitor_page_job(spark: SparkSession, base_dir: str):
    return visitor_page(read_table(spark, base_dir, "upload_log"), visitor_rows(spark, base_dir))



# Reference SQL (DuckDB) used by the tests as an independent second implementation.
VISITOR_PAGE_SQL = f"""WITH cur AS ({_sql_current('visitor_rows')}),
v AS (SELECT r.* FROM visitor_rows r JOIN cur USING (workspace_id, upload_id)),
k AS ({VISITOR_KPIS_SQL.replace('visitor_rows', 'v')}),
n AS ({NEW_VS_RETURNING_SQL.replace('visitor_rows', 'v')})
SELECT cur.workspace_id, cur.upload_id, total_rows, unique_visitors, unique_pct, male_pct,
  female_pct, repeat_rate, top_state, top_income, top_age, new_visitors, returning_visitors
FROM cur JOIN k USING (upload_id) JOIN n USING (upload_id)"""

VISITOR_KPI_PANEL_SQL = f"""WITH v AS (SELECT * FROM visitor_rows
  WHERE {sql_timestamp('visit_date')} >= TIMESTAMP '2025-06-01'
    AND {sql_timestamp('visit_date')} < TIMESTAMP '2026-01-01' AND source IN ('social', 'email')
    AND upper({sql_strip('gender')}) IN ('F', 'FEMALE')
    AND upper({sql_strip('personal_state')}) IN ('CA', 'NY')),
k AS ({VISITOR_KPIS_SQL.replace('visitor_rows', 'v')})
SELECT t.upload_id, t.n AS total_rows, COALESCE(k.total_rows, 0) AS matched_rows,
  COALESCE(unique_visitors, 0) AS unique_visitors, COALESCE(unique_pct, 0) AS unique_pct,
  COALESCE(male_pct, 0) AS male_pct, COALESCE(female_pct, 0) AS female_pct,
  COALESCE(repeat_rate, 0) AS repeat_rate, COALESCE(top_state, 'N/A') AS top_state,
  COALESCE(top_income, 'N/A') AS top_income, COALESCE(top_age, 'N/A') AS top_age
FROM (SELECT upload_id, count(*) AS n FROM visitor_rows GROUP BY upload_id) t
  LEFT JOIN k USING (upload_id)"""
