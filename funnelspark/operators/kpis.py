"""Headline KPIs of buyers and visitors datasets.

All revenue KPIs come from one plan: rows are rolled up per (dataset, identity) and the
identity rows are rolled up per dataset.  Both steps are hash aggregations with a
map-side partial phase, so a buyer or dataset holding a third of all rows is combined
inside each task before anything is shuffled, and no group is ever gathered in one
place.  Each KPI function selects its columns from that shared result; Catalyst prunes
the aggregates a caller does not use.

Identity is the email text exactly as stored; a null email is no identity.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.functions.amounts import sql_amount, sql_cleaned_amount_text, sql_strip, with_amount
from funnelspark.functions.ranking import most_frequent
from funnelspark.functions.text import plain_decimal, strip_ws
from funnelspark.functions.timestamps import sql_timestamp, ts_lit, with_timestamp
from funnelspark.sources.tables import buyer_rows, visitor_rows

DEFAULT_AS_OF = dt.datetime(2026, 6, 30)
LTV_WINDOW_DAYS = 90
ESTIMATED_SPEND_SHARE = 0.25

# Trimmed, upper-cased gender values counted as male / female among buyers.
BUYER_MALE = ["M", "MALE", "MAN"]
BUYER_FEMALE = ["F", "FEMALE", "WOMAN"]
# Upper-cased (not trimmed) gender values counted as male / female among visitors.
VISITOR_MALE = ["M", "MALE"]
VISITOR_FEMALE = ["F", "FEMALE"]


def prepare_buyers(buyers: DataFrame) -> DataFrame:
    """Buyer rows with ``amount`` (revenue), ``spend`` (ad spend) and ``ts`` (order time)."""
    out = with_amount(buyers, "revenue", "amount")
    out = with_amount(out, "ad_spend", "spend")
    return with_timestamp(out, "order_date", "ts")


def _pct_of_rows(count_col: str) -> Column:
    return 100.0 * F.col(count_col) / F.col("total_rows")


def _sum0(col: Column) -> Column:
    return F.coalesce(F.sum(col), F.lit(0.0))


def identity_rollup(
    prepared: DataFrame, group_cols: Sequence[str], as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """One row per (group, identity) with the partial sums every KPI needs."""
    amount = F.col("amount")
    cutoff = ts_lit(as_of - dt.timedelta(days=LTV_WINDOW_DAYS))
    in_window = F.coalesce(F.col("ts") >= cutoff, F.lit(False))
    g = F.upper(strip_ws(F.col("gender")))
    return prepared.groupBy(*group_cols, "email").agg(
        F.count(F.lit(1)).alias("rows"),
        _sum0(amount).alias("amount_sum"),
        _sum0(F.when(amount > 0, amount)).alias("pos_sum"),
        F.count_if(amount > 0).alias("pos_n"),
        _sum0(F.when(amount < 0, amount)).alias("neg_sum"),
        _sum0(plain_decimal(F.col("revenue"))).alias("plain_sum"),
        _sum0(F.col("spend")).alias("spend_sum"),
        _sum0(F.when(in_window, amount)).alias("win_sum"),
        F.count_if(in_window).alias("win_n"),
        F.count_if(g.isin(BUYER_MALE)).alias("male_n"),
        F.count_if(g.isin(BUYER_FEMALE)).alias("female_n"),
        F.count_if(F.col("gender").isNotNull() & ~g.isin(BUYER_MALE + BUYER_FEMALE)).alias(
            "other_n"
        ),
    )


def revenue_kpis(
    buyers: DataFrame, group_cols: Sequence[str] = ("upload_id",),
    as_of: dt.datetime = DEFAULT_AS_OF, prepared: bool = False,
) -> DataFrame:
    """Every revenue and repeat KPI per group, from one two-level aggregation.

    Columns: total_rows, amount_sum, total_revenue, orders, average_order_value, gross,
    refunded, net, identities, repeat_identities, repeat_rate, ltv_90d, ltv_method,
    spend, new_customers, acquisition_cost, cac_method, male_n, female_n, other_n.
    """
    group_cols = list(group_cols)
    rows = buyers if prepared else prepare_buyers(buyers)
    ids = identity_rollup(rows, group_cols, as_of)
    has_id = F.col("email").isNotNull()
    agg = ids.groupBy(*group_cols).agg(
        F.sum("rows").alias("total_rows"),
        F.sum("amount_sum").alias("amount_sum"),
        F.sum("pos_sum").alias("gross"),
        F.sum("pos_n").alias("orders"),
        F.sum("neg_sum").alias("neg_sum"),
        F.sum("plain_sum").alias("plain_sum"),
        F.sum("spend_sum").alias("spend"),
        F.count_if(has_id).alias("identities"),
        F.count_if(has_id & (F.col("rows") >= 2)).alias("repeat_identities"),
        F.max(~has_id).alias("has_null_identity"),
        F.avg(F.when(has_id & (F.col("win_n") > 0), F.col("win_sum"))).alias("win_mean"),
        F.sum("male_n").alias("male_n"),
        F.sum("female_n").alias("female_n"),
        F.sum("other_n").alias("other_n"),
    )
    s = F.col("amount_sum")
    new_customers = F.col("identities") + F.when(F.col("has_null_identity"), 1).otherwise(0)
    estimated = F.lit(ESTIMATED_SPEND_SHARE) * s
    win_ok = F.col("win_mean").isNotNull() & (F.col("win_mean") > 0)
    return agg.select(
        *group_cols,
        "total_rows",
        "amount_sum",
        F.when(s > 0, s).otherwise(F.greatest(F.col("plain_sum"), F.lit(0.0))).alias(
            "total_revenue"
        ),
        F.col("orders").cast("bigint").alias("orders"),
        F.coalesce(F.try_divide(F.col("gross"), F.col("orders")), F.lit(0.0)).alias(
            "average_order_value"
        ),
        "gross",
        F.abs(F.col("neg_sum")).alias("refunded"),
        (F.col("gross") - F.abs(F.col("neg_sum"))).alias("net"),
        "identities",
        "repeat_identities",
        F.coalesce(
            F.try_divide(100.0 * F.col("repeat_identities"), F.col("identities")), F.lit(0.0)
        ).alias("repeat_rate"),
        F.when(win_ok, F.col("win_mean")).otherwise(s / F.col("total_rows")).alias("ltv_90d"),
        F.when(win_ok, F.lit("window")).otherwise(F.lit("fallback")).alias("ltv_method"),
        "spend",
        new_customers.cast("bigint").alias("new_customers"),
        F.when(F.col("spend") > 0, F.try_divide(F.col("spend"), new_customers))
        .when(estimated > 0, F.try_divide(estimated, new_customers))
        .otherwise(F.lit(0.0))
        .alias("acquisition_cost"),
        F.when(F.col("spend") > 0, F.lit("spend"))
        .when(estimated > 0, F.lit("estimated"))
        .otherwise(F.lit("none"))
        .alias("cac_method"),
        "male_n",
        "female_n",
        "other_n",
    )


def total_revenue(buyers: DataFrame) -> DataFrame:
    return revenue_kpis(buyers).select("upload_id", "total_revenue")


def average_order_value(buyers: DataFrame) -> DataFrame:
    return revenue_kpis(buyers).select("upload_id", "orders", "average_order_value")


def repeat_rate(buyers: DataFrame) -> DataFrame:
    return revenue_kpis(buyers).select("upload_id", "identities", "repeat_identities",
                                       "repeat_rate")


def ltv_90d(buyers: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return revenue_kpis(buyers, as_of=as_of).select(
        "upload_id", "ltv_90d", F.col("ltv_method").alias("method")
    )


def gross_refunded_net(buyers: DataFrame) -> DataFrame:
    return revenue_kpis(buyers).select("upload_id", "gross", "refunded", "net")


def acquisition_cost(buyers: DataFrame) -> DataFrame:
    return revenue_kpis(buyers).select(
        "upload_id", "spend", "new_customers", "acquisition_cost",
        F.col("cac_method").alias("method"),
    )


def _top_values(rows: DataFrame, group_cols: Sequence[str], columns: dict[str, str]) -> DataFrame:
    """Most frequent raw value of each column per group, joined side by side."""
    out = None
    for source, target in columns.items():
        top = most_frequent(rows, group_cols, source, target)
        out = top if out is None else out.join(top, list(group_cols), "full")
    return out


def _with_tops(base: DataFrame, rows: DataFrame, group_cols: Sequence[str],
               columns: dict[str, str]) -> DataFrame:
    tops = _top_values(rows, group_cols, columns)
    joined = base.join(tops, list(group_cols), "left")
    for target in columns.values():
        joined = joined.withColumn(target, F.coalesce(F.col(target), F.lit("N/A")))
    return joined


TOP_COLUMNS = {"personal_state": "top_state", "income_range": "top_income",
               "age_range": "top_age"}


def buyer_kpis(buyers: DataFrame) -> DataFrame:
    """Rows, unique buyers, gender shares, repeat buyers and the most common state,
    income and age of each buyers dataset."""
    k = revenue_kpis(buyers)
    base = k.select(
        "upload_id",
        "total_rows",
        F.col("identities").alias("unique_buyers"),
        _pct_of_rows("male_n").alias("male_pct"),
        _pct_of_rows("female_n").alias("female_pct"),
        _pct_of_rows("other_n").alias("other_pct"),
        F.col("repeat_identities").alias("repeat_buyers"),
        "repeat_rate",
    )
    return _with_tops(base, buyers, ["upload_id"], TOP_COLUMNS)


def visitor_identity_rollup(visitors: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    g = F.upper(F.col("gender"))
    return visitors.groupBy(*group_cols, "email").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(g.isin(VISITOR_MALE)).alias("male_n"),
        F.count_if(g.isin(VISITOR_FEMALE)).alias("female_n"),
    )


def visitor_core_kpis(visitors: DataFrame, group_cols: Sequence[str] = ("upload_id",)):
    """Row, identity, gender and new/returning counts of each visitors dataset."""
    group_cols = list(group_cols)
    ids = visitor_identity_rollup(visitors, group_cols)
    has_id = F.col("email").isNotNull()
    agg = ids.groupBy(*group_cols).agg(
        F.sum("rows").alias("total_rows"),
        F.count_if(has_id).alias("unique_visitors"),
        F.count_if(has_id & (F.col("rows") == 1)).alias("new_visitors"),
        F.count_if(has_id & (F.col("rows") >= 2)).alias("returning_visitors"),
        F.sum("male_n").alias("male_n"),
        F.sum("female_n").alias("female_n"),
    )
    return agg.select(
        *group_cols,
        "total_rows",
        "unique_visitors",
        _pct_of_rows("unique_visitors").alias("unique_pct"),
        _pct_of_rows("male_n").alias("male_pct"),
        _pct_of_rows("female_n").alias("female_pct"),
        F.coalesce(
            F.try_divide(100.0 * F.col("returning_visitors"), F.col("unique_visitors")),
            F.lit(0.0),
        ).alias("repeat_rate"),
        "new_visitors",
        "returning_visitors",
    )


def visitor_kpis(visitors: DataFrame, with_new_returning: bool = False) -> DataFrame:
    """Headline KPIs of each visitors dataset."""
    core = visitor_core_kpis(visitors)
    out = _with_tops(core, visitors, ["upload_id"], TOP_COLUMNS)
    cols = ["upload_id", "total_rows", "unique_visitors", "unique_pct", "male_pct",
            "female_pct", "repeat_rate", "top_state", "top_income", "top_age"]
    if with_new_returning:
        cols += ["new_visitors", "returning_visitors"]
    return out.select(*cols)


def new_vs_returning(visitors: DataFrame) -> DataFrame:
    """Identities seen once against identities seen two or more times, per dataset."""
    return visitor_core_kpis(visitors).select("upload_id", "new_visitors", "returning_visitors")


def first_rows(timed: DataFrame) -> DataFrame:
    """upload_id, ts, row_id: the first row of each buyer within each dataset.

    The first row of a (dataset, identity) group is the earliest order time (unparsed
    times last), then the smallest row_id; null emails form one group.
    """
    key = F.struct(F.col("ts").isNull().alias("no_ts"), F.col("ts"), F.col("row_id"))
    return timed.groupBy("upload_id", "email").agg(F.min(key).alias("k")).select(
        "upload_id", "k.ts", "k.row_id")


def first_seen(buyers: DataFrame) -> DataFrame:
    """row_id, upload_id, is_first: whether a row is its buyer's first within the dataset.

    The first rows are found with a partial min-aggregation and matched back on the unique
    row_id, so a hot identity never lands in a single task and the join key is evenly spread.
    """
    timed = with_timestamp(buyers.select("row_id", "upload_id", "email", "order_date"),
                           "order_date")
    winners = first_rows(timed).select("row_id", F.lit(True).alias("is_first"))
    return (
        timed.select("row_id", "upload_id")
        .join(winners, "row_id", "left")
        .select("row_id", "upload_id", F.coalesce("is_first", F.lit(False)).alias("is_first"))
    )


def total_revenue_job(spark: SparkSession, base_dir: str):
    return total_revenue(buyer_rows(spark, base_dir))


def average_order_value_job(spark: SparkSession, base_dir: str):
    return average_order_value(buyer_rows(spark, base_dir))


def repeat_rate_job(spark: SparkSession, base_dir: str):
    return repeat_rate(buyer_rows(spark, base_dir))


def ltv_90d_job(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF):
    return ltv_90d(buyer_rows(spark, base_dir), as_of)


def gross_refunded_net_job(spark: SparkSession, base_dir: str):
    return gross_refunded_net(buyer_rows(spark, base_dir))


def acquisition_cost_job(spark: SparkSession, base_dir: str):
    return acquisition_cost(buyer_rows(spark, base_dir))


def buyer_kpis_job(spark: SparkSession, base_dir: str):
    return buyer_kpis(buyer_rows(spark, base_dir))


def visitor_kpis_job(spark: SparkSession, base_dir: str):
    return visitor_kpis(visitor_rows(spark, base_dir))


def new_vs_returning_job(spark: SparkSession, base_dir: str):
    return new_vs_returning(visitor_rows(spark, base_dir))


def first_seen_job(spark: SparkSession, base_dir: str):
    return first_seen(buyer_rows(spark, base_dir))


# Reference SQL (DuckDB) over the stored tables, used by the tests as an independent
# second implementation.  ``buyers_parsed`` adds amount, spend and ts to buyer_rows.
_PLAIN = "'^[+-]?[0-9]+(\\.[0-9]+)?$'"
BUYERS_PARSED_CTE = f"""buyers_parsed AS (
  SELECT *, {sql_amount('__s')} AS amount, {sql_amount('__sp')} AS spend,
         {sql_timestamp('order_date')} AS ts
  FROM (SELECT *, {sql_cleaned_amount_text('revenue')} AS __s,
               {sql_cleaned_amount_text('ad_spend')} AS __sp FROM buyer_rows))"""

TOTAL_REVENUE_SQL = f"""WITH {BUYERS_PARSED_CTE}
SELECT upload_id, CASE WHEN sum(amount) > 0 THEN sum(amount) ELSE greatest(COALESCE(sum(
  CASE WHEN regexp_full_match({sql_strip('revenue')}, {_PLAIN})
       THEN TRY_CAST({sql_strip('revenue')} AS DOUBLE) END), 0.0), 0.0) END AS total_revenue
FROM buyers_parsed GROUP BY upload_id"""

AVERAGE_ORDER_VALUE_SQL = f"""WITH {BUYERS_PARSED_CTE}
SELECT upload_id, CAST(count(*) FILTER (WHERE amount > 0) AS BIGINT) AS orders,
  COALESCE(sum(amount) FILTER (WHERE amount > 0) / NULLIF(count(*) FILTER (WHERE amount > 0), 0),
           0.0) AS average_order_value
FROM buyers_parsed GROUP BY upload_id"""

REPEAT_RATE_SQL = """WITH ids AS (
  SELECT upload_id, email, count(*) AS n FROM buyer_rows WHERE email IS NOT NULL GROUP BY ALL),
up AS (SELECT DISTINCT upload_id FROM buyer_rows)
SELECT up.upload_id, CAST(COALESCE(count(ids.email), 0) AS BIGINT) AS identities,
  CAST(count(*) FILTER (WHERE ids.n >= 2) AS BIGINT) AS repeat_identities,
  COALESCE(100.0 * count(*) FILTER (WHERE ids.n >= 2) / NULLIF(count(ids.email), 0), 0.0)
    AS repeat_rate
FROM up LEFT JOIN ids USING (upload_id) GROUP BY up.upload_id"""

LTV_90D_SQL = f"""WITH {BUYERS_PARSED_CTE},
ids AS (SELECT upload_id, email, sum(amount) AS s FROM buyers_parsed
        WHERE email IS NOT NULL AND ts >= TIMESTAMP '2026-04-01 00:00:00' GROUP BY ALL),
w AS (SELECT upload_id, avg(s) AS m FROM ids GROUP BY upload_id),
a AS (SELECT upload_id, avg(amount) AS fb FROM buyers_parsed GROUP BY upload_id)
SELECT a.upload_id, CASE WHEN w.m > 0 THEN w.m ELSE a.fb END AS ltv_90d,
  CASE WHEN w.m > 0 THEN 'window' ELSE 'fallback' END AS method
FROM a LEFT JOIN w USING (upload_id)"""

GROSS_REFUNDED_NET_SQL = f"""WITH {BUYERS_PARSED_CTE}
SELECT upload_id, COALESCE(sum(amount) FILTER (WHERE amount > 0), 0.0) AS gross,
  abs(COALESCE(sum(amount) FILTER (WHERE amount < 0), 0.0)) AS refunded,
  COALESCE(sum(amount) FILTER (WHERE amount > 0), 0.0)
    - abs(COALESCE(sum(amount) FILTER (WHERE amount < 0), 0.0)) AS net
FROM buyers_parsed GROUP BY upload_id"""

ACQUISITION_COST_SQL = f"""WITH {BUYERS_PARSED_CTE},
k AS (SELECT upload_id, sum(spend) AS spend, sum(amount) AS revenue,
        count(DISTINCT email) + max(CASE WHEN email IS NULL THEN 1 ELSE 0 END) AS nc
      FROM buyers_parsed GROUP BY upload_id)
SELECT upload_id, spend, CAST(nc AS BIGINT) AS new_customers,
  CASE WHEN spend > 0 THEN spend / nc WHEN 0.25 * revenue > 0 THEN 0.25 * revenue / nc
       ELSE 0.0 END AS acquisition_cost,
  CASE WHEN spend > 0 THEN 'spend' WHEN 0.25 * revenue > 0 THEN 'estimated' ELSE 'none' END
    AS method
FROM k"""


def _sql_top(table: str, col: str, out: str) -> str:
    return f"""{out}_t AS (SELECT upload_id, first({col} ORDER BY n DESC, {col} ASC) AS {out}
  FROM (SELECT upload_id, {col}, count(*) AS n FROM {table} WHERE {col} IS NOT NULL
        GROUP BY ALL) GROUP BY upload_id)"""


_G = f"upper({sql_strip('gender')})"
BUYER_KPIS_SQL = f"""WITH ids AS (
  SELECT upload_id, email, count(*) AS n FROM buyer_rows WHERE email IS NOT NULL GROUP BY ALL),
r AS (SELECT upload_id, count(DISTINCT email) AS ub,
        count(*) FILTER (WHERE {_G} IN ('M','MALE','MAN')) AS m,
        count(*) FILTER (WHERE {_G} IN ('F','FEMALE','WOMAN')) AS f,
        count(*) FILTER (WHERE gender IS NOT NULL
                          AND {_G} NOT IN ('M','MALE','MAN','F','FEMALE','WOMAN')) AS o,
        count(*) AS total FROM buyer_rows GROUP BY upload_id),
rep AS (SELECT upload_id, count(*) FILTER (WHERE n >= 2) AS rb, count(*) AS ids
        FROM ids GROUP BY upload_id),
{_sql_top('buyer_rows', 'personal_state', 'top_state')},
{_sql_top('buyer_rows', 'income_range', 'top_income')},
{_sql_top('buyer_rows', 'age_range', 'top_age')}
SELECT r.upload_id, CAST(total AS BIGINT) AS total_rows, CAST(ub AS BIGINT) AS unique_buyers,
  100.0 * m / total AS male_pct, 100.0 * f / total AS female_pct, 100.0 * o / total AS other_pct,
  CAST(COALESCE(rb, 0) AS BIGINT) AS repeat_buyers,
  COALESCE(100.0 * rb / NULLIF(ids, 0), 0.0) AS repeat_rate,
  COALESCE(top_state, 'N/A') AS top_state, COALESCE(top_income, 'N/A') AS top_income,
  COALESCE(top_age, 'N/A') AS top_age
FROM r LEFT JOIN rep USING (upload_id) LEFT JOIN top_state_t USING (upload_id)
  LEFT JOIN top_income_t USING (upload_id) LEFT JOIN top_age_t USING (upload_id)"""

VISITOR_KPIS_SQL = f"""WITH ids AS (
  SELECT upload_id, email, count(*) AS n FROM visitor_rows WHERE email IS NOT NULL GROUP BY ALL),
r AS (SELECT upload_id, count(DISTINCT email) AS uv,
        count(*) FILTER (WHERE upper(gender) IN ('M','MALE')) AS m,
        count(*) FILTER (WHERE upper(gender) IN ('F','FEMALE')) AS f,
        count(*) AS total FROM visitor_rows GROUP BY upload_id),
rep AS (SELECT upload_id, count(*) FILTER (WHERE n >= 2) AS rv FROM ids GROUP BY upload_id),
{_sql_top('visitor_rows', 'personal_state', 'top_state')},
{_sql_top('visitor_rows', 'income_range', 'top_income')},
{_sql_top('visitor_rows', 'age_range', 'top_age')}
SELECT r.upload_id, CAST(total AS BIGINT) AS total_rows, CAST(uv AS BIGINT) AS unique_visitors,
  100.0 * uv / total AS unique_pct, 100.0 * m / total AS male_pct, 100.0 * f / total AS female_pct,
  COALESCE(100.0 * rv / NULLIF(uv, 0), 0.0) AS repeat_rate,
  COALESCE(top_state, 'N/A') AS top_state, COALESCE(top_income, 'N/A') AS top_income,
  COALESCE(top_age, 'N/A') AS top_age
FROM r LEFT JOIN rep USING (upload_id) LEFT JOIN top_state_t USING (upload_id)
  LEFT JOIN top_income_t USING (upload_id) LEFT JOIN top_age_t USING (upload_id)"""

NEW_VS_RETURNING_SQL = """WITH ids AS (
  SELECT upload_id, email, count(*) AS n FROM visitor_rows WHERE email IS NOT NULL GROUP BY ALL),
up AS (SELECT DISTINCT upload_id FROM visitor_rows)
SELECT up.upload_id, CAST(count(*) FILTER (WHERE n = 1) AS BIGINT) AS new_visitors,
  CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS returning_visitors
FROM up LEFT JOIN ids USING (upload_id) GROUP BY up.upload_id"""

FIRST_SEEN_SQL = f"""SELECT row_id, upload_id, row_number() OVER (
    PARTITION BY upload_id, email ORDER BY ts IS NULL, ts, row_id) = 1 AS is_first
FROM (SELECT row_id, upload_id, email, {sql_timestamp('order_date')} AS ts FROM buyer_rows)"""
