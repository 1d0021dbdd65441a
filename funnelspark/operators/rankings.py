"""Rankings and distributions behind the dashboard charts and automatic insights.

Counting is a partial hash aggregation per (dataset, value); ranking then works on the
counted rows only.  Capped rankings keep ranks 1..k with a bounded window limit, and
uncapped ones use a range-partitioned numbering, so neither gathers a dataset in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelspark.functions.amounts import with_amount
from funnelspark.functions.ranking import exact_quantiles, number_all, ranked_counts, top_k
from funnelspark.functions.text import shorten_label
from funnelspark.operators.kpis import BUYERS_PARSED_CTE
from funnelspark.operators.profile import (
    DEFAULT_ROLES,
    counts_of_cells,
    dataset_rows,
    resolve_roles,
    traits_for_rules,
    traits_from_values,
)
from funnelspark.operators.timeseries import activity_over_time
from funnelspark.session import checkpoint_dir
from funnelspark.sources.tables import (
    BUYERS,
    VISITORS,
    buyer_rows,
    export_columns,
    long_cells,
    visitor_rows,
)

TOP_CHANNELS = 15
TOP_SEGMENTS = 15
BOX_PROBS = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR = 1.5
# Relative accuracy of the approximate quartiles (rank error 1 / accuracy of n).
APPROX_ACCURACY = 10000


def channel_performance(buyers: DataFrame, limit: int = TOP_CHANNELS) -> DataFrame:
    """Top channels (raw source text) by revenue, with orders, mean order value and label."""
    rows = with_amount(
        buyers.select("upload_id", "source", "revenue").filter(F.col("source").isNotNull()),
        "revenue",
    )
    per_channel = rows.groupBy("upload_id", F.col("source").alias("channel")).agg(
        F.sum("amount").alias("total_revenue"), F.count(F.lit(1)).alias("conversions")
    )
    ranked = top_k(per_channel, ["upload_id"],
                   [F.col("total_revenue").desc(), F.col("channel").asc()], limit)
    return ranked.select(
        "upload_id", "rank", "channel", shorten_label(F.col("channel")).alias("channel_short"),
        "total_revenue", "conversions",
        (F.col("total_revenue") / F.col("conversions")).alias("avg_order_value"),
    )


def visitor_channel_ranking(visitors: DataFrame, limit: int = TOP_CHANNELS) -> DataFrame:
    """Top traffic sources by visits, with the shortened chart label."""
    ranked = ranked_counts(visitors.select("upload_id", F.col("source").alias("channel")),
                           ["upload_id"], "channel", "visits", limit)
    return ranked.select("upload_id", "rank", "channel",
                         shorten_label(F.col("channel")).alias("channel_short"), "visits")


def segment_conversions(buyers: DataFrame, segment: str = "campaign",
                        limit: int = TOP_SEGMENTS) -> DataFrame:
    """Top values of a segment column by rows."""
    ranked = ranked_counts(buyers.select("upload_id", F.col(segment).alias("segment_value")),
                           ["upload_id"], "segment_value", "conversions", limit)
    return ranked.select("upload_id", "rank", "segment_value", "conversions")


def _box_tail(rows: DataFrame, quartiles: DataFrame,
              keys: Sequence[str] = ("upload_id", "channel")) -> DataFrame:
    """Whiskers and outlier counts given the quartiles of each group."""
    keys = list(keys)
    q = quartiles.withColumn("iqr", F.col("q3") - F.col("q1"))
    q = q.withColumn("lo_fence", F.col("q1") - WHISKER_IQR * F.col("iqr")).withColumn(
        "hi_fence", F.col("q3") + WHISKER_IQR * F.col("iqr")
    )
    a = F.col("amount")
    tails = rows.join(q.select(*keys, "lo_fence", "hi_fence"), keys).groupBy(*keys).agg(
        F.min(F.when(a >= F.col("lo_fence"), a)).alias("whisker_low"),
        F.max(F.when(a <= F.col("hi_fence"), a)).alias("whisker_high"),
        F.count_if((a < F.col("lo_fence")) | (a > F.col("hi_fence"))).alias("outliers"),
    )
    return q.join(tails, keys).select(
        *keys, "n", "q1", "median", "q3", "iqr", "whisker_low",
        "whisker_high", "outliers",
    )


def _box_rows(buyers: DataFrame) -> DataFrame:
    rows = buyers.select("upload_id", F.col("source").alias("channel"), "revenue").filter(
        F.col("channel").isNotNull()
    )
    return with_amount(rows, "revenue").select("upload_id", "channel", "amount")


def segment_box_stats(buyers: DataFrame) -> DataFrame:
    """Exact quartiles, whiskers and outliers of order amounts per channel."""
    rows = _box_rows(buyers)
    quartiles = exact_quantiles(rows, ["upload_id", "channel"], "amount", BOX_PROBS)
    return _box_tail(rows, quartiles)


def approx_segment_box_stats(buyers: DataFrame) -> DataFrame:
    """Box statistics with sketch-based quartiles: one bounded-memory aggregation."""
    rows = _box_rows(buyers)
    quartiles = rows.groupBy("upload_id", "channel").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amount", list(BOX_PROBS.values()), APPROX_ACCURACY).alias("qs"),
    ).select("upload_id", "channel", "n",
             *[F.col("qs")[i].alias(name) for i, name in enumerate(BOX_PROBS)])
    return _box_tail(rows, quartiles)


def _chosen_column(rows: DataFrame, kind: str, wanted: str, out: str) -> tuple[list[str], DataFrame]:
    """The columns that ``wanted`` can stand for, and upload_id, ``out``: the one each dataset uses.

    ``wanted`` is a column, or else a role.  Only columns whose names fit the role are profiled.
    """
    columns = export_columns(rows)
    if wanted in columns:
        return [wanted], rows.select("upload_id").distinct().withColumn(out, F.lit(wanted))
    aliases = DEFAULT_ROLES.get(wanted, [])
    fitting = [c for c in columns if any(a in c.lower() for a in aliases)]
    if not fitting:
        return [], rows.select("upload_id", F.lit(None).cast("string").alias(out)).limit(0)
    traits = traits_from_values(counts_of_cells(long_cells(rows, kind, fitting)),
                                dataset_rows(rows, kind))
    return fitting, resolve_roles(traits, {wanted: aliases}).filter(
        F.col("column_name").isNotNull()).select("upload_id", F.col("column_name").alias(out))


def segment_value_box_stats(tables: dict[str, DataFrame], segment: str = "age",
                            value: str = "revenue") -> DataFrame:
    """Exact box statistics of any value column per value of any segment column, per dataset.

    ``tables`` maps a kind to its rows.  ``segment`` and ``value`` name a column, or else a role that
    stands for the column which plays it in each dataset; a dataset without either has no rows.
    """
    def cells(kind: str, rows: DataFrame) -> DataFrame:
        read = {}
        for name, wanted in (("segment", segment), ("value", value)):
            columns, chosen = _chosen_column(rows, kind, wanted, f"{name}_column")
            rows = rows.join(chosen, "upload_id")
            read[name] = F.coalesce(F.lit(None).cast("string"), *(
                F.when(F.col(f"{name}_column") == c, F.col(c)) for c in columns))
        return rows.select(F.lit(kind).alias("file_type"), "upload_id", "segment_column", "value_column",
                           read["segment"].alias("segment_value"), read["value"].alias("value"))

    keys = ["file_type", "upload_id", "segment_column", "value_column", "segment_value"]
    rows = reduce(DataFrame.union, (cells(kind, rows) for kind, rows in tables.items()))
    # Choosing the columns and reading the amounts happens once, not in each step below.
    checkpoint_dir(rows.sparkSession)
    rows = with_amount(rows.filter(F.col("segment_value").isNotNull()).checkpoint(), "value").select(
        *keys, "amount").checkpoint()
    return _box_tail(rows, exact_quantiles(rows, keys, "amount", BOX_PROBS), keys)


# Visitor chart dimensions and how many ranks each keeps (None keeps all).
VISITOR_DIMENSIONS = {"gender": None, "age_range": None, "income_range": 10,
                      "personal_state": 15}


def visitor_distributions(visitors: DataFrame) -> DataFrame:
    """upload_id, dimension, value, count, rank behind the visitor charts.

    Age ranges are ranked by label; the other dimensions by count, then label.
    """
    cells = visitors.select(
        "upload_id",
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"))
                            for d in VISITOR_DIMENSIONS])).alias("c"),
    ).select("upload_id", "c.dimension", "c.value").filter(F.col("value").isNotNull())
    counts = cells.groupBy("upload_id", "dimension", "value").agg(
        F.count(F.lit(1)).alias("count")
    )
    by_label = F.col("dimension") == "age_range"
    order = [F.when(by_label, F.lit(0)).otherwise(-F.col("count")), F.col("value")]
    ranked = number_all(counts, ["upload_id", "dimension"], order, "rank")
    keep = F.lit(False)
    for dim, cap in VISITOR_DIMENSIONS.items():
        cond = F.col("dimension") == dim
        keep = keep | (cond if cap is None else cond & (F.col("rank") <= cap))
    return ranked.filter(keep).select("upload_id", "dimension", "value", "count", "rank")


def _first_present_column(visitors: DataFrame, candidates: list[str]) -> DataFrame:
    """Per upload_id, the first candidate column that has any non-null value."""
    present = [c for c in candidates if c in visitors.columns]
    flags = visitors.groupBy("upload_id").agg(
        *[F.max(F.col(c).isNotNull()).alias(f"__has_{i}") for i, c in enumerate(present)]
    )
    choice = None
    for i, c in reversed(list(enumerate(present))):
        choice = (F.when(F.col(f"__has_{i}"), F.lit(c)) if choice is None
                  else F.when(F.col(f"__has_{i}"), F.lit(c)).otherwise(choice))
    return flags.select("upload_id", choice.alias("column_name")).filter(
        F.col("column_name").isNotNull()
    )


def _chosen_column_counts(visitors: DataFrame, chosen: DataFrame, candidates: list[str],
                          limit: int | None) -> DataFrame:
    """Ranked value counts of each dataset's chosen column among ``candidates``."""
    present = [c for c in candidates if c in visitors.columns]
    cells = visitors.select(
        "upload_id",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                     F.col(c).cast("string").alias("value"))
                            for c in present])).alias("c"),
    ).select("upload_id", "c.column_name", "c.value")
    # One row per dataset travels to the cells, so those of other columns are never shuffled.
    picked = cells.join(F.broadcast(chosen), ["upload_id", "column_name"], "left_semi")
    ranked = ranked_counts(picked, ["upload_id", "column_name"], "value", "count", limit)
    return ranked.select("upload_id", "column_name", "value", "count", "rank")


GEO_COLUMNS = ["personal_state", "personal_city"]
DEMOGRAPHIC_COLUMNS = ["age_range", "gender"]
VALUE_COLUMNS = ["net_worth", "income_range", "company_revenue", "revenue", "amount", "value"]


def geo_distribution(visitors: DataFrame, limit: int = 15) -> DataFrame:
    """Top states of each visitors dataset, or top cities when no state is present."""
    chosen = _first_present_column(visitors, GEO_COLUMNS)
    return _chosen_column_counts(visitors, chosen, GEO_COLUMNS, limit)


def demographic_distribution(visitors: DataFrame) -> DataFrame:
    """Every age range (or gender, when no age is present) with its count."""
    chosen = _first_present_column(visitors, DEMOGRAPHIC_COLUMNS)
    return _chosen_column_counts(visitors, chosen, DEMOGRAPHIC_COLUMNS, None)


def value_distribution(visitors: DataFrame, limit: int = 10) -> DataFrame:
    """Top raw values of the first wealth, income or revenue column present."""
    chosen = _first_present_column(visitors, VALUE_COLUMNS)
    return _chosen_column_counts(visitors, chosen, VALUE_COLUMNS, limit)


def top_engaged_users(visitors: DataFrame, limit: int = 20) -> DataFrame:
    """The most active identities with more than one row in each visitors dataset."""
    counts = (
        visitors.filter(F.col("email").isNotNull())
        .groupBy("upload_id", F.col("email").alias("identity"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
    )
    ranked = top_k(counts, ["upload_id"], [F.col("rows").desc(), F.col("identity").asc()], limit)
    return ranked.select("upload_id", "rank", "identity", "rows")


def event_type_distribution(visitors: DataFrame) -> DataFrame:
    """Every event type value with its row count, ranked."""
    ranked = ranked_counts(visitors.select("upload_id", F.col("event_type").alias("value")),
                           ["upload_id"], "value", "count", None)
    return ranked.select("upload_id", "value", "count", "rank")


# Category aliases, in priority order, for the category insight.
CATEGORY_ALIASES = ["eventtype", "source", "channel", "campaign", "category", "type", "status"]
CATEGORY_MIN, CATEGORY_MAX = 3, 49


def category_columns(visitors: DataFrame) -> DataFrame:
    """Per upload_id and export column: position, raw distinct count, traits, row count."""
    return traits_for_rules(long_cells(visitors, VISITORS), dataset_rows(visitors, VISITORS))


def category_distribution(visitors: DataFrame, limit: int = 10) -> DataFrame:
    """Top values of the dataset's main category column, chosen by alias priority."""
    from funnelspark.operators.profile import pick_by_aliases

    traits = category_columns(visitors)
    is_cat = F.col("raw_distinct").between(CATEGORY_MIN, CATEGORY_MAX)
    picks = pick_by_aliases(traits, CATEGORY_ALIASES)
    by_alias = (
        picks.join(traits.select("upload_id", "column_name", "raw_distinct"),
                   ["upload_id", "column_name"])
        .filter(F.col("raw_distinct").between(CATEGORY_MIN, CATEGORY_MAX))
        .groupBy("upload_id")
        .agg(F.min(F.struct("alias_rank", "column_name")).alias("b"))
        .select("upload_id", F.col("b.column_name").alias("column_name"))
    )
    first_cat = (
        traits.filter(is_cat).groupBy("upload_id")
        .agg(F.min(F.struct("position", "column_name")).alias("b"))
        .select("upload_id", F.col("b.column_name").alias("fallback"))
    )
    chosen = first_cat.join(by_alias, "upload_id", "left").select(
        "upload_id", F.coalesce("column_name", "fallback").alias("column_name")
    )
    return _chosen_column_counts(visitors, chosen, export_columns(visitors), limit).select(
        "upload_id", "column_name", "value", "count", "rank"
    )


INSIGHTS = [
    "activity_over_time",
    "category_distribution",
    "geo_distribution",
    "demographic_distribution",
    "top_engaged_users",
    "value_distribution",
    "event_type_distribution",
]


def auto_insights(visitors: DataFrame) -> DataFrame:
    """All automatic insights as one long table: insight, label, count, rank."""
    # A dataset has few buckets, however many rows it has.
    by_time = Window.partitionBy("upload_id").orderBy("bucket")
    activity = activity_over_time(visitors).withColumn("rank", F.row_number().over(by_time))
    parts = {
        "activity_over_time": activity.select(
            "upload_id", F.date_format("bucket", "yyyy-MM-dd HH:mm:ss").alias("label"),
            F.col("rows").alias("count"), "rank"),
        "category_distribution": category_distribution(visitors).select(
            "upload_id", F.col("value").alias("label"), "count", "rank"),
        "geo_distribution": geo_distribution(visitors).select(
            "upload_id", F.col("value").alias("label"), "count", "rank"),
        "demographic_distribution": demographic_distribution(visitors).select(
            "upload_id", F.col("value").alias("label"), "count", "rank"),
        "top_engaged_users": top_engaged_users(visitors).select(
            "upload_id", F.col("identity").alias("label"), F.col("rows").alias("count"), "rank"),
        "value_distribution": value_distribution(visitors).select(
            "upload_id", F.col("value").alias("label"), "count", "rank"),
        "event_type_distribution": event_type_distribution(visitors).select(
            "upload_id", F.col("value").alias("label"), "count", "rank"),
    }
    out = None
    for no, name in enumerate(INSIGHTS, start=1):
        part = parts[name].select(
            "upload_id", F.lit(no).alias("insight_no"), F.lit(name).alias("insight"), "label",
            F.col("count").cast("bigint").alias("count"), F.col("rank").cast("int").alias("rank"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def channel_performance_job(spark: SparkSession, base_dir: str):
    return channel_performance(buyer_rows(spark, base_dir))


def visitor_channel_ranking_job(spark: SparkSession, base_dir: str):
    return visitor_channel_ranking(visitor_rows(spark, base_dir))


def segment_conversions_job(spark: SparkSession, base_dir: str, segment: str = "campaign"):
    return segment_conversions(buyer_rows(spark, base_dir), segment)


def segment_box_stats_job(spark: SparkSession, base_dir: str):
    return segment_box_stats(buyer_rows(spark, base_dir))


def segment_value_box_stats_job(spark: SparkSession, base_dir: str, segment: str = "age",
                                value: str = "revenue") -> DataFrame:
    return segment_value_box_stats({BUYERS: buyer_rows(spark, base_dir),
                                    VISITORS: visitor_rows(spark, base_dir)}, segment, value)


def approx_segment_box_stats_job(spark: SparkSession, base_dir: str):
    return approx_segment_box_stats(buyer_rows(spark, base_dir))


def visitor_distributions_job(spark: SparkSession, base_dir: str):
    return visitor_distributions(visitor_rows(spark, base_dir))


def category_distribution_job(spark: SparkSession, base_dir: str):
    return category_distribution(visitor_rows(spark, base_dir))


def geo_distribution_job(spark: SparkSession, base_dir: str):
    return geo_distribution(visitor_rows(spark, base_dir))


def demographic_distribution_job(spark: SparkSession, base_dir: str):
    return demographic_distribution(visitor_rows(spark, base_dir))


def top_engaged_users_job(spark: SparkSession, base_dir: str):
    return top_engaged_users(visitor_rows(spark, base_dir))


def value_distribution_job(spark: SparkSession, base_dir: str):
    return value_distribution(visitor_rows(spark, base_dir))


def event_type_distribution_job(spark: SparkSession, base_dir: str):
    return event_type_distribution(visitor_rows(spark, base_dir))


def auto_insights_job(spark: SparkSession, base_dir: str):
    return auto_insights(visitor_rows(spark, base_dir))


# Reference SQL (DuckDB) used by the tests as an independent second implementation.
def _sql_short(col: str) -> str:
    return f"CASE WHEN length({col}) <= 40 THEN {col} ELSE substr({col}, 1, 40) || '...' END"


def _sql_ranked(table: str, col: str, count: str, limit: int | None, extra: str = "") -> str:
    keep = f"WHERE rank <= {limit}" if limit else ""
    return f"""SELECT * FROM (SELECT upload_id, {col}, CAST(count(*) AS BIGINT) AS {count},
  CAST(row_number() OVER (PARTITION BY upload_id ORDER BY count(*) DESC, {col}) AS INTEGER) AS rank
  FROM {table} WHERE {col} IS NOT NULL {extra} GROUP BY upload_id, {col}) {keep}"""


CHANNEL_PERFORMANCE_SQL = f"""WITH {BUYERS_PARSED_CTE},
c AS (SELECT upload_id, source AS channel, sum(amount) AS total_revenue,
        CAST(count(*) AS BIGINT) AS conversions FROM buyers_parsed WHERE source IS NOT NULL
      GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY upload_id
        ORDER BY total_revenue DESC, channel) AS INTEGER) AS rank FROM c)
SELECT upload_id, rank, channel, {_sql_short('channel')} AS channel_short, total_revenue,
  conversions, total_revenue / conversions AS avg_order_value FROM r WHERE rank <= 15"""

VISITOR_CHANNEL_RANKING_SQL = f"""SELECT upload_id, rank, source AS channel,
  {_sql_short('source')} AS channel_short, visits
FROM ({_sql_ranked('visitor_rows', 'source', 'visits', 15)})"""

SEGMENT_CONVERSIONS_SQL = f"""SELECT upload_id, rank, campaign AS segment_value, conversions
FROM ({_sql_ranked('buyer_rows', 'campaign', 'conversions', 15)})"""

EVENT_TYPE_DISTRIBUTION_SQL = f"""SELECT upload_id, event_type AS value, count, rank
FROM ({_sql_ranked('visitor_rows', 'event_type', 'count', None)})"""

TOP_ENGAGED_USERS_SQL = """SELECT * FROM (SELECT upload_id,
  CAST(row_number() OVER (PARTITION BY upload_id ORDER BY count(*) DESC, email) AS INTEGER)
    AS rank, email AS identity, CAST(count(*) AS BIGINT) AS rows
  FROM visitor_rows WHERE email IS NOT NULL GROUP BY upload_id, email HAVING count(*) > 1)
WHERE rank <= 20"""


def _sql_first_present(candidates: list[str], limit: int | None) -> str:
    choice = " ".join(f"WHEN bool_or({c} IS NOT NULL) THEN '{c}'" for c in candidates)
    cells = " UNION ALL ".join(
        f"SELECT upload_id, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value "
        f"FROM visitor_rows" for c in candidates)
    keep = f"WHERE rank <= {limit}" if limit else ""
    return f"""WITH pick AS (SELECT upload_id, CASE {choice} END AS column_name
    FROM visitor_rows GROUP BY upload_id),
  cells AS ({cells})
SELECT * FROM (SELECT c.upload_id, c.column_name, value, CAST(count(*) AS BIGINT) AS count,
  CAST(row_number() OVER (PARTITION BY c.upload_id ORDER BY count(*) DESC, value) AS INTEGER)
    AS rank
  FROM cells c JOIN pick p ON c.upload_id = p.upload_id AND c.column_name = p.column_name
  WHERE value IS NOT NULL GROUP BY c.upload_id, c.column_name, value) {keep}"""


GEO_DISTRIBUTION_SQL = _sql_first_present(GEO_COLUMNS, 15)
DEMOGRAPHIC_DISTRIBUTION_SQL = _sql_first_present(DEMOGRAPHIC_COLUMNS, None)
VALUE_DISTRIBUTION_SQL = _sql_first_present(["income_range"], 10)

VISITOR_DISTRIBUTIONS_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (SELECT upload_id, '{d}' AS dimension, {d} AS value,
  CAST(count(*) AS BIGINT) AS count,
  CAST(row_number() OVER (PARTITION BY upload_id ORDER BY
    {'' if d == 'age_range' else 'count(*) DESC, '}{d}) AS INTEGER) AS rank
  FROM visitor_rows WHERE {d} IS NOT NULL GROUP BY upload_id, {d})
  {'' if cap is None else f'WHERE rank <= {cap}'}""" for d, cap in VISITOR_DIMENSIONS.items())

_BOX = """SELECT upload_id, channel, CAST(n AS BIGINT) AS n, q1, median, q3, q3 - q1 AS iqr,
  whisker_low, whisker_high, CAST(outliers AS BIGINT) AS outliers
FROM (SELECT b.upload_id, b.channel, q.n, q1, median, q3,
        min(amount) FILTER (WHERE amount >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
        max(amount) FILTER (WHERE amount <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
        count(*) FILTER (WHERE amount < q1 - 1.5 * (q3 - q1) OR amount > q3 + 1.5 * (q3 - q1))
          AS outliers
      FROM box b JOIN q USING (upload_id, channel)
      GROUP BY b.upload_id, b.channel, q.n, q1, median, q3)"""
SEGMENT_BOX_STATS_SQL = f"""WITH {BUYERS_PARSED_CTE},
box AS (SELECT upload_id, source AS channel, amount FROM buyers_parsed WHERE source IS NOT NULL),
q AS (SELECT upload_id, channel, count(*) AS n, quantile_cont(amount, 0.25) AS q1,
        quantile_cont(amount, 0.5) AS median, quantile_cont(amount, 0.75) AS q3
      FROM box GROUP BY ALL)
{_BOX}"""
