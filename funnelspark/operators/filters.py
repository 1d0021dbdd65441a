"""Segment filters of the dashboards, and the filter choices offered to users.

A :class:`FilterSet` is a day range plus value lists.  It compiles to one Spark
predicate, so Catalyst can push the parts it understands (exact value lists) to the
Parquet scan and the rest runs in the same code-generated stage as the projection.

Predicates are left three-valued: a null value or time yields null, which a filter or
``count_if`` treats as not matched.  Wrapping them in ``coalesce(..., false)`` would
hide them from filter pushdown.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.functions.ranking import number_all, top_k
from funnelspark.functions.amounts import sql_strip
from funnelspark.functions.text import strip_ws
from funnelspark.functions.timestamps import sql_timestamp, ts_lit, with_timestamp
from funnelspark.operators.cleaning import URL_MARKERS, is_url_value
from funnelspark.sources.tables import buyer_rows, visitor_rows

# Demographic list of a filter set -> buyers column it filters.
DEMOGRAPHIC_COLUMNS = {
    "gender": "gender",
    "age": "age_range",
    "income": "income_range",
    "networth": "net_worth",
    "credit": "credit_rating",
    "homeowner": "homeowner",
    "married": "married",
    "children": "children",
    "state": "personal_state",
}

# Facets offered as filter choices on the buyers dashboard.
BUYER_FACETS = [
    "source",
    "campaign",
    "gender",
    "age_range",
    "income_range",
    "net_worth",
    "credit_rating",
    "homeowner",
    "married",
    "children",
    "personal_state",
]
# Placeholder values (lower-cased) that are never offered as choices.
PLACEHOLDER_VALUES = ["nan", "none", "null", "", "n/a", "unknown"]

VISITOR_FACETS = ["gender", "age_range", "income_range", "personal_state"]
VISITOR_PLACEHOLDER_VALUES = ["nan", "none", "null", "", "n/a"]


@dataclass(frozen=True)
class FilterSet:
    """Dates and value lists of a dashboard segment; empty lists do not filter."""

    start_date: dt.date | None = None
    end_date: dt.date | None = None
    channels: list[str] = field(default_factory=list)
    campaigns: list[str] = field(default_factory=list)
    gender: list[str] = field(default_factory=list)
    age: list[str] = field(default_factory=list)
    income: list[str] = field(default_factory=list)
    networth: list[str] = field(default_factory=list)
    credit: list[str] = field(default_factory=list)
    homeowner: list[str] = field(default_factory=list)
    married: list[str] = field(default_factory=list)
    children: list[str] = field(default_factory=list)
    state: list[str] = field(default_factory=list)

    def active_filters(self) -> int:
        lists = [self.channels, self.campaigns] + [getattr(self, k) for k in DEMOGRAPHIC_COLUMNS]
        dates = 1 if self.start_date is not None and self.end_date is not None else 0
        return sum(1 for values in lists if values) + dates


# The segment used as the standard example of the dashboard.
EXAMPLE_SEGMENT = FilterSet(
    start_date=dt.date(2025, 6, 1),
    end_date=dt.date(2025, 12, 31),
    channels=["social", "email"],
    gender=["F", "female"],
    state=["CA", "NY"],
)


def date_range_predicate(ts: Column, start_date, end_date) -> Column:
    """Inclusive day range on a UTC timestamp; no-op unless both bounds are set."""
    if start_date is None or end_date is None:
        return F.lit(True)
    start = ts_lit(start_date)
    stop = ts_lit(end_date + dt.timedelta(days=1))
    return (ts >= start) & (ts < stop)


def exact_predicate(col: Column, values: list[str]) -> Column:
    """Exact text match against a list; an empty list keeps every row, null never matches."""
    if not values:
        return F.lit(True)
    return col.isin(list(values))


def folded_predicate(col: Column, values: list[str]) -> Column:
    """Match ignoring case and outer white space; an empty list keeps every row."""
    if not values:
        return F.lit(True)
    wanted = sorted({v.strip().upper() for v in values})
    return F.upper(strip_ws(col.cast("string"))).isin(wanted)


def segment_predicate(fs: FilterSet, ts: Column) -> Column:
    """The whole filter set as one predicate over a buyers table with a ``ts`` column."""
    pred = date_range_predicate(ts, fs.start_date, fs.end_date)
    pred = pred & exact_predicate(F.col("source"), fs.channels)
    pred = pred & exact_predicate(F.col("campaign"), fs.campaigns)
    for key, column in DEMOGRAPHIC_COLUMNS.items():
        pred = pred & folded_predicate(F.col(column), getattr(fs, key))
    return pred


def filter_date_range(buyers: DataFrame, start_date, end_date) -> DataFrame:
    """row_id of buyer rows ordered within the inclusive day range."""
    if start_date is None or end_date is None:
        return buyers.select("row_id")
    timed = with_timestamp(buyers.select("row_id", "order_date"), "order_date")
    return timed.filter(date_range_predicate(F.col("ts"), start_date, end_date)).select("row_id")


def filter_exact(buyers: DataFrame, column: str, values: list[str]) -> DataFrame:
    """row_id of buyer rows whose ``column`` equals one of ``values`` exactly."""
    return buyers.filter(exact_predicate(F.col(column), values)).select("row_id")


def filter_demographics(buyers: DataFrame, lists: dict[str, list[str]]) -> DataFrame:
    """row_id of buyer rows matching every given column list, ignoring case and outer spaces."""
    pred = F.lit(True)
    for column, values in lists.items():
        pred = pred & folded_predicate(F.col(column), values)
    return buyers.filter(pred).select("row_id")


def with_segment_flag(buyers: DataFrame, fs: FilterSet, flag: str = "matched") -> DataFrame:
    """Buyer rows with ``ts`` (parsed order date) and a boolean ``flag`` column."""
    timed = with_timestamp(buyers, "order_date")
    return timed.withColumn(flag, segment_predicate(fs, F.col("ts")))


def segment_coverage(buyers: DataFrame, fs: FilterSet) -> DataFrame:
    """Per upload_id: matched_rows, total_rows, match_pct, active_filters."""
    flagged = with_segment_flag(buyers, fs)
    return (
        flagged.groupBy("upload_id")
        .agg(F.count_if("matched").alias("matched_rows"), F.count(F.lit(1)).alias("total_rows"))
        .withColumn("match_pct", 100.0 * F.col("matched_rows") / F.col("total_rows"))
        .withColumn("active_filters", F.lit(fs.active_filters()).cast("int"))
    )


def visitor_segment_filter(
    visitors: DataFrame,
    start_date=None,
    end_date=None,
    lists: dict[str, list[str]] | None = None,
) -> DataFrame:
    """upload_id, row_id, total_rows, matched_rows of visitor rows passing the filter."""
    timed = with_timestamp(visitors, "visit_date")
    pred = date_range_predicate(F.col("ts"), start_date, end_date)
    for column, values in (lists or {}).items():
        pred = pred & exact_predicate(F.col(column), values)
    flagged = timed.select("upload_id", "row_id", pred.alias("matched"))
    totals = flagged.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if("matched").alias("matched_rows")
    )
    return flagged.filter("matched").join(totals, "upload_id").select(
        "upload_id", "row_id", "total_rows", "matched_rows"
    )


def _facet_cells(df: DataFrame, facets: list[str]) -> DataFrame:
    return df.select(
        "upload_id",
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("facet"), strip_ws(F.col(f)).alias("value"))
                      for f in facets])
        ).alias("c"),
    ).select("upload_id", "c.facet", "c.value")


def facet_options(buyers: DataFrame, limit: int = 100) -> DataFrame:
    """upload_id, facet, value, position: first ``limit`` clean values per facet, sorted."""
    cells = _facet_cells(buyers, BUYER_FACETS)
    clean = cells.filter(
        F.col("value").isNotNull()
        & ~F.lower(F.col("value")).isin(PLACEHOLDER_VALUES)
        & ~is_url_value(F.col("value"))
    ).distinct()
    return top_k(clean, ["upload_id", "facet"], ["value"], limit, "position").select(
        "upload_id", "facet", "value", "position"
    )


def visitor_facet_options(visitors: DataFrame) -> DataFrame:
    """upload_id, facet, value, position: every trimmed visitor facet value, sorted."""
    cells = _facet_cells(visitors, VISITOR_FACETS)
    clean = cells.filter(
        F.col("value").isNotNull() & ~F.lower(F.col("value")).isin(VISITOR_PLACEHOLDER_VALUES)
    ).distinct()
    return number_all(clean, ["upload_id", "facet"], ["value"], "position").select(
        "upload_id", "facet", "value", "position"
    )


def date_bounds(buyers: DataFrame, as_of: dt.datetime, date_col: str = "order_date") -> DataFrame:
    """upload_id, start_date, end_date, from_data: the default date range of a dataset.

    ``date_col`` is the text date column (order_date for buyers, visit_date for visitors).
    """
    timed = with_timestamp(buyers.select("upload_id", date_col), date_col)
    span = timed.groupBy("upload_id").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    as_of_day = ts_lit(as_of).cast("date")
    from_data = F.col("lo").isNotNull()
    return span.select(
        "upload_id",
        F.when(from_data, F.col("lo").cast("date")).otherwise(F.date_sub(as_of_day, 30))
        .alias("start_date"),
        F.when(from_data, F.col("hi").cast("date")).otherwise(as_of_day).alias("end_date"),
        from_data.alias("from_data"),
    )


def visitor_date_bounds_job(spark: SparkSession, base_dir: str,
                            as_of: dt.datetime = dt.datetime(2026, 6, 30)):
    return date_bounds(visitor_rows(spark, base_dir), as_of, "visit_date")


def filter_date_range_job(spark: SparkSession, base_dir: str,
                          start_date=dt.date(2025, 6, 1), end_date=dt.date(2025, 8, 31)):
    return filter_date_range(buyer_rows(spark, base_dir), start_date, end_date)


def filter_exact_job(spark: SparkSession, base_dir: str, column: str = "source",
                     values=("social", "email")):
    return filter_exact(buyer_rows(spark, base_dir), column, list(values))


def filter_demographics_job(spark: SparkSession, base_dir: str, lists=None):
    lists = lists if lists is not None else {"gender": ["f", "FEMALE"], "personal_state": ["ca"]}
    return filter_demographics(buyer_rows(spark, base_dir), lists)


def segment_coverage_job(spark: SparkSession, base_dir: str, fs: FilterSet = EXAMPLE_SEGMENT):
    return segment_coverage(buyer_rows(spark, base_dir), fs)


def visitor_segment_filter_job(spark: SparkSession, base_dir: str,
                               start_date=dt.date(2025, 9, 1), end_date=dt.date(2025, 10, 31),
                               lists=None):
    lists = lists if lists is not None else {"gender": ["M", "F"], "personal_state": ["CA", "TX"]}
    return visitor_segment_filter(visitor_rows(spark, base_dir), start_date, end_date, lists)


def facet_options_job(spark: SparkSession, base_dir: str):
    return facet_options(buyer_rows(spark, base_dir))


def visitor_facet_options_job(spark: SparkSession, base_dir: str):
    return visitor_facet_options(visitor_rows(spark, base_dir))


def date_bounds_job(spark: SparkSession, base_dir: str,
                    as_of: dt.datetime = dt.datetime(2026, 6, 30)):
    return date_bounds(buyer_rows(spark, base_dir), as_of)


# Reference SQL (DuckDB) used by the tests as an independent second implementation.
def _sql_in(col: str, values: list[str]) -> str:
    return f"{col} IN ({', '.join(repr(v) for v in values)})"


_TS = sql_timestamp("order_date")
FILTER_DATE_RANGE_SQL = f"""SELECT row_id FROM buyer_rows
WHERE {_TS} >= TIMESTAMP '2025-06-01' AND {_TS} < TIMESTAMP '2025-09-01'"""
FILTER_EXACT_SQL = "SELECT row_id FROM buyer_rows WHERE source IN ('social', 'email')"
FILTER_DEMOGRAPHICS_SQL = f"""SELECT row_id FROM buyer_rows
WHERE upper({sql_strip('gender')}) IN ('F', 'FEMALE') AND upper({sql_strip('personal_state')}) = 'CA'"""
SEGMENT_COVERAGE_SQL = f"""SELECT upload_id, CAST(count(*) FILTER (WHERE m) AS BIGINT) AS matched_rows,
  CAST(count(*) AS BIGINT) AS total_rows, 100.0 * count(*) FILTER (WHERE m) / count(*) AS match_pct,
  4 AS active_filters
FROM (SELECT upload_id, COALESCE({_TS} >= TIMESTAMP '2025-06-01'
        AND {_TS} < TIMESTAMP '2026-01-01', false)
        AND COALESCE(source IN ('social', 'email'), false)
        AND COALESCE(upper({sql_strip('gender')}) IN ('F', 'FEMALE'), false)
        AND COALESCE(upper({sql_strip('personal_state')}) IN ('CA', 'NY'), false) AS m
      FROM buyer_rows) GROUP BY upload_id"""
VISITOR_SEGMENT_FILTER_SQL = f"""WITH f AS (SELECT upload_id, row_id,
    COALESCE({sql_timestamp('visit_date')} >= TIMESTAMP '2025-09-01'
      AND {sql_timestamp('visit_date')} < TIMESTAMP '2025-11-01', false)
    AND COALESCE(gender IN ('M', 'F'), false) AND COALESCE(personal_state IN ('CA', 'TX'), false)
      AS m FROM visitor_rows),
t AS (SELECT upload_id, count(*) AS total_rows, count(*) FILTER (WHERE m) AS matched_rows
      FROM f GROUP BY upload_id)
SELECT upload_id, row_id, CAST(total_rows AS BIGINT) AS total_rows,
  CAST(matched_rows AS BIGINT) AS matched_rows FROM f JOIN t USING (upload_id) WHERE m"""


def _sql_facets(table: str, facets: list[str], drop: list[str], no_urls: bool,
                limit: int | None) -> str:
    cells = " UNION ALL ".join(
        f"SELECT upload_id, '{f}' AS facet, {sql_strip(f)} AS value FROM {table}" for f in facets)
    url = " OR ".join(f"contains(lower(value), '{m}')" for m in URL_MARKERS)
    url_cond = f"AND NOT ({url})" if no_urls else ""
    keep = f"WHERE position <= {limit}" if limit else ""
    return f"""SELECT * FROM (SELECT upload_id, facet, value,
  CAST(row_number() OVER (PARTITION BY upload_id, facet ORDER BY value) AS INTEGER) AS position
  FROM (SELECT DISTINCT upload_id, facet, value FROM ({cells})
        WHERE value IS NOT NULL AND NOT {_sql_in('lower(value)', drop)} {url_cond})) {keep}"""


FACET_OPTIONS_SQL = _sql_facets("buyer_rows", BUYER_FACETS, PLACEHOLDER_VALUES, True, 100)
VISITOR_FACET_OPTIONS_SQL = _sql_facets("visitor_rows", VISITOR_FACETS,
                                        VISITOR_PLACEHOLDER_VALUES, False, None)
DATE_BOUNDS_SQL = f"""SELECT upload_id,
  COALESCE(CAST(min({_TS}) AS DATE), DATE '2026-05-31') AS start_date,
  COALESCE(CAST(max({_TS}) AS DATE), DATE '2026-06-30') AS end_date,
  min({_TS}) IS NOT NULL AS from_data FROM buyer_rows GROUP BY upload_id"""

_VTS = sql_timestamp("visit_date")
VISITOR_DATE_BOUNDS_SQL = f"""SELECT upload_id,
  COALESCE(CAST(min({_VTS}) AS DATE), DATE '2026-05-31') AS start_date,
  COALESCE(CAST(max({_VTS}) AS DATE), DATE '2026-06-30') AS end_date,
  min({_VTS}) IS NOT NULL AS from_data FROM visitor_rows GROUP BY upload_id"""
