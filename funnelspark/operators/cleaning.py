"""Row-level cleaning of uploaded exports: amounts, timestamps, labels, URLs, identities.

Every function here is a narrow transformation (no shuffle) and runs inside one
whole-stage-codegen span over the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.functions.amounts import (
    sql_amount,
    sql_cleaned_amount_text,
    sql_compact_amount,
    sql_strip,
    with_amount,
    with_compact_amount,
)
from funnelspark.functions.text import strip_ws
from funnelspark.functions.timestamps import sql_timestamp, with_timestamp
from funnelspark.sources.tables import BUYERS, VISITORS, buyer_rows, visitor_rows

# Gender codes and words (trimmed, upper-cased) and the standard label they map to.
GENDER_LABELS = {
    "M": "Male",
    "MALE": "Male",
    "F": "Female",
    "FEMALE": "Female",
    "O": "Other",
    "OTHER": "Other",
    "U": "Unknown",
    "UNKNOWN": "Unknown",
    "NB": "Non-Binary",
    "NON-BINARY": "Non-Binary",
    "TRANS": "Transgender",
    "TRANSGENDER": "Transgender",
}

# Lower-cased substrings that make a page value look like a URL.
URL_MARKERS = ["http://", "https://", "www.", ".com", ".org", ".net", ".io"]


def parse_amounts(buyers: DataFrame) -> DataFrame:
    """row_id, revenue, amount: the revenue text read as money (never null)."""
    return with_amount(buyers.select("row_id", "revenue"), "revenue")


def parse_amounts_legacy(buyers: DataFrame) -> DataFrame:
    """row_id, revenue, amount read by the original rules (no compact values, no signs)."""
    return with_amount(buyers.select("row_id", "revenue"), "revenue", legacy=True)


def parse_compact_amounts(buyers: DataFrame) -> DataFrame:
    """row_id, revenue, amount: the revenue text read by the compact grammar only."""
    return with_compact_amount(buyers.select("row_id", "revenue"), "revenue")


def coerce_timestamps(buyers: DataFrame, visitors: DataFrame) -> DataFrame:
    """file_type, row_id, raw, ts for every order date and visit date."""
    b = buyers.select(F.lit(BUYERS).alias("file_type"), "row_id", F.col("order_date").alias("raw"))
    v = visitors.select(
        F.lit(VISITORS).alias("file_type"), "row_id", F.col("visit_date").alias("raw")
    )
    return with_timestamp(b.unionByName(v), "raw", "ts")


def gender_label(raw):
    """Standard gender label, or the raw value unchanged when it is not a known code."""
    lookup = F.create_map(*[x for k, v in GENDER_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(lookup, F.upper(strip_ws(raw))), raw)


def normalize_gender(buyers: DataFrame) -> DataFrame:
    """row_id, gender, gender_label."""
    return buyers.select("row_id", "gender", gender_label(F.col("gender")).alias("gender_label"))


def is_url_value(col):
    """True when the lower-cased value holds a URL marker; false for null."""
    low = F.lower(col)
    out = F.lit(False)
    for marker in URL_MARKERS:
        out = out | F.contains(low, F.lit(marker))
    return F.coalesce(out, F.lit(False))


def url_domain(col):
    """Network location after '://' (port and case kept, one leading 'www.' removed)."""
    host = F.regexp_extract(col, r"://([^/?#]*)", 1)
    return F.when(F.contains(col, F.lit("://")), F.regexp_replace(host, r"^www\.", "")).otherwise(
        col
    )


def url_domains(visitors: DataFrame) -> DataFrame:
    """row_id, page_url, is_url, domain."""
    page = F.col("page_url")
    return visitors.select("row_id", "page_url", is_url_value(page).alias("is_url"),
                           url_domain(page).alias("domain"))


def composite_identity(buyers: DataFrame) -> DataFrame:
    """row_id, identity: first name, last name and state joined by spaces.

    The name splits at its first space; nulls count as empty text and nothing is
    trimmed, so the key is exactly reproducible from the raw export.
    """
    name = F.col("name")
    first = F.substring_index(name, " ", 1)
    last = F.when(F.contains(name, F.lit(" ")), F.substring(name, F.instr(name, " ") + 1, 1 << 30))
    last = F.when(name.isNotNull(), F.coalesce(last, F.lit("")))
    identity = F.concat_ws(
        " ",
        F.coalesce(first, F.lit("")),
        F.coalesce(last, F.lit("")),
        F.coalesce(F.col("personal_state"), F.lit("")),
    )
    return buyers.select("row_id", identity.alias("identity"))


def trim_strings(df: DataFrame) -> DataFrame:
    """Every string column with leading and trailing white space of any kind removed."""
    return df.select(
        *[
            strip_ws(F.col(f.name)).alias(f.name) if f.dataType.simpleString() == "string"
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def parse_amounts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_amounts(buyer_rows(spark, base_dir))


def parse_amounts_legacy_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_amounts_legacy(buyer_rows(spark, base_dir))


def parse_compact_amounts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_compact_amounts(buyer_rows(spark, base_dir))


def coerce_timestamps_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return coerce_timestamps(buyer_rows(spark, base_dir), visitor_rows(spark, base_dir))


def normalize_gender_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize_gender(buyer_rows(spark, base_dir))


def url_domains_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return url_domains(visitor_rows(spark, base_dir))


def composite_identity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return composite_identity(buyer_rows(spark, base_dir))


def trim_strings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return trim_strings(buyer_rows(spark, base_dir))


# Reference SQL (DuckDB) used by the tests as an independent second implementation.
PARSE_AMOUNTS_SQL = f"""SELECT row_id, revenue, {sql_amount('s')} AS amount
FROM (SELECT row_id, revenue, {sql_cleaned_amount_text('revenue')} AS s FROM buyer_rows)"""
PARSE_AMOUNTS_LEGACY_SQL = f"""SELECT row_id, revenue, {sql_amount('s', legacy=True)} AS amount
FROM (SELECT row_id, revenue, {sql_cleaned_amount_text('revenue')} AS s FROM buyer_rows)"""
PARSE_COMPACT_AMOUNTS_SQL = f"""SELECT row_id, revenue, {sql_compact_amount('revenue')} AS amount
FROM buyer_rows"""
COERCE_TIMESTAMPS_SQL = f"""SELECT 'buyers' AS file_type, row_id, order_date AS raw,
  {sql_timestamp('order_date')} AS ts FROM buyer_rows
UNION ALL SELECT 'visitors', row_id, visit_date, {sql_timestamp('visit_date')} FROM visitor_rows"""
NORMALIZE_GENDER_SQL = f"""SELECT row_id, gender, COALESCE(CASE upper({sql_strip('gender')})
  {' '.join(f"WHEN '{k}' THEN '{v}'" for k, v in GENDER_LABELS.items())} END, gender)
  AS gender_label FROM buyer_rows"""
URL_DOMAINS_SQL = f"""SELECT row_id, page_url,
  COALESCE({' OR '.join(f"contains(lower(page_url), '{m}')" for m in URL_MARKERS)}, false) AS is_url,
  CASE WHEN contains(page_url, '://')
    THEN regexp_replace(regexp_extract(page_url, '://([^/?#]*)', 1), '^www\\.', '')
    ELSE page_url END AS domain
FROM visitor_rows"""
COMPOSITE_IDENTITY_SQL = """SELECT row_id,
  COALESCE(CASE WHEN name IS NULL THEN NULL WHEN contains(name, ' ')
    THEN substr(name, 1, strpos(name, ' ') - 1) ELSE name END, '') || ' ' ||
  COALESCE(CASE WHEN name IS NULL THEN NULL WHEN contains(name, ' ')
    THEN substr(name, strpos(name, ' ') + 1) ELSE '' END, '') || ' ' ||
  COALESCE(personal_state, '') AS identity
FROM buyer_rows"""


def trim_strings_sql(columns: list[tuple[str, str]]) -> str:
    """Reference SQL of :func:`trim_strings` for a table with these (name, type) columns."""
    cols = [sql_strip(f'"{n}"') + f' AS "{n}"' if t == "string" else f'"{n}"'
            for n, t in columns]
    return f"SELECT {', '.join(cols)} FROM buyer_rows"


# Columns of the stored buyers table, in order, with their types.
BUYER_COLUMNS = [("row_id", "bigint"), ("upload_id", "bigint"), ("workspace_id", "bigint"),
                 ("line_no", "bigint")] + [(c, "string") for c in (
    "email name order_date revenue ad_spend source campaign product quantity status "
    "payment_method customer_id order_id gender age_range income_range net_worth "
    "credit_rating homeowner married children personal_state personal_city company_name "
    "job_title").split()]
TRIM_STRINGS_SQL = trim_strings_sql(BUYER_COLUMNS)
