"""Text summaries of datasets and suggested column mappings.

``dataset_card`` writes, per workspace, the context text handed to the question
assistant: shape, all column names, numeric statistics, categories and first records
of the current buyers and visitors datasets, cut at 2,000 characters.  It is assembled
from per-column profile rows (a few dozen per dataset), never from raw rows.

``suggest_mapping`` proposes the standard field of every column of every dataset: the one
that the column's name and all of its values support best, or none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.functions.ranking import top_k
from funnelspark.operators.datasets import current_uploads, rows_of_uploads
from funnelspark.operators.profile import (
    CATEGORICAL_MAX_DISTINCT,
    counts_of_cells,
    dataset_rows,
    profile_categorical,
    profile_numeric,
    traits_from_values,
)
from funnelspark.session import checkpoint_dir
from funnelspark.sources.tables import (
    BUYERS,
    VISITORS,
    buyer_rows,
    export_columns,
    long_cells,
    read_table,
    visitor_rows,
)

CARD_CHARS = 2000
# Values named with each category; its other values come last in the card.
CARD_TOP_VALUES = 3


def _parts(buyers: DataFrame, visitors: DataFrame) -> DataFrame:
    """workspace_id, importance, kind, part: the texts about every given dataset, 0 the most important.

    Both kinds are profiled in one pass: one cell table, one value aggregation.
    """
    kinds = {BUYERS: buyers, VISITORS: visitors}
    names = {k: export_columns(df) for k, df in kinds.items()}
    cells = long_cells(buyers, BUYERS).unionByName(long_cells(visitors, VISITORS))
    # Values are counted anew for the columns that a part names: far fewer than all.
    values = counts_of_cells(cells)
    # Every part reads these tables; kept as files, they are not planned anew for each.
    checkpoint_dir(cells.sparkSession)
    n_rows = dataset_rows(buyers, BUYERS).unionByName(dataset_rows(visitors, VISITORS)).checkpoint()
    traits = traits_from_values(values, n_rows, cells)
    ds = ["file_type", "upload_id"]
    positions = traits.select(*ds, "column_name", "position")
    widest = max(map(len, names.values()))
    # A record is at least as long as its column names, so no more records than these fit.
    n_records = CARD_CHARS // min(len("=, ".join(v)) + 1 for v in names.values()) + 1
    title = F.initcap("file_type")

    def joined(df: DataFrame, keys: list[str], text: Column, sep: str) -> DataFrame:
        """The texts of each dataset in the order of their columns."""
        return df.groupBy(*keys).agg(F.array_join(F.transform(
            F.sort_array(F.collect_list(F.struct("position", text.alias("t")))), lambda e: e["t"]),
            sep).alias("text"))

    def part(df: DataFrame, importance: Column, text: Column) -> DataFrame:
        return df.select(*ds, importance.cast("int").alias("importance"), text.alias("part"))

    def per_kind(values_by_kind: dict) -> Column:
        return F.when(F.col("file_type") == BUYERS, F.lit(values_by_kind[BUYERS])).otherwise(
            F.lit(values_by_kind[VISITORS]))

    header = part(n_rows, F.lit(0), F.format_string(
        "%s dataset: %d rows x %d columns. Columns: %s.", title, "rows",
        per_kind({k: len(v) for k, v in names.items()}),
        per_kind({k: ", ".join(v) for k, v in names.items()})))
    numeric = joined(
        profile_numeric(values, traits, widest).join(positions, [*ds, "column_name"]), ds,
        F.format_string("%s: min %.2f, max %.2f, mean %.2f, median %.2f", "column_name",
                        "min_value", "max_value", "mean_value", "median_value"), "; ")
    categories = profile_categorical(values, traits, widest, CATEGORICAL_MAX_DISTINCT).join(
        positions, [*ds, "column_name"])

    def named_values(first: int) -> Column:
        return F.concat("column_name", F.lit(" ("), F.array_join(
            F.slice("top_values", first, CARD_TOP_VALUES if first == 1 else CATEGORICAL_MAX_DISTINCT),
            ", "), F.lit(")"))

    top = joined(categories, ds, named_values(1), "; ")
    more = joined(categories.filter(F.size("top_values") > CARD_TOP_VALUES), ds,
                  named_values(CARD_TOP_VALUES + 1), "; ")
    first_rows = top_k(cells.filter(F.col("position") == 1).select(*ds, "row_id"), ds,
                       ["row_id"], n_records, "__r")
    records = joined(cells.join(F.broadcast(first_rows), [*ds, "row_id"]), [*ds, "__r"], F.concat(
        "column_name", F.lit("="), F.coalesce("value", F.lit(""))), ", ")
    parts = (
        header
        .unionByName(part(numeric, F.lit(1), F.concat(title, F.lit(" numbers: "), "text", F.lit("."))))
        .unionByName(part(top, F.lit(2), F.concat(title, F.lit(" categories: "), "text", F.lit("."))))
        .unionByName(part(records, F.col("__r") + 2, F.concat(title, F.lit(" record: "), "text")))
        .unionByName(part(more, F.lit(n_records + 3),
                          F.concat(title, F.lit(" further values: "), "text", F.lit("."))))
    )
    owners = buyers.select(F.lit(BUYERS).alias("file_type"), "upload_id", "workspace_id") \
        .unionByName(visitors.select(F.lit(VISITORS).alias("file_type"), "upload_id",
                                     "workspace_id")) \
        .groupBy(*ds).agg(F.min("workspace_id").alias("workspace_id"))
    return parts.join(owners, ds).select(
        "workspace_id", "importance", F.col("file_type").alias("kind"), "part")


def dataset_card(upload_log: DataFrame, buyers: DataFrame, visitors: DataFrame) -> DataFrame:
    """workspace_id, buyers_upload_id, visitors_upload_id, card (at most 2,000 characters).

    Only that limit cuts the text, so the parts stand in the order of their importance.
    """
    # Every part selects its rows by these few ids, so they are found once and kept.
    checkpoint_dir(upload_log.sparkSession)
    current_buyers = current_uploads(upload_log, buyers, BUYERS).checkpoint()
    current_visitors = current_uploads(upload_log, visitors, VISITORS).checkpoint()
    parts = _parts(rows_of_uploads(buyers, current_buyers),
                   rows_of_uploads(visitors, current_visitors))
    cards = parts.groupBy("workspace_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("importance", "kind", "part"))),
                                 lambda e: e["part"]), "\n").alias("card"))
    ids = current_buyers.select(
        "workspace_id", F.col("upload_id").alias("buyers_upload_id")).join(
        current_visitors.select(
            "workspace_id", F.col("upload_id").alias("visitors_upload_id")),
        "workspace_id", "full")
    return ids.join(cards, "workspace_id", "left").select(
        "workspace_id", "buyers_upload_id", "visitors_upload_id",
        F.substring(F.coalesce("card", F.lit("")), 1, CARD_CHARS).alias("card"))


# Standard fields of each dataset kind, in the order they are tried.
STANDARD_FIELDS = {
    BUYERS: ["email", "name", "order_date", "revenue", "product", "quantity", "customer_id",
             "phone", "address", "city", "state", "country", "zip_code", "payment_method",
             "order_id", "status", "discount", "tax", "shipping_cost", "net_worth", "income",
             "age_range", "gender", "company_name", "company_revenue", "job_title",
             "department", "seniority_level"],
    VISITORS: ["email", "visit_date", "source", "campaign", "device", "page_url", "session_id",
               "referrer", "utm_source", "utm_medium", "utm_campaign", "browser", "os",
               "ip_address", "location", "duration", "event_type", "pixel_id", "uuid",
               "user_agent"],
}
# What the values of a field look like, where it isn't plain text; None: anything.
FIELD_VALUES = {
    "time": ["order_date", "visit_date"],
    "number": ["revenue", "quantity", "phone", "zip_code", "discount", "tax", "shipping_cost",
               "net_worth", "income", "company_revenue", "duration"],
    "email": ["email"],
    "url": ["page_url", "referrer"],
    "ip": ["ip_address"],
    None: ["customer_id", "order_id", "session_id", "pixel_id", "uuid", "age_range"],
}
# A name counts for this much, values for the rest; below the minimum no field is suggested.
NAME_WEIGHT = 0.65
MIN_SUPPORT = 0.5
# What a name counts for that has further words beside the field's, such as personal_city.
CONTAINED = 0.75


def _value_look(value: Column) -> Column:
    """What one value looks like: email, url, ip, time, number or text."""
    return (
        F.when(value.rlike(r"^\s*[^\s@]+@[^\s@]+\.[^\s@]+\s*$"), "email")
        .when(value.rlike(r"^\s*(?:https?:|www\.|/)"), "url")
        .when(value.rlike(r"^\s*\d{1,3}(?:\.\d{1,3}){3}\s*$"), "ip")
        .when(value.rlike(r"^\s*\d{1,4}([-/.])\d{1,2}\1\d{1,4}"), "time")
        .when(value.rlike(r"^[\s$+(-]*\d"), "number")
        .otherwise("text")
    )


def _letter_pairs(name: Column) -> Column:
    """The distinct pairs of neighbouring letters and digits in a name, its ends marked."""
    plain = F.concat(F.lit("^"), F.regexp_replace(F.lower(name), "[^a-z0-9]", ""), F.lit("$"))
    at = F.sequence(F.lit(1), F.char_length(plain) - 1)
    return F.array_distinct(F.transform(at, lambda i: F.substring(plain, i, F.lit(2))))


def _standard_fields() -> Column:
    """The fields of a row's file_type, with their order and what their values look like."""
    look = {field: kind for kind, fields in FIELD_VALUES.items() for field in fields}
    choices = {
        kind: F.array(*(
            F.struct(F.lit(-i).alias("order"), F.lit(f).alias("field"),
                     F.lit(look.get(f, "text")).cast("string").alias("look"))
            for i, f in enumerate(fields)))
        for kind, fields in STANDARD_FIELDS.items()
    }
    return F.when(F.col("file_type") == BUYERS, choices[BUYERS]).otherwise(choices[VISITORS])


def suggest_mapping(cells: DataFrame) -> DataFrame:
    """file_type, upload_id, column_name, field, name_support, value_support, pct_mapped.

    name_support is the share of letter pairs that the column's and the field's names have in
    common, and at least CONTAINED where the column's name has all words of the field's;
    value_support the share of the column's values that look as the field's should (half of it where
    that is plain text, or anything).  The field with the highest weighted sum is suggested, the earlier one if two are equal.
    """
    ds = ["file_type", "upload_id"]
    looks = ("email", "url", "ip", "time", "number", "text")
    look = F.when(F.trim("value") != "", _value_look(F.col("value")))
    columns = cells.select(*ds, "column_name", look.alias("look")).groupBy(*ds, "column_name").agg(
        F.count("look").alias("n"), *(F.count_if(F.col("look") == x).alias(x) for x in looks))
    pairs = columns.select("*", F.explode(_standard_fields()).alias("f"))
    own, other = _letter_pairs(F.col("column_name")), _letter_pairs(F.col("f.field"))
    named = 2.0 * F.size(F.array_intersect(own, other)) / (F.size(own) + F.size(other))
    words = F.split(F.regexp_replace(F.lower("column_name"), "[^a-z0-9]+", "_"), "_")
    contained = F.size(F.array_except(F.split("f.field", "_"), words)) == 0
    named = F.when(contained, F.greatest(named, F.lit(CONTAINED))).otherwise(named)
    fitting = F.when(F.col("f.look").isNull(), F.col("n") * 0.5)
    for x in looks:
        # Plain text fits many fields, so it says less.
        fitting = fitting.when(F.col("f.look") == x, F.col(x) * (0.5 if x == "text" else 1.0))
    valued = F.when(F.col("n") > 0, fitting / F.col("n")).otherwise(0.0)
    support = NAME_WEIGHT * F.col("name_support") + (1 - NAME_WEIGHT) * F.col("value_support")
    best = (
        pairs.withColumns({"name_support": named, "value_support": valued})
        .groupBy(*ds, "column_name")
        .agg(F.max(F.struct(support.alias("support"), F.col("f.order").alias("order"),
                            F.col("f.field").alias("field"), "name_support", "value_support")).alias("b"))
    )
    field = F.when(F.col("b.support") >= MIN_SUPPORT, F.col("b.field"))
    out = best.select(*ds, "column_name", field.alias("field"), "b.name_support", "b.value_support")
    mapped = out.groupBy(*ds).agg((100.0 * F.count("field") / F.count(F.lit(1))).alias("pct_mapped"))
    return out.join(mapped, ds)


def dataset_card_job(spark: SparkSession, base_dir: str):
    return dataset_card(read_table(spark, base_dir, "upload_log"), buyer_rows(spark, base_dir),
                        visitor_rows(spark, base_dir))

def suggest_mapping_job(spark: SparkSession, base_dir: str):
    cells = long_cells(buyer_rows(spark, base_dir), BUYERS).unionByName(
        long_cells(visitor_rows(spark, base_dir), VISITORS))
    return suggest_mapping(cells)

