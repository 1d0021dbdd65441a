"""Dataset profiling and column discovery.

Every profile starts from one value-level aggregation: the cells of all export columns
of all datasets are unpivoted and counted per (dataset, column, value), keeping the
first row_id of each value.  That table is far smaller than the rows (repeated values
collapse map-side) and answers distinct counts, first values, numeric tests, amount
tests and value frequencies.  Parsing work (amounts, timestamps, numeric tests) is done
once per distinct value instead of once per cell.

Only per-dataset results (one row per column or role) leave these jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.functions.amounts import with_amount
from funnelspark.functions.ranking import top_k, weighted_quantiles
from funnelspark.functions.text import (
    DECIMAL_WITH_EXPONENT_RE,
    finite_double,
    is_missing,
    looks_like_id_column,
    looks_like_url_column,
    plain_decimal,
    strip_ws,
)
from funnelspark.functions.timestamps import sql_timestamp, with_timestamp
from funnelspark.session import checkpoint_dir
from funnelspark.sources.tables import (
    BUYERS,
    VISITORS,
    buyer_rows,
    export_columns,
    long_cells,
    visitor_rows,
)

DS = ["file_type", "upload_id"]
COL = [*DS, "column_name", "position"]


def counts_of_cells(cells: DataFrame) -> DataFrame:
    """Per (dataset, column, value): n rows and rid, the first row_id holding it."""
    return cells.groupBy(*COL, "value").agg(
        F.count(F.lit(1)).alias("n"), F.min("row_id").alias("rid")
    )


def value_counts(df: DataFrame, file_type: str) -> DataFrame:
    return counts_of_cells(long_cells(df, file_type))


def dataset_rows(df: DataFrame, file_type: str) -> DataFrame:
    return df.groupBy("upload_id").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(file_type).alias("file_type"), "upload_id", "rows"
    )


def near_start(cells: DataFrame, facts: DataFrame) -> DataFrame:
    """The cells of each column up to the row_id ``last``, with the column's ``facts`` as a struct.

    ``facts`` has DS, position, ``last`` and further columns.  Each dataset's facts travel as one short
    row, so the cells stay where they are.  Most rows lie beyond all of their dataset's columns' ends,
    which is tested first.
    """
    known = F.struct("position", F.struct(*[c for c in facts.columns if c not in COL]))
    datasets = facts.groupBy(*DS).agg(
        F.map_from_entries(F.collect_list(known)).alias("__facts"), F.max("last").alias("__end"))
    row = F.col("row_id")
    near = cells.join(F.broadcast(datasets), DS).filter(row.isNull() | (row <= F.col("__end")))
    near = near.withColumn("facts", F.col("__facts")[F.col("position")]).drop("__facts", "__end")
    return near.filter(row.isNull() | (row <= F.col("facts.last")))


def of_columns(cells: DataFrame, columns: DataFrame) -> DataFrame:
    """The cells or value counts of the given columns.

    Spark tests the cells before it counts them, so other columns' values are never shuffled.
    """
    chosen = columns.groupBy(*DS).agg(F.collect_set("position").alias("__positions"))
    c, d = cells.alias("c"), F.broadcast(chosen).alias("d")
    same = [F.col(f"c.{k}") == F.col(f"d.{k}") for k in DS]
    return c.join(d, [*same, F.array_contains("d.__positions", F.col("c.position"))], "left_semi")


def first_cells(cells: DataFrame, keep: Column, k: int, rank_col: str) -> DataFrame:
    """The first ``k`` cells of each column, by row_id, among those that ``keep`` admits.

    Cells are dealt into 2k parts.  The k-th smallest of the parts' lowest row_ids has at least k cells
    up to it, and hardly more, so only these are sorted.
    """
    kept = cells.filter(keep)
    part = F.pmod(F.xxhash64("row_id"), F.lit(2 * k)).alias("part")
    lows = kept.groupBy(*DS, "position", part).agg(
        F.min("row_id").alias("low"), F.max("row_id").alias("high"))
    kth = F.get(F.sort_array(F.collect_list("low")), F.lit(k - 1))
    last = lows.groupBy(*DS, "position").agg(F.coalesce(kth, F.max("high")).alias("last"))
    return top_k(near_start(kept, last).drop("facts"), COL, ["row_id"], k, rank_col)


def first_values(cells: DataFrame, lows: DataFrame) -> DataFrame:
    """first_value and first_present_value of each column.

    ``lows`` has each column's lowest row_id, ``first``, and ``present``, the lowest one with a value.
    """
    present = ~is_missing(F.col("value"))
    row = F.col("row_id")
    ends = row.isNull() | (row == F.col("facts.first")) | (row == F.col("facts.present"))
    cell = F.struct("row_id", "value")
    facts = lows.select(*COL, "first", "present", F.greatest("first", "present").alias("last"))
    return near_start(cells, facts).filter(ends).groupBy(*COL).agg(
        F.min(cell).alias("f"), F.min(F.when(present, cell)).alias("p")).select(
        *COL, F.col("f.value").alias("first_value"), F.col("p.value").alias("first_present_value"))


def traits_from_values(values: DataFrame, rows: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    """Column traits from value counts: distinct counts, first values, URL and ID flags.

    With ``cells``, first values are looked up there, so that the values aren't counted again for them.
    The traits, one row per column, are kept as files, as most jobs read them several times.
    """
    v = F.col("value")
    present = ~is_missing(v)
    numeric = finite_double(strip_ws(v), DECIMAL_WITH_EXPONENT_RE).isNotNull()
    agg = values.groupBy(*COL).agg(
        F.count_if(present).alias("distinct_count"),
        F.count_if(v.isNotNull()).alias("raw_distinct"),
        F.coalesce(F.sum(F.when(~present, F.col("n"))), F.lit(0)).alias("null_count"),
        F.count_if(present & ~numeric).alias("__non_numeric"),
        F.min("rid").alias("first"),
        F.min(F.when(present, F.col("rid"))).alias("present"),
    )
    out = agg.select(
        *COL,
        "distinct_count",
        "raw_distinct",
        F.col("null_count").cast("bigint").alias("null_count"),
        ((F.col("distinct_count") > 0) & (F.col("__non_numeric") == 0)).alias("is_numeric"),
        "first", "present",
    )
    checkpoint_dir(values.sparkSession)
    out = out.checkpoint()
    return _described(
        out, values.withColumnRenamed("rid", "row_id") if cells is None else cells, rows).checkpoint()


def _described(facts: DataFrame, cells: DataFrame, rows: DataFrame) -> DataFrame:
    """``facts`` of columns with their first values, URL and ID flags, and their dataset's rows."""
    out = facts.drop("first", "present").join(first_values(cells, facts), COL).withColumn(
        "is_url", looks_like_url_column(F.col("column_name"), F.col("first_value"))
    ).withColumn("is_id", looks_like_id_column(F.col("column_name"), F.col("first_value")))
    return out.join(rows, DS)


# No rule that chooses columns tells apart numbers of values above this.
FEW_VALUES = 100
BITMAP_WORDS = 4


def traits_for_rules(cells: DataFrame, rows: DataFrame) -> DataFrame:
    """Column traits whose distinct counts are exact up to FEW_VALUES, and above it only known to be so.

    Every value sets one of 256 bits of its column, so a column has at least as many values as bits.
    Only where these are few are the values themselves counted: no others are shuffled.
    """
    v = F.col("value")
    present = ~is_missing(v)
    # Most text is seen not to be a number by its first character.
    worded = (v >= F.lit(":")) & (v < F.lit("\x7f"))
    numeric = ~worded & finite_double(strip_ws(v), DECIMAL_WITH_EXPONENT_RE).isNotNull()
    bit = F.when(F.col("present"), F.xxhash64("value"))
    tested = cells.select(*COL, "row_id", "value", present.alias("present")).select(
        *COL, "row_id", "present", bit.alias("bit"), (F.col("present") & ~numeric).alias("text"))
    words = [F.bit_or(F.when(F.col("bit").bitwiseAND(F.lit(BITMAP_WORDS - 1)) == w, F.expr(
        "shiftleft(1L, int(shiftrightunsigned(bit, 58)))"))) for w in range(BITMAP_WORDS)]
    agg = tested.groupBy(*COL).agg(
        F.count_if(~F.col("present")).alias("null_count"),
        F.count_if("text").alias("__text"),
        F.min("row_id").alias("first"),
        F.min(F.when(F.col("present"), F.col("row_id"))).alias("present"),
        *(w.alias(f"__w{i}") for i, w in enumerate(words)),
    )
    bits = sum((F.coalesce(F.bit_count(f"__w{i}"), F.lit(0)) for i in range(BITMAP_WORDS)), F.lit(0))
    checkpoint_dir(cells.sparkSession)
    facts = agg.select(
        *COL, bits.cast("bigint").alias("bits"), "null_count",
        ((bits > 0) & (F.col("__text") == 0)).alias("is_numeric"), "first", "present",
    ).checkpoint()
    few = of_columns(counts_of_cells(cells), facts.filter(F.col("bits") <= FEW_VALUES))
    counted = few.groupBy(*COL).agg(F.count_if(present).alias("distinct_count"),
                                    F.count_if(v.isNotNull()).alias("raw_distinct"))
    exact = [F.coalesce(c, "bits").alias(c) for c in ("distinct_count", "raw_distinct")]
    others = ["null_count", "is_numeric", "first_value", "first_present_value", "is_url", "is_id", "rows"]
    return _described(facts, cells, rows).join(counted, COL, "left").select(
        *COL, *exact, *others).checkpoint()


def column_traits_of(df: DataFrame, file_type: str) -> DataFrame:
    """Traits of every export column of every dataset of one table."""
    return traits_from_values(value_counts(df, file_type), dataset_rows(df, file_type),
                              long_cells(df, file_type))


def _both(spark: SparkSession, base_dir: str, fn) -> DataFrame:
    return fn(buyer_rows(spark, base_dir), BUYERS).unionByName(
        fn(visitor_rows(spark, base_dir), VISITORS)
    )


def column_traits(traits: DataFrame) -> DataFrame:
    return traits.select(*COL, "distinct_count", "first_value", "is_url", "is_id")


def datasets_together(df: DataFrame) -> DataFrame:
    """The rows, with each dataset's in one place.

    Rows are dealt by a hash, which no later grouping uses, so Spark may still split large datasets.
    """
    return df.withColumn("__dataset", F.xxhash64("upload_id")).hint("rebalance", "__dataset").drop(
        "__dataset")


def approx_column_traits_of(df: DataFrame, file_type: str, rsd: float = 0.01) -> DataFrame:
    """Column traits with a sketch-based distinct count.

    Datasets are brought together first, or every task would make a sketch for each column of every dataset.
    """
    cells = long_cells(df, file_type)
    v = F.col("value")
    agg = long_cells(datasets_together(df), file_type).groupBy(*COL).agg(
        F.approx_count_distinct(F.when(~is_missing(v), v), rsd).alias("distinct_count"),
        F.min("row_id").alias("first"),
        F.min(F.when(~is_missing(v), F.col("row_id"))).alias("present"),
    )
    checkpoint_dir(df.sparkSession)
    agg = agg.checkpoint()
    out = agg.select(*COL, "distinct_count").join(
        first_values(cells, agg).drop("first_present_value"), COL)
    return out.withColumn(
        "is_url", looks_like_url_column(F.col("column_name"), F.col("first_value"))
    ).withColumn("is_id", looks_like_id_column(F.col("column_name"), F.col("first_value")))


# Role -> ordered aliases of the two-pass rule (the standard configuration).
DEFAULT_ROLES = {
    "identity": ["email", "user_id", "visitor_id", "uuid"],
    "date": ["date", "timestamp", "created_at", "order_date", "visit_date"],
    "revenue": ["revenue", "amount", "total", "price", "order_value", "net_worth", "income",
                "company_revenue", "value"],
    "channel": ["source", "utm_source", "traffic_source", "referrer", "channel", "medium"],
    "age": ["age_range", "age", "age_group"],
}


def alias_candidates(traits: DataFrame, aliases: Sequence[str],
                     pass1_ok: Column | None = None, pass2_ok: Column | None = None,
                     cardinality_guard: bool = True) -> DataFrame:
    """Columns that each alias would pick by exact name (pass 1) or by substring (pass 2).

    Aliases are attached to every trait row with ``explode`` (no join).  Output: the
    dataset keys, alias, alias_rank, pass, position, column_name.
    """
    alias_arr = F.array(*[F.struct(F.lit(a).alias("alias"), F.lit(i).alias("alias_rank"))
                          for i, a in enumerate(aliases)])
    x = traits.select("*", F.explode(alias_arr).alias("__a")).select(
        "*", "__a.alias", "__a.alias_rank"
    ).drop("__a")
    name = F.lower(F.col("column_name"))
    pass1 = name == F.col("alias")
    pass2 = F.contains(name, F.col("alias"))
    if cardinality_guard:
        limit = F.least(F.col("rows") / 2.0, F.lit(100.0))
        pass2 = pass2 & (F.col("distinct_count") <= limit)
    if pass1_ok is not None:
        pass1 = pass1 & pass1_ok
    if pass2_ok is not None:
        pass2 = pass2 & pass2_ok
    return x.select(
        *[c for c in traits.columns if c in ("file_type", "upload_id")], "alias", "alias_rank",
        F.when(pass1, F.lit(1)).when(pass2, F.lit(2)).alias("pass"), "position", "column_name",
    ).filter(F.col("pass").isNotNull())


def pick_by_aliases(traits: DataFrame, aliases: Sequence[str]) -> DataFrame:
    """Per dataset and alias, the column that the two-pass rule picks for it alone."""
    keys = [c for c in traits.columns if c in ("file_type", "upload_id")]
    cands = alias_candidates(traits, aliases, ~F.col("is_url"), ~F.col("is_url"))
    return (
        cands.groupBy(*keys, "alias", "alias_rank")
        .agg(F.min(F.struct("pass", "position", "column_name")).alias("b"))
        .select(*keys, "alias", "alias_rank", F.col("b.pass").alias("pass"),
                F.col("b.column_name").alias("column_name"))
    )


def resolve_roles(traits: DataFrame, roles: dict[str, list[str]] | None = None) -> DataFrame:
    """file_type, upload_id, role, column_name, pass, alias (nulls when no column fits).

    Every (role, alias) pair is attached to every column with one ``explode`` and all
    roles are decided in a single aggregation per (dataset, role).
    """
    roles = roles or DEFAULT_ROLES
    pairs = F.array(*[F.struct(F.lit(role).alias("role"), F.lit(a).alias("alias"),
                               F.lit(i).alias("alias_rank"))
                      for role, aliases in roles.items() for i, a in enumerate(aliases)])
    x = traits.select(*COL, "distinct_count", "rows", "is_url", F.explode(pairs).alias("p"))
    name = F.lower(F.col("column_name"))
    alias = F.col("p.alias")
    guard = F.col("distinct_count") <= F.least(F.col("rows") / 2.0, F.lit(100.0))
    pass_no = (F.when(~F.col("is_url") & (name == alias), F.lit(1))
               .when(~F.col("is_url") & F.contains(name, alias) & guard, F.lit(2)))
    cands = x.select(*DS, F.col("p.role").alias("role"), pass_no.alias("pass"),
                     F.col("p.alias_rank").alias("alias_rank"), "position", "column_name",
                     alias.alias("alias")).filter(F.col("pass").isNotNull())
    picks = cands.groupBy(*DS, "role").agg(
        F.min(F.struct("pass", "alias_rank", "position", "column_name", "alias")).alias("b")
    ).select(*DS, "role", F.col("b.column_name").alias("column_name"),
             F.col("b.pass").alias("pass"), F.col("b.alias").alias("alias"))
    datasets = traits.select(*DS).distinct().select(
        *DS, F.explode(F.array(*[F.lit(r) for r in roles])).alias("role")
    )
    return datasets.join(picks, [*DS, "role"], "left").select(
        *DS, "role", "column_name", F.col("pass").cast("int").alias("pass"), "alias"
    )


DATE_NAME_HINTS = ["date", "time", "created", "updated"]


def _date_named(name: Column) -> Column:
    low = F.lower(name)
    out = F.lit(False)
    for hint in DATE_NAME_HINTS:
        out = out | F.contains(low, F.lit(hint))
    return out


def _first_by_position(df: DataFrame, cond: Column, out: str) -> DataFrame:
    return df.filter(cond).groupBy(*DS).agg(
        F.min(F.struct("position", "column_name")).alias("b")
    ).select(*DS, F.col("b.column_name").alias(out))


def fallback_columns(values: DataFrame, traits: DataFrame) -> DataFrame:
    """First usable numeric, date and category column of each dataset.

    Amounts are parsed only for the distinct values of candidate columns (not URL, ID
    or date-named), so the expensive text grammar runs on a fraction of the cells.
    """
    numeric_ok = ~F.col("is_url") & ~F.col("is_id") & ~_date_named(F.col("column_name"))
    candidates = traits.filter(numeric_ok).select(*COL)
    counted = with_amount(of_columns(values, candidates).select(*COL, "value", "n"),
                          "value", "amount")
    positive = counted.groupBy(*COL).agg(
        F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("n"))), F.lit(0)).alias("pos_rows")
    )
    t = traits.join(positive, COL, "left")
    t = with_timestamp(t, "first_present_value", "__first_ts")
    numeric = numeric_ok & (F.coalesce(F.col("pos_rows"), F.lit(0)) > 0.1 * F.col("rows"))
    dated = _date_named(F.col("column_name")) & F.col("__first_ts").isNotNull()
    category = ~F.col("is_url") & F.col("distinct_count").between(3, 49)
    picks = t.groupBy(*DS).agg(
        F.min(F.when(numeric, F.struct("position", "column_name"))).alias("n"),
        F.min(F.when(dated, F.struct("position", "column_name"))).alias("d"),
        F.min(F.when(category, F.struct("position", "column_name"))).alias("c"),
    )
    return picks.select(*DS, F.col("n.column_name").alias("numeric_column"),
                        F.col("d.column_name").alias("date_column"),
                        F.col("c.column_name").alias("category_column"))


CHANNEL_ALIASES = ["source", "utm_source", "traffic_source", "referrer", "channel", "medium",
                   "utm_medium", "acquisition_channel"]
CAMPAIGN_ALIASES = ["campaign", "utm_campaign", "campaign_name", "adset", "ad_campaign",
                    "marketing_campaign", "promo", "promotion", "campaign_id", "eventtype"]
URL_TAINT_SAMPLE = 10


def url_taint(cells: DataFrame) -> DataFrame:
    """Per column: whether one of its first 10 non-null values (by row) looks like a URL."""
    firsts = first_cells(cells, F.col("value").isNotNull(), URL_TAINT_SAMPLE, "__r")
    low = F.lower(F.col("value"))
    hit = F.contains(low, F.lit("http")) | F.contains(low, F.lit("www")) | F.contains(
        low, F.lit(".com/"))
    return firsts.groupBy(*COL).agg(F.max(hit).alias("tainted"))


def _best(cands: DataFrame, out: str) -> DataFrame:
    return cands.groupBy(*DS).agg(
        F.min(F.struct("pass", "alias_rank", "position", "column_name")).alias("b")
    ).select(*DS, F.col("b.column_name").alias(out))


def detect_channel_campaign(cells: DataFrame, traits: DataFrame) -> DataFrame:
    """file_type, upload_id, channel_column, campaign_column."""
    checkpoint_dir(cells.sparkSession)
    t = traits.join(url_taint(cells), COL, "left").withColumn(
        "tainted", F.coalesce("tainted", F.lit(False))
    ).checkpoint()
    clean = ~F.col("is_id") & ~F.col("tainted")
    ch = alias_candidates(t, CHANNEL_ALIASES, ~F.col("is_id"), clean, cardinality_guard=False)
    ch_pick = _best(ch, "__ch12")
    ch3 = _first_by_position(t.filter(clean & F.col("raw_distinct").between(3, 49)),
                             F.lit(True), "__ch3")
    camp = alias_candidates(t, CAMPAIGN_ALIASES, cardinality_guard=False)
    camp_pick = _best(camp, "__ca12")
    datasets = t.select(*DS).distinct()
    out = datasets.join(ch_pick, DS, "left").join(ch3, DS, "left").withColumn(
        "channel_column", F.coalesce("__ch12", "__ch3")
    )
    ca3_cands = t.join(out.select(*DS, "channel_column"), DS).filter(
        F.col("raw_distinct").between(3, 99)
        & (F.col("channel_column").isNull() | (F.col("column_name") != F.col("channel_column")))
    )
    ca3 = _first_by_position(ca3_cands, F.lit(True), "__ca3")
    out = out.join(camp_pick, DS, "left").join(ca3, DS, "left")
    return out.select(*DS, "channel_column",
                      F.coalesce("__ca12", "__ca3").alias("campaign_column"))


REVENUE_NAME_HINTS = ["revenue", "amount", "total", "price", "order_value", "purchase_amount",
                      "transaction_amount", "sale_amount", "order_total", "cart_value"]


def has_revenue_direct(df: DataFrame, file_type: str) -> DataFrame:
    """file_type, upload_id, has_revenue, revenue_column of one table, in one aggregation.

    Candidate columns are chosen from the schema by name; each is tested with one
    ``count_if`` per dataset, so the check costs a single narrow scan and a tiny shuffle.
    """
    cands = [c for c in export_columns(df)
             if any(h in c.lower() for h in REVENUE_NAME_HINTS)]
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(plain_decimal(F.col(c)) > 0).alias(f"__p{i}") for i, c in enumerate(cands)
    ]
    agg = df.groupBy("upload_id").agg(*aggs)
    choice = F.lit(None).cast("string")
    for i, c in reversed(list(enumerate(cands))):
        choice = F.when(F.col(f"__p{i}") > 0.1 * F.col("__rows"), F.lit(c)).otherwise(choice)
    return agg.select(F.lit(file_type).alias("file_type"), "upload_id",
                      choice.isNotNull().alias("has_revenue"), choice.alias("revenue_column"))


PROFILE_NUMERIC_COLUMNS = 10
PROFILE_TEXT_COLUMNS = 10
CATEGORICAL_MAX_DISTINCT = 50
TOP_VALUES = 5
SUMMARY_COLUMNS = 20
SUMMARY_SAMPLES = 3


def _nth_of_kind(traits: DataFrame, cond: Column, limit: int) -> DataFrame:
    return top_k(traits.filter(cond), DS, ["position"], limit, "__nth").drop("__nth")


def profile_numeric(
    values: DataFrame, traits: DataFrame, columns: int = PROFILE_NUMERIC_COLUMNS
) -> DataFrame:
    """Min, max, mean, exact median and sum of the first numeric columns per dataset."""
    cols = _nth_of_kind(traits, F.col("is_numeric"), columns).select(*COL)
    nums = of_columns(values, cols).filter(~is_missing(F.col("value"))).select(
        *COL, strip_ws(F.col("value")).try_cast("double").alias("x"), "n"
    )
    checkpoint_dir(values.sparkSession)
    weighted = nums.groupBy(*COL, "x").agg(F.sum("n").alias("n")).checkpoint()
    stats = weighted.groupBy(*COL).agg(
        F.min("x").alias("min_value"), F.max("x").alias("max_value"),
        (F.sum(F.col("x") * F.col("n")) / F.sum("n")).alias("mean_value"),
        F.sum(F.col("x") * F.col("n")).alias("sum_value"),
    )
    med = weighted_quantiles(weighted, COL, "x", "n", {"median_value": 0.5})
    return stats.join(med.drop("n"), COL).select(
        *DS, "column_name", "min_value", "max_value", "mean_value", "median_value", "sum_value"
    )


def profile_categorical(
    values: DataFrame, traits: DataFrame, columns: int = PROFILE_TEXT_COLUMNS, top: int = TOP_VALUES
) -> DataFrame:
    """Distinct count and top values of low-cardinality text columns among the first ones."""
    text_cols = _nth_of_kind(traits, ~F.col("is_numeric"), columns).filter(
        F.col("distinct_count") < CATEGORICAL_MAX_DISTINCT
    ).select(*COL, "distinct_count")
    present = of_columns(values, text_cols).filter(
        ~is_missing(F.col("value"))
    )
    first = top_k(present, COL, [F.col("n").desc(), F.col("value").asc()], top, "__r")
    tops = first.groupBy(*COL).agg(
        F.sort_array(F.collect_list(F.struct("__r", "value", "n"))).alias("t")
    )
    return text_cols.join(tops, COL, "left").select(
        *DS, "column_name", "distinct_count",
        F.coalesce(F.transform("t", lambda e: e["value"]), F.array().cast("array<string>"))
        .alias("top_values"),
        F.coalesce(F.transform("t", lambda e: e["n"]), F.array().cast("array<bigint>"))
        .alias("top_counts"),
    )


def column_summaries(cells: DataFrame, traits: DataFrame) -> DataFrame:
    """Kind, distinct and missing counts and 3 samples of the first 20 columns."""
    cols = traits.filter(F.col("position") <= SUMMARY_COLUMNS)
    present = (F.col("position") <= SUMMARY_COLUMNS) & ~is_missing(F.col("value"))
    firsts = first_cells(cells, present, SUMMARY_SAMPLES, "__r")
    samples = firsts.groupBy(*COL).agg(
        F.sort_array(F.collect_list(F.struct("row_id", "value"))).alias("s")
    )
    return cols.join(samples, COL, "left").select(
        *DS, "column_name", F.col("position").cast("int").alias("position"),
        F.when(F.col("is_numeric"), F.lit("numeric")).otherwise(F.lit("text")).alias("kind"),
        "distinct_count", "null_count",
        F.coalesce(F.transform("s", lambda e: e["value"]), F.array().cast("array<string>"))
        .alias("samples"),
    )


def profile_dates(buyers: DataFrame, visitors: DataFrame) -> DataFrame:
    """Earliest and latest time of each date column of each dataset."""
    parts = [
        with_timestamp(buyers.select("upload_id", "order_date"), "order_date").select(
            F.lit(BUYERS).alias("file_type"), "upload_id",
            F.lit("order_date").alias("column_name"), "ts"),
        with_timestamp(visitors.select("upload_id", "visit_date"), "visit_date").select(
            F.lit(VISITORS).alias("file_type"), "upload_id",
            F.lit("visit_date").alias("column_name"), "ts"),
        visitors.select(F.lit(VISITORS).alias("file_type"), "upload_id",
                        F.lit("loaded_at").alias("column_name"),
                        F.col("loaded_at").cast("timestamp").alias("ts")),
    ]
    times = parts[0].unionByName(parts[1]).unionByName(parts[2]).filter(F.col("ts").isNotNull())
    return times.groupBy(*DS, "column_name").agg(
        F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"),
        F.count(F.lit(1)).alias("n_times"),
    )


def profile_tables(spark: SparkSession, base_dir: str, for_rules: bool = False):
    """(cells, values, traits) over both buyers and visitors datasets.

    The traits have exact distinct counts or, ``for_rules``, those of :func:`traits_for_rules`.
    """
    b, v = buyer_rows(spark, base_dir), visitor_rows(spark, base_dir)
    cells = long_cells(b, BUYERS).unionByName(long_cells(v, VISITORS))
    values = counts_of_cells(cells)
    rows = dataset_rows(b, BUYERS).unionByName(dataset_rows(v, VISITORS))
    traits = traits_for_rules(cells, rows) if for_rules else traits_from_values(values, rows, cells)
    return cells, values, traits


def column_traits_job(spark: SparkSession, base_dir: str):
    return column_traits(profile_tables(spark, base_dir)[2])


def approx_column_traits_job(spark: SparkSession, base_dir: str):
    return _both(spark, base_dir, approx_column_traits_of)


def resolve_roles_job(spark: SparkSession, base_dir: str, roles=None):
    return resolve_roles(profile_tables(spark, base_dir, for_rules=True)[2], roles)


def fallback_columns_job(spark: SparkSession, base_dir: str):
    _, values, traits = profile_tables(spark, base_dir, for_rules=True)
    return fallback_columns(values, traits)


def detect_channel_campaign_job(spark: SparkSession, base_dir: str):
    cells, _, traits = profile_tables(spark, base_dir, for_rules=True)
    return detect_channel_campaign(cells, traits)


def has_revenue_job(spark: SparkSession, base_dir: str):
    return _both(spark, base_dir, has_revenue_direct)


def profile_numeric_job(spark: SparkSession, base_dir: str):
    _, values, traits = profile_tables(spark, base_dir, for_rules=True)
    return profile_numeric(values, traits)


def profile_categorical_job(spark: SparkSession, base_dir: str):
    _, values, traits = profile_tables(spark, base_dir, for_rules=True)
    return profile_categorical(values, traits)


def column_summaries_job(spark: SparkSession, base_dir: str):
    cells, _, traits = profile_tables(spark, base_dir)
    return column_summaries(cells, traits)


def profile_dates_job(spark: SparkSession, base_dir: str):
    return profile_dates(buyer_rows(spark, base_dir), visitor_rows(spark, base_dir))




# Reference SQL (DuckDB) used by the tests as an independent second implementation.
PROFILE_DATES_SQL = f"""SELECT file_type, upload_id, column_name, min(ts) AS min_ts, max(ts) AS max_ts,
  CAST(count(*) AS BIGINT) AS n_times FROM (
  SELECT 'buyers' AS file_type, upload_id, 'order_date' AS column_name,
    {sql_timestamp('order_date')} AS ts FROM buyer_rows
  UNION ALL SELECT 'visitors', upload_id, 'visit_date', {sql_timestamp('visit_date')}
    FROM visitor_rows
  UNION ALL SELECT 'visitors', upload_id, 'loaded_at', loaded_at FROM visitor_rows)
WHERE ts IS NOT NULL GROUP BY ALL"""

_PLAIN_POSITIVE = ("(regexp_full_match(regexp_replace(revenue, '^\\s+|\\s+$', '', 'g'), "
                   "'^[+-]?[0-9]+(\\.[0-9]+)?$') AND TRY_CAST(regexp_replace(revenue, "
                   "'^\\s+|\\s+$', '', 'g') AS DOUBLE) > 0)")
HAS_REVENUE_SQL = f"""SELECT 'buyers' AS file_type, upload_id,
  count(*) FILTER (WHERE {_PLAIN_POSITIVE}) > 0.1 * count(*) AS has_revenue,
  CASE WHEN count(*) FILTER (WHERE {_PLAIN_POSITIVE}) > 0.1 * count(*) THEN 'revenue' END
    AS revenue_column
FROM buyer_rows GROUP BY upload_id
UNION ALL SELECT DISTINCT 'visitors', upload_id, false, CAST(NULL AS VARCHAR) FROM visitor_rows"""
