"""Profiles sort and shuffle little more than what they report."""

from __future__ import annotations

from pyspark.sql import functions as F

from funnelspark.operators.profile import (
    COL,
    FEW_VALUES,
    column_traits_of,
    counts_of_cells,
    dataset_rows,
    datasets_together,
    first_cells,
    of_columns,
    traits_for_rules,
)
from funnelspark.sources.tables import long_cells


def _cells(spark):
    """Two datasets of 500 rows; column ``b`` has a value in every 100th row only."""
    rows = spark.range(1000).select(
        F.col("id").alias("row_id"), (F.col("id") % 2).alias("upload_id"),
        F.concat(F.lit("v"), "id").alias("a"),
        F.when(F.col("id") % 100 < 2, F.concat(F.lit("w"), "id")).alias("b"))
    return long_cells(rows, "visitors")


def test_first_cells_are_those_of_the_lowest_row_ids(spark):
    got = first_cells(_cells(spark), F.col("value").isNotNull(), 3, "r").filter("upload_id = 1")
    assert {(x.column_name, x.r, x.value) for x in got.collect()} == {
        ("a", 1, "v1"), ("a", 2, "v3"), ("a", 3, "v5"),
        ("b", 1, "w1"), ("b", 2, "w101"), ("b", 3, "w201")}


def test_only_values_of_chosen_columns_are_counted(spark):
    cells = _cells(spark)
    chosen = cells.filter("column_name = 'b'").select(*COL).distinct()
    counts = of_columns(counts_of_cells(cells), chosen)
    assert {x.column_name for x in counts.collect()} == {"b"}
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    # A plan names its last step first, so the choice comes before the count.
    assert plan.index("Aggregate") < plan.index("Join LeftSemi")


def test_rules_need_no_count_of_many_values(spark):
    n = F.col("id")
    rows = spark.range(3000).select(
        n.alias("row_id"), (n % 2).alias("upload_id"),
        F.concat(F.lit("v"), n).alias("many"), (n % 200 - 7.5).cast("string").alias("hundred"),
        F.element_at(F.array(*map(F.lit, ["", " ", "\u00a0", "a", ":", "\u00e9", "7"])),
                     (n % 7 + 1).cast("int")).alias("mixed"),
        F.when(n % 5 == 0, F.concat(F.lit(" +"), n, F.lit("e1 "))).alias("numbers"),
        F.when(n > 2000, "1e999").alias("infinite"), F.lit(None).cast("string").alias("nothing"))
    got = {tuple(x[c] for c in COL): x.asDict() for x in traits_for_rules(
        long_cells(rows, "visitors"), dataset_rows(rows, "visitors")).collect()}
    exact = {tuple(x[c] for c in COL): x.asDict()
             for x in column_traits_of(rows, "visitors").collect()}
    assert len(got) == len(exact) == 12
    for key, traits in exact.items():
        if traits["distinct_count"] > FEW_VALUES:
            for count in ("distinct_count", "raw_distinct"):
                # Known to be many from 256 bits, not from the values.
                assert FEW_VALUES < got[key].pop(count) <= 256 < traits.pop(count)
        assert got[key] == traits


def test_each_dataset_is_sketched_in_one_place(spark, many_tasks):
    rows = spark.range(0, 1000, 1, 4).select("id", (F.col("id") % 50).alias("upload_id"))
    placed = datasets_together(rows).withColumn("place", F.spark_partition_id())
    places = placed.groupBy("upload_id").agg(F.count_distinct("place").alias("places"), F.count("id").alias("n"))
    assert {(x.upload_id, x.places, x.n) for x in places.collect()} == {(i, 1, 20) for i in range(50)}
