"""Skew-safe ranking helpers against brute force on data with one dominant group."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from funnelspark.functions.ranking import (
    exact_quantiles,
    most_frequent,
    number_all,
    ranked_counts,
    top_k,
)
from funnelspark.operators.timeseries import conversion_trend


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    rows = [(1 if i % 3 else rng.randint(2, 40), rng.randint(-50, 50) / 4.0, f"v{rng.randint(0, 30)}",
             i) for i in range(6000)]
    rows += [(99, None, None, 10_000 + i) for i in range(5)]
    return spark.createDataFrame(rows, "g int, x double, label string, id int").repartition(13)


def test_number_all_matches_brute_force(skewed):
    got = {(r.g, r.id): r.rank for r in number_all(skewed, ["g"], ["id"], "rank").collect()}
    expect = {}
    for g, ids in skewed.groupBy("g").agg(F.sort_array(F.collect_list("id")).alias("ids")).collect():
        for pos, i in enumerate(ids, start=1):
            expect[(g, i)] = pos
    assert got == expect


def test_top_k_keeps_first_ranks(skewed):
    got = top_k(skewed, ["g"], [F.col("id").desc()], 3).filter("g = 1").collect()
    assert [r.rank for r in sorted(got, key=lambda r: r.rank)] == [1, 2, 3]
    assert len(got) == 3


def test_exact_quantiles_match_linear_interpolation(skewed):
    got = {r.g: (r.n, r.q1, r.median, r.q3) for r in
           exact_quantiles(skewed, ["g"], "x", {"q1": 0.25, "median": 0.5, "q3": 0.75}).collect()}
    pdf = skewed.toPandas().dropna(subset=["x"])
    for g, part in pdf.groupby("g"):
        want = np.percentile(part["x"], [25, 50, 75], method="linear")
        assert got[g][0] == len(part)
        assert got[g][1:] == pytest.approx(tuple(want))
    assert 99 not in got


def test_ranked_counts_and_mode_break_ties_by_value(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, "b"), (1, "a"), (1, "c"), (1, None)],
                               "g int, v string")
    got = [(r.v, r["count"], r.rank) for r in ranked_counts(df, ["g"], "v").orderBy("rank").collect()]
    assert got == [("a", 2, 1), ("b", 2, 2), ("c", 1, 3)]
    assert most_frequent(df, ["g"], "v", "top").collect()[0].top == "a"


def test_results_do_not_depend_on_partitioning(skewed):
    a = {(r.g, r.id, r.rank) for r in number_all(skewed.coalesce(1), ["g"], ["id"]).collect()}
    b = {(r.g, r.id, r.rank) for r in number_all(skewed.repartition(29), ["g"], ["id"]).collect()}
    assert a == b


def test_numbering_of_many_rows_with_another_column_in_use(spark):
    rows = spark.range(400_000).selectExpr(
        "id % 3 as g", "hash(id) as label", "xxhash64(id) as at", "repeat('x', int(id % 50)) as more"
    )
    window = Window.partitionBy("g").orderBy("at")
    both = number_all(rows, ["g"], ["at"], "rank").withColumn("want", F.row_number().over(window))
    wrong = both.filter("rank <> want").select(F.count("label"), F.max("more")).first()
    assert wrong[0] == 0 and both.count() == 400_000


def test_trend_keeps_every_bucket(spark):
    rows = spark.range(200_000).selectExpr(
        "id % 2 as upload_id", "'hour' as grain", "timestamp_seconds(id) as bucket", "id % 7 as conversions"
    )
    assert {r.n_buckets for r in conversion_trend(rows).collect()} == {100_000}
