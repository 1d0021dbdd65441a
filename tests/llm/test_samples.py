"""Bounded samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import functions as F

from funnelspark.llm.samples import labelled_sample


def test_lowest_hashes_of_each_label_are_taken(spark):
    docs = spark.range(30_000).selectExpr("id", "concat('t', id) AS text")
    labels = docs.selectExpr("id", "IF(id % 100 = 0, 'rare', 'common') AS label").union(docs.selectExpr("id", "NULL").limit(9))
    labels = labels.union(labels)
    want = set()
    for kind in ("rare", "common"):
        keys = labels.filter(f"label = '{kind}'").select("id").distinct()
        lowest = keys.orderBy(F.xxhash64(F.concat(F.col("id").cast("string"), F.lit("a")))).limit(500)
        want |= {(f"t{r.id}", kind) for r in lowest.collect()}
    got = [tuple(r) for r in labelled_sample(docs, labels, "id", "label", "text", 500, "a").collect()]
    assert set(got) == want and len(got) == len(want) == 800
    assert labelled_sample(docs, labels.limit(0), "id", "label", "text", 5).count() == 0
