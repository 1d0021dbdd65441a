"""Nearest vectors against scores of all pairs."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from funnelspark.llm import nearest


def plain_nearest(rows: list[tuple[int, list | None]], is_query, k: int) -> set[tuple]:
    usable = [
        (i, [math.floor(x * 256) for x in v])
        for i, v in rows
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = set()
    for q, a in usable:
        if is_query(q):
            scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q)
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)}
    return out


def check(spark, rows, k=5):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    got = nearest.nearest_vectors(table.withColumn("score", F.lit("clash")), F.col("vec_id") % 4 == 0, k)
    got = [tuple(r) for r in got.collect()]
    want = plain_nearest([tuple(r) for r in table.collect()], lambda q: q % 4 == 0, k)
    assert set(got) == want and len(got) == len(want)


def vectors(n: int, width: int, seed: int) -> list[tuple[int, list]]:
    pick = random.Random(seed)
    return [(i, [pick.gauss(0, 0.2) for _ in range(width)]) for i in range(n)]


def test_all_pairs_with_ties_and_odd_vectors(spark, monkeypatch):
    rows = vectors(150, 9, 1)
    rows += [(200 + i, rows[4][1]) for i in range(40)] + [(300 + i, [0.0] * 9) for i in range(8)]
    rows += [(400, None), (401, [None] * 9), (404, [math.nan] * 9), (408, [math.inf] + [0.0] * 8)]
    rows += [(None, rows[0][1]), (412, []), (416, [1.0]), (420, [9e4] * 9)]
    check(spark, rows)
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 16)
    check(spark, rows, 3)


def test_few_candidates(spark):
    check(spark, vectors(3, 4, 2))
    check(spark, vectors(1, 4, 2))
    check(spark, [])


def test_negative_scores_only(spark):
    check(spark, [(i, [1.0 if i % 4 else -1.0, 0.1 * (i % 7)]) for i in range(60)])


def test_large_components_stay_exact():
    import numpy as np

    a = np.array([[2**31 - 1, 2**31 - 2, 3]])
    assert nearest.partial_scores(a, a, 2).sum() == sum(int(x) ** 2 for x in a[0])


def test_stored_embeddings(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding").collect()]
    got = {tuple(r) for r in nearest.nearest_vectors_job(spark, sf001).collect()}
    assert got == plain_nearest(rows, lambda q: q % 50 == 0, 5)
