"""Vector codes against a plain version that compares every part with every entry."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from funnelspark.llm import vector_codes

SCHEMA = "vec_id long, embedding array<double>, label int"


def plain_codes(rows, parts=8, entries=16, rounds=6, scale=4096):
    """(vec_id, code, error, label error) of the usable rows, and the digest of the codebooks."""
    kept = sorted(
        (i, [math.floor(scale * x) for x in v], label)
        for i, v, label in rows
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    )
    width = max((len(v) for _, v, _ in kept), default=0)
    cuts = [width * p // parts for p in range(parts + 1)]
    cut = [[(v + [0] * width)[a:b] for a, b in zip(cuts, cuts[1:])] for _, v, _ in kept]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def nearest(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            members = defaultdict(list)
            for c in cut:
                members[nearest(p, c[p])[1]].append(c[p])
            for i, found in members.items():
                books[p][i] = [sum(x) // len(found) for x in zip(*found)]
    found = [[nearest(p, x) for p, x in enumerate(c)] for c in cut]
    errors = [sum(d for d, _ in f) for f in found]
    totals = defaultdict(int)
    for (_, _, label), error in zip(kept, errors):
        totals[label] += error
    text = ",".join(str(x) for book in books for e in book for x in e)
    digest = hashlib.sha256(text.encode()).hexdigest()
    return sorted(
        (i, "".join(f"{e:02x}" for _, e in f), error, totals[label], digest)
        for (i, _, label), f, error in zip(kept, found, errors)
    )


def table(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return frame.withColumn("code", F.lit("clash")).withColumn("id", F.lit(0))


def job(spark, rows, tmp_path):
    table(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    return sorted(tuple(r) for r in vector_codes.vector_codes_job(spark, str(tmp_path)).collect())


def vectors(n, width, seed):
    pick = random.Random(seed)
    return [(i, [pick.gauss(0, 0.2) for _ in range(width)], pick.choice([None, 1, 2])) for i in range(n)]


def test_all_vectors_with_ties_and_odd_rows(spark, tmp_path):
    rows = vectors(120, 19, 1)
    rows += [(200 + i, rows[3][1], 1) for i in range(40)] + [(300 + i, [0.0] * 19, None) for i in range(5)]
    rows += [(400, None, 1), (401, [None] * 19, 1), (402, [math.nan] * 19, 2), (403, [math.inf], 2)]
    rows += [(404, [], 1), (405, [1.0], 7), (None, rows[0][1], 1), (5, rows[5][1], rows[5][2])]
    assert job(spark, rows, tmp_path) == plain_codes(rows)


def test_fewer_vectors_than_entries(spark, tmp_path):
    rows = vectors(3, 8, 2)
    assert job(spark, rows, tmp_path) == plain_codes(rows)


def test_empty_table(spark, tmp_path):
    assert job(spark, [], tmp_path) == []


def test_components_whose_squares_exceed_64_bits(spark):
    rows = [(i, [1e9 * (-1) ** i, float(i)] * 4, i) for i in range(30)]
    codes, books = vector_codes.vector_codes(table(spark, rows), entries=2, rounds=1)
    got = {(r.row.vec_id, r.code.hex(), r.error) for r in codes.collect()}
    assert got == {(i, code, e) for i, code, e, _, _ in plain_codes(rows, entries=2, rounds=1)}


def test_neighbour_lists_give_the_nearest_entry():
    pick = np.random.default_rng(3)
    for size in (1, 2, 16, 200):
        entries, points = pick.integers(-9, 9, (size, 3)), pick.integers(-9, 9, (500, 3))
        apart = ((points[:, None] - entries) ** 2).sum(axis=2)
        best, distance = vector_codes.nearest_entries(points, entries)
        assert (best == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_stored_embeddings(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    got = sorted(tuple(r) for r in vector_codes.vector_codes_job(spark, sf001).collect())
    assert got == plain_codes([tuple(r) for r in rows])
