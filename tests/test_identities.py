"""Linked visitors against a plain union of rows that share identifiers.  All visitors are made up."""

from __future__ import annotations

import random

from funnelspark.operators.identities import link_visitor_identities

SCHEMA = "row_id long, workspace_id long, email string, uuid string, hemsha256 string"


def plain_persons(rows):
    leader = {r[0]: r[0] for r in rows}

    def find(x):
        while leader[x] != x:
            leader[x] = leader[leader[x]]
            x = leader[x]
        return x

    first = {}
    for row_id, workspace, email, uuid, hashed in rows:
        for kind, value in enumerate(((email or "").strip().lower(), uuid, hashed)):
            if value and value.strip():
                a, b = sorted((find(row_id), find(first.setdefault((workspace, kind, value), row_id))))
                leader[b] = a
    return {(row_id, workspace, find(row_id)) for row_id, workspace, *_ in rows}


def check(spark, rows):
    got = [tuple(r) for r in link_visitor_identities(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()]
    assert set(got) == plain_persons(rows) and len(got) == len(rows)


def test_partly_filled_identifiers(spark):
    pick = random.Random(4)

    def maybe(kind, n):
        return pick.choice([None, "", " ", *[f"{kind}{pick.randrange(n)}"] * 3])

    rows = [(i, pick.choice([1, 2]), maybe("E@", 300), maybe("x", 300), maybe("x", 300)) for i in range(600)]
    rows += [(1000 + i, 1, f" Shared@x.test{' ' * (i % 3)}", f"u{i}", None) for i in range(300)]
    check(spark, rows + [(2000, 3, None, None, None), (2001, 3, None, None, None)])


def test_long_chain_in_any_order(spark):
    # Each row shares its uuid with the one before and its hashed email with the one after.
    rows = [(i, 1, None, f"u{(i + 1) // 2}", f"h{i // 2}") for i in range(800)]
    random.Random(5).shuffle(rows)
    check(spark, [(i, *r[1:]) for i, r in enumerate(rows)])


def test_stored_visits(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/visitor_rows.parquet").select("row_id", "workspace_id", "email", "uuid", "hemsha256")
    check(spark, [tuple(r) for r in table.collect()])
