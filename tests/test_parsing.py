"""Row-level parsers on small hand-built inputs, including odd values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from funnelspark.functions.amounts import with_amount, with_compact_amount
from funnelspark.functions.timestamps import with_timestamp
from funnelspark.operators.cleaning import composite_identity, normalize_gender, url_domains
from funnelspark.operators.filters import facet_options

# text, revenue grammar, compact grammar
AMOUNT_CASES = [
    (None, 0.0, 0.0),
    ("", 0.0, 0.0),
    ("none", 0.0, 0.0),
    ("nan", 0.0, 0.0),
    ("$1,234.50", 1234.5, 1234.5),
    ("5 million", 5e6, 0.0),
    ("Under 1 Million", 5e5, 0.0),
    ("Under $50k", 0.0, 0.0),
    ("1 Billion and Over", 1.5e9, 0.0),
    ("Over 500", 750.0, 0.0),
    ("$45,000 to $59,999", 52499.5, 0.0),
    ("1 to 5 million", 2500000.5, 0.0),
    ("Less than $20,000", 20000.0, 0.0),
    ("100 - 200", 100.0, 150.0),
    ("-5 k", -5000.0, -5000.0),
    ("-50", -50.0, -50.0),
    ("-89.90", -89.9, -89.9),
    ("50k", 50000.0, 50000.0),
    ("250K", 250000.0, 250000.0),
    ("1.5B", 1.5e9, 1.5e9),
    ("$100K-$500K", 300000.0, 300000.0),
    ("1.2.3", 0.0, 0.0),
    ("49,99", 4999.0, 4999.0),
    ("  75.00 ", 75.0, 75.0),
    ("\t12\n", 12.0, 12.0),
    ("1e3", 1000.0, 1000.0),
    ("1e999", 1999.0, 0.0),
    ("n/a", 0.0, 0.0),
    ("abc", 0.0, 0.0),
]


def test_amount_grammars(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(AMOUNT_CASES)],
                               "i int, t string")
    out = with_compact_amount(with_amount(df, "t", "a"), "t", "c")
    got = {r.i: (r.a, r.c) for r in out.collect()}
    for i, (text, want_a, want_c) in enumerate(AMOUNT_CASES):
        assert got[i][0] == pytest.approx(want_a), text
        assert got[i][1] == pytest.approx(want_c), text


TS_CASES = [
    ("2025-03-04 10:22:00", dt.datetime(2025, 3, 4, 10, 22)),
    ("2025-03-04T10:22:00", dt.datetime(2025, 3, 4, 10, 22)),
    ("2025-03-04T10:22:00Z", dt.datetime(2025, 3, 4, 10, 22)),
    ("2025-03-04 10:22:00+02:00", dt.datetime(2025, 3, 4, 8, 22)),
    ("2025-03-04T23:30:00-01:00", dt.datetime(2025, 3, 5, 0, 30)),
    ("03/04/2025 10:22", dt.datetime(2025, 3, 4, 10, 22)),
    ("2025-03-04", dt.datetime(2025, 3, 4)),
    ("04.03.2025", dt.datetime(2025, 3, 4)),
    ("  2025-03-04 ", dt.datetime(2025, 3, 4)),
    ("n/a", None),
    ("2025-13-45", None),
    ("0000-00-00", None),
    ("2025-02-30", None),
    ("2025-03-04 10:22", None),
    ("2025-03-04 10:22:00.5", None),
    ("4.3.2025", None),
    (None, None),
]


def test_timestamp_shapes(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TS_CASES)], "i int, t string")
    out = with_timestamp(df, "t").withColumn("s", F.date_format("ts", "yyyy-MM-dd HH:mm:ss"))
    got = {r.i: r.s for r in out.collect()}
    for i, (text, want) in enumerate(TS_CASES):
        expect = None if want is None else want.strftime("%Y-%m-%d %H:%M:%S")
        assert got[i] == expect, text


def test_gender_labels_keep_unknown_values(spark):
    rows = [(1, " m "), (2, "FEMALE"), (3, "woman"), (4, "MAN"), (5, None), (6, "nb"),
            (7, "Non-Binary"), (8, "trans")]
    df = spark.createDataFrame(rows, "row_id long, gender string")
    got = {r.row_id: r.gender_label for r in normalize_gender(df).collect()}
    assert got == {1: "Male", 2: "Female", 3: "woman", 4: "MAN", 5: None, 6: "Non-Binary",
                   7: "Non-Binary", 8: "Transgender"}


def test_url_domains(spark):
    rows = [(1, "https://www.Shop.example.com:8080/a?b#c"), (2, "www.example.org/page"),
            (3, "plain text"), (4, None), (5, "ftp://host.io"), (6, "HTTP://WWW.X.NET")]
    df = spark.createDataFrame(rows, "row_id long, page_url string")
    got = {r.row_id: (r.is_url, r.domain) for r in url_domains(df).collect()}
    assert got == {1: (True, "Shop.example.com:8080"), 2: (True, "www.example.org/page"),
                   3: (False, "plain text"), 4: (False, None), 5: (True, "host.io"),
                   6: (True, "WWW.X.NET")}


def test_composite_identity_keeps_case_and_empties(spark):
    rows = [(1, "Ann Lee Smith", "CA"), (2, "ann", None), (3, None, None), (4, " x", "ny")]
    df = spark.createDataFrame(rows, "row_id long, name string, personal_state string")
    got = {r.row_id: r.identity for r in composite_identity(df).collect()}
    assert got == {1: "Ann Lee Smith CA", 2: "ann  ", 3: "  ", 4: " x ny"}


def test_facet_options_drop_placeholders_and_urls(spark):
    facets = ["source", "campaign", "gender", "age_range", "income_range", "net_worth",
              "credit_rating", "homeowner", "married", "children", "personal_state"]
    base = {f: None for f in facets}
    rows = []
    for i, src in enumerate([" Social ", "social", "N/A", "unknown", "https://x.com/l",
                             "email", None, "Social"]):
        rows.append({**base, "upload_id": 1, "source": src, "row_id": i})
    df = spark.createDataFrame(rows, "upload_id long, row_id long, "
                               + ", ".join(f"{f} string" for f in facets))
    got = [(r.facet, r.value, r.position) for r in
           facet_options(df).orderBy("facet", "position").collect()]
    assert got == [("source", "Social", 1), ("source", "email", 2), ("source", "social", 3)]


def test_trim_strings_removes_unicode_white_space(spark):
    from funnelspark.operators.cleaning import trim_strings

    df = spark.createDataFrame([(1, "\u00a0 x y \u2003\t\n", "  ", None)],
                               "row_id long, a string, b string, c string")
    got = trim_strings(df).collect()[0]
    assert (got.row_id, got.a, got.b, got.c) == (1, "x y", "", None)


def test_legacy_amounts_drop_signs_and_compact_values(spark):
    from funnelspark.functions.amounts import with_amount

    cases = [("-50", 50.0), ("$100K-$500K", 100500.0), ("50k", 50.0), ("5 million", 5e6),
             ("Under 1 Million", 5e5), ("1.2.3", 0.0), ("$1,234.50", 1234.5)]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, t string")
    got = {r.i: r.a for r in with_amount(df, "t", "a", legacy=True).collect()}
    assert [got[i] for i in range(len(cases))] == [v for _, v in cases]


def test_legacy_amounts_read_over_without_a_space(spark):
    from funnelspark.functions.amounts import with_amount

    texts = {"5000andover": 7500.0, "5000 and over": 7500.0, "over 20": 30.0, "10andunder": 0.0}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.a for r in with_amount(df, "t", "a", legacy=True).collect()} == texts
