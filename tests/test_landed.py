"""Landed files as dashboard figures.  The files, persons and settings are made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import random
from collections import defaultdict

from pyspark.sql import functions as F

from funnelspark.functions.ranking import latest_value
from funnelspark.operators.kpis import buyer_kpis, revenue_kpis, visitor_kpis
from funnelspark.operators.timeseries import conversions_over_time
from funnelspark.plans.attribution import channel_attribution
from funnelspark.plans.landed import Landed, landed_charts, landed_datasets, landed_kpi_panel
from funnelspark.sources.files import NULL_TOKENS

FILES = "file_id long, workspace_id long, file_type string, file_name string, landed_at timestamp, content binary"
CHANGES = ("change_id long, entity string, workspace_id long, user_id long, file_type string, op string, "
           "payload string, changed_at timestamp")
NOON = dt.datetime(2026, 1, 1, 12)
# Headers that say nothing of what the columns hold.
UNFAMILIAR = {"email": "Kontakt", "order_date": "Wann", "revenue": "Betrag", "ad_spend": "K1", "gender": "G",
              "personal_state": "Ort", "source": "Woher", "visit_date": "Wann"}
STANDARD = {"personal_state": "state"}


def csv_bytes(rows, columns, names) -> bytes:
    out = io.StringIO()
    writer = csv.writer(out)
    writer.writerow([names.get(c, c) for c in columns])
    writer.writerows([["" if r[c] is None else r[c] for c in columns] for r in rows])
    return out.getvalue().encode()


def biggest(spark, folder, table):
    """The rows of the largest upload, with missing values as files would give them."""
    rows = spark.read.parquet(f"{folder}/{table}.parquet")
    upload = rows.groupBy("upload_id").count().orderBy(F.desc("count"), "upload_id").first()[0]
    rows = rows.filter(F.col("upload_id") == upload)
    tokens = ["", *NULL_TOKENS]
    return rows.select(*(
        F.when(~F.col(c).isin(tokens), F.col(c)).alias(c) if t == "string" else F.col(c)
        for c, t in rows.dtypes))


def landed(spark, contents, mappings=()):
    """contents: (workspace, kind, bytes); mappings: (workspace, kind, column to field)."""
    files = [(i, w, kind, f"f{i}.csv", NOON + dt.timedelta(hours=i), data)
             for i, (w, kind, data) in enumerate(contents)]
    changes = [(i, "column_mapping", w, None, kind, "save", json.dumps(fields), NOON)
               for i, (w, kind, fields) in enumerate(mappings)]
    return landed_datasets(spark.createDataFrame(files, FILES), spark.createDataFrame(changes, CHANGES))


def close(a, b):
    return a == b or (isinstance(a, float) and abs(a - b) <= 1e-9 * max(abs(a), abs(b), 1))


def test_unfamiliar_headers_give_the_figures_of_standard_ones(spark, sf0001):
    buyers, visitors = biggest(spark, sf0001, "buyer_rows"), biggest(spark, sf0001, "visitor_rows")
    b_columns = ["email", "order_date", "revenue", "ad_spend", "gender", "personal_state", "source"]
    v_columns = ["email", "visit_date", "gender", "personal_state", "source"]
    b_rows = buyers.orderBy("row_id").collect()
    v_rows = visitors.orderBy("row_id").collect()
    back = {kind: {UNFAMILIAR[c]: STANDARD.get(c, c) for c in columns}
            for kind, columns in (("buyers", b_columns), ("visitors", v_columns))}
    found = landed(spark, [
        (1, "buyers", csv_bytes(b_rows[:3], b_columns, {})),
        (1, "buyers", csv_bytes(b_rows, b_columns, {})),
        (1, "visitors", csv_bytes(v_rows, v_columns, {})),
        (2, "buyers", csv_bytes(b_rows, b_columns, UNFAMILIAR)),
        (2, "visitors", csv_bytes(v_rows, v_columns, UNFAMILIAR)),
    ], [(2, kind, fields) for kind, fields in back.items()])
    panel = {(r.workspace_id, r.file_type): r.asDict() for r in landed_kpi_panel(found).collect()}
    assert set(panel) == {(w, kind) for w in (1, 2) for kind in ("buyers", "visitors")}
    assert panel[1, "buyers"]["file_id"] == 1

    want = {**revenue_kpis(buyers).first().asDict(), **buyer_kpis(buyers).first().asDict(), "has_revenue": True}
    want["people"] = want["unique_buyers"]
    seen = {**visitor_kpis(visitors).first().asDict(), "has_revenue": False}
    seen["people"] = seen["unique_visitors"]
    for (_, kind), got in panel.items():
        for name, value in got.items():
            if name not in ("workspace_id", "file_type", "file_id"):
                assert close(value, (want if kind == "buyers" else seen).get(name)), (kind, name)

    points = landed_charts(found).collect()
    charts = defaultdict(list)
    for r in sorted(points, key=lambda r: r.position):
        charts[r.workspace_id, r.file_type, r.chart].append((r.measure, r.label, r.value))
    for kind in ("buyers", "visitors"):
        for chart in ("over_time", "channels"):
            assert charts[1, kind, chart] == charts[2, kind, chart] != []
    assert {m for m, _, _ in charts[1, "buyers", "channels"]} == {"revenue"}
    assert {m for m, _, _ in charts[1, "visitors", "channels"]} == {"conversions"}
    buckets = conversions_over_time(buyers).orderBy("bucket").collect()
    assert [v for _, _, v in charts[1, "buyers", "over_time"]] == [r.conversions for r in buckets]


def test_files_without_known_columns(spark):
    found = landed(spark, [
        (1, "buyers", b"x,total price\n,10\nb,20\nb,30\n"),
        (2, "visitors", b"y,z\n1,\n,2\n"),
        (3, "buyers", b"x\n"),
        (4, "buyers", b"email,amount\na@x.test,5\na@x.test,n/a\n,7\n"),
    ])
    got = {r.workspace_id: r for r in landed_kpi_panel(found).collect()}
    assert set(got) == {1, 2, 4}
    assert (got[1].total_rows, got[1].people, got[1].total_revenue, got[1].acquisition_cost) == (3, 3, 60.0, 5.0)
    assert (got[1].repeat_rate, got[1].male_pct, got[1].top_state, got[1].ltv_90d) == (0.0, 0.0, "N/A", 20.0)
    assert (got[2].total_rows, got[2].people, got[2].has_revenue, got[2].net) == (2, 2, False, None)
    assert (got[4].people, got[4].repeat_rate, got[4].acquisition_cost) == (1, 100.0, 1.5)
    assert landed_charts(found).filter("chart = 'over_time'").count() == 0


ROWS = ("workspace_id long, file_type string, upload_id long, row_id long, email string, event_time string, "
        "gender string, personal_state string, ad_spend string, revenue string, channel string")


def plain_attribution(rows):
    visits, out = defaultdict(list), defaultdict(lambda: [0, set(), 0.0])
    for w, kind, _, row_id, email, time, *_, channel in rows:
        if kind == "visitors" and (email or "").strip() and time and channel is not None:
            visits[w, email.strip().lower()].append((time, row_id, channel))
    for w, kind, _, _, email, time, *_, revenue, _ in rows:
        if kind == "buyers":
            who = (email or "").strip().lower() or None
            before = [v for v in visits[w, who] if time and v[0] <= time]
            entry = out[w, max(before)[2] if who and before else None]
            entry[0] += 1
            entry[1] |= {who} - {None}
            entry[2] += float(revenue or 0)
    return {(*key, n, len(who), total) for key, (n, who, total) in out.items()}


def test_orders_take_the_channel_of_the_last_visit(spark):
    pick = random.Random(1)
    rows = []
    for i in range(3000):
        kind = pick.choice(["buyers", "visitors", "visitors"])
        # One person holds most rows, so that they spread over several partitions.
        who = pick.choice(["hot@x.test"] * 6 + [f" P{pick.randrange(40)}@x.test ", f"p{pick.randrange(40)}@X.test", None, " "])
        time = pick.choice([None] + [f"2025-0{pick.randrange(1, 9)}-{pick.randrange(10, 28)}"] * 9)
        money = str(pick.randrange(100)) if kind == "buyers" else None
        rows.append((pick.choice([1, 1, 2]), kind, 0, i, who, time, None, None, None, money,
                     pick.choice(["ads", "Ads", "mail", None]) if kind == "visitors" else None))
    rows += [(3, "buyers", 0, 9000, "a", "2025-01-01", None, None, None, "5", None),
             (4, "visitors", 0, 9001, "a", "2025-01-01", None, None, None, None, "ads")]
    got = channel_attribution(Landed(None, spark.createDataFrame(rows, ROWS).repartition(5))).collect()
    assert {tuple(r) for r in got} == plain_attribution(rows)
    assert sum(r.orders for r in got) == sum(r[1] == "buyers" for r in rows)


def test_latest_value_across_partitions(spark):
    pick = random.Random(2)
    rows = [(pick.choice("aaab"), i, pick.choice([None] * 30 + [str(i)])) for i in range(2000)]
    table = spark.createDataFrame(rows, "g string, i int, v string").repartition(7)
    got = {(r.g, r.i): r.last for r in latest_value(table, ["g"], ["i"], "v", "last").collect()}
    last = {}
    for g, i, v in rows:
        last[g] = v or last.get(g)
        assert got[g, i] == last[g]
