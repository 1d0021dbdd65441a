"""Dataset cards and mapping suggestions: properties their purpose fixes."""

from __future__ import annotations

from pyspark.sql import functions as F

from funnelspark.plans.summary import (
    CARD_CHARS,
    STANDARD_FIELDS,
    _parts,
    dataset_card_job,
    suggest_mapping,
)
from funnelspark.sources.tables import export_columns, long_cells


def test_cards_are_per_workspace_and_cut(spark, sf0001):
    cards = dataset_card_job(spark, sf0001).collect()
    workspaces = spark.read.parquet(f"{sf0001}/buyer_rows.parquet").select("workspace_id").union(
        spark.read.parquet(f"{sf0001}/visitor_rows.parquet").select("workspace_id")).distinct()
    assert len(cards) == workspaces.count()
    for card in cards:
        assert 0 < len(card.card) <= CARD_CHARS
        if card.buyers_upload_id is not None:
            assert card.card.startswith("Buyers dataset:")
        if card.buyers_upload_id is not None and card.visitors_upload_id is not None:
            assert card.card.index("Buyers dataset:") < card.card.index("Visitors dataset:")


def test_cards_name_all_columns_of_both_kinds(spark, sf0001):
    names = {kind: export_columns(spark.read.parquet(f"{sf0001}/{table}.parquet"))
             for kind, table in (("Buyers", "buyer_rows"), ("Visitors", "visitor_rows"))}
    for card in dataset_card_job(spark, sf0001).collect():
        for kind, upload in (("Buyers", card.buyers_upload_id), ("Visitors", card.visitors_upload_id)):
            if upload is not None:
                head = next(x for x in card.card.split("\n") if x.startswith(f"{kind} dataset:"))
                assert head.endswith(f"Columns: {', '.join(names[kind])}.")


def test_short_cards_hold_everything(spark):
    # Made-up datasets for the test: seven number columns, and more records than three.
    columns = [f"n{i}" for i in range(7)]
    buyers = spark.createDataFrame(
        [("w", 1, r, *(str(10 * i + r) for i in range(7))) for r in range(1, 6)],
        "workspace_id string, upload_id long, row_id long, " + ", ".join(f"{c} string" for c in columns))
    parts = [r.part for r in _parts(buyers, buyers.limit(0)).orderBy("importance").collect()]
    assert all(f"{c}: min " in parts[1] for c in columns)
    assert parts[2:] == ["Buyers record: " + ", ".join(f"n{i}={10 * i + r}" for i in range(7)) for r in range(1, 6)]


def test_names_and_all_values_decide_together(spark):
    # Made-up export columns and values for the test.
    rows = [(1, i, f"p{i}@x.test", "2025-01-0%d" % (i % 9 + 1), "n/a" if i < 9 else "%d.50" % i, "Acme", f"t{i}", None)
            for i in range(60)]
    df = spark.createDataFrame(rows, "upload_id long, row_id long, `E-Mail Address` string, "
                               "`Date of Order` string, `Net Revenue` string, "
                               "`Company` string, `zzz` string, `tax` string")
    got = {r.column_name: (r.field, r.value_support, r.pct_mapped)
           for r in suggest_mapping(long_cells(df, "buyers")).collect()}
    assert {name: field for name, (field, _, _) in got.items()} == {
        "E-Mail Address": "email", "Date of Order": "order_date", "Net Revenue": "revenue",
        "Company": "company_name", "zzz": None, "tax": "tax"}
    assert got["Net Revenue"][1] == 51 / 60
    assert {round(pct, 6) for _, _, pct in got.values()} == {round(500 / 6, 6)}


def test_visitor_suggestions_use_visitor_fields(spark, sf0001):
    cells = long_cells(spark.read.parquet(f"{sf0001}/visitor_rows.parquet"), "visitors")
    out = suggest_mapping(cells)
    assert out.filter(~F.col("field").isin(STANDARD_FIELDS["visitors"])).count() == 0
    got = {r.column_name: r.field for r in out.select("column_name", "field").distinct().collect()}
    assert got["email"] == "email" and got["visit_date"] == "visit_date"


def test_buyer_columns_get_the_fields_they_hold(spark, sf0001):
    cells = long_cells(spark.read.parquet(f"{sf0001}/buyer_rows.parquet"), "buyers")
    got = {(r.column_name, r.field) for r in suggest_mapping(cells).select("column_name", "field").distinct().collect()}
    fields = dict(got)
    assert len(fields) == len(got)
    exact = set(STANDARD_FIELDS["buyers"]) & set(fields)
    assert {name: fields[name] for name in exact} == {name: name for name in exact}
    assert fields["personal_city"] == "city" and fields["personal_state"] == "state"
    assert fields["homeowner"] is None and fields["married"] is None and fields["children"] is None
