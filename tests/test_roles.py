"""Column-role discovery on 1,000-row tables built in the test (all values made up)."""

from __future__ import annotations

from funnelspark.operators.profile import (
    column_traits_of,
    counts_of_cells,
    detect_channel_campaign,
    has_revenue_direct,
    resolve_roles,
)
from funnelspark.sources.tables import long_cells

N = 1000


def _table(spark, columns: dict[str, list]):
    names = list(columns)
    rows = [(1, i, *[columns[c][i] for c in names]) for i in range(N)]
    schema = "upload_id long, row_id long, " + ", ".join(f"`{c}` string" for c in names)
    return spark.createDataFrame(rows, schema)


def _roles(df):
    return {r.role: (r.column_name, r.pass_no) for r in resolve_roles(
        column_traits_of(df, "visitors")).withColumnRenamed("pass", "pass_no").collect()}


def test_exact_name_ignores_cardinality(spark):
    df = _table(spark, {"EMAIL": [f"u{i}@x.test" for i in range(N)]})
    assert _roles(df)["identity"] == ("EMAIL", 1)


def test_substring_match_needs_few_values(spark):
    df = _table(spark, {"work_email": [f"u{i}@x.test" for i in range(N)]})
    assert _roles(df)["identity"] == (None, None)


def test_loose_substring_rule_is_kept(spark):
    df = _table(spark, {"page_title": [f"title {i % 10}" for i in range(N)]})
    assert _roles(df)["age"] == ("page_title", 2)


def test_url_columns_never_take_a_role(spark):
    df = _table(spark, {"referrer": ["https://a.example/x"] + [f"r{i % 5}" for i in range(N - 1)]})
    assert _roles(df)["channel"] == (None, None)


def test_id_named_columns_are_not_channels(spark):
    df = _table(spark, {"paid_source": [f"s{i % 5}" for i in range(N)]})
    cells = long_cells(df, "visitors")
    traits = column_traits_of(df, "visitors")
    got = detect_channel_campaign(cells, traits).collect()[0]
    assert got.channel_column is None


def test_money_text_is_not_plain_revenue(spark):
    df = _table(spark, {"revenue": ["$10.00"] * N, "order_total": [str(i) for i in range(N)]})
    got = has_revenue_direct(df, "buyers").collect()[0]
    assert (got.has_revenue, got.revenue_column) == (True, "order_total")
    only_money = _table(spark, {"revenue": ["$10.00"] * N})
    assert has_revenue_direct(only_money, "buyers").collect()[0].has_revenue is False


def test_value_counts_keep_first_row(spark):
    df = _table(spark, {"c": [None, "b", "a"] + ["b"] * (N - 3)})
    got = {r.value: (r.n, r.rid) for r in counts_of_cells(long_cells(df, "visitors")).collect()}
    assert got == {None: (1, 0), "b": (N - 2, 1), "a": (1, 2)}
