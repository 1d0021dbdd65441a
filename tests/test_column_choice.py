"""Figures on columns that are chosen by role or recognised by their values."""

from __future__ import annotations

from funnelspark.operators.rankings import segment_box_stats, segment_value_box_stats
from funnelspark.plans.recognition import match_columns_by_values
from funnelspark.sources.tables import BUYERS, VISITORS, buyer_rows, visitor_rows


def test_named_columns_give_the_channel_box_statistics(spark, sf0001):
    buyers = buyer_rows(spark, sf0001)
    found = segment_value_box_stats({BUYERS: buyers}, "source", "revenue")
    assert {(r.segment_column, r.value_column) for r in found.collect()} == {("source", "revenue")}
    found = found.drop("file_type", "segment_column", "value_column")
    expected = segment_box_stats(buyers).withColumnRenamed("channel", "segment_value")
    assert sorted(found.collect()) == sorted(expected.collect())


def test_roles_stand_for_the_columns_of_each_dataset(spark):
    # Made-up rows; the age column goes by another name, and visitors have no revenue.
    columns = "row_id long, upload_id long, age_group string, total string"
    buyers = spark.createDataFrame(
        [(1, 5, "18-24", "10"), (2, 5, "18-24", "$30"), (3, 5, "65+", None), (4, 5, None, "7")], columns)
    visitors = spark.createDataFrame([(1, 6, "18-24")], "row_id long, upload_id long, age string")
    found = segment_value_box_stats({BUYERS: buyers, VISITORS: visitors}).collect()
    assert {(r.upload_id, r.segment_column, r.value_column, r.segment_value, r.n, r.median)
            for r in found} == {(5, "age_group", "total", "18-24", 2, 20.0),
                                (5, "age_group", "total", "65+", 1, 0.0)}


def test_columns_are_recognised_by_values_not_headers(spark):
    stored = {
        BUYERS: spark.createDataFrame(
            [(1, "Mail", "CA", "ca"), (2, "search", "NY", "ny"), (3, None, "TX", " ")],
            "row_id long, source string, personal_state string, other string")
        .selectExpr("*", "1L AS upload_id"),
        VISITORS: spark.createDataFrame([(1, 1, "zebra")], "row_id long, upload_id long, device string"),
    }
    cells = spark.createDataFrame(
        [(9, BUYERS, 4, "a", v) for v in ("ca ", "CA", "ny", "wa", None, "")]
        + [(9, BUYERS, 4, "b", "zebra"), (9, BUYERS, 4, "c", " "), (9, VISITORS, 5, "b", "Zebra")],
        "workspace_id long, file_type string, file_id long, column_name string, value string")
    found = {(r.file_id, r.column_name): (r.distinct_count, r.field, round(r.overlap, 3))
             for r in match_columns_by_values(cells, stored).collect()}
    # Both state columns hold 'ca' and 'ny': the first in table order wins.
    assert found == {(4, "a"): (3, "personal_state", 0.667), (4, "b"): (1, None, 0.0),
                     (5, "b"): (1, "device", 1.0)}
