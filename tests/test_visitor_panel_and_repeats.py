"""The visitor KPI panel without filters, and what removing repeated records writes."""

from __future__ import annotations

from funnelspark.operators.duplicates import write_without_repeats
from funnelspark.operators.filters import FilterSet
from funnelspark.operators.kpis import visitor_kpis
from funnelspark.plans.dashboard import visitor_kpi_panel
from funnelspark.sources.tables import visitor_rows


def test_panel_without_filters_is_the_plain_kpis(spark, sf0001):
    visitors = visitor_rows(spark, sf0001)
    panel = visitor_kpi_panel(visitors, FilterSet()).drop("matched_rows")
    plain = visitor_kpis(visitors).select(*panel.columns)
    assert sorted(panel.collect()) == sorted(plain.collect())


def test_written_datasets_have_each_record_once(spark, tmp_path):
    # Made-up orders: a null differs from an empty text, and case matters.
    rows = [(5, 1, "a@x.test", None), (3, 1, "a@x.test", None), (4, 1, "a@x.test", ""),
            (6, 1, "A@x.test", None), (7, 2, "a@x.test", None)]
    df = spark.createDataFrame(rows, "row_id long, upload_id long, email string, source string")
    kept = write_without_repeats({"buyers": df}, str(tmp_path / "out"))
    assert sorted((r.row_id, r.copies) for r in kept.collect()) == [(3, 2), (4, 1), (6, 1), (7, 1)]
    stored = spark.read.parquet(str(tmp_path / "out" / "buyers"))
    assert stored.columns == [*df.columns, "copies"]
    report = spark.read.parquet(str(tmp_path / "out" / "removed")).orderBy("upload_id").collect()
    assert [(r.upload_id, r.rows, r.kept_rows, r.removed_rows) for r in report] == [
        (1, 4, 3, 1), (2, 1, 1, 0)]
