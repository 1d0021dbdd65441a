"""Ingest of landed files built in the test: dialects, encodings, archives and damage.

All file contents here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import gzip
import io
import zipfile

import pyarrow as pa
import pytest

from funnelspark.plans.ingest import apply_mapping, upload_ingest
from funnelspark.sources.files import (
    _parse_batches,
    clean_table,
    ingest_report,
    parse_exports,
    read_compressed,
    read_delimited,
    sniff_files,
)

TABLE = [["email", "name", "city"], ["a@x.test", "Zoë", "Köln"], ["b@x.test", "Al", "Oslo"]]


def _text(sep: str, rows=TABLE, newline="\n") -> str:
    return newline.join(sep.join(r) for r in rows) + newline


def _zip(members: list[tuple[str, bytes]]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as archive:
        for name, data in members:
            archive.writestr(name, data)
    return buf.getvalue()


FILES = [
    (1, "comma.csv", _text(",").encode()),
    (2, "tab.tsv", _text("\t").encode()),
    (3, "semi.csv", _text(";", newline="\r\n").encode()),
    (4, "pipe.txt", _text("|").encode()),
    (5, "bom.csv", b"\xef\xbb\xbf" + _text(",").encode()),
    (6, "latin.csv", _text(",").encode("latin-1")),
    (7, "wide.csv", b"\xff\xfe" + _text(",").encode("utf-16-le")),
    (8, "packed.csv.gz", gzip.compress(_text(",").encode())),
    (9, "two.zip", _zip([("notes.md", b"not data"), ("first.csv", _text(",").encode()),
                          ("second.csv", b"x,y\n1,2\n")])),
    (10, "ragged.csv", b"a,b,c\n1,2,3\n4,5\n6,7,8,9\n,,\n"),
    (11, "headers.csv", b"Order Date,E-Mail,Revenue ($), ,Email\n2025-01-01,a@x.test,5,z,q\n"),
    (12, "only_header.csv", b"a,b\n"),
    (13, "broken.csv.gz", gzip.compress(_text(",").encode())[:20]),
    (14, "sheet.xlsx", _text(",").encode()),
    (15, "empty.csv", b""),
    (16, "quoted.csv", b'a,b\n"x, ""y""","line\nbreak"\nNA,#N/A\n'),
    (17, "UPPER.CSV", _text(",").encode()),
    (18, "nodata.zip", _zip([("readme.md", b"hello")])),
]
LANDED = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def export_files(spark):
    rows = [(fid, 1, "buyers", name, LANDED + dt.timedelta(hours=fid), bytearray(data))
            for fid, name, data in FILES]
    return spark.createDataFrame(rows, "file_id long, workspace_id long, file_type string, "
                                 "file_name string, landed_at timestamp, content binary")


@pytest.fixture(scope="module")
def parsed(export_files):
    return parse_exports(export_files).cache()


def _table(cells, file_id):
    out = {}
    for r in cells.filter(f"file_id = {file_id}").collect():
        out.setdefault(r.row_id, {})[r.column_name] = r.value
    return out


def test_all_dialects_and_encodings_read_the_same_rows(parsed):
    cells = read_compressed(parsed)
    want = {1: {"email": "a@x.test", "name": "Zoë", "city": "Köln"},
            2: {"email": "b@x.test", "name": "Al", "city": "Oslo"}}
    for fid in (1, 2, 3, 4, 5, 6, 7, 8, 9, 17):
        assert _table(cells, fid) == want, fid


def test_sniffed_encoding_and_separator(parsed):
    got = {r.file_id: (r.encoding, r.separator, r.header_fields)
           for r in sniff_files(parsed).collect()}
    assert got[2][1] == "\t" and got[3][1] == ";" and got[4][1] == "|"
    assert got[5][0] == "utf-8-sig" and got[6][0] == "latin-1" and got[7][0] == "utf-16"
    assert got[1] == ("utf-8", ",", 3)
    assert 15 not in got and 13 not in got


def test_short_rows_padded_long_rows_skipped(parsed, export_files):
    rows = _table(read_delimited(export_files), 10)
    assert rows == {1: {"a": "1", "b": "2", "c": "3"}, 2: {"a": "4", "b": "5", "c": None},
                    4: {"a": None, "b": None, "c": None}}
    assert sorted(_table(clean_table(parsed), 10)) == [1, 2]


def test_quotes_and_null_tokens(parsed):
    assert _table(read_compressed(parsed), 16) == {
        1: {"a": 'x, "y"', "b": "line\nbreak"}, 2: {"a": None, "b": None}}


def test_header_names_are_cleaned_and_deduplicated(parsed):
    names = {r.col_pos: r.column_name for r in clean_table(parsed).filter("file_id = 11")
             .select("col_pos", "column_name").distinct().collect()}
    assert names == {1: "order_date", 2: "email", 3: "revenue_", 5: "email_2"}


def test_zip_takes_first_data_member(parsed):
    got = read_compressed(parsed).filter("file_id = 9").select("format", "member").distinct()
    assert [tuple(r) for r in got.collect()] == [("zip", "first.csv")]


def test_ingest_report_statuses(export_files, parsed):
    got = {r.file_id: (r.status, r.rows, r.columns, r.empty_rows_removed, r.allowed_suffix)
           for r in ingest_report(export_files, parsed).collect()}
    assert got[1] == ("ok", 2, 3, 0, True)
    assert got[10] == ("ok", 2, 3, 1, True)
    for fid in (12, 13, 15, 18):
        assert got[fid][0] == "rejected", fid
    assert got[14] == ("rejected", 0, 0, 0, False)
    assert got[17][0] == "ok"


def test_newest_accepted_file_is_stored(export_files, parsed):
    stored = upload_ingest(export_files, parsed)
    assert {r.file_id for r in stored.select("file_id").distinct().collect()} == {17}


def test_mapping_renames_and_merges_columns(spark, export_files, parsed):
    changes = spark.createDataFrame(
        [(1, "column_mapping", 1, None, "buyers", "save",
          '{"E-Mail": "email_address", "Email": "email_address", "Order Date": null}',
          dt.datetime(2025, 1, 2))],
        "change_id long, entity string, workspace_id long, user_id long, file_type string, "
        "op string, payload string, changed_at timestamp")
    out = apply_mapping(export_files, parsed, changes).filter("file_id = 11")
    got = {r.column_name: (r.col_pos, r.value) for r in out.collect()}
    assert got["email_address"] == (2, "a@x.test")
    assert got["order_date"] == (1, "2025-01-01")


def test_large_files_are_parsed_in_small_pieces():
    content = _text(",", [["a", "b"]] + [[str(i), "x"] for i in range(30_000)]).encode()
    files = pa.RecordBatch.from_pylist([{"file_id": 1, "file_name": "a.csv", "content": content}])
    pieces = list(_parse_batches(iter([files]), True, False))
    assert sum(p.num_rows for p in pieces) == 1 + 2 * 30_001
    assert max(p.num_rows for p in pieces) <= 10_000


def test_files_go_to_python_one_at_a_time(export_files):
    plan = parse_exports(export_files)._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapGroupsInArrow" in plan and "MapInArrow" not in plan.replace("FlatMapGroupsInArrow", "")
