"""Damaged files and settings are turned away one by one.  All of them are made up for the tests."""

from __future__ import annotations

import gzip
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from funnelspark.operators.catalog import _is_json_object
from funnelspark.plans.ingest import export_csv
from funnelspark.sources.files import parse_exports

TEXT = b"email,revenue\n" + b"".join(b"a%d@x.io,%d\n" % (i, i) for i in range(300))


def zipped(method: int = zipfile.ZIP_DEFLATED) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", method) as archive:
        archive.writestr("a.csv", TEXT)
    return out.getvalue()


def changed(data: bytes, places: dict[int, int]) -> bytes:
    out = bytearray(data)
    for at, value in places.items():
        out[at] = value
    return bytes(out)


def test_unreadable_files_are_rejected_and_others_load(spark):
    packed, archive = gzip.compress(TEXT), zipped()
    directory = archive.index(b"PK\x01\x02")
    body = 30 + len("a.csv")
    files = [
        ("good.csv", TEXT),
        ("good.csv.gz", packed),
        ("good.zip", archive),
        ("long.csv", b"email\n" + b"x" * 3_000_000 + b"\n"),
        ("damaged.csv.gz", changed(packed, {i: 255 for i in range(12, 40)})),
        ("damaged.zip", changed(archive, {i: 255 for i in range(body, body + 30)})),
        ("encrypted.zip", changed(archive, {6: 1, directory + 8: 1})),
        ("unknown.zip", changed(archive, {8: 77, directory + 10: 77})),
    ]
    rows = [(i, name, data) for i, (name, data) in enumerate(files)]
    table = spark.createDataFrame(rows, "file_id long, file_name string, content binary")
    found = parse_exports(table, cells=False).filter("reason IS NOT NULL").select("file_id", "reason").distinct()
    assert sorted(r.file_id for r in found.collect()) == [4, 5, 6, 7]


def test_damage_anywhere_in_an_archive_never_stops_other_files(spark):
    methods = [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA]
    files = [("good.csv", TEXT)]
    for method in methods:
        archive = zipped(method)
        files += [(f"{method}.zip", changed(archive, {at: archive[at] ^ 255, at + 1: 7}))
                  for at in range(0, min(len(archive) - 1, 1500), 9)]
    rows = [(i, name, data) for i, (name, data) in enumerate(files)]
    table = spark.createDataFrame(rows, "file_id long, file_name string, content binary")
    found = parse_exports(table).filter("kind = 'file'").select("file_id", "status").collect()
    assert sorted(r.file_id for r in found) == list(range(len(files)))
    assert {r.status for r in found if r.file_id == 0} == {"ok"}


@pytest.mark.parametrize(
    "text, complete",
    [
        ('{"a":1}', True), (" {} ", True), ('{"a":1}xyz', False), ('{"a":1},"b":2', False),
        ('{"a":1}}', False), ('{"a":1}] [', False), ('{"a":', False), ("[1]", False), ("", False), (None, False),
        ("{'a':1}", False), ("""{"a":'x'}""", False), ("""{"a":"it's"}""", True), ('{"a":1,"a":2}', True),
    ],
)
def test_only_whole_json_objects_are_settings(spark, text, complete):
    row = spark.createDataFrame([(text,)], "p string").select(_is_json_object(F.col("p"))).first()
    assert row[0] is complete


def test_exported_padding_is_quoted(spark, tmp_path):
    rows = spark.createDataFrame([(1, " padded "), (1, None)], "upload_id long, name string")
    assert {r.name for r in export_csv(rows, str(tmp_path)).collect()} == {" padded ", None}
    written = "".join(p.read_text() for p in tmp_path.glob("exports/*/part-*"))
    assert '" padded "' in written
