"""Round trips of pages through web archives, read in ranges of any size."""

from __future__ import annotations

import gzip
import hashlib
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from funnelspark.llm import warc
from tests.llm.rows import ODD_TEXTS, sentence


def pages() -> list[tuple]:
    long = [sentence(i, 300) for i in range(4)]
    rows = [(i, f"http://example.com/{i}", t) for i, t in enumerate(ODD_TEXTS + long * 6 + ["é" * 499, "é" * 500] * 2)]
    return [*rows, (900, None, "x\r\n\r\ny"), (901, "http://example.com/a\nb", "z"), (None, None, long[0])]


def plain_records(rows: list[tuple]) -> set[tuple]:
    largest: dict[str | None, int] = {}
    for i, _, t in rows:
        if i is not None:
            largest[t] = max(i, largest.get(t, i))
    out = set()
    for i, _, t in rows:
        data = (t or "").encode()
        original = largest[t] if i is not None and len(data) >= 1000 and largest[t] != i else None
        kind = "response" if original is None else "revisit"
        out.add((i, len(data), hashlib.sha1(data).hexdigest(), kind, original))
    return out


@pytest.mark.parametrize("split_bytes", [50, 1000, 1 << 20])
def test_round_trip(spark, tmp_path, split_bytes):
    rows = pages()
    table = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    archives = warc.write_archives(table.withColumn("digest", F.lit("clash")), str(tmp_path))
    found = warc.read_archives(archives, split_bytes).collect()
    assert len(found) == len(rows)
    number = lambda x: None if x is None else int(x)
    got = {(number(r.page_id), r.payload_bytes, r.payload_digest, r.record_type, number(r.refers_to)) for r in found}
    assert got == plain_records(rows)
    texts = {i: t or "" for i, _, t in rows}
    assert all(r.payload.decode() == texts[number(r.page_id)] for r in found if r.record_type == "response")


def test_archives_are_plain_gzip(spark, tmp_path):
    table = spark.createDataFrame(pages()[:5], "page_id long, url string, html string")
    for path, _ in warc.write_archives(table, str(tmp_path)).collect():
        data = gzip.open(path).read()
        assert not data or data.startswith(b"WARC/1.1\r\n")


def test_signatures_inside_records_are_passed_over():
    # Made up for the test: stored data that holds the signature, but no record, in its middle.
    noise = gzip.compress(b"not a record") + b"\x1f\x8b\x08 broken"
    first, second = warc.record("1", "u", b"a" * 50, None), warc.record("2", "u", b"b", None)
    data = noise + first + second
    found = [warc.parse(d)[0] for d in warc.ArchiveRange(pa.BufferReader(data), 1, len(data))]
    assert found == ["1", "2"]
    cut = len(noise) + 1
    found = [warc.parse(d)[0] for d in warc.ArchiveRange(pa.BufferReader(data), cut, len(data))]
    assert found == ["2"]


def test_empty_table(spark, tmp_path):
    table = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(table, str(tmp_path))).count() == 0


def test_stored_pages(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/pages.parquet").select("page_id", "url", "html").collect()]
    assert {tuple(r) for r in warc.archive_pages_job(spark, sf0001).collect()} == plain_records(rows)


def test_splits_are_read_by_many_tasks(spark, tmp_path):
    # Records of several megabytes that don't compress, made up for the test.
    rows = [(i, None, random.Random(i).randbytes(1_500_000).hex()) for i in range(8)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    found = warc.read_archives(warc.write_archives(table, str(tmp_path)), 1 << 20)
    found = found.withColumn("task", F.spark_partition_id()).collect()
    assert {(int(r.page_id), r.payload.decode()) for r in found} == {(i, t) for i, _, t in rows}
    assert len({r.task for r in found}) > 3
