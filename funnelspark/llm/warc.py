"""Web archives: writing pages as WARC records, and reading archives in splits.

Every record is a gzip member of its own.  A reading task takes a byte range, looks for the gzip
signature, and accepts a place only if the data there decodes to a WARC header.  It reads the
records that start in its range, the last one to its end.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.llm.storage import stored
from funnelspark.session import checkpoint_dir
from funnelspark.sources.tables import read_table

# Payloads of at least so many bytes are stored once; smaller ones aren't worth a revisit record.
REVISIT_BYTES = 1000
SPLIT_BYTES = 64 << 20
MOST_TASKS = 100_000
_READ_BYTES = 1 << 20
_SIGNATURE = b"\x1f\x8b\x08"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_TYPE = "application/http; msgtype=response"

RECORDS = (
    "page_id string, url string, record_type string, payload_bytes long, payload_digest string, "
    "refers_to string, payload binary"
)


def _urn(page_id: str | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(urn: str | None) -> str | None:
    return (urn or "")[len("<urn:page:") : -1] or None


def record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """A compressed WARC record: a response, or a revisit of the page ``refers_to``.

    Line breaks in a URL are percent-encoded.  A page without URL is archived under its record id.
    """
    uri = (url or _urn(page_id)[1:-1]).replace("\r", "%0D").replace("\n", "%0A")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _urn(page_id),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": _TYPE,
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": _urn(refers_to)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def parse(data: bytes) -> tuple | None:
    """The columns of ``RECORDS`` from an uncompressed record, or None if it holds no page."""
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = _fields(head)
    kind = warc.get("warc-type")
    if kind not in ("response", "revisit"):
        return None
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(warc["warc-payload-digest"].removeprefix("sha1:")).hex()
    size: int | None = len(payload)
    if kind == "revisit":
        declared = _fields(http).get("content-length")
        size, payload = None if declared is None else int(declared), None
    elif hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"record {warc.get('warc-record-id')}: payload doesn't match its digest")
    page_id, refers_to = (_page_id(warc.get(k)) for k in ("warc-record-id", "warc-refers-to"))
    return page_id, warc.get("warc-target-uri"), kind, size, digest, refers_to, payload


class _Window(NamedTuple):
    """A part of a file in memory."""

    start: int
    data: bytes


class ArchiveRange:
    """The records of an archive that start in a byte range."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self.file, self.start, self.end = file, start, end
        self.window = _Window(start, b"")

    def _bytes(self, at: int) -> memoryview:
        """What the window holds from ``at`` on, after reading on if that is nothing."""
        if not self.window.start <= at < self.window.start + len(self.window.data):
            self.window = _Window(at, self.file.read_at(_READ_BYTES, at))
        return memoryview(self.window.data)[at - self.window.start :]

    def _member(self, at: int) -> tuple[bytes, int]:
        """The decoded gzip member at a place, and where it ends."""
        decoder = zlib.decompressobj(wbits=31)
        parts = []
        while not decoder.eof:
            data = self._bytes(at)
            if not data:
                raise EOFError(f"archive ends inside the record before byte {at}")
            parts.append(decoder.decompress(data))
            at += len(data)
        return b"".join(parts), at - len(decoder.unused_data)

    def _is_record(self, at: int) -> bool:
        """Whether a gzip member starts here and its first bytes are a WARC version line."""
        decoder = zlib.decompressobj(wbits=31)
        head = b""
        try:
            while len(head) < 5 and not decoder.eof:
                data = self._bytes(at)
                if not data:
                    break
                head += decoder.decompress(data, 64)
                at += len(data)
        except zlib.error:
            return False
        return head.startswith(b"WARC/")

    def _first(self) -> int | None:
        """The first record start in the range."""
        at = self.start
        while at < self.end:
            # Two more bytes, for a signature that starts at the end of what was read.
            data = self.file.read_at(min(_READ_BYTES, self.end - at) + len(_SIGNATURE) - 1, at)
            found = data.find(_SIGNATURE)
            while found >= 0:
                if self._is_record(at + found):
                    return at + found
                found = data.find(_SIGNATURE, found + 1)
            at += _READ_BYTES
        return None

    def __iter__(self) -> Iterator[bytes]:
        at = self._first()
        while at is not None and at < self.end and len(self._bytes(at)):
            data, at = self._member(at)
            yield data


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The store and the path that a URI names; Spark's usual name for S3 is s3a."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def write_archives(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html"
) -> DataFrame:
    """Write one record per page to compressed archives in ``folder``; returns path and n_bytes.

    Of pages with equal payloads of at least ``REVISIT_BYTES`` bytes, the one with the largest key
    is stored as a response and the others as revisits of it.  Smaller payloads, and pages without
    a key, are always responses; rows that repeat the largest key are all responses.  A null
    payload is an empty one; other columns are ignored.  Each task writes a file of its own, which
    counts only if the task ends well, so a task can run again.
    """
    data = F.coalesce(F.col(payload).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(
        F.col(key).alias("id"), F.col(url).cast("string").alias("url"), data.alias("payload")
    ).withColumn(
        # Small payloads get no digest, so they match nothing.
        "digest", F.when(F.octet_length("payload") >= REVISIT_BYTES, F.sha1("payload"))
    )
    originals = (
        rows.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.max("id").alias("original"), F.count("id").alias("n"))
        .filter("n > 1")
        .select("digest", "original")
    )
    # Without a digest, rows are dealt by their own values instead of all to one task.
    rows = rows.withColumn("digest", F.coalesce("digest", F.xxhash64("id", "url").cast("string")))
    linked = rows.join(originals, "digest", "left").select(
        F.col("id").cast("string").alias("id"),
        "url",
        "payload",
        F.when(F.col("id") < F.col("original"), F.col("original")).cast("string").alias("refers_to"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _file_system(folder)
        store.create_dir(root, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        size = 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as file:
            for batch in batches:
                for row in zip(*(c for c in batch.columns)):
                    size += file.write(record(*(value.as_py() for value in row)))
        yield pa.RecordBatch.from_pydict({"path": [f"{folder.rstrip('/')}/{name}"], "n_bytes": [size]})

    return stored(linked.mapInArrow(write, "path string, n_bytes long"), "archive-list")


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The page records of archives, given as rows of path and n_bytes; see ``RECORDS``.

    payload_bytes and payload_digest (SHA-1, hexadecimal) are those of the full payload, also for
    revisits, whose payload is null.  Byte ranges of ``split_bytes`` are dealt to as many tasks, or to
    ``MOST_TASKS`` if there are more.
    """
    ranges = archives.agg(F.sum(F.ceil(F.col("n_bytes") / split_bytes))).first()[0] or 1
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_bytes") - 1, F.lit(split_bytes)))
    splits = archives.filter("n_bytes > 0").select("path", "n_bytes", start.alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split(" ")[0] for c in RECORDS.split(", ")]
        types = [pa.string()] * 3 + [pa.int64()] + [pa.string()] * 2 + [pa.binary()]

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for split in batch.to_pylist():
                store, path = _file_system(split["path"])
                end = min(split["start"] + split_bytes, split["n_bytes"])
                rows, size = [], 0
                with store.open_input_file(path) as file:
                    for data in ArchiveRange(file, split["start"], end):
                        if found := parse(data):
                            rows.append(found)
                            size += len(data)
                        if size >= 8 << 20:
                            yield table(rows)
                            rows, size = [], 0
                if rows:
                    yield table(rows)

    # Spark would join partitions of so few bytes if it were free to choose their number.
    return splits.repartition(min(int(ranges), MOST_TASKS)).mapInArrow(read, RECORDS)


def archive_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every stored page, read the archives back, and list what each record holds."""
    target = f"{checkpoint_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    archives = write_archives(read_table(spark, folder, "pages"), target)
    return read_archives(archives).select(
        F.col("page_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )
