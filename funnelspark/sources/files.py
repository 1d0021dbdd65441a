"""Ingest of landed export files: decompress, sniff, parse and clean.

``export_files`` holds one row per landed file with its raw bytes.  Decoding a file is
inherently per file (gzip and ZIP streams do not split), so one ``mapInArrow`` task
turns each file into long-format cells with the standard library's ``csv`` reader.
Everything after that (header cleaning, empty-row removal, choosing the current file,
renaming by saved mappings, reports) is ordinary Spark over the cells.

Cells use ``row_id`` 0 for the header line and 1.. for data lines.
"""

from __future__ import annotations

import csv
import gzip
import io
import lzma
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelspark.functions.text import strip_ws
from funnelspark.sources.tables import read_table

ALLOWED_SUFFIXES = (".csv", ".tsv", ".txt", ".gz", ".gzip", ".zip")
ZIP_MEMBER_SUFFIXES = (".csv", ".tsv", ".txt")
SEPARATORS = [",", "\t", ";", "|"]
SNIFF_CHARS = 10_000
# Field texts read as missing values.
NULL_TOKENS = frozenset([
    "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>", "#NA",
    "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
])
GZIP_MAGIC = b"\x1f\x8b"
ZIP_MAGIC = b"PK\x03\x04"
# Damaged data, encrypted members, and compression methods that are not known.
UNREADABLE_ARCHIVE = (
    zipfile.BadZipFile, zlib.error, lzma.LZMAError, RuntimeError, NotImplementedError, OSError,
    EOFError, ValueError,
)

PARSED_SCHEMA = (
    "kind string, file_id bigint, format string, member string, status string, reason string, "
    "encoding string, separator string, header_fields int, row_id bigint, col_pos int, "
    "column_name string, value string"
)


def _payload(name: str, content: bytes):
    """(format, member, payload bytes, rejection reason) of one landed file."""
    low = name.lower()
    if low.endswith((".gz", ".gzip")) or content[:2] == GZIP_MAGIC:
        try:
            return "gzip", None, gzip.decompress(content), None
        except (OSError, EOFError, ValueError, zlib.error) as exc:
            return "gzip", None, None, f"broken gzip stream: {type(exc).__name__}"
    if low.endswith(".zip") or content[:4] == ZIP_MAGIC:
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                for info in archive.infolist():
                    if info.filename.lower().endswith(ZIP_MEMBER_SUFFIXES):
                        return "zip", info.filename, archive.read(info), None
            return "zip", None, None, "no .csv, .tsv or .txt member in archive"
        except UNREADABLE_ARCHIVE as exc:
            return "zip", None, None, f"unreadable archive: {type(exc).__name__}"
    return "plain", None, content, None


def _decode(payload: bytes) -> tuple[str, str]:
    """(encoding name, text without byte-order mark)."""
    if payload[:2] in (b"\xff\xfe", b"\xfe\xff"):
        return "utf-16", payload.decode("utf-16", errors="replace")
    if payload[:3] == b"\xef\xbb\xbf":
        return "utf-8-sig", payload.decode("utf-8-sig", errors="replace")
    try:
        return "utf-8", payload.decode("utf-8")
    except UnicodeDecodeError:
        return "latin-1", payload.decode("latin-1")


def _separator(text: str) -> str:
    head = text[:SNIFF_CHARS]
    counts = [head.count(s) for s in SEPARATORS]
    best = max(counts)
    return SEPARATORS[counts.index(best)] if best > 0 else ","


def _records(text: str, sep: str):
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=sep, quotechar='"',
                        doublequote=True, strict=False)
    for record in reader:
        if record:
            yield record


def _cell(value: str):
    return None if value == "" or value in NULL_TOKENS else value


def parse_file(file_id: int, name: str, content: bytes, cells: bool = True,
               plain_only: bool = False) -> Iterator[dict]:
    """Status record, then (optionally) the cell records, of one landed file.

    With ``plain_only`` the bytes are read as delimited text whatever the file name.
    """
    if plain_only:
        fmt, member, payload, reason = "plain", None, content or b"", None
    else:
        fmt, member, payload, reason = _payload(name, content or b"")
    base = {"file_id": file_id, "format": fmt, "member": member}
    if payload is None:
        yield {**base, "kind": "file", "status": "rejected", "reason": reason}
        return
    if len(payload) == 0:
        yield {**base, "kind": "file", "status": "empty", "reason": "empty payload"}
        return
    encoding, text = _decode(payload)
    sep = _separator(text)
    records = _records(text, sep)
    header = next(records, None)
    yield {**base, "kind": "file", "status": "ok", "encoding": encoding, "separator": sep,
           "header_fields": len(header) if header else 0}
    if header is None or not cells:
        return
    width = len(header)
    for pos, title in enumerate(header, start=1):
        yield {**base, "kind": "cell", "row_id": 0, "col_pos": pos, "column_name": title,
               "value": title}
    for row_id, record in enumerate(records, start=1):
        if len(record) > width:
            continue
        padded = record + [""] * (width - len(record))
        for pos, (title, value) in enumerate(zip(header, padded), start=1):
            yield {**base, "kind": "cell", "row_id": row_id, "col_pos": pos,
                   "column_name": title, "value": _cell(value)}


# So many records at a time are Python objects, whatever the size of a file.
CHUNK_RECORDS = 10_000
_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32()}
_ARROW_SCHEMA = pa.schema([(name, _ARROW_TYPES[kind]) for name, kind in
                           (c.split() for c in PARSED_SCHEMA.split(", "))])


def _parse_batches(batches: Iterator[pa.RecordBatch], cells: bool,
                   plain_only: bool) -> Iterator[pa.RecordBatch]:
    """Records of every file in the batches, emitted in bounded chunks.

    One file's bytes at a time are taken out of a batch.
    """
    csv.field_size_limit(sys.maxsize)
    for batch in batches:
        chunk: list[dict] = []
        for file_id, name, content in zip(*(batch.column(c) for c in
                                            ("file_id", "file_name", "content"))):
            for record in parse_file(file_id.as_py(), str(name.as_py()), content.as_py() or b"",
                                     cells, plain_only):
                chunk.append(record)
                if len(chunk) >= CHUNK_RECORDS:
                    yield pa.RecordBatch.from_pylist(chunk, schema=_ARROW_SCHEMA)
                    chunk = []
        if chunk:
            yield pa.RecordBatch.from_pylist(chunk, schema=_ARROW_SCHEMA)


def parse_exports(export_files: DataFrame, cells: bool = True,
                  plain_only: bool = False) -> DataFrame:
    """Status and cell records of every landed file (see :data:`PARSED_SCHEMA`).

    Files are spread over tasks by ``file_id`` so that large files do not queue behind
    one another in a single input partition, and each goes to Python by itself, so that
    Python's memory does not grow with the number of files.  The records are then
    hash-partitioned by (file_id, row_id): every consumer in a plan (header cleaning, empty-row removal,
    counts) reads that one shuffle, which adaptive execution reuses, so the Python parse
    runs once per file per job, and the cells of one large file are spread over tasks.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _parse_batches(batches, cells, plain_only)

    files = export_files.select("file_id", "file_name", "content")
    parsed = files.groupBy("file_id").applyInArrow(parse, PARSED_SCHEMA)
    return parsed.repartition(F.col("file_id"), F.col("row_id"))


def sniff_files(parsed: DataFrame) -> DataFrame:
    """file_id, encoding, separator, header_fields of every readable non-empty file."""
    return parsed.filter((F.col("kind") == "file") & (F.col("status") == "ok")).select(
        "file_id", "encoding", "separator", "header_fields")


def plain_files(export_files: DataFrame) -> DataFrame:
    """Non-empty files whose bytes open neither as gzip nor as ZIP."""
    magic = F.hex(F.substring("content", 1, 4))
    return export_files.filter(
        (F.length("content") > 0) & ~magic.startswith("1F8B") & (magic != "504B0304"))


def read_delimited(export_files: DataFrame) -> DataFrame:
    """Cells of plain delimited files: one row per kept data line and header position."""
    parsed = parse_exports(plain_files(export_files), plain_only=True)
    return parsed.filter((F.col("kind") == "cell") & (F.col("row_id") > 0)).select(
        "file_id", "row_id", "col_pos", "column_name", "value")


def read_compressed(parsed: DataFrame) -> DataFrame:
    """Cells of every file that opens, with its format and ZIP member."""
    return parsed.filter((F.col("kind") == "cell") & (F.col("row_id") > 0)).select(
        "file_id", "row_id", "col_pos", "column_name", "value", "format", "member")


def rejected_files(parsed: DataFrame) -> DataFrame:
    """file_id, format, reason of every file whose bytes do not open."""
    return parsed.filter((F.col("kind") == "file") & (F.col("status") == "rejected")).select(
        "file_id", "format", "reason")


def clean_name(col):
    """Header text to a column name: lower-case, trimmed, spaces to '_', only [a-z0-9_]."""
    return F.regexp_replace(F.replace(strip_ws(F.lower(col)), F.lit(" "), F.lit("_")),
                            "[^a-z0-9_]", "")


def clean_headers(parsed: DataFrame) -> DataFrame:
    """file_id, col_pos, column_name of the kept (non-blank) header columns, deduplicated."""
    header = parsed.filter((F.col("kind") == "cell") & (F.col("row_id") == 0)).select(
        "file_id", "col_pos", "column_name")
    kept = header.filter(strip_ws(F.col("column_name")) != "").withColumn(
        "base", clean_name(F.col("column_name")))
    nth = F.row_number().over(Window.partitionBy("file_id", "base").orderBy("col_pos"))
    return kept.withColumn("n", nth).select(
        "file_id", "col_pos",
        F.when(F.col("n") == 1, F.col("base")).otherwise(
            F.concat(F.col("base"), F.lit("_"), F.col("n").cast("string"))).alias("column_name"))


def clean_cells(parsed: DataFrame) -> DataFrame:
    """Data cells of kept columns with cleaned names, and a flag for all-empty rows."""
    cells = parsed.filter((F.col("kind") == "cell") & (F.col("row_id") > 0)).select(
        "file_id", "row_id", "col_pos", "value")
    named = cells.join(clean_headers(parsed), ["file_id", "col_pos"])
    any_value = F.max(F.col("value").isNotNull()).over(Window.partitionBy("file_id", "row_id"))
    return named.withColumn("__has_value", any_value)


def clean_table(parsed: DataFrame) -> DataFrame:
    """file_id, row_id, col_pos, column_name, value after cleaning."""
    return clean_cells(parsed).filter("__has_value").select(
        "file_id", "row_id", "col_pos", "column_name", "value")


SIZE_CLASSES = [(10, "small"), (50, "medium"), (200, "large")]


def file_checks(export_files: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per file: size, size class, allowed suffix, clean-table counts and acceptance."""
    mb = F.length("content") / F.lit(1048576.0)
    size_class = F.lit("huge")
    for limit, label in reversed(SIZE_CLASSES):
        size_class = F.when(mb < limit, F.lit(label)).otherwise(size_class)
    low = F.lower("file_name")
    allowed = F.lit(False)
    for suffix in ALLOWED_SUFFIXES:
        allowed = allowed | low.endswith(suffix)
    cells = clean_cells(parsed)
    per_row = cells.groupBy("file_id", "row_id").agg(F.max("__has_value").alias("kept"))
    rows = per_row.groupBy("file_id").agg(F.count_if("kept").alias("rows"),
                                          F.count_if(~F.col("kept")).alias("empty_rows"))
    cols = clean_headers(parsed).groupBy("file_id").agg(F.count(F.lit(1)).alias("columns"))
    opened = parsed.filter((F.col("kind") == "file") & (F.col("status") != "rejected")).select(
        "file_id", F.lit(True).alias("opens"))
    base = export_files.select(
        "file_id", "workspace_id", "file_type", "file_name", "landed_at",
        F.length("content").cast("bigint").alias("size_bytes"),
        size_class.alias("size_class"), allowed.alias("allowed_suffix"))
    out = base.join(opened, "file_id", "left").join(rows, "file_id", "left").join(
        cols, "file_id", "left")
    ok = (F.col("allowed_suffix") & F.coalesce("opens", F.lit(False))
          & (F.coalesce("rows", F.lit(0)) > 0) & (F.coalesce("columns", F.lit(0)) > 0))
    reason = (F.when(~F.col("allowed_suffix"), F.lit("disallowed suffix"))
              .when(~F.coalesce("opens", F.lit(False)), F.lit("broken compression or archive"))
              .when(F.coalesce("rows", F.lit(0)) == 0, F.lit("no rows"))
              .when(F.coalesce("columns", F.lit(0)) == 0, F.lit("no columns")))
    return out.select(
        "file_id", "workspace_id", "file_type", "file_name", "landed_at", "size_bytes",
        "size_class", "allowed_suffix", F.when(ok, "ok").otherwise("rejected").alias("status"),
        F.when(~ok, reason).alias("reason"),
        F.when(ok, F.coalesce("rows", F.lit(0))).otherwise(0).cast("bigint").alias("rows"),
        F.when(ok, F.coalesce("columns", F.lit(0))).otherwise(0).cast("int").alias("columns"),
        F.when(ok, F.coalesce("empty_rows", F.lit(0))).otherwise(0).cast("bigint")
        .alias("empty_rows_removed"),
    )


def ingest_report(export_files: DataFrame, parsed: DataFrame) -> DataFrame:
    return file_checks(export_files, parsed).select(
        "file_id", "file_name", "size_bytes", "size_class", "allowed_suffix", "status", "rows",
        "columns", "empty_rows_removed")


def _parsed(spark: SparkSession, base_dir: str):
    files = read_table(spark, base_dir, "export_files")
    return files, parse_exports(files)


def sniff_files_job(spark: SparkSession, base_dir: str):
    return sniff_files(parse_exports(read_table(spark, base_dir, "export_files"), cells=False))


def read_delimited_job(spark: SparkSession, base_dir: str):
    return read_delimited(read_table(spark, base_dir, "export_files"))


def read_compressed_job(spark: SparkSession, base_dir: str):
    return read_compressed(_parsed(spark, base_dir)[1])


def clean_table_job(spark: SparkSession, base_dir: str):
    return clean_table(_parsed(spark, base_dir)[1])


def ingest_report_job(spark: SparkSession, base_dir: str):
    return ingest_report(*_parsed(spark, base_dir))
