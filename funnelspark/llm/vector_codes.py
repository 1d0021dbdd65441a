"""Short codes for vectors: each part of a vector becomes the index of its nearest codebook entry.

Components count as whole numbers and codebooks are fitted in whole numbers, so every result is exact
and does not depend on how Spark divides the work.  The nearest entry is found by moving along lists of
neighbours: every entry knows the others by distance, the search continues in the list of each better
entry it meets, and it ends where the next neighbour is over twice as far away as the vector itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.llm.storage import broadcast_if_small, stored
from funnelspark.sources.tables import read_table

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
_LONGEST = 2**63 - 1

Codebook = np.ndarray
"""The entries of one part, a row each."""


def nearest_entries(points: np.ndarray, entries: Codebook) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, ties to the lower index, and its squared distance."""
    apart = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
    neighbours = np.argsort(apart, axis=1, kind="stable")
    apart = np.take_along_axis(apart, neighbours, axis=1)

    best = np.zeros(len(points), int)
    distance = ((points - entries[0]) ** 2).sum(axis=1)
    place = np.zeros(len(points), int)
    visited = np.zeros((len(points), len(entries)), bool)
    visited[:, 0] = True
    searching = np.arange(len(points))
    while len(searching):
        searching = searching[place[searching] < len(entries)]
        # Distances are squared, so twice the distance is four times as much here.
        near = apart[best[searching], place[searching]] <= 4 * distance[searching]
        searching = searching[near.astype(bool)]
        entry = neighbours[best[searching], place[searching]]
        place[searching] += 1
        new = ~visited[searching, entry]
        point, entry = searching[new], entry[new]
        visited[point, entry] = True
        found = ((points[point] - entries[entry]) ** 2).sum(axis=1)
        better = (found < distance[point]) | ((found == distance[point]) & (entry < best[point]))
        point = point[better]
        best[point], distance[point], place[point] = entry[better], found[better], 0
    return best, distance


def _table(components: pa.Array, width: int) -> np.ndarray:
    """Rows of components, padded with zeros; Python integers where squares could exceed 64 bits."""
    lengths = pa.compute.list_value_length(components).to_numpy(zero_copy_only=False)
    table = np.zeros((len(components), width), np.int64)
    table[np.arange(width) < lengths[:, None]] = components.flatten().to_numpy()
    largest = max(abs(int(table.min(initial=0))), int(table.max(initial=0)))
    return table if 4 * largest**2 * max(width, 1) < 2**62 else table.astype(object)


def _parts(table: np.ndarray, parts: int) -> list[np.ndarray]:
    cuts = [table.shape[1] * i // parts for i in range(parts + 1)]
    return [table[:, a:b] for a, b in zip(cuts, cuts[1:])]


def _comparable(points: np.ndarray, entries: Codebook) -> Codebook:
    """The entries in the number type of the points, if that holds them safely."""
    small = all(abs(int(x)) < 2**28 for x in entries.flat)
    return entries.astype(np.int64) if small and points.dtype != object else entries


def _totals(vectors: DataFrame, codebooks: list[Codebook], width: int) -> DataFrame:
    """How many vectors chose each entry, and the sums of their components."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(codebooks), len(codebooks[0])), int)
        sums = [np.zeros(book.shape, object) for book in codebooks]
        for batch in batches:
            for i, points in enumerate(_parts(_table(batch.column(0), width), len(codebooks))):
                chosen, _ = nearest_entries(points, _comparable(points, codebooks[i]))
                members = np.arange(len(codebooks[i]))[:, None] == chosen
                counts[i] += members.sum(axis=1)
                sums[i] += members.astype(points.dtype) @ points
        rows = [
            (i, entry, position, int(counts[i, entry]), Decimal(int(total)))
            for i, book in enumerate(sums)
            for (entry, position), total in np.ndenumerate(book)
            if counts[i, entry]
        ]
        names = ["part", "entry", "position", "members", "total"]
        types = [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.decimal128(38, 0)]
        columns = zip(*rows) if rows else ((),) * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    found = vectors.select("components").mapInArrow(
        add, "part int, entry int, position int, members long, total decimal(38,0)"
    )
    return found.groupBy("part", "entry", "position").agg(
        F.sum("members").alias("members"), F.sum("total").alias("total")
    )


def fit_codebooks(
    vectors: DataFrame, width: int, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> list[Codebook]:
    """A codebook for each part, from a stored table of id and components.

    The entries start as the parts of the vectors with the smallest ids.  In each round, every entry
    becomes the mean of the parts nearest to it, rounded down; an entry without any stays.  Only the
    codebooks reach the driver, whose size does not depend on the number of vectors.
    """
    first = vectors.orderBy("id", "components").limit(entries).toArrow()["components"].combine_chunks()
    codebooks = [part.astype(object) for part in _parts(_table(first, width), parts)]
    for _ in range(rounds if len(first) else 0):
        for row in _totals(vectors, codebooks, width).collect():
            codebooks[row.part][row.entry, row.position] = int(row.total) // row.members
    return codebooks


def codebook_digest(codebooks: list[Codebook]) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and position."""
    text = ",".join(str(int(x)) for book in codebooks for x in book.flat)
    return hashlib.sha256(text.encode()).hexdigest()


def vector_codes(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> tuple[DataFrame, list[Codebook]]:
    """Codes of all vectors, and the codebooks that turn them back into vectors.

    The table has the row of each vector (as struct ``row``, without the vector itself), code (the
    index of the nearest entry of each part) and error (the squared distances summed over the parts).
    Components count as floor(scale * x), limited to 64 bits; an error beyond 64 bits counts as the
    largest long.  Rows without a key, and vectors that are null or hold null or non-finite components,
    are left out.  Shorter vectors count as padded with zeros.  Repeated rows each get a code.  With
    fewer vectors than entries, codebooks have one entry per vector.
    """
    if entries > 256:
        raise ValueError("a codebook has at most 256 entries")
    finite = F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    kept = F.struct(*(F.col(f"`{c}`") for c in vectors.columns if c != vector))
    usable = stored(
        vectors.filter(F.col(key).isNotNull() & F.col(vector).isNotNull() & finite).select(
            kept.alias("row"), F.col(key).alias("id"), whole.alias("components")
        ),
        "whole-vectors",
    )
    width = usable.agg(F.max(F.size("components"))).first()[0] or 0
    codebooks = fit_codebooks(usable, width, parts, entries, rounds)

    def encode(components: pa.Array) -> pa.Array:
        codes, errors = np.zeros((len(components), parts), np.uint8), 0
        for i, points in enumerate(_parts(_table(components, width), parts)):
            codes[:, i], distance = nearest_entries(points, _comparable(points, codebooks[i]))
            errors = errors + distance
        return pa.StructArray.from_arrays(
            [
                pa.array([row.tobytes() for row in codes], pa.binary()),
                pa.array([min(int(e), _LONGEST) for e in errors], pa.int64()),
            ],
            ["code", "error"],
        )

    encode.__annotations__ = {"components": pa.Array, "return": pa.Array}
    coded = F.arrow_udf(encode, "code binary, error long").asNondeterministic()("components")
    return usable.select("row", coded.alias("c")).select("row", "c.code", "c.error"), codebooks


def vector_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Codes and errors of all stored embeddings, with the error of everything under the same label."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "label", "embedding")
    codes, codebooks = vector_codes(vectors)
    codes = stored(codes.select("row.vec_id", "row.label", "code", "error"), "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("of")).agg(
        F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit(_LONGEST)).cast("long").alias("label_error")
    )
    by_label = broadcast_if_small(stored(by_label, "label-errors"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"),
    )
