"""Exact nearest vectors by inner product, with a uniform threshold over partial scores.

The dimensions are divided into lists, each giving a partial score.  First every block of vectors
reports the totals of the entries that lead its lists; the k-th best of them is a cutoff that no
result can lie below.  A total that reaches the cutoff needs a partial score of at least the
cutoff divided by the number of lists, so only such entries are collected and resolved exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelspark.llm.storage import stored
from funnelspark.sources.tables import read_table

NEIGHBOURS = 5
SCALE = 256
LISTS = 2
BLOCK_ROWS = 1024
_BLOCK = "block long, width int, ids binary, parts binary"
_ENTRIES = "query_row long, query_id long, vec_id long, score long"
_LOWEST = np.iinfo(np.int64).min


def vector_blocks(vectors: DataFrame) -> DataFrame:
    """Rows of (id, integer components) packed into blocks of at most ``BLOCK_ROWS`` vectors."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                ids, rows = batch.slice(at, BLOCK_ROWS).columns
                lengths = pa.compute.list_value_length(rows).to_numpy()
                table = np.zeros((len(ids), max(lengths)), np.int64)
                table[np.arange(table.shape[1]) < lengths[:, None]] = rows.flatten().to_numpy()
                block = [number, table.shape[1], ids.to_numpy().tobytes(), table.tobytes()]
                yield pa.RecordBatch.from_pydict(
                    dict(zip(("block", "width", "ids", "parts"), ([x] for x in block))),
                    pa.schema([("block", pa.int64()), ("width", pa.int32()), ("ids", pa.binary()), ("parts", pa.binary())]),
                )
                number += 1

    return vectors.mapInArrow(pack, _BLOCK)


def partial_scores(queries: np.ndarray, vectors: np.ndarray, lists: int) -> np.ndarray:
    """Partial inner products, exact, by list of dimensions, query and vector."""
    width = max(queries.shape[1], vectors.shape[1])
    queries, vectors = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (queries, vectors))
    largest = [float(np.abs(x.astype(float)).max(initial=0)) for x in (queries, vectors)]
    if largest[0] * largest[1] * max(width, 1) < 2**53:
        queries, vectors = queries.astype(float), vectors.astype(float)
    cuts = [width * i // lists for i in range(lists + 1)]
    return np.stack(
        [queries[:, a:b] @ vectors[:, a:b].T for a, b in zip(cuts, cuts[1:])]
    ).astype(np.int64)


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Which entries are among the k best of their query: higher scores, then smaller ids."""
    order = np.lexsort((ids, -scores, query))
    first = np.searchsorted(query[order], query[order], "left")
    return order[np.arange(len(order)) - first < k]


def leading_entries(parts: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The entries with the k highest partial scores of each query in any list."""
    k = min(k + 1, parts.shape[2])
    lead = np.argpartition(-parts, k - 1, axis=2)[:, :, :k]
    chosen = np.zeros(parts.shape[1:], bool)
    np.put_along_axis(chosen, np.concatenate(list(lead), axis=1), True, axis=1)
    return np.nonzero(chosen & ~own)


def sufficient_entries(parts: np.ndarray, own: np.ndarray, cutoff: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entries with a partial score high enough for a total that reaches the cutoff."""
    # In whole numbers: partial * lists >= cutoff is partial >= ceil(cutoff / lists).
    needed = (cutoff + len(parts) - 1) // len(parts)
    return np.nonzero((parts.max(axis=0) >= needed[:, None]) & ~own)


def _score_blocks(
    pairs: DataFrame, k: int, choose: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple]
) -> DataFrame:
    """Totals of the chosen entries of each pair of blocks, the k best per query and block."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = (np.frombuffer(row[x], np.int64) for x in ("ids", "query_ids"))
                vectors = np.frombuffer(row["parts"], np.int64).reshape(len(ids), row["width"])
                queries = np.frombuffer(row["query_parts"], np.int64).reshape(len(query_ids), row["query_width"])
                cutoff = np.full(len(query_ids), _LOWEST)
                for known in row["cutoffs"] or ():
                    cutoff[known["place"]] = known["cutoff"]
                parts = partial_scores(queries, vectors, LISTS)
                query, vector = choose(parts, query_ids[:, None] == ids, cutoff)
                totals = parts[:, query, vector].sum(axis=0)
                reached = totals >= cutoff[query]
                query, vector, totals = query[reached], vector[reached], totals[reached]
                kept = _best(query, ids[vector], totals, k)
                columns = [
                    row["query_block"] * BLOCK_ROWS + query[kept],
                    query_ids[query[kept]],
                    ids[vector[kept]],
                    totals[kept],
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], ["query_row", "query_id", "vec_id", "score"]
                )

    return pairs.mapInArrow(score, _ENTRIES)


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    k: int = NEIGHBOURS,
    key: str = "vec_id",
    vector: str = "embedding",
    scale: int = SCALE,
) -> DataFrame:
    """The k vectors with the highest inner product for every query, with exact integer scores.

    Components count as floor(scale * x).  Rows: query_id, rank (from 1), vec_id, score; equal
    scores rank by smaller vec_id.  Rows without a key, and vectors that are null or hold null or
    non-finite components, take no part; a shorter vector counts as padded with zeros.  A query's
    own row is every row with its key.  With fewer than k candidates all are returned.  Other
    columns are ignored, whatever their names.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    usable = vectors.filter(F.col(key).isNotNull() & F.col(vector).isNotNull() & finite)
    row = (F.col(key).cast("long").alias("id"), whole.alias("components"))
    blocks = stored(vector_blocks(usable.select(*row)), "vector-blocks")
    queries = stored(vector_blocks(usable.filter(is_query).select(*row)), "query-blocks").select(
        *(F.col(c).alias(f"query_{c}") for c in ("block", "width", "ids", "parts"))
    )
    no_cutoffs = F.lit(None).cast("array<struct<place:long,cutoff:long>>")
    local = _score_blocks(
        blocks.crossJoin(queries.withColumn("cutoffs", no_cutoffs)),
        k,
        lambda parts, own, _: leading_entries(parts, own, k),
    )
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    cutoffs = (
        local.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .filter(F.col("rank") == k)
        .groupBy(F.shiftright("query_row", BLOCK_ROWS.bit_length() - 1).alias("query_block"))
        .agg(
            F.collect_list(
                F.struct(
                    F.pmod("query_row", F.lit(BLOCK_ROWS)).cast("long").alias("place"),
                    F.col("score").alias("cutoff"),
                )
            ).alias("cutoffs")
        )
    )
    found = _score_blocks(
        blocks.crossJoin(queries.join(cutoffs, "query_block", "left")), k, sufficient_entries
    )
    return (
        found.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest stored embeddings of every fiftieth one."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
