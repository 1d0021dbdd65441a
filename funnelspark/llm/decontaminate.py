"""Finding benchmark passages in training documents with suffix arrays, and removing those documents.

The documents of a task are indexed shard by shard: the starts of all passages that could hold a
benchmark window are sorted by the words that follow.  Every suffix of the benchmark texts is then
looked up by binary search, which gives each verbatim occurrence and its place.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import repeat
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelspark.llm.columns import per_text
from funnelspark.sources.tables import read_table

WINDOW_WORDS = 13
# A document is contaminated if at least one in so many of its words lies in a benchmark window.
ONE_WORD_IN = 20
# Benchmark text that one index may hold, in bytes; a larger benchmark is searched in parts.
INDEX_BYTES = 32 << 20
# Passage starts sorted together.
SHARD_STARTS = 50_000

# Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
)

MATCH = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("item_word", T.LongType()),
        T.StructField("doc_word", T.LongType()),
        T.StructField("n_words", T.LongType()),
    ]
)
OVERLAP = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("hits", T.ArrayType(T.ArrayType(T.LongType()))),
        T.StructField("matches", T.ArrayType(MATCH)),
    ]
)


def words(text: bytes | None) -> list[bytes]:
    """The words of a text: runs of ASCII letters, digits and any non-ASCII characters."""
    return (text or b"").translate(_WORD_BYTES).split()


class BenchmarkIndex(NamedTuple):
    """The windows of a benchmark, with its words as numbers from 1."""

    codes: dict[bytes, int]
    windows: np.ndarray  # distinct windows, one row each, padded with zeros
    lengths: np.ndarray  # words in each window
    places: list[list[tuple[str, int]]]  # items and word positions where each window stands
    shortest: np.ndarray  # by first word: the fewest words of a window that starts with it


def benchmark_index(items: list[tuple[str, bytes | None]], window: int) -> BenchmarkIndex:
    """Index the windows of ``window`` words; a shorter item is one window."""
    codes: dict[bytes, int] = {}
    found: dict[tuple[int, ...], list[tuple[str, int]]] = defaultdict(list)
    for item_id, text in items:
        item = [codes.setdefault(w, len(codes) + 1) for w in words(text)]
        for at in range(max(1, len(item) - window + 1)) if item else ():
            found[tuple(item[at : at + window])].append((item_id, at))
    table = np.zeros((len(found), window), np.uint32)
    shortest = np.full(len(codes) + 1, np.iinfo(np.int64).max)
    lengths = np.array([len(k) for k in found], np.int64)
    for row, key in enumerate(found):
        table[row, : len(key)] = key
        shortest[key[0]] = min(shortest[key[0]], len(key))
    return BenchmarkIndex(codes, table, lengths, list(found.values()), shortest)


def _sortable(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that compare like the rows."""
    data = np.ascontiguousarray(rows.astype(">u4"))
    return data.view(f"S{4 * rows.shape[1]}").ravel()


def occurrences(index: BenchmarkIndex, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every place in a text where a window stands: positions, and which window.

    ``codes`` holds word numbers, 0 for words that no benchmark has and between documents.
    """
    width = index.windows.shape[1]
    if not len(index.windows):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = np.append(codes, np.zeros(width, codes.dtype))
    breaks = np.flatnonzero(codes == 0)
    # Only where enough known words follow can a window begin.
    known = np.flatnonzero(codes)
    ahead = breaks[np.searchsorted(breaks, known)] - known
    starts = known[ahead >= index.shortest[codes[known]]]
    wanted = _sortable(index.windows)
    # The last string that a window's words can begin: its missing words count as the largest.
    beyond = index.windows.copy()
    beyond[np.arange(width) >= index.lengths[:, None]] = np.iinfo(np.uint32).max
    beyond_last = _sortable(beyond)
    positions, which = [], []
    for at in range(0, len(starts), SHARD_STARTS):
        shard = starts[at : at + SHARD_STARTS]
        suffixes = codes[shard[:, None] + np.arange(width)]
        suffixes[np.logical_or.accumulate(suffixes == 0, axis=1)] = 0
        suffixes = _sortable(suffixes)
        order = np.argsort(suffixes, kind="stable")
        array = suffixes[order]
        low = np.searchsorted(array, wanted, "left")
        high = np.searchsorted(array, beyond_last, "right")
        found = np.flatnonzero(high > low)
        count = (high - low)[found]
        inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        positions.append(shard[order[np.repeat(low[found], count) + inside]])
        which.append(np.repeat(found, count))
    if not positions:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(positions), np.concatenate(which)


def _longest(index: BenchmarkIndex, found: list[tuple[int, int]]) -> list[tuple[str, int, int, int]]:
    """Join window occurrences of one document that continue each other into longest matches.

    An item may repeat a passage: a match inside a longer one with the same item is left out, and of
    equal matches the first place in the item stays.
    """
    runs: list[list] = []
    open_: dict[tuple[str, int], list] = {}
    for at, window in sorted(found):
        n = int(index.lengths[window])
        for item, place in index.places[window]:
            run = open_.get((item, at - place))
            if run and run[2] + run[3] >= at:
                run[3] = max(run[3], at + n - run[2])
            else:
                run = [item, place, at, n]
                open_[item, at - place] = run
                runs.append(run)
    longest, reach = [], {}
    for item, place, at, n in sorted(runs, key=lambda run: (run[2], -run[3], run[1])):
        if at + n > reach.get(item, 0):
            reach[item] = at + n
            longest.append((item, place, at, n))
    return longest


def search(index: BenchmarkIndex, texts: list[bytes | None]) -> list[tuple]:
    """For each text: its number of words, the word spans in windows, and the longest matches."""
    numbers = [
        np.fromiter(map(index.codes.get, found, repeat(0)), np.uint32, len(found))
        for found in map(words, texts)
    ]
    lengths = np.array([len(n) for n in numbers], np.int64)
    gap = np.zeros(1, np.uint32)
    starts = np.cumsum(lengths + 1) - lengths - 1
    at, which = occurrences(index, np.concatenate([x for n in numbers for x in (n, gap)]))
    by_doc: dict[int, list[tuple[int, int]]] = defaultdict(list)
    doc = np.searchsorted(starts, at, "right") - 1
    for d, place, window in zip(doc.tolist(), (at - starts[doc]).tolist(), which.tolist()):
        by_doc[d].append((place, window))
    out = []
    for d, n in enumerate(lengths.tolist()):
        spans: list[list[int]] = []
        for place, window in sorted(by_doc.get(d, ())):
            end = place + int(index.lengths[window])
            if spans and spans[-1][1] >= place:
                spans[-1][1] = max(spans[-1][1], end)
            else:
                spans.append([place, end])
        out.append((n, spans, _longest(index, by_doc.get(d, []))))
    return out


def benchmark_parts(benchmark: DataFrame, key: str, text: str) -> list[list[tuple[str, bytes | None]]]:
    """The items on the driver, in parts of at most ``INDEX_BYTES`` (or one item) each."""
    rows = benchmark.select(F.col(key).cast("string"), F.col(text).cast("string").cast("binary"))
    parts: list[list[tuple[str, bytes | None]]] = [[]]
    size = 0
    for item_id, data in rows.toLocalIterator():
        data = None if data is None else bytes(data)
        size += len(data or b"")
        if size > INDEX_BYTES and parts[-1]:
            parts.append([])
            size = len(data or b"")
        parts[-1].append(("" if item_id is None else item_id, data))
    return parts


def overlap_column(
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> Column:
    """A column with a document's words, the word spans in benchmark windows, and the matches.

    The benchmark is read when the column is made.  Each executor gets one index of at most
    ``INDEX_BYTES`` of benchmark text at a time.
    """
    context = benchmark.sparkSession.sparkContext
    found = []
    for part in benchmark_parts(benchmark, item_key, item_text):
        index = context.broadcast(benchmark_index(part, window))
        found.append(per_text(text, OVERLAP, lambda texts, i=index: search(i.value, texts)))
    return F.struct(
        found[0]["n_words"].alias("n_words"),
        F.flatten(F.array(*(f["hits"] for f in found))).alias("hits"),
        F.flatten(F.array(*(f["matches"] for f in found))).alias("matches"),
    )


def _covered(spans: Column) -> Column:
    """How many words lie in at least one of the [start, end) spans."""
    state = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(
        F.array_sort(spans),
        state,
        lambda s, x: F.struct(
            (s["n"] + F.greatest(F.lit(0), x[1] - F.greatest(s["end"], x[0]))).alias("n"),
            F.greatest(s["end"], x[1]).alias("end"),
        ),
        lambda s: s["n"],
    )


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    one_word_in: int = ONE_WORD_IN,
    text: str = "text",
) -> DataFrame:
    """Each document's row (as struct ``doc``) with what it shares with the benchmark.

    Columns: doc, n_words, n_hit (words inside an occurrence of a benchmark window), item_ids
    (sorted strings), matches (longest verbatim runs with their places, in words), contaminated
    (at least one in ``one_word_in`` words is hit).  Words are compared without regard to ASCII
    case and punctuation.  A null or empty document has no words and is clean; items without
    words match nothing; repeated items count once by id.  An empty benchmark leaves every
    document clean.
    """
    found = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
        overlap_column(benchmark, window, text).alias("found"),
    )
    n_hit = F.col("n_hit")
    return found.select(
        "doc",
        F.col("found.n_words").alias("n_words"),
        _covered(F.col("found.hits")).alias("n_hit"),
        F.array_sort(F.array_distinct("found.matches.item_id")).alias("item_ids"),
        F.col("found.matches").alias("matches"),
    ).withColumn("contaminated", (n_hit > 0) & (n_hit * one_word_in >= F.col("n_words")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no more than a trace of the benchmark, with their own columns."""
    return benchmark_overlap(docs, benchmark).filter(~F.col("contaminated")).select("doc.*")


def benchmark_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much benchmark text each stored document repeats, and from which items."""
    found = benchmark_overlap(
        read_table(spark, folder, "documents").select("doc_id", "text"),
        read_table(spark, folder, "benchmark"),
    )
    return found.select(
        "doc.doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
