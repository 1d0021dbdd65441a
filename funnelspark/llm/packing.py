"""Packing tokenized documents into fixed-length training sequences.

Documents longer than a sequence fill whole sequences by themselves.  What is left of each is
packed by minimum bin slack: for every sequence, a subset-sum search over the waiting lengths
picks those that fill it closest to capacity.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from funnelspark.llm.bpe import tokenizer_file, word_vocabulary
from funnelspark.llm.columns import byte_groups
from funnelspark.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
# Tokens that may wait for a sequence in one task.
WAITING_TOKENS = 4_000_000


def fullest_window(waiting: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill a window closest to its capacity.

    ``waiting`` maps lengths to how many pieces have them.  Bit s of ``sums`` says that some of
    the lengths tried so far add up to s; counts are tried in powers of two, so that any number
    of equal pieces can be chosen.  Lengths are tried in the order given, until some fill the
    window: a mixed order reaches that much sooner than a sorted one.
    """
    full = (1 << (capacity + 1)) - 1
    sums = 1
    steps: list[tuple[int, int, int]] = []
    for length in waiting:
        left, take = min(waiting[length], capacity // length), 1
        while left and not sums >> capacity:
            take = min(take, left)
            steps.append((length, take, sums))
            sums |= (sums << (length * take)) & full
            left -= take
            take *= 2
        if sums >> capacity:
            break
    at = sums.bit_length() - 1
    chosen: dict[int, int] = defaultdict(int)
    for length, take, before in reversed(steps):
        if not before >> at & 1:
            chosen[length] += take
            at -= length * take
    return dict(chosen)


class _Packer:
    """Packs the documents of one task; ``pieces`` collects finished rows."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity = capacity
        self.sequence = first_sequence
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.counts: dict[int, int] = defaultdict(int)
        self.tokens = 0
        self.pieces: list[tuple] = []

    def add(self, key: object, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            piece = (key, start, ids[start : start + self.capacity].tobytes(), len(ids))
            self._place([piece])
        if whole < len(ids):
            self.waiting[len(ids) - whole].append((key, whole, ids[whole:].tobytes(), len(ids)))
            self.counts[len(ids) - whole] += 1
            self.tokens += len(ids) - whole

    def _place(self, pieces: list[tuple]) -> None:
        """Lay pieces side by side in a new sequence."""
        offset = 0
        for key, start, data, total in pieces:
            length = len(data) // 4
            self.pieces.append((key, start, length, data, total, self.sequence, offset))
            offset += length
        self.sequence += 1

    def fill(self, bound: int = WAITING_TOKENS) -> None:
        """Pack sequences that waiting pieces fill exactly, until there are no more.

        While more than ``bound`` tokens wait, the fullest window is closed with a cut piece as well.
        """
        while self.tokens >= self.capacity:
            chosen = fullest_window(self.counts, self.capacity)
            slack = self.capacity - sum(n * k for n, k in chosen.items())
            if slack and self.tokens <= bound:
                return
            for _ in range(1 if slack else min(self.counts[n] // k for n, k in chosen.items())):
                pieces = [self.waiting[n].pop() for n, k in chosen.items() for _ in range(k)]
                if slack:
                    self._forget_used(chosen)
                    pieces.append(self._cut_longest(slack))
                self._place(pieces)
                self.tokens -= self.capacity
            self._forget_used(chosen)

    def _forget_used(self, lengths: Iterable[int]) -> None:
        """Bring the counts of these lengths up to date with the pieces that still wait."""
        for n in lengths:
            self.counts[n] = len(self.waiting[n])
            if not self.counts[n]:
                del self.waiting[n], self.counts[n]

    def _cut_longest(self, length: int) -> tuple:
        """The first ``length`` tokens of a longest waiting piece; the rest of it waits on.

        Any piece no longer than the slack of a fullest window would be in it, so this one is longer.
        """
        longest = max(self.counts)
        key, start, data, total = self.waiting[longest].pop()
        self.waiting[longest - length].append((key, start + length, data[4 * length :], total))
        self._forget_used((longest, longest - length))
        return key, start, data[: 4 * length], total

    def finish(self) -> None:
        """Pack the last pieces: cut them at the capacity, then at shrinking powers of two."""
        self.fill()
        rest = [piece for n in sorted(self.waiting, reverse=True) for piece in self.waiting[n]]
        self.waiting.clear()
        self.counts.clear()
        while self.tokens:
            room = min(self.capacity, 1 << (self.tokens.bit_length() - 1))
            self.tokens -= room
            sequence = []
            while room:
                key, start, data, total = rest.pop(0)
                cut = min(room, len(data) // 4)
                sequence.append((key, start, data[: 4 * cut], total))
                if 4 * cut < len(data):
                    rest.insert(0, (key, start + cut, data[4 * cut :], total))
                room -= cut
            self._place(sequence)


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Token pieces and their places in training sequences of ``capacity`` tokens.

    Each document is tokenized whole, followed by ``end_id``; a null text counts as empty, so it
    is the end token alone.  Rows: key, start (tokens of the document before the piece), length,
    token_ids (little-endian unsigned 32-bit), doc_tokens, sequence_id, offset in the sequence.
    Every token lies in exactly one piece.  Repeated rows are packed like any others; other
    columns are ignored, whatever their names.

    Every task packs the documents it reads, so nothing is shuffled and a task that runs again
    gives the same sequences.  All sequences are full, except the last few of each task, whose
    lengths are powers of two; ``capacity`` should be a power of two as well.
    """
    schema = T.StructType(
        [
            T.StructField(key, docs.schema[key].dataType),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("token_ids", T.BinaryType()),
            T.StructField("doc_tokens", T.LongType()),
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
        ]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        words = word_vocabulary(vocabulary)
        packer = _Packer(capacity, TaskContext.get().partitionId() << 33)

        def ready(size: int) -> Iterator[pa.RecordBatch]:
            while len(packer.pieces) > size:
                rows, packer.pieces = packer.pieces[:2000], packer.pieces[2000:]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), arrow.types)]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

        for batch in batches:
            keys = iter(batch.column(0).to_pylist())
            for group in byte_groups(batch.column(1)):
                texts = [(t or b"").decode("utf-8", "replace") for t in group]
                for ids in words.encode(texts):
                    packer.add(next(keys), np.append(ids, np.int32(end_id)))
                if packer.tokens >= WAITING_TOKENS:
                    packer.fill()
                yield from ready(2000)
        packer.finish()
        yield from ready(0)

    return docs.select(key, F.col(text).cast("string")).mapInArrow(pack, schema)


def pack_documents_job(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Every stored document packed into sequences of 4096 tokens, with a checksum per piece."""
    return packed_digest(
        read_table(spark, folder, "documents"), tokenizer_file(tokenizers, VOCABULARY)
    )


def packed_digest(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The packed pieces with the CRC-32 of their token ids in place of the ids."""
    return pack_documents(docs, vocabulary).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
