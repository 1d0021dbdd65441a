"""Near-duplicate documents by SimHash fingerprints and the pigeonring principle.

A fingerprint's 64 bits lie on a ring of eight segments.  If two fingerprints differ in at most d
bits, some segment starts a chain in which the first l segments together differ in at most
l * d / 8 bits, for every l.  The first segments of such a chain are equal and the next hold at
most one difference, so most of its bits can serve as a join key; the whole chain and then the
full distance are checked for the few pairs that share a key.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from funnelspark.functions.components import connected_components
from funnelspark.llm.columns import per_text
from funnelspark.llm.storage import broadcast_if_small, stored
from funnelspark.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
SEGMENTS = 8
# Fingerprints of one bucket that a task compares with each other; larger buckets are split.
BUCKET_ROWS = 4096
_LANES = np.uint64(0x0101010101010101)


def fingerprint(hashes: np.ndarray) -> int:
    """The 64 majority bits of unsigned 64-bit hashes, as a signed integer."""
    if not len(hashes):
        return 0
    padded = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
    padded[: len(hashes)] = hashes
    counts = np.zeros((8, 8), np.int64)
    for bit in range(8):
        # Each byte of the masked hashes holds one bit, so 255 of them add up without a carry.
        sums = ((padded >> np.uint64(bit)) & _LANES).reshape(-1, 255).sum(axis=1, dtype=np.uint64)
        counts[:, bit] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0)
    bits = np.packbits(2 * counts.ravel() > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def text_fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text's word shingles; 0 if it has no words."""
    words = (text or b"").lower().split()
    n = min(len(words), shingle_words)
    if not n:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    return fingerprint(np.fromiter(hashes, np.uint64, len(words) - n + 1))


def chain_masks(max_bits: int) -> list[tuple[int, int]]:
    """Join keys that cover all pairs within ``max_bits``: a chain's first segment, and a mask.

    A mask keeps the segments that must be equal: those the budget leaves no difference, and all
    but one of those it leaves one.
    """
    if not 0 < max_bits < SEGMENTS:
        raise ValueError(f"max_bits must be from 1 to {SEGMENTS - 1}")
    equal = -(-SEGMENTS // max_bits) - 1
    within_one = min(SEGMENTS, -(-2 * SEGMENTS // max_bits) - 1)
    masks = {}
    for start in range(SEGMENTS):
        for off in range(equal, within_one) if within_one > equal else (None,):
            kept = {(start + i) % SEGMENTS for i in range(within_one) if i != off}
            masks.setdefault(sum(0xFF << 8 * segment for segment in kept), []).append(start)
    return [(start, mask) for mask, starts in masks.items() for start in starts]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def close_pairs(
    bucket: np.ndarray, start: np.ndarray, prints: np.ndarray, max_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare the fingerprints of each bucket; returns links that connect all close ones.

    Rows of a bucket are adjacent.  Each fingerprint that is close to others of its bucket,
    directly or through them, is linked to one of them, so a bucket gives fewer links than rows.
    """
    label = np.arange(len(prints))
    ring = np.uint64(8) * start.astype(np.uint64)
    step = 1
    at = np.flatnonzero(bucket[1:] == bucket[:-1])
    while len(at):
        diff = prints[at] ^ prints[at + step]
        turn = ring[at]
        chain = (diff >> turn) | (diff << ((np.uint64(64) - turn) & np.uint64(63)))
        good = np.ones(len(at), bool)
        for n in range(1, SEGMENTS + 1):
            mask = np.uint64((1 << 8 * n) - 1)
            good &= np.bitwise_count(chain & mask) <= n * max_bits // SEGMENTS
        left, right = at[good], at[good] + step
        while len(left):
            a, b = label[left], label[right]
            apart = a != b
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
            while (label[label] != label).any():
                label = label[label]
        step += 1
        at = at[at + step < len(bucket)]
        at = at[bucket[at] == bucket[at + step]]
    linked = np.flatnonzero(label != np.arange(len(label)))
    return prints[linked], prints[label[linked]]


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints differing in at most ``max_bits`` bits.

    ``prints`` has distinct long values in column ``fingerprint``.
    """
    masks = F.array(
        *(
            F.struct(F.lit(start).alias("start"), F.lit(_signed(mask)).alias("mask"))
            for start, mask in chain_masks(max_bits)
        )
    )
    keyed = prints.select("fingerprint", F.explode(masks).alias("key")).select(
        F.xxhash64("key", F.col("fingerprint").bitwiseAND(F.col("key.mask"))).alias("bucket"),
        F.col("key.start").cast("long").alias("start"),
        "fingerprint",
    )
    # A large bucket is cut into blocks, and each pair of blocks is compared in its own group.
    large = (
        keyed.groupBy("bucket")
        .count()
        .filter(F.col("count") > BUCKET_ROWS)
        .select("bucket", F.ceil(F.col("count") / BUCKET_ROWS).alias("blocks"))
    )
    blocks = F.coalesce("blocks", F.lit(1).cast("long"))
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    other = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    grouped = (
        keyed.join(large, "bucket", "left")
        .select("bucket", "start", "fingerprint", own.alias("own"), other.alias("other"))
        .select(
            F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"),
            "start",
            "fingerprint",
        )
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3

        def links(rows: list[np.ndarray]) -> pa.RecordBatch:
            a, b = close_pairs(rows[0], rows[1], rows[2].view(np.uint64), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], ["a", "b"])

        for batch in batches:
            rows = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns)]
            # The last bucket may go on in the next batch.
            cut = np.searchsorted(rows[0], rows[0][-1]) if len(rows[0]) else 0
            held = [r[cut:] for r in rows]
            if cut:
                yield links([r[:cut] for r in rows])
        yield links(held)

    return (
        grouped.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compare, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per document: key, fingerprint (16 hex digits), component_id.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; component_id is
    the smallest key reachable over such links, the document's own included.  Null, empty and
    blank texts have fingerprint zero and are linked like any others.  Repeated rows each give a
    row.  Rows without a key take part; a component of only such rows has no id.  Other columns
    are ignored, whatever their names.
    """
    prints = stored(
        docs.select(
            F.col(key).alias("key"),
            per_text(
                text, T.LongType(), lambda texts: [text_fingerprint(t, shingle_words) for t in texts]
            ).alias("fingerprint"),
        ),
        "fingerprints",
    )
    first = prints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    roots = connected_components(
        fingerprint_links(prints.select("fingerprint").distinct(), max_bits), "a", "b"
    )
    rooted = first.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.join(
        rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root"
    ).select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col("key").alias(key),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with the smallest key of each group of near-duplicates, columns unchanged.

    A key names one document: of rows that repeat the key of a kept document, one stays.  Rows
    without a key can't be told apart from others, so they stay.
    """
    keyed = docs.filter(F.col(key).isNotNull())
    kept = stored(
        near_duplicates(docs, key=key, text=text)
        .filter(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("kept_key"))
        .agg(F.count("*").alias("n"), F.max(F.col(key) == F.col("component_id")).alias("first"))
        .filter("first"),
        "kept-keys",
    )
    same = F.col("own_key") == F.col("kept_key")
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")
    rows = keyed.select(row, F.col(key).alias("own_key"))
    once = (
        rows.join(broadcast_if_small(kept.filter("n > 1")), same)
        .groupBy("own_key")
        .agg(F.first("doc").alias("doc"))
    )
    # The kept keys grow with the documents, so they are merged at every size, never broadcast.
    single = kept.filter("n = 1").hint("merge")
    chosen = rows.join(single, same, "left_semi").unionByName(once).select("doc.*")
    return chosen.union(docs.filter(F.col(key).isNull()))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every stored document."""
    return near_duplicates(read_table(spark, folder, "documents"))
