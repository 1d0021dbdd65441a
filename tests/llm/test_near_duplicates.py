"""Fingerprints, links and groups against all-pairs comparisons."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from funnelspark.llm import simhash
from funnelspark.functions.components import connected_components
from tests.llm.rows import ODD_TEXTS, documents, sentence


def plain_fingerprint(text: str | None) -> int:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    n = min(3, len(words))
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + n]).encode(), 42) for i in range(len(words) - n + 1) if n
    ]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[int], max_bits: int) -> list[int]:
    """For each print the smallest index reachable over pairs within the distance."""
    label = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def clustered_prints(seed: int) -> list[int]:
    """Distinct random values, many of them a few bits from one another."""
    pick = random.Random(seed)
    out = {0}
    for _ in range(30):
        center = pick.getrandbits(64)
        for _ in range(20):
            out.add(center)
            for _ in range(pick.randint(1, 4)):
                center ^= 1 << pick.randrange(64)
    return sorted(out)


@pytest.mark.parametrize("max_bits, rows", [(3, 4096), (3, 4), (1, 4096), (2, 4096), (5, 4096), (7, 5)])
def test_links_connect_exactly_the_close_prints(spark, monkeypatch, max_bits, rows):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", rows)
    prints = clustered_prints(max_bits)
    signed = [simhash._signed(p) for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long").repartition(3)
    roots = {r.node: r.root for r in connected_components(
        simhash.fingerprint_links(table, max_bits), "a", "b").collect()}
    got = [roots.get(p, p) for p in signed]
    want = plain_groups(prints, max_bits)
    assert len(set(got)) == len(set(want)) == len(set(zip(got, want)))


def test_fingerprints_of_odd_texts():
    texts = ODD_TEXTS + [sentence(i, i) for i in range(300)] + ["a b", "A\vB\fc d\r\ne", sentence(1, 4000)]
    for t in texts:
        got = simhash.text_fingerprint(None if t is None else t.encode())
        assert got % (1 << 64) == plain_fingerprint(t)


def check(found, docs: list[tuple[int, str | None]]):
    prints = [plain_fingerprint(t) for _, t in docs]
    groups = plain_groups(prints, 3)
    rows = {r.doc_id: r for r in found.collect()}
    first = {}
    for (doc_id, _), g in zip(docs, groups):
        first[g] = min(first.get(g, doc_id), doc_id)
    for (doc_id, _), p, g in zip(docs, prints, groups):
        assert (rows[doc_id].fingerprint, rows[doc_id].component_id) == (f"{p:016x}", first[g])


def test_groups_of_odd_and_repeated_documents(spark):
    base = sentence(5, 400)
    texts = ODD_TEXTS + [base] * 5 + [f"{base} {sentence(i, 2)}" for i in range(30)]
    texts += [sentence(i, 50) for i in range(30)]
    docs = documents(spark, texts, first=7).withColumn("fingerprint", F.lit("clash"))
    check(simhash.near_duplicates(docs), list(enumerate(texts, 7)))
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    groups = plain_groups([plain_fingerprint(t) for t in texts], 3)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(7 + g for g in set(groups))


def test_repeated_and_missing_keys(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (None, "e f g"), (None, "e f g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 5
    assert sorted(map(str, (r.doc_id for r in simhash.one_per_group(docs).collect()))) == ["1", "None", "None"]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_stored_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    check(simhash.near_duplicates_job(spark, sf0001), sorted(map(tuple, docs)))


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(50)] + [(200, 200)]
    roots = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b")
    want = {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 50)}
    assert {r.node: r.root for r in roots.collect()} == want


def test_majority_needs_more_than_half():
    assert simhash.fingerprint(np.array([1, 0], np.uint64)) == 0
    assert simhash.fingerprint(np.full(1000, (1 << 64) - 1, np.uint64)) == -1
