"""Benchmark overlap against a word-by-word reading of its rule."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from funnelspark.llm import decontaminate
from tests.llm.rows import ODD_TEXTS, documents, sentence

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_overlap(text: str | None, items: list[tuple[int, str | None]]) -> tuple:
    """Words, hit words, and sorted ids of the items with a window in the text."""
    words, hit, ids = plain_words(text), set(), set()
    for item_id, item_text in items:
        item = plain_words(item_text)
        n = min(13, len(item))
        windows = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if item else set()
        for at in range(len(words) - n + 1):
            if tuple(words[at : at + n]) in windows:
                hit.update(range(at, at + n))
                ids.add(str(item_id))
    return len(words), len(hit), sorted(ids)


def check(spark, texts, items):
    docs = documents(spark, texts).withColumn("n_hit", F.lit("clash"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = decontaminate.benchmark_overlap(docs, benchmark).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, hit, ids = plain_overlap(r.doc.text, items)
        assert (r.n_words, r.n_hit, r.item_ids) == (n, hit, ids), r.doc.doc_id
        assert r.contaminated == (hit > 0 and 20 * hit >= n)
        words = plain_words(r.doc.text)
        for m in r.matches:
            item = next(plain_words(t) for i, t in items if str(i) == m.item_id)
            assert words[m.doc_word :][: m.n_words] == item[m.item_word :][: m.n_words]
            following = (words[m.doc_word + m.n_words :][:1], item[m.item_word + m.n_words :][:1])
            assert following[0] != following[1] or not following[0]
    kept = decontaminate.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert kept.count() == sum(not r.contaminated for r in rows)


ITEMS = [(i, sentence(100 + i, 14 + i)) for i in range(12)] + [(50, "Five two"), (51, None), (52, "..")]


def texts() -> list[str | None]:
    out = ODD_TEXTS + [sentence(i, 40) for i in range(20)]
    for i, (_, item) in enumerate(ITEMS[:12]):
        out.append(f"{sentence(i, i * 9)} {item.upper()} {sentence(i + 1, i * 30)}")
        out.append(f"{sentence(i, 5)} {item[: len(item) // 2]} - {item} {item}")
    return [*out, "five, TWO", "five", "two five two"]


def test_overlap_matches_plain_reading(spark):
    check(spark, texts(), ITEMS)


def test_overlap_with_small_parts_and_shards(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "INDEX_BYTES", 400)
    check(spark, texts(), ITEMS)


def test_small_shards_find_the_same_places(monkeypatch):
    index = decontaminate.benchmark_index([(str(i), (t or "").encode()) for i, t in ITEMS], 13)
    data = [None if t is None else t.encode() for t in texts()]
    whole = decontaminate.search(index, data)
    monkeypatch.setattr(decontaminate, "SHARD_STARTS", 3)
    assert decontaminate.search(index, data) == whole


def test_repeated_passage_gives_one_longest_match():
    passage = sentence(3, 15).split()
    item = " ".join(passage * 2)
    copied = " ".join(["before", *passage, *passage[:2], "after"])
    index = decontaminate.benchmark_index([("7", item.encode())], 13)
    [(n_words, spans, matches)] = decontaminate.search(index, [copied.encode()])
    assert (n_words, spans, matches) == (19, [[1, 18]], [("7", 0, 1, 17)])


@pytest.mark.parametrize("items", [[], [(1, None)], [(1, "")]])
def test_benchmark_without_words(spark, items):
    check(spark, ["a b", None, ""], items)


def test_stored_documents(spark, sf001):
    rows = {r.doc_id: r for r in decontaminate.benchmark_overlap_job(spark, sf001).collect()}
    items = [tuple(r) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    hits = [r.doc_id for r in rows.values() if r.n_hit]
    assert hits and len(rows) == len(docs)
    for d in docs:
        if d.doc_id in hits or d.doc_id % 10 == 0:
            n, hit, ids = plain_overlap(d.text, items)
            digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
            got = rows[d.doc_id]
            assert (got.n_words, got.n_hit, got.n_items, got.items_sha256) == (n, hit, len(ids), digest)
