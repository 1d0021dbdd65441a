"""Divergence of sources against a plain version that prices every term for every pair."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from funnelspark.llm import divergence
from tests.llm.rows import SCHEMA, WORDS

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_divergence(docs, least=10, top=10):
    """docs: (text, lang, source)."""
    counts, seen, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in docs:
        text, lang, source = text or "", lang or "", source or ""
        lower = "".join(c.lower() if c < "\x80" else c for c in text)
        words = TERM.findall(lower)
        groups[lang].add(source)
        counts[lang, source].update(words)
        counts[lang, None].update(words)
        seen[lang].update(set(words))
    rows = set()
    for lang, sources in groups.items():
        kept = [t for t, n in seen[lang].items() if n >= least]

        def prices(source):
            total = sum(counts[lang, source][t] for t in kept) + 2 * len(kept)
            return {t: 1 + 1000000000 * (counts[lang, source][t] + 2) // total for t in kept}

        price = {s: prices(s) for s in [*sources, None]}

        def ranked(part, source, found):
            found = sorted(found, key=lambda f: (-f[1], f[0].encode()))
            rows.update((lang, source, part, item, v, rank) for rank, (item, v) in enumerate(found, 1))

        for s in sources:
            def f(t, other):
                p, q = price[s][t], price[other][t]
                return (p - q) ** 2 // (p + q)

            ranked("pair", s, [(o, sum(f(t, o) for t in kept)) for o in sources if o != s])
            marks = [(t, f(t, None)) for t in kept if counts[lang, s][t] and price[s][t] > price[None][t]]
            ranked("term", s, sorted(marks, key=lambda m: (-m[1], m[0].encode()))[:top])
    return rows


def check(spark, docs, **options):
    table = spark.createDataFrame([(i, t, la, s, None) for i, (t, la, s) in enumerate(docs)], SCHEMA)
    got = [tuple(r) for r in divergence.source_divergence(table.repartition(3), **options).collect()]
    want = plain_divergence(docs, *options.values())
    assert set(got) == want and len(got) == len(want)


def mixed_docs(n, sources):
    pick = random.Random(n)
    docs = []
    for _ in range(n):
        source = pick.randrange(sources)
        words = pick.choices(WORDS, [1 + (i * source) % 7 for i in range(len(WORDS))], k=pick.randrange(60))
        docs.append((" ".join(words), pick.choice(["en", "de", None]), f"s{source}" if source else None))
    return docs


@pytest.mark.parametrize("blocks", [(128, 32), (3, 2)])
def test_all_pairs_and_terms(spark, monkeypatch, blocks):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", blocks[0])
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", blocks[1])
    odd = [(None, None, None), ("", "en", "empty"), ("?! 12", "en", "no words"), ("ÀÉ àé ÀÉ x\x00y", "en", "s1")] * 12
    lonely = [("one two", "fr", "only")] * 11 + [("few words", "xx", "a"), ("few", "xx", "b"), (None, "xx", "c")]
    check(spark, mixed_docs(200, 6) + odd + lonely)


def test_few_held_counts(spark, monkeypatch):
    monkeypatch.setattr(divergence, "HELD_COUNTS", 5)
    docs = mixed_docs(60, 3)
    got = divergence._count_batches(
        spark.createDataFrame([(la or "", s or "", t) for t, la, s in docs]).toArrow().to_batches(7)
    )
    total = Counter()
    for batch in got:
        for row in batch.to_pylist():
            total[row["lang"], row["source"], row["term"]] += row["n"]
    assert sum(total.values()) == sum(len(TERM.findall(t)) for t, _, _ in docs)


def test_long_text_and_empty_table(spark):
    check(spark, [("tion ander " * 200_000, "en", "long"), ("ander lich", "en", "short")], min_documents=1, top_terms=1)
    check(spark, [])


def test_stored_documents(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text", "lang", "source").collect()]
    got = [tuple(r) for r in divergence.source_divergence_job(spark, sf001).collect()]
    assert set(got) == plain_divergence(docs) and len(got) == len(set(got))
