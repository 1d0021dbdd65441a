"""Secrets against plain readings of their forms and tests.  All keys and passwords are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from itertools import pairwise

from pyspark.sql import functions as F

from funnelspark.llm import matches, secrets
from tests.llm.rows import ODD_TEXTS, documents, sentence

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
MIXED = string.ascii_letters + string.digits + "+/"


def plain_known(text: str | None) -> list[tuple[int, int, int]]:
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def key(seed: int, n: int, symbols: str = MIXED) -> str:
    pick = random.Random(seed)
    return "".join(pick.choice(symbols) for _ in range(n))


def found_in(spark, texts):
    docs = documents(spark, texts).withColumn("spans", F.lit("clash")).withColumn("whole", F.lit(1))
    return {r.doc.doc_id: r for r in secrets.secrets(docs).collect()}


def test_known_forms(spark):
    texts = [
        'PassWord = "hunter22" and token:abc, then secret=token: abcdefgh',
        "api_key==abcdef apikey:  x.y-z_1 'passwd': 'p4ssw0rd'",
        "é😀 AKIA" + "A1" * 8 + " AKIA123 xAKIAAKIA" + "Z" * 14,
        "0123456789abcdef" * 2 + " " + "f" * 23 + "G" + "0" * 24,
        "token=" + "a" * 5 + " token=" + "b" * 6 + " secret :password=zzzzzz",
        "password" + " " * 5000 + "= " + "q" * 70_000,
        *ODD_TEXTS,
    ]
    for i, row in found_in(spark, texts).items():
        assert [(s.start, s.kind, s.end) for s in row.known] == plain_known(texts[i]), texts[i][:80]
        assert all(s.text == texts[i][s.start : s.end] for s in row.spans)


def test_many_matches_in_one_text(spark):
    text = "é ".join(f"token={key(i, 8)}" for i in range(20_000))
    assert [(s.start, s.kind, s.end) for s in found_in(spark, [text])[0].known] == plain_known(text)


def test_random_strings_among_ordinary_ones(spark):
    keys = [key(i, n) for i, n in enumerate([40, 44, 48, 64, 88])]
    ordinary = ["state-of-the-art-of-the-thing", "z" * 40, "thanbleshaningtionntererstion", "xy" * 20, "12345-67890" * 4]
    texts = [f"{sentence(i, 30)} {k} {o} {sentence(i + 9, 30)}" for i, (k, o) in enumerate(zip(keys, ordinary))]
    rows = found_in(spark, [*texts, None, ""])
    for i, k in enumerate(keys):
        assert [(s.text, secrets.NAMES[s.kind]) for s in rows[i].spans] == [(k, "random")]


def plain_evidence(text: str, repeats: list[secrets.Repeats]) -> int:
    body = text.rstrip("=")
    symbols, ordinary = next((a, r) for a, r in zip(secrets.ENCODINGS, repeats) if set(body) <= set(a))
    n, size = len(body), len(symbols)
    counts = [body.count(s) for s in symbols]
    chi = sum((c - n / size) ** 2 / (n / size) for c in counts)
    values = [symbols.index(c) - (size - 1) / 2 for c in body]
    runs = sum((a < 0) != (b < 0) for a, b in pairwise(values))
    together = sum(a * b for a, b in pairwise(values))
    deviations = (
        (chi - size + 1) / math.sqrt(2 * (size - 1) * (n - 1) / n),
        abs(runs - (n - 1) / 2) / math.sqrt((n - 1) / 4),
        abs(together) / ((size**2 - 1) / 12 * math.sqrt(n - 1)),
    )
    if max(deviations) > secrets.MAX_DEVIATION:
        return -1
    two, three = ordinary
    spread = 2 * n * (n - 1) * (two + 2 * (n - 2) * three - (2 * n - 3) * two**2)
    z = (n * (n - 1) * two - sum(c * (c - 1) for c in counts)) / math.sqrt(max(spread, 1))
    return min(int(10 * math.log10(1 + math.exp(0.07056 * z**3 + 1.5976 * z))), 300)


def test_battery(spark):
    sets = ["0123456789abcdef", "0123456789ABCDEF", string.ascii_uppercase + "234567", MIXED, string.ascii_lowercase, "ab1-"]
    strings = [key(i, 20 + i % 50, sets[i % len(sets)]) + "=" * (i % 3) for i in range(120)] + ["a" * 20, "A-b/" * 9]
    repeats = [secrets.Repeats(0.07 + i / 100, 0.007 + i / 500) for i in range(len(secrets.ENCODINGS))]
    table = spark.createDataFrame([(s,) for s in strings], "s string")
    got = dict(table.select("s", secrets._evidence(F.col("s"), repeats)).collect())
    assert got == {s: plain_evidence(s, repeats) for s in strings}
    assert min(got.values()) == -1 and max(got.values()) > 20


def test_running_totals(spark):
    lists = [list(range(n)) for n in (0, 1, 255, 256, 257, 3000)]
    table = spark.createDataFrame([(x,) for x in lists], "x array<long>")
    for x, totals in table.select("x", matches.running_totals(F.col("x"))).collect():
        assert totals == [sum(x[: i + 1]) for i in range(len(x))]


def test_stored_documents(spark, sf001):
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    rows = secrets.secrets_job(spark, sf001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        known = plain_known(texts[row.doc_id])
        named = ",".join(f"{secrets.NAMES[kind]}:{start}:{end}" for start, kind, end in known)
        assert row.base_sha256 == hashlib.sha256(named.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(k == i for _, k, _ in known) for i in range(3)]


def test_empty_table(spark):
    assert found_in(spark, []) == {}
