"""Personal data against plain regular expressions.  All entities here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from funnelspark.llm import personal_data
from tests.llm.rows import ODD_TEXTS, documents, sentence

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text: str | None) -> list[tuple[int, int, int]]:
    out = []
    for kind, pattern in enumerate((EMAIL, IP, CARD, PHONE)):
        for m in pattern.finditer(text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == 0
                or (kind == 1 and all(int(p) <= 255 for p in m[0].split(".")))
                or (kind == 2 and 12 <= len(digits) <= 19 and luhn(digits))
                or (kind == 3 and 9 <= len(digits) <= 15)
            ):
                out.append((m.start(), kind, m.end()))
    return sorted(out)


def texts() -> list[str | None]:
    pick = random.Random(4)
    out = ODD_TEXTS + [
        "a@b.c@d.e x_y@z.q_w@e.r.t é@a.b 😀 me@x.io.", "1.2.3.4.5.6.7.8 256.1.1.1 007.0.0000255.9 1.2.3",
        "4111 1111-1111 1111  4111111111111111 5 5", "+1 (203) 555-0101 +1 2 +12345678 +1.2.3.4.5.6.7.8.9.",
        "12 " * 3000, "1." * 3000, "a@" * 3000, "a." * 3000 + "@b.c", "0" * 20000, "+" * 100 + "1" * 12,
    ]
    letters = "ab@.. --+()0123456789999é_%\n"
    out += ["".join(pick.choice(letters) for _ in range(pick.randint(0, 80))) for _ in range(1500)]
    return out


def test_known_forms_match_plain_patterns(spark):
    rows = texts()
    docs = documents(spark, rows).withColumn("known", F.lit("clash"))
    found = {r.doc.doc_id: r for r in personal_data.personal_data(docs).collect()}
    for i, text in enumerate(rows):
        known = [tuple(s) for s in found[i].known]
        assert known == plain_spans(text), text[:100]
        assert set(known) <= {tuple(s) for s in found[i].spans}


def test_contexts_discover_identifiers_and_redaction_removes_them(spark):
    cards = ["4111111111111111", "5500005555555559", "4012888888881881", "4222222222222220006"[:16]]
    cards = [c for c in cards if luhn(c)] + ["4539578763621486", "4716461583322103"]
    rows = [f"{sentence(i, 6)} paid with card {c} today" for i, c in enumerate(cards)]
    rows += ["paid with card 4111111111111112 today", "model no 4111111111111113 and 1234567"]
    docs = documents(spark, rows)
    clean = {r.doc_id: r for r in personal_data.redact(docs).collect()}
    assert clean[len(cards)].text == "paid with card <identifier> today"
    assert clean[len(cards) + 1].text == rows[-1]
    for i in range(len(cards)):
        assert clean[i].text == rows[i].replace(cards[i], "<card>")
        assert clean[i].n_chars in (None, len(clean[i].text))


def test_each_known_form_discovers_other_forms_in_its_context(spark):
    # All entities and sentences are made up for the test.
    cases = [
        ("please write to {} for help", [f"p{i}@x.test" for i in range(5)], "jos\u00e9@mailhost"),
        ("logged in from {} last night", [f"10.0.0.{i}" for i in range(5)], "2001:db8::7"),
        ("charged the card {} twice", ["4111111111111111", "5500005555555559", "4012888888881881",
                                       "4539578763621486", "4716461583322103"], "4111 1111 1111 1112"),
        ("call me on {} after six", [f"+1 (203) 555-010{i}" for i in range(5)], "(203) 555-0199"),
        ("{i} account: {} {i}", [f"q{i}@x.test" for i in range(5)], "DE-4471-220913"),
    ]
    rows, expected = [], []
    for context, seeds, unseen in cases:
        for i, entity in enumerate([*seeds, unseen]):
            filler = "abcdefgh"[i] * 3
            rows.append(context.format(entity, i=filler))
            if entity == unseen:
                expected.append((len(rows) - 1, context.format("<identifier>", i=filler)))
    rows += ["the archive holds 1234567 pages", "built 12:30:45 as version 20.3.1987"]
    clean = {r.doc_id: r.text for r in personal_data.redact(documents(spark, rows)).collect()}
    assert [(i, clean[i]) for i, _ in expected] == expected
    assert [clean[len(rows) - 2], clean[len(rows) - 1]] == rows[-2:]


def test_discovered_identifiers_spread_to_new_contexts_and_all_their_places(spark):
    # All entities and sentences are made up for the test.
    rows = [f"please write to q{i}@x.test for help" for i in range(9)]
    found = [f"KD-{i}-884210" for i in range(3)]
    rows += [f"please write to {token} for help" for token in found]
    rows += [f"membership of {token} has ended" for token in found]
    rows += ["membership of ZX-7-310055 has ended", f"({found[0]})", "(KD-9-884210)"]
    clean = {r.doc_id: r.text for r in personal_data.redact(documents(spark, rows)).collect()}
    assert [clean[i] for i in range(9, len(rows))] == (
        ["please write to <identifier> for help"] * 3
        + ["membership of <identifier> has ended"] * 4
        + ["(<identifier>)", "(KD-9-884210)"]
    )


def test_redaction_keeps_columns_and_other_text(spark):
    rows = texts()[:25]
    docs = documents(spark, rows).withColumn("spans", F.lit("clash"))
    clean = personal_data.redact(docs)
    assert clean.schema.simpleString() == docs.schema.simpleString()
    for r in clean.collect():
        if not plain_spans(rows[r.doc_id]) and "<identifier>" not in (r.text or ""):
            assert r.text == rows[r.doc_id]
        assert not EMAIL.search(r.text or "")
    assert personal_data.redact(docs.limit(0)).count() == 0


def test_stored_documents(spark, sf001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for r in personal_data.personal_data_job(spark, sf001).collect():
        spans = plain_spans(docs[r.doc_id])
        named = ",".join(f"{personal_data.NAMES[k]}:{a}:{b}" for a, k, b in spans)
        assert r.base_sha256 == hashlib.sha256(named.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == i for _, k, _ in spans) for i in range(4)]


def test_identifiers_are_found_any_number_of_steps_from_a_known_form(spark):
    # Each context shares most of its tokens with the one before.  All are made up for the test.
    contexts = ["please write to {} for help", "membership of {} has ended", "the locker {} stays shut",
                "our parcel {} went missing", "his badge {} was found"]
    rows = [contexts[0].format(f"q{i}@x.test") for i in range(200)]
    for step, n in enumerate([80, 34, 14, 6, 2]):
        shared = [f"KD-{i}-{step}84210" for i in range(n)]
        rows += [c.format(token) for c in contexts[step : step + 2] for token in shared]
    clean = {r.doc_id: r.text for r in personal_data.redact(documents(spark, rows)).collect()}
    assert all("KD-" not in text for text in clean.values())


def test_many_matches_in_one_text(spark):
    pick = random.Random(6)
    kinds = ["10.{0}.{1}.7", "a{0}@x{1}.test", "+4420{0:04}{1:04}", "4111111111111111", "é{0}"]
    text = " ".join(pick.choice(kinds).format(pick.randrange(250), pick.randrange(250)) for _ in range(30_000))
    docs = documents(spark, [text])
    row = personal_data.personal_data(docs).first()
    assert [tuple(s) for s in row.known] == plain_spans(text)
    at, parts = 0, []
    for start, kind, end in row.spans:
        if start >= at:
            parts += [text[at:start], f"<{personal_data.NAMES[kind]}>"]
        at = max(at, end)
    assert personal_data.redact(docs).first().text == "".join(parts) + text[at:]
