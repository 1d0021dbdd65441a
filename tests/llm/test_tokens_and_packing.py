"""Token counts and packed sequences against the tokenizer library, with an exact round trip."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from funnelspark.llm import packing, token_counts
from funnelspark.llm.bpe import tokenizer_file, word_vocabulary
from tests.llm.rows import ODD_TEXTS, documents, sentence

SPECIAL = ["<|endoftext|>", "a<|endoftext|>b<|startoftext|><|endoftext|>", "<|endoftext |>"]
LETTERS = "ab'sStT<|>endoftx 1²éÉΣσς́\n\x1c漢\U0001f600-_."


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return tokenizer_file(None, token_counts.VOCABULARY)


def library_ids(path: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_encoder_agrees_with_library_on_random_texts(vocabulary):
    pick = random.Random(3)
    texts = ["".join(pick.choice(LETTERS) for _ in range(pick.randint(0, 60))) for _ in range(3000)]
    texts += SPECIAL + [t or "" for t in ODD_TEXTS] + ["a" * n for n in range(40)]
    got = word_vocabulary(vocabulary).encode(texts)
    assert [g.tolist() for g in got] == library_ids(vocabulary, texts)


def test_counts_of_stored_and_odd_documents(spark, sf0001, vocabulary):
    rows = token_counts.count_tokens_job(spark, sf0001).toPandas().set_index("doc_id")
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").toPandas().set_index("doc_id")
    want = dict(zip(docs.index, map(len, library_ids(vocabulary, docs["text"].tolist()))))
    assert rows["n_tokens"].to_dict() == want
    assert (rows["over_limit"] == (rows["n_tokens"] > 2048)).all()
    odd = documents(spark, ODD_TEXTS + ODD_TEXTS).withColumn("n_tokens", F.lit("clash"))
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(odd, vocabulary).collect()}
    ids = library_ids(vocabulary, ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        assert got[i] == got[i + len(ODD_TEXTS)] == (len((text or "").encode()), len(ids[i]))
    assert token_counts.count_tokens(odd.limit(0), vocabulary).count() == 0


def test_fullest_window_matches_trying_every_choice():
    pick = random.Random(5)
    for _ in range(200):
        waiting = {pick.randint(1, 30): pick.randint(1, 4) for _ in range(pick.randint(1, 5))}
        capacity = pick.randint(1, 40)
        sums = {0}
        for length, count in waiting.items():
            sums = {s + length * k for s in sums for k in range(count + 1)}
        chosen = packing.fullest_window(waiting, capacity)
        assert sum(n * k for n, k in chosen.items()) == max(s for s in sums if s <= capacity)
        assert all(k <= waiting[n] for n, k in chosen.items())


@pytest.mark.parametrize("capacity", [16, 64, 4096])
def test_packing_round_trip(spark, vocabulary, capacity):
    texts = ODD_TEXTS + [sentence(i, i % 90) for i in range(400)] + [sentence(7, 30)] * 50
    docs = documents(spark, texts).withColumn("length", F.lit("clash"))
    rows = packing.pack_documents(docs, vocabulary, capacity).collect()
    want = [ids + [2] for ids in library_ids(vocabulary, texts)]
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append((r.start, np.frombuffer(r.token_ids, "<u4").tolist(), r.doc_tokens))
        by_sequence[r.sequence_id].append((r.offset, r.length))
        assert r.length * 4 == len(r.token_ids) > 0
    for i, ids in enumerate(want):
        pieces = sorted(by_doc[i])
        assert [x for _, part, _ in pieces for x in part] == ids
        assert all(ids[start : start + len(part)] == part for start, part, _ in pieces)
        assert {total for *_, total in pieces} == {len(ids)}
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity and at & (at - 1) == 0
    full = sum(sum(n for _, n in parts) == capacity for parts in by_sequence.values())
    assert len(by_sequence) - full <= 12 * docs.rdd.getNumPartitions()


def test_packing_of_an_empty_table(spark, vocabulary):
    assert packing.pack_documents(documents(spark, ["a"]).limit(0), vocabulary).count() == 0


@pytest.mark.parametrize("lengths", [[3000], [3000, 2500], [4095], [2049, 2050, 4000, 7]])
def test_copies_that_fill_no_window_do_not_pile_up(lengths):
    packer, bound, total = packing._Packer(4096, 0), 50_000, 0
    for i in range(400):
        packer.add(i, np.arange(lengths[i % len(lengths)], dtype=np.int32))
        total += lengths[i % len(lengths)]
        packer.fill(bound)
        assert packer.tokens <= bound
        assert packer.tokens == sum(n * len(p) for n, p in packer.waiting.items())
    packer.finish()
    texts = defaultdict(list)
    for key, start, length, data, *_ in packer.pieces:
        assert length * 4 == len(data)
        texts[key].append((start, np.frombuffer(data, np.int32)))
    assert sum(p[2] for p in packer.pieces) == total
    for i, pieces in texts.items():
        whole = np.concatenate([p for _, p in sorted(pieces, key=lambda x: x[0])])
        assert whole.tolist() == list(range(lengths[i % len(lengths)]))
