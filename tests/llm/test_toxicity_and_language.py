"""Toxicity and language models: held-out accuracy, exact parts, and odd texts."""

from __future__ import annotations

import itertools
import zlib

import numpy as np
from pyspark.sql import functions as F

from funnelspark.llm import language, recurrent, toxicity
from tests.llm.rows import ODD_TEXTS, documents, sentence


def test_gradients_match_differences():
    random = np.random.default_rng(0)
    net = recurrent.RecurrentNetwork(3)
    net.weights = {k: v.astype(float) for k, v in net.weights.items()}
    x, target = random.standard_normal((5, 6, 3)), np.array([0, 1, 1, 0, 1.0])
    present = (np.arange(6) < np.array([6, 1, 4, 5, 2])[:, None]).astype(float)

    def loss() -> float:
        signed = np.where(target > 0, 1, -1) * net.logits(x, present)
        return float(np.log1p(np.exp(-signed)).mean())

    found = net.gradients(x, present, target)
    for name, weight in net.weights.items():
        flat, i = weight.ravel(), int(random.integers(weight.size))
        before = flat[i]
        sides = []
        for step in (0.01, -0.01):
            flat[i] = before + step
            sides.append(loss())
        flat[i] = before
        assert abs((sides[0] - sides[1]) / 0.02 - found[name].ravel()[i]) < 1e-3


def test_windows_cover_every_word():
    lengths = np.array([0, 1, 24, 25, 36, 37, 100])
    rows = np.repeat(np.arange(lengths.sum(), dtype=np.float32)[:, None], toxicity.FEATURES, axis=1)
    x, present, text = toxicity.windows(rows, lengths)
    for i, n in enumerate(lengths):
        start = lengths[:i].sum()
        seen = x[text == i][:, :, 0][present[text == i] > 0]
        assert set(seen) == set(range(start, start + n))


def held_out(doc_id: int, folds: int, fold: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % folds == fold


def test_made_up_insults_are_learned(spark):
    # "grumbleface" and its relatives are insults made up for this test.
    texts = [
        sentence(i, 30 + i % 70) + (f" you Grumble{'face head nose'.split()[i % 3]}! {sentence(i, 20)}" if i % 4 == 0 else "")
        for i in range(800)
    ]
    docs = documents(spark, texts + ODD_TEXTS).withColumn("score", F.lit("clash"))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    scores = {r.doc.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    wrong = [i for i in range(800) if held_out(i, 5, 0) and (scores[i] >= 0.5) != (i % 4 == 0)]
    assert len(wrong) <= 2
    assert all(0 <= scores[i] <= 1 for i in scores) and len(scores) == 800 + len(ODD_TEXTS)
    kept = toxicity.remove_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == sum(s < 0.5 for s in scores.values())
    for known in (labels.limit(0), labels.filter("toxic = 0")):
        assert toxicity.remove_toxic(docs, known).count() == len(scores)


def test_stored_documents_toxicity(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = toxicity.toxicity_job(spark, folder)
    known = found.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").filter("held_out").toPandas()
    assert (known["predicted"] == known["toxic"]).mean() > 0.95
    assert known[known["toxic"] == 0]["predicted"].mean() < 0.01


def test_likeliest_states_match_trying_all():
    random = np.random.default_rng(2)
    lengths = np.array([3, 0, 6, 1, 5])
    scores = random.standard_normal((15, 3)).astype(np.float32)
    got = language.likeliest_states(scores, lengths, 0.8)
    for start, n in zip(np.cumsum(lengths) - lengths, lengths):
        own = scores[start : start + n]
        value = lambda path: sum(own[i, s] for i, s in enumerate(path)) - 0.8 * sum(a != b for a, b in zip(path, path[1:]))
        best = max(itertools.product(range(3), repeat=int(n)), key=value)
        assert abs(value(tuple(got[start : start + n])) - value(best)) < 1e-4


def test_mixed_scripts_and_odd_texts(spark):
    english = "the cat sat on the mat and the dog ran after it through that old house".split()
    russian = "кошка сидела на старом ковре и собака бежала за ней через этот большой дом".split()
    pick = lambda words, i, n: " ".join(words[(i * 7 + j * 5) % len(words)] for j in range(n))
    rows = [(i, pick(russian if i % 2 else english, i, 20), "ru" if i % 2 else "en") for i in range(60)]
    rows += [(100, f"{pick(english, 1, 12)} {pick(russian, 2, 30)}", None)]
    rows += [(200 + i, t, None) for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc.doc_id: r for r in language.label_languages(docs, language.fit_languages(docs)).collect()}
    assert all(found[i].lang == ("ru" if i % 2 else "en") and found[i].score == 1 for i in range(60))
    assert [tuple(s) for s in found[100].spans] == [(0, 12, "en"), (12, 30, "ru")]
    assert found[100].lang == "ru" and 0.5 < found[100].score < 1
    for i, text in enumerate(ODD_TEXTS):
        assert (found[200 + i].lang == "und") == (not any(c.isalpha() for c in text or ""))
    empty = docs.filter("lang = 'xx'")
    assert language.label_languages(empty, language.fit_languages(empty)).count() == 0
    assert language.label_languages(docs, language.fit_languages(empty)).filter("lang <> 'und'").count() == 0


def test_stored_documents_language(spark, sf001):
    found = language.languages_job(spark, sf001).filter("held_out")
    known = found.join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").toPandas()
    assert len(known) > 100 and (known["lang_pred"] == known["lang"]).mean() > 0.95
