"""Held-out accuracy of the quality model, and the corpus pipeline from end to end."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from funnelspark.llm import quality
from tests.llm.rows import ODD_TEXTS, SCHEMA, documents, sentence


def test_both_views_carry_evidence(spark):
    # Bad pages are shouted, or come from a bad source; either view alone sees half of it.
    rows = []
    for i in range(900):
        good = i % 3 > 0
        text = sentence(i, 30)
        rows.append((i, text if good or i % 2 else text.upper(), "en", "web" if good or i % 2 == 0 else "spam", None))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    rounds = []
    fit = quality.labelled_sample

    def watched(*arguments):
        rounds.append(arguments[1].count())
        return fit(*arguments)

    quality.labelled_sample = watched
    try:
        model = quality.fit_quality(docs, labels)
    finally:
        quality.labelled_sample = fit
    # In every round the views label some of the other 600.
    assert len(rounds) == quality.ROUNDS + 1 and min(rounds[1:]) > 50
    found = quality.score_quality(docs, model).collect()
    right = [(r.score >= 0.5) == (r.doc.doc_id % 3 > 0) for r in found if r.doc.doc_id >= 300]
    assert len(right) == 600 and np.mean(right) > 0.95


def test_stored_documents_quality(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = quality.quality_job(spark, folder)
    known = found.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").filter("held_out").toPandas()
    rank = known["score"].rank()
    good = known["quality"] == 1
    area = (rank[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert area > 0.95 and (known["predicted"] == known["quality"]).mean() > 0.93


def test_quality_of_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS * 2).withColumn("score", F.lit("clash"))
    labels = spark.createDataFrame([(1, 1), (None, 0), (2, None)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        found = quality.score_quality(docs, quality.fit_quality(docs, known)).collect()
        assert len(found) == 2 * len(ODD_TEXTS) and all(0 < r.score < 1 for r in found)
    assert quality.score_quality(docs.limit(0), quality.fit_quality(docs.limit(0), labels)).count() == 0


def test_stages_take_odd_and_empty_tables(spark, sf0001):
    odd = documents(spark, ODD_TEXTS * 2).withColumn("doc", F.lit("clash")).withColumn("found", F.lit(1))
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd.limit(0), sf0001).count() == 0, name
        assert stage(spark, odd, sf0001).count() > 0, name


def test_texts_stay_in_place_when_labelled_documents_are_left_out(spark, monkeypatch):
    docs = documents(spark, [sentence(i, 20) if i % 2 else sentence(i, 20).upper() for i in range(200)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int")
    plans, store = [], quality.stored

    def watched(df, name):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return store(df, name)

    monkeypatch.setattr(quality, "stored", watched)
    quality.fit_quality(docs, labels)
    apart = [plan for plan in plans if "LeftAnti" in plan]
    assert len(apart) == quality.ROUNDS and not any("text" in plan for plan in apart)
