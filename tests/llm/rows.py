"""Small document tables with odd rows, made up for these tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the of tion ander lich eau ciudad Straße être señal one two three four five 12 x".split()


def sentence(seed: int, n: int) -> str:
    """``n`` made-up words."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "a", "er", ",", "."]) for _ in range(n))


def documents(spark: SparkSession, texts: list[str | None], first: int = 0) -> DataFrame:
    """Documents numbered from ``first``; every third lacks its other columns."""
    rows = [
        (first + i, t, *((None, None, None) if i % 3 == 2 else ("en", "web", len(t or ""))))
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


ODD_TEXTS = [None, "", "   ", "\n\n", "a", "...", "%%% ***", "漢字 かな", "x" * 5000, "a\x00b \x1c c"]
