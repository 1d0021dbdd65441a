"""Quality of documents by co-training two views: the text itself, and the page's metadata.

Each view has a classifier of its own.  Over several rounds each labels the unlabelled documents it
is surest of, and the other learns from them.  At the end both are calibrated on labelled
documents, and their evidence is added up to score every document.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelspark.llm.columns import per_text
from funnelspark.llm.recurrent import sigmoid
from funnelspark.llm.samples import fold, labelled_sample
from funnelspark.llm.storage import broadcast_if_small, stored
from funnelspark.sources.tables import read_table

# The classifiers are fitted on at most so many labelled documents of each label.  In each round, they
# also learn so many of each label that the other view guessed and was sure of.
SAMPLE_PER_LABEL = 2000
GUESSES_PER_LABEL = 200
HELD_OUT_FOLDS = 5
ROUNDS = 4
SURE = 0.95
TEXT_FEATURES = 2048
PAGE_FEATURES = 1024
METADATA = ("lang", "source", "n_chars")


def text_features(text: bytes | None) -> np.ndarray:
    """Square roots of the shares of hashed pairs of characters, and a constant."""
    data = np.frombuffer(text or b"", np.uint8).astype(np.int64)
    pairs = (data[:-1] * 257 + data[1:]) * 40503 >> 5 & TEXT_FEATURES - 1
    counts = np.bincount(pairs, minlength=TEXT_FEATURES) / max(1, len(pairs))
    return np.append(np.sqrt(counts), 1).astype(np.float32)


def page_features(values: Sequence[str | None]) -> np.ndarray:
    """A mark for each metadata value; numbers count by their size in powers of two."""
    out = np.zeros(PAGE_FEATURES + 1, np.float32)
    out[-1] = 1
    for place, value in enumerate(values):
        if value is not None and value.isdecimal():
            value = f"2^{int(value).bit_length()}"
        out[zlib.crc32(f"{place}:{value}".encode()) % PAGE_FEATURES] = 1
    return out


def fit_weights(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-4) -> np.ndarray:
    """Weights of a logistic classifier, by accelerated gradient descent."""
    weight = (weight / weight.sum()).astype(np.float32)
    rate = 4 / max(float((weight * (x**2).sum(axis=1)).sum()), 1e-6)
    w = before = np.zeros(x.shape[1], np.float32)
    for step in range(400):
        ahead = w + step / (step + 3) * (w - before)
        slope = x.T @ (weight * (sigmoid(x @ ahead) - y)) + penalty * ahead
        before, w = w, ahead - rate * slope
    return w


Example = tuple[tuple[np.ndarray, np.ndarray], int]
"""The features of a document in both views, and its label."""


class QualityModel:
    """Both views' weights with their calibration, and the usual log-odds of good quality."""

    def __init__(
        self, labelled: list[Example], surest: Callable[[QualityModel, int], list[tuple[int, Example]]]
    ):
        """Fit the views in rounds.

        ``surest`` takes the model so far and the round, and returns unlabelled documents that a view is
        sure of: the view, and the document with the label it gives.
        """
        y = np.array([label for _, label in labelled], np.float32)
        self.views: list[tuple[np.ndarray, float, float]] = []
        self.prior = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        if min(np.bincount(y.astype(int), minlength=2)) < 4:
            return
        # One labelled document in four only calibrates.
        held = np.array([zlib.crc32(features[0].tobytes()) % 4 == 0 for features, _ in labelled])
        if min(np.bincount(y[held].astype(int), minlength=2)) < 1:
            return
        known = [np.stack([features[v] for features, _ in labelled]) for v in (0, 1)]
        guessed: list[list[tuple[np.ndarray, int]]] = [[], []]
        self.views = [self._fit(known[v], y, held, guessed[v]) for v in (0, 1)]
        for n in range(ROUNDS):
            for view, (features, label) in surest(self, n):
                guessed[1 - view].append((features[1 - view], label))
            self.views = [self._fit(known[v], y, held, guessed[v]) for v in (0, 1)]

    @staticmethod
    def _fit(x: np.ndarray, y: np.ndarray, held: np.ndarray, guessed: list[tuple[np.ndarray, int]]) -> tuple:
        """A view's weights from labels and the other view's guesses, and its calibration."""
        rows = np.concatenate([x[~held], *(features[None] for features, _ in guessed)])
        labels = np.concatenate([y[~held], np.array([label for _, label in guessed], np.float32)])
        weight = np.concatenate([np.ones((~held).sum()), np.full(len(guessed), 0.25)])
        weights = fit_weights(rows, labels, weight)
        score = x[held] @ weights
        spread = max(float(score.std()), 1e-6)
        slope, shift = fit_weights(
            np.column_stack([score / spread, np.ones(len(score))]).astype(np.float32), y[held], np.ones(len(score)), 1e-3
        )
        return weights, float(slope / spread), float(shift)

    def evidence(self, view: int, features: np.ndarray) -> float:
        """How far a view moves the log-odds of good quality from the usual ones."""
        if not self.views:
            return 0.0
        weights, slope, shift = self.views[view]
        return float(slope * (features @ weights) + shift - self.prior)


def _metadata(docs: DataFrame, columns: Sequence[str]) -> Column:
    return F.array(*((F.col(c) if c in docs.columns else F.lit(None)).cast("string") for c in columns))


def _packed(rows: list[bytes | None]) -> list[bytes]:
    """The features of documents given as JSON of text and metadata, compressed."""
    parsed = [json.loads(row or b"{}") for row in rows]
    features = [(text_features((r.get("t") or "").encode()), page_features(r["m"])) for r in parsed]
    return [zlib.compress(np.concatenate(both).tobytes(), 1) for both in features]


def _unpacked(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(zlib.decompress(data), np.float32)
    return both[: TEXT_FEATURES + 1], both[TEXT_FEATURES + 1 :]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    label: str = "quality",
    text: str = "text",
    metadata: Sequence[str] = METADATA,
) -> QualityModel:
    """Fit on a bounded sample of labelled documents outside the held-out fold, and on guesses.

    In every round both views score all documents.  Of the unlabelled ones that a view is sure of, a
    bounded sample of either label is learned by the other.  Labelled documents are told apart only
    afterwards, by their keys, so that no text is moved for it.  Only features reach the driver.
    """
    row = F.to_json(F.struct(F.col(text).cast("string").alias("t"), _metadata(docs, metadata).alias("m")))
    rows = docs.select(key, row.alias("row"))
    known = labels.filter(F.col(label).isin(0, 1)).select(key, label)

    def sample(chosen: DataFrame, per_label: int, draw: str = "") -> list[tuple]:
        found = labelled_sample(rows, chosen, key, label, "row", per_label, draw)
        found = found.select(per_text("text", T.BinaryType(), _packed).alias("features"), "label").toArrow()
        pairs = zip(found.column("features").to_pylist(), found.column("label").to_pylist())
        return [(_unpacked(data), y) for data, y in sorted(set(pairs))]

    def surest(model: QualityModel, n: int) -> list[tuple[int, Example]]:
        odds = _evidence(docs, model, text, metadata)
        chance = [1 / (1 + F.exp(-(F.lit(model.prior) + view))) for view in odds]
        guesses = [
            F.when(c >= SURE, 2 * view + 1).when(c <= 1 - SURE, 2 * view) for view, c in enumerate(chance)
        ]
        sure = stored(docs.select(key, F.explode(F.array_compact(F.array(*guesses))).alias(label)), "sure-labels")
        unknown = stored(sure.join(broadcast_if_small(known.select(key)), key, "left_anti"), "new-labels")
        found = sample(unknown, GUESSES_PER_LABEL, f"round {n}")
        return [(y // 2, (features, y % 2)) for features, y in found]

    return QualityModel(sample(known.filter(fold(key, HELD_OUT_FOLDS) != 0), SAMPLE_PER_LABEL), surest)


def _evidence(docs: DataFrame, model: QualityModel, text: str, metadata: Sequence[str]) -> tuple[Column, Column]:
    """What the text and the metadata of each document add to the log-odds of good quality."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    by_text = per_text(text, T.DoubleType(), lambda texts: [shared.value.evidence(0, text_features(t)) for t in texts])
    by_page = per_text(
        F.to_json(_metadata(docs, metadata)),
        T.DoubleType(),
        lambda pages: [shared.value.evidence(1, page_features(json.loads(p))) for p in pages],
    )
    return by_text, by_page


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text", metadata: Sequence[str] = METADATA
) -> DataFrame:
    """Each document's row (as struct ``doc``) with ``score``, from 0 to 1 (good).

    A null text counts as empty, and missing metadata as a value of its own.  If there were too few
    labels to learn from, every score is the usual share of good documents.  Repeated rows each
    give a row.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")
    by_text, by_page = _evidence(docs, model, text, metadata)
    odds = F.lit(model.prior) + by_text + by_page
    return docs.select(row, (1 / (1 + F.exp(-odds))).alias("score"))


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every stored document, and whether its label was held out from learning."""
    docs = read_table(spark, folder, "documents")
    found = score_quality(docs, fit_quality(docs, read_table(spark, folder, "labels")))
    return found.select(
        "doc.doc_id",
        (F.coalesce(fold("doc.doc_id", HELD_OUT_FOLDS), F.lit(1)) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
