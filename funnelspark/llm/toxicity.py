"""Toxicity of documents by a recurrent network over overlapping windows of words.

Every word enters with word and character inputs: how much more often than others labelled texts are
toxic if they hold that word, or its runs of four and five characters.  The network scores each window, and a document is
as toxic as its worst window.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelspark.llm.columns import per_text
from funnelspark.llm.decontaminate import words
from funnelspark.llm.recurrent import RecurrentNetwork, sigmoid
from funnelspark.llm.samples import fold, labelled_sample
from funnelspark.llm.word_table import WordTable, character_runs, join_words
from funnelspark.sources.tables import read_table

# The network is fitted on at most so many documents of either label.
SAMPLE_PER_LABEL = 3000
HELD_OUT_FOLDS = 5
WINDOW_WORDS = 24
STRIDE_WORDS = 12
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
# Texts scored together while fitting.
FIT_TEXTS = 200
UPDATES = 300
FEATURES = 5


def text_words(text: bytes | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return words((text or b"").decode("utf-8", "replace").lower().encode())


class WordInputs:
    """Evidence of toxicity in words and character runs, learned from labelled texts."""

    def __init__(self, texts: list[bytes | None], labels: np.ndarray, share: float = 1.0):
        """``share`` scales the evidence down to what that share of the texts would give."""
        base = float(labels.mean())
        counts = np.zeros((3, 2, BUCKETS), np.float32)
        for text, label in zip(texts, labels.astype(int)):
            distinct = list(set(text_words(text)))
            if distinct:
                joined, _ = join_words(distinct)
                found = [np.array([zlib.crc32(w) % BUCKETS for w in distinct])]
                found += [character_runs(joined, size, BUCKET_BITS) for size in (4, 5)]
                for table, buckets in zip(counts, found):
                    table[label, np.unique(buckets[buckets >= 0])] += 1
        # By how many standard deviations the toxic texts with a run exceed their usual share,
        # on a logarithmic scale; one text more keeps rare runs near zero.
        seen = counts.sum(axis=1)
        excess = (counts[:, 1] - base * seen) / np.sqrt((seen + 1) * base * (1 - base) / share)
        self.evidence = (np.sign(excess) * np.log1p(np.abs(excess))).astype(np.float32)
        self.rows = WordTable(self.features, FEATURES).rows

    def features(self, distinct: list[bytes]) -> np.ndarray:
        """One row per word: its own evidence, the highest of its runs, their mean, and 1."""
        joined, starts = join_words(distinct)
        sizes = np.diff(starts, append=len(joined) - 8)
        out = np.ones((len(distinct), FEATURES), np.float32)
        out[:, 0] = self.evidence[0, [zlib.crc32(w) % BUCKETS for w in distinct]]
        for column, size in ((1, 4), (2, 5)):
            buckets = character_runs(joined, size, BUCKET_BITS)[: len(joined) - 8]
            value = np.where(buckets >= 0, self.evidence[column][buckets], 0)
            out[:, column] = np.maximum.reduceat(value, starts)
            if size == 4:
                out[:, 3] = np.add.reduceat(value, starts) / sizes
        return out


def windows(rows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over every text: features, which steps are words, and the text."""
    count = np.maximum(1, -(-(lengths - WINDOW_WORDS) // STRIDE_WORDS) + 1)
    text = np.repeat(np.arange(len(lengths)), count)
    place = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    ends = np.cumsum(lengths)
    at = ((ends - lengths)[text] + STRIDE_WORDS * place)[:, None] + np.arange(WINDOW_WORDS)
    present = at < ends[text][:, None]
    padded = np.concatenate([rows, np.zeros((1, FEATURES), np.float32)])
    return padded[np.where(present, at, len(rows))], present.astype(np.float32), text


class ToxicityModel:
    """The word inputs, the network, and how a text's highest window score becomes its score."""

    def __init__(self, texts: list[bytes | None], labels: list[int], seed: int = 0):
        distinct = dict(zip(texts, labels))
        texts, target = list(distinct), np.array(list(distinct.values()), np.float32)
        self.inputs: WordInputs | None = None
        self.level = float(target.mean()) if len(target) else 0.0
        if min(np.bincount(target.astype(int), minlength=2)) < 2:
            return
        # Windows for training get evidence learned from the other half of the texts, so that the
        # network meets words as it will in texts it has not seen.
        order = np.argsort([zlib.crc32(t or b"") for t in texts], kind="stable")
        half = np.zeros(len(target), bool)
        for y in (0, 1):
            half[order[target[order] == y][::2]] = True
        parts = []
        for side in (half, ~half):
            other = WordInputs([texts[i] for i in np.flatnonzero(~side)], target[~side])
            members = np.flatnonzero(side)
            for at in range(0, len(members), FIT_TEXTS):
                parts.append(self._suspicious(other, texts, target, members[at : at + FIT_TEXTS]))
        x, present, text = (np.concatenate(p) for p in zip(*parts))
        self.network = RecurrentNetwork(FEATURES, seed)
        self.network.fit(x, present, target[text], UPDATES, seed)
        self.inputs = WordInputs(texts, target, share=0.5)
        best = np.full(len(target), -np.inf)
        np.maximum.at(best, text, self.network.logits(x, present))
        self.cut = self._separate(best, target)

    @staticmethod
    def _suspicious(
        inputs: WordInputs, texts: list[bytes | None], target: np.ndarray, members: np.ndarray
    ) -> tuple:
        """The windows that stand for each text in training: those with the most evidence.

        A toxic text may hold a single toxic window, so it gives one; others give three.
        """
        found = [text_words(texts[i]) for i in members]
        x, present, text = windows(inputs.rows(found), np.array([len(f) for f in found], np.int64))
        weight = (np.maximum(x[:, :, :3], 0) ** 2).sum(axis=(1, 2))
        order = np.lexsort((-weight, text))
        place = np.arange(len(text)) - np.searchsorted(text, text)
        chosen = order[place < np.where(target[members[text]] > 0, 1, 3)]
        return x[chosen], present[chosen], members[text[chosen]]

    @staticmethod
    def _separate(best: np.ndarray, target: np.ndarray) -> float:
        """The score that separates the labels with the fewest errors, in the middle of its gap."""
        order = np.argsort(best, kind="stable")
        scores, y = best[order], target[order]
        # Errors if everything from place i on counts as toxic.
        errors = np.concatenate([[0], np.cumsum(y)]) + np.concatenate([np.cumsum((1 - y)[::-1])[::-1], [0]])
        low = np.flatnonzero(errors == errors.min())
        i = int(np.clip(low[len(low) // 2], 1, len(scores) - 1))
        return float((scores[i - 1] + scores[i]) / 2)

    def scores(self, texts: list[bytes | None]) -> list[float]:
        """A score from 0 to 1 for each whole text; texts without words get 0."""
        if self.inputs is None:
            return [self.level for _ in texts]
        found = [text_words(t) for t in texts]
        lengths = np.array([len(f) for f in found], np.int64)
        x, present, text = windows(self.inputs.rows(found), lengths)
        best = np.full(len(texts), -np.inf)
        np.maximum.at(best, text, self.network.logits(x, present))
        score = sigmoid(np.clip(best - self.cut, -30, 30))
        return np.where(lengths > 0, score, 0.0).tolist()


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "toxic", text: str = "text"
) -> ToxicityModel:
    """Fit on up to ``SAMPLE_PER_LABEL`` documents of each label, none of the held-out fold."""
    known = labels.filter(fold(key, HELD_OUT_FOLDS) != 0).filter(F.col(label).isin(0, 1))
    sample = labelled_sample(docs, known, key, label, text, SAMPLE_PER_LABEL).toArrow()
    rows = sorted(
        ((t or "").encode(), y) for t, y in zip(*(sample.column(c).to_pylist() for c in ("text", "label")))
    )
    return ToxicityModel([t for t, _ in rows], [y for _, y in rows])


def score_toxicity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Each document's row (as struct ``doc``) with ``score``, from 0 to 1.

    Only the text is an input of the score.  Null texts and texts without words get 0.  Without
    labelled documents of both kinds every score is the share of toxic ones, or 0.  Repeated rows
    each give a row; extra columns stay inside ``doc``.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_toxicity(docs, labels, key, text=text))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")
    return docs.select(
        row, per_text(text, T.DoubleType(), lambda texts: model.value.scores(texts)).alias("score")
    )


def remove_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """The documents that score below ``limit``, columns unchanged."""
    return score_toxicity(docs, labels).filter(F.col("score") < limit).select("doc.*")


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every stored document, and whether its label was held out from learning."""
    found = score_toxicity(
        read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "labels")
    )
    return found.select(
        "doc.doc_id",
        (F.coalesce(fold("doc.doc_id", HELD_OUT_FOLDS), F.lit(1)) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
