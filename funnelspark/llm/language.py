"""Languages of texts, also mixed ones: word scores, and the likeliest course of languages.

The script of a word narrows the languages it may belong to.  Each candidate scores the word by its
runs of characters.  The Viterbi algorithm then labels all words of a text at once, with a penalty
for every switch of language, so that single odd words don't break a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelspark.llm.columns import byte_groups, per_text
from funnelspark.llm.samples import fold, labelled_sample
from funnelspark.llm.toxicity import text_words
from funnelspark.llm.word_table import WordTable, character_runs, join_words
from funnelspark.sources.tables import read_table

# The scores are fitted on at most so many documents of each language.
SAMPLE_PER_LANGUAGE = 2000
HELD_OUT_FOLDS, HELD_OUT_FOLD = 4, 2
RUN_BYTES = 3
BUCKET_BITS = 16
SWITCH_PENALTY = 12.0
UNKNOWN = "und"
# A language writes a script if at least this share of its letters belongs to it.
SCRIPT_SHARE = 0.01
# First code points of the ranges that tell scripts apart: Latin, Greek, Cyrillic, Armenian,
# Hebrew, Arabic, scripts of India, Thai and Lao, other Asian scripts, extended Latin and Greek,
# symbols, kana, Han, and Hangul.
SCRIPT_STARTS = (
    0x0000, 0x0370, 0x0400, 0x0530, 0x0590, 0x0600, 0x0900, 0x0E00, 0x0F00, 0x1E00, 0x2000, 0x3040, 0x3400, 0xAC00,
)
LATIN_AGAIN = SCRIPT_STARTS.index(0x1E00)

LABELS = T.StructType(
    [
        T.StructField("lang", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField(
            "spans",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("first_word", T.LongType()),
                        T.StructField("n_words", T.LongType()),
                        T.StructField("lang", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)


def letters_and_script(word: bytes) -> tuple[int, int]:
    """How many letters a word has, and the script of the first one."""
    letters = [c for c in word.decode("utf-8", "replace") if c.isalpha()]
    if not letters:
        return 0, 0
    script = int(np.searchsorted(SCRIPT_STARTS, ord(letters[0]), "right")) - 1
    return len(letters), 0 if script == LATIN_AGAIN else script


def _run_buckets(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    joined, starts = join_words(words)
    return character_runs(joined, RUN_BYTES, BUCKET_BITS)[: len(joined) - 8], starts


class LanguageModel:
    """Scores of character runs and scripts by language.

    ``counts`` holds rows of language, feature and count; features are run buckets, and beyond
    them scripts.
    """

    def __init__(self, counts: list[tuple[str, int, int]]):
        self.languages = sorted({row[0] for row in counts})
        place = {name: i for i, name in enumerate(self.languages)}
        table = np.zeros(((1 << BUCKET_BITS) + len(SCRIPT_STARTS), len(self.languages)))
        for name, feature, n in counts:
            table[feature, place[name]] += n
        runs, scripts = table[: 1 << BUCKET_BITS], table[1 << BUCKET_BITS :]
        self.runs = np.log((runs + 0.5) / (runs.sum(axis=0) + 0.5 * (runs.sum(axis=1) > 0).sum() + 1))
        self.runs = self.runs.astype(np.float32)
        self.writes = scripts / np.maximum(scripts.sum(axis=0), 1) >= SCRIPT_SHARE
        # A script that no language is known to write leaves all of them possible.
        self.writes[~self.writes.any(axis=1)] = True
        self.table = WordTable(self.word_scores, len(self.languages) + 1)

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """For each word its number of letters, and its score in each language."""
        buckets, starts = _run_buckets(words)
        scores = np.add.reduceat(np.where(buckets[:, None] >= 0, self.runs[buckets], 0), starts)
        letters, script = np.array([letters_and_script(w) for w in words]).T
        scores -= scores.max(axis=1, keepdims=True)
        scores[~self.writes[script]] -= 10 * SWITCH_PENALTY
        scores[letters == 0] = 0
        return np.column_stack([letters, scores]).astype(np.float32)

    def label(self, texts: list[bytes | None]) -> list[tuple]:
        """The main language of each text, its share of the letters, and the spans of languages."""
        if not self.languages:
            return [(UNKNOWN, 0.0, []) for _ in texts]
        found = [text_words(t) for t in texts]
        lengths = np.array([len(f) for f in found], np.int64)
        rows = self.table.rows(found)
        states = likeliest_states(rows[:, 1:], lengths, SWITCH_PENALTY)
        out = []
        for start, n in zip(np.cumsum(lengths) - lengths, lengths):
            letters, own = rows[start : start + n, 0], states[start : start + n]
            weight = np.bincount(own, letters, len(self.languages))
            if not letters.any():
                out.append((UNKNOWN, 0.0, []))
                continue
            first = np.flatnonzero(np.diff(own, prepend=-1))
            size = np.diff(first, append=n)
            spans = [(a, b, self.languages[s]) for a, b, s in zip(first.tolist(), size.tolist(), own[first])]
            best = int(weight.argmax())
            out.append((self.languages[best], float(weight[best] / weight.sum()), spans))
        return out


def likeliest_states(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """The states with the highest total score less a penalty per switch, for many sequences.

    ``scores`` has the steps of all sequences one after the other.  The first steps of all
    sequences are taken together, then the second ones, and so on.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, size = (np.cumsum(lengths) - lengths)[order], lengths[order]
    steps = int(lengths.max(initial=0))
    # How many sequences have a step t.
    active = np.searchsorted(-size, -np.arange(steps), "left")
    total = np.zeros((len(size), scores.shape[1]), np.float32)
    best_before = np.zeros(len(scores), np.int64)
    switched = np.zeros(scores.shape, bool)
    for t in range(steps):
        at = starts[: active[t]] + t
        now = total[: active[t]]
        if t:
            best = now.argmax(axis=1)
            reach = now[np.arange(len(now)), best][:, None] - penalty
            switched[at] = reach > now
            best_before[at] = best
            now = np.maximum(now, reach)
            now -= now.max(axis=1, keepdims=True)
        total[: active[t]] = now + scores[at]
    states = np.zeros(len(scores), np.int64)
    current = total.argmax(axis=1)
    for t in range(steps - 1, -1, -1):
        at = starts[: active[t]] + t
        now = current[: active[t]]
        states[at] = now
        if t:
            current[: active[t]] = np.where(switched[at, now], best_before[at], now)
    return states


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of character runs and scripts per language, added up per batch."""
    for batch in batches:
        labels = batch.column(1).to_pylist()
        for language in sorted(set(labels)):
            own = pa.array([x == language for x in labels])
            counts = np.zeros((1 << BUCKET_BITS) + len(SCRIPT_STARTS), np.int64)
            for group in byte_groups(batch.column(0).filter(own)):
                for text in map(text_words, group):
                    if text:
                        buckets, _ = _run_buckets(text)
                        counts[: 1 << BUCKET_BITS] += np.bincount(buckets[buckets >= 0], minlength=1 << BUCKET_BITS)
                    for n, script in map(letters_and_script, text):
                        counts[(1 << BUCKET_BITS) + script] += n
            feature = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(feature), pa.string()), pa.array(feature), pa.array(counts[feature])],
                ["lang", "feature", "n"],
            )


def fit_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit on up to ``SAMPLE_PER_LANGUAGE`` documents of each language outside the held-out fold."""
    known = docs.filter(fold(key, HELD_OUT_FOLDS) != HELD_OUT_FOLD)
    sample = labelled_sample(docs, known, key, lang, text, SAMPLE_PER_LANGUAGE)
    counts = sample.mapInArrow(_feature_counts, "lang string, feature long, n long")
    rows = counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    return LanguageModel(list(zip(*(rows.column(c).to_pylist() for c in ("lang", "feature", "n")))))


def label_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Each document's row (as struct ``doc``) with lang, score and spans.

    lang is the language with the most letters, score its share of them, and spans the passages
    in order, in words.  Texts that are null or have no letter are ``und`` with score 0, and so
    are all texts if no language was learned.  Repeated rows each give a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")
    found = per_text(text, LABELS, lambda texts: shared.value.label(texts))
    return docs.select(row, found.alias("found")).select("doc", "found.*")


def languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every stored document, and whether it was held out from learning."""
    docs = read_table(spark, folder, "documents")
    found = label_languages(docs.select("doc_id", "text"), fit_languages(docs))
    held_out = F.coalesce(fold("doc.doc_id", HELD_OUT_FOLDS), F.lit(-1)) == HELD_OUT_FOLD
    return found.select(
        "doc.doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "spans"
    )
