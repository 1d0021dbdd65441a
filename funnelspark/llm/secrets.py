"""Secrets in texts: assignments, known key forms, and strings that look random.

Passwords given to names, access keys and long hexadecimal strings are found by their form.  Other long
strings of letters and digits pass a battery of randomness tests in the alphabet of the encoding they seem
to use: chi-squared uniformity of its symbols, runs above and below its middle, and correlation of
neighbours.  What remains could still be ordinary text by chance, the more so the shorter it is.  So the
symbols that repeat are also compared with those of ordinary text of the same length, and among strings of
similar length only so many are accepted that the share of false discoveries stays low.  All steps are
DataFrame operations.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelspark.llm.matches import located, with_value
from funnelspark.sources.tables import read_table

_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS = r"AKIA[A-Z0-9]{16,}"
_HEX = r"[0-9a-f]{24,}"
MIN_VALUE = 6
NAMES = ("assign", "access", "hex", "random")
RANDOM = NAMES.index("random")

# The least length of a string to be tested, the deviation from randomness that each test allows, in
# standard deviations, and the accepted share of ordinary strings among those found.
MIN_LENGTH = 20
MAX_DEVIATION = 3.0
FALSE_DISCOVERIES = 0.05
_STRING = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{%d,}+={0,2}+" % MIN_LENGTH

_DIGITS, _LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
_UPPER = _LOWER.upper()
# The symbols of each encoding, in order of value; a string has the first that holds all its symbols.
ENCODINGS = (
    _DIGITS + "abcdef",
    _DIGITS + "ABCDEF",
    _UPPER + "234567",
    _DIGITS + _LOWER,
    _DIGITS + _UPPER,
    _UPPER + _LOWER + _DIGITS + "+/",
    _UPPER + _LOWER + _DIGITS + "-_",
    _UPPER + _LOWER + _DIGITS + "+/-_",
)
# Letters in a thousand of English text; they steady the frequencies measured in small corpora.
_USUAL_LETTERS = {
    "a": 82, "b": 15, "c": 28, "d": 43, "e": 127, "f": 22, "g": 20, "h": 61, "i": 70, "j": 2, "k": 8, "l": 40, "m": 24,
    "n": 67, "o": 75, "p": 19, "q": 1, "r": 60, "s": 63, "t": 91, "u": 28, "v": 10, "w": 24, "x": 2, "y": 20, "z": 1,
}
_MOST_EVIDENCE = 300


class Repeats(NamedTuple):
    """How likely two, and three, symbols of ordinary text are the same."""

    two: float
    three: float


def ordinary_repeats(docs: DataFrame, text: str) -> list[Repeats]:
    """For each encoding, how symbols repeat in the ordinary text around the strings to be tested."""
    around = docs.filter(F.col(text).rlike(_STRING)).select(F.regexp_replace(F.lower(text), "(?i)" + _STRING, " ").alias("t"))
    symbols = around.select(F.explode(F.split(F.regexp_replace("t", "[^a-z0-9]++", ""), "")).alias("symbol"))
    counts = Counter(_USUAL_LETTERS)
    for row in symbols.filter("symbol <> ''").groupBy("symbol").count().collect():
        counts[row[0]] += row[1]
    repeats = []
    for alphabet in ENCODINGS:
        own = [counts[symbol] for symbol in set(alphabet.lower())]
        total = sum(own)
        repeats.append(Repeats(sum((c / total) ** 2 for c in own), sum((c / total) ** 3 for c in own)))
    return repeats


def _evidence(string: Column, repeats: list[Repeats]) -> Column:
    """Whether a string is random, as -10 log10 of the chance that ordinary text repeats so little.

    Strings that fail a test of randomness have no evidence (-1).
    """
    options = F.array(
        *(
            F.struct(F.lit(a).alias("symbols"), F.lit(r.two).alias("two"), F.lit(r.three).alias("three"))
            for a, r in zip(ENCODINGS, repeats)
        )
    )
    body = F.regexp_replace(string, "=+$", "")

    def tested(x: Column) -> Column:
        size, n = F.char_length(x["encoding"]["symbols"]).cast("double"), F.char_length(x["body"]).cast("double")
        # Ordered pairs of places that hold the same symbol.
        same = F.aggregate(
            F.split(x["encoding"]["symbols"], ""),
            F.lit(0.0),
            lambda total, symbol: total
            + with_value(
                n - F.char_length(F.replace(x["body"], symbol, F.lit(""))),
                lambda count: F.when(symbol == "", 0.0).otherwise(count * (count - 1)),
            ),
        )
        values = F.transform(
            F.filter(F.split(x["body"], ""), lambda c: c != ""),
            lambda c: F.instr(x["encoding"]["symbols"], c) - (size + 1) / 2,
        )

        def scored(v: Column) -> Column:
            following = F.slice(v["values"], 2, F.size(v["values"]))
            pairs = F.slice(F.arrays_zip(v["values"].alias("a"), following.alias("b")), 1, F.size(v["values"]) - 1)
            product = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + p["a"] * p["b"])
            changes = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + F.when(p["a"] * p["b"] < 0, 1.0).otherwise(0.0))
            chi_squared = (v["same"] + n) * size / n - n
            uniformity = (chi_squared - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)
            runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
            correlation = product / ((size * size - 1) / 12 * F.sqrt(n - 1))
            two, three = x["encoding"]["two"], x["encoding"]["three"]
            spread = 2 * n * (n - 1) * (two + 2 * (n - 2) * three - (2 * n - 3) * two * two)
            z = (n * (n - 1) * two - v["same"]) / F.sqrt(F.greatest(spread, F.lit(1.0)))
            # -log10 of the normal distribution's upper tail, by its logistic approximation.
            power = F.least(F.greatest(0.07056 * z * z * z + 1.5976 * z, F.lit(-50.0)), F.lit(500.0))
            random = (uniformity <= MAX_DEVIATION) & (F.abs(runs) <= MAX_DEVIATION) & (F.abs(correlation) <= MAX_DEVIATION)
            chance = F.floor(10 * F.log10(1 + F.exp(power))).cast("int")
            return F.when(random, F.least(chance, F.lit(_MOST_EVIDENCE))).otherwise(-1)

        return with_value(F.struct(same.alias("same"), values.alias("values")), scored)

    encoding = F.filter(options, lambda o: F.call_function("translate", body, o["symbols"], F.lit("")) == "")[0]
    return with_value(F.struct(body.alias("body"), encoding.alias("encoding")), tested)


def _length_class(string: Column) -> Column:
    return F.floor(F.log2(F.char_length(string))).cast("int")


def needed_evidence(docs: DataFrame, text: str, repeats: list[Repeats]) -> dict[int, int]:
    """For each class of lengths, the evidence at which few of the accepted strings are ordinary.

    Each distinct string counts once.  With n strings, of which k reach some evidence, n times its
    chance is how many ordinary ones to expect among the k.
    """
    string = F.explode(F.regexp_extract_all(text, F.lit(_STRING), F.lit(0))).alias("string")
    strings = docs.filter(F.col(text).rlike(_STRING)).select(string)
    tested = strings.select(
        F.xxhash64("string").alias("id"), _length_class(F.col("string")).alias("length"), _evidence(F.col("string"), repeats).alias("evidence")
    ).distinct()
    bins = tested.groupBy("length", "evidence").count()
    whole, reached = Window.partitionBy("length"), Window.partitionBy("length").orderBy(F.desc("evidence"))
    expected = F.sum("count").over(whole) * F.pow(F.lit(10.0), -F.col("evidence") / 10)
    cutoffs = (
        bins.withColumn("few", expected <= FALSE_DISCOVERIES * F.sum("count").over(reached))
        .filter("few AND evidence >= 0")
        .groupBy("length")
        .agg(F.min("evidence").alias("evidence"))
    )
    return {row["length"]: row["evidence"] for row in cutoffs.collect()}


def _of_kind(matches: Column, kind: int) -> Column:
    return F.transform(
        matches, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end"), m["text"].alias("text"))
    )


def secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each document's row (as struct ``doc``) with the secrets in its text.

    Columns: doc; known and spans, arrays of (start, kind, end, text) sorted by start and kind, in code
    points with the end exclusive.  ``known`` has assignments, access keys and hexadecimal strings;
    ``spans`` also has random strings that are not part of these.  Kinds are positions in ``NAMES``.  A
    null text counts as empty.  Repeated rows each give a row; an empty table gives none.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")
    texts = docs.select(row, F.coalesce(F.col(text).cast("string"), F.lit("")).alias("whole"))
    repeats = ordinary_repeats(texts, "whole")
    needed = needed_evidence(texts, "whole", repeats)
    whole = F.col("whole")
    known = F.concat(
        _of_kind(
            F.filter(
                located(whole, _ASSIGN),
                lambda m: F.char_length(F.regexp_extract(m["text"], _ASSIGN, 1)) >= MIN_VALUE,
            ),
            0,
        ),
        _of_kind(located(whole, _ACCESS), 1),
        _of_kind(located(whole, _HEX), 2),
    )
    if needed:
        limits = F.create_map(*(F.lit(x) for item in needed.items() for x in item))

        def accepted(m: Column) -> Column:
            limit = F.coalesce(F.try_element_at(limits, _length_class(m["text"])), F.lit(_MOST_EVIDENCE + 1))
            # Known forms are matched along, so that no string within them is found again.
            return ~m["text"].rlike(f"{_ASSIGN}|{_ACCESS}|{_HEX}") & (_evidence(m["text"], repeats) >= limit)

        found = F.filter(located(whole, f"{_ASSIGN}|{_STRING}"), accepted)
        random = F.when(whole.rlike(_STRING), _of_kind(found, RANDOM))
    else:
        random = F.lit(None)
    found = texts.select("doc", F.array_sort(known).alias("known"), random.alias("random"))
    more = F.coalesce("random", F.slice("known", 1, 0))
    return found.select("doc", "known", F.array_sort(F.concat("known", more)).alias("spans"))


def _named(spans: str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, NAMES))
    return F.array_join(
        F.transform(
            spans,
            lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string")),
        ),
        ",",
    )


def secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every stored document: counts of the known forms, and all spans."""
    found = secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc.doc_id",
        *(
            F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{name}")
            for kind, name in enumerate(NAMES[:RANDOM])
        ),
        F.sha2(_named("known"), 256).alias("base_sha256"),
        _named("spans").alias("spans"),
    )
