"""Personal data in texts: known forms, and identifiers found by the contexts they stand in.

E-mail and IP addresses, card and phone numbers are found by their form.  These seeds induce
lexical patterns: the words before and after an entity, whatever its form.  Patterns and the
tokens that fill them form a graph over the whole corpus; a pattern's confidence is the share of its
tokens that are reliable, and a token's that of its best pattern.  Tokens of high confidence are
reliable from the next round on, and support further patterns.  When a round accepts no further tokens, all accepted ones count as identifiers wherever
they stand.  All steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelspark.llm.matches import RUN, located, running, with_value
from funnelspark.llm.storage import broadcast_if_small, stored
from funnelspark.sources.tables import read_table

# What a pattern needs before it may discover identifiers: so many tokens that are seeds or have the
# least confidence themselves.
MIN_SEEDS = 3
MIN_CONFIDENCE = 0.7
# Digits that make a token a possible identifier, and how far its context reaches on either side.
MIN_DIGITS = 6
CONTEXT_CHARS = 40

_SPANS = "array<struct<start:long,kind:int,end:long>>"


class Kind(NamedTuple):
    """A known form: its name, its pattern, and a check of what the pattern matched."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]


def _digits(match: Column) -> Column:
    return F.translate(match, "+ ().-", "")


# Possessive repeats and look-behinds keep the search linear in the length of the text; they
# match what the plain patterns do.
KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: F.lit(True),
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda m: m.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?(?:\.|$)){4}$"),
    ),
    Kind(
        "card",
        r"[0-9](?:[\x20-]?+[0-9])++",
        lambda m: F.char_length(_digits(m)).between(12, 19) & F.call_function("luhn_check", _digits(m)),
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: F.char_length(_digits(m)).between(9, 15),
    ),
)
IDENTIFIER = len(KINDS)
NAMES = (*(kind.name for kind in KINDS), "identifier")
# What may be an identifier, by form; its context decides.
_TOKEN = "|".join((
    # Addresses that are no plain e-mail address, such as name@host or with accented letters.
    r"(?<![\p{L}0-9._%+@-])[\p{L}0-9._%+-]++@[\p{L}0-9]++(?:[.-][\p{L}0-9]++)*+",
    # Network and hardware addresses written with colons, but no times of day.
    r"(?<![\p{L}0-9_:])(?![0-9]{1,2}:[0-9]{2}:[0-9]{2}(?![0-9:]))"
    r"[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}+(?![\p{L}0-9_:])",
    # Groups of digits, as in phone and card numbers.
    r"(?<![\p{L}0-9_])(?=(?:[\x20()./-]{0,3}[0-9]){%d})\(?+[0-9]{1,5}+(?:[\x20()./-]{1,3}+[0-9]{1,5}+){0,6}"
    r"[\x20()./-]{1,3}+[0-9]{1,8}+(?![\p{L}0-9_])" % MIN_DIGITS,
    # Account-like: letters, digits and inner punctuation, with enough digits.
    r"(?<![\p{L}0-9_-])(?=(?:[\p{L}_-]*+[0-9]){%d})[\p{L}0-9_-]++" % MIN_DIGITS,
))


def _may_identify(match: Column) -> Column:
    return match.rlike("[@:]") | (F.char_length(F.regexp_replace(match, "[^0-9]", "")) >= MIN_DIGITS)


def _patterns(before: Column, match: Column, after: Column) -> Column:
    """The lexical patterns of an entity, with ``_`` in its place.

    Two words before it, two after it, one on each side, a label such as ``phone:``, and the word
    before it together with its own shape.
    """

    def words(text: Column) -> Column:
        plain = F.regexp_replace(F.lower(text), "[0-9]++", "0")
        return F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{M}0-9]++"), F.lit(0))

    none = F.array(F.lit(""), F.lit(""))
    left = F.slice(F.concat(none, words(before)), -2, 2)
    right = F.slice(F.concat(words(after), none), 1, 2)
    last, following = left[1], right[0]
    label = F.regexp_extract(F.lower(before), r"([\p{L}\p{M}]++)[\s.]*+[:=#]\s*+$", 1)
    shape = F.regexp_replace(F.regexp_replace(match, r"\p{L}++", "a"), "[0-9]", "0")
    return F.array_compact(
        F.array(
            F.when(last != "", F.concat(F.array_join(left, " "), F.lit(" _"))),
            F.when(following != "", F.concat(F.lit("_ "), F.array_join(right, " "))),
            F.when((last != "") & (following != ""), F.concat(last, F.lit(" _ "), following)),
            F.when(label != "", F.concat(label, F.lit(": _"))),
            F.concat_ws(" ", last, shape),
        )
    )


def _mentions(text: Column, kind: int, pattern: str, valid: Callable[[Column], Column]) -> Column:
    """Every valid match of a pattern, with its place in code points and the text around it."""
    found = F.filter(located(text, pattern, CONTEXT_CHARS), lambda m: valid(m["text"]))
    return F.transform(
        found,
        lambda m: F.struct(
            m["start"].alias("start"), F.lit(kind).alias("kind"), *(m[c].alias(c) for c in ("end", "text", "before", "after"))
        ),
    )


def _spans(mentions: Column) -> Column:
    return F.transform(
        mentions, lambda m: F.struct(m["start"].alias("start"), m["kind"].alias("kind"), m["end"].alias("end"))
    )


def _apart_from_known(mentions: DataFrame) -> DataFrame:
    """The mentions without those possible identifiers that overlap a known entity."""
    known = F.col("kind") < IDENTIFIER
    row = Window.partitionBy("row")
    up = row.orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    down = row.orderBy(F.desc("start"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max(F.when(known, F.col("end"))).over(up) > F.col("start"), F.lit(False))
    reached = F.coalesce(F.min(F.when(known, F.col("start"))).over(down) < F.col("end"), F.lit(False))
    return mentions.withColumns({"covered": covered, "reached": reached}).filter(
        known | ~(F.col("covered") | F.col("reached"))
    ).drop("covered", "reached")


def identifiers(mentions: DataFrame) -> DataFrame:
    """The texts that count as identifiers by their contexts, from rows of pattern, text and kind."""
    edges = stored(
        mentions.groupBy("pattern", "text").agg(F.max(F.col("kind") < IDENTIFIER).alias("seed")),
        "pattern-graph",
    )

    def best_patterns(scored: DataFrame) -> DataFrame:
        """The confidence of each token that is no seed: that of its best pattern."""
        patterns = (
            scored.groupBy("pattern")
            .agg(F.avg("score").alias("confidence"), F.sum("score").alias("support"))
            .filter(F.col("support") >= MIN_SEEDS)
        )
        return (
            edges.filter("NOT seed")
            .join(patterns, "pattern")
            .groupBy("text")
            .agg(F.max("confidence").alias("best"))
        )

    scored = edges.withColumn("score", F.col("seed").cast("double"))
    accepted, before = 0, None
    # A reliable token stays so, therefore this ends.
    while accepted != before:
        scored = edges.join(best_patterns(scored), "text", "left").select(
            "pattern", "text", "seed", (F.col("seed") | F.coalesce(F.col("best") >= MIN_CONFIDENCE, F.lit(False))).cast("double").alias("score")
        )
        scored = stored(scored, "scored-graph")
        accepted, before = scored.filter("score = 1").count(), accepted
    return best_patterns(scored).filter(F.col("best") >= MIN_CONFIDENCE).select("text")


def personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each document's row (as struct ``doc``) with the personal data in its text.

    Columns: doc; known and spans, arrays of (start, kind, end) sorted by start and kind, in code
    points with the end exclusive.  ``known`` has what the known forms match, ``spans`` also the
    identifiers discovered by context; kinds are positions in ``NAMES``.  Identifiers never
    overlap known entities.  A null text counts as empty.  Repeated rows each give a row.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")
    known = F.concat(*(_mentions(whole, i, k.pattern, k.valid) for i, k in enumerate(KINDS)))
    tokens = _mentions(whole, IDENTIFIER, _TOKEN, _may_identify)
    found = stored(
        docs.select(row, F.monotonically_increasing_id().alias("row"), known.alias("known"), tokens.alias("tokens")),
        "mentions",
    )
    mentions = found.select("row", F.explode(F.concat("known", "tokens")).alias("m")).select("row", "m.*")
    mentions = stored(_apart_from_known(mentions), "separate-mentions")
    contexts = mentions.select(
        "text", "kind", F.explode(_patterns(F.col("before"), F.col("text"), F.col("after"))).alias("pattern")
    )
    accepted = stored(identifiers(contexts), "identifiers")
    discovered = stored(
        mentions.filter(F.col("kind") == IDENTIFIER)
        .join(broadcast_if_small(accepted), "text", "left_semi")
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "kind", "end")).alias("more")),
        "discovered",
    )
    known_spans = _spans(F.col("known"))
    more = F.coalesce("more", F.array().cast(_SPANS))
    return found.join(broadcast_if_small(discovered), "row", "left").select(
        "doc",
        F.array_sort(known_spans).alias("known"),
        F.array_sort(F.concat(known_spans, more)).alias("spans"),
    )


def _named(spans: str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, NAMES))
    return F.array_join(
        F.transform(
            spans,
            lambda s: F.concat_ws(
                ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string")
            ),
        ),
        ",",
    )


def _count(kind: int) -> Column:
    """How many known entities are of a kind."""
    return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")


def _without(text: Column, spans: Column) -> Column:
    """The text with the kind of each span in its place; overlapping spans are replaced as one.

    Spans are sorted by start.  They are cut out in runs, as finding a place takes longer the farther
    into a text it lies.
    """
    names = F.array(*map(F.lit, NAMES))

    def cut(text: Column, begin: Column, end: Column) -> Column:
        return F.substring(text, (begin + 1).cast("int"), (end - begin).cast("int"))

    def replaced(x: Column) -> Column:
        # How far the spans before each span reach, and at the end, how far all do.
        zero = F.array(F.lit(0).cast("long"))
        size = F.size(x["spans"])
        steps = F.arrays_zip(x["spans"].alias("span"), F.slice(F.concat(zero, x["reach"]), 1, size).alias("from"))

        def run(i: Column) -> Column:
            own = F.struct(F.slice(steps, i * RUN + 1, RUN).alias("steps"))

            def with_text(own: Column) -> Column:
                base, last = own["steps"][0]["from"], F.get(own["steps"], F.size(own["steps"]) - 1)["span"]["start"]
                near = F.struct(base.alias("base"), cut(text, base, F.greatest(last, base)).alias("text"))
                return with_value(near, lambda near: F.array_join(F.transform(own["steps"], lambda s: mark(s, near)), ""))

            return with_value(own, with_text)

        def mark(s: Column, near: Column) -> Column:
            before = cut(near["text"], s["from"] - near["base"], s["span"]["start"] - near["base"])
            kind = F.concat(before, F.lit("<"), F.get(names, s["span"]["kind"]), F.lit(">"))
            return F.when(s["span"]["start"] >= s["from"], kind).otherwise("")

        runs = F.transform(F.sequence(F.lit(0), F.floor((size - 1) / RUN).cast("int")), run)
        rest = cut(text, F.get(x["reach"], size - 1), F.char_length(text).cast("long"))
        return F.concat(F.array_join(runs, ""), rest)

    reach = running(F.transform(spans, lambda s: s["end"]), F.greatest)
    return F.when(F.size(spans) == 0, text).otherwise(
        with_value(F.struct(spans.alias("spans"), reach.alias("reach")), replaced)
    )


def redact(docs: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """The documents with every piece of personal data replaced by its kind, such as <email>.

    Overlapping spans are replaced as one.  A null text stays null.  Other columns stay, except that a
    column ``length`` that holds a text's number of characters follows the text.
    """
    found = personal_data(docs, text)
    clean = _without(F.col(f"doc.`{text}`"), F.col("spans"))
    columns = []
    for field in docs.schema:
        value = F.col(f"doc.`{field.name}`")
        if field.name == text:
            value = F.col("clean")
        elif field.name == length:
            value = F.when(value.isNotNull(), F.char_length("clean")).cast(field.dataType)
        columns.append(value.alias(field.name))
    return found.select("doc", clean.alias("clean")).select(*columns)


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every stored document: counts of the known forms, and all spans."""
    found = personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc.doc_id",
        *(_count(i).alias(f"n_{kind.name}") for i, kind in enumerate(KINDS)),
        F.sha2(_named("known"), 256).alias("base_sha256"),
        _named("spans").alias("spans"),
    )
