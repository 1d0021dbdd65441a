"""Money text to numbers, as native Spark expressions (no Python UDF).

Two grammars are supported:

* :func:`with_amount` reads the free-form revenue text of uploaded exports: plain
  numbers, money (``$1,234.50``), refunds (``-89.90``), worded brackets (``Under 1
  Million``, ``$45,000 to $59,999``, ``1 Billion and Over``) and compact values
  (``250K``, ``$100K-$500K``).  The result is never null: unreadable text gives 0.
* :func:`with_compact_amount` reads only compact values (``250K``, ``1.5B``,
  ``100K-500K``), as the channel charts do.

Both are written as a few chained projections.  Each intermediate (the cleaned text,
its words, its dash-separated parts) is computed once per row and read by every rule,
which keeps the generated code small enough for whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelspark.functions.text import strip_ws

# A finite decimal as Python's float() reads it: sign, digits, fraction, exponent.
NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A number followed, after optional spaces, by an optional K/M/B suffix.
COMPACT_RE = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*([kmbKMB]?)$"

# Multiplier words of worded amounts.
MULTIPLIER_WORDS = {
    "thousand": 1e3,
    "k": 1e3,
    "million": 1e6,
    "m": 1e6,
    "mil": 1e6,
    "billion": 1e9,
    "b": 1e9,
    "bil": 1e9,
    "trillion": 1e12,
    "t": 1e12,
}
# Suffix letters of compact amounts.
COMPACT_SUFFIXES = {"k": 1e3, "m": 1e6, "b": 1e9}

_INF = float("inf")


def _literal_map(mapping: dict[str, float]) -> Column:
    return F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])


def _finite(value: Column) -> Column:
    return F.when(F.abs(value) < F.lit(_INF), value)


def _number(text: Column) -> Column:
    """Whole text as a finite number, else null."""
    return _finite(F.when(text.rlike(NUMBER_RE), text.try_cast("double")))


def _words(text: Column) -> Column:
    """Python-style ``split()``: runs of any white space, ends ignored."""
    return F.split(strip_ws(text), r"(?U)\s+")


def _number_and_word(words: Column) -> Column:
    """First word as a number times the second word's multiplier; null if not a number."""
    multiplier = F.coalesce(
        F.try_element_at(_literal_map(MULTIPLIER_WORDS), F.get(words, 1)), F.lit(1.0)
    )
    return _number(F.get(words, 0)) * multiplier


def _compact(text: Column) -> Column:
    """A number with an optional K/M/B suffix (any case), else null."""
    number = F.regexp_extract(text, COMPACT_RE, 1)
    suffix = F.lower(F.regexp_extract(text, COMPACT_RE, 4))
    scale = F.coalesce(F.try_element_at(_literal_map(COMPACT_SUFFIXES), suffix), F.lit(1.0))
    return _finite(F.when(text.rlike(COMPACT_RE), number.try_cast("double") * scale))


def _with_compact_columns(df: DataFrame, text: Column, prefix: str) -> DataFrame:
    """Add ``<prefix>compact``: a compact value or the mean of an ``x-y`` pair of them."""
    parts = F.split(text, "-", -1)
    staged = df.withColumns(
        {
            f"{prefix}n": F.size(parts),
            f"{prefix}p0": strip_ws(F.get(parts, 0)),
            f"{prefix}p1": strip_ws(F.get(parts, 1)),
            f"{prefix}whole": strip_ws(text),
        }
    )
    staged = staged.withColumns(
        {
            f"{prefix}v0": _compact(F.col(f"{prefix}p0")),
            f"{prefix}v1": _compact(F.col(f"{prefix}p1")),
            f"{prefix}vw": _compact(F.col(f"{prefix}whole")),
        }
    )
    v0, v1 = F.col(f"{prefix}v0"), F.col(f"{prefix}v1")
    pair = F.when((F.col(f"{prefix}n") == 2) & v0.isNotNull() & v1.isNotNull(), (v0 + v1) / 2)
    out = staged.withColumn(f"{prefix}compact", F.coalesce(pair, F.col(f"{prefix}vw")))
    return out.drop(*[f"{prefix}{k}" for k in ("n", "p0", "p1", "whole", "v0", "v1", "vw")])


def with_amount(df: DataFrame, source: str, target: str = "amount",
                legacy: bool = False) -> DataFrame:
    """Add ``target``: the revenue text in ``source`` read as a double, never null.

    The text is lower-cased, ``$`` and ``,`` removed, and trimmed; the first rule that
    applies decides:

    1. null, empty, ``nan`` or ``none``: 0;
    2. contains ``under``: the leading number times the next word's multiplier, halved;
    3. contains ``over``: likewise (``and over`` removed), times 1.5;
    4. contains `` to ``: the mean of both ends, each a number and optional multiplier;
    5. two or more words, the first a number: times the second word's multiplier;
    6. one compact value, or the mean of two joined by one ``-`` (``100k-500k``);
    7. the digits and dots of the text as a number, else 0.

    A failed reading in rules 2-4 gives 0.

    With ``legacy=True`` rule 6 is skipped and rule 3 also removes ``andover``, reproducing
    the original single-machine reading exactly: '-50' reads as 50 (the sign is not a digit),
    '$100K-$500K' as 100500 and '5000andover' as 7500.  Use it only to reconcile with reports made that way.
    """
    p = f"__{target}_"
    s = F.col(f"{p}s")
    rule = F.col(f"{p}rule")
    out = df.withColumn(f"{p}s", strip_ws(F.regexp_replace(F.lower(F.col(source)), r"[$,]", "")))
    # Which rule decides, from cheap substring tests; plain numbers (the common case)
    # are read at once and skip every split and pattern of the later rules.
    rules = (
        F.when(s.isNull() | s.isin("", "nan", "none"), F.lit(1))
        .when(F.contains(s, F.lit("under")), F.lit(2))
        .when(F.contains(s, F.lit("over")), F.lit(3))
        .when(F.contains(s, F.lit(" to ")), F.lit(4))
    )
    if not legacy:
        # A whole finite number is its own compact value (rule 6), so read it directly.
        rules = rules.when(_number(s).isNotNull(), F.lit(0))
    out = out.withColumn(f"{p}rule", rules.otherwise(F.lit(5)))
    to_parts = F.split(s, " to ", -1)
    over = F.regexp_replace(s, "and ?over" if legacy else "and over", "")
    out = out.withColumns(
        {
            f"{p}uw": F.when(rule == 2, _words(F.replace(s, F.lit("under"), F.lit("")))),
            f"{p}ow": F.when(rule == 3, _words(F.replace(over, F.lit("over"), F.lit("")))),
            f"{p}lw": F.when(rule == 4, _words(F.get(to_parts, 0))),
            f"{p}hw": F.when(rule == 4, _words(F.get(to_parts, 1))),
            f"{p}aw": F.when(rule == 5, _words(s)),
            f"{p}dg": F.when(rule == 5, F.regexp_replace(s, r"[^0-9.]", "")),
            f"{p}cs": F.when(rule == 5, s),
        }
    )
    out = _with_compact_columns(out, F.col(f"{p}cs"), p)
    out = out.withColumns(
        {
            f"{p}under": _number_and_word(F.col(f"{p}uw")) / 2,
            f"{p}over": _number_and_word(F.col(f"{p}ow")) * 1.5,
            f"{p}to": (_number_and_word(F.col(f"{p}lw")) + _number_and_word(F.col(f"{p}hw"))) / 2,
            f"{p}worded": F.when(F.size(F.col(f"{p}aw")) >= 2, _number_and_word(F.col(f"{p}aw"))),
            f"{p}digits": _number(F.col(f"{p}dg")),
        }
    )
    zero = F.lit(0.0)
    value = (
        F.when(rule == 0, _number(s))
        .when(rule == 1, zero)
        .when(rule == 2, F.coalesce(F.col(f"{p}under"), zero))
        .when(rule == 3, F.coalesce(F.col(f"{p}over"), zero))
        .when(rule == 4, F.coalesce(F.col(f"{p}to"), zero))
        .otherwise(
            F.coalesce(F.col(f"{p}worded"),
                       F.lit(None).cast("double") if legacy else F.col(f"{p}compact"),
                       F.col(f"{p}digits"), zero)
        )
    )
    temps = ["s", "rule", "uw", "ow", "lw", "hw", "aw", "dg", "cs", "compact", "under", "over",
             "to", "worded", "digits"]
    return out.withColumn(target, F.coalesce(value, zero)).drop(*[f"{p}{t}" for t in temps])


def with_compact_amount(df: DataFrame, source: str, target: str = "amount") -> DataFrame:
    """Add ``target``: compact money text (``250K``, ``1.5B``, ``100K-500K``), else 0.

    ``$`` and ``,`` are removed and the text trimmed.  Two values joined by exactly one
    ``-`` give their mean; otherwise the whole text must be one value.
    """
    p = f"__{target}_c_"
    out = df.withColumn(f"{p}s", strip_ws(F.regexp_replace(F.col(source), r"[$,]", "")))
    out = _with_compact_columns(out, F.col(f"{p}s"), p)
    return out.withColumn(target, F.coalesce(F.col(f"{p}compact"), F.lit(0.0))).drop(
        f"{p}s", f"{p}compact"
    )


# The same grammar in DuckDB SQL, used as an independent reference in tests.  Each
# builder takes a SQL expression and returns a SQL expression.

_SQL_NUMBER_RE = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$"
_SQL_COMPACT_RE = "^([+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)\\s*([kmbKMB]?)$"


def sql_strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def sql_number(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '{_SQL_NUMBER_RE}') "
            f"AND isfinite(TRY_CAST({x} AS DOUBLE)) THEN TRY_CAST({x} AS DOUBLE) END)")


def sql_multiplier(word: str) -> str:
    cases = " ".join(f"WHEN '{k}' THEN {v!r}" for k, v in MULTIPLIER_WORDS.items())
    return f"(CASE {word} {cases} ELSE 1.0 END)"


def sql_words(x: str) -> str:
    return f"string_split_regex({sql_strip(x)}, '\\s+')"


def sql_number_and_word(words: str) -> str:
    return f"({sql_number(f'{words}[1]')} * {sql_multiplier(f'{words}[2]')})"


def sql_compact(x: str) -> str:
    t = sql_strip(x)
    number = f"TRY_CAST(regexp_extract({t}, '{_SQL_COMPACT_RE}', 1) AS DOUBLE)"
    suffix = f"lower(regexp_extract({t}, '{_SQL_COMPACT_RE}', 4))"
    scale = f"(CASE {suffix} WHEN 'k' THEN 1e3 WHEN 'm' THEN 1e6 WHEN 'b' THEN 1e9 ELSE 1.0 END)"
    value = f"({number} * {scale})"
    return (f"(CASE WHEN regexp_full_match({t}, '{_SQL_COMPACT_RE}') AND isfinite({value}) "
            f"THEN {value} END)")


def sql_compact_pair_or_value(s: str) -> str:
    parts = f"string_split({s}, '-')"
    v0, v1 = sql_compact(f"{parts}[1]"), sql_compact(f"{parts}[2]")
    return (f"COALESCE(CASE WHEN len({parts}) = 2 AND {v0} IS NOT NULL AND {v1} IS NOT NULL "
            f"THEN ({v0} + {v1}) / 2 END, {sql_compact(s)})")


def sql_cleaned_amount_text(raw: str) -> str:
    return sql_strip(f"regexp_replace(lower({raw}), '[$,]', '', 'g')")


def sql_amount(s: str, legacy: bool = False) -> str:
    """DuckDB expression of the revenue grammar over already cleaned text ``s``."""
    under = sql_number_and_word(sql_words(f"replace({s}, 'under', '')"))
    over = sql_number_and_word(sql_words(
        f"replace(regexp_replace({s}, 'and {'?' if legacy else ''}over', '', 'g'), 'over', '')"))
    lo = sql_number_and_word(sql_words(f"string_split({s}, ' to ')[1]"))
    hi = sql_number_and_word(sql_words(f"string_split({s}, ' to ')[2]"))
    words = sql_words(s)
    worded = f"(CASE WHEN len({words}) >= 2 THEN {sql_number_and_word(words)} END)"
    digits = sql_number(f"regexp_replace({s}, '[^0-9.]', '', 'g')")
    return f"""(CASE
      WHEN {s} IS NULL OR {s} IN ('', 'nan', 'none') THEN 0.0
      WHEN contains({s}, 'under') THEN COALESCE({under} / 2, 0.0)
      WHEN contains({s}, 'over') THEN COALESCE({over} * 1.5, 0.0)
      WHEN contains({s}, ' to ') THEN COALESCE(({lo} + {hi}) / 2, 0.0)
      ELSE COALESCE({worded}, {'NULL' if legacy else sql_compact_pair_or_value(s)}, {digits},
                    0.0) END)"""


def sql_compact_amount(raw: str) -> str:
    s = sql_strip(f"regexp_replace({raw}, '[$,]', '', 'g')")
    return f"COALESCE({sql_compact_pair_or_value(s)}, 0.0)"
