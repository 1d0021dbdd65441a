"""Text helpers shared by the parsers, filters and profilers.

All are native Spark expressions so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.strip() treats as white space (tabs, line breaks, NBSP,
# the Unicode spaces); Spark's trim() without a set removes only the space character.
WHITE_SPACE = "".join(ch for ch in map(chr, range(0x110000)) if ch.isspace())

# A plain finite decimal: optional sign, digits, optional fraction.
PLAIN_DECIMAL_RE = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# The same with an optional exponent, used to decide whether a column is numeric.
DECIMAL_WITH_EXPONENT_RE = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

_INF = float("inf")


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs, line breaks, NBSP).

    A character-set trim, so no regular expression runs per value.
    """
    return F.trim(col, F.lit(WHITE_SPACE))


def is_missing(col: Column) -> Column:
    """Null, or empty after trimming white space.

    Text that begins with a visible ASCII character, as most does, is not trimmed for this.
    """
    visible = (col >= F.lit("!")) & (col < F.lit("\x7f"))
    return col.isNull() | (~visible & (strip_ws(col) == F.lit("")))


def finite_double(col: Column, pattern: str) -> Column:
    """``col`` as a double when it wholly matches ``pattern`` and is finite, else null."""
    casted = F.when(col.rlike(pattern), col.try_cast("double"))
    return F.when(F.abs(casted) < F.lit(_INF), casted)


def plain_decimal(col: Column) -> Column:
    """Trimmed text read as a plain finite decimal number, else null."""
    return finite_double(strip_ws(col), PLAIN_DECIMAL_RE)


def is_numeric_text(col: Column) -> Column:
    """True when the trimmed text is a finite decimal, exponent allowed."""
    return finite_double(strip_ws(col), DECIMAL_WITH_EXPONENT_RE).isNotNull()


def shorten_label(col: Column, width: int = 40) -> Column:
    """Chart label: the text if at most ``width`` characters, else its head and '...'."""
    return F.when(F.char_length(col) <= width, col).otherwise(
        F.concat(F.substring(col, 1, width), F.lit("..."))
    )


# Substrings that make a column name look like a URL column.
URL_NAME_HINTS = ["url", "link", "path", "domain", "website", "http", "www", ".com"]
# Substrings that make a value look like a URL.
URL_VALUE_HINTS = ["http://", "https://", "www.", ".com/"]
# Substrings that make a column name look like a hash or identifier column.
ID_NAME_HINTS = ["hash", "sha", "md5", "uuid", "guid", "id", "token", "key"]


def contains_any(col: Column, needles: list[str]) -> Column:
    out = F.lit(False)
    for needle in needles:
        out = out | F.contains(col, F.lit(needle))
    return out


def looks_like_url_column(name: Column, first_value: Column) -> Column:
    """URL column: by its lower-cased name, or by its lower-cased first value."""
    return contains_any(F.lower(name), URL_NAME_HINTS) | F.coalesce(
        contains_any(F.lower(first_value), URL_VALUE_HINTS), F.lit(False)
    )


def looks_like_id_column(name: Column, first_value: Column) -> Column:
    """Hash/ID column: by name, or a first value that is a long hex string or a UUID shape."""
    v = F.lower(first_value)
    long_hex = (F.char_length(v) > 20) & v.rlike(r"^[0-9a-f-]+$")
    parts = F.split(v, "-", -1)
    uuid_like = (F.size(parts) >= 4) & F.forall(
        parts, lambda p: F.char_length(p).isin(4, 8, 12)
    )
    return contains_any(F.lower(name), ID_NAME_HINTS) | F.coalesce(
        long_hex | uuid_like, F.lit(False)
    )
