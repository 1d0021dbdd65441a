"""Mixed-format date text to UTC timestamps, and the time buckets of the charts.

Accepted shapes, each only when it is the whole trimmed text:

* ``yyyy-MM-dd HH:mm:ss`` and ``yyyy-MM-ddTHH:mm:ss``, optionally followed by ``Z`` or
  an offset ``+hh:mm`` / ``-hh:mm`` (converted to UTC);
* ``MM/dd/yyyy HH:mm``;
* ``yyyy-MM-dd`` and ``dd.MM.yyyy`` (midnight).

Text without a zone is UTC.  Impossible calendar values (``2025-13-45``) give null.
Each shape is gated by a regular expression and then parsed with ``try_to_timestamp``,
so there is no per-row Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelspark.functions.text import strip_ws

_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"

# (shape, Spark datetime pattern applied after replacing the 'T' separator by a space)
TIMESTAMP_FORMATS = [
    (rf"^{_DATE}[ T]{_TIME}$", "yyyy-MM-dd HH:mm:ss"),
    (rf"^{_DATE}[ T]{_TIME}(Z|[+-][0-9]{{2}}:[0-9]{{2}})$", "yyyy-MM-dd HH:mm:ssXXX"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$", "MM/dd/yyyy HH:mm"),
    (rf"^{_DATE}$", "yyyy-MM-dd"),
    (r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$", "dd.MM.yyyy"),
]


def _parse_stripped(text: Column) -> Column:
    spaced = F.regexp_replace(text, "T", " ")
    out = None
    for shape, pattern in TIMESTAMP_FORMATS:
        parsed = F.try_to_timestamp(spaced, F.lit(pattern))
        out = (F.when(text.rlike(shape), parsed) if out is None
               else out.when(text.rlike(shape), parsed))
    return out.cast("timestamp")


def with_timestamp(df: DataFrame, source: str, target: str = "ts") -> DataFrame:
    """Add ``target``: the date text in ``source`` as a UTC timestamp, or null.

    The trimmed text is projected once and the shapes are tested against it.
    """
    tmp = f"__{target}_text"
    staged = df.withColumn(tmp, strip_ws(F.col(source)))
    return staged.withColumn(target, _parse_stripped(F.col(tmp))).drop(tmp)


def coerce_timestamp(raw: Column) -> Column:
    """Text to a UTC ``timestamp`` as a single expression (for small projections)."""
    return _parse_stripped(strip_ws(raw))


GRAINS = ("hour", "day", "week")


def whole_days_between(earliest: Column, latest: Column) -> Column:
    """Whole 24-hour periods from ``earliest`` to ``latest``."""
    seconds = F.unix_seconds(latest) - F.unix_seconds(earliest)
    return F.floor(seconds / F.lit(86400)).cast("bigint")


def grain_for_span(span_days: Column, hour_max: int, day_max: int | None) -> Column:
    """'hour' if span <= hour_max, 'day' if span <= day_max (or always), else 'week'."""
    expr = F.when(span_days <= hour_max, F.lit("hour"))
    if day_max is None:
        return expr.otherwise(F.lit("day"))
    return expr.when(span_days <= day_max, F.lit("day")).otherwise(F.lit("week"))


def bucket_start(ts: Column, grain: Column) -> Column:
    """Bucket label: start of the hour, start of the day, or the Sunday ending the week."""
    return (
        F.when(grain == "hour", F.date_trunc("hour", ts))
        .when(grain == "day", F.date_trunc("day", ts))
        .otherwise(F.date_trunc("week", ts) + F.expr("INTERVAL 6 DAYS"))
        .cast("timestamp")
    )


def ts_lit(value) -> Column:
    """A timestamp literal from a date or datetime, read in the session zone (UTC)."""
    if not hasattr(value, "hour"):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def sql_timestamp(raw: str) -> str:
    """DuckDB expression of :func:`coerce_timestamp`, used as a reference in tests."""
    t = f"regexp_replace({raw}, '^\\s+|\\s+$', '', 'g')"
    d, tm = "[0-9]{4}-[0-9]{2}-[0-9]{2}", "[0-9]{2}:[0-9]{2}:[0-9]{2}"
    base = f"try_strptime(replace(substr({t}, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S')"
    sign = f"(CASE WHEN substr({t}, 20, 1) = '-' THEN -1 ELSE 1 END)"
    minutes = (f"(TRY_CAST(substr({t}, 21, 2) AS INTEGER) * 60 "
               f"+ TRY_CAST(substr({t}, 24, 2) AS INTEGER))")
    offset = (f"(CASE WHEN {t} LIKE '%Z' THEN INTERVAL 0 MINUTE "
              f"ELSE to_minutes(CAST({sign} * {minutes} AS BIGINT)) END)")
    return f"""(CASE
      WHEN regexp_full_match({t}, '{d}[ T]{tm}') THEN {base}
      WHEN regexp_full_match({t}, '{d}[ T]{tm}(Z|[+-][0-9]{{2}}:[0-9]{{2}})') THEN {base} - {offset}
      WHEN regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}')
        THEN try_strptime({t}, '%m/%d/%Y %H:%M')
      WHEN regexp_full_match({t}, '{d}') THEN try_strptime({t}, '%Y-%m-%d')
      WHEN regexp_full_match({t}, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}}')
        THEN try_strptime({t}, '%d.%m.%Y')
    END)"""
