"""Places of regular-expression matches in texts, with DataFrame functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# An array grows by copying, so running totals are built in runs of this length.
RUN = 256


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed only once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element of an array of longs of 0 or more, combined with all before it.

    ``combine`` is addition, or the greater of two.  The work grows little faster than the array: runs
    of elements are combined on their own, then each with the last result before it.
    """
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<long>").alias("so_far"))

    def add(state: Column, x: Column) -> Column:
        at = combine(state["at"], x)
        return F.struct(at.alias("at"), F.concat(state["so_far"], F.array(at)).alias("so_far"))

    def within(run: Column) -> Column:
        return F.aggregate(run, start, add, lambda s: s["so_far"])

    def in_runs(whole: Column) -> Column:
        last = F.floor(F.greatest(F.size(whole) - 1, F.lit(0)) / RUN).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: within(F.slice(whole, i * RUN + 1, RUN)))

    def joined(runs: Column) -> Column:
        ends = within(F.transform(runs, lambda run: F.coalesce(F.get(run, F.size(run) - 1), F.lit(0))))
        before = F.slice(F.concat(F.array(F.lit(0).cast("long")), ends), 1, F.size(runs))
        return F.flatten(
            F.zip_with(runs, before, lambda run, earlier: F.transform(run, lambda x: combine(earlier, x)))
        )

    return with_value(numbers, lambda whole: with_value(in_runs(whole), joined))


def running_totals(numbers: Column) -> Column:
    """The sum of each element of an array of longs and all before it."""
    return running(numbers, lambda a, b: a + b)


def located(text: Column, pattern: str, around: int = 0) -> Column:
    """Every match of a pattern: an array of start, end (exclusive; both in code points), text, and up
    to ``around`` characters before and after it.

    Matches are leftmost and do not overlap.  The pieces between them give their places.  What stands
    around a match reaches no farther than the pieces and matches next to it.
    """
    blank = F.array(F.lit(""))

    def places(cut: Column) -> Column:
        pieces, found = cut["pieces"], cut["found"]
        n = F.size(found)
        steps = F.zip_with(
            F.slice(pieces, 1, n), found, lambda piece, m: (F.char_length(piece) + F.char_length(m)).cast("long")
        )
        parts = {"text": found, "end": running_totals(steps)}
        if around:
            last, first = (lambda x: F.right(x, F.lit(around))), (lambda x: F.left(x, F.lit(around)))
            parts |= {
                "b1": F.transform(F.slice(F.concat(blank, pieces), 1, n), last),
                "b2": F.transform(F.slice(F.concat(blank, found), 1, n), last),
                "b3": F.transform(F.slice(pieces, 1, n), last),
                "a1": F.transform(F.slice(pieces, 2, n), first),
                "a2": F.transform(F.slice(F.concat(found, blank), 2, n), first),
                "a3": F.transform(F.slice(F.concat(pieces, blank), 3, n), first),
            }

        def match(m: Column) -> Column:
            fields = [(m["end"] - F.char_length(m["text"])).alias("start"), m["end"].alias("end"), m["text"].alias("text")]
            if around:
                fields += [
                    last(F.concat(m["b1"], m["b2"], m["b3"])).alias("before"),
                    first(F.concat(m["a1"], m["a2"], m["a3"])).alias("after"),
                ]
            return F.struct(*fields)

        return F.transform(F.arrays_zip(*(column.alias(name) for name, column in parts.items())), match)

    cut = F.struct(
        F.split(text, pattern, -1).alias("pieces"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
    )
    context = ",before:string,after:string" if around else ""
    none = F.array().cast(f"array<struct<start:long,end:long,text:string{context}>>")
    return F.when(text.rlike(pattern), with_value(cut, places)).otherwise(none)
