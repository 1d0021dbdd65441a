"""Ranking helpers that stay safe when one group holds a large share of the rows.

* :func:`top_k` numbers rows within a group and keeps the first ``k``.  Spark plans a
  ``row_number() <= k`` filter with a partial ``WindowGroupLimit`` before the shuffle,
  so each task sends at most ``k`` rows per group.
* :func:`running_total` / :func:`number_all` give running sums and row numbers within
  a group without a cap.  A plain window would send a whole group to one task; here
  the rows are range-partitioned on (group, order), summed inside each partition, and
  shifted by the totals of the earlier partitions of the same group.
* :func:`latest_value` carries the last value before each row forward in the same way.
* :func:`exact_quantiles` / :func:`weighted_quantiles` find exact quantiles from the
  running counts, never holding a group's values in memory.
* :func:`most_frequent` picks the most frequent value per group with two partial
  aggregations, never gathering a group's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelspark.session import checkpoint_dir

ColumnOrName = Column | str


def _cols(cols: Sequence[ColumnOrName]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order_cols`` (a total order)."""
    w = Window.partitionBy(*group_cols).orderBy(*_cols(order_cols))
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    weight: ColumnOrName,
    out_col: str,
) -> DataFrame:
    """Inclusive running sum of ``weight`` within each group, in ``order_cols`` order.

    Rows are range-partitioned on (group, order); each partition sums its own rows and
    adds the totals of the earlier partitions of the same group.  No task ever holds
    more than one range partition, however large a group is.  The partitions are written
    to the checkpoint folder first: range bounds come from a sample, so a second
    evaluation could draw them elsewhere than the totals assume.
    """
    order = _cols(order_cols)
    w = F.col(weight) if isinstance(weight, str) else weight
    pid, local = "__rt_pid", "__rt_local"
    ranged = df.repartitionByRange(*[F.col(g) for g in group_cols], *order).withColumn(
        pid, F.spark_partition_id()
    )
    upto = (
        Window.partitionBy(*group_cols, pid)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    checkpoint_dir(df.sparkSession)
    summed = ranged.withColumn(local, F.sum(w).over(upto)).checkpoint()
    sizes = summed.groupBy(*group_cols, pid).agg(F.sum(w).alias("__part"))
    before = Window.partitionBy(*group_cols).orderBy(pid).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__part").over(before), F.lit(0)))
    joined = summed.join(offsets.drop("__part"), on=[*group_cols, pid], how="inner")
    return joined.withColumn(out_col, F.col(local) + F.col("__offset")).drop(
        pid, local, "__offset"
    )


def latest_value(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], value: str, out_col: str
) -> DataFrame:
    """The last non-null ``value`` at or before each row of its group, in ``order_cols`` order.

    Rows are range-partitioned on (group, order), as in :func:`running_total`, so a large group
    spreads over many tasks.  Each partition then needs only what the earlier ones of its first
    group ended with: at most one value per partition.
    """
    pid, local, end = "__lv_pid", "__lv_local", "__lv_end"
    ranged = df.repartitionByRange(*group_cols, *order_cols).withColumn(pid, F.spark_partition_id())
    upto = (
        Window.partitionBy(*group_cols, pid)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    checkpoint_dir(df.sparkSession)
    filled = ranged.withColumn(local, F.last(value, ignorenulls=True).over(upto)).checkpoint()
    ends = filled.groupBy(*group_cols, pid).agg(
        F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order_cols))).alias(end)
    )
    before = Window.partitionBy(*group_cols).orderBy(pid).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = ends.withColumn(end, F.last(end, ignorenulls=True).over(before)).filter(
        F.col(end).isNotNull()
    )
    joined = filled.join(F.broadcast(carried), [*group_cols, pid], "left")
    return joined.withColumn(out_col, F.coalesce(local, end)).drop(pid, local, end)


def number_all(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    rank_col: str = "rank",
) -> DataFrame:
    """Number every row 1..n within its group by ``order_cols`` (a total order)."""
    out = running_total(df, group_cols, order_cols, F.lit(1), rank_col)
    return out.withColumn(rank_col, F.col(rank_col).cast("int"))


def most_frequent(
    df: DataFrame, group_cols: Sequence[str], value_col: str, out_col: str
) -> DataFrame:
    """Most frequent non-null value per group, ties to the smallest (code point order)."""
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    best = counts.groupBy(*group_cols).agg(
        F.min(F.struct((-F.col("__n")).alias("neg"), F.col(value_col).alias("v"))).alias("__b")
    )
    return best.select(*group_cols, F.col("__b.v").alias(out_col))


def ranked_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_col: str = "count",
    limit: int | None = None,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows per (group, non-null value), ranked by count descending then value ascending.

    With ``limit`` only ranks 1..limit are kept (bounded per task); without it every
    value is ranked.
    """
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count(F.lit(1)).alias(count_col))
    )
    order = [F.col(count_col).desc(), F.col(value_col).asc()]
    if limit is None:
        return number_all(counts, group_cols, order, rank_col)
    return top_k(counts, group_cols, order, limit, rank_col)


def weighted_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str,
    probs: dict[str, float],
) -> DataFrame:
    """Exact quantiles from (value, count) rows, by linear interpolation at ``p * (n - 1)``.

    The running count over the sorted values gives each value its span of 1-based
    positions; the values covering the two neighbours of each wanted position are
    picked and interpolated.  Output: group columns, ``n`` and one column per entry.
    """
    group_cols = list(group_cols)
    cum = running_total(df, group_cols, [value_col], weight_col, "__cum")
    sizes = df.groupBy(*group_cols).agg(F.sum(weight_col).alias("__total"))
    ranked = cum.join(sizes, group_cols)
    first_pos = F.col("__cum") - F.col(weight_col) + 1

    def covers(pos: Column) -> Column:
        return (first_pos <= pos) & (pos <= F.col("__cum"))

    aggs, needed = [F.first("__total").alias("n")], F.lit(False)
    for name, p in probs.items():
        at = F.lit(p) * (F.col("__total") - 1)
        lo, hi = F.floor(at) + 1, F.ceil(at) + 1
        aggs.append(F.max(F.when(covers(lo), F.col(value_col))).alias(f"__{name}_lo"))
        aggs.append(F.max(F.when(covers(hi), F.col(value_col))).alias(f"__{name}_hi"))
        aggs.append(F.first(at - F.floor(at)).alias(f"__{name}_f"))
        needed = needed | covers(lo) | covers(hi)
    picked = ranked.filter(needed).groupBy(*group_cols).agg(*aggs)
    out = [*group_cols, F.col("n").cast("bigint").alias("n")]
    for name in probs:
        lo_v, hi_v, f = (F.col(f"__{name}_lo"), F.col(f"__{name}_hi"), F.col(f"__{name}_f"))
        out.append((lo_v + f * (hi_v - lo_v)).alias(name))
    return picked.select(*out)


def exact_quantiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, probs: dict[str, float]
) -> DataFrame:
    """Exact quantiles of raw rows per group; repeated values are counted first."""
    counted = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count(F.lit(1)).alias("__w"))
    )
    return weighted_quantiles(counted, group_cols, value_col, "__w", probs)
