"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelspark.session import checkpoint_dir


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """For every linked node but the smallest of its component: node and root (the smallest).

    Each step joins every node's neighbours to the smallest node known to it, so components of
    any size settle in a number of steps that grows with the logarithm of the table.  Minima are
    combined before the shuffle, and no task ever holds all neighbours of a node.
    """
    checkpoint_dir(links.sparkSession)
    edges = (
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .filter("high <> low")
        .distinct()
        .checkpoint()
    )
    before = None
    while (now := _signature(edges)) != before:
        before = now
        both = edges.union(edges.select("low", "high")).toDF("node", "peer")
        lowest = both.groupBy("node").agg(F.least(F.min("peer"), "node").alias("root"))
        large = (
            both.join(lowest, "node")
            .filter("peer > node")
            .select(F.col("peer").alias("high"), F.col("root").alias("low"))
            .distinct()
        )
        lowest = large.groupBy("high").agg(F.min("low").alias("root"))
        small = large.join(lowest, "high").select(
            F.explode(
                F.array(
                    F.struct(F.col("high"), F.col("root").alias("low")),
                    F.struct(F.col("low").alias("high"), F.col("root").alias("low")),
                )
            ).alias("e")
        )
        edges = small.select("e.*").filter("high <> low").distinct().checkpoint()
    return edges.toDF("node", "root")
