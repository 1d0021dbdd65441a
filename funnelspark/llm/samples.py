"""Bounded samples of labelled documents for fitting models, and the folds held out from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelspark.llm.storage import broadcast_if_small, stored


def fold(key: str, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its key as text, modulo the number of folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def labelled_sample(
    docs: DataFrame, labels: DataFrame, key: str, label: str, text: str, per_label: int, draw: str = ""
) -> DataFrame:
    """Columns text and label of up to ``per_label`` documents of each label value.

    ``labels`` has one row per document and label; null keys and labels are left out.  Which
    documents are taken depends on a hash of their key and ``draw`` alone: those with the lowest.  Only
    about twice as many keys as wanted move to be ranked, and no text before the keys are chosen.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).alias("label")).dropna()
    known = known.withColumn("hash", F.xxhash64(F.concat(F.col("key").cast("string"), F.lit(draw))))
    sizes = stored(known.groupBy("label").agg(F.approx_count_distinct("key").alias("n")), "label-sizes")
    # The share of all hashes below which enough keys lie, however the count is off.
    share = F.lit(2.0 * per_label + 100) / F.col("n")
    order = Window.partitionBy("label").orderBy("hash", "key")
    chosen = (
        known.join(broadcast_if_small(sizes), "label")
        .filter((F.col("hash") / F.lit(2.0**63) + 1) / 2 <= share)
        .select("key", "label", "hash")
        .distinct()
        .withColumn("place", F.row_number().over(order))
        .filter(F.col("place") <= per_label)
        .select("key", "label", "place")
    )
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return texts.join(broadcast_if_small(stored(chosen, "sample-keys")), "key").select("text", "label")
