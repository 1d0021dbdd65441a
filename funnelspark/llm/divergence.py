"""How far the sources of each language differ in the words that they use.

Word probabilities are whole numbers (prices), and the distance of two sources is the sum of
(p - q)^2 / (p + q) over all kept terms of their language.  A price depends on a term's count alone, so
terms with equal counts share a level.  An indicator column for each source and level, multiplied by
the transpose of all others, counts how many terms have each pair of levels: the joint tables of all
pairs of sources.  Each cell is then priced once.  Products are formed block by block of terms and
sources, hold small whole numbers only, and are therefore exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelspark.functions.ranking import top_k
from funnelspark.llm.storage import broadcast_if_small, stored
from funnelspark.sources.tables import read_table

MIN_DOCUMENTS = 10
TOP_TERMS = 10
# Terms and sources in a block of the products, and the distinct counts that a task may hold.
BLOCK_TERMS = 128
BLOCK_SOURCES = 32
HELD_COUNTS = 1_000_000

# Terms are runs of letters and non-ASCII characters: all other bytes become spaces.
_FOLD = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_COUNTS = pa.schema(
    [("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())]
)
_PARTIAL = pa.schema(
    [("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())]
)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, combined within the task.

    Every language and source also gets a row with an empty term, so that those without terms count.
    """
    occurrences: dict[tuple, Counter] = defaultdict(Counter)
    documents: dict[tuple, Counter] = defaultdict(Counter)

    def combined() -> pa.RecordBatch:
        rows = [
            (*group, term, n, documents[group][term])
            for group, counts in occurrences.items()
            for term, n in counts.items()
        ]
        occurrences.clear()
        documents.clear()
        columns = zip(*rows) if rows else [()] * len(_COUNTS)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, field.type) for c, field in zip(columns, _COUNTS)], schema=_COUNTS
        )

    held = 0
    for batch in batches:
        langs, sources, texts = batch.columns
        for lang, source, text in zip(langs.to_pylist(), sources.to_pylist(), texts.cast(pa.large_binary())):
            words = text.as_py().translate(_FOLD).split()
            counts = occurrences[lang, source]
            held -= len(counts)
            counts[b""] += 0
            counts.update(words)
            documents[lang, source].update(set(words))
            held += len(counts)
            if held >= HELD_COUNTS:
                yield combined()
                held = 0
    yield combined()


def term_counts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """lang, source, term, n occurrences, docs with it; an empty term stands for the source itself."""
    whole = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (lang, source, text)]
    found = docs.select(*whole).mapInArrow(
        _count_batches, "lang string, source string, term string, n long, docs long"
    )
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _price(n: str, total: str) -> Column:
    """1 + floor(10^9 * (n + 2) / (total + 2 * terms)), in whole numbers of any size."""
    return F.expr(f"1 + (1000000000 * (CAST({n} AS DECIMAL(20, 0)) + 2)) div greatest({total} + 2 * terms, 1)")


def _distance(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _in_blocks(rows: DataFrame, within: list[str], item: str, size: int, block: str, place: str) -> DataFrame:
    """Deal rows to blocks of about ``size``, and number them from 0 in each."""
    sizes = stored(rows.groupBy(*within).agg(F.ceil(F.count("*") / size).alias("blocks")), "block-counts")
    number = F.row_number().over(Window.partitionBy(*within, block).orderBy(item)) - 1
    dealt = rows.join(broadcast_if_small(sizes), within).withColumn(block, F.pmod(F.xxhash64(item), "blocks"))
    return dealt.withColumn(place, number).drop("blocks")


def _indicators(row: dict, side: str) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each source of a side, its distinct prices, and which term has which of them."""
    groups = row[f"{side}_groups"]
    prices = np.empty((len(groups), row["size"]), np.int64)
    prices[:] = np.array([g["zero"] for g in groups], np.int64)[:, None]
    for entry in row[f"{side}_counts"] or ():
        prices[entry["at"], entry["place"]] = entry["price"]
    levels, columns = [], []
    for own in prices:
        level, which = np.unique(own, return_inverse=True)
        levels.append(level)
        columns.append((np.arange(len(level))[:, None] == which).astype(np.float32))
    return levels, columns


def _joint_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distances that one block of terms adds for all pairs of sources of two blocks."""
    for batch in batches:
        for row in batch.to_pylist():
            levels, columns = _indicators(row, "left")
            peers, peer_columns = _indicators(row, "right")
            peer = np.repeat(np.arange(len(peers)), [len(x) for x in peers])
            peer_price, peer_columns = np.concatenate(peers), np.concatenate(peer_columns)
            found = []
            for i, (price, own) in enumerate(zip(levels, columns)):
                joint = own @ peer_columns.T
                a, b = np.nonzero(joint)
                p, q = price[a], peer_price[b]
                # At most 10^9 a term, so the sums of a block are exact as floating-point numbers.
                cells = joint[a, b] * ((p - q) ** 2 // (p + q)).astype(float)
                values = np.bincount(peer[b], cells, len(peers)).astype(np.int64)
                first = i + 1 if row["left_block"] == row["right_block"] else 0
                found += [(i, j, values[j]) for j in range(first, len(peers))]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row["lang"]] * len(found), pa.string()),
                    pa.array([row["left_groups"][i]["source"] for i, _, _ in found], pa.string()),
                    pa.array([row["right_groups"][j]["source"] for _, j, _ in found], pa.string()),
                    pa.array([value for _, _, value in found], pa.int64()),
                ],
                schema=_PARTIAL,
            )


def source_distances(groups: DataFrame, kept: DataFrame, terms: DataFrame) -> DataFrame:
    """lang, source, item (another source of the language), value: each pair in both directions.

    ``groups`` has lang, source and zero, the price of a term that the source lacks; ``kept`` has lang,
    source, term and price; ``terms`` has lang, term and n, its occurrences in the language.
    """
    # Terms of similar frequency share blocks, which keeps the number of levels in a block low.
    terms = stored(
        _in_blocks(
            terms.select("lang", "term", F.floor(F.log2("n")).alias("frequency")),
            ["lang", "frequency"], "term", BLOCK_TERMS, "terms_block", "place",
        ),
        "term-blocks",
    )
    groups = stored(_in_blocks(groups, ["lang"], "source", BLOCK_SOURCES, "block", "at"), "source-blocks")
    sizes = terms.groupBy("lang", "frequency", "terms_block").agg(F.count("*").cast("int").alias("size"))
    # A language without kept terms still has its pairs, all at distance 0.
    none = groups.select("lang").distinct().select("lang", F.lit(-1), F.lit(-1), F.lit(0))
    listed = groups.groupBy("lang", "block").agg(
        F.sort_array(F.collect_list(F.struct("at", "source", "zero"))).alias("groups")
    )
    counts = (
        kept.join(terms, ["lang", "term"])
        .join(broadcast_if_small(groups.select("lang", "source", "block", "at")), ["lang", "source"])
        .groupBy("lang", "frequency", "terms_block", "block")
        .agg(F.collect_list(F.struct("at", "place", "price")).alias("counts"))
    )
    key = ["lang", "frequency", "terms_block"]
    blocks = stored(sizes.union(none).join(listed, "lang").join(counts, [*key, "block"], "left"), "price-blocks")
    left, right = (
        blocks.select(
            *key, *(["size"] if side == "left" else []),
            *(F.col(c).alias(f"{side}_{c}") for c in ("block", "groups", "counts")),
        )
        for side in ("left", "right")
    )
    pairs = left.join(right, key).filter("left_block <= right_block")
    pairs = pairs.repartition(*key, "left_block", "right_block")
    values = (
        pairs.mapInArrow(_joint_tables, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )
    return values.select(
        "lang",
        F.explode(
            F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
        ).alias("pair"),
        "value",
    ).select("lang", "pair.*", "value")


def source_divergence(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """The distances of each source to the others of its language, and the terms that mark it.

    Columns: lang, source, part, item, value, rank.  Part ``pair`` has every other source of the
    language, part ``term`` the ``top_terms`` terms that are more probable in the source than in the
    language as a whole, by what they add to the distance between the two.  Terms are runs of letters
    and non-ASCII characters, with A-Z lower-cased, that at least ``min_documents`` documents of the
    language hold.  Null texts, languages and sources count as empty; repeated rows each count; an
    empty table gives no rows.  Other columns are ignored.
    """
    counted = stored(term_counts(docs, text, lang, source), "term-counts")
    terms = stored(
        counted.filter("term <> ''")
        .groupBy("lang", "term")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .filter(F.col("docs") >= min_documents)
        .drop("docs"),
        "kept-terms",
    )
    kept = stored(
        counted.join(terms.withColumnRenamed("n", "lang_n"), ["lang", "term"]), "kept-counts"
    )
    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = stored(
        counted.filter("term = ''")
        .select("lang", "source")
        .join(totals, ["lang", "source"], "left")
        .join(sizes, "lang", "left")
        .fillna(0, ["total", "terms", "lang_total"])
        .withColumn("zero", _price("0", "total")),
        "sources",
    )
    priced = kept.join(broadcast_if_small(groups), ["lang", "source"]).select(
        "lang", "source", "term", _price("n", "total").alias("price"), _price("lang_n", "lang_total").alias("usual")
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_distances(groups.select("lang", "source", "zero"), priced, terms).withColumn(
        "rank", F.row_number().over(order)
    )
    marks = priced.filter("price > usual").select(
        "lang", "source", F.col("term").alias("item"), _distance("price", "usual").alias("value")
    )
    marks = top_k(marks, ["lang", "source"], [F.desc("value"), "item"], top_terms)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (
        pairs.withColumn("part", F.lit("pair"))
        .select(*columns)
        .union(marks.withColumn("part", F.lit("term")).select(*columns))
    )


def source_divergence_job(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of the stored documents differ, within each language."""
    return source_divergence(read_table(spark, folder, "documents"))
