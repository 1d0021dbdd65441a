"""Token counts of whole texts under a byte-pair vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelspark.llm.bpe import tokenizer_file, word_vocabulary
from funnelspark.llm.columns import per_text
from funnelspark.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 2048


def count_tokens(
    docs: DataFrame, vocabulary: str, limit: int = TOKEN_LIMIT, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: key, n_bytes, n_tokens, over_limit.

    Texts are counted whole, without truncation or begin and end tokens.  A null text counts as
    an empty one and has no tokens.  Repeated rows each give a row; other columns are ignored,
    whatever their names.  ``vocabulary`` is the path of the tokenizer file on every executor.
    """

    def count(texts: list[bytes | None]) -> list[int]:
        return word_vocabulary(vocabulary).count(
            [(t or b"").decode("utf-8", "replace") for t in texts]
        )

    return docs.select(
        F.col(key),
        F.octet_length(F.coalesce(F.col(text), F.lit(""))).cast("long").alias("n_bytes"),
        per_text(text, T.LongType(), count).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def count_tokens_job(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Tokens of every stored document, and whether they exceed the context of 2048."""
    return count_tokens(
        read_table(spark, folder, "documents"), tokenizer_file(tokenizers, VOCABULARY)
    )
