"""Applying a function over Arrow batches to one column while Spark keeps the other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Texts are handed to Python functions in groups of about this many bytes, so that the memory a
# function needs does not depend on how many rows Spark puts in a batch.
GROUP_BYTES = 2 << 20


def byte_groups(texts: pa.Array, limit: int = GROUP_BYTES) -> Iterator[list[bytes | None]]:
    """The UTF-8 bytes of the texts, in order, in lists of about ``limit`` bytes."""
    group: list[bytes | None] = []
    size = 0
    for value in texts.cast(pa.large_binary()):
        data = value.as_py()
        group.append(data)
        size += len(data or b"") + 64
        if size >= limit:
            yield group
            group, size = [], 0
    if group:
        yield group


def per_text(
    column: Column | str, result: T.DataType, function: Callable[[list[bytes | None]], list[Any]]
) -> Column:
    """A column holding ``function`` of each text.

    ``function`` takes a list of UTF-8 texts (None for null) and returns as many results.
    Only this column is sent to Python; the result is computed once however often it is used.
    """
    arrow_type = to_arrow_type(result)

    def apply(texts: pa.Array) -> pa.Array:
        found = [row for group in byte_groups(texts) for row in function(group)]
        return pa.array(found, type=arrow_type)

    apply.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    source = F.col(column) if isinstance(column, str) else column
    return F.arrow_udf(apply, result).asNondeterministic()(source.cast("string"))
