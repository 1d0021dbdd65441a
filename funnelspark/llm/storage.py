"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelspark.session import checkpoint_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    Later steps then neither repeat the work behind it nor depend on the executors that did it.
    The folder is new for each call; whoever owns the checkpoint folder decides when it goes.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """A stored table, marked for broadcast if it has few rows; else joins shuffle it as usual.

    Meant for tables of a few short columns, so that ``max_rows`` bounds their size.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
