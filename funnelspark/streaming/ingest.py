"""Continuous ingest of landed export files into the same store that batch runs fill.

Each micro-batch goes through the batch ingest under a name of its own.  The store decides by its
upload records which files are new and which dataset is the newest, so the final state equals a batch
ingest of all landed files, whatever the batching; replaying a micro-batch after a crash or restart
replaces what it wrote before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from funnelspark.plans.store import store_files
from funnelspark.plans.store import stored_datasets as stored_cells
from funnelspark.session import checkpoint_dir
from funnelspark.streaming.visits import stream_table


def run_stream_ingest(spark: SparkSession, source: DataFrame, store_dir: str,
                      wait_seconds: int | None = None):
    """Run the ingest stream until all available files are processed."""
    store = store_dir.rstrip("/")
    query = (source.writeStream
             .foreachBatch(lambda df, bid: store_files(spark, df, store, f"stream-{bid}"))
             .option("checkpointLocation", f"{store}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination(wait_seconds)
    return query


def stored_datasets(spark: SparkSession, store_dir: str) -> DataFrame:
    """workspace_id, file_type, file_id, row_id, column_name, value of the store."""
    return stored_cells(spark, store_dir).drop("col_pos")


def stream_ingest_exports_job(spark: SparkSession, base_dir: str):
    schema = spark.read.parquet(f"{base_dir.rstrip('/')}/export_files.parquet").schema
    source = stream_table(spark, base_dir, "export_files.parquet", schema)
    store = f"{checkpoint_dir(spark).rstrip('/')}/stream-ingest-{uuid.uuid4().hex}"
    run_stream_ingest(spark, source, store)
    return stored_datasets(spark, store)
