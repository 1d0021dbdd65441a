"""Spark session settings the library relies on, and the shared checkpoint folder.

All time arithmetic assumes the session time zone is UTC: the tables store naive UTC
times and every bucket, day and bound is a UTC one.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job expects; cluster configs may override sizes but not semantics.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "funnelspark",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's required settings."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("FUNNELSPARK_DRIVER_MEMORY", "8g"))
    )
    for key, value in {**REQUIRED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Make the session evaluate times in UTC, as every job here assumes.

    Called whenever a job reads its tables, so a caller's session with another zone still
    gets UTC days, hours and week buckets.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage, and an unset value is an error.
    Only a local-mode session without the setting (tests, single-machine runs) gets a
    fresh folder, recorded in the session so later calls agree.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name shared storage on a cluster")
        current = tempfile.mkdtemp(prefix="funnelspark-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current
