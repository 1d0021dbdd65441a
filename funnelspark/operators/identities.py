"""Recognising the same visitor when identifiers are only partly filled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.functions.components import connected_components
from funnelspark.functions.text import strip_ws
from funnelspark.session import checkpoint_dir
from funnelspark.sources.tables import visitor_rows

IDENTIFIERS = ["email", "uuid", "hemsha256"]


def link_visitor_identities(visitors: DataFrame) -> DataFrame:
    """row_id, workspace_id, person_id: the smallest row_id among the rows of the same person.

    Rows of a workspace that share an email (trimmed, whatever its case), a uuid or a hashed email are
    one person, through any number of rows between them.  Rows are first combined by their
    identifiers, so that visits which repeat the same ones are linked as one.
    """
    checkpoint_dir(visitors.sparkSession)
    key = ["workspace_id", *IDENTIFIERS]
    rows = visitors.select(
        "row_id", "workspace_id", F.lower(strip_ws(F.col("email"))).alias("email"), "uuid", "hemsha256")
    rows = rows.select("row_id", "workspace_id", *(
        F.when(strip_ws(F.col(c)) != "", F.col(c)).alias(c) for c in IDENTIFIERS))
    nobody = F.coalesce(*IDENTIFIERS).isNull()
    named = rows.filter(~nobody).fillna("", IDENTIFIERS)
    # A combination of identifiers, and each identifier, goes by the first row that has it.
    combined = named.groupBy(*key).agg(F.min("row_id").alias("first")).checkpoint()
    held = combined.select("workspace_id", "first", F.explode(F.array(*(
        F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in IDENTIFIERS))).alias("i"))
    held = held.filter("i.value <> ''")
    leaders = held.groupBy("workspace_id", "i").agg(F.min("first").alias("leader"))
    links = held.join(leaders, ["workspace_id", "i"]).select("first", "leader")
    persons = connected_components(links, "first", "leader")
    persons = combined.join(persons.withColumnRenamed("node", "first"), "first", "left").select(
        *key, F.coalesce("root", "first").alias("person_id"))
    linked = named.join(persons, key).select("row_id", "workspace_id", "person_id")
    return linked.union(rows.filter(nobody).select(
        "row_id", "workspace_id", F.col("row_id").alias("person_id")))


def link_visitor_identities_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return link_visitor_identities(visitor_rows(spark, base_dir))
