"""Upload ingest as a batch job: landed files to stored datasets, records and profiles.

The stored dataset of a (workspace, kind) is the newest accepted file, ranked by
(landed_at, file_id).  Selecting it is a max-aggregation per (workspace, kind) over the
per-file checks, so the result does not depend on the order files are read in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.operators.catalog import MAPPING, latest_settings
from funnelspark.operators.profile import (
    column_summaries,
    counts_of_cells,
    dataset_rows,
    profile_categorical,
    profile_numeric,
    traits_from_values,
)
from funnelspark.session import checkpoint_dir
from funnelspark.sources.files import (
    clean_headers,
    clean_name,
    clean_table,
    file_checks,
    parse_exports,
    rejected_files,
)
from funnelspark.sources.tables import (
    BUYERS,
    VISITORS,
    buyer_rows,
    long_cells,
    read_if_written,
    read_table,
)

REQUIRED_FIELDS = {BUYERS: ["email", "name", "order_date", "revenue"],
                   VISITORS: ["email", "visit_date"]}


def current_files(checks: DataFrame) -> DataFrame:
    """workspace_id, file_type, file_id of the newest accepted file per workspace and kind."""
    ok = checks.filter(F.col("status") == "ok")
    return ok.groupBy("workspace_id", "file_type").agg(
        F.max(F.struct("landed_at", "file_id")).alias("b")
    ).select("workspace_id", "file_type", F.col("b.file_id").alias("file_id"))


def stored_cells(export_files: DataFrame, parsed: DataFrame) -> DataFrame:
    """Cleaned cells of the current file of every workspace and kind, with col_pos."""
    current = current_files(file_checks(export_files, parsed))
    return clean_table(parsed).join(current, "file_id").select(
        "workspace_id", "file_type", "file_id", "row_id", "col_pos", "column_name", "value")


def upload_ingest(export_files: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """workspace_id, file_type, file_id, row_id, column_name, value of every stored dataset."""
    parsed = parsed if parsed is not None else parse_exports(export_files)
    return stored_cells(export_files, parsed).drop("col_pos")


def apply_mapping(export_files: DataFrame, parsed: DataFrame, changes: DataFrame) -> DataFrame:
    """file_id, row_id, col_pos, column_name, value after renaming by saved mappings."""
    names = mapped_names(export_files, parsed, changes)
    cells = clean_table(parsed).drop("column_name").join(names, ["file_id", "col_pos"])
    v = F.col("value")
    merged = cells.groupBy("file_id", "row_id", "column_name").agg(
        F.min("col_pos").alias("col_pos"),
        F.min(F.when(v.isNotNull(), F.struct("col_pos", "value"))).alias("__first"))
    return merged.select("file_id", "row_id", F.col("col_pos").cast("int").alias("col_pos"),
                         "column_name", F.col("__first.value").alias("value"))


def mapped_names(export_files: DataFrame, parsed: DataFrame, changes: DataFrame) -> DataFrame:
    """file_id, col_pos, column_name after applying each file's current column mapping."""
    mappings = latest_settings(changes).filter(F.col("entity") == MAPPING).select(
        "workspace_id", "file_type",
        F.explode(F.from_json("payload", "map<string,string>")).alias("src", "target"))
    rules = mappings.filter(F.col("target").isNotNull()).select(
        "workspace_id", "file_type", clean_name(F.col("src")).alias("column_name"), "src",
        "target")
    rules = rules.groupBy("workspace_id", "file_type", "column_name").agg(
        F.min(F.struct("src", "target")).alias("r")).select(
        "workspace_id", "file_type", "column_name", F.col("r.target").alias("target"))
    headers = clean_headers(parsed).join(
        export_files.select("file_id", "workspace_id", "file_type"), "file_id")
    renamed = headers.join(rules, ["workspace_id", "file_type", "column_name"], "left")
    return renamed.select("file_id", "col_pos",
                          F.coalesce("target", "column_name").alias("column_name"))


def missing_required_fields(export_files: DataFrame, parsed: DataFrame,
                            changes: DataFrame) -> DataFrame:
    """file_id, file_type, missing: required standard fields absent after renaming."""
    names = mapped_names(export_files, parsed, changes).groupBy("file_id").agg(
        F.collect_set("column_name").alias("names"))
    required = F.when(F.col("file_type") == BUYERS, F.array(*map(F.lit, REQUIRED_FIELDS[BUYERS])))
    required = required.otherwise(F.array(*map(F.lit, REQUIRED_FIELDS[VISITORS])))
    files = export_files.select("file_id", "file_type").join(names, "file_id")
    return files.select("file_id", "file_type",
                        F.array_except(required, F.col("names")).alias("missing"))


def export_csv(buyers: DataFrame, out_dir: str) -> DataFrame:
    """Write one delimited-text folder per upload with a header, and read it back.

    Every value is quoted, so that other readers keep leading and trailing spaces, too.
    Also appends one 'export' audit event per upload to ``out_dir``/export_events.
    Output: every row as text, empty fields as null, read back from the written files.
    """
    path = f"{out_dir.rstrip('/')}/exports"
    text = buyers.select(*[F.col(c).cast("string").alias(c) for c in buyers.columns])
    (text.withColumn("export_upload", F.col("upload_id"))
     .write.mode("overwrite").partitionBy("export_upload")
     .option("header", True).option("escape", '"').option("quote", '"').option("quoteAll", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8").option("lineSep", "\n")
     .csv(path))
    export_events(buyers).write.mode("append").parquet(f"{out_dir.rstrip('/')}/export_events")
    schema = ", ".join(f"`{c}` string" for c in buyers.columns) + ", export_upload string"
    back = (buyers.sparkSession.read.schema(schema).option("header", True)
            .option("multiLine", True).option("escape", '"').option("quote", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST").csv(path))
    return back.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
                         for c in buyers.columns])


def export_events(buyers: DataFrame) -> DataFrame:
    """One 'export' audit event per exported upload."""
    ws = (F.min("workspace_id") if "workspace_id" in buyers.columns
          else F.lit(None).cast("bigint"))
    return buyers.groupBy("upload_id").agg(F.count(F.lit(1)).alias("rows"),
                                           ws.alias("workspace_id")).select(
        "workspace_id", F.lit("export").alias("action"),
        F.format_string("exported upload %d (%d rows)", "upload_id", "rows").alias("details"),
        F.current_timestamp().alias("created_at"))


def profile_snapshot(buyers: DataFrame, visitors: DataFrame) -> DataFrame:
    """Summaries, numeric and categorical profiles of every column of every dataset."""
    cells = long_cells(buyers, BUYERS).unionByName(long_cells(visitors, VISITORS))
    return profile_of_cells(
        cells, dataset_rows(buyers, BUYERS).unionByName(dataset_rows(visitors, VISITORS)))


def profile_of_cells(cells: DataFrame, rows: DataFrame) -> DataFrame:
    """The profile of datasets given as cells; ``rows`` has each one's number of rows."""
    values = counts_of_cells(cells)
    traits = traits_from_values(values, rows, cells)
    keys = ["file_type", "upload_id", "column_name"]
    summary = column_summaries(cells, traits)
    numeric = profile_numeric(values, traits)
    categorical = profile_categorical(values, traits).drop("distinct_count")
    return (summary.join(rows.withColumnRenamed("rows", "total_rows"), ["file_type", "upload_id"])
            .join(numeric, keys, "left").join(categorical, keys, "left")
            .select(*keys, "total_rows", "position", "kind", "distinct_count", "null_count",
                    "samples", "min_value", "max_value", "mean_value", "median_value",
                    "sum_value", "top_values", "top_counts"))


def write_profile_snapshot(spark: SparkSession, buyers: DataFrame, visitors: DataFrame,
                           path: str) -> None:
    """Append profiles of the datasets not yet in the table at ``path``."""
    written = read_if_written(spark, path)
    if written is not None:
        done = written.select("file_type", "upload_id").distinct()
        buyers = buyers.join(done.filter(F.col("file_type") == BUYERS).select("upload_id"),
                             "upload_id", "left_anti")
        visitors = visitors.join(done.filter(F.col("file_type") == VISITORS)
                                 .select("upload_id"), "upload_id", "left_anti")
    profile_snapshot(buyers, visitors).write.mode("append").partitionBy("file_type").parquet(
        path)


def _scratch(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def upload_ingest_job(spark: SparkSession, base_dir: str):
    return upload_ingest(read_table(spark, base_dir, "export_files"))


def apply_mapping_job(spark: SparkSession, base_dir: str):
    files = read_table(spark, base_dir, "export_files")
    return apply_mapping(files, parse_exports(files), read_table(spark, base_dir,
                                                                 "setting_changes"))


def export_csv_job(spark: SparkSession, base_dir: str):
    return export_csv(buyer_rows(spark, base_dir), _scratch(spark, "export"))


def profile_snapshot_job(spark: SparkSession, base_dir: str):
    return profile_snapshot(buyer_rows(spark, base_dir),
                            read_table(spark, base_dir, "visitor_rows"))


def rejected_files_job(spark: SparkSession, base_dir: str):
    return rejected_files(parse_exports(read_table(spark, base_dir, "export_files")))


def missing_required_fields_job(spark: SparkSession, base_dir: str):
    files = read_table(spark, base_dir, "export_files")
    return missing_required_fields(files, parse_exports(files),
                                   read_table(spark, base_dir, "setting_changes"))
