"""Jobs over the application catalog and logs: audit trail, membership scope, upload
history, saved settings and workspace deletion.

The catalog changes one row at a time in the application; here each operation is a
table operation that handles every workspace at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.functions.ranking import top_k
from funnelspark.sources.tables import read_table

UNKNOWN_EMAIL = "Unknown"
UNKNOWN_NAME = "Unknown User"
RECENT_UPLOADS = 5


def audit_trail(activity_log: DataFrame, app_users: DataFrame, limit: int = 100) -> DataFrame:
    """Newest ``limit`` events per workspace with the acting user's email and name."""
    events = activity_log.filter(F.col("workspace_id").isNotNull())
    newest = top_k(events, ["workspace_id"],
                   [F.col("created_at").desc(), F.col("log_id").desc()], limit)
    users = app_users.select("user_id", F.col("email").alias("__email"),
                             F.col("full_name").alias("__name"), F.lit(True).alias("__known"))
    joined = newest.join(users, "user_id", "left")
    known = F.coalesce(F.col("__known"), F.lit(False))
    return joined.select(
        "workspace_id", F.col("rank").cast("int").alias("rank"), "log_id", "user_id", "action",
        "details", F.col("created_at").cast("timestamp").alias("created_at"),
        F.when(known, F.col("__email")).otherwise(F.lit(UNKNOWN_EMAIL)).alias("user_email"),
        F.when(known, F.col("__name")).otherwise(F.lit(UNKNOWN_NAME)).alias("user_name"),
    )


def member_scope(members: DataFrame, workspaces: DataFrame) -> DataFrame:
    """user_id, workspace_id, is_owner, roles for memberships of live workspaces."""
    live = workspaces.filter(F.col("deleted_at").isNull()).select("workspace_id")
    rows = members.filter(F.col("user_id").isNotNull() & F.col("workspace_id").isNotNull())
    rows = rows.join(live, "workspace_id", "left_semi")
    return rows.groupBy("user_id", "workspace_id").agg(
        F.coalesce(F.max(F.col("role") == "Owner"), F.lit(False)).alias("is_owner"),
        F.sort_array(F.collect_set("role")).alias("roles"),
    )


def scoped(df: DataFrame, scope: DataFrame, user_id: int, owners_only: bool = False) -> DataFrame:
    """Rows of ``df`` in the workspaces a user may see (or owns, with ``owners_only``)."""
    mine = scope.filter(F.col("user_id") == F.lit(user_id))
    if owners_only:
        mine = mine.filter("is_owner")
    return df.join(mine.select("workspace_id"), "workspace_id", "left_semi")


def recent_uploads(session_uploads: DataFrame, upload_log: DataFrame,
                   limit: int = RECENT_UPLOADS) -> DataFrame:
    """The newest uploads per workspace from the browser list plus log entries it lacks."""
    session = session_uploads.select(
        "workspace_id", "filename", "file_type", "row_count",
        F.col("upload_time").cast("timestamp").alias("time"), F.lit("session").alias("source"))
    known = session_uploads.select("workspace_id", "filename").distinct()
    log = upload_log.join(known, ["workspace_id", "filename"], "left_anti").select(
        "workspace_id", "filename", "file_type", "row_count",
        F.col("uploaded_at").cast("timestamp").alias("time"), F.lit("log").alias("source"))
    both = session.unionByName(log)
    ranked = top_k(both, ["workspace_id"],
                   [F.col("time").desc_nulls_last(), F.col("filename").asc(),
                    F.col("source").asc()], limit)
    return ranked.select("workspace_id", F.col("rank").cast("int").alias("rank"), "filename",
                         "file_type", "row_count", "time", "source")


MAPPING = "column_mapping"
FILTERS = "user_filters"


def _is_json_object(text: Column) -> Column:
    """Whether the whole text is one JSON object.

    The JSON functions ignore what follows a complete value.  Inside a list and inside an
    object, further text is an error or a further entry.  They also allow single quotes and NaN,
    unless told otherwise.
    """
    strict = F.from_json(text, "map<string,string>",
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    listed = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    named = F.size(F.json_object_keys(F.concat(F.lit('{"a":'), text, F.lit("}"))))
    whole = (F.json_object_keys(text).isNotNull() & strict.isNotNull() & (listed == 1)
             & (named == 1))
    return F.coalesce(whole, F.lit(False))


def _keyed_changes(changes: DataFrame) -> DataFrame:
    """Changes with their setting key: user_id only for filters, file_type only for mappings,
    and a validity flag (a save must carry a complete JSON object)."""
    is_map = F.col("entity") == MAPPING
    valid_json = _is_json_object(F.col("payload"))
    return changes.select(
        "change_id", "entity", "workspace_id",
        F.when(~is_map, F.col("user_id")).alias("user_id"),
        F.when(is_map, F.col("file_type")).alias("file_type"),
        "op", "payload", F.col("changed_at").cast("timestamp").alias("changed_at"),
        ((F.col("op") != "save") | valid_json).alias("valid"),
    )


SETTING = ["entity", "workspace_id", "user_id", "file_type"]


def last_changes(changes: DataFrame) -> DataFrame:
    """The latest valid change of every setting key, by changed_at and then change_id.

    Deletions are kept, as a save that arrives later may be older than one.  Folding is a
    max-aggregation per key, so bursts of changes to one key are combined map-side.
    """
    return _latest(_keyed_changes(changes).filter("valid"))


def _latest(keyed: DataFrame) -> DataFrame:
    latest = keyed.groupBy(*SETTING).agg(
        F.max(F.struct("changed_at", "change_id", "op", "payload")).alias("b"))
    return latest.select(*SETTING, "b.change_id", "b.op", "b.payload", "b.changed_at")


def merge_settings(last: DataFrame, changes: DataFrame) -> DataFrame:
    """The last change of every key after a further batch: inserts, updates and deletions.

    ``last`` comes from :func:`last_changes` or an earlier merge.  Whatever the order of batches, the
    result is that of the whole log.
    """
    return _latest(last.unionByName(last_changes(changes)))


def current_settings(last: DataFrame) -> DataFrame:
    """The settings that are in force after the last changes."""
    return last.filter(F.col("op") != "delete").select(*SETTING, "change_id", "payload", "changed_at")


def latest_settings(changes: DataFrame) -> DataFrame:
    """The current value of every setting key, folded from the change log."""
    return current_settings(last_changes(changes))


def invalid_setting_changes(changes: DataFrame) -> DataFrame:
    """Saves whose payload is not a complete JSON object: quarantined with their change_id."""
    return _keyed_changes(changes).filter(~F.col("valid")).select(
        "change_id", "entity", "workspace_id", "user_id", "file_type", "payload", "changed_at",
        F.lit("payload is not a complete JSON object").alias("reason"))


PURGED_TABLES = ["workspace_members", "upload_log", "setting_changes"]
KEPT_TABLES = ["activity_log"]


def purge_plan(workspaces: DataFrame, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each table with a ``__deleted`` flag for rows of deleted workspaces."""
    deleted = workspaces.filter(F.col("deleted_at").isNotNull()).select(
        "workspace_id", F.lit(True).alias("__deleted")).distinct()
    out = {}
    for name, df in tables.items():
        flagged = df.join(deleted, "workspace_id", "left").withColumn(
            "__deleted", F.coalesce("__deleted", F.lit(False)))
        if name in KEPT_TABLES:
            flagged = flagged.withColumn("__deleted", F.lit(False))
        out[name] = flagged
    return out


def purge_workspaces(workspaces: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, rows_kept, rows_removed of purging deleted workspaces."""
    out = None
    for name, flagged in purge_plan(workspaces, tables).items():
        part = flagged.agg(F.count_if(~F.col("__deleted")).alias("rows_kept"),
                           F.count_if("__deleted").alias("rows_removed")).select(
            F.lit(name).alias("table_name"), "rows_kept", "rows_removed")
        out = part if out is None else out.unionByName(part)
    return out


def write_purged(workspaces: DataFrame, tables: dict[str, DataFrame], out_dir: str) -> None:
    """Rewrite the purged tables without the deleted workspaces' rows (activity_log as is)."""
    for name, flagged in purge_plan(workspaces, tables).items():
        kept = flagged.filter(~F.col("__deleted")).drop("__deleted")
        kept.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}")


def _tables(spark: SparkSession, base_dir: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, base_dir, n) for n in names}


def audit_trail_job(spark: SparkSession, base_dir: str, limit: int = 100):
    return audit_trail(read_table(spark, base_dir, "activity_log"),
                       read_table(spark, base_dir, "app_users"), limit)


def member_scope_job(spark: SparkSession, base_dir: str):
    return member_scope(read_table(spark, base_dir, "workspace_members"),
                        read_table(spark, base_dir, "workspaces"))


def recent_uploads_job(spark: SparkSession, base_dir: str):
    return recent_uploads(read_table(spark, base_dir, "session_uploads"),
                          read_table(spark, base_dir, "upload_log"))


def latest_settings_job(spark: SparkSession, base_dir: str):
    return latest_settings(read_table(spark, base_dir, "setting_changes"))


def purge_workspaces_job(spark: SparkSession, base_dir: str):
    return purge_workspaces(read_table(spark, base_dir, "workspaces"),
                            _tables(spark, base_dir, PURGED_TABLES + KEPT_TABLES))


# Reference SQL (DuckDB) used by the tests as an independent second implementation.
AUDIT_TRAIL_SQL = """SELECT * FROM (SELECT a.workspace_id,
  CAST(row_number() OVER (PARTITION BY a.workspace_id ORDER BY a.created_at DESC, a.log_id DESC)
    AS INTEGER) AS rank, a.log_id, a.user_id, a.action, a.details, a.created_at,
  CASE WHEN u.user_id IS NULL THEN 'Unknown' ELSE u.email END AS user_email,
  CASE WHEN u.user_id IS NULL THEN 'Unknown User' ELSE u.full_name END AS user_name
  FROM activity_log a LEFT JOIN app_users u ON a.user_id = u.user_id
  WHERE a.workspace_id IS NOT NULL) WHERE rank <= 100"""
MEMBER_SCOPE_SQL = """SELECT user_id, workspace_id, COALESCE(bool_or(role = 'Owner'), false) AS is_owner,
  list_sort(list(DISTINCT role) FILTER (WHERE role IS NOT NULL)) AS roles
FROM workspace_members m
WHERE user_id IS NOT NULL AND workspace_id IN (
  SELECT workspace_id FROM workspaces WHERE deleted_at IS NULL)
GROUP BY user_id, workspace_id"""
RECENT_UPLOADS_SQL = """WITH s AS (SELECT workspace_id, filename, file_type, row_count,
    upload_time AS time, 'session' AS source FROM session_uploads),
l AS (SELECT workspace_id, filename, file_type, row_count, uploaded_at AS time, 'log' AS source
      FROM upload_log u WHERE NOT EXISTS (SELECT 1 FROM session_uploads x
        WHERE x.workspace_id = u.workspace_id AND x.filename = u.filename))
SELECT workspace_id, rank, filename, file_type, row_count, time, source FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY workspace_id
    ORDER BY time DESC NULLS LAST, filename, source) AS INTEGER) AS rank
  FROM (SELECT * FROM s UNION ALL SELECT * FROM l)) WHERE rank <= 5"""
LATEST_SETTINGS_SQL = """WITH k AS (SELECT change_id, entity, workspace_id,
    CASE WHEN entity = 'column_mapping' THEN NULL ELSE user_id END AS user_id,
    CASE WHEN entity = 'column_mapping' THEN file_type END AS file_type, op, payload, changed_at
  FROM setting_changes
  WHERE op <> 'save' OR (json_valid(payload) AND json_type(payload) = 'OBJECT')),
r AS (SELECT *, row_number() OVER (PARTITION BY entity, workspace_id, user_id, file_type
        ORDER BY changed_at DESC, change_id DESC) AS n FROM k)
SELECT entity, workspace_id, user_id, file_type, change_id, payload, changed_at
FROM r WHERE n = 1 AND op <> 'delete'"""
PURGE_WORKSPACES_SQL = """WITH d AS (SELECT DISTINCT workspace_id FROM workspaces
  WHERE deleted_at IS NOT NULL)
SELECT 'workspace_members' AS table_name,
  CAST(count(*) FILTER (WHERE workspace_id IS NULL OR workspace_id NOT IN (SELECT * FROM d))
    AS BIGINT) AS rows_kept,
  CAST(count(*) FILTER (WHERE workspace_id IN (SELECT * FROM d)) AS BIGINT) AS rows_removed
FROM workspace_members
UNION ALL SELECT 'upload_log',
  CAST(count(*) FILTER (WHERE workspace_id IS NULL OR workspace_id NOT IN (SELECT * FROM d))
    AS BIGINT), CAST(count(*) FILTER (WHERE workspace_id IN (SELECT * FROM d)) AS BIGINT)
FROM upload_log
UNION ALL SELECT 'setting_changes',
  CAST(count(*) FILTER (WHERE workspace_id IS NULL OR workspace_id NOT IN (SELECT * FROM d))
    AS BIGINT), CAST(count(*) FILTER (WHERE workspace_id IN (SELECT * FROM d)) AS BIGINT)
FROM setting_changes
UNION ALL SELECT 'activity_log', CAST(count(*) AS BIGINT), CAST(0 AS BIGINT) FROM activity_log"""


def invalid_setting_changes_job(spark: SparkSession, base_dir: str):
    return invalid_setting_changes(read_table(spark, base_dir, "setting_changes"))
