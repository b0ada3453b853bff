"""Jobs over the ``user_change_messages`` topic export: change log, users table, field audit."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.maintenance import export_day
from millrace.session import new_work_dir
from millrace.sources.topics import read_topic
from millrace.streaming import cdc, versions

TOPIC_FILES = "user_change_messages.parquet"
# Load time stamped on change-log rows.
AS_OF = _dt.datetime(2026, 4, 1)
EXPORT_DAY = _dt.date(2026, 2, 10)


def changes(spark: SparkSession, root: str, keep_value: bool = False) -> DataFrame:
    """Decoded change envelopes of the topic (tombstones and undecodable messages skipped)."""
    return cdc.decode_changes(read_topic(spark, root, file_glob=TOPIC_FILES), keep_value=keep_value)


def change_classification(spark: SparkSession, root: str) -> DataFrame:
    """Each decodable change labelled insert / update / delete / other, with its after-image."""
    return cdc.classify_changes(changes(spark, root))


def cdc_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Drain the topic and append update after-images to a change-log table.

    The stream takes what is available and stops; running it again on the same checkpoint
    appends only messages that arrived since.
    """
    base = new_work_dir(spark, "change_log")
    cdc.load_change_log(
        spark, root, f"{base}/table", f"{base}/rejects", f"{base}/_checkpoint", AS_OF, file_glob=TOPIC_FILES
    ).awaitTermination()
    return spark.read.parquet(f"{base}/table").drop("batch_id")


def users_snapshot_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the change stream into a keyed users table and return its final state."""
    table = cdc.KeyedTable(spark, new_work_dir(spark, "users_table"))
    stream = cdc.decode_changes(read_topic(spark, root, stream=True, file_glob=TOPIC_FILES))
    query = (
        stream.writeStream.foreachBatch(lambda batch, batch_id: table.merge(batch, batch_id))
        .option("checkpointLocation", f"{table.path}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table.read()


def user_field_audit(spark: SparkSession, root: str) -> DataFrame:
    """One row per changed name, email or role of every update."""
    return cdc.field_audit(changes(spark, root))


def audit_daily_export(spark: SparkSession, root: str) -> DataFrame:
    """Export one day of the field audit as a CSV with a header, named by the day."""
    audit = user_field_audit(spark, root)
    rows, _ = export_day(audit, EXPORT_DAY, f"{new_work_dir(spark, 'audit_export')}/users_audit_export")
    return rows


def users_daily_snapshot_audit(spark: SparkSession, root: str) -> DataFrame:
    """Net field changes over one day, from the users table as it was at its start and end.

    Unlike the message audit, a value changed and changed back within the day leaves no row.
    """
    start = _dt.datetime.combine(EXPORT_DAY, _dt.time())
    return cdc.net_changes(read_topic(spark, root, file_glob=TOPIC_FILES), start, start + _dt.timedelta(days=1))


def recent_changes(spark: SparkSession, root: str) -> DataFrame:
    """The ten most recent distinct updates."""
    return cdc.recent_updates(changes(spark, root, keep_value=True), k=10)


def user_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each user, with the time span in which it held."""
    return versions.user_versions(changes(spark, root))


# DuckDB statements (over the raw tables) of what each job returns.

_CHANGES_SQL = """
WITH m AS (SELECT "partition", "offset", value, decode(value) AS s FROM user_change_messages),
c AS (SELECT "partition", "offset", value, s::JSON AS j FROM m
      WHERE s IS NOT NULL AND json_valid(s) AND json_type(s::JSON) = 'OBJECT'),
e AS (SELECT "partition", "offset", value, j, j->>'op' AS op, CAST(CAST(j->>'ts_ms' AS DOUBLE) AS BIGINT) AS ts_ms,
             CASE WHEN json_type(j->'after') = 'OBJECT' THEN j->'after' END AS a,
             CASE WHEN json_type(j->'before') = 'OBJECT' THEN j->'before' END AS b
      FROM c)
"""


def _time_sql(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN make_timestamp(CAST({expr} AS BIGINT)) "
        f"ELSE TRY_CAST(replace({expr}, 'Z', '') AS TIMESTAMP) END"
    )


CHANGE_CLASSIFICATION_SQL = _CHANGES_SQL + """
SELECT "partition", "offset", op,
       CASE op WHEN 'c' THEN 'insert' WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete' ELSE 'other' END AS op_kind,
       TRY_CAST(a->>'id' AS BIGINT) AS id, a->>'name' AS name, a->>'email' AS email, a->>'role' AS role
FROM e
"""

CDC_CHANGE_LOG_SQL = _CHANGES_SQL + f"""
SELECT "partition", "offset", COALESCE(TRY_CAST(a->>'id' AS BIGINT), 0) AS id, COALESCE(a->>'name', '') AS name,
       COALESCE({_time_sql("a->>'created_at'")}, TIMESTAMP '2026-04-01 00:00:00') AS created_at,
       op, TIMESTAMP '2026-04-01 00:00:00' AS ts
FROM e WHERE op = 'u'
"""

USERS_SNAPSHOT_MERGE_SQL = _CHANGES_SQL + f"""
, k AS (SELECT *, TRY_CAST(CASE WHEN op = 'd' THEN b->>'id' ELSE a->>'id' END AS BIGINT) AS key
        FROM e WHERE op IN ('r', 'c', 'u', 'd')),
last AS (SELECT * FROM k WHERE key IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY key ORDER BY "partition" DESC, "offset" DESC) = 1)
SELECT key AS id, a->>'name' AS name, a->>'email' AS email, a->>'role' AS role,
       {_time_sql("a->>'created_at'")} AS created_at, {_time_sql("a->>'updated_at'")} AS updated_at,
       a->>'updated_by' AS updated_by
FROM last WHERE op <> 'd'
"""

_AUDIT_SQL = _CHANGES_SQL + f"""
, f AS (SELECT unnest(['name', 'email', 'role']) AS field),
rows AS (
  SELECT DISTINCT TRY_CAST(a->>'id' AS BIGINT) AS user_id, {_time_sql("a->>'updated_at'")} AS changed_at,
         f.field AS field_changed, a->>'updated_by' AS changed_by,
         b->>f.field AS old_value, a->>f.field AS new_value
  FROM e, f
  WHERE op = 'u' AND a IS NOT NULL AND b IS NOT NULL
    AND json_exists(a, '$.' || f.field) AND json_exists(b, '$.' || f.field)
    AND (b->>f.field) IS DISTINCT FROM (a->>f.field))
"""

USER_FIELD_AUDIT_SQL = _AUDIT_SQL + """
SELECT user_id, changed_at, field_changed, changed_by, old_value, new_value FROM rows
"""

AUDIT_DAILY_EXPORT_SQL = _AUDIT_SQL + """
SELECT user_id, changed_at, field_changed, changed_by, old_value, new_value FROM rows
WHERE CAST(changed_at AS DATE) = DATE '2026-02-10'
"""

RECENT_CHANGES_SQL = _CHANGES_SQL + """
, u AS (SELECT * FROM e WHERE op = 'u'
        QUALIFY row_number() OVER (PARTITION BY value ORDER BY "partition", "offset") = 1)
SELECT CAST(row_number() OVER (ORDER BY ts_ms DESC, "partition" DESC, "offset" DESC) AS INTEGER) AS rank,
       TRY_CAST(a->>'id' AS BIGINT) AS id, a->>'name' AS name, make_timestamp(ts_ms * 1000) AS change_time
FROM u ORDER BY ts_ms DESC, "partition" DESC, "offset" DESC LIMIT 10
"""

USERS_DAILY_SNAPSHOT_AUDIT_SQL = _CHANGES_SQL.replace(
    'decode(value) AS s FROM user_change_messages', 'decode(value) AS s, "timestamp" AS broker FROM user_change_messages'
).replace('SELECT "partition", "offset", value, s::JSON AS j FROM m', 'SELECT "partition", "offset", value, broker, s::JSON AS j FROM m'
).replace('SELECT "partition", "offset", value, j,', 'SELECT "partition", "offset", value, broker, j,') + f"""
, k AS (SELECT *, TRY_CAST(CASE WHEN op = 'd' THEN b->>'id' ELSE a->>'id' END AS BIGINT) AS key
        FROM e WHERE op IN ('r', 'c', 'u', 'd')),
s0 AS (SELECT key, op, a FROM k WHERE key IS NOT NULL AND broker < TIMESTAMP '2026-02-10 00:00:00'
       QUALIFY row_number() OVER (PARTITION BY key ORDER BY "partition" DESC, "offset" DESC) = 1),
s1 AS (SELECT key, op, a FROM k WHERE key IS NOT NULL AND broker < TIMESTAMP '2026-02-11 00:00:00'
       QUALIFY row_number() OVER (PARTITION BY key ORDER BY "partition" DESC, "offset" DESC) = 1),
f AS (SELECT unnest(['name', 'email', 'role']) AS field)
SELECT s1.key AS user_id, TIMESTAMP '2026-02-11 00:00:00' AS changed_at, f.field AS field_changed,
       s1.a->>'updated_by' AS changed_by, s0.a->>f.field AS old_value, s1.a->>f.field AS new_value
FROM s0 JOIN s1 ON s0.key = s1.key, f
WHERE s0.op <> 'd' AND s1.op <> 'd' AND (s0.a->>f.field) IS DISTINCT FROM (s1.a->>f.field)
"""

USER_VERSIONS_SQL = _CHANGES_SQL + f"""
, k AS (SELECT TRY_CAST(CASE WHEN op = 'd' THEN b->>'id' ELSE a->>'id' END AS BIGINT) AS id,
               TRY_CAST(j->'source'->>'lsn' AS BIGINT) AS lsn, op = 'd' AS gone, ts_ms, a
        FROM e WHERE op IN ('r', 'c', 'u', 'd')),
s AS (SELECT id, lsn, gone, a->>'updated_by' AS changed_by,
             CASE WHEN NOT gone THEN struct_pack(n := a->>'name', e := a->>'email', r := a->>'role') END AS state,
             CASE WHEN gone THEN make_timestamp(ts_ms * 1000) ELSE {_time_sql("a->>'updated_at'")} END AS moment
      FROM k WHERE id IS NOT NULL AND lsn IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id, lsn) = 1),
p AS (SELECT *, lag(state) OVER (PARTITION BY id ORDER BY lsn) AS before FROM s),
edges AS (SELECT * FROM p WHERE state IS DISTINCT FROM before),
n AS (SELECT *, sum(CASE WHEN gone THEN 0 ELSE 1 END) OVER (PARTITION BY id ORDER BY lsn) AS version,
             lead(moment) OVER (PARTITION BY id ORDER BY lsn) AS valid_to FROM edges)
SELECT id, CAST(version AS INTEGER) AS version, state.n AS name, state.e AS email, state.r AS role,
       changed_by, moment AS valid_from, valid_to
FROM n WHERE NOT gone
"""
