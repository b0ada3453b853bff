"""Jobs over the ``login_messages`` topic export: event loading and last activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import new_work_dir
from millrace.sources.topics import read_topic
from millrace.streaming import logins as lg

TOPIC_FILES = "login_messages.parquet"


def login_events(spark: SparkSession, root: str) -> DataFrame:
    """Decodable login messages as ``partition, offset, username, event_type, event_time``."""
    return lg.login_rows(lg.decode_logins(read_topic(spark, root, file_glob=TOPIC_FILES)))


def login_stream_load(spark: SparkSession, root: str) -> DataFrame:
    """Stream the topic into an events table (and a quarantine table); return the table."""
    base = new_work_dir(spark, "login_events")
    query = lg.load_logins(
        spark, root, f"{base}/events", f"{base}/rejects", f"{base}/_checkpoint", file_glob=TOPIC_FILES
    )
    query.awaitTermination()
    return spark.read.parquet(f"{base}/events").select("partition", "offset", "username", "event_type", "event_time")


def login_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Login messages that cannot be loaded, with the reason."""
    decoded = lg.decode_logins(read_topic(spark, root, file_glob=TOPIC_FILES))
    return decoded.filter(F.col("reason").isNotNull()).select("partition", "offset", "reason")


def last_login_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per user, the latest login and the number of logins, newest first."""
    return lg.last_activity(login_events(spark, root), kind="login")


def stream_consume_modes(spark: SparkSession, root: str) -> DataFrame:
    """Run the consumer in its three modes and report what each run consumed.

    ``replay`` runs twice with fresh checkpoints (both read everything); ``resume`` runs
    twice on one checkpoint (the second run finds nothing new); ``latest`` starts at the
    end of the topic (nothing is consumed until new messages arrive).
    """
    base = new_work_dir(spark, "consume_modes")
    runs = [
        ("replay", 1, "replay_1"),
        ("replay", 2, "replay_2"),
        ("resume", 1, "resume"),
        ("resume", 2, "resume"),
        ("latest", 1, "latest"),
    ]
    results = []
    for mode, run, name in runs:
        sink = f"{base}/{name}_{run}"
        lg.consume(spark, root, mode, f"{base}/{name}/_checkpoint", sink, file_glob=TOPIC_FILES)
        consumed = spark.read.schema("partition int, offset bigint").parquet(sink)
        results.append(
            consumed.agg(F.count(F.lit(1)).alias("messages")).select(
                F.lit(mode).alias("mode"), F.lit(run).alias("run"), "messages"
            )
        )
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


LOGIN_EVENTS_SQL = """
WITH m AS (SELECT "partition", "offset", decode(value) AS s FROM login_messages),
j AS (SELECT "partition", "offset", s::JSON AS j FROM m WHERE s IS NOT NULL AND json_valid(s)),
t AS (SELECT "partition", "offset", j->>'user' AS username, j->>'event' AS event_type,
             TRY_CAST(j->>'timestamp' AS DOUBLE) AS secs FROM j WHERE json_type(j) = 'OBJECT')
SELECT "partition", "offset", username, event_type,
       make_timestamp(CAST(round(secs * 1000000) AS BIGINT)) AS event_time
FROM t WHERE username IS NOT NULL AND event_type IS NOT NULL AND secs IS NOT NULL AND isfinite(secs)
"""

LOGIN_STREAM_LOAD_SQL = LOGIN_EVENTS_SQL

LAST_LOGIN_ACTIVITY_SQL = """
SELECT username, MAX(event_time) AS last_login, COUNT(*) AS logins
FROM (""" + LOGIN_EVENTS_SQL + """) WHERE event_type = 'login' GROUP BY username
"""

LOGIN_QUARANTINE_SQL = """
WITH m AS (SELECT "partition", "offset", decode(value) AS s FROM login_messages),
j AS (SELECT "partition", "offset", s, CASE WHEN s IS NOT NULL AND json_valid(s) AND json_type(s::JSON) = 'OBJECT'
                                            THEN s::JSON END AS j FROM m),
t AS (SELECT *, TRY_CAST(j->>'timestamp' AS DOUBLE) AS secs FROM j)
SELECT "partition", "offset",
       CASE WHEN s IS NULL THEN 'null value' WHEN j IS NULL THEN 'bad json'
            WHEN j->>'user' IS NULL THEN 'missing user' WHEN j->>'event' IS NULL THEN 'missing event'
            WHEN secs IS NULL OR NOT isfinite(secs) THEN 'bad timestamp' END AS reason
FROM t WHERE s IS NULL OR j IS NULL OR j->>'user' IS NULL OR j->>'event' IS NULL OR secs IS NULL OR NOT isfinite(secs)
"""
