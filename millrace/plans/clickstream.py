"""Jobs over ``clickstream_events``: daily events, users, sessions, purchases, funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.analytics import clickstream as cs
from millrace.sources.tables import read_table


def events(spark: SparkSession, root: str) -> DataFrame:
    """Clickstream rows with their ``dd-MMM-yyyy HH:mm`` time parsed as ``ts``."""
    return cs.with_time(read_table(spark, root, "clickstream_events"))


def daily_events(spark: SparkSession, root: str) -> DataFrame:
    """Rows with an event id per calendar day (repeats counted)."""
    return cs.daily_events(events(spark, root))


def users_and_sessions(spark: SparkSession, root: str) -> DataFrame:
    """All distinct users, sorted, and the number of distinct sessions."""
    return cs.users_and_sessions(events(spark, root))


def sessions_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sessions per user."""
    return cs.sessions_per_user(events(spark, root))


def events_per_session(spark: SparkSession, root: str) -> DataFrame:
    """Rows per user and session."""
    return cs.events_per_session(events(spark, root))


def purchase_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, sum and mean (2 places) of known purchase amounts."""
    return cs.purchase_stats(events(spark, root))


def session_durations(spark: SparkSession, root: str) -> DataFrame:
    """First and last time and the whole seconds between them per user and session."""
    return cs.session_durations(events(spark, root))


def mean_session_duration(spark: SparkSession, root: str) -> DataFrame:
    """Mean session duration in seconds, 2 places."""
    return cs.mean_session_duration(cs.session_durations(events(spark, root)))


def session_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Sessions reaching each step of view, cart, checkout and purchase."""
    return cs.session_funnel(events(spark, root))


_EVENTS_SQL = """
WITH e AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4} [0-9]{2}:[0-9]{2}')
                          THEN TRY_STRPTIME(timestamp, '%d-%b-%Y %H:%M') END AS ts
           FROM clickstream_events)
"""

DAILY_EVENTS_SQL = _EVENTS_SQL + "SELECT CAST(ts AS DATE) AS event_date, COUNT(event_id) AS events FROM e GROUP BY 1"
USERS_AND_SESSIONS_SQL = _EVENTS_SQL + (
    "SELECT list_sort(list_distinct(list(user_id))) AS users, COUNT(DISTINCT session_id) AS sessions FROM e"
)
SESSIONS_PER_USER_SQL = _EVENTS_SQL + "SELECT user_id, COUNT(DISTINCT session_id) AS sessions FROM e GROUP BY 1"
EVENTS_PER_SESSION_SQL = _EVENTS_SQL + "SELECT user_id, session_id, COUNT(*) AS events FROM e GROUP BY 1, 2"
PURCHASE_STATS_SQL = _EVENTS_SQL + (
    "SELECT COUNT(amount) AS purchases_with_amount, SUM(amount) AS total_amount, "
    "CAST(ROUND(CAST(AVG(amount) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_amount FROM e WHERE event_type = 'purchase'"
)
_DURATIONS_SQL = _EVENTS_SQL + """
, d AS (SELECT user_id, session_id, MIN(ts) AS session_start, MAX(ts) AS session_end,
               date_diff('second', MIN(ts), MAX(ts)) AS duration_seconds FROM e GROUP BY 1, 2)
"""
SESSION_DURATIONS_SQL = _DURATIONS_SQL + "SELECT * FROM d"
MEAN_SESSION_DURATION_SQL = _DURATIONS_SQL + (
    "SELECT CAST(ROUND(CAST(AVG(duration_seconds) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS mean_duration_seconds FROM d"
)
SESSION_FUNNEL_SQL = _EVENTS_SQL + """
SELECT s.step, COUNT(DISTINCT (e.user_id, e.session_id)) AS sessions
FROM (VALUES ('page_view'), ('add_to_cart'), ('checkout'), ('purchase')) s(step)
LEFT JOIN e ON e.event_type = s.step GROUP BY s.step
"""
