"""Jobs over the ``user_events`` table: retention, rollups, archive, expiry, activity.

Each job is a function of ``(spark, tables_dir)``: it reads ``user_events.parquet`` from
``tables_dir`` and returns the report as a DataFrame.  Jobs with side effects (state
tables, archives, exports) write below the session's shared folder
(``spark.checkpoint.dir``), each run in a fresh sub-folder.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from millrace.analytics import events as ev
from millrace.operators import maintenance as mt
from millrace.operators.rollup import RollupStore, block_user_sets, expire_state
from millrace.session import new_work_dir
from millrace.sources.tables import read_table

# Clock of the maintenance jobs (archive, expiry, loads): the end of the data's quarter.
AS_OF = _dt.datetime(2026, 4, 1)
RAW_LIFETIME_DAYS = 30
ROLLUP_LIFETIME_DAYS = 180


def user_events(spark: SparkSession, root: str) -> DataFrame:
    """The raw product-event table."""
    return read_table(spark, root, "user_events")


def cohort_retention_7d(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day retention per first-activity date."""
    return ev.cohort_retention(user_events(spark, root), days=7)


def weekly_user_growth(spark: SparkSession, root: str) -> DataFrame:
    """Users who are new, stayed, came back or were lost, week by week."""
    return ev.weekly_growth(user_events(spark, root))


def first_and_last_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per user: first and last event time, registration date on the first event, events."""
    return ev.first_and_last_activity(user_events(spark, root))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct users and events per day."""
    return ev.daily_active_users(user_events(spark, root))


def purchase_points_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Purchases, buyers and points per registration country."""
    return ev.purchase_points_by_country(user_events(spark, root))


def duplicate_event_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows and exact repeats per event date."""
    return ev.duplicate_event_rows(user_events(spark, root))


def rollup_state_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Partial rollup state per insert block, date and type, user sets spelled out.

    The state rows are appended to a state table (one row per block, date and type, so
    a block's rows never change once written) and the report reads that table.
    """
    target = new_work_dir(spark, "block_state")
    block_user_sets(user_events(spark, root)).write.mode("append").parquet(target)
    return spark.read.parquet(target)


def events_rollup_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every insert block into a bitmap state table, then report from the state.

    Each ``load_id`` becomes one partition of the state table; re-running replaces the
    same partitions, so the load is idempotent.  The report merges the stored state.
    """
    store = RollupStore(spark, new_work_dir(spark, "rollup_state"))
    store.apply(user_events(spark, root))
    return store.report().select("event_date", "event_type", "unique_users", "total_spent", "total_actions")


def raw_event_expiry(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the raw table without rows past their 30-day lifetime and return it.

    The rollup state of the same rows is kept 180 days (see ``rollup_after_expiry``).
    The kept rows are written to a new location and read back from there.
    """
    events = user_events(spark, root)
    base = new_work_dir(spark, "lifetimes")
    # The rollup state of all loaded blocks, then its own, longer lifetime.
    store = RollupStore(spark, f"{base}/rollup_state")
    store.apply(events)
    expire_state(store, AS_OF, ROLLUP_LIFETIME_DAYS, f"{base}/rollup_state_live")
    kept = mt.expire(events, "event_time", RAW_LIFETIME_DAYS, AS_OF)
    kept.write.mode("overwrite").parquet(f"{base}/user_events_live")
    return spark.read.parquet(f"{base}/user_events_live").select(*events.columns)


def rollup_after_expiry(spark: SparkSession, root: str) -> DataFrame:
    """The rollup report after the 180-day state lifetime is applied at the same clock."""
    base = new_work_dir(spark, "rollup_lifetime")
    store = RollupStore(spark, f"{base}/state")
    store.apply(user_events(spark, root))
    return expire_state(store, AS_OF, ROLLUP_LIFETIME_DAYS, f"{base}/state_live").report()


def inactive_user_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive all events of inactive users and return the one-row report.

    Writes, below a fresh folder: ``archive`` (events of archived users), ``live`` (the
    rest) and ``report_<date>.json``.  The report is written even when nobody qualifies.
    """
    events = user_events(spark, root)
    base = new_work_dir(spark, "archive")
    # Store the archived user set once: both table writes and the report read it.
    users_path = f"{base}/archived_users"
    mt.inactive_users(events, AS_OF, registered_days=30, idle_days=14).write.parquet(users_path)
    archived, remaining, users = mt.archive_inactive(events, AS_OF, users=spark.read.parquet(users_path))
    archived.write.parquet(f"{base}/archive")
    remaining.write.parquet(f"{base}/live")
    report = mt.archive_report(users, AS_OF)
    report.coalesce(1).write.json(f"{base}/report_{AS_OF.date().isoformat()}.json")
    return report


# DuckDB statements (over the raw tables) of what each job returns.

COHORT_RETENTION_7D_SQL = """
WITH days AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d FROM user_events),
first AS (SELECT user_id, MIN(d) AS cohort_date FROM days GROUP BY user_id),
per_user AS (
  SELECT f.user_id, f.cohort_date,
         MAX(CASE WHEN days.d - f.cohort_date BETWEEN 1 AND 7 THEN 1 ELSE 0 END) AS r
  FROM first f JOIN days USING (user_id) GROUP BY f.user_id, f.cohort_date)
SELECT cohort_date, COUNT(*) AS cohort_size, CAST(SUM(r) AS BIGINT) AS returned_users,
       CAST(ROUND(CAST(100.0 * SUM(r) / COUNT(*) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS retention_pct
FROM per_user GROUP BY cohort_date
"""

FIRST_AND_LAST_ACTIVITY_SQL = """
WITH firsts AS (SELECT user_id, MIN(event_time) AS t FROM user_events GROUP BY user_id),
reg AS (
  SELECT e.user_id, MAX(e.user_info.registration_date) AS registration_date
  FROM user_events e JOIN firsts f ON e.user_id = f.user_id AND e.event_time = f.t
  GROUP BY e.user_id)
SELECT user_id, MIN(event_time) AS first_event_time, ANY_VALUE(reg.registration_date) AS registration_date,
       MAX(event_time) AS last_event_time, COUNT(*) AS event_count
FROM user_events LEFT JOIN reg USING (user_id) GROUP BY user_id
"""

DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(event_time AS DATE) AS event_date, COUNT(DISTINCT user_id) AS active_users, COUNT(*) AS events
FROM user_events GROUP BY 1
"""

PURCHASE_POINTS_BY_COUNTRY_SQL = """
SELECT user_info.country AS country, COUNT(*) AS purchases, COUNT(DISTINCT user_id) AS buyers,
       CAST(SUM(points_spent) AS BIGINT) AS points
FROM user_events WHERE event_type = 'purchase' GROUP BY 1
"""

DUPLICATE_EVENT_ROWS_SQL = """
WITH d AS (SELECT DISTINCT * FROM user_events)
SELECT a.event_date, a.rows, a.rows - b.n AS repeated_rows FROM
 (SELECT CAST(event_time AS DATE) AS event_date, COUNT(*) AS rows FROM user_events GROUP BY 1) a
 JOIN (SELECT CAST(event_time AS DATE) AS event_date, COUNT(*) AS n FROM d GROUP BY 1) b USING (event_date)
"""

ROLLUP_STATE_BLOCKS_SQL = """
SELECT load_id, CAST(event_time AS DATE) AS event_date, event_type,
       list_sort(list_distinct(list(user_id))) AS user_ids,
       CAST(COALESCE(SUM(points_spent), 0) AS BIGINT) AS points_sum, COUNT(*) AS row_count
FROM user_events GROUP BY 1, 2, 3
"""

EVENTS_ROLLUP_LOAD_SQL = """
SELECT CAST(event_time AS DATE) AS event_date, event_type, COUNT(DISTINCT user_id) AS unique_users,
       CAST(COALESCE(SUM(points_spent), 0) AS BIGINT) AS total_spent, COUNT(*) AS total_actions
FROM user_events GROUP BY 1, 2
"""

RAW_EVENT_EXPIRY_SQL = """
SELECT * FROM user_events WHERE event_time + INTERVAL 30 DAY > TIMESTAMP '2026-04-01 00:00:00'
"""

INACTIVE_USER_ARCHIVE_SQL = """
WITH firsts AS (SELECT user_id, MIN(event_time) AS t, MAX(event_time) AS last_t FROM user_events GROUP BY user_id),
reg AS (
  SELECT f.user_id, MAX(e.user_info.registration_date) AS registration_date, ANY_VALUE(f.last_t) AS last_t
  FROM user_events e JOIN firsts f ON e.user_id = f.user_id AND e.event_time = f.t GROUP BY f.user_id),
chosen AS (
  SELECT user_id FROM reg
  WHERE registration_date < TIMESTAMP '2026-04-01 00:00:00' - INTERVAL 30 DAY
    AND last_t < TIMESTAMP '2026-04-01 00:00:00' - INTERVAL 14 DAY)
SELECT DATE '2026-04-01' AS report_date, COUNT(*) AS archived_users_count,
       COALESCE(list_sort(list(user_id)), []) AS archived_user_ids
FROM chosen
"""

ROLLUP_AFTER_EXPIRY_SQL = """
SELECT * FROM (""" + EVENTS_ROLLUP_LOAD_SQL + """)
WHERE CAST(event_date AS TIMESTAMP) + INTERVAL 180 DAY > TIMESTAMP '2026-04-01 00:00:00'
"""

WEEKLY_USER_GROWTH_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_time) AS DATE) AS w FROM user_events),
p AS (SELECT *, lag(w) OVER (PARTITION BY user_id ORDER BY w) AS b FROM a),
c AS (SELECT w, COUNT(*) AS n, COUNT(*) FILTER (b IS NULL) AS fresh, COUNT(*) FILTER (w - b = 7) AS kept,
             COUNT(*) FILTER (w - b > 7) AS back FROM p GROUP BY w),
s AS (SELECT CAST(unnest(generate_series(MIN(w), MAX(w), INTERVAL 7 DAY)) AS DATE) AS w FROM a),
f AS (SELECT s.w, COALESCE(n, 0) AS n, COALESCE(fresh, 0) AS fresh, COALESCE(kept, 0) AS kept, COALESCE(back, 0) AS back
      FROM s LEFT JOIN c USING (w))
SELECT w AS week_start, n AS active_users, fresh AS new_users, kept AS retained_users, back AS returned_users,
       COALESCE(lag(n) OVER (ORDER BY w), 0) - kept AS lost_users FROM f
"""
