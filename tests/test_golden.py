"""Known answers on small fixed inputs: rollup, retention, field audit and daily exports."""

import datetime as dt
import os

from pyspark.sql import functions as F

from millrace.analytics.events import cohort_retention
from millrace.operators import maintenance as mt
from millrace.operators.rollup import RollupStore

NOW = dt.datetime(2026, 4, 20, 12, 0)
# (user, event type, points, days before "now")
EVENTS = [
    (11, "signup", 0, 9), (12, "signup", 0, 9),
    (11, "login", 0, 8), (11, "purchase", 15, 8), (11, "purchase", 45, 8),
    (13, "login", 0, 4), (13, "logout", 0, 4),
    (12, "login", 0, 0),
]
# Expected rollup: (date, type, unique users, points, actions).
ROLLUP = [
    ("2026-04-11", "signup", 2, 0, 2),
    ("2026-04-12", "login", 1, 0, 1), ("2026-04-12", "purchase", 1, 60, 2),
    ("2026-04-16", "login", 1, 0, 1), ("2026-04-16", "logout", 1, 0, 1),
    ("2026-04-20", "login", 1, 0, 1),
]
# Expected retention: (cohort date, size, returned, percent). User 12 returns on day 9, too late to count.
RETENTION = [("2026-04-11", 2, 1, 50.0), ("2026-04-16", 1, 0, 0.0)]


def _events(spark):
    rows = [(u, t, p, NOW - dt.timedelta(days=d), 1) for u, t, p, d in EVENTS]
    return spark.createDataFrame(rows, "user_id bigint, event_type string, points_spent bigint, event_time timestamp_ntz, load_id bigint")


def test_rollup_known_answer(spark, workdir):
    store = RollupStore(spark, f"{workdir}/state")
    store.apply(_events(spark))
    got = sorted((r.event_date.isoformat(), r.event_type, r.unique_users, r.total_spent, r.total_actions)
                 for r in store.report().collect())
    assert got == ROLLUP


def test_retention_known_answer(spark):
    got = sorted((r.cohort_date.isoformat(), r.cohort_size, r.returned_users, r.retention_pct)
                 for r in cohort_retention(_events(spark)).collect())
    assert got == RETENTION


def test_update_changes_one_of_tied_rows(spark):
    rows = spark.createDataFrame([(1, "a", 0), (1, "b", 0), (1, "b", 0), (0, "c", 0)], "k int, name string, n int")
    got = mt.update_where(rows, F.col("name") == "b", {"n": 9}, first_only_by=[F.col("k")]).collect()
    assert sorted(tuple(r) for r in got) == [(0, "c", 0), (1, "a", 0), (1, "b", 0), (1, "b", 9)]


def test_audit_known_answer_and_header_only_days(spark, workdir):
    schema = "id int, name string, email string, role string"
    before = spark.createDataFrame([(5, "Mara Lind", "mara@example.org", "editor"), (8, "Tom Hale", "tom@example.org", "guest")], schema)
    after = spark.createDataFrame([(5, "Mara Lind-Roe", "mara@example.org", "editor"), (8, "Tom Hale", "tom@example.org", "editor")], schema)
    audit = mt.audit_changes(before, after, "id", ["name", "email", "role"],
                             changed_at=F.lit("2026-04-02 08:15:00").cast("timestamp_ntz"), changed_by=F.lit("sync"))
    got = sorted((r.user_id, r.changed_by, r.field_changed, r.old_value, r.new_value) for r in audit.collect())
    assert got == [(5, "sync", "name", "Mara Lind", "Mara Lind-Roe"), (8, "sync", "role", "guest", "editor")]
    rows, path = mt.export_day(audit, dt.date(2026, 4, 2), f"{workdir}/audit")
    assert rows.count() == 2 and path.endswith("audit_2026-04-02.csv")
    for day in (dt.date(2026, 4, 3), dt.date(2026, 4, 4)):
        rows, path = mt.export_day(audit, day, f"{workdir}/audit")
        text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".csv"))
        assert text.strip().count("\n") == 0 and text.startswith("user_id,")
