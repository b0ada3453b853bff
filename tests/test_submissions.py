"""Submission validation against DuckDB statements of their results and hand-made edge rows."""

import datetime as dt

from millrace.operators import quality as q
from millrace.plans import submissions as plan
from tests.oracle import assert_same


def test_intake_matches_sql(spark, sf001):
    assert assert_same(plan.submission_intake(spark, sf001), plan.SUBMISSION_INTAKE_SQL, sf001) > 0
    assert assert_same(plan.accepted_submissions(spark, sf001), plan.ACCEPTED_SUBMISSIONS_SQL, sf001) > 0


def test_rules_in_order(spark):
    t = dt.datetime(2026, 1, 1)
    # Made-up form posts, one per rule, plus a reused email and a repeated post.
    rows = [
        ("a", t, "  ", "1990-01-01", "1", "x@y.z", "USA"),
        ("b", t, "Ann", "1990-02-30", "1", "x@y.z", "USA"),
        ("c", t, "Ann", "2030-1-1", "1", "x@y.z", "USA"),
        ("d", t, "Ann", "1990-1-1", "nan", "x@y.z", "USA"),
        ("e", t, "Ann", "1990-1-1", "-5", "x@y.z", "USA"),
        ("f", t, "Ann", "1990-1-1", " 1e2 ", "no-at-sign", "USA"),
        ("g", t, "Ann", "1990-1-1", "10", "x@y.z", "usa"),
        ("h", t + dt.timedelta(seconds=2), "Ann", "1990-01-01", "10", " x@y.z ", "USA"),
        ("i", t + dt.timedelta(seconds=1), "Ann", "1990-01-01", "10", "x@y.z", "Germany"),
        ("i", t + dt.timedelta(seconds=1), "Ann", "1990-01-01", "10", "x@y.z", "Germany"),
        ("j", t, "Ann", "1990-01-01", "1,000.50", "X@y.z", "India"),
    ]
    df = spark.createDataFrame(
        rows, "request_id string, received_at timestamp_ntz, full_name string, birth_date string, "
        "balance string, email string, country string")
    got = {r.request_id: r.reason for r in q.intake_decisions(q.intake(df, dt.date(2026, 4, 1))).collect()}
    assert got == {
        "a": "blank name", "b": "bad birth date", "c": "future birth date", "d": "bad balance",
        "e": "negative balance", "f": "bad email", "g": "bad country", "h": "duplicate email",
        "i": None, "j": "bad balance",
    }
