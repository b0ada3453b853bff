"""Event analyses against DuckDB statements of their results and small hand-built cases."""

import datetime as dt

import pytest
from pyspark.sql import Row

from millrace.analytics import events as ev
from millrace.plans import events as plan
from tests.oracle import assert_same


def test_cohort_retention_matches_sql(spark, sf001):
    assert assert_same(plan.cohort_retention_7d(spark, sf001), plan.COHORT_RETENTION_7D_SQL, sf001) > 0


def test_first_and_last_activity_matches_sql(spark, sf001):
    assert_same(plan.first_and_last_activity(spark, sf001), plan.FIRST_AND_LAST_ACTIVITY_SQL, sf001)


def test_daily_and_purchase_and_duplicates_match_sql(spark, sf001):
    assert_same(plan.daily_active_users(spark, sf001), plan.DAILY_ACTIVE_USERS_SQL, sf001)
    assert_same(plan.purchase_points_by_country(spark, sf001), plan.PURCHASE_POINTS_BY_COUNTRY_SQL, sf001)
    assert_same(plan.duplicate_event_rows(spark, sf001), plan.DUPLICATE_EVENT_ROWS_SQL, sf001)


def test_rollups_match_sql(spark, sf001):
    assert_same(plan.rollup_state_blocks(spark, sf001), plan.ROLLUP_STATE_BLOCKS_SQL, sf001)
    assert_same(plan.events_rollup_load(spark, sf001), plan.EVENTS_ROLLUP_LOAD_SQL, sf001)


def test_expiry_and_archive_match_sql(spark, sf001):
    assert_same(plan.raw_event_expiry(spark, sf001), plan.RAW_EVENT_EXPIRY_SQL, sf001)
    assert_same(plan.inactive_user_archive(spark, sf001), plan.INACTIVE_USER_ARCHIVE_SQL, sf001)


def test_cohort_retention_edges(spark):
    t = dt.datetime
    rows = [
        # user 1: cohort 06-07, returns on day 1 and day 8
        Row(user_id=1, event_time=t(2025, 6, 7, 10)),
        Row(user_id=1, event_time=t(2025, 6, 8, 0)),
        Row(user_id=1, event_time=t(2025, 6, 15, 0)),
        # user 2: same cohort, returns only on day 8 (too late) and day 0 again
        Row(user_id=2, event_time=t(2025, 6, 7, 23, 59)),
        Row(user_id=2, event_time=t(2025, 6, 7, 23, 59)),
        Row(user_id=2, event_time=t(2025, 6, 15, 12)),
        # user 3: returns exactly on day 7
        Row(user_id=3, event_time=t(2025, 6, 10, 1)),
        Row(user_id=3, event_time=t(2025, 6, 17, 23)),
    ]
    df = spark.createDataFrame(rows, "user_id bigint, event_time timestamp_ntz")
    got = {r.cohort_date: (r.cohort_size, r.returned_users, r.retention_pct) for r in ev.cohort_retention(df).collect()}
    assert got == {dt.date(2025, 6, 7): (2, 1, 50.0), dt.date(2025, 6, 10): (1, 1, 100.0)}


def test_rollup_after_expiry_matches_sql(spark, sf001):
    assert_same(plan.rollup_after_expiry(spark, sf001), plan.ROLLUP_AFTER_EXPIRY_SQL, sf001)


def test_rollup_laws(spark, workdir):
    """Any split of the rows into blocks, in any order, applied any number of times, gives one report."""
    from pyspark.sql import functions as F

    from millrace.operators.rollup import RollupStore

    t = dt.datetime
    rows = [
        (1, "login", 0, t(2026, 1, 1, 1), 10),
        (1, "login", 0, t(2026, 1, 1, 1), 10),
        (1, "purchase", 5, t(2026, 1, 1, 2), 10),
        (2, "purchase", None, t(2026, 1, 1, 3), 11),
        (1, "purchase", 7, t(2026, 1, 1, 4), 11),
        (40000, "purchase", 1, t(2026, 1, 1, 5), 12),
        (-3, "Login", 0, t(2026, 1, 2, 0), 12),
        (2, "login", 0, t(2026, 1, 31, 23, 59), 13),
        (2, "login", 0, t(2026, 2, 1, 0, 0), 13),
    ]
    df = spark.createDataFrame(rows, "user_id bigint, event_type string, points_spent bigint, event_time timestamp_ntz, load_id bigint")
    one = RollupStore(spark, workdir + "/one")
    one.apply(df)
    split = RollupStore(spark, workdir + "/split")
    for block in (13, 11, 10, 12, 11):  # block 11 applied twice
        split.apply(df.filter(F.col("load_id") == block))
    a = sorted(one.report().collect())
    b = sorted(split.report().collect())
    assert a == b
    got = {(r.event_date.isoformat(), r.event_type): (r.unique_users, r.total_spent, r.total_actions) for r in a}
    assert got[("2026-01-01", "purchase")] == (3, 13, 4)
    assert got[("2026-01-01", "login")] == (1, 0, 2)
    assert got[("2026-01-02", "Login")] == (1, 0, 1)


def test_state_lifetime_drops_old_months_and_days(spark, workdir):
    from millrace.operators.rollup import RollupStore, expire_state

    t = dt.datetime
    rows = [(1, "login", 0, t(2025, 9, 30, 23), 1), (1, "login", 0, t(2025, 10, 3, 0), 1),
            (2, "login", 0, t(2025, 10, 4, 0), 2), (3, "purchase", 5, t(2026, 3, 31), 2)]
    df = spark.createDataFrame(rows, "user_id bigint, event_type string, points_spent bigint, event_time timestamp_ntz, load_id bigint")
    store = RollupStore(spark, workdir + "/state")
    store.apply(df)
    # 180 days before 2026-04-01 is 2025-10-03: that day and earlier are past their lifetime.
    live = expire_state(store, dt.datetime(2026, 4, 1), 180, workdir + "/live")
    got = sorted((r.event_date.isoformat(), r.unique_users) for r in live.report().collect())
    assert got == [("2025-10-04", 1), ("2026-03-31", 1)]
    assert store.report().count() == 4  # the source state is untouched


def test_a_block_loaded_in_two_parts_counts_all_its_users(spark, workdir):
    from millrace.operators.rollup import RollupStore

    rows = [(7, user, "login", dt.datetime(2026, 3, 1, user), 1) for user in range(1, 6)]
    schema = "load_id long, user_id long, event_type string, event_time timestamp_ntz, points_spent long"
    one, two = spark.createDataFrame(rows[:2], schema), spark.createDataFrame(rows[2:], schema)
    store = RollupStore(spark, f"{workdir}/state")
    for part in (one, two, one, two.orderBy("user_id", ascending=False)):  # each part twice
        store.apply(part)
    found = store.report().first()
    assert (found.unique_users, found.total_spent, found.total_actions) == (5, 5, 5)


@pytest.fixture()
def stored(spark, workdir):
    """A rollup of three users over two days, from three blocks of which one was applied twice."""
    from millrace.operators.rollup import RollupStore

    rows = [(b, b * 40_000 * d, "login", dt.datetime(2026, 3, d), b) for b in (1, 2, 3) for d in (1, 2)]
    events = spark.createDataFrame(rows, "load_id long, user_id long, event_type string, event_time timestamp_ntz, points_spent long")
    store = RollupStore(spark, f"{workdir}/state")
    for part in (events, events.filter("load_id = 2"), events.filter("load_id = 2")):
        store.apply(part)
    return store


def test_state_files_hold_few_bitmaps(spark, workdir, monkeypatch, request):
    from millrace.operators import rollup

    monkeypatch.setattr(rollup, "STATE_ROWS_PER_FILE", 1)
    store = request.getfixturevalue("stored")
    live = rollup.expire_state(store, dt.datetime(2026, 4, 1), 180, f"{workdir}/live")
    for table in (store, live):
        files = table.state().groupBy("_metadata.file_path").count()
        assert {r["count"] for r in files.collect()} == {1}


def test_report_does_not_compare_bitmaps(stored):
    plan = stored.report()._jdf.queryExecution().optimizedPlan().toString()
    assert "max(users" not in plan
