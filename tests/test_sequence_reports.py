"""Visits, error episodes, weekly growth and shared baskets: rows worked out by hand, and SQL on the tables."""

import datetime as dt

import pytest

from millrace.analytics.baskets import baskets, bought_together
from millrace.analytics.events import weekly_growth
from millrace.analytics.logs import error_episodes, hourly_series
from millrace.analytics.visits import visitor_sessions
from millrace.operators.parsing import parse_access_log
from millrace.plans import events, logs, receipts
from tests.oracle import assert_same

CASES = [
    (logs.visitor_sessions, logs.VISITOR_SESSIONS_SQL),
    (logs.sensor_error_episodes, logs.SENSOR_ERROR_EPISODES_SQL),
    (logs.sensor_hourly_series, logs.SENSOR_HOURLY_SERIES_SQL),
    (events.weekly_user_growth, events.WEEKLY_USER_GROWTH_SQL),
    (receipts.items_bought_together, receipts.ITEMS_BOUGHT_TOGETHER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert assert_same(job(spark, folder), sql, folder) > 0


def _at(hour, minute=0, second=0, day=10):
    return dt.datetime(2026, 1, day, hour, minute, second)


def _line(ip, time, path, status, size, offset="+0000"):
    return f'{ip} - - [{time} {offset}] "GET {path} HTTP/1.1" {status} {size} "-" "test"'


def test_visits(spark):
    lines = [
        _line("1.1.1.1", "10/Jan/2026:10:30:00", "/c", 404, 5),
        _line("1.1.1.1", "10/Jan/2026:10:00:00", "/b?x=1", 200, 10),
        _line("1.1.1.1", "10/Jan/2026:12:00:00", "/a", 503, "-", "+0200"),  # 10:00 in UTC
        _line("1.1.1.1", "10/Jan/2026:11:00:01", "/a", 200, 1),  # a second too late for the visit
        _line("1.1.1.1", "10/Jan/2026:11:00:01", "/a", 200, 1),
        _line("1.1.1.1", "10/Xyz/2026:11:00:01", "/a", 200, 1),
        '2.2.2.2 - - [11/Jan/2026:00:10:00 +0000] "-" 400 7 "-" "test" more',
        _line("2.2.2.2", "10/Jan/2026:23:50:00", "/a", 200, 1),
    ]
    parsed = parse_access_log(spark.createDataFrame([(x,) for x in lines], "value string"), with_time=True)
    found = sorted(tuple(r) for r in visitor_sessions(parsed.filter("reason IS NULL")).collect())
    assert found == [
        ("1.1.1.1", _at(10), _at(10, 30), 3, "/a", 3, 15, 2),
        ("1.1.1.1", _at(11, 0, 1), _at(11, 0, 1), 2, "/a", 1, 2, 0),
        ("2.2.2.2", _at(23, 50), _at(0, 10, day=11), 2, "/a", 2, 1, 0),
    ]


def test_episodes_cross_days_and_gaps(spark):
    rows = [
        (_at(1), "S", 20.0, "ERROR"), (_at(1), "S", 30.0, "OK"), (_at(1), "S", None, "ERROR"),
        (_at(5, day=12), "S", 25.0, "ERROR"), (_at(6, day=12), "S", 99.0, "OK"), (_at(7, day=12), "S", 1.0, "OK"),
        (_at(8, day=13), "S", None, "ERROR"), (_at(2), "T", 5.0, "error"),
    ]
    readings = spark.createDataFrame(rows, "ts timestamp_ntz, sensor_id string, temperature double, status string")
    assert sorted(tuple(r) for r in error_episodes(readings).collect()) == [
        ("S", _at(1), _at(5, day=12), 3, 25.0, _at(6, day=12)),
        ("S", _at(8, day=13), _at(8, day=13), 1, None, None),
    ]


def test_weeks_without_events_are_listed(spark):
    def day(n):
        return dt.datetime(2026, 1, 5) + dt.timedelta(days=n)  # a Monday

    rows = [(1, day(0)), (1, day(6)), (2, day(0)), (2, day(7)), (3, day(7)), (1, day(29)), (4, day(28))]
    found = weekly_growth(spark.createDataFrame(rows, "user_id long, event_time timestamp_ntz"))
    assert sorted(tuple(r)[1:] for r in found.collect()) == sorted(
        [(2, 2, 0, 0, 0), (2, 1, 1, 0, 1), (0, 0, 0, 0, 2), (0, 0, 0, 0, 0), (2, 1, 0, 1, 0)]
    )
    assert weekly_growth(spark.createDataFrame([], "user_id long, event_time timestamp_ntz")).count() == 0


def test_pairs_of_a_receipt(spark):
    items = [["tea", "milk", "tea", None], ["milk", "tea"], ["milk"], [None], ["Tea", "milk"]]
    rows = [(str(i), [(n,) for n in names]) for i, names in enumerate(items)]
    found = bought_together(baskets(spark.createDataFrame(rows, "check_id string, items array<struct<item_name: string>>")))
    assert sorted(tuple(r) for r in found.collect()) == [("Tea", "milk", 1, 1, 4, 1.0), ("milk", "tea", 2, 4, 2, 1.0)]


def test_hourly_series_fills_gaps_of_a_day_at_most(spark):
    rows = [
        ("a", _at(1, 5), 10.0, None), ("a", _at(1, 59), 20.0, None), ("a", _at(2), None, 7.0),
        ("a", _at(4), 30.0, None), ("a", _at(4, day=11), 0.0, None), ("a", _at(5, day=12), 5.0, None), ("b", _at(3), None, None),
    ]
    found = hourly_series(spark.createDataFrame(rows, "sensor_id string, ts timestamp_ntz, temperature double, pressure double"))
    got = {(r.measure, r.hour): (round(r.value, 9), r.readings) for r in found.collect()}
    assert len(got) == found.count() == 30  # 1 to 4 o'clock, the day to 4 o'clock, one hour after a longer gap, one pressure
    assert got["temperature", _at(1)] == (15, 2) and got["temperature", _at(2)] == (20, 0) and got["temperature", _at(3)] == (25, 0)
    assert got["temperature", _at(16)] == (15, 0) and got["temperature", _at(5, day=12)] == (5, 1)
    assert got["pressure", _at(2)] == (7, 1) and ("temperature", _at(5, day=11)) not in got
