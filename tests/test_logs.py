"""Sensor and access-log jobs against DuckDB statements of their results, plus parser edge cases."""

import pytest

from millrace.operators.parsing import parse_access_log, parse_sensor_lines
from millrace.plans import logs as plan
from tests.oracle import assert_same

NAMES = [
    "sensor_log_parse", "sensor_status_counts", "sensor_errors_by_sensor", "sensor_mean_temperature",
    "sensor_error_code_counts", "sensor_over_limits", "access_log_parse", "traffic_summary",
    "status_code_counts", "success_rate", "top_endpoints", "method_counts", "top_client_ips",
    "sensor_line_rejects", "access_line_rejects",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf001, name):
    assert assert_same(getattr(plan, name)(spark, sf001), getattr(plan, name.upper() + "_SQL"), sf001) > 0


def test_sensor_parser_edges(spark):
    lines = [
        "2026-01-10 08:00:05|S101|25.3|10.1|OK|NULL",
        "2026-01-10 08:00:06 | S102 | NULL | 10.0 | WARNING | E01  ",
        "2026-01-10 08:00:07|S103|25,4|10.1|OK|NULL",
        "2026-01-10 08:00:08|S103|n/a|10.1|OK|NULL",
        "2026-01-10 08:00:09|S103||10.1|OK|NULL",
        "2026-01-10 08:00|S103|1|1|OK|NULL",
        "S103|1|1|OK|NULL",
        "   ",
    ]
    parsed = parse_sensor_lines(spark.createDataFrame([(v,) for v in lines], "value string"))
    rows = parsed.collect()
    assert [r.reason for r in rows] == [
        None, None, "bad number", "bad number", "bad number", "bad ts", "field count", "blank line",
    ]
    assert [(r.sensor_id, r.temperature, r.pressure, r.status, r.error_code) for r in rows[:2]] == [
        ("S101", 25.3, 10.1, "OK", None),
        ("S102", None, 10.0, "WARNING", "E01"),
    ]


def test_access_parser_shifts_on_dash_request(spark):
    lines = [
        '10.0.0.1 - - [14/Jan/2026:21:39:50 +0000] "GET /a?q=1 HTTP/1.1" 200 68 "-" "curl/8.1"',
        '10.0.0.2 - - [14/Jan/2026:21:39:51 +0000] "-" 400 - "-" "curl/8.1"',
        '10.0.0.3 - - [14/Jan/2026:21:39:52 +0000] "GET /b HTTP/1.1" 200 -',
        "truncated line",
    ]
    parsed = parse_access_log(spark.createDataFrame([(v,) for v in lines], "value string"))
    got = [(r.ip, r.request, r.method, r.endpoint, r.status, r.size, r.reason) for r in parsed.collect()]
    assert got[0] == ("10.0.0.1", "GET /a?q=1 HTTP/1.1", "GET", "/a?q=1", "200", 68, None)
    assert got[1] == ("10.0.0.2", '-" 400 -', '-"', "400", '"-"', 0, None)
    assert got[2] == ("10.0.0.3", "GET /b HTTP/1.1", "GET", "/b", "200", 0, None)
    assert got[3][-1] == "too few fields"
