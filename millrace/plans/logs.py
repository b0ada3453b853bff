"""Jobs over ``sensor_lines`` and ``access_lines``: parsing with rejects, then reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.analytics import logs as lg
from millrace.analytics import visits
from millrace.operators.parsing import parse_access_log, parse_sensor_lines, split_rejects
from millrace.session import new_work_dir
from millrace.sources.tables import read_table


def readings(spark: SparkSession, root: str) -> DataFrame:
    """Accepted sensor readings (unusable lines left out)."""
    good, _ = split_rejects(parse_sensor_lines(read_table(spark, root, "sensor_lines")))
    return good


def requests(spark: SparkSession, root: str) -> DataFrame:
    """Accepted access-log requests (short lines left out)."""
    good, _ = split_rejects(parse_access_log(read_table(spark, root, "access_lines")))
    return good


def sensor_log_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings; unusable lines are written with their raw text and reason."""
    parsed = parse_sensor_lines(read_table(spark, root, "sensor_lines"))
    good, bad = split_rejects(parsed)
    bad.write.parquet(f"{new_work_dir(spark, 'sensor_rejects')}/rejects")
    return good


def sensor_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Sensor lines that cannot be parsed, with the raw text and the reason."""
    _, bad = split_rejects(parse_sensor_lines(read_table(spark, root, "sensor_lines")))
    return bad


def sensor_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Readings per status."""
    return lg.status_counts(readings(spark, root))


def sensor_errors_by_sensor(spark: SparkSession, root: str) -> DataFrame:
    """Readings with status ERROR per sensor."""
    return lg.errors_by_sensor(readings(spark, root))


def sensor_hourly_series(spark: SparkSession, root: str) -> DataFrame:
    """Hourly means per sensor and measure, with gaps of up to a day filled."""
    return lg.hourly_series(readings(spark, root))


def sensor_mean_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Mean of all known temperatures, half-even to 2 places."""
    return lg.mean_temperature(readings(spark, root))


def sensor_error_code_counts(spark: SparkSession, root: str) -> DataFrame:
    """Readings per error code in any status, sorted as text."""
    return lg.error_code_counts(readings(spark, root))


def sensor_over_limits(spark: SparkSession, root: str) -> DataFrame:
    """Readings with pressure above 10.0 and temperature above 26.0."""
    return lg.over_limits(readings(spark, root))


def access_log_parse(spark: SparkSession, root: str) -> DataFrame:
    """Parsed requests; lines with too few fields are written to a rejects table."""
    parsed = parse_access_log(read_table(spark, root, "access_lines"))
    good, bad = split_rejects(parsed)
    bad.write.parquet(f"{new_work_dir(spark, 'access_rejects')}/rejects")
    return good


def access_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Access-log lines with too few fields, with the raw text and the reason."""
    _, bad = split_rejects(parse_access_log(read_table(spark, root, "access_lines")))
    return bad


def traffic_summary(spark: SparkSession, root: str) -> DataFrame:
    """Request count, mean response size and distinct client IPs."""
    return lg.traffic_summary(requests(spark, root))


def status_code_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests per status code."""
    return lg.status_code_counts(requests(spark, root))


def success_rate(spark: SparkSession, root: str) -> DataFrame:
    """Percentage of requests answered with status 200."""
    return lg.success_rate(requests(spark, root))


def top_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """The five most requested paths, query strings included."""
    return lg.top_endpoints(requests(spark, root))


def method_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests per HTTP method."""
    return lg.method_counts(requests(spark, root))


def top_client_ips(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest client IPs with their share of 4xx and 5xx answers."""
    return lg.top_client_ips(requests(spark, root))


def sensor_error_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken runs of errors per sensor, with the time of recovery."""
    return lg.error_episodes(readings(spark, root))


def visitor_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits per client address, split at pauses of more than 30 minutes."""
    good, _ = split_rejects(parse_access_log(read_table(spark, root, "access_lines"), with_time=True))
    return visits.visitor_sessions(good)


_READINGS_SQL = r"""
WITH raw AS (SELECT value, string_split(value, '|') AS p FROM sensor_lines),
f AS (SELECT value, list_transform(p, lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f FROM raw),
typed AS (
  SELECT value, f, TRY_STRPTIME(f[1], '%Y-%m-%d %H:%M:%S') AS ts
  FROM f WHERE regexp_replace(value, '^\s+|\s+$', '', 'g') <> '' AND len(f) = 6),
ok AS (
  SELECT * FROM typed WHERE ts IS NOT NULL AND regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND (f[3] = 'NULL' OR regexp_full_match(f[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
    AND (f[4] = 'NULL' OR regexp_full_match(f[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))),
readings AS (
  SELECT ts, f[2] AS sensor_id,
         CASE WHEN f[3] = 'NULL' THEN NULL ELSE CAST(f[3] AS DOUBLE) END AS temperature,
         CASE WHEN f[4] = 'NULL' THEN NULL ELSE CAST(f[4] AS DOUBLE) END AS pressure,
         f[5] AS status, CASE WHEN f[6] = 'NULL' THEN NULL ELSE f[6] END AS error_code
  FROM ok)
"""

SENSOR_LOG_PARSE_SQL = _READINGS_SQL + "SELECT * FROM readings"
SENSOR_STATUS_COUNTS_SQL = _READINGS_SQL + "SELECT status, COUNT(*) AS readings FROM readings GROUP BY 1"
SENSOR_ERRORS_BY_SENSOR_SQL = _READINGS_SQL + (
    "SELECT sensor_id, COUNT(*) AS errors FROM readings WHERE status = 'ERROR' GROUP BY 1"
)
SENSOR_MEAN_TEMPERATURE_SQL = _READINGS_SQL + (
    "SELECT CAST(round_even(CAST(AVG(temperature) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS mean_temperature FROM readings"
)
SENSOR_ERROR_CODE_COUNTS_SQL = _READINGS_SQL + (
    "SELECT error_code, COUNT(*) AS readings FROM readings WHERE error_code IS NOT NULL GROUP BY 1"
)
SENSOR_OVER_LIMITS_SQL = _READINGS_SQL + (
    "SELECT ts, sensor_id, temperature, pressure FROM readings WHERE pressure > 10.0 AND temperature > 26.0"
)

_REQUESTS_SQL = r"""
WITH t AS (SELECT string_split_regex(regexp_replace(value, '^\s+|\s+$', '', 'g'), '\s+') AS t FROM access_lines),
ok AS (SELECT t FROM t WHERE len(t) >= 10),
r AS (SELECT t[1] AS ip, regexp_replace(t[6] || ' ' || t[7] || ' ' || t[8], '^"+|"+$', '', 'g') AS request,
             t[9] AS status,
             CASE WHEN regexp_full_match(t[10], '[0-9]+') THEN CAST(t[10] AS BIGINT) ELSE 0 END AS size
      FROM ok),
requests AS (
  SELECT ip, request,
         string_split_regex(regexp_replace(request, '^\s+|\s+$', '', 'g'), '\s+')[1] AS method,
         string_split_regex(regexp_replace(request, '^\s+|\s+$', '', 'g'), '\s+')[2] AS endpoint,
         status, size
  FROM r)
"""

ACCESS_LOG_PARSE_SQL = _REQUESTS_SQL + "SELECT ip, request, method, endpoint, status, size FROM requests"
TRAFFIC_SUMMARY_SQL = _REQUESTS_SQL + (
    "SELECT COUNT(*) AS requests, AVG(size) AS mean_size, COUNT(DISTINCT ip) AS distinct_ips FROM requests"
)
STATUS_CODE_COUNTS_SQL = _REQUESTS_SQL + "SELECT status, COUNT(*) AS requests FROM requests GROUP BY 1"
SUCCESS_RATE_SQL = _REQUESTS_SQL + (
    "SELECT COALESCE(100.0 * COUNT(*) FILTER (WHERE status = '200') / NULLIF(COUNT(*), 0), 0) AS success_pct "
    "FROM requests"
)
TOP_ENDPOINTS_SQL = _REQUESTS_SQL + (
    "SELECT endpoint, COUNT(*) AS requests FROM requests WHERE endpoint IS NOT NULL GROUP BY 1 "
    "ORDER BY requests DESC, endpoint LIMIT 5"
)
METHOD_COUNTS_SQL = _REQUESTS_SQL + "SELECT method, COUNT(*) AS requests FROM requests GROUP BY 1"
TOP_CLIENT_IPS_SQL = _REQUESTS_SQL + (
    "SELECT ip, COUNT(*) AS requests, "
    "100.0 * COUNT(*) FILTER (WHERE status LIKE '4%' OR status LIKE '5%') / COUNT(*) AS error_pct "
    "FROM requests GROUP BY 1 ORDER BY requests DESC, ip LIMIT 10"
)

SENSOR_LINE_REJECTS_SQL = r"""
WITH raw AS (SELECT value, string_split(value, '|') AS p FROM sensor_lines),
f AS (SELECT value, list_transform(p, lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f FROM raw),
r AS (
  SELECT value, CASE
      WHEN regexp_replace(value, '^\s+|\s+$', '', 'g') = '' THEN 'blank line'
      WHEN len(f) <> 6 THEN 'field count'
      WHEN TRY_STRPTIME(f[1], '%Y-%m-%d %H:%M:%S') IS NULL
           OR NOT regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN 'bad ts'
      WHEN (f[3] <> 'NULL' AND NOT regexp_full_match(f[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
        OR (f[4] <> 'NULL' AND NOT regexp_full_match(f[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
        THEN 'bad number'
    END AS reason
  FROM f)
SELECT value, reason FROM r WHERE reason IS NOT NULL
"""

ACCESS_LINE_REJECTS_SQL = r"""
SELECT value, 'too few fields' AS reason FROM access_lines
WHERE len(list_filter(string_split_regex(value, '\s+'), lambda t: t <> '')) < 10
"""

SENSOR_ERROR_EPISODES_SQL = _READINGS_SQL + """
, t AS (SELECT sensor_id, ts, COUNT(*) FILTER (status = 'ERROR') AS n, MAX(temperature) FILTER (status = 'ERROR') AS high
        FROM readings GROUP BY 1, 2),
r AS (SELECT *, COUNT(*) FILTER (n = 0) OVER (PARTITION BY sensor_id ORDER BY ts) AS ok,
             lead(ts) OVER (PARTITION BY sensor_id ORDER BY ts) AS next_ts FROM t)
SELECT sensor_id, MIN(ts) AS start_time, MAX(ts) AS end_time, CAST(SUM(n) AS BIGINT) AS error_readings,
       MAX(high) AS max_temperature, arg_max(struct_pack(x := next_ts), ts).x AS recovered_at
FROM r WHERE n > 0 GROUP BY sensor_id, ok
"""

SENSOR_HOURLY_SERIES_SQL = _READINGS_SQL + """
, measured AS (SELECT sensor_id, 'temperature' AS measure, ts, temperature AS value FROM readings
        UNION ALL SELECT sensor_id, 'pressure', ts, pressure FROM readings),
hours AS (SELECT sensor_id, measure, date_trunc('hour', ts) AS hour, AVG(value) AS value, COUNT(*) AS readings
      FROM measured WHERE value IS NOT NULL GROUP BY 1, 2, 3),
spaced AS (SELECT *, lead(hour) OVER w AS next_hour, lead(value) OVER w AS next_value
      FROM hours WINDOW w AS (PARTITION BY sensor_id, measure ORDER BY hour)),
gaps AS (SELECT *, unnest(generate_series(hour + INTERVAL 1 HOUR, next_hour - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS filled
      FROM spaced WHERE next_hour - hour <= INTERVAL 24 HOUR)
SELECT sensor_id, measure, hour, value, readings FROM hours
UNION ALL
SELECT sensor_id, measure, filled, value + (next_value - value) * (epoch(filled) - epoch(hour)) / (epoch(next_hour) - epoch(hour)), 0 FROM gaps
"""

VISITOR_SESSIONS_SQL = r"""
WITH t AS (SELECT string_split_regex(regexp_replace(value, '^\s+|\s+$', '', 'g'), '\s+') AS t FROM access_lines),
r AS (
  SELECT t[1] AS ip, regexp_replace(t[6] || ' ' || t[7] || ' ' || t[8], '^"+|"+$', '', 'g') AS request, t[9] AS status,
         CASE WHEN regexp_full_match(t[10], '[0-9]+') THEN CAST(t[10] AS BIGINT) ELSE 0 END AS size,
         TRY_STRPTIME(t[4], '[%d/%b/%Y:%H:%M:%S') - CAST(t[5][1] || '1' AS INTEGER)
           * (TRY_CAST(t[5][2:3] AS INTEGER) * INTERVAL 1 HOUR + TRY_CAST(t[5][4:5] AS INTEGER) * INTERVAL 1 MINUTE) AS ts
  FROM t WHERE len(t) >= 10 AND regexp_full_match(t[5], '[+-][0-9]{4}\]')),
q AS (SELECT ip, status, size, ts,
             string_split_regex(regexp_replace(request, '^\s+|\s+$', '', 'g'), '\s+')[2] AS endpoint FROM r WHERE ts IS NOT NULL),
b AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY ip ORDER BY ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new FROM q),
v AS (SELECT *, SUM(new) OVER (PARTITION BY ip ORDER BY ts, new DESC ROWS UNBOUNDED PRECEDING) AS visit FROM b),
s AS (SELECT *, MIN(ts) OVER (PARTITION BY ip, visit) AS start FROM v)
SELECT ip, start AS session_start, MAX(ts) AS session_end, COUNT(*) AS requests,
       MIN(endpoint) FILTER (ts = start) AS first_endpoint, COUNT(DISTINCT endpoint) AS endpoints,
       CAST(SUM(size) AS BIGINT) AS bytes_sent, COUNT(*) FILTER (status LIKE '4%' OR status LIKE '5%') AS errors
FROM s GROUP BY ip, visit, start
"""
