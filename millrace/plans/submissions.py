"""Jobs over ``submission_forms``: validation of sign-up posts and the stored rows."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import quality as q
from millrace.session import new_work_dir
from millrace.sources.tables import read_table

# Validation clock: birth dates after this day are in the future.
AS_OF = _dt.date(2026, 4, 1)


def checked(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct submission typed and given its first failing rule (NULL when accepted)."""
    return q.intake(read_table(spark, root, "submission_forms"), AS_OF)


def submission_intake(spark: SparkSession, root: str) -> DataFrame:
    """Validate posts in arrival order; store accepted rows and quarantine the rest.

    Accepted rows get a stable id derived from the request id and their arrival time as
    submission time; rejected rows are written with their reason.  Returns one decision
    per request.
    """
    result = checked(spark, root)
    base = new_work_dir(spark, "submissions")
    decisions_path = f"{base}/decisions"
    q.intake_decisions(result).write.parquet(decisions_path)
    decisions = spark.read.parquet(decisions_path)
    stored = q.accepted_rows(result).withColumn("id", q.submission_id("request_id"))
    stored.write.parquet(f"{base}/site_submissions")
    rejected = read_table(spark, root, "submission_forms").dropDuplicates(["request_id"]).join(
        decisions.filter(~F.col("accepted")).select("request_id", "reason"), "request_id"
    )
    rejected.write.parquet(f"{base}/rejected")
    return decisions


def accepted_submissions(spark: SparkSession, root: str) -> DataFrame:
    """The typed rows that intake stores."""
    return q.accepted_rows(checked(spark, root))


_CHECKED_SQL = r"""
WITH f AS (SELECT * FROM submission_forms QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1),
t AS (
  SELECT *, regexp_replace(full_name, '^\s+|\s+$', '', 'g') AS n, regexp_replace(email, '^\s+|\s+$', '', 'g') AS e,
         CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(birth_date AS DATE) END AS b,
         CASE WHEN regexp_full_match(regexp_replace(balance, '^\s+|\s+$', '', 'g'),
                                     '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(regexp_replace(balance, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS bal
  FROM f),
v AS (
  SELECT *, CASE
      WHEN n IS NULL OR n = '' THEN 'blank name'
      WHEN b IS NULL THEN 'bad birth date'
      WHEN b > DATE '2026-04-01' THEN 'future birth date'
      WHEN bal IS NULL OR NOT isfinite(bal) THEN 'bad balance'
      WHEN bal < 0 THEN 'negative balance'
      WHEN e IS NULL OR NOT regexp_full_match(e, '[^@]+@[^@]+\.[^@]+') THEN 'bad email'
      WHEN country IS NULL OR country NOT IN ('USA', 'Germany', 'Russia', 'India') THEN 'bad country'
    END AS r0
  FROM t),
w AS (
  SELECT *, CASE WHEN r0 IS NOT NULL THEN r0
                 WHEN row_number() OVER (PARTITION BY e, r0 IS NULL ORDER BY received_at, request_id) = 1 THEN NULL
                 ELSE 'duplicate email' END AS reason
  FROM v)
"""

SUBMISSION_INTAKE_SQL = _CHECKED_SQL + """
SELECT request_id, reason IS NULL AS accepted, reason FROM w
"""

ACCEPTED_SUBMISSIONS_SQL = _CHECKED_SQL + """
SELECT request_id, n AS full_name, b AS birth_date, bal AS balance, e AS email, country, received_at AS submitted_at
FROM w WHERE reason IS NULL
"""
