"""Jobs over the ``import_messages`` topic export: marker-closed loads, ledger, freshness."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from millrace.session import new_work_dir
from millrace.sources.topics import read_topic
from millrace.streaming import imports as im

TOPIC_FILES = "import_messages.parquet"
# Load time stamped on ledger rows.
AS_OF = _dt.datetime(2026, 4, 1)
# Tables expected to be imported every day of the checked month.
EXPECTED_TABLES = ["shop.orders", "shop.refunds", "shop.payments", "shop.shipments", "shop.returns"]
FIRST_DAY = _dt.date(2026, 3, 1)
LAST_DAY = _dt.date(2026, 3, 31)


def decoded(spark: SparkSession, root: str) -> DataFrame:
    """Decoded messages, staged once as a columnar table below the shared folder.

    Marker assignment reads the messages in several branches (rows, marker chunks,
    open chunks, marker table); staging parses each JSON message once and lets every
    branch scan only the columns it needs.
    """
    staging = f"{new_work_dir(spark, 'import_staging')}/decoded"
    im.decode_imports(read_topic(spark, root, file_glob=TOPIC_FILES)).write.parquet(staging)
    return spark.read.parquet(staging)


def ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger of all markers in the topic: declared and received record counts."""
    return im.import_ledger(decoded(spark, root), AS_OF)


def marked_import_load(spark: SparkSession, root: str) -> DataFrame:
    """Stream the topic through the marker-closed loader; return the ledger it wrote."""
    base = new_work_dir(spark, "imports")
    query = im.run_marked_import_load(spark, root, base, AS_OF, file_glob=TOPIC_FILES)
    query.awaitTermination()
    return spark.read.parquet(f"{base}/ledger").drop("batch_id")


def imported_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of closed imports with their table name."""
    return im.closed_records(decoded(spark, root)).select("id", "product", "amount", "region", "table_name")


def open_import_records(spark: SparkSession, root: str) -> DataFrame:
    """Records still waiting for their ``import_end`` marker (not loaded yet)."""
    assigned = im.assign_to_markers(decoded(spark, root))
    return assigned.filter(assigned["marker_offset"].isNull()).select("partition", "offset", "id", "product", "amount", "region")


def import_freshness_check(spark: SparkSession, root: str) -> DataFrame:
    """Expected table-days with no completed import."""
    return im.freshness_alerts(spark, ledger(spark, root), EXPECTED_TABLES, FIRST_DAY, LAST_DAY)


def import_count_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Completed imports whose declared count differs from what arrived."""
    return im.count_mismatches(ledger(spark, root))


_IMPORTS_SQL = """
WITH m AS (SELECT "partition", "offset", decode(value) AS s FROM import_messages),
j AS (SELECT "partition", "offset", s::JSON AS j FROM m WHERE s IS NOT NULL AND json_valid(s)),
k AS (SELECT "partition", "offset", j,
             CASE WHEN j->>'type' = 'import_end' THEN 'marker'
                  WHEN TRY_CAST(j->>'id' AS BIGINT) IS NOT NULL THEN 'record' END AS kind
      FROM j WHERE json_type(j) = 'OBJECT'),
mk AS (SELECT "partition" AS marker_partition, "offset" AS marker_offset, j->>'table' AS table_name,
              TRY_CAST(j->>'import_date' AS DATE) AS last_import_date,
              CAST(j->>'row_count' AS BIGINT) AS declared_rows
       FROM k WHERE kind = 'marker'),
rec AS (
  SELECT r."partition", r."offset", CAST(r.j->>'id' AS BIGINT) AS id, r.j->>'product' AS product,
         CAST(r.j->>'amount' AS DOUBLE) AS amount, r.j->>'region' AS region,
         (SELECT MIN(marker_offset) FROM mk WHERE mk.marker_partition = r."partition"
                                            AND mk.marker_offset > r."offset") AS marker_offset
  FROM k r WHERE kind = 'record'),
closed AS (SELECT rec.*, mk.table_name FROM rec JOIN mk
           ON mk.marker_partition = rec."partition" AND mk.marker_offset = rec.marker_offset),
ledger AS (
  SELECT mk.*, CAST(COALESCE(c.n, 0) AS BIGINT) AS loaded_rows, TIMESTAMP '2026-04-01 00:00:00' AS load_timestamp
  FROM mk LEFT JOIN (SELECT "partition", marker_offset, COUNT(*) AS n FROM closed GROUP BY 1, 2) c
       ON c."partition" = mk.marker_partition AND c.marker_offset = mk.marker_offset)
"""

MARKED_IMPORT_LOAD_SQL = _IMPORTS_SQL + """
SELECT marker_partition, marker_offset, table_name, last_import_date, declared_rows, loaded_rows, load_timestamp
FROM ledger
"""

IMPORTED_RECORDS_SQL = _IMPORTS_SQL + """
SELECT id, product, amount, region, table_name FROM closed
"""

IMPORT_FRESHNESS_CHECK_SQL = _IMPORTS_SQL + """
, expected AS (
  SELECT t.table_name, CAST(d AS DATE) AS day
  FROM (VALUES ('shop.orders'), ('shop.refunds'), ('shop.payments'), ('shop.shipments'), ('shop.returns')) t(table_name),
       generate_series(DATE '2026-03-01', DATE '2026-03-31', INTERVAL 1 DAY) g(d))
SELECT e.table_name, e.day FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM mk WHERE mk.table_name = e.table_name AND mk.last_import_date = e.day)
"""

IMPORT_COUNT_MISMATCH_SQL = _IMPORTS_SQL + """
SELECT marker_partition, marker_offset, table_name, last_import_date, declared_rows, loaded_rows,
       loaded_rows - declared_rows AS difference
FROM ledger WHERE declared_rows IS DISTINCT FROM loaded_rows
"""

OPEN_IMPORT_RECORDS_SQL = _IMPORTS_SQL + """
SELECT "partition", "offset", id, product, amount, region FROM rec WHERE marker_offset IS NULL
"""
