"""Jobs over the ``receipt_messages`` topic export: line items, windowed reports, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.analytics import baskets
from millrace.session import new_work_dir
from millrace.sources.sinks import staged
from millrace.sources.topics import read_topic
from millrace.streaming import receipts as rc


TOPIC_FILES = "receipt_messages.parquet"


def decoded(spark: SparkSession, root: str) -> DataFrame:
    """Every topic message decoded, with the reason it is unusable (NULL if usable)."""
    return rc.decode_receipts(read_topic(spark, root, file_glob=TOPIC_FILES))


def receipt_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per purchased item of each distinct receipt."""
    return rc.receipt_lines(rc.unique_receipts(decoded(spark, root)))


def store_revenue_top5(spark: SparkSession, root: str) -> DataFrame:
    """The five highest-revenue store names of each 10-second window."""
    lines = receipt_lines(spark, root)
    return rc.top_stores(rc.store_revenue(lines), k=5)


def popular_items_top10(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent items (by lines) of each 10-second window."""
    return rc.top_items(rc.item_line_counts(receipt_lines(spark, root)), k=10)


def large_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct receipts whose total exceeds 500."""
    return rc.large_receipts(rc.unique_receipts(decoded(spark, root)))


def receipt_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Messages that cannot be used, with the reason."""
    return rc.quarantine(decoded(spark, root))


def late_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Receipts arriving more than 10 seconds after their own time."""
    return rc.late_receipts(decoded(spark, root), allowed_seconds=10.0)


def cashier_hourly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Receipts and revenue per store, cashier and hour."""
    return rc.cashier_hourly(rc.unique_receipts(decoded(spark, root), with_items=False))


def receipt_stream_reports(spark: SparkSession, root: str) -> DataFrame:
    """Drain the topic through the continuous reporting job, then read its revenue table.

    Runs the streaming queries with an available-now trigger into a fresh folder below
    the shared folder; the returned report adds up the per-batch partials.
    """
    sinks = rc.ReceiptSinks(new_work_dir(spark, "receipts"))
    for query in rc.run_receipt_reports(spark, root, sinks, available_now=True, file_glob=TOPIC_FILES):
        query.awaitTermination()
    return rc.revenue_report(spark, sinks).select("window_start", "window_end", "store_name", "store_revenue")


def items_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of items on the same receipt, with how much more often than chance they meet."""
    rows = staged(baskets.baskets(rc.unique_receipts(decoded(spark, root))), "baskets")
    return baskets.bought_together(rows)


# DuckDB statements (over the raw tables) of what each job returns.

_DECODED_SQL = """
WITH m AS (SELECT "partition", "offset", "timestamp" AS broker_time, decode(value) AS s FROM receipt_messages),
j AS (SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) THEN s::JSON END AS j FROM m),
d AS (
  SELECT "partition", "offset", broker_time, s, j,
         j->>'check_id' AS check_id,
         CAST(j->>'store_id' AS INTEGER) AS store_id, j->>'store_name' AS store_name,
         CAST(j->>'cashier_id' AS INTEGER) AS cashier_id,
         TRY_CAST(j->>'timestamp' AS TIMESTAMP) AS ts,
         j->'items' AS items
  FROM j),
r AS (
  SELECT *, CASE WHEN s IS NULL THEN 'null value'
                 WHEN j IS NULL OR json_type(j) <> 'OBJECT' OR check_id IS NULL OR ts IS NULL THEN 'bad json'
                 WHEN items IS NULL OR json_type(items) <> 'ARRAY' OR json_array_length(items) = 0 THEN 'no items'
            END AS reason
  FROM d),
u AS (SELECT * FROM r WHERE reason IS NULL QUALIFY row_number() OVER (PARTITION BY check_id ORDER BY "partition", "offset") = 1),
lines AS (
  SELECT u.check_id, u.store_id, u.store_name, u.ts,
         e.value->>'item_id' AS item_id, e.value->>'category' AS category, e.value->>'item_name' AS item_name,
         CAST(e.value->>'price' AS DOUBLE) AS price, CAST(e.value->>'quantity' AS INTEGER) AS quantity
  FROM u, json_each(u.items) e)
"""

RECEIPT_LINES_SQL = _DECODED_SQL + """
SELECT check_id, store_id, store_name, ts, item_id, category, item_name, price, quantity,
       price * quantity AS item_total FROM lines
"""

_REVENUE_SQL = """
, rev AS (
  SELECT time_bucket(INTERVAL 10 SECOND, ts) AS window_start, store_name, SUM(price * quantity) AS store_revenue
  FROM lines WHERE price IS NOT NULL AND quantity IS NOT NULL GROUP BY 1, 2)
"""

RECEIPT_STREAM_REPORTS_SQL = _DECODED_SQL + _REVENUE_SQL + """
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, store_name, store_revenue FROM rev
"""

STORE_REVENUE_TOP5_SQL = _DECODED_SQL + _REVENUE_SQL + """
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, store_name, store_revenue,
       CAST(rank AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY store_revenue DESC, store_name) AS rank FROM rev)
WHERE rank <= 5
"""

POPULAR_ITEMS_TOP10_SQL = _DECODED_SQL + """
, c AS (SELECT time_bucket(INTERVAL 10 SECOND, ts) AS window_start, category, item_name, COUNT(*) AS line_count
        FROM lines GROUP BY 1, 2, 3)
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, category, item_name, line_count,
       CAST(rank AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY window_start
        ORDER BY line_count DESC, category ASC NULLS FIRST, item_name ASC NULLS FIRST) AS rank FROM c)
WHERE rank <= 10
"""

LARGE_RECEIPTS_SQL = _DECODED_SQL + """
SELECT check_id, ANY_VALUE(store_name) AS store_name, ANY_VALUE(ts) AS ts, SUM(price * quantity) AS check_total
FROM lines GROUP BY check_id HAVING SUM(price * quantity) > 500
"""

RECEIPT_QUARANTINE_SQL = _DECODED_SQL + """
SELECT "partition", "offset", reason FROM r WHERE reason IS NOT NULL
"""

LATE_RECEIPTS_SQL = _DECODED_SQL + """
SELECT check_id, MIN(ts) AS ts, MIN(broker_time) AS broker_time,
       epoch_us(MIN(broker_time) - MIN(ts)) / 1e6 AS delay_seconds
FROM r WHERE reason IS NULL GROUP BY check_id
HAVING epoch_us(MIN(broker_time) - MIN(ts)) / 1e6 > 10
"""

CASHIER_HOURLY_SALES_SQL = _DECODED_SQL + """
, ok AS (SELECT * FROM r WHERE reason IS NULL OR reason = 'no items'
         QUALIFY row_number() OVER (PARTITION BY check_id ORDER BY "partition", "offset") = 1),
per AS (
  SELECT ok.check_id, ok.store_id, ok.cashier_id, date_trunc('hour', ok.ts) AS hour,
         COALESCE((SELECT SUM(CAST(e.value->>'price' AS DOUBLE) * CAST(e.value->>'quantity' AS INTEGER))
                   FROM json_each(ok.items) e), 0) AS revenue
  FROM ok)
SELECT store_id, cashier_id, hour, COUNT(*) AS receipts, SUM(revenue) AS revenue FROM per GROUP BY 1, 2, 3
"""

ITEMS_BOUGHT_TOGETHER_SQL = _DECODED_SQL + """
, i AS (SELECT DISTINCT check_id, item_name AS item FROM lines WHERE item_name IS NOT NULL),
c AS (SELECT item, COUNT(*) AS n FROM i GROUP BY item),
p AS (SELECT x.item AS item_a, y.item AS item_b, COUNT(*) AS receipts
      FROM i x JOIN i y ON x.check_id = y.check_id AND x.item < y.item GROUP BY 1, 2)
SELECT item_a, item_b, receipts, a.n AS receipts_a, b.n AS receipts_b,
       receipts * (SELECT COUNT(DISTINCT check_id) FROM i) / CAST(a.n * b.n AS DOUBLE) AS lift
FROM p JOIN c a ON a.item = item_a JOIN c b ON b.item = item_b
"""
