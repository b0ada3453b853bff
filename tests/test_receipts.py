"""Receipt decoding and reports against DuckDB statements of their results; the stream against the batch."""

import pytest

from millrace.plans import receipts as plan
from tests.oracle import assert_same

CASES = [
    ("receipt_lines", plan.RECEIPT_LINES_SQL),
    ("store_revenue_top5", plan.STORE_REVENUE_TOP5_SQL),
    ("popular_items_top10", plan.POPULAR_ITEMS_TOP10_SQL),
    ("large_receipts", plan.LARGE_RECEIPTS_SQL),
    ("receipt_quarantine", plan.RECEIPT_QUARANTINE_SQL),
    ("late_receipts", plan.LATE_RECEIPTS_SQL),
    ("cashier_hourly_sales", plan.CASHIER_HOURLY_SALES_SQL),
    ("receipt_stream_reports", plan.RECEIPT_STREAM_REPORTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert assert_same(getattr(plan, name)(spark, sf001), sql, sf001) > 0
