"""Windows closed by the watermark, over restarts and a replayed batch; all receipts are made up for the test."""

import datetime as dt
import json

from millrace.sources.topics import TOPIC_SCHEMA
from millrace.streaming.closed_windows import ClosedWindows, close_windows, run_closed_windows
from millrace.streaming.receipts import decodable, decode_receipts


def _messages(spark, rows, first=0):
    """Topic rows from ``(check, seconds after nine, price)``."""
    start = dt.datetime(2026, 3, 2, 9)
    out = []
    for i, (check, seconds, price) in enumerate(rows, first):
        items = [{"item_name": "n", "price": price, "quantity": 1}] if price else []
        body = {"store_name": "S", "check_id": check, "timestamp": (start + dt.timedelta(seconds=seconds)).isoformat(), "items": items}
        out.append((0, i, start, json.dumps(body).encode()))
    return spark.createDataFrame(out, TOPIC_SCHEMA)


BATCHES = [
    [("a", 1, 10.0), ("b", 15, 5.0), ("c", 22, 1.0)],  # the watermark comes to 12: closes [0, 10)
    [("d", 9, 3.0), ("b", 15, 5.0), ("e", 12, 4.0), ("f", 30, None)],  # d is late, b a copy; 20: closes [10, 20)
    [("g", 60, 2.0), ("h", 19, 7.0)],  # h is late; 50: closes [20, 30)
]
CLOSED = {0: 10.0, 10: 9.0, 20: 1.0}


def _seconds(row):
    return row.window_start.minute * 60 + row.window_start.second


def _check(tables):
    closed = tables.revenue().collect()
    assert sorted((_seconds(r), r.store_revenue) for r in closed) == sorted(CLOSED.items())
    assert sorted((r.check_id, _seconds(r), r.store_revenue) for r in tables.late().collect()) == [("d", 0, 3.0), ("h", 10, 7.0)]


def test_restarts_lose_and_repeat_no_window(spark, workdir):
    tables, first = ClosedWindows(spark, f"{workdir}/tables"), 0
    assert tables.revenue().count() == tables.late().count() == 0
    for rows in BATCHES:
        _messages(spark, rows, first).coalesce(1).write.mode("append").parquet(f"{workdir}/topic")
        first += len(rows)
        run_closed_windows(spark, f"{workdir}/topic", tables).awaitTermination()
    run_closed_windows(spark, f"{workdir}/topic", tables).awaitTermination()  # nothing new
    _check(tables)


def test_a_replayed_batch_changes_nothing(spark, workdir):
    tables = ClosedWindows(spark, workdir)
    batches = [decodable(decode_receipts(_messages(spark, rows))).filter(f"NOT (check_id = 'b' AND {n} = 1)") for n, rows in enumerate(BATCHES)]
    for number in (0, 1, 1, 2, 2):
        close_windows(tables, batches[number], number, dt.timedelta(seconds=10), 10)
    _check(tables)
