"""Messages with quoted or fractional numbers, and blank ones; all messages are made up for the test."""

from millrace.streaming.cdc import decode_changes
from millrace.streaming.imports import assign_to_markers, decode_imports
from millrace.streaming.receipts import decode_receipts


def _topic(spark, values):
    rows = [(0, i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "partition int, offset long, v string").selectExpr(
        "partition", "offset", "timestamp_ntz'2026-03-02 10:00:20' AS timestamp", "CAST(v AS BINARY) AS value"
    )


def test_receipt_with_mistyped_fields_is_kept(spark):
    item = '{"item_id": "i", "category": "c", "item_name": "n", "price": "5.0", "quantity": 2.0}'
    value = f'{{"store_id": "1", "check_id": "a", "timestamp": "2026-03-02T10:00:00", "items": [{item}]}}'
    row = decode_receipts(_topic(spark, [value])).first()
    assert row.reason is None and row.store_id == 1
    assert (row["items"][0].price, row["items"][0].quantity) == (5.0, 2)


def test_quoted_marker_closes_quoted_record(spark):
    values = [
        '{"id": "7", "product": "p", "amount": "1.5"}',
        '{"type": "import_end", "table": "shop.orders", "import_date": "2026-03-01", "row_count": "1"}',
        '{"id": 8}',
    ]
    found = assign_to_markers(decode_imports(_topic(spark, values))).orderBy("offset").collect()
    assert [(r.id, r.amount, r.marker_offset) for r in found] == [(7, 1.5, 1), (8, None, None)]


def test_blank_change_is_skipped(spark):
    assert [r.op for r in decode_changes(_topic(spark, ["", "  ", '{"op": "c"}'])).collect()] == ["c"]


def test_changes_with_mistyped_numbers_are_kept(spark):
    values = [f'{{"op": "u", "ts_ms": {t}, "source": {{"lsn": {t}}}, "after": {{"id": 1}}}}' for t in ("5", '"5"', "5.0", '"5.0"')]
    found = decode_changes(_topic(spark, [*values, '{"op": "u", "ts_ms": 5, "source": "none", "after": "text"}'])).collect()
    assert [(r.op, r.ts_ms, r.lsn) for r in found] == [("u", 5, 5)] * 4 + [("u", 5, None)]
    assert found[-1].after is None


def test_receipts_with_malformed_items(spark):
    good = '{"item_id": "i", "item_name": "n", "price": 2.5, "quantity": 2}'
    items = ['"text"', good, "7", "null", "[]", "[1]", f"[{good}, 1, {good}]"]
    values = [f'{{"check_id": "{n}", "timestamp": "2026-03-02T10:00:00", "items": {i}}}' for n, i in enumerate(items)]
    found = decode_receipts(_topic(spark, [*values, '["a"]'])).orderBy("offset").collect()
    assert [r.reason for r in found] == ["no items"] * 5 + [None, None, "bad json"]
    assert [i.price for i in found[5]["items"]] == [None]
    assert [i.price for i in found[6]["items"]] == [2.5, None, 2.5]
