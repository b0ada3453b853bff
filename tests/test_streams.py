"""Streams: restarts from checkpoints, replays, late rows and stream-versus-batch equality."""

import datetime as dt
import json

from pyspark.sql import functions as F

from millrace.operators.rollup import RollupStore
from millrace.sources.topics import TOPIC_SCHEMA
from millrace.streaming import imports as im
from millrace.streaming import logins as lg
from millrace.streaming import receipts as rc
from millrace.streaming.rollups import maintain_rollup


def _topic_slices(spark, sf001, name, folder, parts):
    """Write the topic export as ``parts`` files cut by offset, returned as a list of paths."""
    msgs = spark.read.parquet(f"{sf001}/{name}.parquet")
    cut = F.pmod(F.col("offset"), F.lit(parts))
    paths = []
    for k in range(parts):
        p = f"{folder}/slice_{k}"
        msgs.filter(cut == k).write.parquet(p)
        paths.append(p)
    return paths


def _move_in(spark, src, folder, name):
    files = [f for f in spark.read.parquet(src).inputFiles()]
    from millrace.sources.fs import move_file

    for i, f in enumerate(files):
        move_file(spark, f, folder, new_name=f"{name}_{i}.parquet")


def test_receipt_reports_survive_restart(spark, sf001, workdir):
    topic = f"{workdir}/topic"
    slices = _topic_slices(spark, sf001, "receipt_messages", f"{workdir}/slices", 3)
    sinks = rc.ReceiptSinks(f"{workdir}/sinks")
    for k, s in enumerate(slices):
        _move_in(spark, s, topic, f"part{k}")
        for q in rc.run_receipt_reports(spark, topic, sinks, available_now=True):
            q.awaitTermination()
        if k == 1:
            rc.compact_partials(spark, sinks, upto_batch=0)  # fold the first batch in the middle of the run
    # A fourth run with nothing new changes nothing.
    for q in rc.run_receipt_reports(spark, topic, sinks, available_now=True):
        q.awaitTermination()
    streamed = rc.revenue_report(spark, sinks)
    batch_dec = rc.decode_receipts(spark.read.parquet(f"{sf001}/receipt_messages.parquet"))
    batch = rc.store_revenue(rc.receipt_lines(rc.unique_receipts(batch_dec)))
    a = {(r.window_start, r.store_name): round(r.store_revenue, 6) for r in streamed.collect()}
    b = {(r.window_start, r.store_name): round(r.store_revenue, 6) for r in batch.collect()}
    assert a == b and len(a) > 0
    quarantined = spark.read.parquet(sinks.quarantine).count()
    assert quarantined == rc.quarantine(batch_dec).count()
    unique = rc.unique_receipts(batch_dec)
    pairs = [
        (rc.large_receipt_report(spark, sinks), rc.large_receipts(unique)),
        (rc.cashier_hourly_report(spark, sinks), rc.cashier_hourly(rc.unique_receipts(batch_dec, with_items=False))),
        (rc.top_items_report(spark, sinks), rc.top_items(rc.item_line_counts(rc.receipt_lines(unique)))),
        (rc.top_stores_report(spark, sinks).drop("store_revenue"), rc.top_stores(rc.store_revenue(rc.receipt_lines(unique))).drop("store_revenue")),
    ]
    for streamed_df, batch_df in pairs:
        norm = lambda rows: sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)
        assert norm(streamed_df.collect()) == norm(batch_df.collect())


def test_closed_windows_drop_late_receipts(spark, workdir):
    # Made-up receipts: two on time, one 40 s late after the watermark has passed.
    def msg(offset, check, ts, price):
        body = {"store_id": 1, "store_name": "S", "cashier_id": 1, "cashier_name": "C", "check_id": check,
                "timestamp": ts, "items": [{"item_id": "1", "category": "c", "item_name": "n", "price": price, "quantity": 1}]}
        return (0, offset, dt.datetime(2026, 3, 2, 9, 0), json.dumps(body).encode())

    topic = f"{workdir}/topic"
    first = [msg(0, "a", "2026-03-02T09:00:01", 10.0), msg(1, "b", "2026-03-02T09:00:45", 5.0)]
    second = [msg(2, "c", "2026-03-02T09:00:02", 7.0), msg(3, "d", "2026-03-02T09:01:30", 1.0)]
    out, ckpt = f"{workdir}/out", f"{workdir}/ckpt"
    for rows in (first, second):
        spark.createDataFrame(rows, TOPIC_SCHEMA).write.mode("append").parquet(topic)
        stream = rc.decode_receipts(spark.readStream.schema(TOPIC_SCHEMA).parquet(topic))
        q = (rc.closed_window_revenue(stream).writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", ckpt).outputMode("append").trigger(availableNow=True).start())
        q.awaitTermination()
    got = {r.window_start.isoformat(): r.store_revenue for r in spark.read.parquet(out).collect()}
    assert got["2026-03-02T09:00:00"] == 10.0  # the late receipt c is not counted
    assert "2026-03-02T09:01:30" not in got  # still open when the input ended


def test_login_load_restart_loses_and_repeats_nothing(spark, sf001, workdir):
    topic = f"{workdir}/topic"
    slices = _topic_slices(spark, sf001, "login_messages", f"{workdir}/slices", 2)
    target, rejects, ckpt = f"{workdir}/events", f"{workdir}/rejects", f"{workdir}/ckpt"
    for k, s in enumerate(slices):
        _move_in(spark, s, topic, f"part{k}")
        lg.load_logins(spark, topic, target, rejects, ckpt).awaitTermination()
    loaded = spark.read.parquet(target)
    assert loaded.count() == loaded.select("partition", "offset").distinct().count()
    expected = lg.login_rows(lg.decode_logins(spark.read.parquet(f"{sf001}/login_messages.parquet")))
    assert loaded.count() == expected.count()


def test_import_load_waits_for_markers_across_batches(spark, sf001, workdir):
    topic = f"{workdir}/topic"
    # Slices cut by offset halves, so imports straddle the two micro-batches.
    msgs = spark.read.parquet(f"{sf001}/import_messages.parquet")
    mid = msgs.agg(F.percentile_approx("offset", 0.5)).first()[0]
    msgs.filter(F.col("offset") <= mid).write.parquet(f"{workdir}/s0")
    msgs.filter(F.col("offset") > mid).write.parquet(f"{workdir}/s1")
    base = f"{workdir}/load"
    as_of = dt.datetime(2026, 4, 1)
    for k in (0, 1):
        _move_in(spark, f"{workdir}/s{k}", topic, f"part{k}")
        im.run_marked_import_load(spark, topic, base, as_of).awaitTermination()
    ledger = spark.read.parquet(f"{base}/ledger").drop("batch_id")
    expected = im.import_ledger(im.decode_imports(msgs), as_of)
    assert sorted(ledger.collect()) == sorted(expected.collect())
    records = spark.read.parquet(f"{base}/records")
    assert records.count() == im.closed_records(im.decode_imports(msgs)).count()


def test_streamed_rollup_equals_batch(spark, sf001, workdir):
    events = spark.read.parquet(f"{sf001}/user_events.parquet")
    src = f"{workdir}/events"
    events.repartition(5).write.parquet(src)
    stream_store = RollupStore(spark, f"{workdir}/stream_state")
    maintain_rollup(spark, src, events.schema, stream_store, f"{workdir}/ckpt", max_files_per_trigger=2).awaitTermination()
    batch_store = RollupStore(spark, f"{workdir}/batch_state")
    batch_store.apply(events)
    assert sorted(stream_store.report().collect()) == sorted(batch_store.report().collect())


def test_latest_consumer_reads_what_came_while_it_was_down(spark, workdir):
    from millrace.sources.topics import read_topic, write_topic
    from millrace.streaming.logins import consume

    def send(*values):
        write_topic(spark.createDataFrame([(v,) for v in values], "value string"), f"{workdir}/topic")

    def read():
        consume(spark, f"{workdir}/topic", "latest", f"{workdir}/ckpt", f"{workdir}/sink")
        return sorted(bytes(r.value).decode() for r in read_topic(spark, f"{workdir}/sink").collect())

    send("old 1", "old 2")
    assert read() == []
    send("new 1", "new 2")
    assert read() == ["new 1", "new 2"]
    rows = read_topic(spark, f"{workdir}/topic").collect()
    assert len({(r.partition, r.offset) for r in rows}) == 4 and all(r.timestamp for r in rows)


def test_a_resend_counts_once_however_late(spark, workdir):
    # Made-up receipts: "a" sent again five days later, "b" once.
    def msg(offset, check, broker):
        body = {"store_id": 1, "store_name": "S", "cashier_id": 1, "cashier_name": "C", "check_id": check,
                "timestamp": "2026-03-02T09:00:01", "items": [{"item_id": "1", "category": "c", "item_name": "n", "price": 2.0, "quantity": 1}]}
        return (0, offset, broker, json.dumps(body).encode())

    t0 = dt.datetime(2026, 3, 2, 9, 0, 2)
    topic = f"{workdir}/topic"
    spark.createDataFrame([msg(0, "a", t0), msg(1, "b", t0)], TOPIC_SCHEMA).coalesce(1).write.parquet(f"{workdir}/p0")
    spark.createDataFrame([msg(2, "a", t0 + dt.timedelta(days=5))], TOPIC_SCHEMA).coalesce(1).write.parquet(f"{workdir}/p1")
    _move_in(spark, f"{workdir}/p0", topic, "p0")
    _move_in(spark, f"{workdir}/p1", topic, "p1")
    sinks = rc.ReceiptSinks(f"{workdir}/sinks")
    for q in rc.run_receipt_reports(spark, topic, sinks, max_files_per_trigger=1):
        q.awaitTermination()
    rev = rc.revenue_report(spark, sinks).collect()
    assert [r.store_revenue for r in rev] == [4.0]


def test_keyed_table_over_batches_equals_batch_snapshot(spark, sf001, workdir):
    from millrace.streaming import cdc

    topic = f"{workdir}/topic"
    # Cut by offset ranges so that per-key order is preserved across the micro-batches.
    msgs = spark.read.parquet(f"{sf001}/user_change_messages.parquet")
    cuts = msgs.approxQuantile("offset", [0.33, 0.66], 0.0)
    bounds = [(-1, cuts[0]), (cuts[0], cuts[1]), (cuts[1], float("inf"))]
    table = cdc.KeyedTable(spark, f"{workdir}/users", fold_every=1)
    for k, (lo, hi) in enumerate(bounds):
        msgs.filter((F.col("offset") > lo) & (F.col("offset") <= hi)).coalesce(1).write.parquet(f"{workdir}/s{k}")
        _move_in(spark, f"{workdir}/s{k}", topic, f"part{k}")
        stream = cdc.decode_changes(spark.readStream.schema(TOPIC_SCHEMA).parquet(topic))
        q = (stream.writeStream.foreachBatch(lambda b, i: table.merge(b, i))
             .option("checkpointLocation", f"{workdir}/ckpt").trigger(availableNow=True).start())
        q.awaitTermination()
    expected = cdc.snapshot_from_changes(cdc.decode_changes(msgs))
    assert sorted(table.read().collect()) == sorted(expected.collect())


def test_keyed_table_merge_is_idempotent_and_applies_deletes(spark, workdir):
    from millrace.streaming import cdc

    def change(offset, op, before, after):
        env = {"before": before, "after": after, "op": op, "ts_ms": 1}
        return (0, offset, dt.datetime(2026, 1, 1), json.dumps(env).encode())

    a1 = {"id": 1, "name": "Ann", "email": "a@x.io", "role": "r", "created_at": 0, "updated_at": 0, "updated_by": "s"}
    b1 = {"id": 2, "name": "Bob", "email": "b@x.io", "role": "r", "created_at": 0, "updated_at": 0, "updated_by": "s"}
    first = spark.createDataFrame([change(0, "c", None, a1), change(1, "c", None, b1)], TOPIC_SCHEMA)
    second = spark.createDataFrame(
        [change(2, "u", a1, dict(a1, role="admin")), change(3, "d", b1, None), change(4, "t", None, None)], TOPIC_SCHEMA
    )
    table = cdc.KeyedTable(spark, f"{workdir}/users", fold_every=2)
    assert table.read().collect() == []
    table.merge(cdc.decode_changes(first), 0)
    table.merge(cdc.decode_changes(second), 1)
    table.merge(cdc.decode_changes(second), 1)  # a replayed micro-batch
    assert [(r.id, r.role) for r in table.read().collect()] == [(1, "admin")]
    for _ in range(2):  # folds the batches before it, then adds the deleted user again
        table.merge(cdc.decode_changes(first.filter("offset = 1")), 2)
        assert sorted((r.id, r.role) for r in table.read().collect()) == [(1, "admin"), (2, "r")]


def test_import_load_with_nothing_open_between_batches(spark, workdir):
    # Made-up imports: batch 0 holds one complete import, batch 1 another plus an open tail.
    rec = lambda i: json.dumps({"id": i, "product": "p", "amount": 1.0, "region": "r"}).encode()
    end = lambda n: json.dumps({"type": "import_end", "table": "shop.orders", "import_date": "2026-03-01", "row_count": n}).encode()
    t = dt.datetime(2026, 3, 1)
    b0 = [(0, 0, t, rec(1)), (0, 1, t, rec(2)), (0, 2, t, end(2))]
    b1 = [(0, 3, t, rec(3)), (0, 4, t, end(5)), (0, 5, t, rec(4))]
    topic, base = f"{workdir}/topic", f"{workdir}/load"
    for k, rows in enumerate((b0, b1)):
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(f"{workdir}/b{k}")
        _move_in(spark, f"{workdir}/b{k}", topic, f"b{k}")
        im.run_marked_import_load(spark, topic, base, dt.datetime(2026, 4, 1)).awaitTermination()
    ledger = sorted((r.marker_offset, r.declared_rows, r.loaded_rows) for r in spark.read.parquet(f"{base}/ledger").collect())
    assert ledger == [(2, 2, 2), (4, 5, 1)]
    assert sorted(r.id for r in spark.read.parquet(f"{base}/records").collect()) == [1, 2, 3]
    assert [r.id for r in spark.read.parquet(f"{base}/open").collect()] == [4]
