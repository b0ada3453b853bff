"""Store receipts from a message topic: decoding, quarantine, line items and windowed reports.

Every transform accepts a batch or a streaming DataFrame of topic rows
(``partition, offset, timestamp, value``).  The continuous job
(:func:`run_receipt_reports`) runs two streaming queries over the topic:

* a stateless one that appends undecodable messages to a quarantine table;
* a reporting one that drops re-sent receipts with streaming de-duplication on
  ``check_id`` and, per micro-batch, writes partial aggregates (store revenue per
  10-second window, item line counts per window, cashier-hour sales) plus the large
  receipts into one partition per batch id.

A replayed micro-batch rewrites its own partition, and the de-duplication state lives in
the checkpoint, so a restart neither loses nor double counts receipts.  Reports add the
partials up at read time, so a late receipt counts in its own window however late it is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
)

from millrace.functions.numbers import whole_number
from millrace.functions.times import epoch, parse_timestamp
from millrace.operators.relational import top_k
from millrace.sources.fs import list_names, path_exists
from millrace.sources.topics import CORRUPT, parse_once, read_topic

# Scalars are read as text: one field of an unexpected type must not lose the receipt.
ITEM_SCHEMA = StructType(
    [
        StructField("item_id", StringType()),
        StructField("category", StringType()),
        StructField("item_name", StringType()),
        StructField("price", StringType()),
        StructField("quantity", StringType()),
    ]
)

RECEIPT_SCHEMA = StructType(
    [
        StructField("store_id", StringType()),
        StructField("store_name", StringType()),
        StructField("cashier_id", StringType()),
        StructField("cashier_name", StringType()),
        StructField("check_id", StringType()),
        StructField("timestamp", StringType()),
        StructField("items", StringType()),
        StructField(CORRUPT, StringType()),
    ]
)

WINDOW_SECONDS = 10
LARGE_RECEIPT_THRESHOLD = 500.0


def tumbling_start(ts: Column, seconds: int) -> Column:
    """Start of the ``seconds``-long tumbling window holding ``ts``, aligned to the epoch."""
    micros = F.timestamp_diff("MICROSECOND", epoch(), ts)
    size = seconds * 1_000_000
    start = micros - F.pmod(micros, F.lit(size))
    return F.timestamp_add("MICROSECOND", start, epoch())


def decode_items(text: Column) -> Column:
    """The items of a receipt; NULL if they aren't an array.

    An array with an element that is no object is read element by element, so that such an element
    gives an item without values and the others stay.
    """
    each = F.transform(F.from_json(text, ArrayType(StringType())), lambda i: F.from_json(i, ITEM_SCHEMA))
    return F.when(text.rlike(r"^\s*\["), F.coalesce(F.from_json(text, ArrayType(ITEM_SCHEMA)), each))


def _typed_item(item: Column) -> Column:
    typed = F.struct(
        item["item_id"].alias("item_id"),
        item["category"].alias("category"),
        item["item_name"].alias("item_name"),
        item["price"].try_cast("double").alias("price"),
        whole_number(item["quantity"]).cast("int").alias("quantity"),
    )
    return F.when(item.isNotNull(), typed)


def decode_receipts(messages: DataFrame) -> DataFrame:
    """Decode every message; ``reason`` says why a message is unusable (NULL if usable).

    Reasons: ``null value``; ``bad json`` (not a JSON object, or ``check_id`` or the
    timestamp unreadable); ``no items`` (``items`` missing, empty or no array).  ``ts`` is the
    receipt's own time read as UTC; ``broker_time`` is the topic timestamp.
    """
    decoded = parse_once(
        messages.withColumn("broker_time", F.col("timestamp")).withColumn("__null", F.col("value").isNull()),
        RECEIPT_SCHEMA,
        ["partition", "offset", "broker_time", "__null"],
        name="r",
    )
    # A generator again, so that the items are parsed once (see parse_once).
    items = F.transform(decode_items(F.col("r.items")), _typed_item)
    decoded = decoded.select("*", F.inline(F.array(F.struct(items.alias("items")))))
    ts = parse_timestamp(F.col("r.timestamp"))
    reason = (
        F.when(F.col("__null"), F.lit("null value"))
        .when(
            F.col(f"r.{CORRUPT}").isNotNull() | F.col("r.check_id").isNull() | ts.isNull(),
            F.lit("bad json"),
        )
        .when(F.coalesce(F.size("items"), F.lit(-1)) <= 0, F.lit("no items"))
    )
    return decoded.select(
        "partition",
        "offset",
        "broker_time",
        F.col("r.check_id").alias("check_id"),
        whole_number(F.col("r.store_id")).cast("int").alias("store_id"),
        F.col("r.store_name").alias("store_name"),
        whole_number(F.col("r.cashier_id")).cast("int").alias("cashier_id"),
        F.col("r.cashier_name").alias("cashier_name"),
        ts.alias("ts"),
        "items",
        reason.alias("reason"),
    )


def quarantine(decoded: DataFrame) -> DataFrame:
    """Unusable messages ``(partition, offset, reason)``; re-sent copies are listed separately."""
    return decoded.filter(F.col("reason").isNotNull()).select("partition", "offset", "reason")


def decodable(decoded: DataFrame) -> DataFrame:
    """Receipts whose id and time are readable, with or without items."""
    return decoded.filter(F.col("reason").isNull() | (F.col("reason") == "no items"))


def unique_receipts(decoded: DataFrame, with_items: bool = True) -> DataFrame:
    """One row per ``check_id`` (re-sends are identical copies)."""
    usable = decoded.filter(F.col("reason").isNull()) if with_items else decodable(decoded)
    return usable.dropDuplicates(["check_id"])


def line_total(item: Column) -> Column:
    """``price * quantity`` of one item (NULL if either is NULL)."""
    return item["price"] * item["quantity"]


def receipt_total(items: Column) -> Column:
    """Sum of ``price * quantity`` over the items, NULL lines adding nothing (no explode)."""
    return F.aggregate(
        items, F.lit(None).cast("double"), lambda acc, x: F.coalesce(acc + line_total(x), acc, line_total(x))
    )


def receipt_lines(receipts: DataFrame) -> DataFrame:
    """One row per purchased item with ``item_total = price * quantity`` (NULL if either is)."""
    lines = receipts.select(
        "check_id", "store_id", "store_name", "ts", F.explode("items").alias("item")
    )
    return lines.select(
        "check_id",
        "store_id",
        "store_name",
        "ts",
        F.col("item.item_id").alias("item_id"),
        F.col("item.category").alias("category"),
        F.col("item.item_name").alias("item_name"),
        F.col("item.price").alias("price"),
        F.col("item.quantity").alias("quantity"),
        line_total(F.col("item")).alias("item_total"),
    )


def with_window(df: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Adds the tumbling window (``window_start``, ``window_end``) of ``ts``."""
    start = tumbling_start(F.col("ts"), seconds)
    return df.withColumn("window_start", start).withColumn(
        "window_end", F.timestamp_add("SECOND", F.lit(seconds), F.col("window_start"))
    )


def store_revenue(lines: DataFrame, seconds: int = WINDOW_SECONDS, store_key: str = "store_name") -> DataFrame:
    """Revenue per tumbling window and store; only priced lines count.

    The store key is an argument because store names are free text (case and trailing
    spaces make different stores); pass ``store_id`` to group by the numeric id.
    """
    priced = with_window(lines.filter(F.col("item_total").isNotNull()), seconds)
    return priced.groupBy("window_start", "window_end", store_key).agg(
        F.sum("item_total").alias("store_revenue")
    )


def item_line_counts(lines: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Item lines (not units) per tumbling window, category and item name."""
    return (
        with_window(lines, seconds)
        .groupBy("window_start", "window_end", "category", "item_name")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )


def top_stores(revenue: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-revenue stores of each window (ties by name), ranked 1..k.

    The ranking window runs over aggregated rows: one per window and store.
    """
    ranked = top_k(
        revenue,
        k,
        [F.col("store_revenue").desc(), F.col("store_name").asc_nulls_last()],
        partition_by="window_start",
    )
    return ranked.select("window_start", "window_end", "store_name", "store_revenue", F.col("rank").cast("int"))


def top_items(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent items of each window (ties by category, then name; NULL first)."""
    ranked = top_k(
        counts,
        k,
        [F.col("line_count").desc(), F.col("category").asc_nulls_first(), F.col("item_name").asc_nulls_first()],
        partition_by="window_start",
    )
    return ranked.select(
        "window_start", "window_end", "category", "item_name", "line_count", F.col("rank").cast("int")
    )


def large_receipts(receipts: DataFrame, threshold: float = LARGE_RECEIPT_THRESHOLD) -> DataFrame:
    """Receipts whose total is strictly above ``threshold``."""
    totals = receipts.select("check_id", "store_name", "ts", receipt_total(F.col("items")).alias("check_total"))
    return totals.filter(F.col("check_total") > F.lit(threshold))


def cashier_hourly(receipts: DataFrame) -> DataFrame:
    """Receipts and revenue per store, cashier and hour (receipts without items included)."""
    per_receipt = receipts.select(
        "store_id",
        "cashier_id",
        F.date_trunc("hour", F.col("ts")).cast("timestamp_ntz").alias("hour"),
        F.coalesce(receipt_total(F.col("items")), F.lit(0.0)).alias("revenue"),
    )
    return per_receipt.groupBy("store_id", "cashier_id", "hour").agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("revenue").alias("revenue")
    )


def late_receipts(decoded: DataFrame, allowed_seconds: float = 10.0) -> DataFrame:
    """Receipts first reaching the topic more than ``allowed_seconds`` after their own time."""
    first = decodable(decoded).groupBy("check_id").agg(
        F.min("ts").alias("ts"), F.min("broker_time").alias("broker_time")
    )
    delay = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("broker_time")).cast("double") / F.lit(1e6)
    return first.select("check_id", "ts", "broker_time", delay.alias("delay_seconds")).filter(
        F.col("delay_seconds") > F.lit(allowed_seconds)
    )


# ---------------------------------------------------------------------------------------
# Continuous job


@dataclass
class ReceiptSinks:
    """Locations of the tables written by :func:`run_receipt_reports`."""

    root: str

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def store_revenue(self) -> str:
        return f"{self.root}/store_revenue_partials"

    @property
    def item_counts(self) -> str:
        return f"{self.root}/item_count_partials"

    @property
    def large_receipts(self) -> str:
        return f"{self.root}/large_receipts"

    @property
    def cashier_hourly(self) -> str:
        return f"{self.root}/cashier_hourly_partials"

    @property
    def loaded(self) -> str:
        """Distinct receipts with items, counted per micro-batch."""
        return f"{self.root}/loaded_counts"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch_id").parquet(path)


def run_receipt_reports(
    spark: SparkSession,
    source: str,
    sinks: ReceiptSinks,
    kafka_servers: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
):
    """Start (or resume) the two streaming queries; returns them.

    ``available_now`` processes what is in the topic and stops (drain).  The ids of all
    receipts are kept, so a re-send counts once however late it comes.
    """
    messages = read_topic(
        spark,
        source,
        stream=True,
        kafka_servers=kafka_servers,
        max_files_per_trigger=max_files_per_trigger,
        file_glob=file_glob,
    )
    decoded = decode_receipts(messages)

    def trigger(writer):
        return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")

    q_bad = trigger(
        quarantine(decoded)
        .writeStream.format("parquet")
        .option("path", sinks.quarantine)
        .option("checkpointLocation", sinks.checkpoint("quarantine"))
        .outputMode("append")
    ).start()

    receipts = decodable(decoded).dropDuplicates(["check_id"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        with_items = batch.filter(F.col("reason").isNull())
        lines = receipt_lines(with_items)
        _write_batch(store_revenue(lines), sinks.store_revenue, batch_id)
        _write_batch(item_line_counts(lines), sinks.item_counts, batch_id)
        _write_batch(large_receipts(with_items), sinks.large_receipts, batch_id)
        _write_batch(cashier_hourly(batch), sinks.cashier_hourly, batch_id)
        _write_batch(with_items.agg(F.count("*").alias("receipts")), sinks.loaded, batch_id)
        batch.unpersist()

    q_reports = trigger(
        receipts.writeStream.foreachBatch(per_batch).option("checkpointLocation", sinks.checkpoint("reports"))
    ).start()
    return q_bad, q_reports


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


# Partial tables that add up: (sink attribute, schema, key columns, summed columns).
PARTIALS = {
    "store_revenue": (
        "window_start timestamp_ntz, window_end timestamp_ntz, store_name string, store_revenue double, batch_id int",
        ["window_start", "window_end", "store_name"],
        {"store_revenue": "double"},
    ),
    "item_counts": (
        "window_start timestamp_ntz, window_end timestamp_ntz, category string, item_name string, "
        "line_count bigint, batch_id int",
        ["window_start", "window_end", "category", "item_name"],
        {"line_count": "bigint"},
    ),
    "cashier_hourly": (
        "store_id int, cashier_id int, hour timestamp_ntz, receipts bigint, revenue double, batch_id int",
        ["store_id", "cashier_id", "hour"],
        {"receipts": "bigint", "revenue": "double"},
    ),
}


def _latest_snapshot(spark: SparkSession, path: str) -> int | None:
    """The highest batch id folded into a complete snapshot of ``path`` (None if none)."""
    done = [
        int(name.split("=", 1)[1])
        for name in list_names(spark, f"{path}_compacted")
        if name.startswith("upto=") and path_exists(spark, f"{path}_compacted/{name}/_SUCCESS")
    ]
    return max(done) if done else None


def _fold(spark: SparkSession, sinks: ReceiptSinks, kind: str, upto: int | None = None) -> DataFrame:
    """Newest snapshot plus the later per-batch partials (those up to ``upto``), summed per key."""
    schema, keys, sums = PARTIALS[kind]
    path = getattr(sinks, kind)
    parts = _read_or_empty(spark, path, schema)
    if upto is not None:
        parts = parts.filter(F.col("batch_id") <= upto)
    snap = _latest_snapshot(spark, path)
    if snap is not None:
        parts = parts.filter(F.col("batch_id") > snap).drop("batch_id")
        parts = parts.unionByName(spark.read.parquet(f"{path}_compacted/upto={snap}"))
    else:
        parts = parts.drop("batch_id")
    return parts.groupBy(*keys).agg(*[F.sum(c).cast(t).alias(c) for c, t in sums.items()])


def compact_partials(spark: SparkSession, sinks: ReceiptSinks, upto_batch: int) -> None:
    """Fold every per-batch partial up to ``upto_batch`` into one snapshot per report.

    A snapshot becomes visible only once complete (its ``_SUCCESS`` marker), so readers
    see either the old or the new snapshot.  The folded partials stay on storage;
    reports no longer read them, so a report's cost follows the snapshot and the recent
    batches, not the whole history.
    """
    for kind in PARTIALS:
        path = getattr(sinks, kind)
        snap = _latest_snapshot(spark, path)
        if snap is not None and snap >= upto_batch:
            continue
        _fold(spark, sinks, kind, upto_batch).write.mode("overwrite").parquet(f"{path}_compacted/upto={upto_batch}")


def revenue_report(spark: SparkSession, sinks: ReceiptSinks) -> DataFrame:
    """Store revenue per window and store name: the newest snapshot plus later partials."""
    return _fold(spark, sinks, "store_revenue")


def item_count_report(spark: SparkSession, sinks: ReceiptSinks) -> DataFrame:
    """Item line counts per window: the newest snapshot plus later partials."""
    return _fold(spark, sinks, "item_counts")


def large_receipt_report(spark: SparkSession, sinks: ReceiptSinks) -> DataFrame:
    """Large receipts written by the stream (each receipt once, by construction)."""
    rows = _read_or_empty(
        spark, sinks.large_receipts,
        "check_id string, store_name string, ts timestamp_ntz, check_total double, batch_id int",
    )
    return rows.drop("batch_id")


def cashier_hourly_report(spark: SparkSession, sinks: ReceiptSinks) -> DataFrame:
    """Receipts and revenue per store, cashier and hour: the newest snapshot plus later partials."""
    return _fold(spark, sinks, "cashier_hourly")


def top_stores_report(spark: SparkSession, sinks: ReceiptSinks, k: int = 5) -> DataFrame:
    """The ``k`` highest-revenue stores per window, from the streamed tables."""
    return top_stores(revenue_report(spark, sinks), k)


def top_items_report(spark: SparkSession, sinks: ReceiptSinks, k: int = 10) -> DataFrame:
    """The ``k`` most frequent items per window, from the streamed tables."""
    return top_items(item_count_report(spark, sinks), k)


def closed_window_revenue(decoded: DataFrame, delay: str = "10 seconds", seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Store revenue per event-time window, emitted once the watermark closes the window.

    The strictly event-time form of the report: a watermark of ``delay`` behind the
    latest receipt time bounds the state (windows and seen check ids are dropped once
    closed) and receipts arriving after their window closed are ignored.  Use it in
    append mode; :func:`run_receipt_reports` is the exact form that counts late receipts.
    """
    receipts = (
        decoded.filter(F.col("reason").isNull())
        .withColumn("__event_time", F.col("ts").cast("timestamp"))
        .withWatermark("__event_time", delay)
        .dropDuplicatesWithinWatermark(["check_id"])
    )
    lines = receipts.select("store_name", "__event_time", F.explode("items").alias("item")).withColumn(
        "item_total", line_total(F.col("item"))
    )
    windows = (
        lines.filter(F.col("item_total").isNotNull())
        .groupBy(F.window("__event_time", f"{seconds} seconds"), "store_name")
        .agg(F.sum("item_total").alias("store_revenue"))
    )
    return windows.select(
        F.col("window.start").cast("timestamp_ntz").alias("window_start"),
        F.col("window.end").cast("timestamp_ntz").alias("window_end"),
        "store_name",
        "store_revenue",
    )

