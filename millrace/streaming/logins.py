"""Login activity from a message topic: loading, quarantine, outbox relay and consumer modes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from millrace.functions.times import epoch_seconds_to_timestamp, to_epoch_seconds
from millrace.operators.maintenance import update_where
from millrace.sources.fs import path_exists
from millrace.sources.sinks import write_partition
from millrace.sources.topics import CORRUPT, parse_once, read_topic, write_topic

LOGIN_SCHEMA = StructType(
    [
        StructField("user", StringType()),
        StructField("event", StringType()),
        # Read as text: producers send the epoch either as a JSON number or quoted.
        StructField("timestamp", StringType()),
        StructField(CORRUPT, StringType()),
    ]
)


def decode_logins(messages: DataFrame) -> DataFrame:
    """Map ``user, event, timestamp`` to ``username, event_type, event_time``; ``reason`` for bad ones.

    ``event_time`` is the epoch seconds (a number or numeric text) with the fraction
    kept to microseconds.  Reasons: ``null value``, ``bad json``, ``missing user``,
    ``missing event``, ``bad timestamp``.
    """
    d = parse_once(messages.withColumn("__null", F.col("value").isNull()), LOGIN_SCHEMA, ["partition", "offset", "__null"])
    seconds = F.col("j.timestamp").try_cast("double")
    finite = seconds.isNotNull() & ~F.isnan(seconds) & (F.abs(seconds) < F.lit(9.2e12))
    reason = (
        F.when(F.col("__null"), F.lit("null value"))
        .when(F.col(f"j.{CORRUPT}").isNotNull(), F.lit("bad json"))
        .when(F.col("j.user").isNull(), F.lit("missing user"))
        .when(F.col("j.event").isNull(), F.lit("missing event"))
        .when(~finite, F.lit("bad timestamp"))
    )
    return d.select(
        "partition",
        "offset",
        F.col("j.user").alias("username"),
        F.col("j.event").alias("event_type"),
        F.when(finite, epoch_seconds_to_timestamp(seconds)).alias("event_time"),
        reason.alias("reason"),
    )


def login_rows(decoded: DataFrame) -> DataFrame:
    """The loadable login rows (those without a reason)."""
    return decoded.filter(F.col("reason").isNull()).drop("reason")


def last_activity(events: DataFrame, kind: str = "login") -> DataFrame:
    """Per user, the latest time and the number of events of ``kind``; newest first."""
    return (
        events.filter(F.col("event_type") == kind)
        .groupBy("username")
        .agg(F.max("event_time").alias("last_login"), F.count(F.lit(1)).alias("logins"))
        .orderBy(F.col("last_login").desc(), F.col("username"))
    )


def load_logins(
    spark: SparkSession,
    source: str,
    target: str,
    rejects: str,
    checkpoint: str,
    kafka_servers: str | None = None,
    file_glob: str | None = None,
    available_now: bool = True,
):
    """Stream login messages into an events table and a quarantine table.

    Each micro-batch is written as one partition per batch id of both tables, so a
    replayed batch replaces itself: the sink is idempotent and a restart from the
    checkpoint neither loses nor repeats messages.
    """
    stream = read_topic(spark, source, stream=True, kafka_servers=kafka_servers, file_glob=file_glob)
    decoded = decode_logins(stream)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for path, rows in ((target, login_rows(batch)), (rejects, batch.filter(F.col("reason").isNotNull()))):
            write_partition(rows, path, "batch_id", batch_id)
        batch.unpersist()

    writer = decoded.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def outbox_messages(outbox: DataFrame) -> DataFrame:
    """Rows waiting in an outbox (flag exactly false; NULL is skipped) as relay messages.

    ``timestamp`` is the epoch seconds of ``event_time``; the row ``id`` travels in the
    message so that consumers can drop the copies that at-least-once publishing allows.
    """
    pending = outbox.filter(F.col("sent_to_kafka") == F.lit(False))
    return pending.select(
        F.col("id"),
        F.col("username").alias("user"),
        F.col("event_type").alias("event"),
        to_epoch_seconds(F.col("event_time")).alias("timestamp"),
    )


def relay_outbox(
    spark: SparkSession,
    outbox: DataFrame,
    topic: str,
    new_outbox_path: str,
    kafka_servers: str | None = None,
) -> DataFrame:
    """Publish unsent outbox rows as JSON messages, then mark exactly those rows sent.

    The messages are written first; only then is the new outbox snapshot (with the
    published ids flagged) written to ``new_outbox_path``.  A crash in between repeats
    the publication, never loses it.  Returns the published messages.
    """
    messages = outbox_messages(outbox)
    published_path = f"{new_outbox_path.rstrip('/')}_published"
    messages.write.mode("overwrite").parquet(published_path)
    published = spark.read.parquet(published_path)
    write_topic(
        published.select(F.to_json(F.struct("id", "user", "event", "timestamp")).alias("value")),
        topic,
        kafka_servers=kafka_servers,
        mode="append",
    )
    ids = published.select("id").withColumn("__published", F.lit(True))
    flagged = outbox.join(ids, "id", "left")
    updated = update_where(flagged, F.col("__published"), {"sent_to_kafka": F.lit(True)}).drop("__published")
    updated.write.mode("overwrite").parquet(new_outbox_path)
    return published


def consume(
    spark: SparkSession,
    source: str,
    mode: str,
    checkpoint: str,
    sink: str,
    kafka_servers: str | None = None,
    file_glob: str | None = None,
):
    """Run one consumer of the topic until it has drained what is available.

    ``mode``: ``replay`` reads from the start (give a fresh ``checkpoint`` each time);
    ``resume`` continues from the offsets saved in ``checkpoint``; ``latest`` skips what
    is already in the topic when the consumer first starts.  Consumed rows are appended
    to the Parquet table ``sink``.  Returns the finished query.
    """
    if mode not in ("replay", "resume", "latest"):
        raise ValueError(f"unknown mode {mode!r}")
    starting = "latest" if mode == "latest" else "earliest"
    stream = read_topic(
        spark, source, stream=True, kafka_servers=kafka_servers, starting_offsets=starting, file_glob=file_glob
    )
    if mode == "latest" and not kafka_servers:
        # A file-backed topic has no "latest" position: the first start keeps the highest offset
        # per partition (one row per partition) beside the checkpoint, and all starts skip up to it.
        position = f"{checkpoint.rstrip('/')}_start"
        if not path_exists(spark, f"{position}/_SUCCESS"):
            current = read_topic(spark, source, file_glob=file_glob).groupBy("partition").agg(F.max("offset").alias("high"))
            current.write.mode("overwrite").parquet(position)
        highs = {r["partition"]: r["high"] for r in spark.read.parquet(position).collect()}
        cond = F.lit(True)
        for p, high in highs.items():
            cond = cond & ~((F.col("partition") == p) & (F.col("offset") <= F.lit(high)))
        stream = stream.filter(cond)
    query = (
        stream.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
