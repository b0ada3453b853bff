"""Store revenue per window, reported once, when the stream's watermark closes the window.

The watermark stands a fixed delay behind the latest receipt time seen.  A receipt whose window was
closed by an earlier micro-batch is late: it goes, whole, to a second table, so each receipt is
counted in exactly one of the two.

Every micro-batch ``N`` writes one partition of four tables: the windows that it closed, its late
receipts, the sums of the windows still open, and the latest receipt time.  It works from the open
sums and the time that the batch before it left, so a replayed batch writes the same rows again, and
a restart neither loses nor repeats a window.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import at
from millrace.sources.fs import list_names, path_exists
from millrace.sources.topics import read_topic
from millrace.streaming.receipts import WINDOW_SECONDS, decodable, decode_receipts, receipt_total, with_window

REVENUE = "window_start timestamp_ntz, window_end timestamp_ntz, store_name string, store_revenue double"
LATE = f"check_id string, ts timestamp_ntz, {REVENUE}"


@dataclass(frozen=True)
class ClosedWindows:
    """The tables that :func:`run_closed_windows` keeps below ``root``."""

    spark: SparkSession
    root: str

    def write(self, table: str, rows: DataFrame, batch: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{table}/batch={batch}")

    def read(self, table: str, schema: str) -> DataFrame:
        if not path_exists(self.spark, f"{self.root}/{table}"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{table}").drop("batch")

    def revenue(self) -> DataFrame:
        """``window_start, window_end, store_name, store_revenue`` of the closed windows."""
        return self.read("closed", REVENUE)

    def late(self) -> DataFrame:
        """Receipts that came after their window was closed, with the revenue that it lacks."""
        return self.read("late", LATE)

    def before(self, batch: int) -> tuple[DataFrame, _dt.datetime | None]:
        """The open windows and the latest receipt time that the last batch before ``batch`` left."""
        done = [int(n.split("=")[1]) for n in list_names(self.spark, f"{self.root}/clock") if n.startswith("batch=")]
        last = max((n for n in done if n < batch), default=None)
        if last is None:
            return self.spark.createDataFrame([], REVENUE), None
        clock = self.spark.read.schema("latest timestamp_ntz").parquet(f"{self.root}/clock/batch={last}").first()
        return self.spark.read.schema(REVENUE).parquet(f"{self.root}/open/batch={last}"), clock["latest"]


def close_windows(tables: ClosedWindows, receipts: DataFrame, batch: int, delay: _dt.timedelta, seconds: int) -> None:
    """Apply one micro-batch of distinct decodable receipts."""
    opened, latest = tables.before(batch)
    receipts = receipts.persist()
    newest = receipts.agg(F.max("ts")).first()[0]
    now = max((t for t in (latest, newest) if t is not None), default=None)

    def closed_at(time: _dt.datetime | None):
        return F.lit(False) if time is None else F.col("window_end") <= at(time - delay)

    revenue = receipt_total(F.col("items"))
    priced = with_window(receipts.withColumn("store_revenue", revenue), seconds).filter(F.col("store_revenue").isNotNull())
    late = closed_at(latest)
    tables.write("late", priced.filter(late).select("check_id", "ts", "window_start", "window_end", "store_name", "store_revenue"), batch)
    on_time = priced.filter(~late).select("window_start", "window_end", "store_name", "store_revenue")
    sums = (
        opened.unionByName(on_time)
        .groupBy("window_start", "window_end", "store_name")
        .agg(F.sum("store_revenue").alias("store_revenue"))
        .persist()
    )
    tables.write("closed", sums.filter(closed_at(now)), batch)
    tables.write("open", sums.filter(~closed_at(now)), batch)
    # Written last: it marks the batch's tables as complete for the batches after it.
    tables.write("clock", receipts.sparkSession.range(1).select((F.lit(None) if now is None else at(now)).cast("timestamp_ntz").alias("latest")), batch)
    sums.unpersist()
    receipts.unpersist()


def run_closed_windows(
    spark: SparkSession,
    source: str,
    tables: ClosedWindows,
    delay: _dt.timedelta = _dt.timedelta(seconds=10),
    seconds: int = WINDOW_SECONDS,
    kafka_servers: str | None = None,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start (or resume) the report over a receipt topic; returns the streaming query.

    A receipt sent more than once counts at its first arrival.  A receipt that is at most ``delay``
    behind the latest one before it always counts in its window.
    """
    messages = read_topic(
        spark, source, stream=True, kafka_servers=kafka_servers, file_glob=file_glob, max_files_per_trigger=max_files_per_trigger
    )
    receipts = decodable(decode_receipts(messages)).dropDuplicates(["check_id"])
    writer = receipts.writeStream.foreachBatch(lambda rows, batch: close_windows(tables, rows, batch, delay, seconds)).option(
        "checkpointLocation", f"{tables.root}/_checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
