"""What became of every message of a topic, from the tables that its streaming job wrote.

Each function counts one kind of job: messages ``seen`` in the topic, and those ``loaded``,
``deduplicated``, ``quarantined`` with a reason, or ``skipped`` because the job has no use for them.
The counts come from different places (the topic, the job's own tables), so if a restart lost or
repeated messages, they don't add up to ``seen``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.fs import path_exists
from millrace.streaming.cdc import decode_changes
from millrace.streaming.imports import waiting_records
from millrace.streaming.receipts import ReceiptSinks, decode_receipts

ACCOUNT = "job string, seen bigint, loaded bigint, deduplicated bigint, quarantined bigint, skipped bigint"


def _rows(spark: SparkSession, path: str, schema: str = "partition int") -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def login_account(topic: DataFrame, events: str, rejects: str) -> tuple[int, ...]:
    """Logins: a message is loaded or quarantined."""
    spark = topic.sparkSession
    return topic.count(), _rows(spark, events).count(), 0, _rows(spark, rejects).count(), 0


def receipt_account(topic: DataFrame, sinks: ReceiptSinks) -> tuple[int, ...]:
    """Receipts: each counts once, re-sent copies are deduplicated."""
    spark = topic.sparkSession
    loaded = _rows(spark, sinks.loaded, "receipts bigint").agg(F.coalesce(F.sum("receipts"), F.lit(0))).first()[0]
    usable = decode_receipts(topic).filter("reason IS NULL").count()
    return topic.count(), loaded, usable - loaded, _rows(spark, sinks.quarantine).count(), 0


def change_account(topic: DataFrame, table: str, rejects: str) -> tuple[int, ...]:
    """Changes: updates are loaded; tombstones and other changes are skipped."""
    spark = topic.sparkSession
    others = decode_changes(topic).filter(~F.col("op").eqNullSafe("u")).count()
    skipped = others + topic.filter("value IS NULL").count()
    return topic.count(), _rows(spark, table).count(), 0, _rows(spark, rejects).count(), skipped


def import_account(topic: DataFrame, base: str) -> tuple[int, ...]:
    """Imports: markers and the records that they closed are loaded; open records still wait."""
    spark = topic.sparkSession
    loaded = _rows(spark, f"{base}/ledger").count() + _rows(spark, f"{base}/records").count()
    return topic.count(), loaded, 0, _rows(spark, f"{base}/rejects").count(), waiting_records(spark, base).count()


def accounts(spark: SparkSession, counts: dict[str, tuple[int, ...]]) -> DataFrame:
    """One row per job from the counts above."""
    return spark.createDataFrame([(job, *numbers) for job, numbers in counts.items()], ACCOUNT)
