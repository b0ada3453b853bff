"""Batch imports sent over a topic and closed by ``import_end`` markers.

Within one topic partition, the records after the previous marker (or the start) up to a
marker form that marker's import.  Assigning records to markers is an "as-of" lookup
(the next marker at or after each record's offset in the same partition).  It is done
without a range join and without gathering a whole partition in one task:

1. offsets are cut into fixed chunks; within a ``(partition, chunk)`` a window finds the
   next marker for each record (a chunk is bounded by the chunk size);
2. records with no marker later in their chunk take the first marker of the nearest
   later chunk, found on a table with one row per chunk that holds a marker.

Records after the last marker of a partition belong to an open import and are not loaded.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from millrace.functions.numbers import whole_number
from millrace.functions.times import at
from millrace.operators.maintenance import check_freshness, expected_days
from millrace.sources.fs import list_names, path_exists, write_text
from millrace.sources.sinks import write_partition
from millrace.sources.topics import CORRUPT, parse_once, read_topic

# Scalars are read as text, so that a quoted number loses nothing but its quotes.
IMPORT_SCHEMA = StructType(
    [
        StructField("type", StringType()),
        StructField("table", StringType()),
        StructField("import_date", StringType()),
        StructField("row_count", StringType()),
        StructField("id", StringType()),
        StructField("product", StringType()),
        StructField("amount", StringType()),
        StructField("region", StringType()),
        StructField(CORRUPT, StringType()),
    ]
)

MARKER_TYPE = "import_end"
CHUNK = 1_000_000


def decode_imports(messages: DataFrame, with_reason: bool = False) -> DataFrame:
    """Decoded messages with ``kind`` = ``marker``, ``record`` or NULL (unusable).

    ``with_reason`` adds why a message is unusable: ``null value``, ``bad json`` or ``no id``.
    """
    d = parse_once(messages.withColumn("__null", F.col("value").isNull()), IMPORT_SCHEMA, ["partition", "offset", "__null"])
    ok = F.col(f"j.{CORRUPT}").isNull() & F.col("j").isNotNull()
    kind = (
        F.when(ok & (F.col("j.type") == MARKER_TYPE), F.lit("marker"))
        .when(ok & F.col("j.id").isNotNull(), F.lit("record"))
    )
    reason = F.when(kind.isNull(), F.when(F.col("__null"), "null value").when(ok, "no id").otherwise("bad json")).alias("reason")
    extra = [reason] if with_reason else []
    return d.select("partition", "offset", kind.alias("kind"), "j.*", *extra).drop(CORRUPT).withColumns(
        {
            "row_count": whole_number(F.col("row_count")),
            "id": whole_number(F.col("id")),
            "amount": F.col("amount").try_cast("double"),
        }
    )


def markers(decoded: DataFrame) -> DataFrame:
    """One row per ``import_end`` marker: table, import date and declared count."""
    return decoded.filter(F.col("kind") == "marker").select(
        F.col("partition").alias("marker_partition"),
        F.col("offset").alias("marker_offset"),
        F.col("table").alias("table_name"),
        F.try_to_date(F.col("import_date"), "yyyy-MM-dd").alias("last_import_date"),
        F.col("row_count").alias("declared_rows"),
    )


def assign_to_markers(decoded: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Records with ``marker_offset``, the offset of the marker that closes them (NULL if open)."""
    rows = decoded.filter(F.col("kind").isin("marker", "record")).withColumn(
        "__chunk", F.floor(F.col("offset") / F.lit(chunk))
    )
    # 1. The next marker at or after each row inside its (partition, chunk).
    w = (
        Window.partitionBy("partition", "__chunk")
        .orderBy(F.desc("offset"))  # backwards, so that the frame only ever grows
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows = rows.withColumn("__next", F.min(F.when(F.col("kind") == "marker", F.col("offset"))).over(w))
    records = rows.filter(F.col("kind") == "record")
    # 2. Records with no later marker in their chunk: the first marker of the nearest later
    # chunk that holds one.  Worked out on a table of one row per chunk, where marker
    # chunks sort before open chunks of the same number, so a chunk never closes itself.
    marker_chunks = (
        rows.filter(F.col("kind") == "marker")
        .groupBy("partition", "__chunk")
        .agg(F.min("offset").alias("__first"))
        .withColumn("__kind", F.lit(0))
    )
    open_chunks = (
        records.filter(F.col("__next").isNull())
        .select("partition", "__chunk")
        .distinct()
        .withColumn("__first", F.lit(None).cast("long"))
        .withColumn("__kind", F.lit(1))
    )
    cw = (
        Window.partitionBy("partition")
        .orderBy(F.desc("__chunk"), F.desc("__kind"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    later = (
        marker_chunks.unionByName(open_chunks)
        .withColumn("__later", F.min("__first").over(cw))
        .filter(F.col("__kind") == 1)
        .select("partition", "__chunk", "__later")
    )
    resolved = records.join(later, ["partition", "__chunk"], "left")
    out = resolved.withColumn("marker_offset", F.coalesce(F.col("__next"), F.col("__later")))
    return out.drop("__chunk", "__next", "__later")


def closed_records(decoded: DataFrame, chunk: int = CHUNK, assigned: DataFrame | None = None) -> DataFrame:
    """Records of closed imports with the closing marker's table name.

    Columns ``id, product, amount, region, table_name, marker_partition, marker_offset``.
    Pass ``assigned`` (the result of :func:`assign_to_markers`) when already computed.
    """
    if assigned is None:
        assigned = assign_to_markers(decoded, chunk)
    assigned = assigned.filter(F.col("marker_offset").isNotNull())
    m = markers(decoded).select("marker_partition", "marker_offset", "table_name")
    return assigned.join(
        m,
        (assigned["partition"] == m["marker_partition"]) & (assigned["marker_offset"] == m["marker_offset"]),
    ).select("id", "product", "amount", "region", "table_name", "marker_partition", m["marker_offset"])


def import_ledger(decoded: DataFrame, as_of: _dt.datetime, chunk: int = CHUNK) -> DataFrame:
    """One ledger row per marker: declared (as sent) and actually received record counts."""
    return ledger_from_closed(markers(decoded), closed_records(decoded, chunk), as_of)


def ledger_from_closed(marker_rows: DataFrame, closed: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Ledger rows from the markers and the records they closed (see :func:`closed_records`)."""
    loaded = closed.groupBy("marker_partition", "marker_offset").agg(F.count(F.lit(1)).alias("loaded_rows"))
    return (
        marker_rows
        .join(loaded, ["marker_partition", "marker_offset"], "left")
        .select(
            "marker_partition",
            "marker_offset",
            "table_name",
            "last_import_date",
            "declared_rows",
            F.coalesce(F.col("loaded_rows"), F.lit(0)).cast("bigint").alias("loaded_rows"),
            at(as_of).alias("load_timestamp"),
        )
    )


def count_mismatches(ledger: DataFrame) -> DataFrame:
    """Completed imports whose declared count differs from the records received."""
    return ledger.filter(~F.col("declared_rows").eqNullSafe(F.col("loaded_rows"))).select(
        "marker_partition",
        "marker_offset",
        "table_name",
        "last_import_date",
        "declared_rows",
        "loaded_rows",
        (F.col("loaded_rows") - F.col("declared_rows")).alias("difference"),
    )


def freshness_alerts(spark: SparkSession, ledger: DataFrame, tables: list[str], first: _dt.date, last: _dt.date) -> DataFrame:
    """Every expected ``(table_name, day)`` with no completed import for that exact day."""
    expected = expected_days(spark.createDataFrame([(t,) for t in tables], "table_name string"), first, last)
    done = ledger.select("table_name", F.col("last_import_date").alias("day"))
    return check_freshness(done, expected)


def _last_batch(spark: SparkSession, base: str) -> int:
    """The last micro-batch that the load below ``base`` finished, or -1."""
    return max((int(n) for n in list_names(spark, f"{base}/_checkpoint/commits") if n.isdigit()), default=-1)


def run_starts(spark: SparkSession, base: str) -> list[int]:
    """The first micro-batch of each run of the load, in order."""
    runs = sorted(tuple(map(int, n.split("_"))) for n in list_names(spark, f"{base}/runs") if not n.startswith("."))
    return [first for _, first in runs]


def ledger_history(spark: SparkSession, base: str) -> DataFrame:
    """The ledger with the run and the micro-batch that loaded each import."""
    starts = F.array(*[F.lit(b) for b in run_starts(spark, base)])
    run = F.size(F.filter(starts, lambda first: first <= F.col("batch_id")))
    return spark.read.parquet(f"{base}/ledger").select(
        "marker_partition", "marker_offset", "table_name", "last_import_date", "declared_rows", "loaded_rows",
        run.alias("run"), F.col("batch_id").cast("bigint").alias("batch_id"),
    )


def waiting_records(spark: SparkSession, base: str) -> DataFrame:
    """``partition, offset`` of the records that wait for their marker after the last micro-batch."""
    schema, path = "partition int, offset bigint", f"{base}/open/batch_id={_last_batch(spark, base)}"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def run_marked_import_load(
    spark: SparkSession,
    source: str,
    base: str,
    as_of: _dt.datetime,
    kafka_servers: str | None = None,
    file_glob: str | None = None,
    available_now: bool = True,
    chunk: int = CHUNK,
):
    """Stream imports into ``<base>/records`` with a ledger in ``<base>/ledger``.

    Each micro-batch ``N`` works on the records still open after batch ``N - 1`` (kept in
    ``<base>/open``) plus its own messages, so its cost follows the open imports, not
    the history.  Imports closed by the batch's markers are loaded: their records first,
    their ledger rows after them, each as the partition ``batch_id=N``.  The records
    still open are written as ``open/batch_id=N`` for the next batch.  A replayed batch
    rewrites the same partitions from the same inputs, so no import is loaded twice.
    Messages that are neither marker nor record go to ``<base>/rejects`` with the reason.
    Each start of the load is noted in ``<base>/runs`` with its first batch.

    Messages of one topic partition must arrive in offset order (as Kafka delivers
    them): a record arriving after the marker that should have closed it stays open.
    """
    records_path, ledger_path, open_path = f"{base}/records", f"{base}/ledger", f"{base}/open"
    write_text(spark, f"{base}/runs/{len(run_starts(spark, base)) + 1}_{_last_batch(spark, base) + 1}", "")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        messages = decode_imports(batch, with_reason=True).persist()
        write_partition(messages.filter(F.col("kind").isNull()).select("partition", "offset", "reason"), f"{base}/rejects", "batch_id", batch_id)
        decoded = messages.filter(F.col("kind").isNotNull()).drop("reason")
        rows = decoded
        if batch_id > 0 and path_exists(spark, f"{open_path}/batch_id={batch_id - 1}"):
            previous = spark.read.parquet(f"{open_path}/batch_id={batch_id - 1}")
            rows = previous.unionByName(decoded)
        rows = rows.persist()
        assigned = assign_to_markers(rows, chunk).persist()
        closed = closed_records(rows, chunk, assigned=assigned).persist()
        write_partition(closed.drop("marker_partition", "marker_offset"), records_path, "batch_id", batch_id)
        write_partition(ledger_from_closed(markers(rows), closed, as_of), ledger_path, "batch_id", batch_id)
        still_open = rows.join(
            assigned.filter(F.col("marker_offset").isNull()).select("partition", "offset"),
            ["partition", "offset"],
            "left_semi",
        )
        write_partition(still_open, open_path, "batch_id", batch_id)
        for df in (closed, assigned, rows, messages):
            df.unpersist()

    stream = read_topic(spark, source, stream=True, kafka_servers=kafka_servers, file_glob=file_glob)
    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{base}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
