"""Materialised rollup kept current from a stream of inserted events.

Every micro-batch appends the bitmap state of the rows it brings (see
:mod:`millrace.operators.rollup`); history is never recomputed.  The micro-batch id is
part of the state key, so a replayed batch repeats identical state rows, which the
report collapses: the view stays exact across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.operators.rollup import RollupStore
from millrace.sources.fs import locate_files


def maintain_rollup(
    spark: SparkSession,
    source: str,
    schema: StructType | str,
    store: RollupStore,
    checkpoint: str,
    file_glob: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Stream Parquet event files from ``source`` into ``store``; returns the query."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path, options = locate_files(spark, source, file_glob)
    events = reader.options(**options).parquet(path)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch, batch_id=batch_id)

    writer = events.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
