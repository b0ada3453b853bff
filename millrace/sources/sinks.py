"""Batch sinks: CSV and JSON files, table appends and replacements, previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# What a table declares beside its columns; readers skip names with an underscore.
DECLARED = "_declared"
DECLARED_SCHEMA = "defaults array<struct<name: string, type: string, value: string>>, sort_by array<string>"

from millrace.session import new_work_dir
from millrace.sources.fs import path_exists


def write_csv(df: DataFrame, uri: str, single_file: bool = False, mode: str = "overwrite") -> None:
    """CSV with a header to any Hadoop file system URI (local, HDFS, S3, ...).

    An empty DataFrame still produces a file holding only the header.
    ``single_file`` funnels the rows through one task; use it only for small reports.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).option("header", True).csv(uri)


def write_json(df: DataFrame, uri: str, single_file: bool = True, mode: str = "overwrite") -> None:
    """UTF-8 JSON lines, one object per row (a one-row report by default)."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).json(uri)


def create_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    partition_by: Sequence[str] = (),
    defaults: dict[str, object] | None = None,
    sort_by: Sequence[str] = (),
) -> bool:
    """Create an empty Parquet table at ``path`` unless something is already there.

    Idempotent: returns ``True`` when it created the table, ``False`` when the path
    existed.  ``defaults`` (values for columns that an insert leaves out) and the sort key
    ``sort_by`` are kept with the table, and :func:`append_rows` applies them.
    """
    if path_exists(spark, path):
        return False
    empty = spark.createDataFrame([], schema)
    unknown = {*(defaults or {}), *sort_by} - set(empty.columns)
    if unknown:
        raise ValueError(f"not columns of the table: {sorted(unknown)}")
    writer = empty.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if defaults or sort_by:
        values = [(c, empty.schema[c].dataType.simpleString(), str(v)) for c, v in (defaults or {}).items() if v is not None]
        spark.createDataFrame([(values, list(sort_by))], DECLARED_SCHEMA).write.json(f"{path.rstrip('/')}/{DECLARED}")
    return True


def _declared(spark: SparkSession, path: str) -> tuple[dict[str, Column], list[str]]:
    """The defaults and the sort key that a table was created with."""
    folder = f"{path.rstrip('/')}/{DECLARED}"
    if not path_exists(spark, folder):
        return {}, []
    row = spark.read.schema(DECLARED_SCHEMA).json(folder).first()
    return {d.name: F.lit(d.value).cast(d.type) for d in row.defaults}, row.sort_by


def with_declared(df: DataFrame, table: str) -> DataFrame:
    """``df`` with the defaults of the table at ``table`` for columns it lacks, and in its sort key's order."""
    defaults, sort_key = _declared(df.sparkSession, table)
    out = df.withColumns({name: value for name, value in defaults.items() if name not in df.columns})
    return out.sortWithinPartitions(*sort_key) if sort_key else out


def append_rows(
    df: DataFrame,
    target: str,
    columns: Sequence[str] | None = None,
    defaults: dict[str, object] | None = None,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> None:
    """Append rows to a Parquet table; named ``columns`` only, others take ``defaults``.

    ``sort_by`` orders rows inside each written file (a sort key), so Parquet min/max
    statistics let later filters skip row groups.  Both add to, or replace, what
    :func:`create_table` declared.
    """
    out = df.select(*columns) if columns else df
    declared, sort_key = _declared(df.sparkSession, target)
    sort_by = sort_by or sort_key
    for name, value in (declared | (defaults or {})).items():
        if name not in out.columns:
            out = out.withColumn(name, F.lit(value))
    if sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    writer = out.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def replace_table(df: DataFrame, target: str, partition_by: Sequence[str] = ()) -> None:
    """Replace a table wholesale, so reruns give the same table.

    ``target`` must not be a path that ``df`` reads from: write a new location instead.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    For a table that a job reads several times: its source is then read and decoded once.
    """
    path = f"{new_work_dir(df.sparkSession, purpose)}/staged"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partition(df: DataFrame, target: str, partition_col: str, value) -> None:
    """Write ``df`` as exactly one partition ``partition_col=value`` of ``target``.

    Rewriting the same partition replaces it, which makes the write idempotent: a block
    or micro-batch applied twice leaves the table unchanged.
    """
    df.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{partition_col}={value}")


def preview(df: DataFrame, n: int = 20, truncate: bool | int = True) -> None:
    """Print the schema and the first ``n`` rows of a batch DataFrame."""
    df.printSchema()
    df.show(n, truncate=truncate)


def preview_stream(df: DataFrame, n: int = 20, truncate: bool = True, output_mode: str = "append"):
    """Print each micro-batch of a streaming DataFrame to the console; returns the query."""
    return (
        df.writeStream.format("console")
        .option("numRows", n)
        .option("truncate", truncate)
        .outputMode(output_mode)
        .start()
    )
