"""Batch readers: Parquet tables, CSV, text lines, Avro, JSON documents, JDBC, file listings."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``<root>/<name>.parquet``.

    Column pruning and filter push-down reach the scan because the result is an
    ordinary lazy relation.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_parquet(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Parquet scan of one path or many."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.parquet(*paths)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    infer: bool = False,
    sep: str = ",",
) -> DataFrame:
    """CSV with a header row.

    Three modes: an explicit ``schema``; ``infer=True`` (an extra pass over the data,
    avoid on large inputs); or neither, which reads every column as text.
    """
    reader = spark.read.option("header", True).option("sep", sep)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, in a single ``value`` column."""
    return spark.read.text(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Avro scan with the schema stored in the files.

    The short format name needs the spark-avro package on the class path; when it is
    registered only under its class name, that name is used instead.
    """
    try:
        return spark.read.format("avro").load(path)
    except Exception as short_name_error:  # the short name is unknown without the package
        try:
            return spark.read.format("org.apache.spark.sql.avro.AvroFileFormat").load(path)
        except Exception:
            raise short_name_error from None


def read_documents(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON documents whose fields vary; absent fields read as NULL.

    Accepts one JSON array per file or one document per line.  Give ``schema`` for
    large inputs so that Spark does not scan everything to infer it.
    """
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_database(
    spark: SparkSession,
    url: str,
    table: str,
    where: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Full or filtered read of a database table over JDBC.

    ``where`` is sent to the database; with ``partition_column`` and bounds the read is
    split into ``num_partitions`` parallel range queries.  Credentials belong in
    ``properties`` taken from configuration, never in code.
    """
    source = f"(SELECT * FROM {table} WHERE {where}) AS src" if where else table
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def from_rows(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    """A small table from literal rows (maps, arrays and dates included)."""
    return spark.createDataFrame(list(rows), schema)


def file_inventory(
    spark: SparkSession,
    root: str,
    expected: DataFrame | None = None,
    glob: str = "*",
) -> DataFrame:
    """List stored objects under ``root`` and, optionally, which expected names exist.

    The listing is a distributed scan of file metadata (no contents are read).  Without
    ``expected`` it returns ``path, name, size, modified``.  With ``expected`` (a
    DataFrame with a ``name`` column) it returns one row per expected name with
    ``exists`` and, when present, ``size`` and ``modified``.  Note: Spark's file listing
    skips zero-byte files.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(
            F.col("path"),
            F.regexp_extract("path", r"([^/]+)$", 1).alias("name"),
            F.col("length").alias("size"),
            F.col("modificationTime").cast("timestamp_ntz").alias("modified"),
        )
    )
    if expected is None:
        return listing
    found = listing.groupBy("name").agg(
        F.sum("size").alias("size"), F.max("modified").alias("modified"), F.count("*").alias("copies")
    )
    return (
        expected.select("name")
        .distinct()
        .join(found, "name", "left")
        .select(
            "name",
            F.col("copies").isNotNull().alias("exists"),
            "size",
            "modified",
        )
    )
