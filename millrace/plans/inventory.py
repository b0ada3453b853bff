"""Job: inventory of the raw-table folder against the tables the library reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.tables import file_inventory as list_files

# Raw tables read by the jobs of this package, one Parquet file each.
RAW_TABLES = [
    "user_events", "receipt_messages", "user_change_messages", "login_messages", "import_messages",
    "submission_forms", "retail_transactions", "sensor_lines", "access_lines", "clickstream_events",
    "titles", "product_documents",
]


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Which raw tables exist under ``root``, with their size and modification time."""
    expected = spark.createDataFrame([(f"{t}.parquet",) for t in RAW_TABLES], "name string")
    return list_files(spark, root, expected, glob="*.parquet")
