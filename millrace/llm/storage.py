"""Tables written between the steps of one job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.session import new_work_dir


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it again.

    This ends the lineage: a lost executor costs a read, not the work before it.  It
    also tells the planner the true size of the table, so that it broadcasts a side of a
    join only when that side is small.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
