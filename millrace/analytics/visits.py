"""Visits of web clients: requests of one address without a long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import epoch
from millrace.operators.sequences import with_neighbours


def visitor_sessions(requests: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """One row per visit of ``requests`` (``ip, ts, endpoint, status, size``).

    A request more than ``pause_minutes`` after the one before it starts a new visit.  Requests are
    first counted per address, second and endpoint, and then numbered hour by hour, so an address
    with a large share of all requests is spread over many tasks.
    """
    counted = (
        requests.filter(F.col("ts").isNotNull())
        .groupBy("ip", "ts", "endpoint")
        .agg(
            F.count("*").alias("requests"),
            F.sum("size").alias("bytes_sent"),
            F.count_if(F.col("status").rlike("^[45]")).alias("errors"),
        )
        .withColumn("at", F.struct("ts", "endpoint"))
        .withColumn("hour", F.timestamp_diff("HOUR", epoch(), F.date_trunc("hour", "ts").cast("timestamp_ntz")))
    )
    pause = F.timestamp_diff("MICROSECOND", F.col("previous.ts"), F.col("ts"))
    begins = F.col("previous").isNull() | (pause > pause_minutes * 60_000_000)
    marked = with_neighbours(counted, ["ip"], "at", "hour", ["ts"]).withColumn("begins", begins).drop("previous", "following")
    numbered = with_neighbours(marked, ["ip"], "at", "hour", ["ts"], flag=F.col("begins")).withColumnRenamed("flagged", "visit")
    by_endpoint = numbered.groupBy("ip", "visit", "endpoint").agg(
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
        *[F.sum(c).alias(c) for c in ("requests", "bytes_sent", "errors")],
    )
    opening = F.min(F.struct("first", F.col("endpoint").isNull().alias("unknown"), "endpoint"))
    return by_endpoint.groupBy("ip", "visit").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("requests").alias("requests"),
        opening["endpoint"].alias("first_endpoint"),
        F.count("endpoint").alias("endpoints"),
        F.sum("bytes_sent").alias("bytes_sent"),
        F.sum("errors").alias("errors"),
    ).drop("visit")
