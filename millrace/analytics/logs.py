"""Sensor-log and web-access-log analyses over parsed lines.

Parsing lives in :mod:`millrace.operators.parsing`; these functions take the accepted
rows.  Repeated lines count each time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.relational import share_where, top_frequent
from millrace.operators.sequences import with_neighbours

# Sensor limits: a reading is over when both values are strictly above them.
PRESSURE_LIMIT = 10.0
TEMPERATURE_LIMIT = 26.0


def status_counts(readings: DataFrame) -> DataFrame:
    """Readings per status (exact text)."""
    return readings.groupBy("status").agg(F.count(F.lit(1)).alias("readings"))


def errors_by_sensor(readings: DataFrame, status: str = "ERROR") -> DataFrame:
    """Readings with the given status per sensor."""
    return readings.filter(F.col("status") == status).groupBy("sensor_id").agg(F.count(F.lit(1)).alias("errors"))


def error_episodes(readings: DataFrame, status: str = "ERROR") -> DataFrame:
    """Each unbroken run of times at which a sensor reported ``status``, and when it recovered.

    A sensor fails at a time if any of its readings then has the status.  A time without one ends
    the run; a gap in time doesn't.  Runs are numbered by the good times before them, day by day, so
    a sensor that sends very many readings is spread over many tasks.
    """
    failed = F.col("status") == status
    times = readings.groupBy("sensor_id", "ts").agg(
        F.count_if(failed).alias("errors"), F.max(F.when(failed, F.col("temperature"))).alias("temperature")
    )
    good = F.col("errors") == 0
    counted = with_neighbours(times.withColumn("day", F.to_date("ts")), ["sensor_id"], "ts", "day", ["ts"], flag=good)
    run = F.col("flagged") - F.when(good, 1).otherwise(0)  # the good time after a run has the run's number
    return (
        counted.groupBy("sensor_id", run.alias("run"))
        .agg(
            F.min(F.when(~good, F.col("ts"))).alias("start_time"),
            F.max(F.when(~good, F.col("ts"))).alias("end_time"),
            F.sum("errors").alias("error_readings"),
            F.max("temperature").alias("max_temperature"),
            F.min(F.when(good, F.col("ts"))).alias("recovered_at"),
        )
        .filter(F.col("start_time").isNotNull())
        .drop("run")
    )


def hourly_series(readings: DataFrame, measures: Sequence[str] = ("temperature", "pressure"), longest_gap: int = 24) -> DataFrame:
    """An even hourly series per sensor and measure: the mean of each hour's known values.

    Hours without one lie on the straight line between the measured hours around them, if these
    are at most ``longest_gap`` hours apart; longer gaps stay open.  ``readings`` counts the
    known values of an hour.  The window runs over one row an hour, never over single readings.
    """
    known = readings.select(
        "sensor_id",
        F.date_trunc("hour", F.col("ts")).cast("timestamp_ntz").alias("hour"),
        F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])),
    ).filter(F.col("value").isNotNull())
    hours = known.groupBy("sensor_id", "measure", "hour").agg(F.avg("value").alias("value"), F.count("value").alias("readings"))
    following = Window.partitionBy("sensor_id", "measure").orderBy("hour")
    gap = F.timestamp_diff("HOUR", F.col("hour"), F.col("next.hour"))
    spaced = hours.withColumn("next", F.lead(F.struct("hour", "value")).over(following)).withColumn("gap", gap)
    last = F.when(F.col("gap") <= longest_gap, F.col("gap") - 1).otherwise(0)
    rows = spaced.withColumn("step", F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long"))))
    measured = F.col("step") == 0
    slope = (F.col("next.value") - F.col("value")) / F.col("gap")
    return rows.select(
        "sensor_id",
        "measure",
        (F.col("hour") + F.make_interval(hours=F.col("step").cast("int"))).alias("hour"),
        F.when(measured, F.col("value")).otherwise(F.col("value") + slope * F.col("step")).alias("value"),
        F.when(measured, F.col("readings")).otherwise(0).alias("readings"),
    )


def mean_temperature(readings: DataFrame) -> DataFrame:
    """Mean of known temperatures, rounded half-even to 2 places (NULL when none)."""
    return readings.agg(F.bround(F.avg("temperature"), 2).alias("mean_temperature"))


def error_code_counts(readings: DataFrame) -> DataFrame:
    """Readings per non-NULL error code, whatever the status, sorted as text."""
    return (
        readings.filter(F.col("error_code").isNotNull())
        .groupBy("error_code")
        .agg(F.count(F.lit(1)).alias("readings"))
        .orderBy("error_code")
    )


def over_limits(readings: DataFrame, pressure: float = PRESSURE_LIMIT, temperature: float = TEMPERATURE_LIMIT) -> DataFrame:
    """Readings strictly above both limits; NULL never qualifies."""
    return readings.filter((F.col("pressure") > pressure) & (F.col("temperature") > temperature)).select(
        "ts", "sensor_id", "temperature", "pressure"
    )


def traffic_summary(requests: DataFrame) -> DataFrame:
    """Request count, mean response size (unknown sizes are 0) and exact distinct IPs."""
    return requests.agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg("size").alias("mean_size"),
        F.count_distinct("ip").alias("distinct_ips"),
    )


def status_code_counts(requests: DataFrame) -> DataFrame:
    """Requests per status text."""
    return requests.groupBy("status").agg(F.count(F.lit(1)).alias("requests"))


def success_rate(requests: DataFrame, status: str = "200") -> DataFrame:
    """Percentage of requests with exactly the given status; 0 for no requests."""
    return share_where(requests, F.coalesce(F.col("status") == status, F.lit(False)), "success_pct")


def top_endpoints(requests: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most requested endpoints (NULL excluded, ties by endpoint)."""
    return top_frequent(requests, "endpoint", k, name="endpoint", count_name="requests", drop_nulls=True)


def method_counts(requests: DataFrame) -> DataFrame:
    """Requests per HTTP method; NULL is its own row."""
    return requests.groupBy("method").agg(F.count(F.lit(1)).alias("requests"))


def top_client_ips(requests: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest IPs with the share of their requests answered 4xx or 5xx."""
    error = F.col("status").startswith("4") | F.col("status").startswith("5")
    per_ip = requests.groupBy("ip").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.coalesce(error, F.lit(False))).alias("__errors")
    )
    return (
        per_ip.orderBy(F.col("requests").desc(), F.col("ip").asc())
        .limit(k)
        .select("ip", "requests", (F.lit(100.0) * F.col("__errors") / F.col("requests")).alias("error_pct"))
    )
