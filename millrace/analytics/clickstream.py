"""Web clickstream analyses: daily events, users, sessions, purchases, durations, funnel.

Event times arrive as ``dd-MMM-yyyy HH:mm`` text (English month abbreviations); other
forms give NULL.  Sessions come with ids, so no sessionisation is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import parse_timestamp, seconds_between

TIME_FORMAT = "dd-MMM-yyyy HH:mm"
FUNNEL_STEPS = ("page_view", "add_to_cart", "checkout", "purchase")


def with_time(events: DataFrame, fmt: str = TIME_FORMAT) -> DataFrame:
    """Adds ``ts``, the event time parsed from its text form (NULL when unreadable)."""
    return events.withColumn("ts", parse_timestamp(F.col("timestamp"), fmt))


def daily_events(events: DataFrame, distinct_ids: bool = False) -> DataFrame:
    """Rows with an event id per date (repeats counted); NULL date its own row.

    ``distinct_ids=True`` counts each event id once per day instead.
    """
    counted = F.count_distinct("event_id") if distinct_ids else F.count("event_id")
    return events.groupBy(F.to_date("ts").alias("event_date")).agg(counted.alias("events"))


def users_and_sessions(events: DataFrame) -> DataFrame:
    """One row: all distinct users sorted, and the number of distinct sessions.

    The user list is one array by definition; it is gathered as a set (partial
    aggregation), so it holds one entry per distinct user.
    """
    return events.agg(
        F.array_sort(F.collect_set("user_id")).alias("users"),
        F.count_distinct("session_id").alias("sessions"),
    )


def sessions_per_user(events: DataFrame) -> DataFrame:
    """Distinct sessions per user."""
    return events.groupBy("user_id").agg(F.count_distinct("session_id").alias("sessions"))


def events_per_session(events: DataFrame) -> DataFrame:
    """Rows per user and session."""
    return events.groupBy("user_id", "session_id").agg(F.count(F.lit(1)).alias("events"))


def purchase_stats(events: DataFrame, purchase_type: str = "purchase") -> DataFrame:
    """Count, sum and mean (half-up, 2 places) of known purchase amounts."""
    return events.filter(F.col("event_type") == purchase_type).agg(
        F.count("amount").alias("purchases_with_amount"),
        F.sum("amount").alias("total_amount"),
        F.round(F.avg("amount"), 2).alias("avg_amount"),
    )


def session_durations(events: DataFrame) -> DataFrame:
    """First and last time per user and session and the whole seconds between them."""
    return (
        events.groupBy("user_id", "session_id")
        .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"))
        .withColumn("duration_seconds", seconds_between("session_start", "session_end"))
    )


def mean_session_duration(durations: DataFrame) -> DataFrame:
    """Mean of the known session durations, half-up to 2 places."""
    return durations.agg(F.round(F.avg("duration_seconds"), 2).alias("mean_duration_seconds"))


def session_funnel(events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Sessions with at least one event of each step type (order of events not required).

    Every step gets a row, 0 when no session reached it.
    """
    spark = events.sparkSession
    step_table = spark.createDataFrame([(s, i) for i, s in enumerate(steps)], "step string, position int")
    reached = (
        events.filter(F.col("event_type").isin(list(steps)))
        .select(F.col("event_type").alias("step"), "user_id", "session_id")
        .distinct()
        .groupBy("step")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    return (
        step_table.join(reached, "step", "left")
        .select("step", F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"), "position")
        .orderBy("position")
        .drop("position")
    )
