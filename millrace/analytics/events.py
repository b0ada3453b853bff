"""Product-event analyses: retention, activity, purchases and data-quality checks.

Input is an event table with at least ``user_id``, ``event_type`` and ``event_time``
(``TIMESTAMP_NTZ``); some analyses also use ``points_spent`` and
``user_info.registration_date`` / ``user_info.country``.

Hot users are expected (one account may hold a large share of all rows).  Every
per-user step therefore first reduces rows with a partial aggregate (distinct user-days,
``min``/``max``/``min_by``), so the shuffle carries at most one row per user and day
from each task, never the raw rows of the hot user.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.times import epoch

# Scans over which full rows are dealt when their copies are counted.
ROW_SHARES = 8


def active_days(events: DataFrame, user: str = "user_id", time: str = "event_time") -> DataFrame:
    """Distinct ``(user_id, activity_date)`` pairs."""
    return events.select(F.col(user).alias("user_id"), F.to_date(time).alias("activity_date")).distinct()


def cohort_retention(
    events: DataFrame, days: int = 7, user: str = "user_id", time: str = "event_time"
) -> DataFrame:
    """Cohort size and users returning 1..``days`` days after their first active date.

    A cohort is the set of users sharing the calendar date of their earliest event.
    ``returned_users`` counts cohort users with an event on a date 1 to ``days`` days
    (inclusive) after the cohort date; ``retention_pct`` is the share in percent,
    rounded half-up to 2 places, 0 when nobody returns.

    Plan: distinct user-days (partial aggregate), one window per user over those few
    rows to find the first date, one aggregate per user, one per cohort.
    """
    per_day = active_days(events, user, time)
    w = Window.partitionBy("user_id")
    flagged = per_day.withColumn("cohort_date", F.min("activity_date").over(w)).withColumn(
        "gap", F.datediff("activity_date", "cohort_date")
    )
    per_user = flagged.groupBy("user_id").agg(
        F.min("cohort_date").alias("cohort_date"),
        F.max(F.col("gap").between(1, days).cast("int")).alias("returned"),
    )
    return (
        per_user.groupBy("cohort_date")
        .agg(
            F.count(F.lit(1)).alias("cohort_size"),
            F.sum("returned").cast("bigint").alias("returned_users"),
        )
        .withColumn(
            "retention_pct",
            F.round(100.0 * F.col("returned_users") / F.col("cohort_size"), 2).cast("double"),
        )
        .select("cohort_date", "cohort_size", "returned_users", "retention_pct")
    )


def first_and_last_activity(
    events: DataFrame,
    user: str = "user_id",
    time: str = "event_time",
    registration: str = "user_info.registration_date",
) -> DataFrame:
    """First and last event time, the registration date on the first event, and the row count.

    The registration date is the one carried by the earliest event (NULL stays NULL even
    when a later event has a date); among several events at the earliest time the latest
    non-NULL date wins.  The order of both is one decimal number: an aggregate of fixed
    width is hashed, so events are reduced to a row per user without being sorted.
    """
    reg = F.col(registration)

    def micros(at: Column) -> Column:
        return F.timestamp_diff("MICROSECOND", epoch(), at)

    # Earliest time first; at equal times, the latest non-NULL registration.  Microseconds of
    # any date up to the year 9999 stay below 3e17, so the last 18 digits hold the second part.
    second = F.coalesce(F.lit(3 * 10**17) - micros(reg), F.lit(10**18 - 1))
    order = micros(F.col(time)).cast("decimal(19,0)") * F.lit(10**18).cast("decimal(19,0)") + second.cast("decimal(19,0)")
    return events.groupBy(F.col(user).alias("user_id")).agg(
        F.min(time).alias("first_event_time"),
        F.min_by(reg, order).alias("registration_date"),
        F.max(time).alias("last_event_time"),
        F.count(F.lit(1)).alias("event_count"),
    )


def daily_active_users(events: DataFrame, user: str = "user_id", time: str = "event_time") -> DataFrame:
    """Distinct users and rows per calendar day (exact distinct count)."""
    return events.groupBy(F.to_date(time).alias("event_date")).agg(
        F.count_distinct(user).alias("active_users"),
        F.count(F.lit(1)).alias("events"),
    )


def purchase_points_by_country(
    events: DataFrame,
    purchase_type: str = "purchase",
    country: str = "user_info.country",
    points: str = "points_spent",
    user: str = "user_id",
) -> DataFrame:
    """Purchase rows, distinct buyers and points per registration country.

    Only rows whose ``event_type`` is exactly ``purchase_type``; a NULL country is its
    own row.
    """
    return (
        events.filter(F.col("event_type") == purchase_type)
        .groupBy(F.col(country).alias("country"))
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.count_distinct(user).alias("buyers"),
            F.sum(points).cast("bigint").alias("points"),
        )
    )


def duplicate_event_rows(events: DataFrame, time: str = "event_time") -> DataFrame:
    """Per event date: all rows, and rows that repeat an earlier identical row.

    ``repeated_rows`` = rows minus distinct full rows (NULLs equal).  Counting copies per
    full row is a partial aggregate, so each task ships one row per distinct row.  A task
    holds its distinct full rows in memory, so the rows are dealt by their hash over
    ``ROW_SHARES`` scans, each of which counts its own share.
    """
    share = F.pmod(F.xxhash64(*events.columns), F.lit(ROW_SHARES))
    parts = [
        events.filter(share == i).groupBy(*events.columns).agg(F.count(F.lit(1)).alias("__n")) for i in range(ROW_SHARES)
    ]
    return reduce(DataFrame.unionAll, parts).groupBy(F.to_date(time).alias("event_date")).agg(
        F.sum("__n").cast("bigint").alias("rows"),
        (F.sum("__n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
    )


def weekly_growth(events: DataFrame, user: str = "user_id", time: str = "event_time") -> DataFrame:
    """Per week (from Monday), users who are active, new, retained, returned or lost.

    Weeks without events between the first and the last one are included.  Only distinct
    user-weeks are shuffled, so a user has at most one row a week however many events they have.
    """
    week = F.to_date(F.date_trunc("week", F.to_date(F.col(time))))
    active = events.select(F.col(user).alias("user_id"), week.alias("week_start")).distinct()
    before = F.lag("week_start").over(Window.partitionBy("user_id").orderBy("week_start"))
    gap = F.datediff("week_start", "before")
    weeks = (
        active.withColumn("before", before)
        .groupBy("week_start")
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(F.col("before").isNull()).alias("new_users"),
            F.count_if(gap == 7).alias("retained_users"),
            F.count_if(gap > 7).alias("returned_users"),
        )
    )
    calendar = weeks.agg(F.min("week_start").alias("first"), F.max("week_start").alias("last")).filter("first IS NOT NULL")
    every = calendar.select(F.explode(F.expr("sequence(first, last, interval 7 days)")).alias("week_start"))
    counts = ["active_users", "new_users", "retained_users", "returned_users"]
    full = every.join(weeks, "week_start", "left").fillna(0, counts)
    # One row a week from here on.
    last_week = F.coalesce(F.lag("active_users").over(Window.orderBy("week_start")), F.lit(0))
    return full.select("week_start", *counts, (last_week - F.col("retained_users")).alias("lost_users"))
