"""User activity rows with maps and arrays: device sessions, page sets, ratings.

Input columns: ``user_id``, ``activity_date``, ``sessions_by_device MAP<STRING,BIGINT>``,
``visited_pages ARRAY<STRING>``, ``usability_rating DOUBLE``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.relational import collect_unique

DEVICES = ("mobile", "desktop", "tablet")


def map_get(m: str, key: str, default: int = 0):
    """Value of ``key`` in map column ``m``, or ``default`` when the key is missing."""
    return F.coalesce(F.col(m).getItem(key), F.lit(default))


def device_sessions(activity: DataFrame) -> DataFrame:
    """Per row, mobile sessions and the mobile + desktop + tablet total (missing keys 0)."""
    total = map_get("sessions_by_device", DEVICES[0])
    for d in DEVICES[1:]:
        total = total + map_get("sessions_by_device", d)
    return activity.select(
        "user_id",
        "activity_date",
        map_get("sessions_by_device", "mobile").cast("bigint").alias("mobile"),
        total.cast("bigint").alias("total"),
    )


def lifetime_sessions(activity: DataFrame) -> DataFrame:
    """Total sessions per user over all map values, largest first."""
    row_total = F.aggregate(F.map_values("sessions_by_device"), F.lit(0).cast("bigint"), lambda a, x: a + F.coalesce(x, F.lit(0)))
    return (
        activity.groupBy("user_id")
        .agg(F.sum(row_total).cast("bigint").alias("sessions"))
        .orderBy(F.col("sessions").desc(), F.col("user_id"))
    )


def visited_pages(activity: DataFrame) -> DataFrame:
    """Distinct pages per user, ascending; an empty array when none."""
    return collect_unique(activity, "user_id", "visited_pages", name="pages")


def well_rated(activity: DataFrame, above: float = 3.5) -> DataFrame:
    """Activity rows rated strictly above ``above``, highest first."""
    return (
        activity.filter(F.col("usability_rating") > above)
        .select("user_id", "activity_date", "usability_rating")
        .orderBy(F.col("usability_rating").desc(), "user_id", "activity_date")
    )
