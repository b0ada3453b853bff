"""Table maintenance: updates, deletes, audits, exports, lifetimes, archives, freshness.

Parquet tables are immutable, so every change returns a new snapshot DataFrame; callers
write it to a new location (never over the path being read) or into a partition.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.times import at
from millrace.operators.rollup import keep_younger


def update_where(
    df: DataFrame,
    predicate: Column,
    assignments: Mapping[str, Column | object],
    first_only_by: Sequence[Column] | None = None,
) -> DataFrame:
    """Set columns on rows matching ``predicate`` (NULL does not match).

    With ``first_only_by`` exactly one row is updated, the first matching one in that order.
    It is found with a global ``min`` of the order key, not a sort; of rows with equal keys,
    a hash of the whole row decides, and of equal rows any one is taken.
    """
    match = F.coalesce(predicate, F.lit(False))
    if first_only_by is not None:
        keyed = df.withColumn("__key", F.when(match, F.struct(*first_only_by, F.xxhash64(*df.columns))))
        first = keyed.agg(F.min("__key").alias("__first"))
        tagged = keyed.join(first, F.col("__key") == F.col("__first"), "left")
        hits = tagged.filter(F.col("__first").isNotNull())  # equal rows only
        place = F.row_number().over(Window.partitionBy("__first").orderBy("__key"))
        rows = tagged.filter(F.col("__first").isNull()).withColumn("__place", F.lit(0)).unionByName(hits.withColumn("__place", place))
        changed = {
            c: F.when(F.col("__place") == 1, v if isinstance(v, Column) else F.lit(v)).otherwise(F.col(c)) for c, v in assignments.items()
        }
        return rows.withColumns(changed).drop("__key", "__first", "__place")
    return df.withColumns(
        {c: F.when(match, v if isinstance(v, Column) else F.lit(v)).otherwise(F.col(c)) for c, v in assignments.items()}
    )


def update_from(df: DataFrame, changes: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """Apply keyed new values: columns of ``changes`` replace those of matching rows."""
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in changes.columns if c not in keys]
    renamed = changes.select(*keys, *[F.col(c).alias(f"__new_{c}") for c in cols], F.lit(True).alias("__hit"))
    joined = df.join(renamed, keys, "left")
    return joined.withColumns(
        {c: F.when(F.col("__hit"), F.col(f"__new_{c}")).otherwise(F.col(c)) for c in cols}
    ).select(*df.columns)


def set_field(df: DataFrame, name: str, value) -> DataFrame:
    """Add or overwrite a column (or a ``struct.field``) on every row."""
    v = value if isinstance(value, Column) else F.lit(value)
    if "." in name:
        head, field = name.split(".", 1)
        return df.withColumn(head, F.col(head).withField(field, v))
    return df.withColumn(name, v)


def delete_where(df: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """Remove matching rows; a NULL predicate keeps the row.

    Returns the kept rows and a one-row ``deleted`` count of the removed ones.
    """
    match = F.coalesce(predicate, F.lit(False))
    return df.filter(~match), df.agg(F.count_if(match).alias("deleted"))


def expire(df: DataFrame, time_col: str, days: int, as_of: _dt.datetime) -> DataFrame:
    """Keep rows still within their lifetime: ``time + days > as_of``."""
    return df.filter(keep_younger(time_col, days, as_of))


def changed_fields(old: dict[str, Column], new: dict[str, Column]) -> Column:
    """``(field_changed, old_value, new_value)`` for each field of two images that differs.

    Fields are compared null-safely and case-sensitively: NULL to value and value to NULL count.
    """
    entries = [F.struct(F.lit(f).alias("field_changed"), old[f].alias("old_value"), new[f].alias("new_value")) for f in old]
    return F.filter(F.array(*entries), lambda e: ~e["old_value"].eqNullSafe(e["new_value"]))


def audit_changes(
    before: DataFrame,
    after: DataFrame,
    key: str,
    fields: Sequence[str],
    changed_at: Column | None = None,
    changed_by: Column | None = None,
) -> DataFrame:
    """One audit row per changed field between two snapshots of a keyed table.

    Fields are compared as in ``changed_fields``.  Inserted and deleted keys are not audited.  Output columns:
    ``user_id`` (the key), ``changed_at``, ``changed_by``, ``field_changed``,
    ``old_value``, ``new_value`` (values as text).
    """
    b = before.select(F.col(key).alias("__k"), *[F.col(f).cast("string").alias(f"__old_{f}") for f in fields])
    a = after.select(
        F.col(key).alias("__k"),
        *[F.col(f).cast("string").alias(f"__new_{f}") for f in fields],
        (changed_at if changed_at is not None else F.lit(None).cast("timestamp_ntz")).alias("changed_at"),
        (changed_by if changed_by is not None else F.lit(None).cast("string")).alias("changed_by"),
    )
    pairs = b.join(a, "__k", "inner")
    differing = changed_fields({f: F.col(f"__old_{f}") for f in fields}, {f: F.col(f"__new_{f}") for f in fields})
    return pairs.select(F.col("__k").alias("user_id"), "changed_at", "changed_by", F.inline(differing))


def export_day(audit: DataFrame, day: _dt.date, uri_prefix: str, time_col: str = "changed_at") -> tuple[DataFrame, str]:
    """Write one calendar day of rows as CSV with a header, named by the day.

    The day runs midnight to midnight (UTC).  The output is a folder of part files, each
    with a header, so a large day is written in parallel.  An empty day still writes a
    header-only file.  Returns the exported rows and the output location.
    """
    rows = audit.filter(F.to_date(time_col) == F.lit(day))
    target = f"{uri_prefix.rstrip('/')}_{day.isoformat()}.csv"
    rows.write.mode("overwrite").option("header", True).csv(target)
    return rows, target


def inactive_users(
    events: DataFrame,
    as_of: _dt.datetime,
    registered_days: int = 30,
    idle_days: int = 14,
    user: str = "user_id",
    time: str = "event_time",
    registration: str = "user_info.registration_date",
) -> DataFrame:
    """Users registered and last seen strictly before the two cut-offs (one row each).

    The registration date is the one on the user's earliest event; a NULL registration
    never qualifies.
    """
    from millrace.analytics.events import first_and_last_activity

    activity = first_and_last_activity(events, user=user, time=time, registration=registration)
    return activity.filter(
        (F.col("registration_date") < at(as_of - _dt.timedelta(days=registered_days)))
        & (F.col("last_event_time") < at(as_of - _dt.timedelta(days=idle_days)))
    ).select(F.col("user_id").alias(user))


def archive_inactive(
    events: DataFrame,
    as_of: _dt.datetime,
    registered_days: int = 30,
    idle_days: int = 14,
    user: str = "user_id",
    time: str = "event_time",
    registration: str = "user_info.registration_date",
    users: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split events into those of inactive users (to archive) and the rest.

    Returns ``(archived_events, remaining_events, users)``; pass ``users`` (for example a
    stored copy of :func:`inactive_users`) to avoid computing the set again.  Archived
    plus remaining equals the input, repeats included.
    """
    if users is None:
        users = inactive_users(events, as_of, registered_days, idle_days, user, time, registration)
    archived = events.join(users, user, "left_semi")
    remaining = events.join(users, user, "left_anti")
    return archived, remaining, users


def archive_report(users: DataFrame, as_of: _dt.datetime, user: str = "user_id") -> DataFrame:
    """Exactly one row: the report date, the number of archived users and their ids ascending.

    The ids are gathered into one array because the report lists them; the set is made
    distinct first, so the array holds one entry per archived user.
    """
    ids = users.select(F.col(user).alias("uid")).distinct()
    return ids.agg(
        F.count(F.lit(1)).alias("archived_users_count"),
        F.array_sort(F.collect_list("uid")).alias("archived_user_ids"),
    ).select(
        F.lit(as_of.date()).alias("report_date"),
        "archived_users_count",
        F.coalesce(F.col("archived_user_ids"), F.array().cast("array<bigint>")).alias("archived_user_ids"),
    )


def check_freshness(ledger: DataFrame, expected: DataFrame) -> DataFrame:
    """Expected ``(table_name, day)`` pairs that have no import in the ledger.

    ``ledger`` needs ``table_name`` and ``day`` (the import date); counts do not matter.
    An anti join, so the ledger is never gathered anywhere.
    """
    done = ledger.select("table_name", "day").distinct()
    return expected.join(done, ["table_name", "day"], "left_anti")


def expected_days(tables: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """Every ``(table_name, day)`` from ``first`` to ``last`` inclusive for the given tables."""
    return tables.select(
        "table_name",
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("day"),
    )


def first_rows(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """The first row per key in ``order_by`` order (keeps whole rows)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")
