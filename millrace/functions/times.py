"""Time expressions.

All times are handled as ``TIMESTAMP_NTZ`` wall-clock values in UTC, which is how the
Parquet tables store them.  Conversions from epoch numbers are done arithmetically
from the epoch, so results never depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def at(moment: _dt.datetime) -> Column:
    """A wall-clock timestamp literal.

    Built from text: a Python ``datetime`` literal would be read in the Python
    process's zone and cast in the session's, which shifts it when the two differ.
    """
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch() -> Column:
    """The epoch, 1970-01-01 00:00:00, as a wall-clock timestamp literal."""
    return at(_dt.datetime(1970, 1, 1))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str, fmt: str | None = None) -> Column:
    """Parse text to a UTC wall-clock timestamp; unreadable text gives NULL.

    Without ``fmt`` the text must be ISO 8601 (``2026-03-02T10:09:45[.ffffff]``); a
    trailing ``Z`` is accepted.  With ``fmt`` a Spark datetime pattern is used, e.g.
    ``dd-MMM-yyyy HH:mm`` (English month abbreviations).
    """
    c = _col(c)
    if fmt is None:
        text = F.regexp_replace(c, "Z$", "")
        # Only ISO shapes; a bare year or a date alone is not a point in time.
        iso = text.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?$")
        return F.when(iso, text.try_cast("timestamp_ntz"))
    return F.try_to_timestamp(c, F.lit(fmt)).cast("timestamp_ntz")


def epoch_micros_to_timestamp(c: Column | str) -> Column:
    """Epoch microseconds (BIGINT) to a UTC wall-clock timestamp."""
    return F.timestamp_add("MICROSECOND", _col(c).cast("bigint"), epoch())


def epoch_millis_to_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds (BIGINT) to a UTC wall-clock timestamp."""
    return F.timestamp_add("MILLISECOND", _col(c).cast("bigint"), epoch())


def epoch_seconds_to_timestamp(c: Column | str) -> Column:
    """Epoch seconds with a fraction (DOUBLE) to a timestamp, rounded to microseconds."""
    micros = F.round(_col(c).cast("double") * F.lit(1_000_000.0)).cast("bigint")
    return F.timestamp_add("MICROSECOND", micros, epoch())


def to_epoch_seconds(c: Column | str) -> Column:
    """A UTC wall-clock timestamp to fractional epoch seconds (DOUBLE)."""
    return F.timestamp_diff("MICROSECOND", epoch(), _col(c)).cast("double") / F.lit(1_000_000.0)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (truncated toward zero)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def calendar_features(date_col: Column | str) -> dict[str, Column]:
    """English weekday and month names plus numbers, Monday = 1 to Sunday = 7."""
    d = _col(date_col)
    return {
        "weekday_name": F.date_format(d, "EEEE"),
        "weekday_number": (F.weekday(d) + F.lit(1)).cast("int"),
        "month_name": F.date_format(d, "MMMM"),
        "month_number": F.month(d).cast("int"),
    }


def year_month(c: Column | str) -> Column:
    """``yyyyMM`` as an integer: a month partition key."""
    c = _col(c)
    return (F.year(c) * F.lit(100) + F.month(c)).cast("int")


def format_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text, e.g. for file names."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Calendar-day difference ``end - start``."""
    return F.datediff(_col(end), _col(start))
