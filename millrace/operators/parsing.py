"""Parsers for delimited and web-server log lines, with a rejects output.

A bad line never fails the job: every line gets a ``reason`` (NULL when it parses), and
callers split the result into accepted rows and rejects with :func:`split_rejects`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import split_words, strip_chars, strip_whitespace
from millrace.functions.times import epoch_micros_to_timestamp, parse_timestamp

# A decimal number as text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

SENSOR_FIELDS = ("ts", "sensor_id", "temperature", "pressure", "status", "error_code")


def split_rejects(parsed: DataFrame, raw_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """Accepted rows (without the bookkeeping columns) and rejects ``(raw_col, reason)``."""
    good = parsed.filter(F.col("reason").isNull()).drop("reason", raw_col)
    bad = parsed.filter(F.col("reason").isNotNull()).select(raw_col, "reason")
    return good, bad


# Patterns a field must match to be read as a number of each kind.
TYPE_PATTERNS = {
    "double": DECIMAL_RE,
    "int": r"^[+-]?[0-9]+$",
    "bigint": r"^[+-]?[0-9]+$",
}


def parse_delimited(
    lines: DataFrame,
    fields: list[tuple[str, str]],
    sep: str = ",",
    null_token: str | None = None,
    header_prefix: str | None = None,
    col: str = "value",
) -> DataFrame:
    """Split delimited lines into typed fields; ``reason`` names the first problem.

    ``fields`` lists ``(name, type)`` pairs; types are ``string``, ``int``, ``bigint``,
    ``double`` or ``timestamp:<pattern>``.  Fields are stripped of surrounding white
    space; ``null_token`` reads as NULL.  Lines starting with ``header_prefix`` (a header
    row) are dropped.  Reasons: ``blank line``, ``field count``, ``bad <field>``.
    """
    if header_prefix is not None:
        lines = lines.filter(~F.col(col).startswith(header_prefix))
    pattern = "\\" + sep if sep in ".|*+?^$()[]{}\\" else sep
    parts = F.transform(F.split(F.col(col), pattern, -1), lambda p: strip_whitespace(p))
    base = lines.select(F.col(col), parts.alias("__f"))
    typed, bad = [], []
    for i, (name, kind) in enumerate(fields):
        raw = F.get(F.col("__f"), i)
        is_null = raw.isNull() | (F.lit(null_token).isNotNull() & (raw == F.lit(null_token)))
        if kind.startswith("timestamp:"):
            value = parse_timestamp(raw, kind.split(":", 1)[1])
            problem = ~is_null & value.isNull()
        elif kind in TYPE_PATTERNS:
            value = F.when(raw.rlike(TYPE_PATTERNS[kind]), raw.try_cast(kind))
            problem = ~is_null & value.isNull()
        else:
            value = raw
            problem = F.lit(False)
        typed.append(F.when(~is_null, value).alias(name))
        bad.append((name, problem))
    reason = F.when(strip_whitespace(F.col(col)) == "", F.lit("blank line")).when(
        F.size("__f") != len(fields), F.lit("field count")
    )
    for name, problem in bad:
        reason = reason.when(problem, F.lit(f"bad {name}"))
    return base.select(F.col(col), *typed, reason.alias("reason"))


def parse_sensor_lines(
    lines: DataFrame,
    col: str = "value",
    sep: str = "|",
    null_token: str = "NULL",
    ts_format: str = "yyyy-MM-dd HH:mm:ss",
) -> DataFrame:
    """Parse ``ts|sensor_id|temperature|pressure|status|error_code`` lines.

    Fields are stripped of surrounding white space.  ``null_token`` means NULL in the
    readings and the error code.  A line is rejected when blank, when it has another
    number of fields, when ``ts`` does not match ``ts_format`` or when a reading is not a
    decimal number.  Returns the typed columns plus the raw line and ``reason``.
    """
    parts = F.split(F.col(col), "\\" + sep if sep in ".|*+?^$()[]{}\\" else sep, -1)
    fields = F.transform(parts, lambda p: strip_whitespace(p))
    line = lines.select(F.col(col), fields.alias("__f"))

    def field(i: int):
        return F.get(F.col("__f"), i)

    def reading(i: int):
        raw = field(i)
        return F.when(raw == null_token, F.lit(None).cast("double")).otherwise(raw.try_cast("double"))

    def bad_reading(i: int):
        raw = field(i)
        return (raw != null_token) & ~raw.rlike(DECIMAL_RE)

    parsed = line.select(
        F.col(col),
        parse_timestamp(field(0), ts_format).alias("ts"),
        field(1).alias("sensor_id"),
        reading(2).alias("temperature"),
        reading(3).alias("pressure"),
        field(4).alias("status"),
        F.when(field(5) == null_token, F.lit(None).cast("string")).otherwise(field(5)).alias("error_code"),
        F.when(strip_whitespace(F.col(col)) == "", F.lit("blank line"))
        .when(F.size("__f") != len(SENSOR_FIELDS), F.lit("field count"))
        .when(parse_timestamp(field(0), ts_format).isNull(), F.lit("bad ts"))
        .when(bad_reading(2) | bad_reading(3), F.lit("bad number"))
        .alias("reason"),
    )
    return parsed


def request_time(day: Column, offset: Column) -> Column:
    """The UTC time of ``[dd/Mon/yyyy:HH:mm:ss`` and ``+hhmm]`` (English months); NULL if unreadable."""
    text = F.concat_ws(" ", F.ltrim(day, F.lit("[")), F.rtrim(offset, F.lit("]")))
    readable = day.rlike(r"^\[\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2}$") & offset.rlike(r"^[+-]\d{4}\]$")
    return F.when(readable, epoch_micros_to_timestamp(F.unix_micros(F.try_to_timestamp(text, F.lit("dd/MMM/yyyy:HH:mm:ss Z")))))


def parse_access_log(lines: DataFrame, col: str = "value", with_time: bool = False) -> DataFrame:
    """Split combined-format access log lines into their fields.

    Tokens are runs of non-white-space, counted from 0: ``ip`` is token 0, the request
    is tokens 5..7 joined by single spaces with surrounding double quotes removed,
    ``status`` is token 8 as text and ``size`` is token 9 when all ASCII digits, else 0.
    ``method`` and ``endpoint`` are words 0 and 1 of the request.  Positions are literal:
    a ``"-"`` request shifts the later fields.  Lines with fewer than 10 tokens are
    rejected (``reason`` set).  ``with_time`` adds ``ts``, the time of the request in UTC.
    """
    tokens = split_words(F.col(col))
    t = lines.select(F.col(col), tokens.alias("__t"))
    request = strip_chars(F.concat_ws(" ", F.get("__t", 5), F.get("__t", 6), F.get("__t", 7)), '"')
    size_tok = F.get(F.col("__t"), 9)
    words = split_words(request)
    return t.select(
        F.col(col),
        F.get("__t", 0).alias("ip"),
        request.alias("request"),
        F.get(words, 0).alias("method"),
        F.get(words, 1).alias("endpoint"),
        F.get("__t", 8).alias("status"),
        F.when(size_tok.rlike("^[0-9]+$"), size_tok.try_cast("bigint")).otherwise(F.lit(0).cast("bigint")).alias(
            "size"
        ),
        *([request_time(F.get("__t", 3), F.get("__t", 4)).alias("ts")] if with_time else []),
        F.when(F.size("__t") < 10, F.lit("too few fields")).alias("reason"),
    )
