"""Validation of sign-up form submissions: ordered rules, first failure wins, unique emails."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import strip_whitespace

# Countries a submission may name, compared exactly (case and spaces matter).
ALLOWED_COUNTRIES = ("USA", "Germany", "Russia", "India")
# Email shape check: something, an at sign, something, a dot, something.
EMAIL_PATTERN = r"^[^@]+@[^@]+\.[^@]+$"
# Year-month-day with optional zero padding of month and day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# A decimal number: optional sign, digits with optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def validate_submissions(
    forms: DataFrame,
    as_of: _dt.date,
    countries: Sequence[str] = ALLOWED_COUNTRIES,
) -> DataFrame:
    """Type the fields and give each row its first failing rule as ``reason`` (NULL if valid).

    Rules, in order: ``blank name``, ``bad birth date``, ``future birth date``,
    ``bad balance`` (not a finite decimal number), ``negative balance``, ``bad email``,
    ``bad country``.  Name and email are stripped of surrounding white space.
    """
    name = strip_whitespace(F.col("full_name"))
    email = strip_whitespace(F.col("email"))
    birth_ok = F.col("birth_date").rlike(DATE_PATTERN)
    birth = F.when(birth_ok, F.try_to_date(F.col("birth_date"), "yyyy-M-d"))
    balance_text = strip_whitespace(F.col("balance"))
    balance = F.when(balance_text.rlike(NUMBER_PATTERN), balance_text.try_cast("double"))
    finite = balance.isNotNull() & ~F.isnan(balance) & (F.abs(balance) != F.lit(float("inf")))
    typed = forms.withColumns(
        {"__name": name, "__email": email, "__birth": birth, "__balance": F.when(finite, balance)}
    )
    reason = (
        F.when(F.col("__name").isNull() | (F.col("__name") == ""), F.lit("blank name"))
        .when(F.col("__birth").isNull(), F.lit("bad birth date"))
        .when(F.col("__birth") > F.lit(as_of), F.lit("future birth date"))
        .when(F.col("__balance").isNull(), F.lit("bad balance"))
        .when(F.col("__balance") < 0, F.lit("negative balance"))
        .when(F.coalesce(~F.col("__email").rlike(EMAIL_PATTERN), F.lit(True)), F.lit("bad email"))
        .when(F.coalesce(~F.col("country").isin(list(countries)), F.lit(True)), F.lit("bad country"))
    )
    return typed.withColumn("reason", reason)


def reject_existing(
    validated: DataFrame,
    stored: DataFrame | None = None,
    key: str = "__email",
    order_by: Sequence[str] = ("received_at", "request_id"),
) -> DataFrame:
    """Keep the first valid row per key (case-sensitive); later ones get ``duplicate email``.

    Keys already in ``stored`` (a DataFrame with the key column) are rejected too.  The
    first row per key comes from a grouped ``min`` of ``(order_by)``, joined back, so a
    frequently reused key is reduced on the map side rather than sorted in one task.
    """
    valid = validated.filter(F.col("reason").isNull())
    first = valid.groupBy(key).agg(F.min(F.struct(*order_by)).alias("__first"))
    if stored is not None:
        first = first.join(stored.select(key).distinct(), key, "left_anti")
    flagged = validated.join(first, key, "left")
    is_first = F.col("__first").isNotNull() & (F.struct(*order_by) == F.col("__first"))
    return flagged.withColumn(
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(is_first, F.lit(None).cast("string"))
        .otherwise(F.lit("duplicate email")),
    ).drop("__first")


def intake(forms: DataFrame, as_of: _dt.date, stored: DataFrame | None = None) -> DataFrame:
    """Validate de-duplicated form posts: one row per ``request_id`` with ``reason``."""
    unique = forms.dropDuplicates(["request_id"])
    return reject_existing(validate_submissions(unique, as_of), stored)


def intake_decisions(checked: DataFrame) -> DataFrame:
    """One decision per request: accepted, and the reason when not."""
    return checked.select("request_id", F.col("reason").isNull().alias("accepted"), "reason")


def accepted_rows(checked: DataFrame) -> DataFrame:
    """The typed rows to store for accepted submissions."""
    return checked.filter(F.col("reason").isNull()).select(
        "request_id",
        F.col("__name").alias("full_name"),
        F.col("__birth").alias("birth_date"),
        F.col("__balance").alias("balance"),
        F.col("__email").alias("email"),
        "country",
        F.col("received_at").alias("submitted_at"),
    )


def submission_id(request_id) -> Column:
    """A stable row id derived from the request id, so a retried load assigns the same id."""
    h = F.sha2(F.col(request_id) if isinstance(request_id, str) else request_id, 256)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
    )
