"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(c: Column, places: int = 0) -> Column:
    """Round half away from zero (SQL ``ROUND``)."""
    return F.round(c, places)


def round_half_even(c: Column, places: int = 0) -> Column:
    """Round half to even (banker's rounding, as Python's ``round``)."""
    return F.bround(c, places)


def safe_ratio(numerator: Column, denominator: Column, scale: float = 1.0, empty=None) -> Column:
    """``scale * numerator / denominator`` with division by zero giving ``empty``."""
    ratio = F.try_divide(F.lit(scale) * numerator.cast("double"), denominator.cast("double"))
    return ratio if empty is None else F.coalesce(ratio, F.lit(empty).cast("double"))


def whole_number(text: Column) -> Column:
    """A number written as ``2``, ``"2"`` or ``2.0`` as a long; NULL if it isn't whole or no number."""
    exact = text.try_cast("decimal(38,6)")
    return F.coalesce(text.try_cast("bigint"), F.when(exact == F.floor(exact), F.floor(exact)).try_cast("bigint"))
