"""Column expressions shared by many jobs; all are native Spark expressions."""

from millrace.functions.text import (
    affix,
    is_digits,
    is_letters,
    strip_chars,
    strip_whitespace,
    split_words,
)
from millrace.functions.times import (
    calendar_features,
    epoch_micros_to_timestamp,
    epoch_millis_to_timestamp,
    epoch_seconds_to_timestamp,
    parse_timestamp,
    seconds_between,
    to_epoch_seconds,
)
from millrace.functions.numbers import round_half_even, round_half_up, safe_ratio

__all__ = [
    "affix",
    "calendar_features",
    "epoch_micros_to_timestamp",
    "epoch_millis_to_timestamp",
    "epoch_seconds_to_timestamp",
    "is_digits",
    "is_letters",
    "parse_timestamp",
    "round_half_even",
    "round_half_up",
    "safe_ratio",
    "seconds_between",
    "split_words",
    "strip_chars",
    "strip_whitespace",
    "to_epoch_seconds",
]
