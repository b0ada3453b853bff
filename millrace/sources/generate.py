"""Seeded, distributed table generation from a row number (seed and demo tables).

Every value is a pure function of the row id and the seed (``xxhash64``), so a table
regenerates identically on any cluster size and after any task retry.  Rows are
produced by ``spark.range``, split over as many partitions as asked.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import at

Maker = Callable[[Column, int], Column]


def _unit(row_id: Column, seed: int, salt: str) -> Column:
    """A deterministic value in [0, 1) from the row id, the seed and a per-column salt."""
    h = F.pmod(F.xxhash64(row_id, F.lit(seed), F.lit(salt)), F.lit(1_000_000_007))
    return h.cast("double") / F.lit(1_000_000_007.0)


def sequence_id(offset: int = 1) -> Maker:
    """Row number plus ``offset``."""
    return lambda row_id, seed: row_id + F.lit(offset)


def label(prefix: str, width: int = 0) -> Maker:
    """``prefix`` followed by the row number (zero-padded to ``width``)."""
    return lambda row_id, seed: F.concat(F.lit(prefix), F.lpad(row_id.cast("string"), width, "0") if width else row_id.cast("string"))


def pick(values: Sequence, salt: str = "pick") -> Maker:
    """One of ``values``, chosen per row."""
    arr = F.array(*[F.lit(v) for v in values])
    return lambda row_id, seed: F.element_at(arr, (F.floor(_unit(row_id, seed, salt) * len(values)) + 1).cast("int"))


def cycle(values: Sequence, every: int = 1) -> Maker:
    """``values`` in turn, each repeated for ``every`` consecutive rows."""
    arr = F.array(*[F.lit(v) for v in values])
    return lambda row_id, seed: F.element_at(arr, (F.pmod(F.floor(row_id / every), F.lit(len(values))) + 1).cast("int"))


def uniform_int(lo: int, hi: int, salt: str = "int") -> Maker:
    """An integer in ``[lo, hi]``."""
    return lambda row_id, seed: (F.lit(lo) + F.floor(_unit(row_id, seed, salt) * (hi - lo + 1))).cast("bigint")


def amount(lo: float, hi: float, places: int = 2, salt: str = "amount") -> Maker:
    """A decimal amount in ``[lo, hi)`` rounded to ``places``."""
    return lambda row_id, seed: F.round(F.lit(lo) + _unit(row_id, seed, salt) * (hi - lo), places)


def time_offset(start: _dt.datetime, span_seconds: int, salt: str = "time") -> Maker:
    """A time within ``span_seconds`` after ``start`` (whole seconds)."""
    base = at(start)
    return lambda row_id, seed: F.timestamp_add(
        "SECOND", F.floor(_unit(row_id, seed, salt) * span_seconds).cast("bigint"), base
    )


def planted(maker: Maker, every: int, value) -> Maker:
    """``maker``'s value, replaced by ``value`` on every ``every``-th row (planted bad rows)."""
    return lambda row_id, seed: F.when(F.pmod(row_id, F.lit(every)) == 0, F.lit(value)).otherwise(maker(row_id, seed))


def generate_table(
    spark: SparkSession,
    n: int,
    columns: Mapping[str, Maker],
    seed: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` rows with one column per entry of ``columns`` (name -> maker)."""
    rows = spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)
    row_id = F.col("id")
    return rows.select(*[make(row_id, seed).alias(name) for name, make in columns.items()])
