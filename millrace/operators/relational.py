"""Relational helpers: top-k, frequency, joins on ranges and key sets, profiles.

All helpers stay in Spark's native operators.  Global top-k uses ``orderBy().limit()``,
which Spark plans as a per-partition bounded heap followed by a merge of ``k`` rows per
partition (``TakeOrderedAndProject``), never a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols) -> list:
    if cols is None:
        return []
    if isinstance(cols, (str, Column)):
        return [cols]
    return list(cols)


def top_k(
    df: DataFrame,
    k: int,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] | str | None = None,
    rank_col: str | None = "rank",
) -> DataFrame:
    """The first ``k`` rows by ``order_by`` (a total order: add a tie-break column).

    Without ``partition_by`` this is a global top-k.  With it, the top ``k`` of each
    group; use it on aggregated rows, because a window sorts each group in one task.
    ``rank_col`` numbers the rows 1..k in order.
    """
    order = _cols(order_by)
    parts = _cols(partition_by)
    if parts:
        w = Window.partitionBy(*parts).orderBy(*order)
        ranked = df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= k)
        if rank_col:
            return ranked.withColumnRenamed("__rn", rank_col)
        return ranked.drop("__rn")
    top = df.orderBy(*order).limit(k)
    if rank_col:
        # At most k rows reach this window.
        top = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return top


def top_frequent(
    df: DataFrame,
    expr: Column | str,
    k: int = 5,
    name: str = "value",
    count_name: str = "count",
    tie_ascending: bool = True,
    drop_nulls: bool = False,
) -> DataFrame:
    """The ``k`` most frequent values of ``expr`` with their counts.

    Ties are broken by the value itself (ascending by default).  Counting is a
    partial-then-final aggregation, so a hot value is combined before the shuffle.
    """
    e = F.col(expr) if isinstance(expr, str) else expr
    counted = df.select(e.alias(name))
    if drop_nulls:
        counted = counted.filter(F.col(name).isNotNull())
    counted = counted.groupBy(name).agg(F.count(F.lit(1)).alias(count_name))
    tie = F.col(name).asc_nulls_last() if tie_ascending else F.col(name).desc_nulls_last()
    return counted.orderBy(F.col(count_name).desc(), tie).limit(k)


def most_frequent(df: DataFrame, expr: Column | str, name: str = "value", count_name: str = "count") -> DataFrame:
    """The mode of ``expr`` and its count; a tie goes to the largest value.

    One row (or none for empty input): counts per value, then ``max(struct(count,
    value))`` — no sort.
    """
    e = F.col(expr) if isinstance(expr, str) else expr
    counted = df.groupBy(e.alias(name)).agg(F.count(F.lit(1)).alias(count_name))
    best = counted.agg(F.max(F.struct(F.col(count_name), F.col(name))).alias("best"))
    return best.filter(F.col("best").isNotNull()).select(
        F.col(f"best.{name}").alias(name), F.col(f"best.{count_name}").alias(count_name)
    )


def share_where(df: DataFrame, predicate: Column, name: str = "share_pct") -> DataFrame:
    """Percentage of rows for which ``predicate`` is true; 0 for empty input."""
    return df.agg(
        F.coalesce(
            F.try_divide(F.lit(100.0) * F.count_if(predicate), F.count(F.lit(1)).cast("double")),
            F.lit(0.0),
        ).alias(name)
    )


def band_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_date: str,
    right_date: str,
    lo: int = 1,
    hi: int = 7,
    how: str = "inner",
) -> DataFrame:
    """Equi-join on ``key`` restricted to ``lo <= datediff(right_date, left_date) <= hi``.

    Spark plans this as an equi-join on ``key`` with a residual condition, so it
    shuffles on the key only.
    """
    cond = (left[key] == right[key]) & F.datediff(right[right_date], left[left_date]).between(lo, hi)
    return left.join(right, cond, how)


def split_by_keys(df: DataFrame, keys: DataFrame, on: Sequence[str] | str) -> tuple[DataFrame, DataFrame]:
    """Rows whose key is in ``keys`` and the rest (``left_semi`` / ``left_anti``).

    NULL keys never match, so such rows land in the rest.
    """
    on = _cols(on)
    return df.join(keys, on, "left_semi"), df.join(keys, on, "left_anti")


def first_by(
    df: DataFrame,
    keys: Sequence[str] | str,
    value: str,
    order_by: str,
    tiebreak: Column | None = None,
    name: str | None = None,
) -> DataFrame:
    """The ``value`` on each group's earliest row by ``order_by``, even when NULL.

    ``min_by(value, struct(order_by, tiebreak))`` is a partial aggregate, so a hot key
    is reduced on the map side.
    """
    ordering = F.struct(F.col(order_by), tiebreak) if tiebreak is not None else F.col(order_by)
    return df.groupBy(*_cols(keys)).agg(F.min_by(F.col(value), ordering).alias(name or value))


def collect_unique(df: DataFrame, keys: Sequence[str] | str, array_col: str, name: str | None = None) -> DataFrame:
    """Per group, the sorted union of the elements of ``array_col``.

    A group whose arrays are all empty or NULL keeps an empty array.  Elements are made
    distinct before they are gathered, so the per-group array is bounded by the number
    of distinct elements, not rows.
    """
    keys = _cols(keys)
    out = name or array_col
    elements = df.select(*keys, F.explode_outer(array_col).alias("__e")).distinct()
    return elements.groupBy(*keys).agg(
        F.array_sort(F.collect_list("__e")).alias(out)
    )


def pivot_counts(df: DataFrame, row: str | Sequence[str], column: str, values: Sequence | None = None) -> DataFrame:
    """Cross-tabulated row counts; an empty cell is NULL.

    Pass ``values`` when known: otherwise Spark runs an extra job to discover them.
    """
    grouped = df.groupBy(*_cols(row))
    pivoted = grouped.pivot(column, list(values)) if values is not None else grouped.pivot(column)
    return pivoted.agg(F.count(F.lit(1)))


def period_change(
    df: DataFrame,
    value: str,
    order_by: str,
    partition_by: Sequence[str] = (),
    prev_name: str | None = None,
    change_name: str = "change",
) -> DataFrame:
    """The previous row's ``value`` and the difference; the first row gets NULL.

    Without ``partition_by`` the window runs in one task: use it only on an aggregated,
    small table (one row per year, say).
    """
    order = F.col(order_by).asc_nulls_last()
    w = Window.partitionBy(*partition_by).orderBy(order) if partition_by else Window.orderBy(order)
    prev = prev_name or f"prev_{value}"
    return df.withColumn(prev, F.lag(value).over(w)).withColumn(change_name, F.col(value) - F.col(prev))


def rank_by(df: DataFrame, value: str, partition_by: Sequence[str] = (), name: str = "rank") -> DataFrame:
    """Descending rank with gaps after ties; NULL ranks last (small tables only when unpartitioned)."""
    order = F.col(value).desc_nulls_last()
    w = Window.partitionBy(*partition_by).orderBy(order) if partition_by else Window.orderBy(order)
    return df.withColumn(name, F.rank().over(w))


def missing_profile(df: DataFrame, numeric_cols: Sequence[str] = ()) -> DataFrame:
    """NULL count for every column and NaN count for the numeric ones, in one pass.

    Returns ``column_name, null_count, nan_count`` (``nan_count`` NULL for non-numeric
    columns).
    """
    aggs = []
    for c in df.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n__{c}"))
        if c in numeric_cols:
            aggs.append(F.count_if(F.isnan(F.col(c))).alias(f"x__{c}"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n__{c}").alias("null_count"),
            (F.col(f"x__{c}") if c in numeric_cols else F.lit(None).cast("bigint")).alias("nan_count"),
        )
        for c in df.columns
    ]
    return wide.select(F.inline(F.array(*rows)))


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, approximate quartiles and max per column.

    One row per statistic, one DOUBLE column per input column.
    """
    stats = ["count", "mean", "stddev", "min", "25%", "50%", "75%", "max"]
    summary = df.select(*cols).summary(*stats)
    return summary.select("summary", *[F.col(c).cast("double").alias(c) for c in cols])
