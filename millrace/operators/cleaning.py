"""Cleaning steps: names, tokens, casts, completeness, duplicates, samples, imputation."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.text import strip_whitespace

# Text values that mean "missing" once trimmed and lower-cased.
NULL_TOKENS = ("", "null", "na", "none")


def normalize_names(df: DataFrame, strict: bool = False) -> DataFrame:
    """Lower-case column names and turn spaces into ``_``.

    ``strict`` also trims, turns parentheses into ``_``, drops dots and collapses
    repeated or outer ``_``.  Other characters (colons, Cyrillic, ...) survive.
    """

    def fix(name: str) -> str:
        out = name.lower()
        if strict:
            out = out.strip()
            out = re.sub(r"[()]", "_", out)
            out = out.replace(".", "")
        out = out.replace(" ", "_")
        if strict:
            out = re.sub(r"_+", "_", out).strip("_")
        return out

    return df.toDF(*[fix(c) for c in df.columns])


def nullify_tokens(df: DataFrame, cols: Sequence[str], tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """A value whose trimmed, lower-cased form is a token becomes NULL; others stay untrimmed."""
    lowered = [t.lower() for t in tokens]
    return df.withColumns(
        {
            c: F.when(F.lower(strip_whitespace(F.col(c))).isin(lowered), F.lit(None).cast("string")).otherwise(
                F.col(c)
            )
            for c in cols
        }
    )


def cast_columns(df: DataFrame, types: Mapping[str, str], date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Cast columns; anything unreadable becomes NULL instead of failing the job.

    ``types`` maps a column to a Spark type name; ``"date"`` parses with ``date_format``.
    """
    exprs = {}
    for c, t in types.items():
        if t == "date":
            exprs[c] = F.try_to_date(F.col(c), date_format)
        else:
            exprs[c] = F.col(c).try_cast(t)
    return df.withColumns(exprs)


def is_missing(c: Column | str) -> Column:
    """NULL, or NaN for floating-point columns."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | F.isnan(col)


def drop_incomplete(df: DataFrame, required: Sequence[str], numeric: Sequence[str] = ()) -> DataFrame:
    """Drop rows with NULL in any required column, or NaN in a required numeric one."""
    keep = F.lit(True)
    for c in required:
        keep = keep & (~is_missing(c) if c in numeric else F.col(c).isNotNull())
    return df.filter(keep)


def drop_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows before, rows after, rows dropped and the dropped share in percent (one row)."""
    b = before.agg(F.count(F.lit(1)).alias("rows_before"))
    a = after.agg(F.count(F.lit(1)).alias("rows_after"))
    # Both sides are single-row aggregates; joining on a constant key keeps it an equi-join.
    joined = b.withColumn("__k", F.lit(1)).join(a.withColumn("__k", F.lit(1)), "__k").drop("__k")
    return joined.select(
        "rows_before",
        "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_dropped"),
        F.coalesce(
            F.try_divide(100.0 * (F.col("rows_before") - F.col("rows_after")), F.col("rows_before").cast("double")),
            F.lit(0.0),
        ).alias("dropped_pct"),
    )


def deduplicate(df: DataFrame, keys: Sequence[str] | None = None, order_by: Sequence[Column] | None = None) -> DataFrame:
    """Keep one row per key.

    Without ``order_by`` the survivor is any row (``dropDuplicates``, which combines on
    the map side).  With ``order_by`` the first row in that order survives.
    """
    if order_by is None:
        return df.dropDuplicates(list(keys)) if keys else df.dropDuplicates()
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def hash_sample(df: DataFrame, fraction: float, seed: int, key: Sequence[str] | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by the row and ``seed``.

    Unlike ``DataFrame.sample`` the choice does not depend on partitioning, so the same
    seed gives the same rows on every run and every cluster size.  ``key`` names the
    columns that identify a row (all columns by default).
    """
    cols = [F.col(c) for c in (key or df.columns)]
    bucket = F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1_000_000_000))
    return df.filter(bucket < F.lit(int(round(fraction * 1_000_000_000))))


def clean_lines(df: DataFrame, col: str = "value") -> DataFrame:
    """Strip surrounding Unicode white space and drop empty lines."""
    stripped = df.withColumn(col, strip_whitespace(F.col(col)))
    return stripped.filter(F.col(col) != "")


def bucketize(value: Column, rules: Sequence[tuple[Column, str]]) -> Column:
    """The label of the first rule whose condition holds; NULL when none does."""
    out = None
    for cond, label in rules:
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def impute_from_lookup(df: DataFrame, target: str, keys: Sequence[str], flag: str | None = None) -> DataFrame:
    """Fill a missing ``target`` from rows with the same non-NULL ``keys`` and a known target.

    The lookup takes the smallest known value per key, so the fill is deterministic.
    It is a grouped aggregate; only rows that lack the target and have all keys are joined to it.
    ``flag`` names an optional boolean column marking the filled rows.
    """
    has_keys = F.lit(True)
    for k in keys:
        has_keys = has_keys & F.col(k).isNotNull()
    missing = F.col(target).isNull() & has_keys
    lookup = df.filter(F.col(target).isNotNull() & has_keys).groupBy(*keys).agg(F.min(target).alias("__fill"))
    filled = df.filter(missing).join(lookup, list(keys), "left").withColumn(target, F.col("__fill"))
    others = df.filter(~missing)
    if flag:
        filled = filled.withColumn(flag, F.col("__fill").isNotNull())
        others = others.withColumn(flag, F.lit(False))
    return others.unionByName(filled.drop("__fill"))


def impute_product(df: DataFrame, qty: str, price: str, total: str) -> DataFrame:
    """Restore quantity, then price, from ``total = price * quantity``.

    Quantity becomes ``round(total / price, 0)`` when missing and price is non-zero;
    then price becomes ``round(total / quantity, 2)`` when missing and quantity is
    non-zero.  Known values never change; a missing total is left alone.
    """
    q = F.when(
        F.col(qty).isNull() & (F.col(price) != 0),
        F.round(F.try_divide(F.col(total), F.col(price)), 0),
    ).otherwise(F.col(qty))
    with_q = df.withColumn(qty, q)
    p = F.when(
        F.col(price).isNull() & (F.col(qty) != 0),
        F.round(F.try_divide(F.col(total), F.col(qty)), 2),
    ).otherwise(F.col(price))
    return with_q.withColumn(price, p)


def restored_values(before: DataFrame, after: DataFrame, key: str | Sequence[str], col: str) -> DataFrame:
    """Rows whose ``col`` was NULL before a repair and is set after it (key, old and new)."""
    keys = [key] if isinstance(key, str) else list(key)
    b = before.filter(F.col(col).isNull()).select(*keys)
    a = after.filter(F.col(col).isNotNull()).select(*keys, F.col(col).alias(f"restored_{col}"))
    return b.join(a, keys, "inner")
