"""Annual financial statements: profit growth ranking and profit bands.

Input is one row per year (``year``, ``net_profit``, ``sales``), a small table by
nature, so the unpartitioned year-over-year window is safe here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.cleaning import bucketize
from millrace.operators.relational import period_change, rank_by


def profit_growth_rank(years: DataFrame) -> DataFrame:
    """Previous year's net profit, the signed change and its rank (gaps after ties, NULL last)."""
    changed = period_change(years, "net_profit", "year", prev_name="prev_profit", change_name="change")
    return rank_by(changed, "change").select(
        F.col("year").cast("int"), "net_profit", "prev_profit", "change", F.col("rank").cast("int")
    )


def profit_band(profit):
    """Band of a net profit: high > 5000, medium (1000, 5000], low (0, 1000], loss < 0, zero; NaN none."""
    p = F.when(~F.isnan(profit), profit)
    return bucketize(
        p,
        [
            (p > 5000, "high"),
            ((p > 1000) & (p <= 5000), "medium"),
            ((p > 0) & (p <= 1000), "low"),
            (p < 0, "loss"),
            (p == 0, "zero"),
        ],
    )


def profit_bands(years: DataFrame) -> DataFrame:
    """Years per profit band with mean sales (half-up, 2 places), most years first."""
    return (
        years.groupBy(profit_band(F.col("net_profit")).alias("band"))
        .agg(F.count(F.lit(1)).alias("years"), F.round(F.avg("sales"), 2).alias("avg_sales"))
        .orderBy(F.col("years").desc(), F.col("band"))
    )
