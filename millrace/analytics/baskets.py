"""Items that customers buy on the same receipt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def baskets(receipts: DataFrame) -> DataFrame:
    """``names``: the distinct named items of each receipt, sorted; receipts without any are left out."""
    names = F.array_sort(F.array_distinct(F.filter(F.transform("items", lambda i: i["item_name"]), lambda n: n.isNotNull())))
    return receipts.select(names.alias("names")).filter(F.size("names") > 0)


def bought_together(rows: DataFrame) -> DataFrame:
    """How often each pair of items shares a receipt, and how much more often than chance (``lift``).

    ``rows`` holds :func:`baskets` and is read three times.  Pairs are made within each receipt and
    counted before they are shuffled, so a popular item needs no task of its own.
    """
    total = rows.count()
    items = rows.select(F.explode("names").alias("item")).groupBy("item").agg(F.count("*").alias("n"))
    later = F.transform(
        "names", lambda a, i: F.transform(F.slice("names", i + 2, F.size("names")), lambda b: F.struct(a.alias("item_a"), b.alias("item_b")))
    )
    pairs = rows.select(F.inline(F.flatten(later))).groupBy("item_a", "item_b").agg(F.count("*").alias("receipts"))
    both = pairs.join(items.select(F.col("item").alias("item_a"), F.col("n").alias("receipts_a")), "item_a").join(
        items.select(F.col("item").alias("item_b"), F.col("n").alias("receipts_b")), "item_b"
    )
    lift = F.col("receipts") * F.lit(float(total)) / (F.col("receipts_a").cast("double") * F.col("receipts_b"))
    return both.select("item_a", "item_b", "receipts", "receipts_a", "receipts_b", lift.alias("lift"))
