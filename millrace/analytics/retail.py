"""Retail sales: cleaning and repair of a text export, then sales reports.

The export arrives with every column as text.  Cleaning renames columns, turns null
tokens into NULL, casts types, restores missing items from a (category, price) lookup,
restores quantity and then price from the total, and finally drops rows still missing
item, price, quantity or total.  Known values never change.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import calendar_features
from millrace.operators.cleaning import (
    cast_columns,
    drop_incomplete,
    drop_report,
    hash_sample,
    impute_from_lookup,
    impute_product,
    normalize_names,
    nullify_tokens,
)
from millrace.operators.relational import missing_profile

TEXT_COLUMNS = ["transaction_id", "customer_id", "category", "item", "payment_method", "location"]
NUMERIC_COLUMNS = ["price_per_unit", "quantity", "total_spent"]
REQUIRED = ["item", "price_per_unit", "quantity", "total_spent"]
COLUMNS = [
    "transaction_id", "customer_id", "category", "item", "price_per_unit", "quantity", "total_spent",
    "payment_method", "location", "transaction_date", "discount_applied",
]


def typed_sales(raw: DataFrame) -> DataFrame:
    """Renamed, token-nulled and typed rows, before any repair."""
    named = normalize_names(raw)
    nulled = nullify_tokens(named, TEXT_COLUMNS)
    types = {c: "double" for c in NUMERIC_COLUMNS}
    types.update({"transaction_date": "date", "discount_applied": "boolean"})
    return cast_columns(nulled, types).select(*COLUMNS)


def repaired_sales(typed: DataFrame, second_lookup: bool = False) -> DataFrame:
    """Item from the (category, price) lookup, then quantity, then price; flags ``item_restored``.

    The lookup runs before prices are restored, so a row whose price was missing never
    regains its item.  ``second_lookup=True`` repeats the lookup after the price step.
    """
    with_items = impute_from_lookup(typed, "item", ["category", "price_per_unit"], flag="item_restored")
    repaired = impute_product(with_items, qty="quantity", price="price_per_unit", total="total_spent")
    if second_lookup:
        again = impute_from_lookup(repaired, "item", ["category", "price_per_unit"], flag="__again")
        repaired = again.withColumn("item_restored", F.col("item_restored") | F.col("__again")).drop("__again")
    return repaired


@dataclass
class CleanedSales:
    typed: DataFrame
    repaired: DataFrame
    sales: DataFrame

    def missing_before(self) -> DataFrame:
        """NULL and NaN counts of the typed rows, before repair."""
        return missing_profile(self.typed, NUMERIC_COLUMNS)

    def missing_after(self) -> DataFrame:
        """NULL and NaN counts of the clean sales."""
        return missing_profile(self.sales, NUMERIC_COLUMNS)

    def dropped(self) -> DataFrame:
        """Rows before and after dropping incomplete ones, with the dropped share."""
        return drop_report(self.repaired, self.sales)

    def restored_items(self) -> DataFrame:
        """Rows whose item was filled by the lookup, with category and price."""
        return self.repaired.filter("item_restored").select("transaction_id", "category", "price_per_unit", "item")


def complete_sales(repaired: DataFrame) -> DataFrame:
    """Repaired rows that still have item, price, quantity and total (no NULL or NaN)."""
    return drop_incomplete(repaired, REQUIRED, numeric=NUMERIC_COLUMNS).select(*COLUMNS)


def clean_sales(typed: DataFrame, second_lookup: bool = False) -> CleanedSales:
    """Repaired and complete sales from :func:`typed_sales`.

    The repair reads ``typed`` three times, so pass a table, not a plan over the text export.
    """
    repaired = repaired_sales(typed, second_lookup)
    return CleanedSales(typed, repaired, complete_sales(repaired))


def top_categories(sales: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` categories with the most units (NULL category last among ties)."""
    per = sales.groupBy("category").agg(F.sum("quantity").alias("units"))
    return per.orderBy(F.col("units").desc(), F.col("category").asc_nulls_last()).limit(k)


def average_ticket(sales: DataFrame, by: str) -> DataFrame:
    """Mean spend per value of ``by``, half-up to cents, highest first."""
    return (
        sales.groupBy(by)
        .agg(F.round(F.avg("total_spent"), 2).alias("avg_spent"))
        .orderBy(F.col("avg_spent").desc(), F.col(by))
    )


def spend_by_weekday(sales: DataFrame) -> DataFrame:
    """Unrounded mean spend per weekday, Monday = 1 first."""
    cal = calendar_features("transaction_date")
    return (
        sales.groupBy(cal["weekday_number"].alias("weekday_number"), cal["weekday_name"].alias("weekday_name"))
        .agg(F.avg("total_spent").alias("avg_spent"))
        .orderBy("weekday_number")
    )


def spend_by_month(sales: DataFrame) -> DataFrame:
    """Unrounded mean spend per calendar month, all years pooled."""
    cal = calendar_features("transaction_date")
    return (
        sales.groupBy(cal["month_number"].alias("month_number"), cal["month_name"].alias("month_name"))
        .agg(F.avg("total_spent").alias("avg_spent"))
        .orderBy("month_number")
    )


def top_customers(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest total spend (ties by id)."""
    per = sales.groupBy("customer_id").agg(F.sum("total_spent").alias("total_spent"))
    return per.orderBy(F.col("total_spent").desc(), F.col("customer_id")).limit(k)


def sample_sales(sales: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable sample: each row kept with probability ``fraction`` by its id and ``seed``."""
    return hash_sample(sales, fraction, seed, key=["transaction_id"])
