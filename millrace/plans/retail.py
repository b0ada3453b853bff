"""Jobs over ``retail_transactions``: cleaning with profiles and reports on clean sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.analytics import retail as rt
from millrace.session import new_work_dir
from millrace.sources.sinks import staged
from millrace.sources.tables import read_table


def cleaned(spark: SparkSession, root: str) -> rt.CleanedSales:
    """The typed, repaired and complete views of the retail export."""
    return rt.clean_sales(staged(rt.typed_sales(read_table(spark, root, "retail_transactions")), "retail"))


def sales(spark: SparkSession, root: str) -> DataFrame:
    """Clean retail sales."""
    return cleaned(spark, root).sales


def retail_sales_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """Clean sales; the drop report and the missing-value profiles are written beside them.

    The repaired table is staged once, so the lookup join is not recomputed for each
    report; the clean sales are read back from the staged table.
    """
    result = cleaned(spark, root)
    base = new_work_dir(spark, "retail_cleaning")
    result.repaired.write.parquet(f"{base}/repaired")
    staged = rt.CleanedSales(result.typed, spark.read.parquet(f"{base}/repaired"), None)
    staged.sales = rt.complete_sales(staged.repaired)
    staged.missing_before().write.parquet(f"{base}/missing_before")
    staged.dropped().write.parquet(f"{base}/dropped")
    staged.missing_after().write.parquet(f"{base}/missing_after")
    return staged.sales


def retail_missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL and NaN counts per column of the typed export, before repair."""
    typed = rt.typed_sales(read_table(spark, root, "retail_transactions"))
    return rt.CleanedSales(typed, None, None).missing_before()


def restored_items(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose missing item was restored from the category-and-price lookup."""
    return cleaned(spark, root).restored_items()


def top_categories_by_units(spark: SparkSession, root: str) -> DataFrame:
    """The five categories with the most units sold."""
    return rt.top_categories(sales(spark, root))


def average_ticket_by_payment(spark: SparkSession, root: str) -> DataFrame:
    """Mean spend per payment method, rounded to cents, highest first."""
    return rt.average_ticket(sales(spark, root), "payment_method")


def average_ticket_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Mean spend per sales location, rounded to cents, highest first."""
    return rt.average_ticket(sales(spark, root), "location")


def spend_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Mean spend per weekday, Monday first."""
    return rt.spend_by_weekday(sales(spark, root))


def spend_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Mean spend per calendar month, all years pooled."""
    return rt.spend_by_month(sales(spark, root))


def top_customers_by_spend(spark: SparkSession, root: str) -> DataFrame:
    """The ten customers with the highest total spend."""
    return rt.top_customers(sales(spark, root))


def sales_sample(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable one-percent sample of clean sales, chosen by transaction id and seed."""
    return rt.sample_sales(sales(spark, root))


_TYPED_SQL = r"""
WITH n AS (
  SELECT CASE WHEN lower(regexp_replace(transaction_id, '^\s+|\s+$', '', 'g')) IN ('', 'null', 'na', 'none') THEN NULL ELSE transaction_id END AS transaction_id,
         CASE WHEN lower(regexp_replace(customer_id, '^\s+|\s+$', '', 'g')) IN ('', 'null', 'na', 'none') THEN NULL ELSE customer_id END AS customer_id,
         CASE WHEN lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) IN ('', 'null', 'na', 'none') THEN NULL ELSE category END AS category,
         CASE WHEN lower(regexp_replace(item, '^\s+|\s+$', '', 'g')) IN ('', 'null', 'na', 'none') THEN NULL ELSE item END AS item,
         TRY_CAST(trim(price_per_unit) AS DOUBLE) AS price_per_unit,
         TRY_CAST(trim(quantity) AS DOUBLE) AS quantity,
         TRY_CAST(trim(total_spent) AS DOUBLE) AS total_spent,
         CASE WHEN lower(regexp_replace(payment_method, '^\s+|\s+$', '', 'g')) IN ('', 'null', 'na', 'none') THEN NULL ELSE payment_method END AS payment_method,
         CASE WHEN lower(regexp_replace(location, '^\s+|\s+$', '', 'g')) IN ('', 'null', 'na', 'none') THEN NULL ELSE location END AS location,
         CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(transaction_date AS DATE) END AS transaction_date,
         CASE lower(trim(discount_applied)) WHEN 'true' THEN true WHEN 'false' THEN false END AS discount_applied
  FROM retail_transactions),
lookup AS (SELECT category, price_per_unit, MIN(item) AS fill FROM n
           WHERE item IS NOT NULL AND category IS NOT NULL AND price_per_unit IS NOT NULL GROUP BY 1, 2),
i AS (SELECT n.*, n.item IS NULL AND l.fill IS NOT NULL AS restored, COALESCE(n.item, l.fill) AS item2
      FROM n LEFT JOIN lookup l ON n.category = l.category AND n.price_per_unit = l.price_per_unit),
q AS (SELECT *, CASE WHEN quantity IS NULL AND price_per_unit <> 0
                     THEN ROUND(CAST(total_spent / price_per_unit AS DECIMAL(38, 12)), 0)::DOUBLE ELSE quantity END AS q2
      FROM i),
p AS (SELECT *, CASE WHEN price_per_unit IS NULL AND q2 <> 0
                     THEN ROUND(CAST(total_spent / q2 AS DECIMAL(38, 12)), 2)::DOUBLE ELSE price_per_unit END AS p2
      FROM q),
sales AS (
  SELECT transaction_id, customer_id, category, item2 AS item, p2 AS price_per_unit, q2 AS quantity, total_spent,
         payment_method, location, transaction_date, discount_applied
  FROM p WHERE item2 IS NOT NULL AND p2 IS NOT NULL AND NOT isnan(p2) AND q2 IS NOT NULL AND NOT isnan(q2)
           AND total_spent IS NOT NULL AND NOT isnan(total_spent))
"""

RETAIL_SALES_CLEANING_SQL = _TYPED_SQL + "SELECT * FROM sales"
RESTORED_ITEMS_SQL = _TYPED_SQL + (
    "SELECT transaction_id, category, price_per_unit, item2 AS item FROM p WHERE restored"
)
RETAIL_MISSING_PROFILE_SQL = _TYPED_SQL + """
SELECT column_name, null_count, nan_count FROM (VALUES
  ('transaction_id', (SELECT COUNT(*) FILTER (WHERE transaction_id IS NULL) FROM n), NULL::BIGINT),
  ('customer_id', (SELECT COUNT(*) FILTER (WHERE customer_id IS NULL) FROM n), NULL::BIGINT),
  ('category', (SELECT COUNT(*) FILTER (WHERE category IS NULL) FROM n), NULL::BIGINT),
  ('item', (SELECT COUNT(*) FILTER (WHERE item IS NULL) FROM n), NULL::BIGINT),
  ('price_per_unit', (SELECT COUNT(*) FILTER (WHERE price_per_unit IS NULL) FROM n),
                     (SELECT COUNT(*) FILTER (WHERE isnan(price_per_unit)) FROM n)),
  ('quantity', (SELECT COUNT(*) FILTER (WHERE quantity IS NULL) FROM n),
               (SELECT COUNT(*) FILTER (WHERE isnan(quantity)) FROM n)),
  ('total_spent', (SELECT COUNT(*) FILTER (WHERE total_spent IS NULL) FROM n),
                  (SELECT COUNT(*) FILTER (WHERE isnan(total_spent)) FROM n)),
  ('payment_method', (SELECT COUNT(*) FILTER (WHERE payment_method IS NULL) FROM n), NULL::BIGINT),
  ('location', (SELECT COUNT(*) FILTER (WHERE location IS NULL) FROM n), NULL::BIGINT),
  ('transaction_date', (SELECT COUNT(*) FILTER (WHERE transaction_date IS NULL) FROM n), NULL::BIGINT),
  ('discount_applied', (SELECT COUNT(*) FILTER (WHERE discount_applied IS NULL) FROM n), NULL::BIGINT)
) v(column_name, null_count, nan_count)
"""
TOP_CATEGORIES_BY_UNITS_SQL = _TYPED_SQL + (
    "SELECT category, SUM(quantity) AS units FROM sales GROUP BY 1 ORDER BY units DESC, category NULLS LAST LIMIT 5"
)
AVERAGE_TICKET_BY_PAYMENT_SQL = _TYPED_SQL + (
    "SELECT payment_method, CAST(ROUND(CAST(AVG(total_spent) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_spent "
    "FROM sales GROUP BY 1"
)
AVERAGE_TICKET_BY_LOCATION_SQL = _TYPED_SQL + (
    "SELECT location, CAST(ROUND(CAST(AVG(total_spent) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_spent "
    "FROM sales GROUP BY 1"
)
SPEND_BY_WEEKDAY_SQL = _TYPED_SQL + (
    "SELECT CAST(isodow(transaction_date) AS INTEGER) AS weekday_number, dayname(transaction_date) AS weekday_name, "
    "AVG(total_spent) AS avg_spent FROM sales GROUP BY 1, 2"
)
SPEND_BY_MONTH_SQL = _TYPED_SQL + (
    "SELECT CAST(month(transaction_date) AS INTEGER) AS month_number, monthname(transaction_date) AS month_name, "
    "AVG(total_spent) AS avg_spent FROM sales GROUP BY 1, 2"
)
TOP_CUSTOMERS_BY_SPEND_SQL = _TYPED_SQL + (
    "SELECT customer_id, SUM(total_spent) AS total_spent FROM sales GROUP BY 1 "
    "ORDER BY total_spent DESC, customer_id LIMIT 10"
)
