"""Jobs over ``product_documents``: catalogue maintenance and document queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.analytics import products as pr
from millrace.session import new_work_dir
from millrace.sources.sinks import replace_table, write_json
from millrace.sources.tables import read_table


def product_catalog_maintenance(spark: SparkSession, root: str) -> DataFrame:
    """Reload the catalogue wholesale, apply the maintenance steps and return it.

    The catalogue table is overwritten (a rerun gives the same table); the number of
    deleted documents is written next to it.
    """
    base = new_work_dir(spark, "catalog")
    replace_table(read_table(spark, root, "product_documents"), f"{base}/loaded")
    catalog, deleted = pr.maintain_catalog(spark.read.parquet(f"{base}/loaded"))
    replace_table(catalog, f"{base}/catalog")
    write_json(deleted, f"{base}/deleted_count")
    return spark.read.parquet(f"{base}/catalog")


def top_rated_wines(spark: SparkSession, root: str) -> DataFrame:
    """Wines whose sommelier rating is above 4.5."""
    return pr.top_rated(read_table(spark, root, "product_documents"))


def beer_price_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Mean beer price per country, highest first."""
    return pr.average_price_by_country(read_table(spark, root, "product_documents"))


def product_countries(spark: SparkSession, root: str) -> DataFrame:
    """Distinct countries of origin in the catalogue."""
    return pr.distinct_countries(read_table(spark, root, "product_documents"))


PRODUCT_CATALOG_MAINTENANCE_SQL = """
WITH f AS (SELECT MIN(doc_id) AS first_id FROM product_documents WHERE name = 'Silent Harbor Beer')
SELECT doc_id, name, type, CASE WHEN doc_id = (SELECT first_id FROM f) THEN 2.99 ELSE price END AS price,
       country, available, vintage, region, grape, rating, volume, abv, tags, age, CAST(100 AS BIGINT) AS stock
FROM product_documents WHERE available IS DISTINCT FROM false
"""

TOP_RATED_WINES_SQL = """
SELECT doc_id, name, price, region, rating.sommelier AS sommelier FROM product_documents
WHERE type = 'wine' AND rating.sommelier > 4.5
"""

BEER_PRICE_BY_COUNTRY_SQL = """
SELECT country, AVG(price) AS avg_price, COUNT(*) AS beers FROM product_documents WHERE type = 'beer' GROUP BY 1
"""

PRODUCT_COUNTRIES_SQL = "SELECT DISTINCT country FROM product_documents"
