"""Drinks-catalogue documents: maintenance steps and queries on nested fields.

Documents have different fields per product type; absent fields are NULL, so filters on
nested paths (``rating.sommelier``) simply do not match where the path is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.maintenance import delete_where, set_field


def set_price_of_first(docs: DataFrame, name: str, price: float, order_by: str = "doc_id") -> DataFrame:
    """Set the price of the first document (by ``order_by``) named exactly ``name``.

    The first id is a grouped ``min`` joined back on the name: no sort, no global window.
    """
    first = docs.filter(F.col("name") == name).groupBy("name").agg(F.min(order_by).alias("__first"))
    joined = docs.join(first, "name", "left")
    hit = F.coalesce(F.col(order_by) == F.col("__first"), F.lit(False))
    return joined.withColumn("price", F.when(hit, F.lit(price)).otherwise(F.col("price"))).select(*docs.columns)


def maintain_catalog(
    docs: DataFrame, name: str = "Silent Harbor Beer", price: float = 2.99, stock: int = 100
) -> tuple[DataFrame, DataFrame]:
    """Set one product's price, add ``stock`` to all, delete unavailable products.

    ``available`` exactly false is deleted; NULL is kept.  Returns the catalogue and a
    one-row count of deleted documents.
    """
    priced = set_price_of_first(docs, name, price)
    stocked = set_field(priced, "stock", F.lit(stock).cast("bigint"))
    return delete_where(stocked, F.col("available") == F.lit(False))


def find_documents(docs: DataFrame, predicate, fields: list[str] | None = None) -> DataFrame:
    """Documents matching ``predicate`` (dotted paths allowed); a missing path does not match."""
    found = docs.filter(F.coalesce(predicate, F.lit(False)))
    return found.select(*fields) if fields else found


def top_rated(docs: DataFrame, product_type: str = "wine", above: float = 4.5) -> DataFrame:
    """Documents of one type whose sommelier rating is strictly above ``above``."""
    return docs.filter((F.col("type") == product_type) & (F.col("rating.sommelier") > above)).select(
        "doc_id", "name", "price", "region", F.col("rating.sommelier").alias("sommelier")
    )


def average_price_by_country(docs: DataFrame, product_type: str = "beer") -> DataFrame:
    """Mean price and document count per country for one product type."""
    return (
        docs.filter(F.col("type") == product_type)
        .groupBy("country")
        .agg(F.avg("price").alias("avg_price"), F.count(F.lit(1)).alias("beers"))
        .orderBy(F.col("avg_price").desc(), F.col("country"))
    )


def distinct_countries(docs: DataFrame) -> DataFrame:
    """Distinct country values, compared exactly."""
    return docs.select("country").distinct()
