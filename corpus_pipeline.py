"""From raw documents to token ids, in stages that are written one by one.

Each stage takes the documents that the one before kept.  Run it with ``run(spark, tables_dir)``,
where ``tables_dir`` holds ``documents.parquet`` and ``labels.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.llm import byte_bpe, mixing, personal_data, quality, simhash
from millrace.llm.storage import written


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.good_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.first_of_each_group(docs)


def redact(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put marks in the place of personal data."""
    return personal_data.redacted(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and thin documents so that the sources reach their targets."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace the text by its token ids."""
    return byte_bpe.with_ids(docs, keep_text=False)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("personal data", redact),
    ("source mix", mix),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token ids of the finished corpus."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
