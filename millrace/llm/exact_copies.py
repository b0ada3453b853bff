"""Exact duplicates by a persistent index of text digests.

The index is a table of digests, bucketed and sorted by digest, that outlives a session.  A
new batch is reduced to its distinct digests, a sort-merge anti-join with the index leaves
those that no earlier batch had, and these are appended.  The index is never shuffled or
rewritten: only the digests of the new batch move.

A text with very many copies needs no task of its own.  Its digests are counted before they are
shuffled, and the few digests that hold a thousandth of a batch or more (at most a thousand)
reach the rows by a broadcast.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.storage import written
from millrace.sources.fs import list_names

FREQUENT = 1000


@dataclass(frozen=True)
class DigestIndex:
    """A table ``(digest, key, batch)``: every text seen, its row that stays, and who brought it."""

    spark: SparkSession
    table: str

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)


def open_index(spark: SparkSession, path: str, buckets: int | None = None, key_type: str = "bigint") -> DigestIndex:
    """Open the index in the folder ``path`` on shared storage, or begin one there.

    A new index has ``buckets`` buckets, or else as many as the session has shuffle partitions.
    An index keeps the number it began with, which stands in the name of its inner folder.
    """
    known = [int(n.split("_")[0]) for n in list_names(spark, path) if n.endswith("_buckets")]
    number = known[0] if known else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = f"{path}/{number}_buckets"
    table = f"digests_{hashlib.sha256(folder.encode()).hexdigest()[:24]}"
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, key {key_type}, batch STRING) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {number} BUCKETS LOCATION '{location}'"
    )
    return DigestIndex(spark, table)


def text_digest(text: str | Column) -> Column:
    """SHA-256 of a text with A-Z turned into a-z and nothing else changed; null counts as empty."""
    whole = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(whole) == F.char_length(whole)
    lowered = F.when(ascii_only, F.lower(whole)).otherwise(F.translate(whole, ascii_uppercase, ascii_lowercase))
    return F.unhex(F.sha2(lowered, 256))


def add_batch(docs: DataFrame, index: DigestIndex, batch: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Deduplicate ``docs`` against the index and within themselves, and append what is new.

    Returns ``(key, keep_id, group_size, kept, digest)`` for every row.  Of equal texts in a
    batch the row with the largest key stays, unless an earlier batch had the text: then none
    does, and ``keep_id`` is the key kept there.  ``group_size`` counts the equal rows of this
    batch.  Of rows that share text and key, one stays.  Rows without a key stay only if no equal
    row has one.

    ``batch`` names one set of rows for good.  Adding it again, for example after a crash, gives
    the same answer and adds only what is missing.
    """
    rows = written(docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), text_digest(text).alias("digest")), "exact_copies")
    groups = written(
        rows.groupBy("digest").agg(
            F.count("*").alias("group_size"), F.max("key").alias("key"), F.coalesce(F.max_by("row", "key"), F.max("row")).alias("chosen")
        ),
        "exact_copies",
    )
    new = groups.join(index.rows().hint("merge"), "digest", "left_anti")
    new.select("digest", "key", F.lit(batch).alias("batch")).write.insertInto(index.table)

    first = index.rows().select("digest", F.col("key").alias("keep_id"), "batch")
    placed = written(
        groups.join(first.hint("merge"), "digest").select(
            "digest", "keep_id", "group_size", F.when(F.col("batch") == batch, F.col("chosen")).alias("chosen")
        ),
        "exact_copies",
    )
    often = F.col("group_size") >= F.lit(max(2.0, rows.count() / FREQUENT))
    frequent = F.broadcast(placed.where(often))
    found = rows.join(frequent, "digest").unionByName(
        rows.join(frequent.select("digest"), "digest", "left_anti").join(placed.where(~often), "digest")
    )
    kept = F.coalesce(F.col("row") == F.col("chosen"), F.lit(False))
    return found.select(F.col("key").alias(key), "keep_id", "group_size", kept.alias("kept"), "digest")


def new_documents(docs: DataFrame, index: DigestIndex, batch: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is new, each text once; see ``add_batch``.

    Rows that share text and key are taken for repeats, of which any one stays.
    """
    kept = add_batch(docs, index, batch, key, text).where("kept").select(F.col("digest").alias("own_digest"), F.col(key).alias("own_key"))
    marked = docs.select(F.struct(*docs.columns).alias("doc"), F.col(key).alias("key"), text_digest(text).alias("digest"))
    same = (F.col("digest") == F.col("own_digest")) & F.col("key").eqNullSafe(F.col("own_key"))
    found = marked.join(kept, same, "left_semi").dropDuplicates(["digest"])
    return found.select(*[F.col("doc")[c].alias(c) for c in docs.columns])
