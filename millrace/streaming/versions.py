"""The history of a keyed table, rebuilt from its change stream.

Changes may arrive repeated and in any order: the position in the source's log (``lsn``) decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import epoch_millis_to_timestamp
from millrace.operators.sequences import with_neighbours
from millrace.streaming.cdc import APPLIED_OPS, change_key, change_time

STATE = ("name", "email", "role")
CHUNK = 1_000_000  # log positions that one task looks at for a user


def ordered_changes(changes: DataFrame) -> DataFrame:
    """``id, lsn, op, ts_ms, after``: the changes that set or remove a user, each position once.

    Changes without a user id or a log position, and other operations, are left out.
    """
    found = changes.select(change_key().alias("id"), "lsn", "op", "ts_ms", "after")
    return found.filter(F.col("id").isNotNull() & F.col("lsn").isNotNull() & F.col("op").isin(*APPLIED_OPS)).dropDuplicates(["id", "lsn"])


def user_versions(changes: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Every version of each user with the time span in which it held.

    A version starts when the user appears, comes back after a deletion, or differs from before in
    name, email or role (case counts, NULL equals NULL).  It lasts until the next one starts or the
    user is deleted; ``valid_to`` is NULL if it still holds.
    """
    after, gone = F.col("after"), F.col("op") == "d"
    states = ordered_changes(changes).select(
        "id",
        "lsn",
        F.floor(F.col("lsn") / chunk).alias("chunk"),
        gone.alias("gone"),
        *[F.when(~gone, after[c]).alias(c) for c in STATE],
        F.when(~gone, after["updated_by"]).alias("changed_by"),
        F.when(gone, epoch_millis_to_timestamp("ts_ms")).otherwise(change_time(after["updated_at"])).alias("at"),
    )
    previous = F.col("previous")
    absent = previous.isNull() | previous["gone"]
    same = F.lit(True)
    for c in STATE:
        same = same & F.col(c).eqNullSafe(previous[c])
    edges = (
        with_neighbours(states, ["id"], "lsn", "chunk", ["gone", *STATE])
        .filter(F.when(F.col("gone"), ~absent).otherwise(absent | ~same))
        .drop("previous", "following")
    )
    numbered = with_neighbours(edges, ["id"], "lsn", "chunk", ["at"], flag=~F.col("gone"))
    return numbered.filter(~F.col("gone")).select(
        "id",
        F.col("flagged").cast("int").alias("version"),
        *STATE,
        "changed_by",
        F.col("at").alias("valid_from"),
        F.col("following.at").alias("valid_to"),
    )
