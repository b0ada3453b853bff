"""Incremental rollups: mergeable partial state per insert block, merged at read time.

Each insert block (``load_id``) contributes, per ``(event_date, event_type)``:

* the exact set of users, as Spark bitmaps (``bitmap_construct_agg``) split into
  buckets of 32,768 ids (``bitmap_bucket_number``), so one state row never exceeds 4 KiB
  however many users a day has;
* the sum of ``points_spent`` and the row count.

States are appended to a table partitioned by month of the event date, so a lifetime
drops whole months and a load writes one file set per month it touches (not one per
block).  A state row is keyed by its block, and a block's state is a pure function of
its rows, so re-applying a block only repeats identical rows: the report collapses them
per key before merging, which makes loads idempotent.  Blocks may arrive in any order.
The report ORs the bitmaps per bucket and adds the bit counts, so a user seen in
several blocks counts once.  Nothing about history is recomputed when a block arrives.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import at

STATE_KEYS = ("event_date", "event_type")
# At most 40 MiB of bitmaps.  They compress well, so by its size on disk alone a reader would
# take far more of them into one task.
STATE_ROWS_PER_FILE = 10_000


def rollup_state(
    events: DataFrame,
    block: str = "load_id",
    user: str = "user_id",
    time: str = "event_time",
    points: str = "points_spent",
) -> DataFrame:
    """Bitmap state rows ``(block, event_date, event_type, bucket, users, points_sum, row_count)``.

    ``users`` is a bitmap of the bucket's user ids; ``points_sum`` adds non-NULL points
    (0 when all are NULL) and ``row_count`` counts every row, repeats included.  Events are
    first reduced to one row per user by hashing, since Spark sorts the rows that it
    gathers into bitmaps.
    """
    return (
        events.select(
            F.col(block).alias("load_id"),
            F.to_date(time).alias("event_date"),
            F.col("event_type"),
            F.bitmap_bucket_number(F.col(user)).alias("bucket"),
            F.bitmap_bit_position(F.col(user)).alias("bit"),
            F.col(points).alias("points"),
        )
        .groupBy("load_id", "event_date", "event_type", "bucket", "bit")
        .agg(F.sum("points").alias("points"), F.count(F.lit(1)).alias("rows"))
        # A bucket's users meet before they become a bitmap, so no partial bitmaps are shuffled.
        .repartition("load_id", "event_date", "event_type", "bucket")
        .groupBy("load_id", "event_date", "event_type", "bucket")
        .agg(
            F.bitmap_construct_agg("bit").alias("users"),
            F.coalesce(F.sum("points"), F.lit(0)).cast("bigint").alias("points_sum"),
            F.sum("rows").alias("row_count"),
        )
    )


def part_ids(
    events: DataFrame, block: str = "load_id", user: str = "user_id", time: str = "event_time", points: str = "points_spent"
) -> DataFrame:
    """``load_id, batch_id``: a number for the rows that each block has in ``events``, whatever their order."""
    row = F.xxhash64(user, time, "event_type", F.coalesce(points, F.lit(-1))).cast("decimal(38,0)")
    whole = F.pmod(F.sum(row), F.lit(2**62).cast("decimal(38,0)")).cast("bigint")
    return events.groupBy(F.col(block).alias("load_id")).agg(whole.alias("batch_id"))


def rollup_merge(state: DataFrame) -> DataFrame:
    """Merge bitmap states into ``unique_users``, ``total_spent`` and ``total_actions``.

    Bitmaps are ORed per ``(event_date, event_type, bucket)`` and counted; counts add up
    across buckets because buckets hold disjoint ids.  Any split of the rows into blocks
    gives the same result.
    """
    per_bucket = state.groupBy(*STATE_KEYS, "bucket").agg(
        F.bitmap_count(F.bitmap_or_agg("users")).alias("users"),
        F.sum("points_sum").alias("points_sum"),
        F.sum("row_count").alias("row_count"),
    )
    return per_bucket.groupBy(*STATE_KEYS).agg(
        F.sum("users").cast("bigint").alias("unique_users"),
        F.sum("points_sum").cast("bigint").alias("total_spent"),
        F.sum("row_count").cast("bigint").alias("total_actions"),
    )


def block_user_sets(
    events: DataFrame,
    block: str = "load_id",
    user: str = "user_id",
    time: str = "event_time",
    points: str = "points_spent",
) -> DataFrame:
    """The same partial state with the user set spelled out, for inspection.

    One row per ``(load_id, event_date, event_type)``: ``user_ids`` ascending without
    repeats, ``points_sum`` and ``row_count``.  Users are made distinct per group before
    they are gathered, so each array holds one entry per distinct user of the group.
    """
    keyed = events.select(
        F.col(block).alias("load_id"),
        F.to_date(time).alias("event_date"),
        F.col("event_type"),
        F.col(user).alias("user_id"),
        F.col(points).alias("points"),
    )
    per_user = keyed.groupBy("load_id", "event_date", "event_type", "user_id").agg(
        F.sum("points").alias("points"), F.count(F.lit(1)).alias("rows")
    )
    return per_user.groupBy("load_id", "event_date", "event_type").agg(
        F.array_sort(F.collect_list("user_id")).alias("user_ids"),
        F.coalesce(F.sum("points"), F.lit(0)).cast("bigint").alias("points_sum"),
        F.sum("rows").cast("bigint").alias("row_count"),
    )


class RollupStore:
    """A state table of per-block partial aggregates under ``path``.

    ``apply`` appends the state of every block present in its input (in streaming use,
    pass the micro-batch id as the block).  ``report`` merges whatever is stored,
    optionally applying a lifetime to the state rows (aggregates may outlive the raw
    rows they came from).
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def apply(self, events: DataFrame, batch_id: int | None = None, **cols) -> None:
        """Append the state of the blocks in ``events``.

        In a stream, pass the micro-batch id: a block whose rows span several
        micro-batches then keeps one state row per part, and a replayed micro-batch
        repeats identical rows that the report collapses.  Without an id, a part is told by
        its rows: the same ones again change nothing, others of the same block are added.
        """
        state = rollup_state(events, **cols)
        if batch_id is None:
            state = state.join(part_ids(events, **cols), "load_id")
        else:
            state = state.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        month = (F.year("event_date") * 100 + F.month("event_date")).cast("int")
        write_state(state.withColumn("month", month), self.path, "append")

    def state(self) -> DataFrame:
        """The stored state rows."""
        return self.spark.read.parquet(self.path)

    def report(self, as_of: _dt.datetime | None = None, lifetime_days: int | None = None) -> DataFrame:
        """The merged report of the stored state, optionally after a lifetime."""
        state = self.state()
        if as_of is not None and lifetime_days is not None:
            cutoff = (as_of - _dt.timedelta(days=lifetime_days)).date()
            # The month test prunes whole partitions; the date test trims the first month.
            state = state.filter(F.col("month") >= F.lit(cutoff.year * 100 + cutoff.month)).filter(
                keep_younger("event_date", lifetime_days, as_of, is_date=True)
            )
        # Repeated applications of a block left identical rows: their sums count once per key.
        # A bitmap may be merged any number of times, so the bitmaps needn't be compared.
        sums = state.groupBy("load_id", "batch_id", *STATE_KEYS, "bucket").agg(
            F.max("points_sum").alias("points_sum"), F.max("row_count").alias("row_count")
        )
        columns = [*STATE_KEYS, "bucket", "users", "points_sum", "row_count"]
        none = F.lit(0).cast("bigint")
        users = state.withColumns({"points_sum": none, "row_count": none}).select(columns)
        return rollup_merge(users.unionByName(sums.withColumn("users", F.lit(None).cast("binary")).select(columns)))


def write_state(state: DataFrame, path: str, mode: str) -> None:
    """Write state rows, partitioned by month.

    Sorting within tasks keeps a task's rows of one month together, without funnelling a
    month's state through a single task.
    """
    writer = state.sortWithinPartitions("month").write.mode(mode).option("maxRecordsPerFile", STATE_ROWS_PER_FILE)
    writer.partitionBy("month").parquet(path)


def expire_state(store: "RollupStore", as_of: _dt.datetime, lifetime_days: int, target: str) -> "RollupStore":
    """Write the state rows still within their lifetime to ``target``; returns that store.

    Whole months past the lifetime are skipped by partition pruning.  The source state
    is left untouched (a table is never rewritten in place while it is read).
    """
    cutoff = (as_of - _dt.timedelta(days=lifetime_days)).date()
    kept = store.state().filter(F.col("month") >= F.lit(cutoff.year * 100 + cutoff.month)).filter(
        keep_younger("event_date", lifetime_days, as_of, is_date=True)
    )
    write_state(kept, target, "overwrite")
    return RollupStore(store.spark, target)


def keep_younger(time_col: str, days: int, as_of: _dt.datetime, is_date: bool = False):
    """Row lifetime test: keep while ``time + days > as_of``.

    Written as a comparison of the bare column with a constant (``time > as_of - days``)
    so that Parquet scans can skip row groups and files on it.  For a DATE column the
    row's time is its midnight, so the test is ``date > date(as_of - days)``.
    """
    cutoff = as_of - _dt.timedelta(days=days)
    if is_date:
        return F.col(time_col) > F.lit(cutoff.date())
    return F.col(time_col) > at(cutoff)
