"""Change data capture: classify change messages, keep a change log, merge a keyed table, audit fields.

Messages are JSON envelopes ``{before, after, source, op, ts_ms}`` with row images of a
``users`` table.  Images are decoded as string maps, which keeps the difference between
an absent field and a NULL one and accepts times sent either as epoch microseconds or as
ISO text.  Tombstones (NULL values) and undecodable messages are skipped.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from millrace.functions.numbers import whole_number
from millrace.functions.times import at, epoch_micros_to_timestamp, epoch_millis_to_timestamp, parse_timestamp
from millrace.operators.maintenance import changed_fields
from millrace.operators.relational import top_k
from millrace.sources.fs import list_names, path_exists
from millrace.sources.sinks import write_partition
from millrace.sources.topics import CORRUPT, parse_once, read_topic

IMAGE = MapType(StringType(), StringType())

# Fields are read as text, so that a number sent as text or with a fraction loses no change.
ENVELOPE_SCHEMA = StructType(
    [
        StructField("before", StringType()),
        StructField("after", StringType()),
        StructField("source", StringType()),
        StructField("op", StringType()),
        StructField("ts_ms", StringType()),
        StructField(CORRUPT, StringType()),
    ]
)

OP_KINDS = {"c": "insert", "u": "update", "d": "delete"}
APPLIED_OPS = ("r", "c", "u", "d")  # those that set or remove a row
AUDITED_FIELDS = ("name", "email", "role")


def change_time(text: Column) -> Column:
    """A time sent as epoch microseconds or as ISO text (``...Z``)."""
    return F.when(text.rlike(r"^-?[0-9]+$"), epoch_micros_to_timestamp(text.try_cast("bigint"))).otherwise(
        parse_timestamp(text)
    )


def _envelopes(messages: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """``partition, offset, value``, the columns ``also``, the parsed envelope ``e``, and whether the value is a JSON object."""
    parsed = parse_once(messages, ENVELOPE_SCHEMA, ["partition", "offset", "value", *also], name="e")
    return parsed.withColumn("valid", F.col("value").isNotNull() & F.col("e").isNotNull() & F.col(f"e.{CORRUPT}").isNull())


def _fields(envelopes: DataFrame, kept: Sequence[str] = ("partition", "offset")) -> DataFrame:
    fields = F.struct(
        F.col("e.op").alias("op"),
        whole_number(F.col("e.ts_ms")).alias("ts_ms"),
        whole_number(F.get_json_object("e.source", "$.lsn")).alias("lsn"),
        F.from_json("e.before", IMAGE).alias("before"),
        F.from_json("e.after", IMAGE).alias("after"),
    )
    # A generator again, so that each image is parsed once (see parse_once).
    return envelopes.filter("valid").select(*kept, F.inline(F.array(fields)))


def decode_changes(messages: DataFrame, keep_value: bool = False, also: Sequence[str] = ()) -> DataFrame:
    """Decoded envelopes ``partition, offset, op, ts_ms, lsn, before, after``; skips tombstones and junk.

    ``lsn`` is the change's position in the source's log.  An image that isn't an object is NULL.
    ``keep_value`` also keeps the raw message, to recognise redelivered copies, and ``also``
    further columns of the topic.
    """
    return _fields(_envelopes(messages, also), ["partition", "offset", *(["value"] if keep_value else []), *also])


def op_kind(op: Column) -> Column:
    """``insert`` for c, ``update`` for u, ``delete`` for d, ``other`` for anything else."""
    out = None
    for code, kind in OP_KINDS.items():
        out = F.when(op == code, F.lit(kind)) if out is None else out.when(op == code, F.lit(kind))
    return out.otherwise(F.lit("other"))


def classify_changes(changes: DataFrame) -> DataFrame:
    """Label each change insert / update / delete / other and extract the after-image fields."""
    after = F.col("after")
    return changes.select(
        "partition",
        "offset",
        "op",
        op_kind(F.col("op")).alias("op_kind"),
        after["id"].try_cast("bigint").alias("id"),
        after["name"].alias("name"),
        after["email"].alias("email"),
        after["role"].alias("role"),
    )


def change_log_rows(changes: DataFrame, as_of: _dt.datetime, ops: Sequence[str] = ("u",)) -> DataFrame:
    """Change-log rows for the chosen ops, with defaults for missing fields.

    ``id`` defaults to 0, ``name`` to the empty string and ``created_at`` (or an
    unreadable one) to ``as_of``; ``ts`` is the load time ``as_of``.
    """
    load_time = at(as_of)
    after = F.col("after")
    return changes.filter(F.col("op").isin(list(ops))).select(
        "partition",
        "offset",
        F.coalesce(after["id"].try_cast("bigint"), F.lit(0).cast("bigint")).alias("id"),
        F.coalesce(after["name"], F.lit("")).alias("name"),
        F.coalesce(change_time(after["created_at"]), load_time).alias("created_at"),
        F.col("op"),
        load_time.alias("ts"),
    )


def load_change_log(
    spark: SparkSession,
    source: str,
    target: str,
    rejects: str,
    checkpoint: str,
    as_of: _dt.datetime,
    kafka_servers: str | None = None,
    file_glob: str | None = None,
    available_now: bool = True,
):
    """Stream changes into a change-log table, and messages that are no JSON objects into ``rejects``.

    A micro-batch is one partition of both tables, so a replayed batch replaces itself and a
    restart appends no message twice.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = _envelopes(batch).persist()
        bad = parsed.filter(~F.col("valid") & F.col("value").isNotNull()).select("partition", "offset", F.lit("bad json").alias("reason"))
        for path, rows in ((target, change_log_rows(_fields(parsed), as_of)), (rejects, bad)):
            write_partition(rows, path, "batch_id", batch_id)
        parsed.unpersist()

    stream = read_topic(spark, source, stream=True, kafka_servers=kafka_servers, file_glob=file_glob)
    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def image_row(image: Column, key: Column) -> list[Column]:
    """The users columns of a row image (absent fields NULL)."""
    return [
        key.alias("id"),
        image["name"].alias("name"),
        image["email"].alias("email"),
        image["role"].alias("role"),
        change_time(image["created_at"]).alias("created_at"),
        change_time(image["updated_at"]).alias("updated_at"),
        image["updated_by"].alias("updated_by"),
    ]


USERS_COLUMNS = ["id", "name", "email", "role", "created_at", "updated_at", "updated_by"]
USERS_SCHEMA = (
    "id bigint, name string, email string, role string, created_at timestamp_ntz, "
    "updated_at timestamp_ntz, updated_by string"
)


def change_key() -> Column:
    """The id of the row that a change is about; a deletion has it in the image before."""
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    return image["id"].try_cast("bigint")


def _keyed(changes: DataFrame) -> DataFrame:
    """The changes that set or remove a row, with its id as ``__id``."""
    return changes.filter(F.col("op").isin(*APPLIED_OPS)).withColumn("__id", change_key()).filter(F.col("__id").isNotNull())


def latest_images(changes: DataFrame) -> DataFrame:
    """The last applicable change per user id, in ``(partition, offset)`` order.

    ``r``, ``c`` and ``u`` carry the after-image; ``d`` the deletion (keyed by the
    before-image id); other ops are ignored.  ``max_by`` is a partial aggregate, so a
    hot key is reduced on the map side.  Returns ``id, op, after``.
    """
    return (
        _keyed(changes)
        .groupBy(F.col("__id").alias("id"))
        .agg(F.max_by(F.struct("op", "after"), F.struct("partition", "offset")).alias("last"))
        .select("id", F.col("last.op").alias("op"), F.col("last.after").alias("after"))
    )


def snapshot_from_changes(changes: DataFrame) -> DataFrame:
    """The users table after applying all changes: one row per id still present."""
    last = latest_images(changes)
    return last.filter(F.col("op") != "d").select(*image_row(F.col("after"), F.col("id")))


def net_changes(messages: DataFrame, start: _dt.datetime, end: _dt.datetime, fields: Sequence[str] = AUDITED_FIELDS) -> DataFrame:
    """One row per field of a user that differs between ``start`` and ``end``.

    Both states are those of a consumer that had applied every message which the topic held by
    then, in ``(partition, offset)`` order; users present in both are compared.  The stream is
    read once, and only the compared fields are shuffled.  ``changed_at`` is ``end``.
    """
    changes = _keyed(decode_changes(messages.filter(F.col("timestamp") < at(end)), also=["timestamp"]))
    state = F.struct("op", *[F.col("after")[f].alias(f) for f in fields], F.col("after")["updated_by"].alias("changed_by"))
    place = F.struct("partition", "offset")
    # Changes without a place never count, so the first state leaves out those after the start.
    first = F.max_by(state, F.when(F.col("timestamp") < at(start), place))
    users = changes.groupBy(F.col("__id").alias("user_id")).agg(first.alias("old"), F.max_by(state, place).alias("new"))
    differing = changed_fields({f: F.col("old")[f] for f in fields}, {f: F.col("new")[f] for f in fields})
    return (
        users.filter((F.col("old.op") != "d") & (F.col("new.op") != "d"))
        .select("user_id", at(end).alias("changed_at"), "new.changed_by", F.inline(differing))
        .select("user_id", "changed_at", "field_changed", "changed_by", "old_value", "new_value")
    )


def field_audit(changes: DataFrame, fields: Sequence[str] = AUDITED_FIELDS) -> DataFrame:
    """One row per changed field of every update that carries both images.

    Compared null-safely and case-sensitively; a field absent from either image gives no
    row; redelivered messages give the same rows once.
    """
    before, after = F.col("before"), F.col("after")
    updates = changes.filter((F.col("op") == "u") & before.isNotNull() & after.isNotNull())
    entries = [
        F.struct(
            F.lit(f).alias("field_changed"),
            before[f].alias("old_value"),
            after[f].alias("new_value"),
            (
                F.map_contains_key(before, f)
                & F.map_contains_key(after, f)
                & ~before[f].eqNullSafe(after[f])
            ).alias("changed"),
        )
        for f in fields
    ]
    rows = updates.select(
        after["id"].try_cast("bigint").alias("user_id"),
        change_time(after["updated_at"]).alias("changed_at"),
        after["updated_by"].alias("changed_by"),
        F.inline(F.array(*entries)),
    )
    return (
        rows.filter("changed")
        .dropDuplicates(["user_id", "changed_at", "field_changed"])
        .select("user_id", "changed_at", "field_changed", "changed_by", "old_value", "new_value")
    )


def recent_updates(changes_with_value: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` latest updates by ``ts_ms``; redelivered copies count once (first copy kept).

    Input must still carry ``value`` (the raw message) to recognise copies.  Ties by
    partition, then offset, both descending.
    """
    after = F.col("after")
    updates = changes_with_value.filter(F.col("op") == "u").select(
        F.unhex(F.sha2("value", 256)).alias("digest"),  # stands for the message, which needn't be shuffled
        F.struct("partition", "offset", "ts_ms", after["id"].try_cast("bigint").alias("id"), after["name"].alias("name")).alias("m"),
    )
    first_copy = updates.groupBy("digest").agg(F.min("m").alias("m"))
    order = [F.col("ts_ms").desc(), F.col("partition").desc(), F.col("offset").desc()]
    top = top_k(first_copy.select("m.*"), k, order)
    return top.select(
        F.col("rank").cast("int").alias("rank"),
        "id",
        "name",
        epoch_millis_to_timestamp(F.col("ts_ms")).alias("change_time"),
    )


# ---------------------------------------------------------------------------------------
# Keyed table kept current from the change stream


class KeyedTable:
    """A users table under ``path``, kept current from micro-batches of changes.

    A micro-batch appends the last change of each id it touches, as one folder; replaying
    it replaces that folder, so merges are idempotent.  Readers take the newest change per
    id.  Every ``fold_every`` batches the finished ones are folded into a snapshot, so a read
    covers one snapshot and the batches since.  Folded folders stay until a retention job
    removes them.
    """

    def __init__(self, spark: SparkSession, path: str, fold_every: int = 100):
        self.spark = spark
        self.path = path.rstrip("/")
        self.fold_every = fold_every

    def _folded_through(self) -> int:
        """The last batch in the newest complete snapshot, or -1."""
        folder = f"{self.path}/snapshots"
        done = [n for n in list_names(self.spark, folder) if path_exists(self.spark, f"{folder}/{n}/_SUCCESS")]
        return max((int(n.removeprefix("through=")) for n in done), default=-1)

    def _rows(self, before: int | None = None) -> DataFrame:
        """The newest change per id that isn't a deletion, from the batches below ``before``."""
        through = self._folded_through()
        schema = f"{USERS_SCHEMA}, op string"
        found = self.spark.createDataFrame([], f"{schema}, batch bigint")
        if path_exists(self.spark, f"{self.path}/changes"):
            batches = self.spark.read.schema(f"{schema}, batch bigint").parquet(f"{self.path}/changes")
            found = batches.filter(F.col("batch") > through)
            if before is not None:
                found = found.filter(F.col("batch") < before)
        if through >= 0:
            snapshot = self.spark.read.schema(schema).parquet(f"{self.path}/snapshots/through={through}")
            found = found.unionByName(snapshot.withColumn("batch", F.lit(through).cast("bigint")))
        newest = found.groupBy("id").agg(F.max_by(F.struct("op", *USERS_COLUMNS[1:]), "batch").alias("last"))
        return newest.filter(F.col("last.op") != "d").select("id", "last.*")

    def read(self) -> DataFrame:
        """The current table."""
        return self._rows().select(*USERS_COLUMNS)

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Apply the micro-batch ``batch_id`` of decoded changes."""
        # Only batches before this one are finished for sure, so only they are folded.
        if batch_id and batch_id % self.fold_every == 0 and self._folded_through() < batch_id - 1:
            self._rows(before=batch_id).write.mode("overwrite").parquet(f"{self.path}/snapshots/through={batch_id - 1}")
        last = latest_images(changes)
        last.select(*image_row(F.col("after"), F.col("id")), "op").write.mode("overwrite").parquet(
            f"{self.path}/changes/batch={batch_id}"
        )
