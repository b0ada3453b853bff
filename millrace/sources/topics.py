"""Message topics: Kafka when a broker is configured, otherwise a folder of Parquet rows.

Both carry the Kafka record columns ``partition INT, offset BIGINT, timestamp
TIMESTAMP, value BINARY``, so every consumer is written once against that shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from millrace.sources.fs import locate_files, path_exists

TOPIC_SCHEMA = StructType(
    [
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampNTZType()),
        StructField("value", BinaryType()),
    ]
)

CORRUPT = "_corrupt_record"


def read_topic(
    spark: SparkSession,
    source: str,
    stream: bool = False,
    kafka_servers: str | None = None,
    starting_offsets: str = "earliest",
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Read a topic as a batch or a stream.

    With ``kafka_servers`` ``source`` is a Kafka topic name and ``starting_offsets`` is
    ``earliest`` (replay), ``latest`` (new messages only) or a JSON offset map; a
    restarted stream resumes from its checkpoint regardless.  Without it ``source`` is a
    folder of Parquet files holding the same columns (a topic export); ``file_glob``
    limits which files of the folder belong to the topic, or names the file or folder inside it
    that holds the topic.  New files added to the folder are picked up by a running stream.
    """
    if kafka_servers:
        reader = spark.readStream if stream else spark.read
        df = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("subscribe", source)
            .option("startingOffsets", starting_offsets)
            .load()
        )
        return df.select(
            "partition", "offset", F.col("timestamp").cast("timestamp_ntz").alias("timestamp"), "value"
        )
    if stream:
        reader = spark.readStream.schema(TOPIC_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = spark.read.schema(TOPIC_SCHEMA)
    path, options = locate_files(spark, source, file_glob)
    return reader.options(**options).parquet(path)


def decode_json(value: Column, schema: StructType) -> Column:
    """UTF-8 JSON bytes to a struct of ``schema``.

    ``schema`` should end with a ``_corrupt_record STRING`` field: it is set to the raw
    text when the message is not valid JSON for the schema, which separates malformed
    messages from well-formed ones whose fields happen to be NULL.
    """
    options = {"mode": "PERMISSIVE"}
    if CORRUPT in schema.fieldNames():
        options["columnNameOfCorruptRecord"] = CORRUPT
    return F.from_json(value.cast("string"), schema, options)


def parse_once(messages: DataFrame, schema: StructType, keep: list[str], name: str = "j") -> DataFrame:
    """``keep`` columns plus the decoded ``value`` as struct column ``name``, parsed once.

    Left as a plain projection, Catalyst pushes later filters on decoded fields below
    it and inlines ``from_json`` into every predicate that uses them, so each message is
    parsed several times.  Producing the struct through a generator (``inline`` of a
    one-element array) stops that push-down: each message is parsed exactly once.
    """
    parsed = decode_json(F.col("value"), schema)
    return messages.select(*keep, F.inline(F.array(F.struct(parsed.alias(name)))))


def with_corrupt_field(schema: StructType) -> StructType:
    """``schema`` plus the ``_corrupt_record`` field used by :func:`decode_json`."""
    from pyspark.sql.types import StringType

    return StructType(list(schema.fields) + [StructField(CORRUPT, StringType())])


def encode_json(*cols: Column | str) -> Column:
    """The named columns as one UTF-8 JSON object (the inverse of :func:`decode_json`)."""
    return F.to_json(F.struct(*cols))


def write_topic(
    df: DataFrame,
    target: str,
    kafka_servers: str | None = None,
    mode: str = "append",
) -> None:
    """Publish each row of ``df`` (which must have a ``value`` column) as one message.

    With ``kafka_servers`` the rows go to the Kafka topic ``target`` (no key); otherwise
    they are appended as Parquet files with the topic columns under ``target``, as partition 0
    with growing offsets that start behind those already there and may have gaps.
    Publishing is at-least-once, so messages should carry their row id.
    """
    if kafka_servers:
        df.select(F.col("value").cast("binary")).write.format("kafka").option(
            "kafka.bootstrap.servers", kafka_servers
        ).option("topic", target).save()
        return
    spark, begin = df.sparkSession, 0
    if mode == "append" and path_exists(spark, target):
        last = read_topic(spark, target).agg(F.max("offset")).first()[0]
        begin = 0 if last is None else last + 1
    df.select(
        F.lit(0).alias("partition"),
        (F.monotonically_increasing_id() + begin).alias("offset"),
        F.current_timestamp().cast("timestamp_ntz").alias("timestamp"),
        F.col("value").cast("binary").alias("value"),
    ).write.mode(mode).parquet(target)
