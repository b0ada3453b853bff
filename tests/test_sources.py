"""Readers, sinks, generation and inventory: exact round trips on small made-up tables."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from millrace.sources import generate as gen
from millrace.sources.sinks import append_rows, create_table, replace_table, write_csv, write_json
from millrace.sources.tables import (
    file_inventory,
    read_avro,
    read_csv,
    read_database,
    read_documents,
    read_lines,
)

ROWS = [(1, "a b", 1.5, dt.date(2025, 6, 16)), (2, None, None, None), (3, "x,y", -0.0, dt.date(2025, 1, 1))]
SCHEMA = "id int, name string, amount double, day date"


def test_csv_round_trip_three_modes(spark, workdir):
    df = spark.createDataFrame(ROWS, SCHEMA)
    write_csv(df, f"{workdir}/csv", single_file=True)
    typed = read_csv(spark, f"{workdir}/csv", schema=SCHEMA)
    assert sorted(typed.collect()) == sorted(df.collect())
    text = read_csv(spark, f"{workdir}/csv")
    assert all(t == "string" for _, t in text.dtypes)
    inferred = read_csv(spark, f"{workdir}/csv", infer=True)
    assert dict(inferred.dtypes)["id"] == "int"


def test_empty_export_has_a_header(spark, workdir):
    empty = spark.createDataFrame([], SCHEMA)
    write_csv(empty, f"{workdir}/empty", single_file=True)
    files = [f for f in os.listdir(f"{workdir}/empty") if f.endswith(".csv")]
    content = "".join(open(f"{workdir}/empty/{f}").read() for f in files)
    assert content.strip() == "id,name,amount,day"


def test_lines_json_and_documents(spark, workdir):
    path = f"{workdir}/lines.txt"
    with open(path, "w") as fh:
        fh.write("one\n\n  two  \n")
    assert [r.value for r in read_lines(spark, path).collect()] == ["one", "", "  two  "]
    docs = [{"name": "A", "type": "wine", "rating": {"sommelier": 4.8}}, {"name": "B", "type": "beer", "abv": 5}]
    with open(f"{workdir}/docs.json", "w") as fh:
        json.dump(docs, fh)
    d = read_documents(spark, f"{workdir}/docs.json")
    got = {r.name: (r.abv, r.rating) for r in d.collect()}
    assert got["B"][1] is None and got["A"][0] is None
    write_json(d.select("name"), f"{workdir}/out_json")
    assert sorted(r.name for r in spark.read.json(f"{workdir}/out_json").collect()) == ["A", "B"]


def test_avro_round_trip(spark, workdir):
    df = spark.createDataFrame(ROWS, SCHEMA)
    try:
        df.write.format("avro").save(f"{workdir}/avro")
    except Exception:
        df.write.format("org.apache.spark.sql.avro.AvroFileFormat").save(f"{workdir}/avro")
    assert sorted(read_avro(spark, f"{workdir}/avro").collect()) == sorted(df.collect())


def test_jdbc_round_trip_embedded_database(spark, workdir):
    # An in-process database (no server, no port): write a table, read it filtered and split.
    url = f"jdbc:derby:memory:millrace_{os.getpid()};create=true"
    df = spark.range(1, 101).select(F.col("id").cast("int").alias("ID"), (F.col("id") * 2).alias("V"))
    try:
        df.write.format("jdbc").option("url", url).option("dbtable", "T").option(
            "driver", "org.apache.derby.jdbc.EmbeddedDriver").mode("overwrite").save()
    except Exception as exc:  # the embedded driver is not on this class path
        pytest.skip(f"no embedded JDBC driver: {exc}")
    back = read_database(spark, url, "T", where="ID > 90", partition_column="ID", lower_bound=1, upper_bound=100,
                         num_partitions=4, properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    assert sorted(r.ID for r in back.collect()) == list(range(91, 101))


def test_create_append_replace(spark, workdir):
    path = f"{workdir}/table"
    assert create_table(spark, path, SCHEMA + ", month int", partition_by=["month"]) is True
    assert create_table(spark, path, SCHEMA + ", month int", partition_by=["month"]) is False
    rows = spark.createDataFrame(ROWS, SCHEMA)
    append_rows(rows, path, columns=["id", "name", "amount", "day"], defaults={"month": 202506}, partition_by=["month"], sort_by=["id"])
    append_rows(rows, path, columns=["id", "name", "amount", "day"], defaults={"month": 202506}, partition_by=["month"])
    assert spark.read.parquet(path).count() == 6
    replace_table(spark.read.parquet(path).limit(1), f"{workdir}/copy")
    replace_table(spark.read.parquet(path).limit(1), f"{workdir}/copy")
    assert spark.read.parquet(f"{workdir}/copy").count() == 1


def test_declared_defaults_and_sort_key(spark, workdir):
    path = f"{workdir}/declared"
    create_table(spark, path, "id int, state string, since date, score double", defaults={"state": "new", "since": "2026-01-05", "score": 1.5}, sort_by=["id"])
    ids = spark.createDataFrame([(3,), (1,), (2,)], "id int").coalesce(1)
    append_rows(ids, path)
    append_rows(ids.limit(1), path, defaults={"state": "old"})
    got = spark.read.parquet(path)
    assert got.columns == ["id", "state", "since", "score"]
    new = [tuple(r) for r in got.filter("state = 'new'").collect()]
    assert new == [(i, "new", dt.date(2026, 1, 5), 1.5) for i in (1, 2, 3)]
    assert got.filter("state = 'old'").count() == 1
    with pytest.raises(ValueError):
        create_table(spark, f"{workdir}/wrong", "id int", defaults={"other": 1})


def test_generated_table_is_deterministic(spark):
    cols = {
        "id": gen.sequence_id(),
        "name": gen.label("user_", 4),
        "country": gen.cycle(["US", "DE", "IN"], every=2),
        "kind": gen.pick(["click", "view", "buy"]),
        "qty": gen.uniform_int(1, 5),
        "amount": gen.planted(gen.amount(1.0, 100.0), 10, -1.0),
        "at": gen.time_offset(dt.datetime(2025, 1, 1), 86400),
    }
    a = gen.generate_table(spark, 1000, cols, seed=7, partitions=3)
    b = gen.generate_table(spark, 1000, cols, seed=7, partitions=8)
    assert sorted(a.collect()) == sorted(b.collect())
    stats = a.agg(F.min("qty"), F.max("qty"), F.count_if(F.col("amount") == -1.0), F.countDistinct("kind")).first()
    assert tuple(stats) == (1, 5, 100, 3)
    assert a.filter("id = 3").first().country == "DE" and a.filter("id = 1").first().name == "user_0000"


def test_file_inventory(spark, workdir):
    for name in ("a.csv", "b.csv"):
        with open(f"{workdir}/{name}", "w") as fh:
            fh.write("x\n1\n")
    expected = spark.createDataFrame([("a.csv",), ("c.csv",)], "name string")
    got = {r.name: r.exists for r in file_inventory(spark, workdir, expected).collect()}
    assert got == {"a.csv": True, "c.csv": False}
    assert file_inventory(spark, workdir).count() == 2


def test_topic_round_trip(spark, workdir):
    from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

    from millrace.sources.topics import decode_json, encode_json, read_topic, with_corrupt_field, write_topic

    rows = spark.createDataFrame(
        [(1, "ann", 1.5), (2, None, None), (3, "zoë \"q\"", -2.25)], "id bigint, user string, amount double"
    )
    write_topic(rows.select(encode_json("id", "user", "amount").alias("value")), f"{workdir}/topic")
    schema = with_corrupt_field(StructType([StructField("id", LongType()), StructField("user", StringType()),
                                            StructField("amount", DoubleType())]))
    back = read_topic(spark, f"{workdir}/topic").select(decode_json(F.col("value"), schema).alias("j")).select("j.id", "j.user", "j.amount")
    assert sorted(back.collect()) == sorted(rows.collect())


def test_preview_stream_prints_batches(spark, workdir):
    from millrace.sources.sinks import preview_stream

    spark.range(3).write.parquet(f"{workdir}/in")
    stream = spark.readStream.schema("id bigint").parquet(f"{workdir}/in")
    q = preview_stream(stream)
    q.processAllAvailable()
    assert q.lastProgress["numInputRows"] == 3
    q.stop()
