"""Operators on small made-up tables, including NULL and tie cases."""

import datetime as dt
import os
import math

from pyspark.sql import functions as F

from millrace.functions.text import affix, is_digits, is_letters, split_words, strip_whitespace
from millrace.functions.times import calendar_features, epoch_seconds_to_timestamp, parse_timestamp, to_epoch_seconds
from millrace.operators import cleaning as cl
from millrace.operators import maintenance as mt
from millrace.operators import relational as rel
from millrace.operators.parsing import parse_delimited, split_rejects


def test_text_functions(spark):
    df = spark.createDataFrame([("\t ab c  ",), ("١٢٣",), ("²",), ("",), ("Ёж",), (None,)], "s string")
    rows = df.select(
        strip_whitespace("s").alias("t"), split_words("s").alias("w"), is_digits("s").alias("d"),
        is_letters("s").alias("l"), affix("s", "prefix", 2).alias("p"), affix("s", "suffix", 2).alias("x"),
    ).collect()
    assert rows[0].t == "ab c" and rows[0].w == ["ab", "c"]
    assert rows[1].d is True and rows[2].d is False  # Arabic-Indic digits count, superscripts do not
    assert rows[3].d is False and rows[3].l is False and rows[3].w == []
    assert rows[4].l is True and rows[4].p == "Ёж" and rows[4].x == "Ёж"


def test_time_functions(spark):
    df = spark.createDataFrame([("05-Jan-2025 10:30", 1768434275.649714, "2026-03-02T10:09:45.5Z", dt.date(2025, 6, 16))],
                               "a string, e double, i string, d date")
    r = df.select(
        parse_timestamp("a", "dd-MMM-yyyy HH:mm").alias("a"), epoch_seconds_to_timestamp("e").alias("e"),
        parse_timestamp("i").alias("i"), *[v.alias(k) for k, v in calendar_features("d").items()],
    ).first()
    assert r.a == dt.datetime(2025, 1, 5, 10, 30)
    assert r.e == dt.datetime(2026, 1, 14, 23, 44, 35, 649714)
    assert r.i == dt.datetime(2026, 3, 2, 10, 9, 45, 500000)
    assert (r.weekday_name, r.weekday_number, r.month_name, r.month_number) == ("Monday", 1, "June", 6)
    back = spark.createDataFrame([(r.e,)], "t timestamp_ntz").select(to_epoch_seconds("t")).first()[0]
    assert math.isclose(back, 1768434275.649714, abs_tol=1e-6)


def test_names_tokens_casts_and_completeness(spark):
    df = spark.createDataFrame([(" None ", "3.0", "N/A"), ("x", "NaN", ""), ("na", "bad", "y")], "`Item Name` string, `Qty (pcs).` string, c string")
    strict = cl.normalize_names(df, strict=True)
    assert strict.columns == ["item_name", "qty_pcs", "c"]
    plain = cl.normalize_names(df)
    assert plain.columns == ["item_name", "qty_(pcs).", "c"]
    nulled = cl.nullify_tokens(strict, ["item_name", "c"])
    assert [r.item_name for r in nulled.collect()] == [None, "x", None]
    assert [r.c for r in nulled.collect()] == ["N/A", None, "y"]
    typed = cl.cast_columns(nulled, {"qty_pcs": "double"})
    q = [r.qty_pcs for r in typed.collect()]
    assert q[0] == 3.0 and math.isnan(q[1]) and q[2] is None
    kept = cl.drop_incomplete(typed, ["qty_pcs"], numeric=["qty_pcs"])
    assert kept.count() == 1
    report = cl.drop_report(typed, kept).first()
    assert (report.rows_before, report.rows_after, report.rows_dropped) == (3, 1, 2)


def test_impute_and_restored_values(spark):
    rows = [("t1", "A", 2.0, None, 4.0, "i1"), ("t2", "A", None, 2.0, 5.0, "i2"), ("t3", "A", 2.0, 0.0, 0.0, None),
            ("t4", None, 2.0, 1.0, 2.0, None), ("t5", "A", 0.0, None, 3.0, "i3"), ("t6", "A", 2.0, 2.0, 4.0, "i0")]
    df = spark.createDataFrame(rows, "id string, cat string, price double, qty double, total double, item string")
    filled = cl.impute_from_lookup(df, "item", ["cat", "price"], flag="restored")
    fixed = cl.impute_product(filled, qty="qty", price="price", total="total")
    got = {r.id: (r.price, r.qty, r.item, r.restored) for r in fixed.collect()}
    assert got["t1"] == (2.0, 2.0, "i1", False)
    assert got["t2"] == (2.5, 2.0, "i2", False)
    assert got["t3"] == (2.0, 0.0, "i0", True)  # smallest known item of (A, 2.0)
    assert got["t4"][2] is None  # NULL category never matches
    assert got["t5"] == (0.0, None, "i3", False)  # zero price: quantity stays unknown
    restored = cl.restored_values(df, fixed, "id", "item")
    assert {r.id for r in restored.collect()} == {"t3"}


def test_hash_sample_is_repeatable(spark):
    df = spark.range(20000).withColumnRenamed("id", "k")
    a = cl.hash_sample(df, 0.01, 42, key=["k"])
    b = cl.hash_sample(df.repartition(7), 0.01, 42, key=["k"])
    assert sorted(a.collect()) == sorted(b.collect())
    n = a.count()
    assert abs(n - 200) <= 4 * math.sqrt(200) + 2


def test_top_k_frequency_and_mode(spark):
    df = spark.createDataFrame([("a",), ("b",), ("b",), ("c",), ("c",), (None,), (None,)], "v string")
    top = rel.top_frequent(df, "v", 2, name="v", count_name="n").collect()
    assert [(r.v, r.n) for r in top] == [("b", 2), ("c", 2)]  # NULL ties sort last
    mode = rel.most_frequent(df, "v", name="v", count_name="n").first()
    assert (mode.v, mode.n) == ("c", 2)
    assert rel.share_where(df.limit(0), F.col("v") == "a").first()[0] == 0.0


def test_first_by_keeps_null(spark):
    df = spark.createDataFrame([(1, dt.datetime(2025, 1, 1), None), (1, dt.datetime(2025, 1, 2), "x")],
                               "u int, t timestamp_ntz, v string")
    assert rel.first_by(df, "u", "v", "t").first().v is None


def test_pivot_band_join_and_key_split(spark):
    df = spark.createDataFrame([("g1", "movie"), ("g1", "tv"), ("g2", "movie")], "genre string, type string")
    p = {r.genre: (r.movie, r.tv) for r in rel.pivot_counts(df, "genre", "type", ["movie", "tv"]).collect()}
    assert p == {"g1": (1, 1), "g2": (1, None)}
    left = spark.createDataFrame([(1, dt.date(2025, 6, 7))], "u int, d0 date")
    right = spark.createDataFrame([(1, dt.date(2025, 6, 7)), (1, dt.date(2025, 6, 8)), (1, dt.date(2025, 6, 14)),
                                   (1, dt.date(2025, 6, 15))], "u int, d1 date")
    assert rel.band_join(left, right, "u", "d0", "d1").count() == 2
    keys = spark.createDataFrame([(1,)], "u int")
    rows = spark.createDataFrame([(1,), (2,), (None,)], "u int")
    inside, rest = rel.split_by_keys(rows, keys, "u")
    assert inside.count() == 1 and rest.count() == 2


def test_missing_profile_and_describe(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, "c")], "x double, s string")
    prof = {r.column_name: (r.null_count, r.nan_count) for r in rel.missing_profile(df, ["x"]).collect()}
    assert prof == {"x": (1, 1), "s": (1, None)}
    d = {r.summary: r.x for r in rel.describe(spark.range(1, 101).selectExpr("cast(id as double) x"), ["x"]).collect()}
    assert d["count"] == 100 and d["min"] == 1 and d["max"] == 100 and abs(d["50%"] - 50) <= 1


def test_maintenance_updates_deletes_audit_export(spark, workdir):
    df = spark.createDataFrame([(1, "a", True), (2, "b", None), (3, "b", False)], "id int, name string, flag boolean")
    upd = mt.update_where(df, F.col("name") == "b", {"flag": True}, first_only_by=[F.col("id")])
    assert {r.id: r.flag for r in upd.collect()} == {1: True, 2: True, 3: False}
    kept, deleted = mt.delete_where(df, F.col("flag") == F.lit(False))
    assert kept.count() == 2 and deleted.first().deleted == 1
    old = spark.createDataFrame([(1, "a", None, "r"), (2, "b", "x", "r"), (3, "c", "y", "r")], "id int, name string, email string, role string")
    new = spark.createDataFrame([(1, "a", "e", "r"), (2, "b", None, "w"), (4, "d", "z", "r")], "id int, name string, email string, role string")
    audit = mt.audit_changes(old, new, "id", ["name", "email", "role"], changed_at=F.lit(dt.datetime(2025, 6, 16, 23, 59)).cast("timestamp_ntz"))
    got = sorted((r.user_id, r.field_changed, r.old_value, r.new_value) for r in audit.collect())
    assert got == [(1, "email", None, "e"), (2, "email", "x", None), (2, "role", "r", "w")]
    rows, target = mt.export_day(audit, dt.date(2025, 6, 17), f"{workdir}/users_audit_export")
    assert rows.count() == 0 and target.endswith("users_audit_export_2025-06-17.csv")
    header = "".join(open(os.path.join(target, f)).read() for f in os.listdir(target) if f.endswith(".csv"))
    assert header.startswith("user_id,changed_at,changed_by,field_changed")


def test_freshness_and_expiry(spark):
    ledger = spark.createDataFrame([("t1", dt.date(2026, 3, 1)), ("t2", dt.date(2026, 3, 2))], "table_name string, day date")
    tables = spark.createDataFrame([("t1",), ("t2",)], "table_name string")
    alerts = mt.check_freshness(ledger, mt.expected_days(tables, dt.date(2026, 3, 1), dt.date(2026, 3, 2)))
    assert sorted((r.table_name, r.day.day) for r in alerts.collect()) == [("t1", 2), ("t2", 1)]
    ev = spark.createDataFrame([(dt.datetime(2026, 3, 2, 0, 0),), (dt.datetime(2026, 3, 2, 0, 0, 1),)], "t timestamp_ntz")
    assert mt.expire(ev, "t", 30, dt.datetime(2026, 4, 1)).count() == 1


def test_parse_delimited_posts(spark):
    lines = ["Post_id,Post_Type,comments,likes", "1,Reel,3,10", "1,Reel,3,10", "2, Image ,x,5", "3,Carousel,4", ""]
    parsed = parse_delimited(spark.createDataFrame([(v,) for v in lines], "value string"),
                             [("Post_id", "int"), ("Post_Type", "string"), ("comments", "int"), ("likes", "int")],
                             header_prefix="Post_id")
    good, bad = split_rejects(parsed)
    assert [tuple(r) for r in good.collect()] == [(1, "Reel", 3, 10), (1, "Reel", 3, 10)]
    assert sorted(r.reason for r in bad.collect()) == ["bad comments", "blank line", "field count"]




def test_corrected_forms(spark):
    from millrace.analytics import catalogue, characters, clickstream

    species = spark.createDataFrame([("A", "c1"), ("B", "c1")], "name string, classification string")
    chars = spark.createDataFrame([(1, "x", "A")], "id int, name string, species string")
    assert characters.characters_by_class(species, chars).first().rows == 2
    assert characters.characters_by_class(species, chars, matched_only=True).first().rows == 1
    ev = spark.createDataFrame([("e1", dt.datetime(2025, 1, 5)), ("e1", dt.datetime(2025, 1, 5))], "event_id string, ts timestamp_ntz")
    assert clickstream.daily_events(ev).first().events == 2
    assert clickstream.daily_events(ev, distinct_ids=True).first().events == 1
    titles = spark.createDataFrame([("t", "tv", ["Reality"])], "title string, type string, genres array<string>")
    assert catalogue.types_by_genre(titles).first().total is None
    assert catalogue.types_by_genre(titles, zero_fill=True).first().total == 1
