"""Laws that must hold on the real tables, whatever the data."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.analytics import retail as rt
from millrace.operators import maintenance as mt
from millrace.operators import quality as q
from millrace.operators.rollup import RollupStore


def _same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_archived_plus_remaining_is_the_input(spark, sf001):
    events = spark.read.parquet(f"{sf001}/user_events.parquet")
    archived, remaining, users = mt.archive_inactive(events, dt.datetime(2026, 4, 1))
    assert _same_rows(archived.unionByName(remaining), events)
    assert archived.join(remaining, "user_id", "left_semi").count() == 0


def test_accepted_plus_rejected_is_every_request(spark, sf001):
    forms = spark.read.parquet(f"{sf001}/submission_forms.parquet")
    decisions = q.intake_decisions(q.intake(forms, dt.date(2026, 4, 1)))
    assert decisions.count() == forms.select("request_id").distinct().count()
    accepted = decisions.filter("accepted")
    emails = q.accepted_rows(q.intake(forms, dt.date(2026, 4, 1)))
    assert accepted.count() == emails.count() == emails.select("email").distinct().count()


def test_imputation_never_changes_a_known_value(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/retail_transactions.parquet")
    typed = rt.typed_sales(raw)
    repaired = rt.repaired_sales(typed)
    cols = ["item", "price_per_unit", "quantity", "total_spent"]
    t = typed.select("transaction_id", *[F.col(c).alias(f"t_{c}") for c in cols])
    r = repaired.select("transaction_id", *[F.col(c).alias(f"r_{c}") for c in cols])
    joined = t.join(r, "transaction_id")
    changed = joined.filter(
        F.lit(False).__or__(
            F.greatest(*[(F.col(f"t_{c}").isNotNull() & ~F.col(f"t_{c}").eqNullSafe(F.col(f"r_{c}"))).cast("int") for c in cols]) > 0
        )
    )
    assert joined.count() == typed.count() and changed.count() == 0


@settings(max_examples=4, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=3), min_size=40, max_size=40), st.randoms())
def test_any_split_gives_the_same_rollup(spark, tmp_path_factory, assignment, rnd):
    spark_rows = []
    base = dt.datetime(2026, 1, 30, 22)
    for i, block in enumerate(assignment):
        user = rnd.choice([1, 2, 42, 70000, -5])
        kind = rnd.choice(["login", "purchase", "Login", " purchase"])
        points = rnd.choice([None, 0, 3, 10])
        spark_rows.append((user, kind, points, base + dt.timedelta(hours=rnd.randint(0, 60)), block))
    df = spark.createDataFrame(
        spark_rows, "user_id bigint, event_type string, points_spent bigint, event_time timestamp_ntz, load_id bigint"
    )
    folder = tmp_path_factory.mktemp("rollup")
    whole = RollupStore(spark, str(folder / "whole"))
    whole.apply(df)
    parts = RollupStore(spark, str(folder / "parts"))
    for block in sorted(set(assignment), reverse=True):
        parts.apply(df.filter(F.col("load_id") == block))
    parts.apply(df.filter(F.col("load_id") == assignment[0]))  # one block applied again
    expected = df.groupBy(F.to_date("event_time").alias("event_date"), "event_type").agg(
        F.count_distinct("user_id").alias("unique_users"),
        F.coalesce(F.sum("points_spent"), F.lit(0)).alias("total_spent"),
        F.count(F.lit(1)).alias("total_actions"),
    )
    assert sorted(whole.report().collect()) == sorted(parts.report().collect()) == sorted(expected.collect())
