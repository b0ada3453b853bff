"""Plan shape: no Python evaluation, no cartesian product, filters and pruning reach the scan."""

import re

import pytest

from millrace.plans import catalogue, changes, clickstream, events, imports, logins, logs, products, receipts, retail, submissions

BAD_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

JOBS = [
    (events, "cohort_retention_7d"), (events, "first_and_last_activity"), (events, "daily_active_users"),
    (events, "purchase_points_by_country"), (events, "duplicate_event_rows"), (events, "rollup_state_blocks"),
    (receipts, "store_revenue_top5"), (receipts, "popular_items_top10"), (receipts, "cashier_hourly_sales"),
    (receipts, "late_receipts"), (logs, "top_client_ips"), (clickstream, "session_funnel"),
    (catalogue, "types_by_genre"), (catalogue, "output_growth"), (retail, "top_customers_by_spend"),
    (retail, "spend_by_weekday"), (products, "beer_price_by_country"),
    (receipts, "receipt_lines"), (receipts, "large_receipts"), (receipts, "receipt_quarantine"),
    (changes, "change_classification"), (changes, "user_field_audit"), (changes, "recent_changes"),
    (logins, "last_login_activity"), (logins, "login_quarantine"), (imports, "imported_records"),
    (imports, "import_freshness_check"), (submissions, "accepted_submissions"), (logs, "sensor_over_limits"),
    (catalogue, "hidden_gems"), (clickstream, "users_and_sessions"), (retail, "restored_items"),
    (events, "inactive_user_archive"),
]


def _plan(df):
    """The formatted physical plan (scan details are not truncated there)."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("mod,name", JOBS, ids=[j[1] for j in JOBS])
def test_no_python_and_no_cartesian(spark, sf001, mod, name):
    plan = _plan(getattr(mod, name)(spark, sf001))
    assert not [n for n in BAD_NODES if n in plan]


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(events.purchase_points_by_country(spark, sf001))
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,purchase)]" in plan
    assert "ReadSchema: struct<user_id:bigint,event_type:string,points_spent:bigint,user_info:struct<country:string>>" in plan
    wines = _plan(products.top_rated_wines(spark, sf001))
    assert "GreaterThan(rating.sommelier,4.5)" in wines
    cohort = _plan(events.cohort_retention_7d(spark, sf001))
    assert "ReadSchema: struct<user_id:bigint,event_time:timestamp_ntz>" in cohort


def test_expiry_filter_is_pushed(spark, sf001):
    import datetime as dt

    from millrace.operators.maintenance import expire

    df = expire(spark.read.parquet(f"{sf001}/user_events.parquet"), "event_time", 30, dt.datetime(2026, 4, 1))
    assert "GreaterThan(event_time,2026-03-02T00:00)" in _plan(df)


def test_hot_user_is_reduced_before_the_shuffle(spark, sf001):
    plan = _plan(events.cohort_retention_7d(spark, sf001))
    # A partial aggregate of distinct user-days runs before the first shuffle.
    details = plan[plan.index("(1) Scan parquet"):]
    first_partial = details.index("Keys [2]: [user_id")
    first_shuffle = details.index("Arguments: hashpartitioning(user_id")
    assert first_partial < first_shuffle


def test_events_are_hashed_before_they_become_bitmaps(spark, sf001):
    from millrace.operators.rollup import rollup_state

    plan = _plan(rollup_state(spark.read.parquet(f"{sf001}/user_events.parquet")))
    nodes = [line.strip(" +-*:") for line in plan.splitlines() if "Aggregate" in line or "Exchange" in line or "Scan" in line]
    scan = next(i for i, n in enumerate(nodes) if n.startswith("Scan"))
    assert "HashAggregate" in nodes[scan - 1]


def test_bitmaps_are_not_shuffled_in_parts(spark, sf001):
    from millrace.operators.rollup import rollup_state

    plan = _plan(rollup_state(spark.read.parquet(f"{sf001}/user_events.parquet")))
    tree = plan[: plan.index("(1) Scan")]
    assert "SortAggregate" in tree and tree.rindex("SortAggregate") < tree.index("Exchange")


def test_first_activity_hashes_events(spark, sf001):
    from millrace.analytics.events import first_and_last_activity

    plan = _plan(first_and_last_activity(spark.read.parquet(f"{sf001}/user_events.parquet")))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_copies_are_counted_in_shares(spark, sf001):
    """No aggregate has to hold every distinct row that a task reads."""
    plan = _plan(events.duplicate_event_rows(spark, sf001))
    shares = re.findall(r"Condition : .*xxhash64\(.* = (\d+)\)", plan)
    assert sorted(map(int, shares)) == list(range(8))


def test_only_rows_without_an_item_are_joined(spark):
    from millrace.operators.cleaning import impute_from_lookup

    rows = spark.createDataFrame([("a", "k"), (None, "k"), (None, None)], "item string, key string")
    filled = impute_from_lookup(rows, "item", ["key"])
    assert sorted(filled.collect(), key=str) == [("a", "k"), ("a", "k"), (None, None)]
    assert "Union" in _plan(filled)


def test_topic_messages_are_parsed_once(spark, sf001):
    """A filter on decoded fields must not copy the JSON parse into the predicate."""
    plan = _plan(receipts.receipt_quarantine(spark, sf001))
    details = plan[plan.index("(1) Scan parquet"):]
    assert details.count("from_json(StructField(store_id") == 1
    assert details.count("from_json(ArrayType(StructType") == 1
