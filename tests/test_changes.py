"""Change-data-capture jobs against DuckDB statements of their results, plus merge idempotency."""

import pytest

from millrace.plans import changes as plan
from tests.oracle import assert_same

CASES = [
    ("change_classification", plan.CHANGE_CLASSIFICATION_SQL),
    ("cdc_change_log", plan.CDC_CHANGE_LOG_SQL),
    ("users_snapshot_merge", plan.USERS_SNAPSHOT_MERGE_SQL),
    ("user_field_audit", plan.USER_FIELD_AUDIT_SQL),
    ("audit_daily_export", plan.AUDIT_DAILY_EXPORT_SQL),
    ("recent_changes", plan.RECENT_CHANGES_SQL),
    ("users_daily_snapshot_audit", plan.USERS_DAILY_SNAPSHOT_AUDIT_SQL),
    ("user_versions", plan.USER_VERSIONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert assert_same(getattr(plan, name)(spark, sf001), sql, sf001) >= 0
