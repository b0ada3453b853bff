"""Results do not depend on the session time zone: all times are UTC wall-clock values."""

import pytest

from millrace.plans import changes, clickstream, events, logins, receipts
from tests.oracle import assert_same

CASES = [
    (receipts, "store_revenue_top5"), (receipts, "late_receipts"), (changes, "cdc_change_log"),
    (changes, "user_field_audit"), (logins, "login_stream_load"), (events, "inactive_user_archive"),
    (events, "raw_event_expiry"), (clickstream, "session_durations"),
]


@pytest.fixture()
def far_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("mod,name", CASES, ids=[c[1] for c in CASES])
def test_same_result_in_another_zone(spark, sf001, far_zone, mod, name):
    assert_same(getattr(mod, name)(spark, sf001), getattr(mod, name.upper() + "_SQL"), sf001)
