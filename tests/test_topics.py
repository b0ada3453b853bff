"""Login and import consumers against DuckDB statements of their results; chunked marker assignment."""

import pytest

from millrace.plans import imports as imp
from millrace.plans import logins as log
from millrace.streaming import imports as im
from tests.oracle import assert_same

CASES = [
    (log, "login_stream_load", log.LOGIN_STREAM_LOAD_SQL),
    (log, "last_login_activity", log.LAST_LOGIN_ACTIVITY_SQL),
    (imp, "marked_import_load", imp.MARKED_IMPORT_LOAD_SQL),
    (imp, "imported_records", imp.IMPORTED_RECORDS_SQL),
    (imp, "import_freshness_check", imp.IMPORT_FRESHNESS_CHECK_SQL),
    (imp, "import_count_mismatch", imp.IMPORT_COUNT_MISMATCH_SQL),
]


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, sf001, mod, name, sql):
    assert assert_same(getattr(mod, name)(spark, sf001), sql, sf001) > 0


def test_small_chunks_give_the_same_assignment(spark, sf001):
    decoded = imp.decoded(spark, sf001)
    a = im.assign_to_markers(decoded).select("partition", "offset", "marker_offset")
    b = im.assign_to_markers(decoded, chunk=7).select("partition", "offset", "marker_offset")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_marker_assignment_brute_force(spark):
    # Made-up messages: two partitions, an import spanning several chunks, an open tail.
    rec = '{{"id": {i}, "product": "p", "amount": 1.0, "region": null}}'
    end = '{{"type": "import_end", "table": "t{p}", "import_date": "2026-03-01", "row_count": 9}}'
    layout = {0: "rrMrrrrrrrMrr", 1: "MrMrrrrrrrrrrrM"}
    rows, i = [], 0
    for p, kinds in layout.items():
        for off, k in enumerate(kinds):
            i += 1
            rows.append((p, off, None, (rec.format(i=i) if k == "r" else end.format(p=p)).encode()))
    rows.append((0, 99, None, None))
    topic = spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp_ntz, value binary")
    decoded = im.decode_imports(topic)
    expect = {}
    for p, kinds in layout.items():
        for off, k in enumerate(kinds):
            if k == "r":
                nxt = [o for o, kk in enumerate(kinds) if kk == "M" and o > off]
                expect[(p, off)] = nxt[0] if nxt else None
    for chunk in (1, 2, 3, 5, 1000):
        got = {(r.partition, r.offset): r.marker_offset for r in im.assign_to_markers(decoded, chunk).collect()}
        assert got == expect, chunk


def test_consume_modes(spark, sf001):
    got = {(r.mode, r.run): r.messages for r in log.stream_consume_modes(spark, sf001).collect()}
    total = got[("replay", 1)]
    assert total > 0
    assert got == {("replay", 1): total, ("replay", 2): total, ("resume", 1): total, ("resume", 2): 0, ("latest", 1): 0}


def test_login_quarantine_and_open_imports_match_sql(spark, sf001):
    assert assert_same(log.login_quarantine(spark, sf001), log.LOGIN_QUARANTINE_SQL, sf001) > 0
    assert_same(imp.open_import_records(spark, sf001), imp.OPEN_IMPORT_RECORDS_SQL, sf001)
