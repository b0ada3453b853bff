"""Versions of users with rows worked out by hand; all messages are made up for the test."""

import datetime as dt
import json
import random

import pytest

from millrace.streaming.cdc import decode_changes
from millrace.streaming.versions import user_versions


def _change(lsn, op, key=1, ts_ms=0, **fields):
    image = {"id": key, **fields}
    sides = {"before": image, "after": None} if op == "d" else {"before": None, "after": image}
    return json.dumps({**sides, "source": {"lsn": lsn}, "op": op, "ts_ms": ts_ms})


MESSAGES = [
    _change(10, "c", name="Ann", email="a@x", role="user", updated_at=1_000_000, updated_by="form"),
    _change(20, "u", name="Ann", email="a@x", role="user", updated_at=2_000_000, updated_by="job"),  # nothing new
    _change(30, "u", name="ann", email="a@x", role="user", updated_at="1970-01-01T00:00:03Z", updated_by="desk"),
    _change(40, "u", email="a@x", role="user", updated_at=4_000_000, updated_by=None),  # no name any more
    _change(50, "d", ts_ms="5000.0"),
    _change(55, "d", ts_ms=5500),  # already gone
    _change(60, "t", name="other", updated_at=1),
    _change(70, "c", email="a@x", role="user", updated_at=7_000_000, updated_by="form"),  # the same state again
    _change(15, "r", key=2, name="Bo", updated_at=1_500_000),
    _change(5, "d", key=3, ts_ms=1),
    _change(None, "u", name="no position"),
    _change(80, "u", key=None, name="no id"),
    '{"op": "u"}', "not JSON", None,
]


def _at(seconds):
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)


EXPECTED = [
    (1, 1, "Ann", "a@x", "user", "form", _at(1), _at(3)),
    (1, 2, "ann", "a@x", "user", "desk", _at(3), _at(4)),
    (1, 3, None, "a@x", "user", None, _at(4), _at(5)),
    (1, 4, None, "a@x", "user", "form", _at(7), None),
    (2, 1, "Bo", None, None, None, _at(1.5), None),
]


@pytest.mark.parametrize("chunk", [1, 25, 1_000_000])
def test_versions_in_any_order_and_repeated(spark, chunk):
    values = MESSAGES + MESSAGES[:7]
    random.Random(chunk).shuffle(values)
    topic = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset long, v string")
    changes = decode_changes(topic.selectExpr("partition", "offset", "CAST(v AS BINARY) AS value"))
    assert sorted(tuple(r) for r in user_versions(changes, chunk).collect()) == sorted(EXPECTED, key=lambda r: r[:2])
