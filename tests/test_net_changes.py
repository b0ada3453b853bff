"""Net changes of users over a day and the latest updates, by hand; all messages are made up for the test."""

import datetime as dt
import json

from pyspark.sql import functions as F

from millrace.streaming.cdc import decode_changes, net_changes, recent_updates

SCHEMA = "partition int, offset long, timestamp timestamp_ntz, value binary"
START, END = dt.datetime(2026, 2, 10), dt.datetime(2026, 2, 11)


def _message(op, key, ts_ms=0, **fields):
    image = {"id": key, **fields}
    sides = {"before": image, "after": None} if op == "d" else {"before": None, "after": image}
    return json.dumps({**sides, "op": op, "ts_ms": ts_ms})


def _topic(spark, rows):
    return spark.createDataFrame([(0, i, START + dt.timedelta(hours=h), v and v.encode()) for i, (h, v) in enumerate(rows)], SCHEMA)


def test_net_changes(spark):
    topic = _topic(
        spark,
        [
            (-9, _message("c", 1, name="Ann", email="a@x", role="user")), (-8, _message("c", 2, name="Bo", role="user")),
            (-7, _message("c", 3, name="Cy")), (-6, _message("c", 4, name="Di")), (-5, _message("d", 5)), (-4, None), (-3, "not JSON"),
            (0, _message("u", 1, name="ann", email="a@x", updated_by="desk")),  # a name changes, a role goes
            (1, _message("u", 2, name="Bob", role="user")), (2, _message("u", 2, name="Bo", role="user")),  # and back
            (3, _message("d", 3)), (4, _message("c", 6, name="new")), (5, _message("c", 5, name="again")),
            (24, _message("u", 4, name="too late")),
        ],
    )
    found = {tuple(r) for r in net_changes(topic, START, END).collect()}
    assert found == {(1, END, "name", "desk", "Ann", "ann"), (1, END, "role", "desk", "user", None)}
    assert net_changes(topic.where(F.lit(False)), START, END).count() == 0


def test_latest_updates_count_copies_once(spark):
    last, tied = _message("u", 1, 3000, name="Ann"), _message("u", 2, "2000.0", name=None)
    topic = _topic(spark, [(0, last), (0, tied), (0, last), (0, _message("u", 3, 2000, name="Cy")), (0, _message("u", 4, 1000)), (0, _message("c", 5, 9000))])
    found = recent_updates(decode_changes(topic, keep_value=True), k=3).orderBy("rank").collect()
    assert [(r["rank"], r.id, r.name, r.change_time.second) for r in found] == [(1, 1, "Ann", 3), (2, 3, "Cy", 2), (3, 2, None, 2)]
