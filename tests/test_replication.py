"""Login replication over two rounds, with rounds that are repeated or cut short; logins are made up for the test."""

import datetime as dt

import pytest

from millrace.sources.topics import read_topic
from millrace.streaming import replication
from millrace.streaming.replication import LOGIN, LoginReplica

T = dt.datetime(2026, 2, 1, 8, 0, 0, 987654)
ONE = [(0, 1, "zoë ", "login", T), (0, 2, "zoë ", "login", T), (1, 1, "Bo", "logout", T - dt.timedelta(days=1))]
TWO = [(0, 3, "Bo", "login", T)]


def _check(replica, spark):
    def second(t):
        return t.replace(microsecond=0)

    expected = sorted([(*r[:4], second(r[4]), 1) for r in ONE] + [(*r[:4], second(r[4]), 2) for r in TWO])
    assert sorted(tuple(r) for r in replica.report().collect()) == expected
    logins = replica.logins().collect()
    assert len(logins) == len(ONE + TWO) and all(r.sent is True for r in logins)
    published = [read_topic(spark, f"{replica.root}/topic/round={n}").count() for n in (1, 2)]
    assert published == [len(ONE), len(TWO)]


def test_rounds_and_repeats(spark, workdir):
    replica = LoginReplica(spark, workdir)
    one, two = (spark.createDataFrame(rows, LOGIN) for rows in (ONE, TWO))
    for number, rows in ((1, one), (1, one), (2, two), (1, one), (2, two)):
        replica.run_round(number, rows)
    _check(replica, spark)


@pytest.mark.parametrize("step", ["write_topic", "decode_json", "update_where"])
def test_a_round_that_was_cut_short(spark, workdir, monkeypatch, step):
    replica = LoginReplica(spark, workdir)
    one, two = (spark.createDataFrame(rows, LOGIN) for rows in (ONE, TWO))

    def stop(*args, **named):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(replication, step, stop)
        with pytest.raises(RuntimeError):
            replica.run_round(1, one)
    assert {r.sent for r in replica.logins().collect()} == {False}
    replica.run_round(1, one)
    replica.run_round(2, two)
    _check(replica, spark)
