"""Targets, rates and copies of a source mix."""

import random

import pytest
from pyspark.sql import functions as F

from millrace.llm import mixing


def test_targets_are_capped_and_shared_by_weight(spark):
    rows = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 900), (None, 0)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    # 3000 words to give; a stops at 200; b and c share 2800 by 2 and 1, and c stays below 1800.
    assert got["a"] == 200 and got[None] == 0
    assert got["b"] == pytest.approx(2800 * 2 / 3) and got["c"] == pytest.approx(2800 / 3)


def plain_targets(sizes):
    """Share out the words by weight again and again, until no target is over its source's cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full, left = {}, 1.5 * sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in full]
        targets = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        over = [s for s in open_ if targets[s] > 2 * sizes[s]]
        if not over:
            return full | targets
        full |= {s: 2 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)


def test_same_targets_as_repeated_sharing(spark):
    random.seed(8)
    for n in (1, 2, 5, 9):
        sizes = {s: random.choice([0, 1, 30, 500, 20_000]) + 1 for s in ["é", None, "Z", "a", "b", "aa", "😀", "", "c"][:n]}
        found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
        assert {r.source: r.target for r in found} == pytest.approx(plain_targets(sizes))


def test_mix_reaches_targets_and_repeats(make):
    docs = make([(i, "word " * (i % 37 + 1), "abc"[i % 3]) for i in range(3000)])
    mix = mixing.mixture(docs)
    by = mix.groupBy("source").agg(F.max("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("taken"))
    for r in by.collect():
        assert r.taken == pytest.approx(r.target, rel=0.01)
    assert mix.agg(F.max("copies")).first()[0] <= 2
    assert sorted(mix.select("doc_id", "copies").collect()) == sorted(mixing.mixture(docs).select("doc_id", "copies").collect())


def test_odd_rows(odd_docs):
    assert mixing.mixture(odd_docs).count() == odd_docs.count()
    taken = mixing.mixed(odd_docs)
    assert taken.columns == odd_docs.columns
    assert taken.count() == mixing.mixture(odd_docs).agg(F.sum("copies")).first()[0]
    assert mixing.mixed(odd_docs.where(F.lit(False))).count() == 0
