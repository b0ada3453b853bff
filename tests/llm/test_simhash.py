"""Fingerprints and near-duplicate groups against brute force."""

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from millrace.llm import simhash


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", "one", "Two words", "a b c", "A B\tC\nd", "x " * 5000 + "y", "É é"])
def test_fingerprint(text):
    assert int.from_bytes(simhash.fingerprint(text), "big") == slow_fingerprint(text)


@pytest.mark.parametrize("node_size", [4096, 16])
def test_components_match_all_pairs(spark, node_size):
    random = np.random.default_rng(1)
    centres = random.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.uint64(1) << random.integers(0, 64, (600, 3), dtype=np.uint64)
    prints = np.unique(np.bitwise_xor.reduce(flips, 1) ^ centres[random.integers(0, 40, 600)])
    near = np.bitwise_count(prints[:, None] ^ prints) <= 2
    label = np.arange(len(prints))
    while True:
        nxt = np.array([label[row].min() for row in near])
        if (nxt == label).all():
            break
        label = nxt
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long")
    got = {r.fingerprint: r.component for r in simhash.fingerprint_components(table, node_size=node_size).collect()}
    signed = prints.view(np.int64)
    for i, p in enumerate(signed):
        mates = signed[label == label[i]]
        assert got.get(int(p), int(p)) == mates.min() if len(mates) > 1 else int(p) not in got


def test_odd_rows(odd_docs):
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(odd_docs).collect()}
    assert {(1, 1), (2, 1), (3, 3), (4, 3), (6, 3), (None, None)} <= found
    kept = simhash.first_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 3, 5, 7, None}
    assert simhash.near_duplicates(odd_docs.where(F.lit(False))).count() == 0


def test_one_row_of_each_group(make):
    one, two, three = ("the boats leave at nine in the morning", "a lighthouse stands on the far side", "visitors ask for maps and tide tables")
    rows = [(1, one, "a"), (2, one, "a"), (2, two, "a"), (None, three, "a"), (None, three, "b"), (5, "", "a"), (5, "", "a"), (5, None, "a")]
    kept = simhash.first_of_each_group(make(rows)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, three), (1, one), (2, two), (5, "")]
