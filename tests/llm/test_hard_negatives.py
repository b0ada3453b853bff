"""Hard negatives against brute force, with many equal vectors and rows that take no part."""

import numpy as np
import pytest

from millrace.llm.hard_negatives import PackedTree, mined

SCHEMA = "vec_id long, embedding array<double>, label int, id string"


def brute_force(rows):
    """``rows``: id to (label, vector of whole numbers)."""
    out = set()
    for a, (label, x) in rows.items():
        if a % 50:
            continue
        scores = sorted((-int(np.dot(x, y)), i) for i, (_, y) in rows.items() if i != a)
        same = [(i, -s) for s, i in scores if rows[i][0] == label][:5]
        for p, high in same:
            hard = [(i, -s) for s, i in scores if rows[i][0] != label and 50 * high <= -100 * s <= 95 * high][:3]
            out |= {(a, p, rank, i, high, s) for rank, (i, s) in enumerate(hard, 1)}
    return out


@pytest.mark.parametrize("block", [8192, 7])
def test_matches_brute_force(spark, block):
    random = np.random.default_rng(1)
    vectors = random.normal(0, 1, (1500, 6)) + random.normal(0, 1, (10, 6))[np.arange(1500) % 10]
    vectors[400:800] = vectors[50]
    table = [(i, v.tolist(), int(random.integers(0, 10)), "x") for i, v in enumerate(vectors)]
    rows = {i: (label, np.floor(256 * np.array(v)).astype(int)) for i, v, label, _ in table}
    odd = [
        (5000, None, 1, "x"), (5050, [float("nan")] * 6, 1, "x"), (5100, [1.0] * 6, None, "x"), (5150, [None] * 6, 1, "x"),
        (5200, [float("inf")] * 6, 1, "x"), (None, [1.0] * 6, 1, "x"), (5250, [9.0, 9.0], 1, "x"), table[0], table[50],
    ]
    found = mined(spark.createDataFrame(table + odd, SCHEMA), "id % 50 = 0", block=block)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows)


def test_large_numbers_and_empty_tables(spark):
    big = [(i, [1e5 * i, -1e5, 0.5], i % 2, "x") for i in range(51)]
    rows = {i: (label, np.floor(256 * np.array(v)).astype(np.int64)) for i, v, label, _ in big}
    docs = spark.createDataFrame(big, SCHEMA)
    assert {tuple(r) for r in mined(docs, "id % 50 = 0").collect()} == brute_force(rows)
    assert mined(docs.where("vec_id < 0"), "id % 50 = 0").count() == 0
    assert mined(docs.where("vec_id % 50 != 0"), "id % 50 = 0").count() == 0


def test_boxes_are_pruned():
    """On clustered vectors a search opens few pages."""
    centres = np.random.default_rng(2).normal(0, 1000, (64, 4))
    rows = np.repeat(centres, 128, axis=0) + np.random.default_rng(3).normal(0, 1, (8192, 4))
    read = []

    class Counted(np.ndarray):
        def __getitem__(self, at):
            if isinstance(at, slice):
                read.append(at)
            return super().__getitem__(at)

    tree = PackedTree(np.arange(8192), np.zeros(8192, np.int64), rows)
    tree.rows = rows.view(Counted)
    found = list(tree.search(rows[0], lambda first, last: first == first, 0, np.array([[-(2**62), 2**62]]), 5))
    assert len(found[0][1]) == 5 and len(read) < 16
