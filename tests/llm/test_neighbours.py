"""Recall against brute force, exact copies, and vectors that take no part."""

import numpy as np

from millrace.llm.neighbours import Centroids, nearest


def test_recall_and_order(spark):
    random = np.random.default_rng(3)
    rows = np.concatenate([random.normal(c, 0.4, (300, 16)) for c in random.normal(0, 1, (8, 16))]).astype(np.float32)
    rows[1000:1400] = rows[20]  # many copies of one vector
    table = [(i, r.tolist()) for i, r in enumerate(rows)] + [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [None] * 16)]
    found = nearest(spark.createDataFrame(table, "vec_id long, embedding array<float>"), "vec_id % 20 = 0", cell=200).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(got) == list(range(0, len(rows), 20))
    exact = rows.astype(float)
    hits = 0
    for q, near in got.items():
        scores = exact @ exact[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(len(rows)), -scores))[:20]
        hits += len(set(best) & {v for v, _ in near})
        assert len(near) == 20 and all(abs(s - exact[v] @ exact[q]) < 1e-9 for v, s in near)
        assert near == sorted(near, key=lambda x: (-x[1], x[0]))
    assert hits / (20 * len(got)) >= 0.9


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 2.0])], "vec_id long, embedding array<float>")
    assert [(r.query_id, r.vec_id) for r in nearest(table, "vec_id = 0").orderBy("rank").collect()] == [(0, 1), (0, 2)]
    assert nearest(table.where("vec_id > 5"), "vec_id = 0").count() == 0


def test_no_list_is_left_out():
    # The lists stand 1, 2, ... 40 away from the query.
    points, at = np.column_stack([10.0 - np.arange(1, 41), np.zeros(40)]), np.arange(40)
    graph = np.column_stack([np.maximum(at - 1, 0), np.minimum(at + 1, 39)])
    index = Centroids(points, graph, longest=10.0, replicas=4, near_boundary=1.05, ratio=6.0, width=1)
    query = np.array([[3.0]])
    assert next(index.lists(query, asked=True)).tolist() == list(range(6))
    index.held, index.least = np.full(40, 3), 31  # ten lists hold 30 vectors
    assert next(index.lists(query, asked=True)).tolist() == list(range(11))
