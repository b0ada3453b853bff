"""Approximate nearest neighbours by inner product, over balanced posting lists.

A sample is halved again and again into parts of equal size, whose means are the centroids.
A vector goes to the list of its nearest centroid and, near a boundary, to others as well.  A
query searches the centroids by their neighbourhood graph and reads the lists whose distance
is within a ratio of the nearest one.  The ratio is set so that the sample's own neighbours
are found.  The nearest list comes first, then ever more at a time; a list then returns only
vectors that beat the best found so far.  So what a query gathers hardly grows with its lists.

Inner products become distances by one more component, which gives all vectors one length.
Equal vectors are searched once.  Long lists, and lists with many queries, are cut into
cells of bounded size, so no list has to fit one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.storage import written


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), np.float64).reshape(-1, width)


@dataclass
class Centroids:
    """What a task needs to choose lists: the centroids, their graph and the two ratios."""

    points: np.ndarray
    graph: np.ndarray
    longest: float
    replicas: int
    near_boundary: float
    ratio: float = 1.0
    width: int = 1
    held: np.ndarray | None = None  # how many vectors have each list as their nearest
    least: int = 0

    def stored(self, rows: np.ndarray) -> np.ndarray:
        """Vectors with the component that makes them equally long."""
        rest = np.maximum(self.longest**2 - (rows**2).sum(1), 0)
        return np.column_stack([rows, np.sqrt(rest)])

    def asked(self, rows: np.ndarray) -> np.ndarray:
        """Queries at the same length; their own length doesn't change an order."""
        return np.column_stack([rows * (self.longest / np.linalg.norm(rows, axis=1))[:, None], np.zeros(len(rows))])

    def search(self, rows: np.ndarray, width: int, step: int = 4) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids of each row and their distances, best first.

        All rows walk the graph at once: each opens the neighbours of its nearest centroids
        that aren't open yet, until the ones it keeps are all open.
        """
        n, k = len(rows), len(self.points)
        width = min(width, k)
        every = np.arange(n)[:, None]
        far = np.full((n, k), np.inf)  # distances seen so far
        opened = np.zeros((n, k), bool)
        todo = np.tile(np.linspace(0, k - 1, min(k, 16)).astype(int), (n, 1))
        while True:
            gap = self.points[todo] - rows[:, None]
            far[every, todo] = np.sqrt(np.einsum("ijk,ijk->ij", gap, gap))
            best = np.argpartition(far, width - 1, axis=1)[:, :width]
            waiting = np.where(opened[every, best] | np.isinf(far[every, best]), np.inf, far[every, best])
            if np.isinf(waiting).all():
                break
            pick = best[every, np.argsort(waiting, axis=1)[:, :step]]
            opened[every, pick] = True
            todo = self.graph[pick].reshape(n, -1)
        order = np.argsort(far[every, best], axis=1)
        best = best[every, order]
        return best, far[every, best]

    def lists(self, rows: np.ndarray, asked: bool) -> Iterator[np.ndarray]:
        """For each row the lists to read (``asked``) or to stand in.

        A query reads every list within the ratio, and then the next ones until they hold
        ``least`` vectors. ``width`` is only how many are looked up at first.
        """
        width, ratio = (self.width, self.ratio) if asked else (self.replicas, self.near_boundary)
        for at in range(0, len(rows), 512):
            part = rows[at : at + 512]
            part = self.asked(part) if asked else self.stored(part)
            chosen: dict[int, np.ndarray] = {}
            todo, wide = np.arange(len(part)), width
            while len(todo):
                best, far = self.search(part[todo], wide)
                near = far <= far[:, :1] * ratio + 1e-12
                if asked and self.held is not None:
                    near |= np.cumsum(self.held[best], axis=1) - self.held[best] < self.least
                chosen.update((i, lists[take]) for i, lists, take in zip(todo.tolist(), best, near, strict=True))
                todo, wide = todo[near[:, -1] & asked & (wide < len(self.points))], 2 * wide
            yield from (chosen[i] for i in range(len(part)))


def _balanced(rows: np.ndarray, parts: int) -> list[np.ndarray]:
    """Cut rows into parts of equal size along the line between two far points, and again."""
    if parts < 2 or len(rows) < 2:
        return [rows.mean(0)]
    middle = rows.mean(0)
    one = rows[np.argmax(((rows - middle) ** 2).sum(1))]
    other = rows[np.argmax(((rows - one) ** 2).sum(1))]
    order = np.argsort(rows @ (other - one), kind="stable")
    left = parts // 2
    cut = len(rows) * left // parts
    return _balanced(rows[order[:cut]], left) + _balanced(rows[order[cut:]], parts - left)


def fit(sample: np.ndarray, total: int, longest: float, k: int, list_size: int = 512, recall: float = 0.97) -> Centroids:
    """Centroids for ``total`` vectors of at most length ``longest``, from a sample of them."""
    parts = max(1, min(-(-total // list_size), len(sample) // 8))
    index = Centroids(np.zeros((1, 1)), np.zeros((1, 1), int), longest, 4, 1.05)
    rows = index.stored(sample)
    index.points = np.array(_balanced(rows, parts))
    squares = (index.points**2).sum(1)
    degree = min(len(index.points), 16)
    index.graph = np.array([np.argsort(squares - 2 * index.points @ p)[:degree] for p in index.points])
    # Links to centroids anywhere keep the graph in one piece.
    links = np.random.default_rng(5).integers(0, len(index.points), (len(index.points), 2))
    index.graph = np.column_stack([index.graph, links])
    # The ratio at which the lists of the sample's true neighbours are read.
    member = np.zeros((len(sample), len(index.points)), bool)
    for i, lists in enumerate(index.lists(sample, asked=False)):
        member[i, lists] = True
    needed, asked = [], range(0, len(sample), max(1, len(sample) // 400))
    gaps = np.sqrt(np.maximum(squares + longest**2 - 2 * index.asked(sample[asked]) @ index.points.T, 0)) + 1e-12
    for i, far in zip(asked, gaps, strict=True):
        scores = sample @ sample[i]
        scores[i] = -np.inf
        for near in np.argsort(-scores)[: min(k, len(sample) - 1)]:
            needed.append(far[member[near]].min() / far.min())
    index.ratio = float(np.quantile(needed, recall)) * (1 + 1e-9) if needed else 1.0
    index.width = int((gaps <= gaps.min(1, keepdims=True) * index.ratio).sum(1).max())
    return index


def best_of_cell(vectors: pa.Table, queries: pa.Table, width: int, k: int) -> pa.Table:
    """The ``k`` best vectors of a cell for each of its queries; of equals, the smaller ids.

    Vectors that score below a query's ``least`` are left out.
    """
    vectors = vectors.sort_by("vec")
    ids, asking = np.asarray(vectors["vec"]), np.asarray(queries["query"])
    rows, wanted = _matrix(vectors["embedding"], width), _matrix(queries["embedding"], width)
    # Products of whole matrices are rounded otherwise than single ones.
    rounding = 1e-12 * np.linalg.norm(wanted, axis=1) * np.linalg.norm(rows, axis=1).max(initial=0)
    least = np.asarray(queries["least"]) - rounding
    out = []
    for at in range(0, len(wanted) if len(ids) else 0, 256):
        part = wanted[at : at + 256]
        scores = part @ rows.T
        most = min(k, len(ids))
        last = np.partition(scores, len(ids) - most, axis=1)[:, len(ids) - most, None]
        last = np.maximum(last, least[at : at + 256, None])
        above, level = scores > last, scores == last
        q, v = np.nonzero(above | level & (np.cumsum(level, axis=1) <= most - above.sum(1, keepdims=True)))
        # This sum doesn't depend on the cell, so a vector in two lists has one score.
        out.append((asking[at + q], ids[v], (part[q] * rows[v]).sum(1)))
    q, v, score = (np.concatenate(x) for x in zip(*out, strict=True)) if out else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    return pa.table({"query": pa.array(q, pa.int64()), "vec": pa.array(v, pa.int64()), "score": pa.array(score, pa.float64())})


def usable(vectors: DataFrame, key: str, embedding: str) -> DataFrame:
    """``(vec_id, embedding)`` of the vectors that take part: with a key, of the usual length, not
    zero and without null or non-finite components."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & finite & F.exists(embedding, lambda x: x != 0)).select(
        F.col(key).cast("long").alias("vec_id"), F.col(embedding).alias("embedding")
    )
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (usual["n"] if usual else 0))


def _search(stored: DataFrame, asked: DataFrame, cells: DataFrame, cell: int, width: int, k: int) -> DataFrame:
    """``(query, vec, score)``: the ``k`` best of each list for the queries that ask it.

    The vectors and the queries of a list are dealt to cells of about ``cell`` rows, and every
    cell of vectors meets every cell of queries.
    """
    sizes = cells.join(asked.groupBy("list").agg(F.ceil(F.count("*") / cell).alias("asked_cells")), "list")
    sizes = written(sizes, "neighbours")
    own_cell, each_cell = "pmod(xxhash64({}), {}) AS {}", "explode(sequence(0L, {} - 1)) AS {}"
    left = stored.join(sizes, "list").selectExpr(
        "list", "vec", "embedding", "asked_cells", own_cell.format("vec", "stored_cells", "a")
    ).selectExpr("list", "a", each_cell.format("asked_cells", "b"), "vec", "embedding")
    right = asked.join(sizes, "list").selectExpr(
        "list", "query", "embedding", "least", "stored_cells", own_cell.format("query", "asked_cells", "b")
    ).selectExpr("list", "b", each_cell.format("stored_cells", "a"), "query", "embedding", "least")
    return (
        left.groupBy("list", "a", "b")
        .cogroup(right.groupBy("list", "a", "b"))
        .applyInArrow(lambda v, q: best_of_cell(v, q, width, k), "query long, vec long, score double")
    )


def nearest(
    vectors: DataFrame, is_query: str, k: int = 20, key: str = "vec_id", embedding: str = "embedding", sample: int = 20_000, cell: int = 4096
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best of the other rows for each query.

    ``is_query`` is an SQL condition on the column ``vec_id`` that picks the queries.  The index
    is fitted on about ``sample`` vectors, taken by a hash, and holds every vector.  Scores are
    inner products in double precision; equal ones are ranked by the smaller id.  Unusable
    vectors (see ``usable``) neither ask nor answer.  A repeated row is one vector.
    """
    spark = vectors.sparkSession
    rows = written(usable(vectors, key, embedding).distinct(), "neighbours")
    # Equal vectors are one class; the smallest k + 1 ids are all that a query can need.
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    classes = written(
        rows.withColumn("place", place)
        .where(F.col("place") <= k + 1)
        .groupBy("embedding")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
        .select(F.col("ids")[0].alias("vec"), "embedding", "ids"),
        "neighbours",
    )
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    total, longest, width = classes.agg(F.count("*"), F.max(length), F.max(F.size("embedding"))).first()
    if not total:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    part = classes.where(F.pmod(F.xxhash64("vec"), F.lit(1_000_000)) <= int(1_000_000 * min(1.0, sample / total)))
    found = _matrix(part.orderBy("vec").select("embedding").toArrow()["embedding"], width)
    index = fit(found if len(found) else np.ones((1, width)), total, longest, k)

    def lists(asked: bool) -> Column:
        @F.arrow_udf("array<int>")
        def choose(embeddings: pa.Array) -> pa.Array:
            return pa.array([x.tolist() for x in index.lists(_matrix(embeddings, width), asked)], pa.list_(pa.int32()))

        return F.posexplode(choose(F.col("embedding"))).alias("turn", "list")

    asking = rows.where(is_query)
    askers = written(asking.groupBy("embedding").agg(F.min("vec_id").alias("query")), "neighbours")
    stored = written(classes.select("vec", "embedding", lists(False)), "neighbours")
    index.held, index.least = np.zeros(len(index.points), np.int64), k + 1
    for r in stored.where("turn = 0").groupBy("list").agg(F.count("*").alias("n")).collect():
        index.held[r["list"]] = r["n"]
    stored = stored.drop("turn")
    asked = written(askers.select("query", "embedding", lists(True)), "neighbours")
    cells = written(stored.groupBy("list").agg(F.ceil(F.count("*") / cell).alias("stored_cells")), "neighbours")
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "vec")
    top = spark.createDataFrame([], "query long, vec long, score double")
    begin, end = 0, 1
    turns = asked.agg(F.max("turn") + 1).first()[0] or 0
    while begin < turns:
        full = top.groupBy("query").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(F.col("n") > k)
        now = asked.where(F.col("turn").between(begin, end - 1)).join(full.select("query", "least"), "query", "left")
        found = _search(stored, now.fillna(float("-inf"), "least"), cells, cell, width, k + 1)
        ranked = top.union(found).distinct().withColumn("place", F.row_number().over(by_score))
        top = written(ranked.where(F.col("place") <= k + 1).drop("place"), "neighbours")
        begin, end = end, 8 * end
    answers = (
        top.join(classes.select("vec", "ids"), "vec")
        .select("query", F.explode("ids").alias("id"), "score")
        .groupBy("query")
        .agg(F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("low"), "id"))), 1, k + 1).alias("best"))
    )
    found_by = written(askers.join(answers, "query").select("embedding", "best"), "neighbours")
    others = F.slice(F.filter("best", lambda x: x["id"] != F.col("vec_id")), 1, k)
    return (
        asking.join(found_by, "embedding")
        .select(F.col("vec_id").alias("query_id"), F.posexplode(others).alias("at", "one"))
        .select("query_id", (F.col("at") + 1).alias("rank"), F.col("one.id").alias("vec_id"), (-F.col("one.low")).alias("score"))
    )
