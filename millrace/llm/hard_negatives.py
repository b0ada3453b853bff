"""Hard negatives for contrastive training, mined with a packed R-tree.

For an anchor, its positives are the nearest vectors of its own label.  A hard negative has
another label and scores within a window below a positive.  Scores are inner products of
vectors of whole numbers, so they are exact and results don't depend on how the data are cut.

All vectors are packed by sort-tile-recursive order, the label first and the vector's widest
components after it, into pages of neighbours.  A page has a bounding box, and a box gives an
interval for the inner product with an anchor, one component at a time.  A search takes boxes
from a queue, the most promising first, and leaves out those that lie outside every score
window, are strictly below the results found so far, or hold no wanted label.

Pages are dealt to tasks by range, with the id as the last sort key, so any number of equal
vectors is split evenly.  Anchors meet the pages in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.storage import written

PAGE, FAN = 128, 16
UNKNOWN = -(2**62)  # below every score


@dataclass
class Tiling:
    """Nested cuts of the widest components: each slab of one is cut by the next."""

    columns: list[int]
    cuts: list[np.ndarray]  # for each component, a row of cuts for every tile so far

    def number(self, rows: np.ndarray) -> np.ndarray:
        tile = np.zeros(len(rows), np.int64)
        for column, cuts in zip(self.columns, self.cuts, strict=True):
            tile = tile * (cuts.shape[1] + 1) + (rows[:, column, None] > cuts[tile]).sum(1)
        return tile


def tiling(sample: np.ndarray, slabs: int = 4, depth: int = 3) -> Tiling:
    """Cuts that give tiles of equal size over a sample."""
    found = Tiling([int(c) for c in np.argsort(-sample.std(0), kind="stable")[:depth]], [])
    shares = np.arange(1, slabs) / slabs
    for at, column in enumerate(found.columns):
        tile = Tiling(found.columns[:at], found.cuts).number(sample)
        groups = (sample[tile == t, column] for t in range(slabs**at))
        found.cuts.append(np.array([np.quantile(g, shares) if len(g) else np.zeros(slabs - 1) for g in groups]))
    return found


class PackedTree:
    """An R-tree over rows in packed order; level 0 holds the boxes of pages.

    The label is one more side of a box.  Node ``i`` of a level has the nodes ``i * FAN`` and
    following of the level below.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        self.ids, self.labels, self.rows = ids, labels, rows
        self.levels = []
        low, high, first, last, step = rows, rows, labels, labels, PAGE
        while True:
            starts = np.arange(0, len(low), step)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            first, last = np.minimum.reduceat(first, starts), np.maximum.reduceat(last, starts)
            self.levels.append((low, high, first, last))
            if len(starts) == 1:
                break
            step = FAN

    def search(self, anchor: np.ndarray, wanted: Callable, own: int, windows: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(window, ids, scores)``: in each window the ``k`` best rows, of equals the smaller ids.

        ``windows`` has a row ``(least, most)`` for each window, both inclusive. ``wanted`` tells
        from the least and the largest label of boxes whether they can hold a wanted row; ``own``
        is the anchor's id, which is left out.
        """
        least, most = windows[:, 0].copy(), windows[:, 1]  # least rises to the k-th best score
        up, down = np.maximum(anchor, 0), np.minimum(anchor, 0)
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(windows)
        queue: list[tuple[float, int, int]] = []

        def add(level: int, begin: int, end: int) -> None:
            low, high, first, last = (side[begin:end] for side in self.levels[level])
            above, below = high @ up + low @ down, low @ up + high @ down
            useful = (above[:, None] >= least) & (below[:, None] <= most)
            for i in np.flatnonzero(useful.any(1) & wanted(first, last)):
                heappush(queue, (-above[i], level, begin + int(i)))

        add(len(self.levels) - 1, 0, 1)
        while queue and -queue[0][0] >= least.min():
            _, level, node = heappop(queue)
            if level:
                add(level - 1, node * FAN, (node + 1) * FAN)
                continue
            page = slice(node * PAGE, (node + 1) * PAGE)
            ids, labels = self.ids[page], self.labels[page]
            scores = (self.rows[page] @ anchor).astype(np.int64)
            usable = wanted(labels, labels) & (ids != own)
            for w in range(len(windows)):
                take = usable & (scores >= least[w]) & (scores <= most[w])
                if not take.any():
                    continue
                i, s = np.concatenate([best[w][0], ids[take]]), np.concatenate([best[w][1], scores[take]])
                order = np.lexsort((i, -s))[:k]
                best[w] = i[order], s[order]
                if len(order) == k:
                    least[w] = s[order[-1]]
        return ((w, i, s) for w, (i, s) in enumerate(best) if len(i))


def _numbers(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column)


def _matrix(column: pa.ChunkedArray | pa.Array, width: int, kind: type) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten()).reshape(-1, width).astype(kind)


@dataclass
class Asked:
    """A block of anchors, each with its score windows."""

    ids: np.ndarray
    labels: np.ndarray
    rows: np.ndarray
    windows: list[np.ndarray]
    same_label: bool
    k: int

    def of(self, tree: PackedTree) -> pa.RecordBatch:
        found = []
        for own, label, row, windows in zip(self.ids.tolist(), self.labels.tolist(), self.rows, self.windows, strict=True):
            if not len(windows):
                continue

            def wanted(first: np.ndarray, last: np.ndarray, label: int = label) -> np.ndarray:
                return (first <= label) & (last >= label) if self.same_label else (first != label) | (last != label)

            for w, ids, scores in tree.search(row, wanted, own, windows, self.k):
                found.append((np.full(len(ids), own), np.full(len(ids), w), ids, scores))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor", "window", "id", "score"])


def _best(pages: DataFrame, asked: Asked, width: int, rows_a_tree: int = 65_536) -> DataFrame:
    """``(anchor, window, id, score, place)``: the best rows over all pages."""
    kind = asked.rows.dtype.type
    sent = pages.sparkSession.sparkContext.broadcast(asked)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def answers() -> pa.RecordBatch:
            part = pa.Table.from_batches(held)
            return sent.value.of(PackedTree(_numbers(part["id"]), _numbers(part["label"]), _matrix(part["vector"], width, kind)))

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= rows_a_tree:
                yield answers()
                held = []
        if any(b.num_rows for b in held):
            yield answers()

    found = pages.mapInArrow(search, "anchor long, window long, id long, score long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= asked.k)


def packed(rows: DataFrame, sample: np.ndarray, partitions: int) -> DataFrame:
    """``(id, label, vector)`` in packed order, in files of about equal size."""
    tiles = tiling(sample)

    @F.arrow_udf("bigint")
    def tile(vectors: pa.Array) -> pa.Array:
        return pa.array(tiles.number(_matrix(vectors, sample.shape[1], np.float64)))

    order = ["label", "tile", "id"]
    placed = written(rows.withColumn("tile", tile("vector")), "hard_negatives")
    return written(placed.repartitionByRange(partitions, *order).sortWithinPartitions(*order).drop("tile"), "hard_negatives")


def mined(
    vectors: DataFrame,
    is_anchor: str,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: int = 256,
    key: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
    sample: int = 20_000,
    block: int = 8192,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``is_anchor`` is an SQL condition on the column ``id``, which holds the key.  Components are
    multiplied by ``scale`` and rounded down.  Each anchor has the ``positives`` best other rows of
    its label, and each of these the ``negatives`` best rows of other labels whose score lies
    within the ``window``, in percent of the positive's score.  Equal scores go by the smaller id.
    Pairs without such a row give none.

    Rows without a key, label or vector, or with null or non-finite components, take no part, nor
    do vectors of an unusual length.  Of rows with one key, the one with the smallest label and
    vector counts.  Scores must fit 63 bits.  About ``sample`` vectors, taken by a hash of the key,
    decide where tiles are cut; every row is in the tree.
    """
    spark = vectors.sparkSession
    whole = F.transform(F.col("embedding"), lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    given = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(embedding).alias("embedding"))
    known = given.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
    one = known.groupBy("id").agg(F.min(F.struct("label", whole.alias("vector"))).alias("row"))
    rows = written(one.select("id", "row.label", "row.vector"), "hard_negatives")
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("vector") == (usual["n"] if usual else 0))
    largest = F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector")))
    total, width, peak = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(largest)).first()
    output = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    anchors = rows.where(is_anchor)
    number = anchors.count() if total else 0
    if not number or not width:
        return spark.createDataFrame([], output)
    kind = np.float64 if width * peak**2 < 2**53 else np.int64  # floating sums are exact up to there

    part = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) <= int(1_000_000 * min(1.0, sample / total)))
    found = _matrix(part.select("vector").toArrow()["vector"], width, np.float64)
    tasks = max(spark.sparkContext.defaultParallelism, -(-total // 65_536))
    pages = packed(rows, found if len(found) else np.zeros((1, width)), tasks)

    done = None
    blocks = -(-number // block)
    for turn in range(blocks):
        own = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == turn).toArrow()
        ids, labels, asking = _numbers(own["id"]), _numbers(own["label"]), _matrix(own["vector"], width, kind)
        everything = [np.array([[UNKNOWN, -UNKNOWN]])] * len(ids)
        near = _best(pages, Asked(ids, labels, asking, everything, True, positives), width).toArrow().to_pandas()
        near = near.sort_values(["anchor", "place"])
        hundreds, rest = near["score"] // 100, near["score"] % 100  # apart, so that percentages can't overflow
        least, most = window[0] * hundreds - (-window[0] * rest // 100), window[1] * hundreds + window[1] * rest // 100
        chosen = dict(zip(ids.tolist(), [np.zeros((0, 2), np.int64)] * len(ids), strict=True))
        chosen |= {a: g[["least", "most"]].to_numpy() for a, g in near.assign(least=least, most=most).groupby("anchor")}
        beside = _best(pages, Asked(ids, labels, asking, [chosen[i] for i in ids.tolist()], False, negatives), width)
        pairs = spark.createDataFrame(near.assign(window=near["place"] - 1)[["anchor", "window", "id", "score"]], "anchor long, window long, positive long, positive_score long")
        now = written(
            beside.join(F.broadcast(pairs), ["anchor", "window"]).select(
                F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("place").alias("rank"),
                F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
            ),
            "hard_negatives",
        )
        done = now if done is None else done.union(now)
    return done
