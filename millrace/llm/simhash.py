"""Near-duplicate groups by SimHash, found through a Gray-order hierarchical index.

A document's fingerprint has a bit set where more than half of its shingle hashes have
it.  Documents whose fingerprints differ in few bits are linked, and the groups are the
connected components of these links.

The index works on distinct fingerprints, so copies cost nothing further:

* Upper nodes are shared masked bit patterns.  The free bits are cut into
  ``distance + 2`` parts; two fingerprints within the distance agree in at least two of
  them, so both stand under the node of that pattern.  Spark shuffles by node.
* A node with more members than fit one task is cut again by the same rule over the bits
  that are still free.  No link is lost, and the free bits bound the last nodes.
* Within a node, fingerprints are sorted by Gray rank.  Runs of neighbours share a masked
  pattern again, level upon level; a search adds up the differences to a run's pattern and
  skips the whole run when they exceed the distance.

Each node returns one edge a member to the least fingerprint it reaches there, never all
pairs, and the components of these edges are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.components import connected_components
from millrace.llm.storage import written

BITS = 64
BLOCK = 1 << 15
RUN = 32


def fingerprint(text: str | None, words: int = 3) -> bytes:
    """The 8 fingerprint bytes of a text, highest bit first.

    A-Z count as a-z; words end at ASCII white space.  A text shorter than a shingle is one
    shingle; a text without words has the fingerprint zero.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return bytes(BITS // 8)
    n = max(1, len(found) - words + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, BLOCK):  # bounds the memory that a very long text needs
        part = found[at : min(at + BLOCK, n) + words - 1]
        shingles = zip(*(part[i:] for i in range(words)), strict=False) if len(found) >= words else [found]
        hashes = b"".join([xxhash.xxh64_digest(b" ".join(s), 42) for s in shingles])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, BITS // 8), axis=1).sum(0, dtype=np.int64)
    return np.packbits(2 * ones > n).tobytes()


def with_fingerprint(docs: DataFrame, words: int = 3, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """Add the fingerprint as a signed long; a null text has that of an empty one."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        all_bytes = b"".join(fingerprint(t.as_py(), words) for t in texts)
        return pa.array(np.frombuffer(all_bytes, ">i8").astype(np.int64))

    return docs.withColumn(out, prints(F.col(text)))


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """The place of each fingerprint in the Gray sequence."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Fingerprints in Gray order below levels of shared masked patterns."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints[np.argsort(gray_rank(prints))]
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        every, some = self.prints, self.prints  # bits that all members have, that any has
        while len(every) > RUN:
            starts = np.arange(0, len(every), RUN)
            every, some = np.bitwise_and.reduceat(every, starts), np.bitwise_or.reduceat(some, starts)
            self.levels.insert(0, (every, ~(every ^ some)))

    def near(self, one: np.uint64, distance: int) -> np.ndarray:
        """Places of the fingerprints within ``distance`` bits of ``one``."""
        at = None
        for pattern, agreed in [*self.levels, (self.prints, np.uint64(2**BITS - 1))]:
            if at is None:
                at = np.arange(len(pattern))
            else:
                at = (at[:, None] * RUN + np.arange(RUN)).ravel()
                at = at[at < len(pattern)]
            mask = agreed if np.ndim(agreed) == 0 else agreed[at]
            at = at[np.bitwise_count((pattern[at] ^ one) & mask) <= distance]
        return at


def node_edges(prints: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """One edge a member to the first fingerprint of its component within a node."""
    index = GrayIndex(prints)
    todo = np.ones(len(prints), bool)
    for start in range(len(prints)):
        if not todo[start]:
            continue
        todo[start] = False
        frontier = [start]
        while frontier:
            near = index.near(index.prints[frontier.pop()], distance)
            new = near[todo[near]]
            todo[new] = False
            frontier.extend(new.tolist())
            for i in new:
                yield int(index.prints[start]), int(index.prints[i])


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def finer_masks(mask: int, distance: int) -> list[int]:
    """``mask`` with two more of ``distance + 2`` parts of the free bits, in every choice."""
    free = [1 << i for i in range(BITS) if not mask >> i & 1]
    cuts = [round(i * len(free) / (distance + 2)) for i in range(distance + 3)]
    parts = [sum(free[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
    return [mask | a | b for a, b in combinations(parts, 2)]


def fingerprint_components(prints: DataFrame, distance: int = 2, node_size: int = 4096) -> DataFrame:
    """``(fingerprint, component)`` for those of the distinct ``prints`` that have a link.

    ``node_size`` bounds the members that one node hands to a task at once.
    """

    def under(rows: DataFrame, masks: dict[int, list[int]]) -> DataFrame:
        finer = F.create_map(*[F.lit(x) for k, v in masks.items() for x in (_signed(k), [_signed(m) for m in v])])
        return rows.select("fingerprint", F.explode(finer[F.col("mask")]).alias("mask")).select(
            "fingerprint", "mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("pattern")
        )

    node = ["mask", "pattern"]
    masks = {0: finer_masks(0, distance)}
    rows = under(prints.select("fingerprint", F.lit(0).cast("long").alias("mask")), masks)
    leaves = []
    while True:
        large = written(rows.groupBy(*node).count().where(F.col("count") > node_size).select(*node), "simhash")
        most = max(bin(m).count("1") for v in masks.values() for m in v)
        if large.isEmpty() or BITS - most < distance + 2:
            leaves.append(rows)
            break
        leaves.append(rows.join(large, node, "left_anti"))
        masks = {m: finer_masks(m, distance) for v in masks.values() for m in v}
        rows = written(under(rows.join(large, node, "left_semi"), masks).distinct(), "simhash")

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                pair
                for members in batch.column("members")
                for pair in node_edges(np.asarray(members.values).astype(np.int64).view(np.uint64), distance)
            ]
            pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    links = None
    for part in leaves:
        nodes = part.groupBy(*node).agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
        found = nodes.select("members").mapInArrow(edges, "a long, b long")
        links = found if links is None else links.union(found)
    return connected_components(links).withColumnRenamed("node", "fingerprint")


def near_duplicates(
    docs: DataFrame, words: int = 3, distance: int = 2, key: str = "doc_id", text: str = "text", node_size: int = 4096
) -> DataFrame:
    """``(key, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest key that chains of links reach.  Null and empty texts
    are alike and linked as any others.  A repeated row is returned as often as it occurs.  A
    row without a key counts as a member, but never names its group; a group without any key
    has a null ``component_id``.
    """
    prints = written(with_fingerprint(docs.select(key, text), words, text).select(key, "fingerprint"), "simhash")
    groups = _groups(prints, F.min(key), distance, node_size)
    return prints.join(groups, "fingerprint").select(key, "fingerprint", "component_id")


def _groups(prints: DataFrame, least: Column, distance: int, node_size: int = 4096) -> DataFrame:
    """``(fingerprint, component_id)``, where the latter is the ``least`` of the whole group."""
    classes = written(prints.groupBy("fingerprint").agg(least.alias("least")), "simhash")
    linked = written(fingerprint_components(classes, distance, node_size), "simhash")
    named = classes.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    first = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return written(named.join(first, "component").select("fingerprint", "component_id"), "simhash")


def first_of_each_group(docs: DataFrame, words: int = 3, distance: int = 2, key: str = "doc_id") -> DataFrame:
    """One row of ``docs`` for each group of near duplicates.

    It is the row with the smallest key, and of several with that key the one with the smallest
    hash. Rows without a key come last. Of fully repeated rows one stays.
    """
    own = docs.columns
    # Nulls don't change a hash, so it also covers where they stand.
    digest = F.xxhash64(*[F.col(c) for c in own], *[F.col(c).isNull() for c in own])
    rows = docs.select(F.struct(*own).alias("row"), F.struct(F.col(key).isNull().alias("last"), F.col(key).alias("key"), digest.alias("digest")).alias("id"))
    texts = rows.select("id", F.col("row.text").alias("text"))
    prints = written(with_fingerprint(texts, words).select("id", "fingerprint"), "simhash")
    groups = _groups(prints, F.min("id"), distance)
    gone = written(prints.join(groups, "fingerprint").where("id != component_id").select("id").distinct(), "simhash")
    same = (rows["id"]["digest"] == gone["id"]["digest"]) & rows["id"]["key"].eqNullSafe(gone["id"]["key"])
    kept = rows.join(gone, same, "left_anti")
    repeated = prints.groupBy("id").count().where("count > 1")
    if not repeated.isEmpty():
        kept = kept.dropDuplicates(["id"])
    return kept.select(*[F.col("row")[c].alias(c) for c in own])
