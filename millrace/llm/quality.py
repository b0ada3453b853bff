"""Quality rules: statistics of each text, fixed limits, and an isolation forest.

An isolation forest splits rows at random; a row that few splits separate from the others
is unusual.  The forest grows on good labelled rows, so unusual means unlike good text, and
the limit on its score is set where the labelled rows say that good documents stay.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.llm.storage import written

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks",
)
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
SCORES = 1000


def text_counts(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of one text; a null text has none of anything.

    Words end at ASCII white space. ``n_dup_lines`` counts lines with a word that equal an
    earlier line, ``n_repeat_words`` words in windows of five words that occur again.
    """
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    windows = list(zip(*(words[i:] for i in range(WINDOW)), strict=False))
    repeated = bytearray(len(words))
    if len(set(windows)) < len(windows):
        times = Counter(windows)
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated[i : i + WINDOW] = b"\1" * WINDOW
    def without(chars: bytes) -> int:
        return len(data) - len(data.translate(None, chars))

    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        sum(repeated),
        len(lines),
        without(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        without(b"!?"),
    )


@F.arrow_udf(T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))
def _counts(texts: pa.Array) -> pa.Array:
    found = np.array([text_counts(t.as_py()) for t in texts], np.int64).reshape(-1, len(COUNTS))
    return pa.StructArray.from_arrays([pa.array(found[:, i]) for i in range(len(COUNTS))], names=list(COUNTS))


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    """The fixed limits: under ten words, or over a fifth of the words repeated."""
    return (n_words < 10) | (100 * n_repeat_words > 20 * n_words)


def features(counts: np.ndarray) -> np.ndarray:
    """Rates from rows of ``COUNTS``; some usual words are added, so that a short text isn't
    unusual for a single character."""
    words, chars, symbols, dup_lines, repeats, lines, capitals, marks = counts.astype(float).T
    usual_words = 30
    words = words + usual_words
    length = (chars + 5 * usual_words) / words
    return np.stack([symbols / words, dup_lines / (lines + 5), repeats / words, length, capitals / words, marks / words], 1)


@dataclass
class Forest:
    """Trees as arrays: the feature and value a node splits at, and its first child.

    A leaf is its own child; ``depth`` includes the expected depth of the rows left in it.
    """

    feature: np.ndarray
    value: np.ndarray
    child: np.ndarray
    depth: np.ndarray
    levels: int
    usual: float
    limit: float = 1.0

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Near 1 for rows that are isolated early, near 0.5 and below for usual ones."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, value, child, depth in zip(self.feature, self.value, self.child, self.depth, strict=True):
            at = np.zeros(len(rows), int)
            for _ in range(self.levels):
                leaf = child[at] == at
                at = np.where(leaf, at, child[at] + (rows[every, feature[at]] >= value[at]))
            total += depth[at]
        return 2.0 ** (-total / len(self.feature) / self.usual)


def _expected_depth(n: int) -> float:
    """Mean depth of an unsuccessful search in a binary tree of ``n`` rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


def grow(rows: np.ndarray, spread: np.ndarray, trees: int = 200, sample: int = 256, seed: int = 7) -> Forest:
    """An isolation forest; each tree sees ``sample`` of the rows.

    Splits are drawn over the range of a node's rows, widened by the feature's ``spread`` on
    both sides. So a value outside of what the rows have is cut off early, even where they all
    have the same.
    """
    random = np.random.default_rng(seed)
    sample = min(sample, len(rows))
    levels = max(1, int(np.ceil(np.log2(max(sample, 2)))))
    size = 2 ** (levels + 1)
    shape = (trees, size)
    feature, value, depth = np.zeros(shape, int), np.zeros(shape), np.zeros(shape)
    child = np.tile(np.arange(size), (trees, 1))
    for t in range(trees):
        todo, free = [(0, 0, rows[random.choice(len(rows), sample, replace=False)])], 1
        while todo:
            node, level, own = todo.pop()
            if level == levels or len(own) < 2:
                depth[t, node] = level + _expected_depth(len(own))
                continue
            f = random.integers(rows.shape[1])
            feature[t, node], child[t, node] = f, free
            value[t, node] = v = random.uniform(own[:, f].min() - spread[f], own[:, f].max() + spread[f])
            todo += [(free, level + 1, own[own[:, f] < v]), (free + 1, level + 1, own[own[:, f] >= v])]
            free += 2
    return Forest(feature, value, child, depth, levels, max(_expected_depth(sample), 1.0))


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the struct ``counts``; a column of that name is replaced."""
    return docs.withColumn("counts", _counts(F.col(text)))


def scored(rows: DataFrame, forest: Forest) -> Column:
    """The forest's score of the column ``counts``."""

    @F.arrow_udf("double")
    def score(counts: pa.Array) -> pa.Array:
        return pa.array(forest.scores(features(np.stack([np.asarray(counts.field(c)) for c in COUNTS], 1))))

    return score(rows["counts"])


def fit(counted: DataFrame, labels: DataFrame, key: str = "doc_id", sample: int = 20_000, good_lost: float = 0.002) -> Forest | None:
    """Grow a forest and set its limit.

    ``counted`` has ``key`` and ``counts``; ``labels`` has ``key`` and ``quality`` (1 good, 0
    bad). The trees grow on the good ones of about ``sample`` rows, taken by a hash. The limit then
    comes from all labelled rows: among the scores at which at most the share ``good_lost`` of
    the good rows goes, the lowest. Null labels don't count. Without good rows there is no
    forest (None), and only the fixed limits hold.
    """
    known = labels.where("quality IN (0, 1)").select(key, "quality").dropDuplicates([key])
    rows = written(counted.select(key, "counts").join(known, key).select(F.xxhash64(key).alias("at"), "quality", "counts"), "quality")
    good = rows.where("quality = 1")
    n = good.count()
    if not n:
        return None
    share = min(1.0, sample / rows.count())
    part = rows.where(F.pmod("at", F.lit(1_000_000)) <= int(1_000_000 * share)).orderBy("at").select("quality", "counts.*").collect()
    found = features(np.array([r[1:] for r in part], np.int64).reshape(-1, len(COUNTS)))
    is_good = np.array([r[0] == 1 for r in part], bool)
    if not is_good.any():
        return None
    forest = grow(found[is_good], found.std(0))
    bins = good.groupBy(F.ceil(scored(good, forest) * SCORES).alias("bin")).count().collect()
    lost, limit = 0, SCORES
    times = {r["bin"]: r["count"] for r in bins}
    while limit > 0 and lost + times.get(limit, 0) <= good_lost * n:
        lost += times.get(limit, 0)
        limit -= 1
    forest.limit = limit / SCORES
    return forest


def kept(rows: DataFrame, forest: Forest | None) -> Column:
    """Whether a row with ``counts`` passes the fixed limits and the forest."""
    passed = ~base_failed(F.col("counts.n_words"), F.col("counts.n_repeat_words"))
    return passed if forest is None else passed & (scored(rows, forest) <= forest.limit)


def judged(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key``, the ``COUNTS``, ``base_failed`` and ``kept`` for every row of ``docs``.

    Null texts count as empty and fail. Repeated rows are judged alike; a row without a key is
    judged as any other, but can't be labelled.
    """
    counted = written(with_counts(docs.select(key, "text")).select(key, "counts"), "quality")
    forest = fit(counted, labels, key)
    failed = base_failed(F.col("counts.n_words"), F.col("counts.n_repeat_words"))
    return counted.select(key, "counts.*", failed.alias("base_failed"), kept(counted, forest).alias("kept"))


def good_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that ``judged`` keeps, with all their columns."""
    own = docs.columns
    forest = fit(written(with_counts(docs.select(key, "text")).select(key, "counts"), "quality"), labels, key)
    rows = docs.select(F.struct(*own).alias("row"), _counts(F.col("text")).alias("counts"))
    return rows.where(kept(rows, forest)).select(*[F.col("row")[c].alias(c) for c in own])
