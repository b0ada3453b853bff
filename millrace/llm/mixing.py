"""Mixing sources to target weights by repeating and thinning documents.

Every source gets a target number of words.  Its rate is the target divided by its words:
each document is taken ``floor(rate)`` times, and once more with a probability equal to
the fraction, decided by a hash.  Reruns take the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.storage import written

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Words of a text, which end at ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def _chance(seed: Column | int, identity: str) -> Column:
    """A number in [0, 1) fixed by the seed and the document."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.shiftrightunsigned(F.xxhash64(seed, F.col(identity)), 11) * F.lit(2.0**-53)


def source_targets(sizes: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, cap: float = 2.0) -> DataFrame:
    """``(source, source_size, target)`` from rows of ``(source, size)``.

    Sources in code-point order, null last, take the weights in turn and divide ``share``
    times all words by them.  No target exceeds ``cap`` times the source's words; what is
    over goes to the others by weight.  That is one level, words per unit of weight, at
    which the capped targets use up the share.  The windows run over one row a source.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    by_fill = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing).partitionBy(F.lit(0))
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    full = (
        by_source.withColumn("weight", weight)
        .withColumn("most", cap * F.col("source_size"))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("words", F.sum("source_size").over(everything))
        .withColumn("weights", F.sum("weight").over(everything))
        .withColumn("most_before", F.sum("most").over(by_fill.rowsBetween(Window.unboundedPreceding, 0)) - F.col("most"))
        .withColumn("weight_before", F.sum("weight").over(by_fill.rowsBetween(Window.unboundedPreceding, 0)) - F.col("weight"))
    )
    level = (share * F.col("words") - F.col("most_before")) / (F.col("weights") - F.col("weight_before"))
    # The first source in filling order that the level doesn't fill, and none after it.
    held = F.min(F.when(level <= F.col("full_at"), F.struct("full_at", level.alias("level")))).over(everything)
    return full.withColumn("level", held["level"]).select(
        "source", "source_size", F.least("most", F.coalesce(F.col("weight") * F.col("level"), "most")).alias("target")
    )


def source_rates(sizes: DataFrame, targets: DataFrame, seeds: int = 32) -> DataFrame:
    """Add ``whole``, ``fraction`` and ``seed`` to the targets.

    Long documents make one draw miss the target of a small source.  All ``seeds`` draws are
    therefore summed up in one aggregate, and each source uses the one that comes nearest.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = written(
        targets.withColumn("rate", rate).withColumn("whole", F.floor("rate")).withColumn("fraction", F.expr("rate - whole")),
        "mixing",
    )
    known = rates.select(F.col("source").alias("of"), "fraction")
    drawn = [F.sum(F.when(_chance(i, "identity") < F.col("fraction"), F.col("size")).otherwise(0)) for i in range(seeds)]
    draws = (
        sizes.join(known, F.col("source").eqNullSafe(F.col("of")))
        .groupBy("source")
        .agg(F.array(*drawn).alias("draws"))
        .withColumnRenamed("source", "of")
    )
    wanted = F.col("fraction") * F.col("source_size")
    nearest = F.array_min(F.transform("draws", lambda x, i: F.struct(F.abs(x - wanted).alias("miss"), i.alias("seed"))))
    return written(
        rates.join(draws, F.col("source").eqNullSafe(F.col("of"))).withColumn("seed", nearest["seed"]).drop("of", "draws", "rate"),
        "mixing",
    )


def document_sizes(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``(key, source, size, identity)`` a row; equal rows have equal identities."""
    return docs.select(
        key, F.col(source).alias("source"), word_count(text).alias("size"), F.xxhash64(key, text).alias("identity")
    )


def with_copies(sizes: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, the times that the mix takes a row."""
    once_more = (_chance(F.col("seed"), "identity") < F.col("fraction")).cast("long")
    return (
        sizes.join(rates.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("copies", F.col("whole") + once_more)
        .drop("of", "whole", "fraction", "seed")
    )


def mixture(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, cap: float = 2.0) -> DataFrame:
    """``(doc_id, source, size, source_size, target, copies)`` for every row of ``docs``.

    A null source is a source of its own.  Texts without words have size 0 and follow their
    source's rate; a source without any words has target 0 and none of its rows are taken.
    An empty table gives an empty one.
    """
    sizes = written(document_sizes(docs), "mixing")
    return with_copies(sizes, source_rates(sizes, source_targets(sizes, weights, share, cap))).drop("identity")


def mixed(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, cap: float = 2.0) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it."""
    sizes = written(document_sizes(docs), "mixing")
    rates = source_rates(sizes, source_targets(sizes, weights, share, cap))
    rows = docs.select(
        F.struct(*docs.columns).alias("row"), F.col("source"), F.xxhash64("doc_id", "text").alias("identity")
    )
    taken = with_copies(rows, rates).select("row", F.explode(F.expr("array_repeat(0, cast(copies AS int))")))
    return taken.select(*[F.col("row")[c].alias(c) for c in docs.columns])
