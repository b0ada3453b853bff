"""Connected components of an edge table, by alternating star contraction.

Each round replaces the edges of a node by edges to its smallest neighbour, first for
the larger neighbours and then for the smaller ones, until the graph is a set of stars.
The rounds grow with the logarithm of the longest chain.  A node's smallest neighbour is
an aggregate that is combined before the shuffle, and it reaches the edges by a join that
adaptive execution can split, so a node with very many edges needs no task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.storage import written


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("dst", "src"))
    least = both.groupBy("src").agg(F.min("dst").alias("low")).withColumn("low", F.least("src", "low"))
    return (
        both.where("dst > src").join(least, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("src").agg(F.min("dst").alias("low"))
    moved = edges.join(least, "src").where("dst > low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.union(least.select("src", F.col("low").alias("dst"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges``; a component is its smallest node.

    ``edges`` has two columns of one orderable type.  Loops, repeated edges, either
    direction and edges with a null end are accepted; null ends are no nodes.  A node that
    only has a loop is left out, as are nodes without edges.
    """
    src, dst = edges.columns
    now = written(
        edges.where(F.col(src) != F.col(dst))
        .select(F.greatest(src, dst).alias("src"), F.least(src, dst).alias("dst"))
        .distinct(),
        "components",
    )
    seen = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            break
        seen = mark
        now = written(_small_star(_large_star(now)), "components")
    stars = now.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
