"""Social-post engagement: totals, per-type means and top posts.

Input columns: ``Post_id``, ``Post_Type``, ``comments``, ``likes``; every row counts
(repeated rows included).  Means are rounded half-even to 1 place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.relational import top_k


def engagement_totals(posts: DataFrame) -> DataFrame:
    """Posts, likes, comments and the means per post (half-even, 1 place)."""
    return posts.agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("likes").cast("bigint").alias("likes"),
        F.sum("comments").cast("bigint").alias("comments"),
        F.bround(F.avg("likes"), 1).alias("avg_likes"),
        F.bround(F.avg("comments"), 1).alias("avg_comments"),
    )


def engagement_by_type(posts: DataFrame) -> DataFrame:
    """Posts and mean likes and comments per post type (half-even, 1 place)."""
    return posts.groupBy(F.col("Post_Type").alias("post_type")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.bround(F.avg("likes"), 1).alias("avg_likes"),
        F.bround(F.avg("comments"), 1).alias("avg_comments"),
    )


def top_posts(posts: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` posts by likes and by comments (ties by post id), one row per metric and rank."""
    out = None
    for metric in ("likes", "comments"):
        ranked = top_k(posts, k, [F.col(metric).desc(), F.col("Post_id").asc()]).select(
            F.lit(metric).alias("metric"),
            F.col("rank").cast("int"),
            F.col("Post_id").cast("bigint").alias("post_id"),
            F.col(metric).cast("bigint").alias("value"),
        )
        out = ranked if out is None else out.unionByName(ranked)
    return out
