"""Neighbours and running counts within a key's rows, without gathering a key in one task.

A plain window over a key sends all its rows to one task, which a hot key overfills.  Here the
rows of a key are cut into chunks of their order (an hour, a range of positions), and windows
run inside the chunks.  What a row needs from other chunks comes from a table with one row per
key and chunk: the values at its ends, and its count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbours(
    rows: DataFrame, keys: Sequence[str], order: str, chunk: str, values: Sequence[str], flag: Column | None = None
) -> DataFrame:
    """Add ``previous``, ``following`` and, with a ``flag``, ``flagged``.

    ``previous`` and ``following`` are structs of ``values``, taken from the row before and the
    row after in the order of the key, and NULL at its ends.  ``flagged`` counts the key's rows up
    to this one, itself included, for which ``flag`` holds.  ``order`` must be unique within a key,
    ``chunk`` must never fall as it rises, and neither they nor the keys may be NULL.  Columns that
    the caller doesn't use cost nothing.
    """
    inside = Window.partitionBy(*keys, chunk).orderBy(order)
    across = Window.partitionBy(*keys).orderBy(chunk)
    value, counted = F.struct(*values), F.when(F.lit(False) if flag is None else flag, 1).otherwise(0)

    ends = rows.groupBy(*keys, chunk).agg(
        F.min_by(value, order).alias("first"), F.max_by(value, order).alias("last"), F.sum(counted).alias("count")
    )
    carried = ends.select(
        *keys,
        chunk,
        F.lag("last").over(across).alias("__before"),
        F.lead("first").over(across).alias("__after"),
        F.coalesce(F.sum("count").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__count"),
    )
    placed = rows.withColumns(
        {
            "previous": F.lag(value).over(inside),
            "following": F.lead(value).over(inside),
            "flagged": F.sum(counted).over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        }
    ).join(carried, [*keys, chunk])
    out = placed.select(
        *[F.col(c) for c in rows.columns],
        F.coalesce("previous", "__before").alias("previous"),
        F.coalesce("following", "__after").alias("following"),
        (F.col("flagged") + F.col("__count")).alias("flagged"),
    )
    return out if flag is not None else out.drop("flagged")
