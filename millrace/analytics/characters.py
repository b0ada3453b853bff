"""Characters, species and organizations: counts, joins, membership lists and extremes.

``characters``: ``id``, ``name``, ``species``, ``year_born``, ``height``, ``weight``.
``species``: ``name``, ``classification``, ``average_height``.
``organizations``: ``name``, ``leader``, ``members`` (a ``", "``-separated list).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.relational import top_frequent, top_k


def top_species(characters: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` species with the most characters (ties by name)."""
    return top_frequent(characters, "species", k, name="species", count_name="characters")


def characters_by_class(species: DataFrame, characters: DataFrame, matched_only: bool = False) -> DataFrame:
    """Joined rows per classification after a left join of species to characters.

    By default a species without characters still contributes its one unmatched row;
    ``matched_only=True`` counts characters only (such a species then adds 0).
    """
    s = species.select(F.col("name").alias("__species"), "classification")
    c = characters.select(F.col("species").alias("__species"), F.lit(1).alias("__hit"))
    counted = F.count("__hit") if matched_only else F.count(F.lit(1))
    return s.join(c, "__species", "left").groupBy("classification").agg(counted.alias("rows"))


def height_by_class(species: DataFrame) -> DataFrame:
    """Mean species height per classification, half-up to 1 place."""
    return species.groupBy("classification").agg(F.round(F.avg("average_height"), 1).alias("avg_height"))


def organization_members(orgs: DataFrame, chosen: DataFrame | Sequence[str]) -> DataFrame:
    """Leaders and members of the chosen organizations, one row per person and role.

    A leader also listed as a member appears twice; a NULL member list gives one member
    row with a NULL name.  ``chosen`` is a list of names or a DataFrame with ``name``.
    """
    if isinstance(chosen, DataFrame):
        picked = orgs.join(chosen.select("name"), "name", "left_semi")
    else:
        picked = orgs.filter(F.col("name").isin(list(chosen)))
    leaders = picked.select(F.col("name").alias("organization"), F.lit("leader").alias("role"), F.col("leader").alias("name"))
    members = picked.select(
        F.col("name").alias("organization"),
        F.lit("member").alias("role"),
        F.explode_outer(F.split(F.col("members"), ", ")).alias("name"),
    )
    return leaders.unionByName(members)


def birth_extremes(characters: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` earliest and latest known birth years (ties by name, then id)."""
    known = characters.filter(F.col("year_born").isNotNull())
    earliest = top_k(known, k, [F.col("year_born").asc(), F.col("name").asc_nulls_last(), F.col("id")]).select(
        F.lit("earliest").alias("kind"), F.col("rank").cast("int"), "name", F.col("year_born").cast("int")
    )
    latest = top_k(known, k, [F.col("year_born").desc(), F.col("name").asc_nulls_last(), F.col("id")]).select(
        F.lit("latest").alias("kind"), F.col("rank").cast("int"), "name", F.col("year_born").cast("int")
    )
    return earliest.unionByName(latest)


def bmi_extremes(characters: DataFrame, k: int = 5) -> DataFrame:
    """Highest and lowest ``weight / height^2`` (half-up, 2 places); ties by name, then id."""
    bmi = F.round(F.try_divide(F.col("weight"), F.pow(F.col("height"), 2)), 2)
    with_bmi = characters.withColumn("bmi", bmi)
    highest = top_k(with_bmi, k, [F.col("bmi").desc_nulls_last(), F.col("name").asc_nulls_last(), F.col("id")]).select(
        F.lit("highest").alias("kind"), F.col("rank").cast("int"), "name", "bmi"
    )
    lowest = top_k(
        with_bmi.filter(F.col("bmi").isNotNull()), k, [F.col("bmi").asc(), F.col("name").asc_nulls_last(), F.col("id")]
    ).select(F.lit("lowest").alias("kind"), F.col("rank").cast("int"), "name", "bmi")
    return highest.unionByName(lowest)
