"""Streaming-catalogue analyses: cleaning, profiles, output by year and genre, hidden gems.

Per-year windows (``lag``) run on one row per year, after aggregation; the "latest
years" filters join a table of at most ``k`` years, which is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.relational import describe, period_change

NUMERIC = ["releaseYear", "imdbAverageRating", "imdbNumVotes"]
TYPES = ["movie", "tv"]


def clean_catalog(titles: DataFrame) -> DataFrame:
    """Split genres and countries on ``", "``, keep one row per (title, year, id), drop unrated or genre-less."""
    split = titles.withColumns(
        {
            "genres": F.split(F.col("genres"), ", "),
            "availableCountries": F.split(F.col("availableCountries"), ", "),
        }
    )
    unique = split.dropDuplicates(["title", "releaseYear", "imdbId"])
    return unique.filter(F.col("imdbAverageRating").isNotNull() & F.col("genres").isNotNull())


def catalog_profile(titles: DataFrame) -> DataFrame:
    """Count, mean, deviation, min, approximate quartiles and max of the numeric columns."""
    return describe(titles, NUMERIC)


def latest_years(titles: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest distinct release years."""
    return titles.select("releaseYear").distinct().orderBy(F.col("releaseYear").desc()).limit(k)


def types_by_year(titles: DataFrame, k: int = 10) -> DataFrame:
    """Titles per year and type for the ``k`` latest years."""
    recent = titles.join(F.broadcast(latest_years(titles, k)), "releaseYear", "left_semi")
    return recent.groupBy("releaseYear", "type").agg(F.count(F.lit(1)).alias("titles"))


def genres(titles: DataFrame) -> DataFrame:
    """One row per title and genre."""
    return titles.withColumn("genre", F.explode("genres"))


def types_by_genre(titles: DataFrame, k: int = 15, zero_fill: bool = False) -> DataFrame:
    """Movie and tv counts per genre (NULL when 0), top ``k`` by their sum, NULL sums last.

    ``zero_fill=True`` reports missing counts as 0, so a one-type genre gets a total.
    """
    counts = genres(titles).groupBy("genre").pivot("type", TYPES).agg(F.count(F.lit(1)))
    if zero_fill:
        counts = counts.fillna(0, subset=TYPES)
    with_total = counts.withColumn("total", F.col("movie") + F.col("tv"))
    return (
        with_total.orderBy(F.col("total").desc_nulls_last(), F.col("genre"))
        .limit(k)
        .select("genre", "movie", "tv", "total")
    )


def genre_ratings(titles: DataFrame, k: int = 10) -> DataFrame:
    """Unweighted mean rating (2 places) and total votes per genre; top ``k`` by rating."""
    per_genre = genres(titles).groupBy("genre").agg(
        F.round(F.avg("imdbAverageRating"), 2).alias("avg_rating"),
        F.sum("imdbNumVotes").cast("bigint").alias("total_votes"),
    )
    return per_genre.orderBy(F.col("avg_rating").desc(), F.col("genre")).limit(k)


def yearly_output(titles: DataFrame, k: int = 10) -> DataFrame:
    """Title count and mean rating (2 places) for the ``k`` latest years."""
    per_year = titles.groupBy("releaseYear").agg(
        F.count(F.lit(1)).alias("titles"), F.round(F.avg("imdbAverageRating"), 2).alias("avg_rating")
    )
    return per_year.orderBy(F.col("releaseYear").desc()).limit(k)


def output_growth(titles: DataFrame, k: int = 10) -> DataFrame:
    """Years with the largest rise in titles over the previous year present."""
    per_year = titles.groupBy("releaseYear").agg(F.count(F.lit(1)).alias("titles"))
    changed = period_change(per_year, "titles", "releaseYear", prev_name="prev_titles", change_name="growth")
    return (
        changed.filter(F.col("growth").isNotNull())
        .orderBy(F.col("growth").desc(), F.col("releaseYear").desc())
        .limit(k)
        .select("releaseYear", "titles", "prev_titles", "growth")
    )


def hidden_gems(titles: DataFrame, lo: int = 300, hi: int = 10000, k: int = 10) -> DataFrame:
    """Best-rated titles with votes strictly between ``lo`` and ``hi``."""
    return (
        titles.filter((F.col("imdbNumVotes") > lo) & (F.col("imdbNumVotes") < hi))
        .orderBy(F.col("imdbAverageRating").desc(), F.col("imdbId"))
        .limit(k)
        .select("imdbId", "title", "imdbAverageRating", "imdbNumVotes")
    )
