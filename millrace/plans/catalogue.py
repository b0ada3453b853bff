"""Jobs over ``titles``: catalogue cleaning with profiles, and output reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.analytics import catalogue as cat
from millrace.session import new_work_dir
from millrace.sources.tables import read_table


def cleaned(spark: SparkSession, root: str) -> DataFrame:
    """Titles after splitting, de-duplication and dropping unrated or genre-less rows."""
    return cat.clean_catalog(read_table(spark, root, "titles"))


def catalog_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned titles; summary statistics before and after are written beside them."""
    raw = read_table(spark, root, "titles")
    out = cat.clean_catalog(raw)
    base = new_work_dir(spark, "catalog_profile")
    cat.catalog_profile(raw).write.parquet(f"{base}/before")
    cat.catalog_profile(out).write.parquet(f"{base}/after")
    return out


def catalog_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of the numeric columns of clean titles."""
    return cat.catalog_profile(cleaned(spark, root))


def types_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Titles per year and type for the ten latest years."""
    return cat.types_by_year(cleaned(spark, root))


def types_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Movie and tv counts per genre, the fifteen largest totals (one-type genres last)."""
    return cat.types_by_genre(cleaned(spark, root))


def genre_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating (2 places) and total votes per genre, the ten best-rated genres."""
    return cat.genre_ratings(cleaned(spark, root))


def yearly_output(spark: SparkSession, root: str) -> DataFrame:
    """Title count and mean rating for the ten latest years."""
    return cat.yearly_output(cleaned(spark, root))


def output_growth(spark: SparkSession, root: str) -> DataFrame:
    """The ten years with the largest rise in titles over the previous year present."""
    return cat.output_growth(cleaned(spark, root))


def hidden_gems(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-rated titles with votes strictly between 300 and 10000."""
    return cat.hidden_gems(cleaned(spark, root))


_CLEAN_SQL = """
WITH c AS (
  SELECT title, type, string_split(genres, ', ') AS genres, releaseYear, imdbId, imdbAverageRating, imdbNumVotes,
         string_split(availableCountries, ', ') AS availableCountries
  FROM titles QUALIFY row_number() OVER (PARTITION BY title, releaseYear, imdbId) = 1),
t AS (SELECT * FROM c WHERE imdbAverageRating IS NOT NULL AND genres IS NOT NULL),
g AS (SELECT t.*, unnest(genres) AS genre FROM t)
"""

CATALOG_CLEANING_SQL = _CLEAN_SQL + (
    "SELECT title, type, genres, releaseYear, imdbId, imdbAverageRating, imdbNumVotes, availableCountries FROM t"
)
TYPES_BY_YEAR_SQL = _CLEAN_SQL + """
SELECT releaseYear, type, COUNT(*) AS titles FROM t
WHERE releaseYear IN (SELECT DISTINCT releaseYear FROM t ORDER BY releaseYear DESC LIMIT 10) GROUP BY 1, 2
"""
TYPES_BY_GENRE_SQL = _CLEAN_SQL + """
, p AS (SELECT genre, NULLIF(COUNT(*) FILTER (WHERE type = 'movie'), 0) AS movie,
               NULLIF(COUNT(*) FILTER (WHERE type = 'tv'), 0) AS tv FROM g GROUP BY genre)
SELECT genre, movie, tv, movie + tv AS total FROM p ORDER BY total DESC NULLS LAST, genre LIMIT 15
"""
GENRE_RATINGS_SQL = _CLEAN_SQL + """
SELECT genre, CAST(ROUND(CAST(AVG(imdbAverageRating) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_rating,
       CAST(SUM(imdbNumVotes) AS BIGINT) AS total_votes
FROM g GROUP BY genre ORDER BY avg_rating DESC, genre LIMIT 10
"""
YEARLY_OUTPUT_SQL = _CLEAN_SQL + """
SELECT releaseYear, COUNT(*) AS titles,
       CAST(ROUND(CAST(AVG(imdbAverageRating) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_rating
FROM t GROUP BY 1 ORDER BY releaseYear DESC LIMIT 10
"""
OUTPUT_GROWTH_SQL = _CLEAN_SQL + """
, y AS (SELECT releaseYear, COUNT(*) AS titles FROM t GROUP BY 1),
l AS (SELECT releaseYear, titles, LAG(titles) OVER (ORDER BY releaseYear) AS prev_titles FROM y)
SELECT releaseYear, titles, prev_titles, titles - prev_titles AS growth FROM l
WHERE prev_titles IS NOT NULL ORDER BY growth DESC, releaseYear DESC LIMIT 10
"""
HIDDEN_GEMS_SQL = _CLEAN_SQL + """
SELECT imdbId, title, imdbAverageRating, imdbNumVotes FROM t WHERE imdbNumVotes > 300 AND imdbNumVotes < 10000
ORDER BY imdbAverageRating DESC, imdbId LIMIT 10
"""
