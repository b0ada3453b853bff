"""Analyses of string lists: password lists (cleaned) and word lists (taken as they are).

Input is a DataFrame with one string per row in a ``value`` column.  Lengths count
characters (Unicode code points), as Python's ``len`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import affix, is_digits, is_letters
from millrace.operators.relational import most_frequent, top_frequent, top_k


def length_stats(strings: DataFrame) -> DataFrame:
    """Mean length rounded half-even to a whole number, minimum and maximum length."""
    n = F.length("value")
    return strings.agg(
        F.bround(F.avg(n), 0).cast("bigint").alias("mean_length"),
        F.min(n).cast("int").alias("min_length"),
        F.max(n).cast("int").alias("max_length"),
    )


def top_lengths(strings: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most common lengths (ties: shorter first)."""
    return top_frequent(strings, F.length("value").cast("int"), k, name="length", count_name="entries")


def character_class_counts(strings: DataFrame) -> DataFrame:
    """Entries made only of Unicode decimal digits, and only of Unicode letters."""
    return strings.agg(
        F.count_if(is_digits("value")).alias("digits_only"),
        F.count_if(is_letters("value")).alias("letters_only"),
    )


def top_affixes(strings: DataFrame, n: int = 3, k: int = 5) -> DataFrame:
    """The ``k`` most common ``n``-character prefixes and suffixes (ties by affix), ranked."""
    out = None
    for side in ("prefix", "suffix"):
        counted = strings.groupBy(affix("value", side, n).alias("affix")).agg(F.count(F.lit(1)).alias("entries"))
        ranked = top_k(counted, k, [F.col("entries").desc(), F.col("affix").asc()]).select(
            F.lit(side).alias("side"), F.col("rank").cast("int"), "affix", "entries"
        )
        out = ranked if out is None else out.unionByName(ranked)
    return out


def word_counts(words: DataFrame, letter: str = "é") -> DataFrame:
    """Number of lines and number containing ``letter`` (case-sensitive)."""
    return words.agg(
        F.count(F.lit(1)).alias("words"),
        F.count_if(F.col("value").contains(letter)).alias("containing"),
    )


def extreme_words(words: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` longest and ``k`` shortest words (ties by word), ranked."""
    n = F.length("value").cast("int")
    with_len = words.select(F.col("value").alias("word"), n.alias("length"))
    longest = top_k(with_len, k, [F.col("length").desc(), F.col("word")]).select(
        F.lit("longest").alias("kind"), F.col("rank").cast("int"), "word", "length"
    )
    shortest = top_k(with_len, k, [F.col("length").asc(), F.col("word")]).select(
        F.lit("shortest").alias("kind"), F.col("rank").cast("int"), "word", "length"
    )
    return longest.unionByName(shortest)


def length_histogram(words: DataFrame) -> DataFrame:
    """Words per length."""
    return words.groupBy(F.length("value").cast("int").alias("length")).agg(F.count(F.lit(1)).alias("words"))


def modal_length(words: DataFrame) -> DataFrame:
    """The most common length and its count; a tie goes to the largest length."""
    return most_frequent(words, F.length("value").cast("int"), name="length", count_name="words")


def palindromes(words: DataFrame) -> DataFrame:
    """Words equal to their character reversal (case-sensitive); one-letter words qualify."""
    return words.filter(F.col("value") == F.reverse("value")).select(F.col("value").alias("word"))
