"""Neighbours and running counts by chunks against plain windows over the whole key."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from millrace.operators.sequences import with_neighbours


@pytest.mark.parametrize("size", [1, 7, 1000])
def test_matches_plain_windows(spark, size):
    places = random.Random(1).sample(range(900), 300)
    rows = spark.createDataFrame([(i % 3, at, i % 5 or None) for i, at in enumerate(places)], "key long, at long, x long")
    rows = rows.withColumn("chunk", F.floor(F.col("at") / size))
    flag = F.col("x") > 2
    whole = Window.partitionBy("key").orderBy("at")
    plain = rows.withColumns(
        {
            "previous": F.lag(F.struct("at", "x")).over(whole),
            "following": F.lead(F.struct("at", "x")).over(whole),
            "flagged": F.sum(F.when(flag, 1).otherwise(0)).over(whole),
        }
    )
    found = with_neighbours(rows, ["key"], "at", "chunk", ["at", "x"], flag=flag)
    assert found.columns == plain.columns
    assert sorted(found.collect(), key=str) == sorted(plain.collect(), key=str)
