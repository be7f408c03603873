"""Gap-free positions over sorted data, against a window-function brute force."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.operators.ranking import score_order, with_positions


def test_positions_match_row_number(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        group = rng.choice(["actor", "actress", None])
        score = rng.choice([None, 5.0, 6.5, 7.0, rng.random() * 10])
        name = rng.choice([None, f"name{i}"])
        rows.append((group, f"{i:05d}-{name}" if name else None, score))
    df = spark.createDataFrame(rows, "category string, name string, score double").repartition(7)
    # A total order within each group: score, then name, then a unique id breaks NULL-name ties.
    df = df.withColumn("uid", F.monotonically_increasing_id())
    order = score_order() + [F.col("uid").asc()]
    got = with_positions(df, ["category"], order, position="rank")
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("category").orderBy(*order)))
    assert sorted(map(tuple, got.select("uid", "rank").collect())) == sorted(map(tuple, want.select("uid", "rank").collect()))


def test_positions_without_groups(spark):
    df = spark.createDataFrame([(f"n{i}", float(i % 5)) for i in range(200)], "name string, score double").repartition(4)
    got = with_positions(df, [], score_order())
    ranked = sorted(got.collect(), key=lambda r: r["position"])
    assert [r["position"] for r in ranked] == list(range(1, 201))
    assert [(r["score"], r["name"]) for r in ranked] == sorted(((r["score"], r["name"]) for r in ranked), key=lambda x: (-x[0], x[1]))
