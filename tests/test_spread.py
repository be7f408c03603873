import pytest

from marquee.operators import spread


@pytest.mark.parametrize("hot_keys", [1, 3, 1000])
def test_same_rows_as_a_plain_join(spark, monkeypatch, hot_keys):
    monkeypatch.setattr(spread, "HOT_KEYS", hot_keys)
    rows = [("hot", f"t{i}") for i in range(500)] + [("hot", "t1"), ("b", "t1"), ("c", "t1"), ("c", None), ("unknown", "t2")]
    rows += [(None, f"t{i}") for i in range(50)]
    table = spark.createDataFrame(rows, "k string, t string")
    names = {"hot": "H", "b": "B", "c": None, "unused": "U"}
    lookup = spark.createDataFrame([*names.items(), (None, "never")], "k string, name string")
    found = spread.join_spread(table, lookup, "k", "t", table)
    assert found.columns == ["k", "t", "name"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(str((k, t, names.get(k))) for k, t in rows)
    assert spread.join_spread(table.limit(0), lookup, "k", "t", table.limit(0)).collect() == []


def test_a_hot_key_is_dealt_to_many_tasks(spark):
    from pyspark.sql import functions as F

    table = spark.range(20_000).select(F.lit("hot").alias("k"), F.col("id").alias("t"))
    lookup = spark.createDataFrame([("hot", 1)], "k string, v int").hint("shuffle_merge")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = spread.join_spread(table, lookup, "k", "t", table).hint("merge").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert sum(r["count"] for r in tasks) == 20_000 and max(r["count"] for r in tasks) < 10_000
