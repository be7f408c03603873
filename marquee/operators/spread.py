"""Joins on a key of which a few values may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys that are spread. Every key that holds more than one row in so many is among them.
HOT_KEYS = 1000
# Tasks that a hot key's rows are spread over, at most.
PARTS = 32


def join_spread(rows: DataFrame, lookup: DataFrame, key: str, by: str, sizes: DataFrame) -> DataFrame:
    """``rows`` left-joined with ``lookup`` on ``key``; the rows of frequent keys are spread over tasks by column ``by``.

    The most frequent keys are taken from ``sizes``, any table in which they are
    about as frequent as in ``rows``. There are ``HOT_KEYS`` of them at most, so
    they are broadcast, and only their lookup rows are copied, once for each part.
    Rows without a key match nothing and are spread, too.
    """
    counts = sizes.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    # Equally frequent keys in a fixed order: both sides must spread the same ones.
    hot = F.broadcast(counts.orderBy(F.desc("_n"), key).limit(HOT_KEYS).select(key, F.lit(True).alias("_hot")))
    part = F.when(F.col("_hot") | F.col(key).isNull(), F.pmod(F.xxhash64(by), F.lit(PARTS)).cast("int")).otherwise(0)
    parts = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    spread = rows.join(hot, key, "left").withColumn("_part", part).drop("_hot")
    copies = lookup.join(hot, key, "left").withColumn("_part", F.explode(parts)).drop("_hot")
    return spread.join(copies, [key, "_part"], "left").drop("_part")
