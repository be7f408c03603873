"""Comparing two days of the same typed table.

Rows compare exactly and NULL equals NULL, which is how grouping treats
values, so both comparisons are aggregations rather than joins of every row
pair: repeated rows collapse map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed_set_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Keys whose set of distinct rows differs between two versions: key, change.

    change is ``added`` (no row before), ``removed`` (no row after) or
    ``changed``. Rows with a NULL key and unchanged keys give no row;
    repeating an identical row changes nothing.
    """
    cols = before.columns
    tagged = before.select(*cols, F.lit(True).alias("_before"), F.lit(False).alias("_after")).unionByName(
        after.select(*cols, F.lit(False).alias("_before"), F.lit(True).alias("_after"))
    )
    rows = tagged.where(F.col(key).isNotNull()).groupBy(*cols).agg(
        F.bool_or("_before").alias("_before"), F.bool_or("_after").alias("_after")
    )
    per_key = rows.groupBy(key).agg(
        F.bool_or("_before").alias("_any_before"),
        F.bool_or("_after").alias("_any_after"),
        F.bool_or(F.col("_before") != F.col("_after")).alias("_differs"),
    )
    change = (
        F.when(~F.col("_any_before"), F.lit("added"))
        .when(~F.col("_any_after"), F.lit("removed"))
        .when(F.col("_differs"), F.lit("changed"))
    )
    return per_key.select(key, change.alias("change")).where(F.col("change").isNotNull())


def _single_rows(ratings: DataFrame) -> DataFrame:
    """Ratings of titles held by exactly one row, keyed by a non-NULL tconst."""
    return (
        ratings.where(F.col("tconst").isNotNull())
        .groupBy("tconst")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.max("averageRating").alias("rating"),
            F.max("numVotes").alias("votes"),
        )
        .where(F.col("_rows") == 1)
        .drop("_rows")
    )


def rating_moves(before: DataFrame, after: DataFrame) -> DataFrame:
    """Titles present once on both days whose rating or votes differ, with old and new values."""
    a = _single_rows(before).select("tconst", F.col("rating").alias("old_rating"), F.col("votes").alias("old_votes"))
    b = _single_rows(after).select("tconst", F.col("rating").alias("new_rating"), F.col("votes").alias("new_votes"))
    moved = a.join(b, "tconst", "inner").where(
        ~(F.col("old_rating").eqNullSafe(F.col("new_rating")) & F.col("old_votes").eqNullSafe(F.col("new_votes")))
    )
    return moved.select(
        "tconst",
        "old_rating",
        "new_rating",
        "old_votes",
        "new_votes",
        (F.col("new_votes").cast("bigint") - F.col("old_votes").cast("bigint")).alias("votes_gained"),
    )
