"""How far performers are from each other, by titles that they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans import credits as C
from marquee.plans import daily
from marquee.session import kept
from marquee.sources.dumps import Day


def distances(credits: DataFrame, start: str) -> DataFrame:
    """``nconst`` and ``distance`` of everyone in ``credits`` (``nconst``, ``tconst``), NULL if no chain leads there.

    Each pass goes from the people reached last to their titles, and from those
    not seen before to all people in them. So a title passes on its people once,
    and no pairs of people are formed.
    """
    pairs = kept(credits.select("nconst", "tconst").dropna().distinct(), "costars")
    reached = kept(pairs.where(F.col("nconst") == start).select("nconst").distinct().withColumn("distance", F.lit(0)), "reached")
    seen, titles, newest, steps = [reached], None, reached, 0
    while not newest.isEmpty():
        steps += 1
        found = pairs.join(newest, "nconst", "left_semi").select("tconst").distinct()
        if titles is not None:
            found = found.join(titles, "tconst", "left_anti")
        found = kept(found, "titles")
        titles = found if titles is None else titles.unionByName(found)
        people = pairs.join(found, "tconst", "left_semi").select("nconst").distinct()
        known = seen[0]
        for part in seen[1:]:
            known = known.unionByName(part)
        newest = kept(people.join(known, "nconst", "left_anti").withColumn("distance", F.lit(steps)), "reached")
        seen.append(newest)
        if len(seen) > 20:
            # Long chains: the plan must not grow with every step.
            seen, titles = [kept(known.unionByName(newest), "reached")], kept(titles, "titles")
    known = seen[0]
    for part in seen[1:]:
        known = known.unionByName(part)
    return pairs.select("nconst").distinct().join(known, "nconst", "left").select("nconst", "distance")


def costar_distance(spark: SparkSession, root: str, start: str = "nm4999999999", day: Day = None) -> DataFrame:
    """The fewest steps of shared titles from every performer of a day's credits to the person ``start``."""
    acting = daily.clean_credits(spark, root, day).where(F.col("category").isin(*C.ACTING_CATEGORIES))
    return distances(acting, start)
