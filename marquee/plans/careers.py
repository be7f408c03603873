"""Careers of credited people, and why each acting credit counts in the ranking or not.

Unlike the ranking, these jobs keep namesakes apart and look at every credited
title, listed by the person or not. Each side is reduced to one row per id
before it meets another, so repeated lines neither multiply each other nor pile
up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.assets import NAME_BASICS, TABLE_KEYS
from marquee.operators.cleaning import type_fields, typed
from marquee.operators.ranking import mean_of_partials, merged_partials, rating_partials
from marquee.operators.spread import join_spread
from marquee.plans import credits as C
from marquee.sources.dumps import Day, read_day_dumps


def _tables(spark: SparkSession, root: str, day: Day) -> tuple[dict[str, DataFrame], DataFrame]:
    """The day's typed tables, and its people with one row per line instead of per listed title."""
    dumps, _ = read_day_dumps(spark, root, day=day)
    return {TABLE_KEYS[a]: typed(d, a) for a, d in dumps.items()}, type_fields(dumps[NAME_BASICS], NAME_BASICS, "clean")


def career_summary(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """Every person's titles, mean rating, runtime and active years for each kind of work.

    One row per credited person and category. Measures are NULL where no title
    has a value; of a person's differing names the first in text order is shown.
    """
    t, people = _tables(spark, root, day)
    credits = t["credits"].where("nconst IS NOT NULL AND category IS NOT NULL").select("nconst", "category", "tconst").distinct()
    titles = t["titles"].groupBy("tconst").agg(
        F.sum("runtimeMinutes").alias("runtime"), F.min("startYear").alias("first"), F.max("startYear").alias("last")
    )
    ratings = t["ratings"].groupBy("tconst").agg(*rating_partials(F.col("averageRating")))
    careers = (
        credits.join(titles, "tconst", "left")
        .join(ratings, "tconst", "left")
        .groupBy("nconst", "category")
        .agg(
            F.count("tconst").alias("titles"),
            *merged_partials(),
            F.sum("runtime").alias("total_runtime_minutes"),
            F.min("first").alias("first_year"),
            F.max("last").alias("last_year"),
        )
    )
    names = people.groupBy("nconst").agg(F.min("primaryName").alias("name"))
    return careers.join(names, "nconst", "left").select(
        "nconst",
        "category",
        "name",
        "titles",
        mean_of_partials().alias("score"),
        "total_runtime_minutes",
        "first_year",
        "last_year",
    )


def credit_outcomes(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """For every acting credit, which conditions of the ranking it meets, and whether it counts.

    One row per distinct person, title and acting category. A credit counts if
    the person lists the title and the title has a runtime and a ratings row.
    NULL ids keep their row but meet no condition.
    """
    t, people = _tables(spark, root, day)
    met = F.lit(True)
    titles = t["titles"].groupBy("tconst").agg(met.alias("known_title"), (F.count("runtimeMinutes") > 0).alias("has_runtime"))
    pairs = (
        C.acting_pairs(t["credits"])
        .join(t["people"].select("tconst", "nconst").distinct().withColumn("listed", met), ["tconst", "nconst"], "left")
        .join(titles, "tconst", "left")
        .join(t["ratings"].select("tconst").distinct().withColumn("has_rating", met), "tconst", "left")
    )
    # One person may hold a large share of all credits.
    known = people.select("nconst").distinct().withColumn("known_person", met)
    pairs = join_spread(pairs, known, "nconst", by="tconst", sizes=t["credits"].where(F.col("category").isin(*C.ACTING_CATEGORIES)))
    flags = ["known_person", "listed", "known_title", "has_runtime", "has_rating"]
    return pairs.select(
        "nconst",
        "tconst",
        F.explode(C.flagged_categories()).alias("category"),
        *[F.coalesce(f, F.lit(False)).alias(f) for f in flags],
    ).withColumn("counts", F.col("listed") & F.col("has_runtime") & F.col("has_rating"))
