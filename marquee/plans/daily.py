"""Jobs over the dumps of one day, read from a folder of landed raw tables.

Each function takes the session and the folder holding the landed raw
tables (``raw_title_basics``, ``raw_title_ratings``, ``raw_title_principals``
and ``raw_name_basics``) and returns a DataFrame. ``day`` defaults to the
latest day on which every asset the job reads has landed; the dump of a day is
always its latest landing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.assets import ASSETS, NAME_BASICS, TABLE_KEYS, TITLE_BASICS, TITLE_PRINCIPALS, TITLE_RATINGS
from marquee.functions.records import leaderboard_record
from marquee.operators import checks
from marquee.operators.changes import keyed_set_changes, rating_moves
from marquee.operators.cleaning import distinct_rows as _distinct_rows
from marquee.operators.cleaning import type_fields, typed
from marquee.operators.ranking import score_order, with_positions
from marquee.plans import credits as C
from marquee.sources.dumps import Day, latest_days, read_all_raw, read_day_dumps



def typed_tables(
    spark: SparkSession, root: str, day: Day = None, profile: str = "clean", assets=ASSETS
) -> dict[str, DataFrame]:
    """The typed tables of a day's dumps, keyed titles, ratings, credits and people (those of ``assets``)."""
    dumps, _ = read_day_dumps(spark, root, assets, day)
    return {TABLE_KEYS[a]: typed(dump, a, profile) for a, dump in dumps.items()}


# -- typing -------------------------------------------------------------------


def clean_titles(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """One day's title dump typed into the title table; every line kept."""
    return typed_tables(spark, root, day, assets=(TITLE_BASICS,))["titles"]


def clean_ratings(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """One day's rating dump typed into the ratings table; every line kept."""
    return typed_tables(spark, root, day, assets=(TITLE_RATINGS,))["ratings"]


def clean_credits(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """One day's credit dump typed into the credits table; every category and repeat kept."""
    return typed_tables(spark, root, day, assets=(TITLE_PRINCIPALS,))["credits"]


def clean_people(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """One day's people dump typed, one row per listed known-for title."""
    return typed_tables(spark, root, day, assets=(NAME_BASICS,))["people"]


def distinct_rows(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """The day's typed credits with fully repeated rows removed."""
    return _distinct_rows(clean_credits(spark, root, day))


def compat_titles(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """The title dump typed as a plain CSV read with the fixed schema would type it."""
    dumps, _ = read_day_dumps(spark, root, (TITLE_BASICS,), day)
    return type_fields(dumps[TITLE_BASICS], TITLE_BASICS, "compat")


def lenient_cast(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct text of every typed non-string field, over all landings, with its typed value."""
    return checks.cast_catalogue(read_all_raw(spark, root))


def widen_rating(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct decimal rating text with its 32-bit-float value and its exact value."""
    return checks.widened_ratings(read_all_raw(spark, root, (TITLE_RATINGS,))[TITLE_RATINGS])


# -- checks and reports ---------------------------------------------------------


def primary_key_check(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """Title and rating keys that are NULL or repeated on the day: asset, tconst, rows."""
    t = typed_tables(spark, root, day, assets=(TITLE_BASICS, TITLE_RATINGS))
    return checks.key_violations(t["titles"], TITLE_BASICS).unionByName(
        checks.key_violations(t["ratings"], TITLE_RATINGS)
    )


def length_check(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """Ids over the stored length limit in the day's typed tables."""
    t = typed_tables(spark, root, day)
    parts = [
        checks.long_ids(t["titles"], TITLE_BASICS),
        checks.long_ids(t["ratings"], TITLE_RATINGS),
        checks.long_ids(t["credits"], TITLE_PRINCIPALS),
        checks.long_ids(t["people"], NAME_BASICS),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def type_failure_report(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """Per asset and typed column: lines read, missing fields and fields that failed to type."""
    dumps, _ = read_day_dumps(spark, root, ASSETS, day)
    return checks.type_failure_report(dumps)


def orphan_references(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """Counts of references between the day's typed tables that point at absent ids."""
    return checks.orphan_references(typed_tables(spark, root, day))


def quarantine_ragged(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """Lines of the day's dumps that ended early: asset, id and fields present."""
    dumps, _ = read_day_dumps(spark, root, ASSETS, day)
    return checks.quarantine_ragged(dumps)


# -- the credit view ------------------------------------------------------------


def rated_titles(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """Titles with a runtime paired with their ratings."""
    t = typed_tables(spark, root, day, assets=(TITLE_BASICS, TITLE_RATINGS))
    return C.rated_titles(t["titles"], t["ratings"])


def acting_credits(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """Distinct (name, tconst, category) of acting credits on listed titles."""
    t = typed_tables(spark, root, day, assets=(TITLE_PRINCIPALS, NAME_BASICS))
    return C.acting_credits(t["credits"], t["people"])


def credit_details(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """The acting-credit view of the day."""
    return C.credit_details(typed_tables(spark, root, day))


def filter_profession(spark: SparkSession, root: str, profession: str = "actor", day: Day = None) -> DataFrame:
    """The view's rows of one acting profession; an invalid profession raises before any read."""
    profession = C.check_profession(profession)
    return C.filter_profession(credit_details(spark, root, day), profession)


def merged_namesakes(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """Names whose matched acting credits come from more than one person: category, name, people, titles."""
    t = typed_tables(spark, root, day, assets=(TITLE_PRINCIPALS, NAME_BASICS))
    listed = C.listed_titles(t["people"])
    matched = (
        listed.join(C.acting_pairs(t["credits"]), ["tconst", "nconst"], "inner")
        .select(F.explode(C.flagged_categories()).alias("category"), "name", "nconst", "tconst")
        .distinct()
    )
    return (
        matched.groupBy("category", "name")
        .agg(F.count_distinct("nconst").alias("people"), F.count_distinct("tconst").alias("titles"))
        .where(F.col("people") > 1)
    )


def known_for_coverage(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """Per acting category: credits, those the known-for rule keeps, and those it drops.

    Credits are counted per (tconst, nconst) and category first, and the
    listed pairs are made distinct, so both sides of the match are one row
    per pair, partitioned alike.
    """
    t = typed_tables(spark, root, day, assets=(TITLE_PRINCIPALS, NAME_BASICS))
    pairs = C.acting_pairs(t["credits"], measure="count")
    listed = t["people"].select("tconst", "nconst").distinct().withColumn("_listed", F.lit(True))
    flagged = pairs.join(listed, ["tconst", "nconst"], "left")
    per = flagged.agg(
        *[
            F.struct(
                F.lit(c).alias("category"),
                F.coalesce(F.sum(f"_n_{c}"), F.lit(0)).cast("bigint").alias("credits"),
                F.coalesce(F.sum(F.when(F.col("_listed"), F.col(f"_n_{c}"))), F.lit(0)).cast("bigint").alias("matched"),
            ).alias(c)
            for c in C.ACTING_CATEGORIES
        ]
    )
    rows = per.select(F.explode(F.array(*[F.col(c) for c in C.ACTING_CATEGORIES])).alias("r"))
    return rows.select(
        "r.category", "r.credits", "r.matched", (F.col("r.credits") - F.col("r.matched")).alias("unmatched")
    )


# -- rankings ---------------------------------------------------------------------


def leaderboard(
    spark: SparkSession, root: str, profession: str = "actor", day: Day = None, profile: str = "clean"
) -> DataFrame:
    """The served ranking of one acting profession, in rank order."""
    profession = C.check_profession(profession)
    return C.leaderboard(typed_tables(spark, root, day, profile), profession)


def leaderboard_actor(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """Every actor name ranked by mean title rating, with title count and total runtime."""
    return leaderboard(spark, root, "actor", day)


def leaderboard_actress(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """Every actress name ranked by mean title rating, with title count and total runtime."""
    return leaderboard(spark, root, "actress", day)


def compat_leaderboard(spark: SparkSession, root: str, profession: str = "actor", day: Day = None) -> DataFrame:
    """The ranking as served from tables typed by a plain CSV read, quirks included."""
    return leaderboard(spark, root, profession, day, profile="compat")


def leaderboard_all_professions(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """Both rankings with each name's rank within its category."""
    return C.leaderboard_all_professions(typed_tables(spark, root, day))


def approx_leaderboard(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """Both rankings where the title count may be approximate; here it is exact at no extra cost.

    An approximate distinct count (a HyperLogLog sketch) would hold kilobytes
    of aggregation state for every name, which for millions of names pushes
    the grouping into sorting and spilling. The acting rows of this plan are
    already distinct per name, title and category, so a plain row count per
    name is the exact distinct count, computed in the same pass as the score
    and runtime. The result is therefore the exact ranking, which meets any
    approximation bound.
    """
    return C.leaderboard_all_professions(typed_tables(spark, root, day))


def leaderboard_json(spark: SparkSession, root: str, profession: str = "actor", day: Day = None) -> DataFrame:
    """A full ranking as ordered JSON records: position, record."""
    profession = C.check_profession(profession)
    board = C.leaderboard(typed_tables(spark, root, day), profession)
    ranked = with_positions(board, [], score_order(), position="position")
    return ranked.select("position", leaderboard_record().alias("record"))


# -- day-to-day changes -----------------------------------------------------------


def _two_latest(spark: SparkSession, root: str, asset, day_a: Day, day_b: Day) -> tuple[Day, Day]:
    """The given days, else the asset's two latest landed days (older first)."""
    if day_a is not None and day_b is not None:
        return day_a, day_b
    days = latest_days(read_all_raw(spark, root, (asset,)), 2)[asset]
    if len(days) < 2:
        raise ValueError(f"{asset.name} has fewer than two landed days")
    return day_a or days[0], day_b or days[1]


def title_changes(spark: SparkSession, root: str, day_a: Day = None, day_b: Day = None) -> DataFrame:
    """Titles added, removed or changed between two days' typed title dumps: tconst, change.

    The days default to the title asset's two latest landed days.
    """
    day_a, day_b = _two_latest(spark, root, TITLE_BASICS, day_a, day_b)
    a = typed_tables(spark, root, day_a, assets=(TITLE_BASICS,))["titles"]
    b = typed_tables(spark, root, day_b, assets=(TITLE_BASICS,))["titles"]
    return keyed_set_changes(a, b, "tconst")


def rating_changes(spark: SparkSession, root: str, day_a: Day = None, day_b: Day = None) -> DataFrame:
    """How each title's rating and votes moved between two days' typed rating dumps.

    The days default to the rating asset's two latest landed days.
    """
    day_a, day_b = _two_latest(spark, root, TITLE_RATINGS, day_a, day_b)
    a = typed_tables(spark, root, day_a, assets=(TITLE_RATINGS,))["ratings"]
    b = typed_tables(spark, root, day_b, assets=(TITLE_RATINGS,))["ratings"]
    return rating_moves(a, b)
