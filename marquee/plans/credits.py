"""The acting-credit view and the rankings served from it.

The view holds, for every name, title and acting category, the title's
runtime and rating. Its rules decide the answer:

* a credit counts only where the credited person also lists the title among
  their known-for titles (the join is on person *and* title);
* people are grouped by display name, so namesakes merge and a shared title
  or repeated credit counts once per name and category;
* a title without runtime or without a ratings row drops out; a NULL rating
  is skipped by the mean but its title is still counted and its runtime summed;
* categories match exactly, so ``Actor`` or ``actor `` are not acting credits.

Rankings order by score descending with NULL scores first, then name
ascending with NULL last.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.ranking import (
    PARTIALS,
    mean_of_partials,
    mean_rating,
    merged_partials,
    rating_partials,
    score_order,
    with_positions,
)

ACTING_CATEGORIES = ("actor", "actress")
DEFAULT_PROFESSION = "actor"

VIEW_COLUMNS = ("name", "tconst", "category", "runtimeminutes", "averagerating")
LEADERBOARD_COLUMNS = ("name", "score", "number_of_titles_as_principal", "total_runtime_minutes")


def check_profession(profession: str = DEFAULT_PROFESSION) -> str:
    """The profession to rank, checked: only the exact texts ``actor`` and ``actress`` are accepted.

    Leaving the argument out means ``actor``; anything else, NULL included,
    raises ``ValueError`` before any data is read.
    """
    if not isinstance(profession, str) or profession not in ACTING_CATEGORIES:
        raise ValueError(f"invalid profession {profession!r}; choose 'actor' or 'actress'")
    return profession


def rated_titles(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Titles with a runtime paired with their ratings rows: tconst, runtimeminutes, averagerating.

    Inner equi-join on tconst, so NULL ids never match. When a day's keys pass
    their check this is one row per title; otherwise every pairing is kept.
    """
    t = titles.where(F.col("runtimeMinutes").isNotNull()).select(
        "tconst", F.col("runtimeMinutes").alias("runtimeminutes")
    )
    r = ratings.select("tconst", F.col("averageRating").alias("averagerating"))
    return t.join(r, "tconst", "inner")


def acting_pairs(credits: DataFrame, measure: str = "flag") -> DataFrame:
    """Acting credits reduced to one row per (tconst, nconst), with a column per acting category.

    ``flag`` gives ``_is_<category>`` (whether such a credit exists),
    ``count`` gives ``_n_<category>`` (how many credit rows). Repeated credit
    lines collapse map-side before any shuffle, and the rows come out
    partitioned by (tconst, nconst), as a join on that pair needs them.
    """
    acting = credits.where(F.col("category").isin(*ACTING_CATEGORIES))
    if measure == "flag":
        cols = [F.bool_or(F.col("category") == F.lit(c)).alias(f"_is_{c}") for c in ACTING_CATEGORIES]
    else:
        cols = [F.count(F.when(F.col("category") == F.lit(c), 1)).alias(f"_n_{c}") for c in ACTING_CATEGORIES]
    return acting.groupBy("tconst", "nconst").agg(*cols)


def flagged_categories() -> Column:
    """The acting categories flagged on an ``acting_pairs`` row, one per array element."""
    return F.array_compact(F.array(*[F.when(F.col(f"_is_{c}"), F.lit(c)) for c in ACTING_CATEGORIES]))


def listed_titles(people: DataFrame) -> DataFrame:
    """Distinct (nconst, name, tconst) of the people table: each person's listed titles under their name.

    Copies of a person's line collapse map-side, before the rows are
    shuffled to meet the credits.
    """
    return people.select("nconst", F.col("primaryName").alias("name"), "tconst").distinct()


def acting_credits(credits: DataFrame, people: DataFrame) -> DataFrame:
    """Distinct (name, tconst, category) of acting credits whose title the person lists.

    The join key is the pair (tconst, nconst), which spreads even a person
    holding a large share of all credits over many partitions. Both sides
    meet it with their repeats removed map-side: credits reduced to one row
    per pair (``acting_pairs``), people to distinct (nconst, name, tconst)
    rows (``listed_titles``), so copied lines never pile up in one join task.
    The categories come back from the flags after the join.
    """
    listed = listed_titles(people)
    return (
        listed.join(acting_pairs(credits), ["tconst", "nconst"], "inner")
        .select("name", "tconst", F.explode(flagged_categories()).alias("category"))
        .distinct()
    )


def credit_view(acting: DataFrame, rated: DataFrame) -> DataFrame:
    """The acting-credit view from its two sides."""
    return acting.join(rated, "tconst", "inner").select(*VIEW_COLUMNS)




def credit_details(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The acting-credit view from the four typed tables."""
    return credit_view(
        acting_credits(tables["credits"], tables["people"]),
        rated_titles(tables["titles"], tables["ratings"]),
    )


def stored_layout(view: DataFrame) -> DataFrame:
    """The view as it is stored: range-partitioned by category and name.

    Each file then holds a contiguous run of one category's names, so the
    Parquet statistics of a file let a reader of one profession skip the
    other's files entirely, and a ranking groups names that are already
    together. It costs one range shuffle per refresh, paid once for every
    later read.
    """
    return view.repartitionByRange(F.col("category"), F.col("name").asc_nulls_last(), F.col("tconst"))


def filter_profession(view: DataFrame, profession: str = DEFAULT_PROFESSION) -> DataFrame:
    """The view's rows of one acting profession; the value is checked before anything is read."""
    profession = check_profession(profession)
    return view.where(F.col("category") == F.lit(profession))


# -- rankings -----------------------------------------------------------------


def leaderboard_from_view(view: DataFrame, profession: str = DEFAULT_PROFESSION) -> DataFrame:
    """The served ranking, computed over a stored credit view.

    score is the unweighted mean of non-NULL ratings over the name's rows,
    number_of_titles_as_principal the distinct titles and
    total_runtime_minutes the runtime sum. Rows come in rank order.
    """
    rows = filter_profession(view, profession)
    return (
        rows.groupBy("name")
        .agg(
            mean_rating(F.col("averagerating")).alias("score"),
            F.count_distinct("tconst").alias("number_of_titles_as_principal"),
            F.sum("runtimeminutes").cast("bigint").alias("total_runtime_minutes"),
        )
        .orderBy(*score_order())
    )


def title_measures(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per title: the sums its rows of the view contribute to a ranking, without forming the view's pairs.

    The view pairs every title row that has a runtime with every rating row
    of the same title. Sums over those pairs follow from per-title sums of
    each side: a rating sum over the pairs is the ratings' sum times the
    number of title rows, and the runtime sum is the runtimes' sum times the
    number of rating rows. So each side is aggregated per title (repeated
    rows collapse map-side) and the two are joined one to one. When keys pass
    their checks both counts are 1.
    """
    t = (
        titles.where(F.col("runtimeMinutes").isNotNull() & F.col("tconst").isNotNull())
        .groupBy("tconst")
        .agg(F.count(F.lit(1)).alias("_title_rows"), F.sum("runtimeMinutes").alias("_runtime"))
    )
    r = (
        ratings.where(F.col("tconst").isNotNull())
        .groupBy("tconst")
        .agg(F.count(F.lit(1)).alias("_rating_rows"), *rating_partials(F.col("averageRating")))
    )
    n_titles, n_ratings = F.col("_title_rows"), F.col("_rating_rows")
    return t.join(r, "tconst", "inner").select(
        "tconst",
        *[(F.col(n) * n_titles).alias(n) for n in PARTIALS],
        (F.col("_runtime") * n_ratings).alias("runtime_sum"),
    )


def professional_scores(acting: DataFrame, measures: DataFrame) -> DataFrame:
    """Both professions' measures per name: category, name and the three measures.

    Equal to grouping the view by (category, name), but without a distinct
    count: acting rows are already distinct per (name, tconst, category), so
    counting them counts distinct titles, and each title's pairings are
    folded into one row of sums (``title_measures``) before the join.
    """
    joined = acting.join(measures, "tconst", "inner")
    return joined.groupBy("category", "name").agg(
        *merged_partials(),
        F.count(F.lit(1)).alias("number_of_titles_as_principal"),
        F.sum("runtime_sum").cast("bigint").alias("total_runtime_minutes"),
    ).select(
        "category", "name", mean_of_partials().alias("score"), "number_of_titles_as_principal", "total_runtime_minutes"
    )


def leaderboard(tables: Mapping[str, DataFrame], profession: str = DEFAULT_PROFESSION) -> DataFrame:
    """The served ranking of one profession from the four typed tables, in rank order."""
    profession = check_profession(profession)
    acting = acting_credits(
        tables["credits"].where(F.col("category") == F.lit(profession)), tables["people"]
    )
    measures = title_measures(tables["titles"], tables["ratings"])
    return (
        professional_scores(acting, measures)
        .select(*LEADERBOARD_COLUMNS)
        .orderBy(*score_order())
    )


def leaderboard_all_professions(tables: Mapping[str, DataFrame], scores: DataFrame | None = None) -> DataFrame:
    """Both rankings in one result, with each name's 1-based rank within its category."""
    if scores is None:
        scores = professional_scores(
            acting_credits(tables["credits"], tables["people"]),
            title_measures(tables["titles"], tables["ratings"]),
        )
    ranked = with_positions(scores, ["category"], score_order(), position="rank")
    return ranked.select("category", "rank", *LEADERBOARD_COLUMNS)
