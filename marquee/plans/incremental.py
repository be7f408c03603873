"""Bringing the stored credit view from one day to the next by merging changes.

Every row of the view (name, tconst, category, runtime, rating) is decided by
inputs that share its title id: the title's runtime rows, its rating rows,
its acting credits and the people rows listing it. So the view only changes
for titles whose inputs changed between the two days. The merge

1. finds those titles: for each input, the rows the view depends on are
   compared between the days by grouping (no row pairs are formed), and a
   title is changed when its rows differ;
2. gives titles whose only change is the value of their single rating row
   the new rating on their stored rows;
3. recomputes the view for the other changed titles only, from the new
   day's inputs narrowed to those titles;
4. keeps every stored row of an unchanged title.

The merged view is published as a new version of the catalog table, so
readers keep the previous version until the merge is complete, and a failed
merge leaves it in place. With a table format that supports row-level
``MERGE INTO``, the same change set could be applied without rewriting the
unchanged files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans import credits as C
from marquee.plans import daily
from marquee.plans.publish import VIEW_TABLE, _store, view_base, view_refresh
from marquee.session import scratch_folder
from marquee.sources import tables
from marquee.sources.dumps import Day, as_date, latest_days, read_all_raw
from marquee.assets import TITLE_BASICS


def _view_inputs(t: Mapping[str, DataFrame]) -> dict[str, tuple[DataFrame, bool]]:
    """The columns of each input the view depends on, and whether repeats matter.

    Titles and ratings pair row by row (a repeated title row gives a repeated
    view row), so they compare as multisets; credits and people only decide
    which (name, title, category) exist, so they compare as sets.
    """
    return {
        "titles": (
            t["titles"].where(F.col("runtimeMinutes").isNotNull()).select("tconst", F.col("runtimeMinutes").alias("v1"),
                                                                          F.lit(None).cast("string").alias("v2")),
            True,
        ),
        "ratings": (
            t["ratings"].select("tconst", F.col("averageRating").alias("v1"), F.lit(None).cast("string").alias("v2")),
            True,
        ),
        "credits": (
            t["credits"].where(F.col("category").isin(*C.ACTING_CATEGORIES))
            .select("tconst", F.col("nconst").alias("v1"), F.col("category").alias("v2")),
            False,
        ),
        "people": (t["people"].select("tconst", F.col("nconst").alias("v1"), F.col("primaryName").alias("v2")), False),
    }


def changed_titles(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """Title ids whose view inputs differ between two days' typed tables: tconst, structural.

    Each input is reduced to (tconst, v1, v2) rows tagged with their side and
    counted per distinct row, so repeated rows collapse map-side before the
    shuffle. ``structural`` is false for a title whose only change is the
    value of its single rating row (one on each day): its view rows keep
    their names, categories and runtimes and only take the new rating. A NULL
    title id never joins, so it cannot change the view.
    """
    a_inputs, b_inputs = _view_inputs(before), _view_inputs(after)
    parts = []
    for name, (a, multiset) in a_inputs.items():
        b = b_inputs[name][0]
        tagged = a.select("*", F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
            b.select("*", F.lit(0).alias("_a"), F.lit(1).alias("_b"))
        )
        counts = (
            tagged.where(F.col("tconst").isNotNull())
            .groupBy("tconst", "v1", "v2")
            .agg(F.sum("_a").alias("_na"), F.sum("_b").alias("_nb"))
        )
        if name == "ratings":
            per_title = counts.groupBy("tconst").agg(
                F.bool_or(F.col("_na") != F.col("_nb")).alias("_changed"),
                ((F.sum("_na") == 1) & (F.sum("_nb") == 1)).alias("_single"),
            )
            parts.append(per_title.where("_changed").select("tconst", (~F.col("_single")).alias("structural")))
            continue
        differs = (F.col("_na") != F.col("_nb")) if multiset else ((F.col("_na") > 0) != (F.col("_nb") > 0))
        parts.append(counts.where(differs).select("tconst", F.lit(True).alias("structural")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("tconst").agg(F.bool_or("structural").alias("structural"))


def _narrow(t: Mapping[str, DataFrame], keys: DataFrame) -> dict[str, DataFrame]:
    """The typed tables restricted to the given title ids (semi-joins)."""
    return {k: df.join(keys, "tconst", "left_semi") for k, df in t.items()}


def merged_view(stored: DataFrame, before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """The stored view of the earlier day brought to the later day.

    Unchanged titles keep their stored rows; titles whose only change is
    their rating keep their stored rows with the new rating; every other
    changed title is recomputed from the later day's inputs.
    """
    # Several branches below read the changed titles: they are found once.
    folder = scratch_folder(stored.sparkSession, "changed-titles")
    changed_titles(before, after).write.parquet(folder)
    keys = stored.sparkSession.read.parquet(folder)
    structural = keys.where("structural").select("tconst")
    rating_only = keys.where(~F.col("structural")).select("tconst")
    recomputed = C.credit_details(_narrow(after, structural))
    new_ratings = (
        after["ratings"]
        .join(rating_only, "tconst", "left_semi")
        .select("tconst", F.col("averageRating").alias("averagerating"))
    )
    rerated = stored.join(rating_only, "tconst", "left_semi").drop("averagerating").join(new_ratings, "tconst", "inner")
    kept = stored.join(keys.select("tconst"), "tconst", "left_anti")
    return (
        kept.select(*C.VIEW_COLUMNS)
        .unionByName(rerated.select(*C.VIEW_COLUMNS))
        .unionByName(recomputed.select(*C.VIEW_COLUMNS))
    )


def merge_credit_view(
    spark: SparkSession,
    root: str,
    day_a: Day,
    day_b: Day,
    store: str,
    namespace: str = tables.DEFAULT_NAMESPACE,
) -> DataFrame:
    """Merge the published credit view of day ``day_a`` forward to day ``day_b``.

    Raises ValueError if the published view was not built from the landings now
    in force for ``day_a``: merging changes into another view would lose rows.
    """
    if not tables.is_built_from(spark, VIEW_TABLE, view_base(spark, root, day_a)[0], namespace):
        raise ValueError(f"the stored credit view does not hold the landings of {day_a}; refresh it first")
    base = view_base(spark, root, day_b)[0]
    stored = tables.read_published(spark, VIEW_TABLE, namespace)
    before = daily.typed_tables(spark, root, day_a)
    after = daily.typed_tables(spark, root, day_b)
    merged = C.stored_layout(merged_view(stored, before, after))
    tables.publish(spark, merged, store, VIEW_TABLE, namespace, base, as_date(day_b))
    return tables.read_published(spark, VIEW_TABLE, namespace)


def credit_details_incremental(
    spark: SparkSession,
    root: str,
    day_a: Day = None,
    day_b: Day = None,
    store: str | None = None,
    namespace: str = tables.DEFAULT_NAMESPACE,
) -> DataFrame:
    """Publish the view of day ``day_a``, then merge it forward to ``day_b``; returns the stored view.

    The days default to the two latest landed days of the title asset.
    """
    if day_a is None or day_b is None:
        days = latest_days(read_all_raw(spark, root, (TITLE_BASICS,)), 2)[TITLE_BASICS]
        day_a, day_b = day_a or days[0], day_b or days[-1]
    store = _store(spark, store)
    view_refresh(spark, root, day_a, store, namespace)
    return merge_credit_view(spark, root, day_a, day_b, store, namespace)
