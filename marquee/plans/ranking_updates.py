"""Stored rankings that are brought from one day to the next by what changed.

Beside the rankings, four things are kept: a digest of what each title
contributes to the credit view, the view's rows, and per name the sums behind its
figures. A new day's dumps are reduced to digests, and only titles whose digest
differs are joined again. A name's sums less its old rows of those titles, plus
the new ones, are its sums on the new day: nobody else's credits are read, and
the earlier day's dumps are not needed.

All tables are published together, so readers keep the old rankings until the new
ones are complete.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.ranking import PARTIALS, mean_of_partials, merged_partials, rating_partials
from marquee.plans import credits as C
from marquee.plans import daily, publications, publish
from marquee.session import kept
from marquee.sources import tables
from marquee.sources.dumps import Day, as_date, common_days, read_all_raw

DIGESTS_TABLE, ROWS_TABLE, SUMS_TABLE = "ranked_titles", "ranked_rows", "ranked_names"
NAME = ["category", "name"]
SUMS = [*PARTIALS, "titles", "runtime", "huge"]
# Whole parts of ratings from here on are too large to be added and taken away without rounding.
HUGE = 2.0**40


def title_digests(t: Mapping[str, DataFrame]) -> DataFrame:
    """``tconst`` and a ``digest`` of everything that decides the title's rows of the credit view.

    Rows are counted before they are hashed, so repeats collapse before the
    shuffle. Repeated titles and ratings repeat the view's rows and count;
    repeated credits and people do not.
    """
    nothing = F.lit(None).cast("string")
    runtimes = t["titles"].where("runtimeMinutes is not null")
    inputs = [
        (runtimes, F.col("runtimeMinutes"), nothing, True),
        (t["ratings"], F.col("averageRating"), nothing, True),
        (t["credits"].where(F.col("category").isin(*C.ACTING_CATEGORIES)), F.col("nconst"), F.col("category"), False),
        (t["people"], F.col("nconst"), F.col("primaryName"), False),
    ]
    parts = []
    for kind, (df, a, b, repeats) in enumerate(inputs):
        rows = df.where("tconst is not null").select("tconst", F.lit(kind).alias("kind"), a.cast("string").alias("a"), b.alias("b"))
        counted = rows.groupBy("tconst", "kind", "a", "b").agg(F.count(F.lit(1)).alias("n"))
        parts.append(counted if repeats else counted.withColumn("n", F.lit(1).cast("bigint")))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    # A null is told from an empty text, which hash alike.
    hashed = F.xxhash64("kind", "a", F.isnull("a"), "b", F.isnull("b"), "n")
    return rows.groupBy("tconst").agg(F.bit_xor(hashed).alias("digest"))


def name_sums(rows: DataFrame) -> DataFrame:
    """Rows of the credit view summed per category and name; sums of different titles can be added and taken away."""
    huge = F.count(F.when(F.abs("averagerating") >= HUGE, 1)).alias("huge")
    runtime = F.sum("runtimeminutes").alias("runtime")
    titles = rows.groupBy(*NAME, "tconst").agg(*rating_partials(F.col("averagerating")), runtime, huge)
    sums = titles.groupBy(*NAME).agg(
        *merged_partials(), F.count(F.lit(1)).alias("titles"), F.sum("runtime").alias("runtime"), F.sum("huge").alias("huge")
    )
    return sums.select(*NAME, *_typed_sums(lambda c: F.col(c)))


def _typed_sums(value) -> list:
    types = {"whole_sum": "double", "part_sum": "decimal(38,0)"}
    return [value(c).cast(types.get(c, "bigint")).alias(c) for c in SUMS]


def updated_sums(before: DataFrame, gone: DataFrame, fresh: DataFrame, rows: DataFrame) -> DataFrame:
    """The sums ``before`` less those of the rows ``gone``, plus those of the ``fresh`` rows; ``rows`` are all new ones."""
    taken = name_sums(gone).select(*NAME, *_typed_sums(lambda c: -F.col(c)))
    every = before.unionByName(taken).unionByName(name_sums(fresh))
    summed = every.groupBy(*NAME).agg(*_typed_sums(lambda c: F.sum(c)), F.max(F.abs("huge")).alias("rounded"))
    summed = kept(summed.where("titles > 0"), "sums")
    exact = summed.where("rounded = 0").select(*NAME, *SUMS)
    # Names with a huge rating are summed anew. They are few: a mean rating has one digit before the point, or two.
    again = summed.where("rounded > 0").select(F.col("category").alias("c"), F.col("name").alias("n"))
    if again.isEmpty():
        return exact
    same = (F.col("category") == F.col("c")) & F.col("name").eqNullSafe(F.col("n"))
    return exact.unionByName(name_sums(rows.join(again, same, "left_semi")))


def figures(sums: DataFrame) -> DataFrame:
    """Each name's measures in the ranking."""
    return sums.select(
        *NAME,
        mean_of_partials().alias("score"),
        F.col("titles").alias("number_of_titles_as_principal"),
        F.col("runtime").alias("total_runtime_minutes"),
    )


def _boards(sums: DataFrame) -> DataFrame:
    return C.leaderboard_all_professions({}, figures(sums)).repartitionByRange("category", "rank")


def _fixed(spark: SparkSession, table: str, namespace: str) -> DataFrame:
    """The version of a table that is published now, whatever is published later."""
    return spark.read.parquet(tables.published_location(spark, table, namespace))


def start_rankings(spark: SparkSession, root: str, day: Day, store: str | None, namespace: str) -> None:
    """Rank a day from its whole dumps, and publish the rankings with all that later updates need."""
    t = daily.typed_tables(spark, root, day)
    base, _ = publish.view_base(spark, root, day)

    def derived(written: dict[str, DataFrame]) -> dict[str, DataFrame]:
        sums = kept(name_sums(written[ROWS_TABLE]), "sums")
        return {SUMS_TABLE: sums, publish.LEADERBOARD_TABLE: _boards(sums)}

    frames = {DIGESTS_TABLE: title_digests(t), ROWS_TABLE: C.credit_details(t)}
    tables.publish_together(spark, frames, publish._store(spark, store), namespace, derived, base, as_date(day))


def update_rankings(
    spark: SparkSession, root: str, day: Day, store: str | None = None, namespace: str = tables.DEFAULT_NAMESPACE
) -> DataFrame:
    """Bring the stored rankings to another day, later or earlier; returns every name whose rows of the view changed.

    ``old_`` and ``new_`` columns are its figures before and after, NULL where it
    is not ranked. ``titles_gained``, ``titles_lost`` and ``titles_changed``
    count its titles that are new, gone, or there with another runtime, rating or
    number of rows. ``start_rankings`` must have stored a first day.
    """
    digests, rows, sums = (_fixed(spark, t, namespace) for t in (DIGESTS_TABLE, ROWS_TABLE, SUMS_TABLE))
    t = daily.typed_tables(spark, root, day)
    base, _ = publish.view_base(spark, root, day)
    new_digests = kept(title_digests(t), "digests")
    other = new_digests.withColumnRenamed("digest", "new_digest")
    changed = digests.join(other, "tconst", "full").where(~F.col("digest").eqNullSafe(F.col("new_digest")))
    changed = kept(changed.select("tconst"), "changed-titles")
    fresh = kept(C.credit_details({k: df.join(changed, "tconst", "left_semi") for k, df in t.items()}), "fresh-rows")
    gone = rows.join(changed, "tconst", "left_semi")
    unchanged = rows.join(changed, "tconst", "left_anti")

    def derived(written: dict[str, DataFrame]) -> dict[str, DataFrame]:
        new_sums = kept(updated_sums(sums, gone, fresh, written[ROWS_TABLE]), "sums")
        return {SUMS_TABLE: new_sums, publish.LEADERBOARD_TABLE: _boards(new_sums)}

    frames = {DIGESTS_TABLE: new_digests, ROWS_TABLE: unchanged.unionByName(fresh)}
    tables.publish_together(spark, frames, publish._store(spark, store), namespace, derived, base, as_date(day))
    return _moves(gone, fresh, sums, _fixed(spark, SUMS_TABLE, namespace))


def _moves(gone: DataFrame, fresh: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Names whose rows differ between ``gone`` and ``fresh``, with their figures on both days."""
    sides = gone.select("*", F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        fresh.select("*", F.lit(0).alias("old"), F.lit(1).alias("new"))
    )
    counted = sides.groupBy(*C.VIEW_COLUMNS).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    titles = counted.groupBy(*NAME, "tconst").agg(
        (F.sum("old") > 0).alias("had"), (F.sum("new") > 0).alias("has"), F.bool_or(F.col("old") != F.col("new")).alias("differs")
    )
    moves = titles.where("differs").groupBy(*NAME).agg(
        F.count_if(~F.col("had")).alias("titles_gained"),
        F.count_if(~F.col("has")).alias("titles_lost"),
        F.count_if(F.col("had") & F.col("has")).alias("titles_changed"),
    )
    short = ("score", "titles", "runtime")
    for when, sums in (("old", before), ("new", after)):
        known = figures(sums).toDF("c", "n", *[f"{when}_{c}" for c in short])
        same = (F.col("category") == F.col("c")) & F.col("name").eqNullSafe(F.col("n"))
        moves = moves.join(known, same, "left").drop("c", "n")
    both = [f"{when}_{c}" for c in short for when in ("old", "new")]
    return moves.select(*NAME, *both, "titles_gained", "titles_lost", "titles_changed")


def leaderboard_update(
    spark: SparkSession,
    root: str,
    day_a: Day = None,
    day_b: Day = None,
    store: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Rank day ``day_a`` in full, then bring the rankings to ``day_b``; returns the names that moved.

    The days default to the two latest on which all assets landed, and
    ``namespace`` to a new one.
    """
    if day_a is None or day_b is None:
        days = common_days(read_all_raw(spark, root))
        if len(days) < 2:
            raise ValueError("all assets must have landed on two days")
        day_a, day_b = day_a or days[-2], day_b or days[-1]
    namespace = namespace or publications.new_namespace()
    start_rankings(spark, root, day_a, store, namespace)
    return update_rankings(spark, root, day_b, store, namespace)
