"""Histories over all landed days: title versions, rankings, and versions of the stored credit view."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.assets import SNAPSHOT_DATE, TABLE_KEYS, TITLE_BASICS
from marquee.operators.cleaning import typed
from marquee.plans import credits as C
from marquee.plans import daily, publications, publish
from marquee.sources import tables
from marquee.sources.dumps import Day, as_date, common_days, complete_days, landing_base, read_all_raw, select_landing

TITLE_COLUMNS = [f.output for f in TITLE_BASICS.fields]


def _new_store(spark: SparkSession, name: str) -> str:
    """A new folder for a history, beside the catalog's own tables."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}-{uuid.uuid4().hex}"


# -- title versions ---------------------------------------------------------------

RUN_SCHEMA = ", ".join(f"{f.output} {f.kind}" for f in TITLE_BASICS.fields) + ", copies bigint, valid_from date, valid_to date"
# A history as it stands: its days, and the additions that hold its runs. The last of these holds the open ones.
STATE_SCHEMA = "days array<date>, additions array<string>"


def with_day(history: DataFrame | None, days: list[dt.date], titles: DataFrame, day: dt.date) -> DataFrame:
    """A title history over ``days`` with one more day, or with that day replaced.

    A row of the history says that a version of a title occurs ``copies`` times
    on every day from ``valid_from`` until before ``valid_to`` (NULL: to the
    latest day). Days may be added in any order: runs are cut around the new day
    and joined again where they touch and agree.
    """
    after = F.lit(min((d for d in days if d > day), default=None)).cast("date")
    runs = titles.groupBy(*TITLE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    runs = runs.withColumn("valid_from", F.lit(day)).withColumn("valid_to", after)
    if history is not None:
        open_until = F.coalesce("valid_to", F.lit(dt.date.max))
        before = history.where(F.col("valid_from") < F.lit(day))
        before = before.withColumn("valid_to", F.when(open_until > F.lit(day), F.lit(day)).otherwise(F.col("valid_to")))
        later = history.where(open_until > after).withColumn("valid_from", F.greatest("valid_from", after))
        runs = runs.unionByName(before).unionByName(later)
    order = Window.partitionBy(*TITLE_COLUMNS).orderBy("valid_from")
    continues = (F.lag("valid_to").over(order) == F.col("valid_from")) & (F.lag("copies").over(order) == F.col("copies"))
    runs = runs.withColumn("continues", F.coalesce(continues, F.lit(False)))
    runs = runs.withColumn("run", F.sum(F.when(F.col("continues"), 0).otherwise(1)).over(order))
    return runs.groupBy(*TITLE_COLUMNS, "copies", "run").agg(
        F.max_by("valid_to", "valid_from").alias("valid_to"), F.min("valid_from").alias("valid_from")
    ).select(*TITLE_COLUMNS, "copies", "valid_from", "valid_to")


def with_newest_day(open_runs: DataFrame, titles: DataFrame, day: dt.date) -> DataFrame:
    """The runs that a day after all others changes: those still open, and those that end with it.

    A version has one open run at most, so grouping pairs it with the new day's rows.
    """
    nothing = F.lit(None)
    today = titles.groupBy(*TITLE_COLUMNS).agg(F.count(F.lit(1)).alias("now"))
    today = today.select(*TITLE_COLUMNS, "now", nothing.cast("bigint").alias("was"), nothing.cast("date").alias("since"))
    known = open_runs.select(
        *TITLE_COLUMNS, nothing.cast("bigint").alias("now"), F.col("copies").alias("was"), F.col("valid_from").alias("since")
    )
    pairs = today.unionByName(known).groupBy(*TITLE_COLUMNS).agg(*[F.max(c).alias(c) for c in ("now", "was", "since")])
    goes_on = F.col("now").eqNullSafe(F.col("was"))
    today_, never = F.lit(day), nothing.cast("date")
    ended = F.struct(F.col("was").alias("copies"), F.col("since").alias("valid_from"), today_.alias("valid_to"))
    current = F.struct(
        F.col("now").alias("copies"), F.when(goes_on, F.col("since")).otherwise(today_).alias("valid_from"), never.alias("valid_to")
    )
    runs = F.array_compact(
        F.array(F.when(F.col("was").isNotNull() & ~goes_on, ended), F.when(F.col("now").isNotNull(), current))
    )
    return pairs.select(*TITLE_COLUMNS, F.inline(runs))


def _additions(spark: SparkSession, store: str, names: list[str]) -> DataFrame:
    """The runs written by the given additions; the others' folders are not read."""
    runs = spark.read.schema(f"{RUN_SCHEMA}, addition string, open boolean").parquet(f"{store.rstrip('/')}/runs")
    return runs.where(F.col("addition").isin(names))


def stored_runs(spark: SparkSession, store: str, history: str) -> DataFrame:
    """The whole title history stored in folder ``history`` of ``store``."""
    state = spark.read.schema(STATE_SCHEMA).parquet(history).first()
    runs = _additions(spark, store, state.additions)
    return runs.where(~F.col("open") | (F.col("addition") == state.additions[-1])).drop("addition", "open")


def add_title_day(spark: SparkSession, root: str, day: Day, base: str | None, store: str) -> str:
    """Store the history in folder ``base`` (None: an empty one) with a landed day added; returns the new folder.

    A day after all others reads and writes open runs only: those that ended
    stay where they are. A day before others, or one that is landed again,
    writes the whole history anew.
    """
    day, days, additions = as_date(day), [], []
    if base is not None:
        days, additions = spark.read.schema(STATE_SCHEMA).parquet(base).first()
    titles = daily.clean_titles(spark, root, day)
    if days and day > max(days):
        runs = with_newest_day(_additions(spark, store, additions[-1:]).where("open"), titles, day)
    else:
        runs = with_day(stored_runs(spark, store, base) if base else None, days, titles, day)
        additions = []
    folder = tables.new_version_folder(store, "title_history")
    addition = folder.split("/")[-1]
    runs = runs.withColumn("open", F.isnull("valid_to"))
    runs.write.partitionBy("open").parquet(f"{store.rstrip('/')}/runs/addition={addition}")
    state = spark.createDataFrame([(sorted({*days, day}), [*additions, addition])], STATE_SCHEMA)
    state.coalesce(1).write.parquet(folder)
    return folder


def titles_on(history: DataFrame, day: Day) -> DataFrame:
    """The typed title table of a day, restored from the history with all its repeated rows."""
    day = F.lit(as_date(day))
    valid = history.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))
    return valid.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*TITLE_COLUMNS)


def title_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Every version of every title over all landed days, stored day by day."""
    store, folder = store or _new_store(spark, "title-history"), None
    for day in common_days(read_all_raw(spark, root, (TITLE_BASICS,))):
        folder = add_title_day(spark, root, day, folder, store)
    if folder is None:
        return with_day(None, [], daily.clean_titles(spark, root), dt.date.min)
    return stored_runs(spark, store, folder)


# -- results kept by day ------------------------------------------------------------

KEPT_SCHEMA = f"{SNAPSHOT_DATE} date, base string"


def keep_by_day(
    spark: SparkSession, root: str, store: str, result: Callable[[dict[str, DataFrame]], DataFrame]
) -> tuple[list[dt.date], DataFrame | None]:
    """Every complete day's result from its typed tables, computed only where the day's landings are new.

    Returns the days, and their rows with ``snapshot_date`` (None without any
    day). A day's result is listed once all its rows are written, so a run that
    stops loses nothing, and an earlier result stays until then.
    """
    raws = read_all_raw(spark, root)
    days = complete_days(raws)
    bases = {day: landing_base(root, chosen) for day, chosen in days.items()}
    listed = f"{store.rstrip('/')}/_listed"
    try:
        known = {tuple(r) for r in spark.read.schema(KEPT_SCHEMA).parquet(listed).collect()}
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        known = set()
    for day, chosen in days.items():
        if (day, bases[day]) not in known:
            t = {TABLE_KEYS[a]: typed(select_landing(raws[a], landing), a) for a, landing in chosen.items()}
            result(t).write.mode("overwrite").parquet(f"{store.rstrip('/')}/{SNAPSHOT_DATE}={day}/base={bases[day]}")
            spark.createDataFrame([(day, bases[day])], KEPT_SCHEMA).coalesce(1).write.mode("append").parquet(listed)
    if not days:
        return [], None
    rows = spark.read.parquet(store).withColumn(SNAPSHOT_DATE, F.col(SNAPSHOT_DATE).cast("date"))
    return list(days), rows.where(F.col("base").isin(*bases.values())).drop("base")


# -- rankings ---------------------------------------------------------------------


def leaderboard_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Both rankings of every day on which all assets landed, with each name's move since the ranked day before.

    A rise is a positive ``rank_change``; it is NULL for a name that was not
    ranked on the day before. Names that dropped out have no row. With a
    ``store`` that is kept, only days whose landings changed are ranked.
    """
    days, ranked = keep_by_day(spark, root, store or _new_store(spark, "leaderboard-history"), C.leaderboard_all_professions)
    if ranked is None:
        ranked = daily.leaderboard_all_professions(spark, root).withColumn(SNAPSHOT_DATE, F.lit(None).cast("date"))
    previous = spark.createDataFrame(list(zip(days, [None, *days], strict=False)), f"{SNAPSHOT_DATE} date, day_before date")
    order = Window.partitionBy("category", "name").orderBy(SNAPSHOT_DATE)
    moved = ranked.join(previous, SNAPSHOT_DATE).withColumn(
        "previous_rank", F.when(F.lag(SNAPSHOT_DATE).over(order) == F.col("day_before"), F.lag("rank").over(order))
    )
    return moved.select(
        SNAPSHOT_DATE,
        "category",
        "rank",
        "name",
        "score",
        "number_of_titles_as_principal",
        "total_runtime_minutes",
        "previous_rank",
        (F.col("previous_rank") - F.col("rank")).alias("rank_change"),
    )


# -- titles over spans of days ----------------------------------------------------------

# Sketches are exact up to 2 to this power titles; beyond that they are within 2 % for 99 names in 100.
SKETCH_SIZE = 14


def title_sketches(t: Mapping[str, DataFrame]) -> DataFrame:
    """Per category and name of a day's credit view, a sketch of its distinct titles."""
    sketch = F.theta_sketch_agg("tconst", SKETCH_SIZE).alias("titles")
    return C.credit_details(t).groupBy("category", "name").agg(sketch)


def titles_over_days(
    spark: SparkSession, root: str, first: Day = None, last: Day = None, store: str | None = None
) -> DataFrame:
    """How many different titles each name has over a span of days, and on how many of the days it has any.

    ``first`` and ``last`` are both included and default to all days on which all
    assets landed. Spans are answered from one small stored sketch per day,
    category and name, which can be merged: the credits are read only for days
    whose landings are new to ``store``.
    """
    first, last = as_date(first), as_date(last)
    if first is not None and last is not None and last < first:
        raise ValueError(f"the span ends on {last}, before it begins on {first}")
    days, sketches = keep_by_day(spark, root, store or _new_store(spark, "titles-by-day"), title_sketches)
    if sketches is None:
        sketches = title_sketches(daily.typed_tables(spark, root)).withColumn(SNAPSHOT_DATE, F.lit(None).cast("date"))
    span = [d for d in days if (first is None or d >= first) and (last is None or d <= last)]
    merged = F.theta_sketch_estimate(F.theta_union_agg("titles", SKETCH_SIZE)).cast("bigint").alias("titles")
    rows = sketches.where(F.col(SNAPSHOT_DATE).isin(span) if span else F.lit(False))
    return rows.groupBy("category", "name").agg(F.count(F.lit(1)).alias("days"), merged)


# -- versions of the stored credit view -----------------------------------------------

VERSION_SCHEMA = "version bigint, snapshot_date date, rows bigint, published_at timestamp, current boolean"


def view_versions(spark: SparkSession, namespace: str = tables.DEFAULT_NAMESPACE) -> DataFrame:
    """Every version of the credit view ever published to a namespace, whichever job published it.

    ``current`` marks the version that readers see: the last that was not undone.
    """
    log = tables.publication_log(spark, namespace)
    undone = {s.publication for s in log if s.event == tables.UNDONE}
    versions = [s for s in log if s.event == tables.PUBLISHED and s.table == publish.VIEW_TABLE]
    seen = max((s.publication for s in versions if s.publication not in undone), default=None)
    rows = [(n, s.snapshot_date, s.rows, s.at, s.publication == seen) for n, s in enumerate(versions, 1)]
    return spark.createDataFrame(rows, VERSION_SCHEMA)


def credit_view_history(
    spark: SparkSession, root: str, store: str | None = None, namespace: str | None = None
) -> DataFrame:
    """Publish the credit view of every day on which all assets landed, in order; returns the record of all versions.

    ``namespace`` defaults to a new one, whose history starts empty.
    """
    namespace = namespace or publications.new_namespace()
    for day in common_days(read_all_raw(spark, root)):
        publish.view_refresh(spark, root, day, store, namespace)
    return view_versions(spark, namespace)
