"""Loading typed tables and the credit view into the catalog, and exporting results.

The daily load takes one day's dump of every asset, types it, checks keys
and id lengths, and only when every asset passes publishes the four typed
tables and then the acting-credit view. Publishing writes new versions and
switches the catalog to them (``marquee.sources.tables``), so a failed check
or an interrupted run leaves every published table as it was, and rerunning
a day gives the same tables.

Checks run before anything is written, over the id columns only (Parquet
column pruning keeps that pass narrow); the bad-key count is a grouped count
whose partial aggregation collapses a repeated key map-side.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from marquee.functions.typing import CLEAN_TYPERS
from marquee.assets import ASSETS, ID_LIMIT, NAME_BASICS, TABLE_KEYS, TITLE_BASICS, TITLE_PRINCIPALS, TITLE_RATINGS, Asset
from marquee.functions.records import leaderboard_record
from marquee.operators.cleaning import typed
from marquee.operators.ranking import score_order, with_positions
from marquee.plans import credits as C
from marquee.session import scratch_folder
from marquee.sources import jdbc, tables, tsv
from marquee.sources.dumps import (
    Day,
    Landing,
    as_date,
    landing_base,
    landings_in_force,
    latest_days,
    read_all_raw,
    read_day_dumps,
)

VIEW_TABLE = "credit_details"
LEADERBOARD_TABLE = "leaderboards"

REPORT_SCHEMA = StructType(
    [
        StructField("asset", StringType(), False),
        StructField("snapshot_date", DateType(), True),
        StructField("landed_at", TimestampNTZType(), True),
        StructField("rows_read", LongType(), False),
        StructField("rows_loaded", LongType(), False),
        StructField("bad_keys", LongType(), False),
        StructField("long_ids", LongType(), False),
        StructField("passed", BooleanType(), False),
        StructField("published", BooleanType(), False),
    ]
)

LOG = logging.getLogger(__name__)


def _store(spark: SparkSession, store: str | None) -> str:
    """The folder for table versions: by default beside the catalog's own tables, never a folder that gets cleaned up."""
    return store or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/versions"


def _any_long(asset: Asset, limit: int = ID_LIMIT) -> Column:
    out = F.lit(False)
    for c in asset.id_columns:
        out = out | F.coalesce(F.length(c) > limit, F.lit(False))
    return out


def _stacked(df: DataFrame, asset: Asset, **metrics: Column) -> DataFrame:
    """One aggregate row of named metrics, stacked into (asset, metric, value) rows."""
    row = df.agg(*[v.cast("bigint").alias(k) for k, v in metrics.items()])
    pairs = F.explode(
        F.array(*[F.struct(F.lit(k).alias("metric"), F.col(k).alias("value")) for k in metrics])
    ).alias("m")
    return row.select(pairs).select(F.lit(asset.name).alias("asset"), "m.metric", "m.value")


def load_checks(dumps: Mapping[Asset, DataFrame]) -> dict[str, dict[str, int]]:
    """Per asset: rows_read, rows_loaded, bad_keys and long_ids of its typed dump.

    bad_keys counts rows whose key is NULL (empty text and the missing marker
    type to NULL) plus rows sharing their key with another row; long_ids
    counts typed rows with any id over the length limit. All metrics of all
    assets are computed by one Spark job and only the handful of numbers are
    brought back.
    """
    parts = []
    for asset, dump in dumps.items():
        table = typed(dump, asset)
        if asset.key:
            # Rows are counted per key first, so a repeated key collapses map-side.
            per_key = table.groupBy(asset.key).agg(F.count(F.lit(1)).alias("n"))
            n = F.col("n")
            bad_keys = F.coalesce(F.sum(F.when(F.col(asset.key).isNull() | (n > 1), n)), F.lit(0))
            if set(asset.id_columns) <= {asset.key}:
                # The key is the only id, so the per-key counts give every metric in one scan.
                parts.append(
                    _stacked(
                        per_key,
                        asset,
                        rows_loaded=F.coalesce(F.sum(n), F.lit(0)),
                        long_ids=F.coalesce(F.sum(F.when(_any_long(asset), n)), F.lit(0)),
                        bad_keys=bad_keys,
                    )
                )
                continue
            parts.append(_stacked(per_key, asset, bad_keys=bad_keys))
        parts.append(
            _stacked(table, asset, rows_loaded=F.count(F.lit(1)), long_ids=F.count(F.when(_any_long(asset), 1)))
        )
        if asset.transform is not None:
            parts.append(_stacked(dump, asset, rows_read=F.count(F.lit(1))))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    out: dict[str, dict[str, int]] = {a.name: {"bad_keys": 0} for a in dumps}
    for r in union.collect():
        out[r["asset"]][r["metric"]] = r["value"]
    for asset in dumps:
        m = out[asset.name]
        m.setdefault("rows_read", m["rows_loaded"])
    return out


def _report(
    spark: SparkSession,
    chosen: Mapping[Asset, Landing | None],
    metrics: Mapping[str, Mapping[str, int]],
    published: bool | Mapping[str, bool],
) -> DataFrame:
    passed = _passed(chosen, metrics)
    rows = []
    for asset, landing in chosen.items():
        m = metrics[asset.name]
        pub = published if isinstance(published, bool) else published[asset.name]
        rows.append(
            (
                asset.name,
                landing.snapshot_date if landing else None,
                landing.landed_at if landing else None,
                m["rows_read"],
                m["rows_loaded"],
                m["bad_keys"],
                m["long_ids"],
                passed[asset.name],
                pub,
            )
        )
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def _passed(chosen: Mapping[Asset, Landing | None], metrics: Mapping[str, Mapping[str, int]]) -> dict[str, bool]:
    """Whether each asset may be loaded: it has a landing for the day, no bad keys and no over-long ids."""
    return {
        a.name: landing is not None and metrics[a.name]["bad_keys"] == 0 and metrics[a.name]["long_ids"] == 0
        for a, landing in chosen.items()
    }


# -- the daily load ----------------------------------------------------------------


def full_refresh(
    spark: SparkSession,
    root: str,
    day: Day = None,
    store: str | None = None,
    namespace: str = tables.DEFAULT_NAMESPACE,
) -> DataFrame:
    """Load one day of all four assets and refresh the credit view, all or nothing.

    Selects the latest landing of each asset for the day, types all four,
    checks keys and id lengths before writing anything, publishes the four
    typed tables and the credit view built from them only if every asset
    passes. All five versions are written before any table is switched. The
    day defaults to the latest on which any asset landed, so a late asset
    fails the load instead of loading an older day again. Returns one report
    row per asset. ``store`` is the folder holding table versions (default: a
    folder in the session's warehouse).
    """
    if day is None:
        landed = latest_days(read_all_raw(spark, root), 1).values()
        day = max((days[-1] for days in landed if days), default=None)
    dumps, chosen = read_day_dumps(spark, root, ASSETS, day)
    report, passed = check_day(spark, dumps, chosen)
    if passed:
        publish_day(spark, dumps, landing_base(root, chosen), store, namespace, as_date(day))
    return report


def check_day(
    spark: SparkSession, dumps: Mapping[Asset, DataFrame], chosen: Mapping[Asset, Landing | None]
) -> tuple[DataFrame, bool]:
    """The report of a day's load, and whether every asset passes so that the day may be published."""
    metrics = load_checks(dumps)
    passed = all(_passed(chosen, metrics).values())
    return _report(spark, chosen, metrics, passed), passed


def publish_day(
    spark: SparkSession,
    dumps: Mapping[Asset, DataFrame],
    base: str,
    store: str | None = None,
    namespace: str = tables.DEFAULT_NAMESPACE,
    day: dt.date | None = None,
) -> None:
    """Publish the typed tables of a day's dumps and their credit view together; ``base`` names the landings."""

    def view(written: dict[str, DataFrame]) -> dict[str, DataFrame]:
        return {VIEW_TABLE: C.stored_layout(C.credit_details({k: written[a.table] for a, k in TABLE_KEYS.items()}))}

    typed_dumps = {a.table: typed(dumps[a], a) for a in ASSETS}
    tables.publish_together(spark, typed_dumps, _store(spark, store), namespace, view, base, day)


def asset_job(
    spark: SparkSession,
    root: str,
    assets: Iterable[Asset] = ASSETS,
    day: Day = None,
    store: str | None = None,
    namespace: str = tables.DEFAULT_NAMESPACE,
) -> DataFrame:
    """Extract, type, transform, check and load each declared asset on its own.

    Any dataset declared as an ``Asset`` (fields with their kinds, key, id
    columns, table name and optional transform) runs through the same steps;
    an asset is published when its own checks pass, independently of the
    others. Returns one report row per asset.
    """
    assets = tuple(assets)
    dumps, chosen = read_day_dumps(spark, root, assets, day)
    metrics = load_checks(dumps)
    passed = _passed(chosen, metrics)
    store = _store(spark, store) if any(passed.values()) else store
    for asset in assets:
        if passed[asset.name]:
            day = chosen[asset].snapshot_date
            tables.publish(spark, typed(dumps[asset], asset), store, asset.table, namespace, day=day)
    return _report(spark, chosen, metrics, passed)


# -- catalog tables and the stored view ------------------------------------------------


def table_overwrite(
    spark: SparkSession,
    root: str,
    days=None,
    store: str | None = None,
    namespace: str = tables.DEFAULT_NAMESPACE,
) -> DataFrame:
    """Write the typed titles of each given day in turn to the same catalog table; returns the table.

    Each write replaces the whole table. ``days`` defaults to the title
    asset's two latest landed days, oldest first.
    """
    raw = read_all_raw(spark, root, (TITLE_BASICS,))
    days = list(days) if days is not None else latest_days(raw, 2)[TITLE_BASICS]
    store = _store(spark, store)
    for d in days:
        dumps, _ = read_day_dumps(spark, root, (TITLE_BASICS,), d)
        tables.publish(spark, typed(dumps[TITLE_BASICS], TITLE_BASICS), store, TITLE_BASICS.table, namespace, day=as_date(d))
    return tables.read_published(spark, TITLE_BASICS.table, namespace)


def view_base(spark: SparkSession, root: str, day: Day = None) -> tuple[str, Day]:
    """What the credit view of a day is built from, and the day itself (default: the latest common one)."""
    chosen = landings_in_force(read_all_raw(spark, root), day)
    return landing_base(root, chosen), next((c.snapshot_date for c in chosen.values() if c), day)


def view_refresh(
    spark: SparkSession,
    root: str,
    day: Day = None,
    store: str | None = None,
    namespace: str = tables.DEFAULT_NAMESPACE,
) -> DataFrame:
    """Recompute the credit view for a day and publish it as a new version; returns the published view."""
    dumps, chosen = read_day_dumps(spark, root, ASSETS, day)
    day = next((c.snapshot_date for c in chosen.values() if c), as_date(day))
    view = C.stored_layout(C.credit_details({TABLE_KEYS[a]: typed(dump, a) for a, dump in dumps.items()}))
    tables.publish(spark, view, _store(spark, store), VIEW_TABLE, namespace, landing_base(root, chosen), day)
    return tables.read_published(spark, VIEW_TABLE, namespace)


def table_scan(
    spark: SparkSession,
    root: str,
    day: Day = None,
    store: str | None = None,
    namespace: str = tables.DEFAULT_NAMESPACE,
) -> DataFrame:
    """The stored credit view as read from the catalog, after publishing the day's view."""
    view_refresh(spark, root, day, store, namespace)
    return tables.read_published(spark, VIEW_TABLE, namespace)


# -- files and exports --------------------------------------------------------------


def tsv_scan(
    spark: SparkSession, root: str, day: Day = None, folder: str | None = None, files: int | None = None
) -> DataFrame:
    """Write a day's title dump as gzip TSV under its label and date, then read it back typed.

    The read binds fields by position to the fixed layout, never by header
    name, and flags lines with fewer fields than the layout as ``ragged``.
    ``files`` sets the number of gzip files written (default one per task).
    """
    dumps, chosen = read_day_dumps(spark, root, (TITLE_BASICS,), day)
    landing = chosen[TITLE_BASICS]
    folder = folder or scratch_folder(spark, "dumps")
    dump = dumps[TITLE_BASICS]
    if files:
        dump = dump.coalesce(files)
    path = tsv.dump_folder(folder, TITLE_BASICS, landing.snapshot_date if landing else "none")
    tsv.write_dump(dump, path, TITLE_BASICS)
    lines = tsv.read_dump(spark, path, TITLE_BASICS)
    cols = [CLEAN_TYPERS[f.kind](F.col(f.name)).alias(f.output) for f in TITLE_BASICS.fields]
    return lines.select(*cols, "ragged")


def leaderboard_export(
    spark: SparkSession,
    root: str,
    day: Day = None,
    store: str | None = None,
    namespace: str = tables.DEFAULT_NAMESPACE,
    jdbc_url: str | None = None,
    jdbc_table: str | None = None,
    jdbc_properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write both rankings to a Parquet table and, given a JDBC URL, to a database table.

    The Parquet result is published as a new version of the catalog table
    ``leaderboards``; the database table keeps its definition and has its
    rows replaced. Returns the rows read back from the Parquet table.
    """
    from marquee.plans import daily

    board = daily.leaderboard_all_professions(spark, root, day)
    tables.publish(spark, board, _store(spark, store), LEADERBOARD_TABLE, namespace)
    stored = tables.read_published(spark, LEADERBOARD_TABLE, namespace)
    if jdbc_url:
        jdbc.replace_rows(stored, jdbc_url, jdbc_table or LEADERBOARD_TABLE, jdbc_properties)
    return stored


def jdbc_overwrite(
    spark: SparkSession,
    root: str,
    url: str,
    table: str = TITLE_RATINGS.table,
    day: Day = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replace the rows of an existing database table with the day's typed ratings; returns the rows read back."""
    dumps, _ = read_day_dumps(spark, root, (TITLE_RATINGS,), day)
    jdbc.replace_rows(typed(dumps[TITLE_RATINGS], TITLE_RATINGS), url, table, properties)
    return jdbc.read_rows(spark, url, table, properties)


# -- loading one asset ---------------------------------------------------------------


def load_asset(
    spark: SparkSession,
    root: str,
    asset: Asset,
    day: Day = None,
    store: str | None = None,
    namespace: str = tables.DEFAULT_NAMESPACE,
    strict: bool = False,
) -> DataFrame:
    """Type one asset's dump for a day and publish its table, unless its checks fail.

    The key and id-length checks run before anything is written. When they
    pass, the typed rows are published as a new version of the asset's table
    and returned as read back from it; when they fail, nothing is written, the
    refusal is logged and the typed rows are returned unpublished. With
    ``strict`` a refused load raises instead, for scheduled loads.
    """
    dumps, chosen = read_day_dumps(spark, root, (asset,), day)
    metrics = load_checks(dumps)
    table = typed(dumps[asset], asset)
    if not _passed(chosen, metrics)[asset.name]:
        refusal = f"{asset.name} was not loaded: {metrics[asset.name]}"
        if strict:
            raise ValueError(refusal)
        LOG.warning(refusal)
        return table
    tables.publish(spark, table, _store(spark, store), asset.table, namespace, day=chosen[asset].snapshot_date)
    return tables.read_published(spark, asset.table, namespace)


def load_titles(
    spark: SparkSession, root: str, day: Day = None, store: str | None = None, namespace: str = tables.DEFAULT_NAMESPACE
) -> DataFrame:
    """Type and publish one day's title dump (refused on a NULL, empty, repeated or over-long tconst)."""
    return load_asset(spark, root, TITLE_BASICS, day, store, namespace)


def load_ratings(
    spark: SparkSession, root: str, day: Day = None, store: str | None = None, namespace: str = tables.DEFAULT_NAMESPACE
) -> DataFrame:
    """Type and publish one day's rating dump (refused on a NULL, empty, repeated or over-long tconst)."""
    return load_asset(spark, root, TITLE_RATINGS, day, store, namespace)


def load_credits(
    spark: SparkSession, root: str, day: Day = None, store: str | None = None, namespace: str = tables.DEFAULT_NAMESPACE
) -> DataFrame:
    """Type and publish one day's credit dump (refused on an over-long id)."""
    return load_asset(spark, root, TITLE_PRINCIPALS, day, store, namespace)


def load_people(
    spark: SparkSession, root: str, day: Day = None, store: str | None = None, namespace: str = tables.DEFAULT_NAMESPACE
) -> DataFrame:
    """Type and publish one day's people dump, one row per listed title (refused on an over-long id or element)."""
    return load_asset(spark, root, NAME_BASICS, day, store, namespace)


# -- reports that are kept ------------------------------------------------------------

QUARANTINE_TABLE = "quarantine"


def quarantine_ragged(
    spark: SparkSession, root: str, day: Day = None, store: str | None = None, namespace: str = tables.DEFAULT_NAMESPACE
) -> DataFrame:
    """Set aside the day's lines that ended early in a quarantine table; returns the table.

    The lines are still loaded, NULL-padded, by the typed tables.
    """
    from marquee.plans import daily

    flagged = daily.quarantine_ragged(spark, root, day)
    tables.publish(spark, flagged, _store(spark, store), QUARANTINE_TABLE, namespace)
    return tables.read_published(spark, QUARANTINE_TABLE, namespace)


def leaderboard_json(
    spark: SparkSession, root: str, profession: str = "actor", day: Day = None, folder: str | None = None
) -> DataFrame:
    """Write a full ranking as JSON Lines in rank order and return (position, record)."""
    from marquee.plans import daily

    return _written_in_order(daily.leaderboard_json(spark, root, profession, day), folder)


def _written_in_order(records: DataFrame, folder: str | None) -> DataFrame:
    """Write records as JSON Lines, ordered by position so that the part files, read in name order, list them all."""
    folder = folder or scratch_folder(records.sparkSession, "leaderboard-json")
    records.orderBy("position").select("record").write.mode("errorifexists").text(folder)
    return records


def served_leaderboard(
    spark: SparkSession,
    root: str,
    profession: str = "actor",
    day: Day = None,
    store: str | None = None,
    namespace: str = tables.DEFAULT_NAMESPACE,
) -> DataFrame:
    """Rank one profession from the stored credit view, as the serving path reads it.

    Grouping reads only the stored view's rows of that category, and the dumps
    are not looked at: keeping the view fresh is left to the daily load. It is
    built here only if none is published from ``root``, or none of the ``day``
    asked for.
    """
    C.check_profession(profession)
    published = tables.published_day(spark, VIEW_TABLE, root, namespace)
    if published is None or as_date(day) not in (None, published):
        view_refresh(spark, root, day, store, namespace)
    return C.leaderboard_from_view(tables.read_published(spark, VIEW_TABLE, namespace), profession)


def served_json(
    spark: SparkSession,
    root: str,
    profession: str = "actor",
    day: Day = None,
    folder: str | None = None,
    store: str | None = None,
    namespace: str = tables.DEFAULT_NAMESPACE,
) -> DataFrame:
    """Write the ranking of ``served_leaderboard`` as JSON Lines in rank order and return (position, record)."""
    board = served_leaderboard(spark, root, profession, day, store, namespace)
    ranked = with_positions(board, [], score_order(), position="position")
    return _written_in_order(ranked.select("position", leaderboard_record().alias("record")), folder)


# -- rankings by page -------------------------------------------------------------------


def stored_ranking(
    spark: SparkSession,
    root: str,
    day: Day = None,
    store: str | None = None,
    namespace: str = tables.DEFAULT_NAMESPACE,
) -> DataFrame:
    """Both rankings of a day, read from one fixed version of the stored ranking.

    The ranking is computed only if the published one does not hold the day's
    landings. Later publications do not change what the returned rows read.
    """
    from marquee.plans import daily

    base, day = view_base(spark, root, day)
    if not tables.is_built_from(spark, LEADERBOARD_TABLE, base, namespace):
        board = daily.leaderboard_all_professions(spark, root, day).repartitionByRange("category", "rank")
        tables.publish(spark, board, _store(spark, store), LEADERBOARD_TABLE, namespace, base, as_date(day))
    return spark.read.parquet(tables.published_location(spark, LEADERBOARD_TABLE, namespace))


def ranking_page(ranking: DataFrame, first: int, last: int, profession: str = "actor") -> DataFrame:
    """The rows of one profession from position ``first`` to ``last``, both included, in rank order.

    Positions past the end give no rows. The stored ranking is laid out by
    rank, so only the files holding the page are read.
    """
    profession = C.check_profession(profession)
    if first < 1 or last < first:
        raise ValueError(f"invalid positions {first} to {last}")
    page = ranking.where((F.col("category") == profession) & F.col("rank").between(first, last))
    return page.select("rank", *C.LEADERBOARD_COLUMNS).orderBy("rank")


def leaderboard_page(
    spark: SparkSession,
    root: str,
    profession: str = "actor",
    page_size: int = 100,
    day: Day = None,
    store: str | None = None,
    namespace: str = tables.DEFAULT_NAMESPACE,
) -> DataFrame:
    """One profession's whole ranking with the page (from 1) on which each row is served."""
    profession = C.check_profession(profession)
    if page_size < 1:
        raise ValueError(f"invalid page size {page_size}")
    rows = stored_ranking(spark, root, day, store, namespace).where(F.col("category") == profession)
    page = F.ceil(F.col("rank") / page_size).cast("bigint").alias("page")
    return rows.select(page, "rank", *C.LEADERBOARD_COLUMNS)
