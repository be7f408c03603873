"""Landing dumps under their asset label and day, and auditing landings.

The landing store keeps one Parquet folder per asset label, partitioned by
``snapshot_date``; each day's partition holds the lines of the landing in
force for that day, every raw field kept as text and ``landed_at`` kept as a
column. Landing a day again overwrites that day's partition only (dynamic
partition overwrite), so older days stay. A landing older than the one
already stored for its day is not landed, so landing days in any order leaves
the newest landing of each day in place.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from marquee.assets import ASSETS, LANDED_AT, SNAPSHOT_DATE, TITLE_RATINGS, Asset
from marquee.functions.records import asset_label, date_label, dump_path
from marquee.session import ROWS_PER_FILE, scratch_folder
from marquee.sources.dumps import (
    MANIFEST_SCHEMA,
    Day,
    landing_manifest,
    manifest_folder,
    read_all_raw,
    read_day_dumps,
    read_manifest,
)


def landing_counts(raws: Mapping[Asset, DataFrame]) -> DataFrame:
    """Every landing of every asset and day with its line count: asset, snapshot_date, landed_at, rows."""
    parts = [
        raw.groupBy(SNAPSHOT_DATE, LANDED_AT)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(a.name).alias("asset"), SNAPSHOT_DATE, LANDED_AT, "rows")
        for a, raw in raws.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_landings(raws: Mapping[Asset, DataFrame]) -> DataFrame:
    """Every landing with its line count, whether it is in force, and how it compares to the one in force.

    The window runs over the landing counts, one row per landing, not over
    the dump lines.
    """
    counts = landing_counts(raws)
    day = Window.partitionBy("asset", SNAPSHOT_DATE)
    latest = F.max(LANDED_AT).over(day)
    current_rows = F.max(F.when(F.col(LANDED_AT) == latest, F.col("rows"))).over(day)
    return counts.select(
        "asset",
        SNAPSHOT_DATE,
        LANDED_AT,
        F.col("rows").cast("bigint").alias("rows"),
        (F.col(LANDED_AT) == latest).alias("current"),
        F.when(F.col(LANDED_AT) != latest, F.col("rows") - current_rows).cast("bigint").alias("superseded_rows"),
    )


def shared_ids(raws: Mapping[Asset, DataFrame]) -> DataFrame:
    """How many different ids each two landings of an asset share: ``asset``, ``a``, ``b`` and ``ids``.

    ``a`` and ``b`` are (landed_at, snapshot_date), ``a`` not after ``b``; where
    they are the same, ``ids`` counts the landing's own. Ids found in the same
    landings are counted together first, so pairs are formed of few rows.
    """
    landing = F.struct(LANDED_AT, SNAPSHOT_DATE).alias("landing")
    parts = [raw.select(F.lit(a.name).alias("asset"), F.col(a.raw_columns[0]).alias("id"), landing) for a, raw in raws.items()]
    ids = parts[0]
    for part in parts[1:]:
        ids = ids.unionByName(part)
    held = ids.where("id is not null").groupBy("asset", "id").agg(F.sort_array(F.collect_set("landing")).alias("landings"))
    alike = held.groupBy("asset", "landings").agg(F.count(F.lit(1)).alias("ids"))
    first = alike.select("asset", "landings", "ids", F.posexplode("landings").alias("at", "a"))
    both = first.select("asset", "a", "ids", F.explode(F.expr("slice(landings, at + 1, size(landings))")).alias("b"))
    return both.groupBy("asset", "a", "b").agg(F.sum("ids").alias("ids"))


def label_days(raws: Mapping[Asset, DataFrame]) -> DataFrame:
    """Storage labels of every asset and day present: asset, snapshot_date, asset_label, date_label, path."""
    days = landing_manifest(raws).select("asset", SNAPSHOT_DATE)
    return days.select(
        "asset",
        SNAPSHOT_DATE,
        asset_label(F.col("asset")).alias("asset_label"),
        date_label(F.col(SNAPSHOT_DATE)).alias("date_label"),
        dump_path(F.col("asset"), F.col(SNAPSHOT_DATE)).alias("path"),
    )


def store_folder(store: str, asset: Asset) -> str:
    return f"{store.rstrip('/')}/{asset.label}"


def _read_or_none(spark: SparkSession, reader) -> DataFrame | None:
    try:
        return reader(spark)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_store(spark: SparkSession, store: str, asset: Asset) -> DataFrame | None:
    """An asset's landed lines from the store, or None when nothing was landed yet."""
    return _read_or_none(spark, lambda s: s.read.parquet(store_folder(store, asset)))


def stored_landings(spark: SparkSession, store: str, asset: Asset) -> dict[dt.date, dt.datetime]:
    """The landing in force for each day already in the store, from the manifest (one row per day)."""
    manifest = read_manifest(spark, store, asset)
    if manifest is None:
        return {}
    return {r[SNAPSHOT_DATE]: r[LANDED_AT] for r in manifest.collect()}


def land(spark: SparkSession, raw: DataFrame, store: str, asset: Asset) -> list[tuple[dt.date, dt.datetime]]:
    """Land an asset's landings into the store; returns the (day, landed_at) pairs written.

    Of the landings in ``raw`` only the latest per day is written, and only
    when it is not older than the day's landing already stored; that is the
    state landing each one in ``landed_at`` order leaves behind. The lines of
    a day replace that day's partition only; then the day's manifest row is
    replaced. Rerunning the same landing rewrites the same lines, and a run
    stopped between the two writes is repaired by the next one, because the
    manifest still names the older landing.

    The landings are counted first (two columns read, one row per landing
    brought back), so the store never has to be scanned to know what it holds.
    """
    counts = (
        raw.groupBy(SNAPSHOT_DATE, LANDED_AT).agg(F.count(F.lit(1)).alias("rows")).collect()
    )
    latest: dict[dt.date, tuple[dt.datetime, int]] = {}
    for r in counts:
        d, t = r[SNAPSHOT_DATE], r[LANDED_AT]
        if d not in latest or t > latest[d][0]:
            latest[d] = (t, r["rows"])
    stored = stored_landings(spark, store, asset)
    chosen = {d: v for d, v in latest.items() if d not in stored or v[0] >= stored[d]}
    if not chosen:
        return []
    # One row per chosen day: bounded by the landing history, so broadcasting it is safe.
    wanted = spark.createDataFrame(
        [(d, t) for d, (t, _) in sorted(chosen.items())], f"{SNAPSHOT_DATE} date, {LANDED_AT} timestamp_ntz"
    )
    lines = raw.join(F.broadcast(wanted), [SNAPSHOT_DATE, LANDED_AT], "left_semi")
    (
        lines.select(*asset.raw_columns, LANDED_AT, SNAPSHOT_DATE)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .partitionBy(SNAPSHOT_DATE)
        .parquet(store_folder(store, asset))
    )
    (
        spark.createDataFrame([(t, n, d) for d, (t, n) in sorted(chosen.items())], MANIFEST_SCHEMA)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SNAPSHOT_DATE)
        .parquet(manifest_folder(store, asset))
    )
    return sorted((d, t) for d, (t, _) in chosen.items())


def store_summary(spark: SparkSession, store: str, assets=ASSETS) -> DataFrame:
    """The store's content per asset label and day: asset_label, snapshot_date, landed_at, rows (from the manifests)."""
    parts = []
    for a in assets:
        manifest = read_manifest(spark, store, a)
        if manifest is None:
            continue
        parts.append(manifest.select(F.lit(a.label).alias("asset_label"), SNAPSHOT_DATE, LANDED_AT, "rows"))
    if not parts:
        return spark.createDataFrame([], f"asset_label string, {SNAPSHOT_DATE} date, {LANDED_AT} timestamp_ntz, rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def land_dump_file(
    spark: SparkSession,
    path: str,
    asset: Asset,
    day: Day,
    landed_at: dt.datetime | str,
    store: str,
    partitions: int | None = None,
) -> list[tuple[dt.date, dt.datetime]]:
    """Land a gzip tab-separated dump (a file or a folder of files) as the given day's landing.

    The day and landing time are arguments, never the wall clock, and an
    unreadable path fails. ``partitions`` spreads a single large gzip file
    over that many tasks right after it is read.
    """
    from marquee.sources import tsv
    from marquee.sources.dumps import as_date

    lines = tsv.read_dump(spark, path, asset, partitions).select(
        *asset.raw_columns,
        F.lit(as_date(day)).alias(SNAPSHOT_DATE),
        F.lit(landed_at.isoformat(sep=" ") if isinstance(landed_at, dt.datetime) else str(landed_at))
        .cast("timestamp_ntz")
        .alias(LANDED_AT),
    )
    return land(spark, lines, store, asset)


# -- jobs over a folder of landed raw tables ----------------------------------------


def snapshot_land(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Land every asset's dumps from the raw tables under ``root`` into ``store``; returns the store summary.

    ``store`` defaults to a new folder under the session's checkpoint folder.
    """
    store = store or scratch_folder(spark, "landing-store")
    for asset, raw in read_all_raw(spark, root).items():
        land(spark, raw, store, asset)
    return store_summary(spark, store)


def snapshot_read(spark: SparkSession, root: str, day: Day = None, asset: Asset = TITLE_RATINGS) -> DataFrame:
    """Exactly one day's dump of one asset (ratings by default), every field as raw text."""
    dumps, _ = read_day_dumps(spark, root, (asset,), day)
    return dumps[asset].select(*asset.raw_columns, SNAPSHOT_DATE, LANDED_AT)


def snapshot_labels(spark: SparkSession, root: str) -> DataFrame:
    """Storage labels of every landed asset and day."""
    return label_days(read_all_raw(spark, root))


def landing_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every landing of every asset and day with its line count and whether it is in force."""
    return audit_landings(read_all_raw(spark, root))


BROKEN_SCHEMA = (
    f"asset string, {SNAPSHOT_DATE} date, {LANDED_AT} timestamp_ntz, ids bigint, compared_with timestamp_ntz, "
    "lost_ids bigint, new_ids bigint, broken_off boolean"
)


def broken_landings(spark: SparkSession, root: str, share: float = 0.1) -> DataFrame:
    """Every landing, compared with the latest earlier one of its asset that did not break off itself.

    A landing counts as broken off if it lacks more than ``share`` of the ids of
    the landing before. What is brought to the driver is one number for each two
    landings of an asset.
    """
    counts: dict[str, dict] = {}
    for asset, a, b, ids in shared_ids(read_all_raw(spark, root)).collect():
        counts.setdefault(asset, {})[tuple(a), tuple(b)] = ids
    rows = []
    for asset, shared in counts.items():
        sound = None
        for landing in sorted(a for a, b in shared if a == b):
            ids, compared, lost, new, broken = shared[landing, landing], None, None, None, False
            if sound is not None:
                both, compared = shared.get((sound, landing), 0), sound[0]
                lost, new = shared[sound, sound] - both, ids - both
                broken = lost > Fraction(str(share)) * shared[sound, sound]
            if not broken:
                sound = landing
            rows.append((asset, landing[1], landing[0], ids, compared, lost, new, broken))
    return spark.createDataFrame(rows, BROKEN_SCHEMA)
