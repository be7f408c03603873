"""Reading landed dumps.

A landed raw table holds every landing of one asset: the dump's text fields
plus ``snapshot_date`` (the day the dump describes) and ``landed_at`` (when
that file was landed). Landing a day again replaces it, so the dump of a day
is the rows of that day's latest landing; an earlier landing may be a
download that broke off part way and is never read.

Choosing the landing is a small aggregate over two low-cardinality columns
whose result (one row per asset and day) is brought to the driver and turned
into literal filters, so the scan of the dump itself gets ``snapshot_date``
and ``landed_at`` pushed down to Parquet (row-group skipping, or partition
pruning when the store is partitioned by day).
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.assets import ASSETS, LANDED_AT, SNAPSHOT_DATE, Asset


MANIFEST_SCHEMA = f"{LANDED_AT} timestamp_ntz, rows bigint, {SNAPSHOT_DATE} date"

# A day as a date or ISO text; None means the latest day available.
Day = dt.date | str | None


@dataclass(frozen=True)
class Landing:
    """One landing of an asset: the day it describes and when it was landed."""

    snapshot_date: dt.date
    landed_at: dt.datetime


def read_raw(spark: SparkSession, root: str, asset: Asset) -> DataFrame:
    """The landed raw lines of an asset under ``root``.

    ``root`` is either a folder of raw tables (``raw_title_basics.parquet``
    and so on) or a landing store written by ``sources.landing`` (one folder
    per asset label, partitioned by ``snapshot_date``); in a store, choosing a
    day prunes the other days' folders.
    """
    base = root.rstrip("/")
    try:
        return spark.read.parquet(f"{base}/{asset.raw_table}.parquet")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
    return spark.read.parquet(f"{base}/{asset.label}")


class RawTables(dict[Asset, DataFrame]):
    """Landed raw lines by asset; ``manifests`` has those of a landing store, which list its days."""

    manifests: Mapping[Asset, DataFrame] = {}


def manifest_folder(store: str, asset: Asset) -> str:
    """A landing store's small manifest of an asset: one row per day with its landing and line count.

    It lies inside the asset's folder under a name starting with an
    underscore, which readers of the lines skip.
    """
    return f"{store.rstrip('/')}/{asset.label}/_manifest"


def read_manifest(spark: SparkSession, store: str, asset: Asset) -> DataFrame | None:
    """An asset's manifest: snapshot_date, landed_at and rows of each stored day, or None."""
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_folder(store, asset))
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_all_raw(spark: SparkSession, root: str, assets: Iterable[Asset] = ASSETS) -> RawTables:
    raws = RawTables((a, read_raw(spark, root, a)) for a in assets)
    manifests = {a: read_manifest(spark, root, a) for a in raws}
    if all(m is not None for m in manifests.values()):
        raws.manifests = manifests
    return raws


def _landed_days(raws: Mapping[Asset, DataFrame]) -> dict[Asset, set[dt.date]]:
    """Every asset's landed days, from the manifests where there are any, so that no stored line is read."""
    listed = getattr(raws, "manifests", None) or raws
    days: dict[Asset, set[dt.date]] = {a: set() for a in raws}
    by_name = {a.name: a for a in raws}
    for r in landing_manifest(listed).collect():
        days[by_name[r["asset"]]].add(r[SNAPSHOT_DATE])
    return days


def as_date(day: dt.date | str | None) -> dt.date | None:
    if day is None or isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))


def _literal(value, df: DataFrame, column: str) -> Column:
    """A literal of the column's own type, built from ISO text so no time zone applies."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()
    return F.lit(text).cast(df.schema[column].dataType)


def landing_manifest(raws: Mapping[Asset, DataFrame], day: dt.date | str | None = None) -> DataFrame:
    """The latest landing of every asset and day: asset, snapshot_date, landed_at.

    Only the two snapshot columns are read; with ``day`` given the filter is
    pushed into each scan. The assets' narrow projections are unioned and
    grouped once, so the manifest is one small shuffle whatever the number
    of assets.
    """
    day = as_date(day)
    parts = []
    for asset, raw in raws.items():
        cols = raw.select(F.lit(asset.name).alias("asset"), SNAPSHOT_DATE, LANDED_AT)
        if day is not None:
            cols = cols.where(F.col(SNAPSHOT_DATE) == _literal(day, raw, SNAPSHOT_DATE))
        parts.append(cols)
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("asset", SNAPSHOT_DATE).agg(F.max(LANDED_AT).alias(LANDED_AT))


def landings_in_force(
    raws: Mapping[Asset, DataFrame], day: dt.date | str | None = None
) -> dict[Asset, Landing | None]:
    """The landing in force for day ``day`` of each asset.

    Without a day, the latest day on which every given asset has landed is
    used. An asset with no landing for the day maps to None (an empty dump).
    The collected manifest has one row per asset and day, so its size is
    bounded by the length of the landing history, not by the data.
    """
    if day is None and getattr(raws, "manifests", None):
        days = common_days(raws)
        if not days:
            return dict.fromkeys(raws)
        day = days[-1]
    # The landing is read from the lines themselves, which a manifest may lag behind after a stopped run.
    rows = landing_manifest(raws, day).collect()
    by_asset: dict[str, dict[dt.date, dt.datetime]] = {}
    for r in rows:
        by_asset.setdefault(r["asset"], {})[r[SNAPSHOT_DATE]] = r[LANDED_AT]
    day = as_date(day)
    if day is None:
        common = None
        for asset in raws:
            days = set(by_asset.get(asset.name, {}))
            common = days if common is None else common & days
        day = max(common) if common else None
    out: dict[Asset, Landing | None] = {}
    for asset in raws:
        landed = by_asset.get(asset.name, {}).get(day) if day is not None else None
        out[asset] = Landing(day, landed) if landed is not None else None
    return out


def landing_base(root: str, chosen: Mapping[Asset, Landing | None]) -> str:
    """A short name for exactly these landings under ``root``, to tell what a stored table was built from."""
    return base_name(root, [f"{a.name} {c.snapshot_date} {c.landed_at}" if c else a.name for a, c in chosen.items()])


def root_name(root: str) -> str:
    """A short name for a folder of landed dumps; the names of what was built from it start with this."""
    return hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:8]


def base_name(root: str, parts: Iterable[str]) -> str:
    """A short name for ``parts`` under ``root``, in any order."""
    return f"{root_name(root)}-{hashlib.sha256(chr(10).join(sorted(parts)).encode()).hexdigest()[:16]}"


def latest_days(raws: Mapping[Asset, DataFrame], n: int = 2) -> dict[Asset, list[dt.date]]:
    """The ``n`` latest landed days of each asset, oldest first (from the small landing manifest)."""
    return {a: sorted(days)[-n:] for a, days in _landed_days(raws).items()}


def common_days(raws: Mapping[Asset, DataFrame]) -> list[dt.date]:
    """The days on which every given asset has landed, oldest first."""
    return sorted(set.intersection(*_landed_days(raws).values()))


def complete_days(raws: Mapping[Asset, DataFrame]) -> dict[dt.date, dict[Asset, Landing]]:
    """The landings in force on every day on which all given assets have landed, oldest day first."""
    by_name = {a.name: a for a in raws}
    days: dict[dt.date, dict[Asset, Landing]] = {}
    for r in landing_manifest(raws).collect():
        days.setdefault(r[SNAPSHOT_DATE], {})[by_name[r["asset"]]] = Landing(r[SNAPSHOT_DATE], r[LANDED_AT])
    return {day: {a: days[day][a] for a in raws} for day in sorted(days) if len(days[day]) == len(by_name)}


def select_landing(raw: DataFrame, landing: Landing | None) -> DataFrame:
    """The rows of one landing, keeping every raw column."""
    if landing is None:
        return raw.where(F.lit(False))
    return raw.where(
        (F.col(SNAPSHOT_DATE) == _literal(landing.snapshot_date, raw, SNAPSHOT_DATE))
        & (F.col(LANDED_AT) == _literal(landing.landed_at, raw, LANDED_AT))
    )


def day_dumps(
    raws: Mapping[Asset, DataFrame], day: dt.date | str | None = None
) -> tuple[dict[Asset, DataFrame], dict[Asset, Landing | None]]:
    """The dump in force for one day of each asset, with the landing chosen."""
    chosen = landings_in_force(raws, day)
    return {a: select_landing(raw, chosen[a]) for a, raw in raws.items()}, chosen


def read_day_dumps(
    spark: SparkSession, root: str, assets: Iterable[Asset] = ASSETS, day: dt.date | str | None = None
) -> tuple[dict[Asset, DataFrame], dict[Asset, Landing | None]]:
    return day_dumps(read_all_raw(spark, root, assets), day)


def read_dump(spark: SparkSession, root: str, asset: Asset, day: dt.date | str | None = None) -> DataFrame:
    """One asset's dump in force for a day (default: its latest day), raw text kept."""
    dumps, _ = read_day_dumps(spark, root, (asset,), day)
    return dumps[asset]
