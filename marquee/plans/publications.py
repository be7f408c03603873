"""Publishing landed days in the order in which they arrived, undoing publications, and giving up old versions.

A publication is a day's four typed tables and its credit view, switched as one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from marquee.assets import ASSETS, ASSETS_BY_NAME, LANDED_AT, SNAPSHOT_DATE, Asset
from marquee.plans import publish
from marquee.sources import tables
from marquee.sources.dumps import Landing, landing_base, read_all_raw, select_landing
from marquee.sources.landing import audit_landings

VIEW_SCHEMA = "name string, tconst string, category string, runtimeminutes int, averagerating double"
PUBLICATION_SCHEMA = (
    "publication bigint, table string, snapshot_date date, rows bigint, restorable boolean, current boolean"
)


def new_namespace() -> str:
    """A name for a namespace in which nothing is published yet."""
    return f"{tables.DEFAULT_NAMESPACE}_{uuid.uuid4().hex}"


def complete_arrivals(landings: list[tuple[Asset, Landing]]) -> list[dict[Asset, Landing]]:
    """The landings that made up each complete day whenever it gained one, in the order of arrival.

    Landings of the same time arrive together. A day is complete once every asset has landed for it.
    """
    states, latest = [], {}
    for time in sorted({l.landed_at for _, l in landings}):
        arrived = [(a, l) for a, l in landings if l.landed_at == time]
        latest |= {(l.snapshot_date, a): l for a, l in arrived}
        for day in sorted({l.snapshot_date for _, l in arrived}):
            state = {a: latest[day, a] for a in ASSETS if (day, a) in latest}
            if len(state) == len(ASSETS):
                states.append(state)
    return states


def publish_arrivals(spark: SparkSession, root: str, store: str | None, namespace: str) -> int:
    """Publish every day again as its landings arrived, unchecked; returns the number of publications.

    This rebuilds what readers saw over time, downloads that broke off included.
    """
    raws = read_all_raw(spark, root)
    landed = audit_landings(raws).select("asset", SNAPSHOT_DATE, LANDED_AT).collect()
    landings = [(ASSETS_BY_NAME[asset], Landing(day, time)) for asset, day, time in landed]
    states = complete_arrivals(landings)
    for chosen in states:
        dumps = {a: select_landing(raws[a], landing) for a, landing in chosen.items()}
        day: dt.date = next(iter(chosen.values())).snapshot_date
        publish.publish_day(spark, dumps, landing_base(root, chosen), store, namespace, day)
    return len(states)


def publication_rollback(
    spark: SparkSession, root: str, store: str | None = None, namespace: str | None = None
) -> DataFrame:
    """Publish every day as it arrived, then undo the last publication; returns the credit view as readers then see it.

    With fewer than two publications there is nothing to go back to, and no row.
    ``namespace`` defaults to a new one.
    """
    namespace = namespace or new_namespace()
    if publish_arrivals(spark, root, store, namespace) < 2:
        return spark.createDataFrame([], VIEW_SCHEMA)
    tables.undo_publication(spark, namespace)
    return tables.read_published(spark, publish.VIEW_TABLE, namespace)


def publications(spark: SparkSession, namespace: str = tables.DEFAULT_NAMESPACE) -> DataFrame:
    """What each publication of a namespace held, whether it can be restored, and which one readers see."""
    log = tables.publication_log(spark, namespace)
    gone = {s.publication for s in log if s.event != tables.PUBLISHED}
    undone = {s.publication for s in log if s.event == tables.UNDONE}
    published = [s for s in log if s.event == tables.PUBLISHED]
    last = max((s.publication for s in published if s.publication not in undone), default=None)
    rows = [
        (s.publication, s.table, s.snapshot_date, s.rows, s.publication not in gone, s.publication == last) for s in published
    ]
    return spark.createDataFrame(rows, PUBLICATION_SCHEMA)


def publication_cleanup(
    spark: SparkSession, root: str, keep: int = 2, store: str | None = None, namespace: str | None = None
) -> DataFrame:
    """Publish every day as it arrived, then keep only the last ``keep`` publications; returns the log of all.

    ``namespace`` defaults to a new one.
    """
    if keep < 1:
        raise ValueError("at least the last publication must be kept")
    namespace = namespace or new_namespace()
    publish_arrivals(spark, root, store, namespace)
    tables.clean_up(spark, keep, namespace)
    return publications(spark, namespace)
