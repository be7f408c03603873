"""Publishing tables to the session catalog as immutable versions, several at once, with a log.

Every write of a table goes to a new folder (a version) under the store
folder; only once that write has completed is the catalog table pointed at
it. Readers of the table therefore see either the previous version or the
new one, never a partial or empty table, and a write that fails leaves the
published table as it was. A query already running keeps reading the files
it listed, which are never modified. Rewriting the same content gives a new
version with the same rows, so a rerun after a stop is safe.

A publication switches one or more tables together. A catalog can only switch
one table at a time, so the switch is first written to the namespace's log
(``publication_log``). If one table can't be switched, those already switched go
back. If the run stops half-way, the next publication finds the last entry of
the log not carried out and finishes it first. Publications can be undone, last
one first, and versions that none of the kept ones needs can be removed.

One job at a time may publish to a catalog's namespace. Sessions with catalogs
of their own may share a warehouse, and with it the log: each entry has a number
and a folder of its own, so they can add to it at the same time.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marquee.session import ROWS_PER_FILE
from marquee.sources.dumps import root_name

DEFAULT_NAMESPACE = "catalogue"
LOG_SCHEMA = (
    "entry bigint, event string, publication bigint, table string, folder string, replaced string, "
    "snapshot_date date, rows bigint, at timestamp"
)
# What an entry of the log does: switches tables to new versions, switches them back, or gives up old versions.
PUBLISHED, UNDONE, EXPIRED = "published", "undone", "expired"

LOG = logging.getLogger(__name__)
# Version folders that this process wrote: the only ones it may remove.
_written: set[str] = set()


@dataclass(frozen=True)
class Switch:
    """One table's part in an entry of the log: it reads ``folder`` afterwards; without a folder it is not published."""

    entry: int
    event: str
    publication: int
    table: str
    folder: str | None
    replaced: str | None
    snapshot_date: dt.date | None
    rows: int | None
    at: dt.datetime


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def qualified(namespace: str, table: str) -> str:
    return f"{_quote(namespace)}.{_quote(table)}"


def ensure_namespace(spark: SparkSession, namespace: str = DEFAULT_NAMESPACE) -> None:
    """Create the catalog namespace if it is missing."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(namespace)}")


# -- versions of one table ------------------------------------------------------------


def new_version_folder(store: str, table: str, base: str | None = None) -> str:
    """A folder for a new version; ``base`` names what the version was built from, and ends the folder's name."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    version = f"v{stamp}-{uuid.uuid4().hex[:8]}" + (f"-{base}" if base else "")
    return f"{store.rstrip('/')}/{table}/{version}"


def write_version(df: DataFrame, store: str, table: str, base: str | None = None) -> str:
    """Write a DataFrame as a new, unpublished version of a table; returns its folder."""
    folder = new_version_folder(store, table, base)
    df.write.mode("errorifexists").option("maxRecordsPerFile", ROWS_PER_FILE).parquet(folder)
    _written.add(folder)
    return folder


def point_table(spark: SparkSession, namespace: str, table: str, folder: str | None) -> None:
    """Make the catalog table read the given version folder, creating it on first use; without a folder, drop it.

    Dropping a table leaves its versions in the store.
    """
    name = qualified(namespace, table)
    if folder is None:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        return
    ensure_namespace(spark, namespace)
    location = folder.replace("'", "\\'")
    if spark.catalog.tableExists(f"{namespace}.{table}"):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")


def read_published(spark: SparkSession, table: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """The published version of a catalog table, as stored; nothing is recomputed.

    The table's cached file listing is refreshed first: it may have been
    switched to a new version from another session (a streaming micro-batch
    runs in a clone of its query's session).
    """
    spark.catalog.refreshTable(f"{namespace}.{table}")
    return spark.table(f"{namespace}.{table}")


def published_location(spark: SparkSession, table: str, namespace: str = DEFAULT_NAMESPACE) -> str | None:
    """The version folder a catalog table reads, or None when it is not published yet."""
    if not spark.catalog.tableExists(f"{namespace}.{table}"):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(namespace, table)}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return r["data_type"]
    return None


def is_built_from(spark: SparkSession, table: str, base: str, namespace: str = DEFAULT_NAMESPACE) -> bool:
    """Whether the published version of a table was built from ``base``."""
    return (published_location(spark, table, namespace) or "").rstrip("/").endswith(f"-{base}")


def _on_storage(spark: SparkSession, folder: str):
    """The file system and path of a folder, on whatever storage it lies."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


# -- the log ----------------------------------------------------------------------------


def log_folder(spark: SparkSession, namespace: str = DEFAULT_NAMESPACE) -> str:
    """Where a namespace's log lies: beside the catalog's own tables."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/publications/{namespace}"


def publication_log(spark: SparkSession, namespace: str = DEFAULT_NAMESPACE) -> list[Switch]:
    """Every entry of a namespace's log, oldest first; a few short rows for each publication."""
    try:
        reader = spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true")
        rows = reader.parquet(log_folder(spark, namespace)).collect()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = []
    # Times come back without a zone, in that of the Python process.
    switches = [Switch(**{**r.asDict(), "at": r["at"].astimezone(dt.timezone.utc)}) for r in rows]
    return sorted(switches, key=lambda s: (s.entry, s.table))


def _new_entry(spark: SparkSession, namespace: str, after: int) -> int:
    """The first number above ``after`` that no other entry of the log has taken."""
    entry = after + 1
    while True:
        files, path = _on_storage(spark, f"{log_folder(spark, namespace)}/_taken/{entry}")
        try:
            if files.createNewFile(path):
                return entry
        except Py4JJavaError as err:
            # Taken between the look and the creation.
            if not err.java_exception.getClass().getName().endswith("FileAlreadyExistsException"):
                raise
        entry += 1


def _record(spark: SparkSession, namespace: str, switches: Iterable[Switch]) -> None:
    """Add one entry to the log: a single file, so that it is there as a whole or not at all.

    It gets a new folder, as jobs that write to one folder remove each other's unfinished files.
    """
    rows = [tuple(vars(s).values()) for s in switches]
    folder = f"{log_folder(spark, namespace)}/{uuid.uuid4().hex}"
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.parquet(folder)


def _same_version(a: str | None, b: str | None) -> bool:
    """Whether two locations name one version; a catalog may add a scheme to what it was given."""
    return a == b or (a is not None and b is not None and a.rstrip("/").split("/")[-2:] == b.rstrip("/").split("/")[-2:])


def _last_switch(log: list[Switch]) -> list[Switch]:
    """The newest entry that switches tables."""
    last = max((s.entry for s in log if s.event != EXPIRED), default=None)
    return [s for s in log if s.entry == last]


def _undo(spark: SparkSession, namespace: str, log: list[Switch], undone: list[Switch]) -> None:
    """Write down that a publication is undone, then switch its tables back."""
    entry = _new_entry(spark, namespace, max(s.entry for s in [*log, *undone]))
    at = max(dt.datetime.now(dt.timezone.utc), max(s.at for s in undone))
    back = [
        Switch(entry, UNDONE, s.publication, s.table, s.replaced, s.folder, s.snapshot_date, s.rows, at) for s in undone
    ]
    _record(spark, namespace, back)
    for s in back:
        point_table(spark, namespace, s.table, s.folder)


def settle(spark: SparkSession, namespace: str = DEFAULT_NAMESPACE) -> list[Switch]:
    """Carry out the last switch in the log if a run stopped half-way through it; returns the log.

    If its versions can't be published, the switch is undone. A catalog that has
    none of the tables is a new one, which a log from before does not bind.
    """
    log = publication_log(spark, namespace)
    last = _last_switch(log)
    found = {s.table: published_location(spark, s.table, namespace) for s in last}
    open_ = [s for s in last if not _same_version(found[s.table], s.folder)]
    if not open_ or not any(found.values()):
        return log
    try:
        for s in open_:
            point_table(spark, namespace, s.table, s.folder)
    except Exception:
        if last[0].event == UNDONE:
            raise
        LOG.warning("publication %s of %s can't be finished and is undone", last[0].publication, namespace)
        _undo(spark, namespace, log, last)
        return publication_log(spark, namespace)
    return log


def published_day(
    spark: SparkSession, table: str, root: str, namespace: str = DEFAULT_NAMESPACE
) -> dt.date | None:
    """The day that a published table describes, if it was built from dumps under ``root``; else None.

    Only the catalog and the log are read. A catalog that is new to the
    namespace, as that of a session without a metastore is, gets the table from
    the log.
    """
    last = next((s for s in reversed(publication_log(spark, namespace)) if s.table == table and s.event != EXPIRED), None)
    if last is None or last.folder is None or f"-{root_name(root)}-" not in last.folder.rstrip("/").split("/")[-1]:
        return None
    if published_location(spark, table, namespace) is None:
        files, path = _on_storage(spark, last.folder)
        if not files.exists(path):
            return None
        point_table(spark, namespace, table, last.folder)
    return last.snapshot_date


# -- publishing -------------------------------------------------------------------------


def _switch_all(
    spark: SparkSession, namespace: str, folders: dict[str, str], rows: dict[str, int], day: dt.date | None
) -> None:
    """Publish new versions of several tables: all of them, or none if one can't be switched."""
    log = settle(spark, namespace)
    last = max((s.entry for s in log), default=0)
    entry = _new_entry(spark, namespace, last)
    # Publications that others are adding just now have the numbers between.
    number = max((s.publication for s in log), default=0) + entry - last
    at = max([dt.datetime.now(dt.timezone.utc), *(s.at for s in log)])
    new = [
        Switch(entry, PUBLISHED, number, t, folder, published_location(spark, t, namespace), day, rows[t], at)
        for t, folder in folders.items()
    ]
    _record(spark, namespace, new)
    try:
        for s in new:
            point_table(spark, namespace, s.table, s.folder)
    except Exception:
        _undo(spark, namespace, log, new)
        raise


def publish(
    spark: SparkSession,
    df: DataFrame,
    store: str,
    table: str,
    namespace: str = DEFAULT_NAMESPACE,
    base: str | None = None,
    day: dt.date | None = None,
) -> str:
    """Write a new version of a table and switch the catalog table to it; returns the version folder.

    ``day`` is the day that the table describes, for the log.
    """
    folder = write_version(df, store, table, base)
    _switch_all(spark, namespace, {table: folder}, {table: spark.read.parquet(folder).count()}, day)
    return folder


def publish_together(
    spark: SparkSession,
    frames: dict[str, DataFrame],
    store: str,
    namespace: str = DEFAULT_NAMESPACE,
    derived: Callable[[dict[str, DataFrame]], dict[str, DataFrame]] | None = None,
    base: str | None = None,
    day: dt.date | None = None,
) -> dict[str, str]:
    """Publish several tables as one step: write every new version, then switch them all or none.

    ``derived`` builds further tables from the versions just written; they are
    written before anything is switched, too.
    The writes are independent Spark jobs and run concurrently. The catalog
    is switched only after every write has completed, so a failed write
    leaves all of the tables on their previous versions, and so does a failed
    switch.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(frames))) as pool:
        futures = {table: pool.submit(write_version, df, store, table) for table, df in frames.items()}
        folders = {table: f.result() for table, f in futures.items()}
        written = {table: spark.read.parquet(folder) for table, folder in folders.items()}
        counts = {table: pool.submit(df.count) for table, df in written.items()}
        if derived:
            folders |= {table: write_version(df, store, table, base) for table, df in derived(written).items()}
        rows = {t: counts[t].result() if t in counts else spark.read.parquet(f).count() for t, f in folders.items()}
    _switch_all(spark, namespace, folders, rows, day)
    return folders


# -- undoing and cleaning up --------------------------------------------------------------


def _standing(log: list[Switch]) -> dict[int, list[Switch]]:
    """The publications that were not undone, by number, oldest first."""
    undone = {s.publication for s in log if s.event == UNDONE}
    standing: dict[int, list[Switch]] = {}
    for s in log:
        if s.event == PUBLISHED and s.publication not in undone:
            standing.setdefault(s.publication, []).append(s)
    return standing


def undo_publication(spark: SparkSession, namespace: str = DEFAULT_NAMESPACE) -> int:
    """Undo the last publication: its tables read again what they read before it; returns its number.

    Each further call goes one publication further back. Raises ValueError, and
    changes nothing, if there is no earlier one or its versions were given up.
    """
    log = settle(spark, namespace)
    standing = _standing(log)
    expired = {s.publication for s in log if s.event == EXPIRED}
    if not standing:
        raise ValueError(f"nothing is published in {namespace}")
    last = standing.popitem()[1]
    # A table that was new has nothing to go back to.
    if any(s.replaced is None for s in last) or not standing or max(standing) in expired:
        raise ValueError(f"there is no earlier publication of {namespace} to go back to")
    _undo(spark, namespace, log, last)
    return last[0].publication


def clean_up(spark: SparkSession, keep: int = 2, namespace: str = DEFAULT_NAMESPACE) -> list[str]:
    """Keep only the last ``keep`` publications restorable, and remove the versions that none of them needs.

    Versions that a kept publication shares with an older one stay. The one
    before the current is kept by default, so that queries which started on it
    can end; keep more if queries outlast that. A process removes only versions
    that it wrote itself. Returns the folders that are needed no longer but were
    written by others, for the storage's own clean-up.
    """
    if keep < 1:
        raise ValueError("at least the last publication must be kept")
    log = settle(spark, namespace)
    standing = _standing(log)
    kept = list(standing)[-keep:]
    # What every table read after each kept publication.
    needed, reading = set(), {}
    for number, switches in standing.items():
        reading |= {s.table: s.folder for s in switches}
        if number in kept:
            needed |= set(reading.values())
    expired = {s.publication for s in log if s.event == EXPIRED}
    old = [s for s in log if s.event == PUBLISHED and s.publication not in kept]
    leaving = [s for s in old if s.publication not in expired]
    if leaving:
        # Written down first: what is removed must not be restored, even if the run stops here.
        entry = _new_entry(spark, namespace, max(s.entry for s in log))
        _record(spark, namespace, [Switch(**{**vars(s), "entry": entry, "event": EXPIRED}) for s in leaving])
    left = []
    for folder in sorted({s.folder for s in old} - needed):
        files, path = _on_storage(spark, folder)
        if folder in _written:
            files.delete(path, True)
            _written.discard(folder)
        elif files.exists(path):
            left.append(folder)
    return left
