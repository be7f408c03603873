"""Ingesting dump landings as a stream, and keeping the rankings current from it.

Landings arrive as Parquet files in one folder per asset label (any layout
below it), each row a dump line: the asset's raw text fields plus
``snapshot_date`` and ``landed_at``. One streaming query reads the four
folders as file streams and lands every micro-batch into the landing store,
partitioned by asset label, day, landing and micro-batch id:

* a micro-batch overwrites only its own partitions (dynamic partition
  overwrite), so a batch replayed after a failure rewrites the same lines and
  nothing is counted twice;
* progress is kept in the query's checkpoint folder, so a restart resumes
  with the first file not yet committed;
* a landing may span several micro-batches; its lines are all lines stored
  under its landing key and delivery;
* each delivery of a landing has a folder of its own, so a landing that is
  delivered twice counts once;
* the dump of a day is its latest landing, so landing a day again replaces
  it for every reader; earlier landings stay stored for audit.

``live_leaderboard`` runs the same query and, after a micro-batch that changes
the latest day on which all four assets have landed, recomputes both rankings
for it, publishing them as a new version of a catalog table. Where the sender
announces each landing's line count, a landing counts once all its lines are in.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from marquee.assets import ASSETS, LANDED_AT, SNAPSHOT_DATE, TABLE_KEYS, Asset
from marquee.operators.cleaning import typed
from marquee.plans import credits as C
from marquee.session import ROWS_PER_FILE
from marquee.sources import tables, tsv
from marquee.sources.dumps import base_name

# Text form of a landing time used as the landing's partition key.
LANDING_KEY_FORMAT = "yyyyMMdd'T'HHmmssSSSSSS"
LIVE_TABLE = "live_leaderboards"

STORE_SCHEMA = StructType(
    [
        StructField(LANDED_AT, TimestampNTZType()),
        StructField("fields", ArrayType(StringType())),
        StructField("delivery", StringType()),
        StructField("asset_label", StringType()),
        StructField(SNAPSHOT_DATE, DateType()),
        StructField("landing", StringType()),
        StructField("batch", IntegerType()),
    ]
)


def raw_schema(asset: Asset) -> StructType:
    """The schema of a landed dump line of an asset."""
    return StructType(
        [StructField(c, StringType()) for c in asset.raw_columns]
        + [StructField(SNAPSHOT_DATE, DateType()), StructField(LANDED_AT, TimestampNTZType())]
    )


def landing_folder(incoming: str, asset: Asset, day, landed_at) -> str:
    """Where a landing's gzip TSV files go for a TSV landing stream: label/day/landing key."""
    return f"{incoming.rstrip('/')}/{asset.label}/{day.isoformat()}/{landed_at.strftime('%Y%m%dT%H%M%S%f')}"


# The folder of a landing file, which tells deliveries apart.
DELIVERY_PATH = r"^(.*)/[^/]*$"
# The day and landing key in a TSV landing file's path: .../YYYY-MM-DD/<key>/<file>.
LANDING_PATH = r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{8}T[0-9]{12})/[^/]+$"


def landing_stream(
    spark: SparkSession,
    incoming: str,
    asset: Asset,
    max_files_per_trigger: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """A file stream of an asset's landed lines, as (asset_label, snapshot_date, landed_at, delivery, fields).

    ``parquet`` files carry the raw columns with ``snapshot_date`` and
    ``landed_at``; ``tsv`` files are gzip dumps with a header line, placed by
    ``landing_folder`` so that their path names the day and landing time.
    """
    if file_format not in ("parquet", "tsv"):
        raise ValueError(f"unknown landing file format {file_format!r}")
    folder = f"{incoming.rstrip('/')}/{asset.label}"
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_format == "parquet":
        lines = reader.schema(raw_schema(asset)).parquet(folder).withColumn("file", F.col("_metadata.file_path"))
    else:
        text = tsv.data_lines(reader.option("lineSep", "\n").text(folder))
        path = F.col("file")
        day, key = F.regexp_extract(path, LANDING_PATH, 1), F.regexp_extract(path, LANDING_PATH, 2)
        misplaced = F.raise_error(F.concat(F.lit("landing file outside the label/day/landing layout: "), path))
        lines = text.select(
            *tsv.positional_fields(asset),
            F.when(day == "", misplaced.cast("date")).otherwise(F.to_date(day)).alias(SNAPSHOT_DATE),
            F.to_timestamp_ntz(key, F.lit(LANDING_KEY_FORMAT)).alias(LANDED_AT),
            "file",
        )
    return lines.select(
        F.lit(asset.label).alias("asset_label"),
        SNAPSHOT_DATE,
        LANDED_AT,
        F.regexp_extract("file", DELIVERY_PATH, 1).alias("delivery"),
        F.array(*[F.col(c) for c in asset.raw_columns]).alias("fields"),
    )


def manifest_folder(store: str) -> str:
    """The store's manifest: line counts per landing and micro-batch (hidden from readers of the lines)."""
    return f"{store.rstrip('/')}/_landings"


MANIFEST_SCHEMA = StructType(
    [
        StructField("asset_label", StringType()),
        StructField(SNAPSHOT_DATE, DateType()),
        StructField("landing", StringType()),
        StructField(LANDED_AT, TimestampNTZType()),
        StructField("rows", LongType()),
        StructField("delivery", StringType()),
        StructField("batch", IntegerType()),
    ]
)


ANNOUNCED_SCHEMA = "asset_label string, snapshot_date date, landed_at timestamp_ntz, announced_rows bigint"


# Landings that a task writes side by side; it sorts only the lines of further ones.
OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
LANDINGS_AT_ONCE = "8"


@contextmanager
def _open_writers(spark: SparkSession) -> Iterator[None]:
    """Lets tasks keep several partitions open instead of sorting their rows by partition first."""
    before = spark.conf.get(OPEN_WRITERS)
    spark.conf.set(OPEN_WRITERS, LANDINGS_AT_ONCE)
    try:
        yield
    finally:
        spark.conf.set(OPEN_WRITERS, before)


def land_batch(batch: DataFrame, batch_id: int, store: str) -> None:
    """Write one micro-batch into the landing store, replacing only that batch's own partitions.

    The lines go to the store, then the batch's line count per landing to the
    manifest; both writes replace only this batch's partitions, so a replay
    leaves the same state. Lines are counted as stored, and written without
    sorting, so no task holds the lines that it reads. Lines without a
    ``delivery`` column belong to one unnamed delivery.
    """
    spark = batch.sparkSession
    if "delivery" not in batch.columns:
        batch = batch.withColumn("delivery", F.lit(""))
    keyed = batch.select(
        LANDED_AT,
        "fields",
        "delivery",
        "asset_label",
        SNAPSHOT_DATE,
        F.date_format(LANDED_AT, LANDING_KEY_FORMAT).alias("landing"),
        F.lit(batch_id).cast("int").alias("batch"),
    )
    with _open_writers(spark):
        (
            keyed.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("maxRecordsPerFile", ROWS_PER_FILE)
            .partitionBy("asset_label", SNAPSHOT_DATE, "landing", "batch")
            .parquet(store)
        )
    (
        spark.read.schema(STORE_SCHEMA)
        .parquet(store)
        .where(F.col("batch") == batch_id)
        .groupBy("asset_label", SNAPSHOT_DATE, "landing", "delivery", "batch")
        .agg(F.max(LANDED_AT).alias(LANDED_AT), F.count(F.lit(1)).alias("rows"))
        .select(*[f.name for f in MANIFEST_SCHEMA.fields])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(manifest_folder(store))
    )


def read_landing_store(spark: SparkSession, store: str) -> DataFrame | None:
    """Every stored line, or None before the first batch is landed."""
    return read_or_none(lambda: spark.read.schema(STORE_SCHEMA).parquet(store).fillna("", ["delivery"]))


def read_or_none(read) -> DataFrame | None:
    try:
        return read()
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def announce_landing(spark: SparkSession, announced: str, asset: Asset, day, landed_at, rows: int) -> None:
    """Add to the folder ``announced`` how many lines a landing has, before or after they arrive."""
    row = spark.createDataFrame([(asset.label, day, landed_at, rows)], ANNOUNCED_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(announced)


def landings_in_force(spark: SparkSession, store: str, announced: str | None = None) -> DataFrame:
    """One row per asset label and day: the latest landing's key, landed_at, line count and fullest delivery.

    Reads the manifest (a few rows per micro-batch), never the stored lines,
    and picks the latest landing of each day with a window over those rows.
    With a folder of announcements, only landings count that are announced and
    have all their lines.
    """
    manifest = read_or_none(lambda: spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_folder(store)))
    if manifest is None:
        return spark.createDataFrame(
            [], "asset_label string, snapshot_date date, landing string, landed_at timestamp_ntz, rows bigint, delivery string"
        )
    per_landing = manifest.fillna("", ["delivery"]).groupBy("asset_label", SNAPSHOT_DATE, "landing", "delivery").agg(
        F.max(LANDED_AT).alias(LANDED_AT), F.sum("rows").alias("rows")
    )
    if announced is not None:
        sent = read_or_none(lambda: spark.read.schema(ANNOUNCED_SCHEMA).parquet(announced))
        sent = spark.createDataFrame([], ANNOUNCED_SCHEMA) if sent is None else sent
        sent = sent.groupBy("asset_label", SNAPSHOT_DATE, LANDED_AT).agg(F.max("announced_rows").alias("announced_rows"))
        per_landing = per_landing.join(sent, ["asset_label", SNAPSHOT_DATE, LANDED_AT]).where("rows >= announced_rows")
    latest = Window.partitionBy("asset_label", SNAPSHOT_DATE).orderBy(F.desc("landing"), F.desc("rows"), "delivery")
    return (
        per_landing.withColumn("_place", F.row_number().over(latest))
        .where("_place = 1")
        .select("asset_label", SNAPSHOT_DATE, "landing", LANDED_AT, F.col("rows").cast("bigint").alias("rows"), "delivery")
    )


def store_summary(spark: SparkSession, store: str) -> DataFrame:
    """The landing store's content: asset_label, snapshot_date, landed_at and rows of the landing in force."""
    return landings_in_force(spark, store).select("asset_label", SNAPSHOT_DATE, LANDED_AT, "rows")


def stored_dump(
    spark: SparkSession, store: str, asset: Asset, day, landing: str, delivery: str | None = None
) -> DataFrame:
    """One landing of an asset from the store, as the asset's raw text columns (partition-pruned).

    ``delivery`` picks one delivery of the landing; without it all its lines are read.
    """
    stored = read_landing_store(spark, store)
    picked = stored.where(
        (F.col("asset_label") == asset.label) & (F.col(SNAPSHOT_DATE) == F.lit(day)) & (F.col("landing") == landing)
    )
    if delivery is not None:
        picked = picked.where(F.col("delivery") == delivery)
    return picked.select(*[F.col("fields")[i].alias(c) for i, c in enumerate(asset.raw_columns)])


def complete_days(
    spark: SparkSession, store: str, assets: Iterable[Asset] = ASSETS, announced: str | None = None
) -> dict[dt.date, dict[Asset, Row]]:
    """The landing in force of every asset, for each day on which all have landed.

    These are a few rows per day, so they are brought to the driver.
    """
    by_label = {a.label: a for a in assets}
    days: dict[dt.date, dict[Asset, Row]] = {}
    for r in landings_in_force(spark, store, announced).collect():
        if r["asset_label"] in by_label:
            days.setdefault(r[SNAPSHOT_DATE], {})[by_label[r["asset_label"]]] = r
    return {day: landings for day, landings in days.items() if len(landings) == len(by_label)}


def stored_dumps(spark: SparkSession, store: str, landings: Mapping[Asset, Row]) -> dict[Asset, DataFrame]:
    """The lines of a day's landings, as ``complete_days`` lists them."""
    return {a: stored_dump(spark, store, a, r[SNAPSHOT_DATE], r["landing"], r["delivery"]) for a, r in landings.items()}


def store_base(store: str, landings: Mapping[Asset, Row]) -> str:
    """A short name for exactly these landings; another delivery of the same lines does not change it."""
    return base_name(store, [f"{a.name} {r[SNAPSHOT_DATE]} {r['landing']} {r['rows']}" for a, r in landings.items()])


def ingest_landings(
    spark: SparkSession,
    incoming: str,
    store: str,
    checkpoint: str,
    assets: Iterable[Asset] = ASSETS,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    after_batch: Callable[[SparkSession, str], None] | None = None,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Start the ingest query; ``trigger`` defaults to processing what is available, then stopping.

    ``max_files_per_trigger`` caps the files of each source per micro-batch
    (default: everything available, so a landing of many files is one batch).

    ``after_batch(spark, store)`` runs after each micro-batch has been landed.
    """
    assets = tuple(assets)
    try:
        streams = [landing_stream(spark, incoming, a, max_files_per_trigger, file_format) for a in assets]
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        folders = ", ".join(f"{incoming.rstrip('/')}/{a.label}" for a in assets)
        raise FileNotFoundError(f"the ingest watches one folder per asset label; create them first: {folders}") from err
    union = streams[0]
    for s in streams[1:]:
        union = union.unionByName(s)

    def handle(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch, batch_id, store)
        if after_batch is not None:
            after_batch(batch.sparkSession, store)

    return (
        union.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def snapshot_stream_ingest(
    spark: SparkSession,
    incoming: str,
    store: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Ingest every landing available under ``incoming``, then return the store's content."""
    query = ingest_landings(
        spark, incoming, store, checkpoint, max_files_per_trigger=max_files_per_trigger, file_format=file_format
    )
    query.awaitTermination()
    return store_summary(spark, store)


# -- live rankings ------------------------------------------------------------------


def refresh_live_leaderboard(
    spark: SparkSession,
    store: str,
    versions: str,
    namespace: str = tables.DEFAULT_NAMESPACE,
    assets=ASSETS,
    announced: str | None = None,
) -> bool:
    """Bring both rankings to the latest day on which every asset has landed; False when there is none.

    Nothing is recomputed if the published rankings hold exactly these landings.
    """
    days = complete_days(spark, store, assets, announced)
    if not days:
        return False
    chosen = days[max(days)]
    base = store_base(store, chosen)
    if tables.is_built_from(spark, LIVE_TABLE, base, namespace):
        return True
    typed_tables = {TABLE_KEYS[a]: typed(dump, a) for a, dump in stored_dumps(spark, store, chosen).items()}
    board = C.leaderboard_all_professions(typed_tables)
    tables.publish(spark, board, versions, LIVE_TABLE, namespace, base)
    return True


def live_leaderboard(
    spark: SparkSession,
    incoming: str,
    store: str,
    checkpoint: str,
    versions: str,
    namespace: str = tables.DEFAULT_NAMESPACE,
    max_files_per_trigger: int | None = None,
    file_format: str = "parquet",
    announced: str | None = None,
) -> DataFrame:
    """Ingest the available landings, keeping both rankings current after each batch; returns the rankings.

    ``announced`` is a folder that ``announce_landing`` writes to. Without it a
    landing counts from its first line on, so each should arrive in one batch.
    When a restart finds nothing new, the rankings are refreshed once from
    the store, so the result always reflects this store's landings.
    """
    refreshed = []

    def after_batch(s: SparkSession, st: str) -> None:
        refreshed.append(refresh_live_leaderboard(s, st, versions, namespace, announced=announced))

    query = ingest_landings(
        spark,
        incoming,
        store,
        checkpoint,
        max_files_per_trigger=max_files_per_trigger,
        after_batch=after_batch,
        file_format=file_format,
    )
    query.awaitTermination()
    if not any(refreshed):
        refresh_live_leaderboard(spark, store, versions, namespace, announced=announced)
    return tables.read_published(spark, LIVE_TABLE, namespace)
