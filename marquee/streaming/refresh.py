"""The daily load, run from landings that arrive as a stream.

After each micro-batch the days are looked up on which all four assets have
landed whole. A day whose landings are new is checked, and its report kept.
Then the tables and the credit view are brought to the latest day that passed.

Nothing but the landing store and the reports is remembered, and both steps
depend only on the landings in force. So it makes no difference how landings
are split over batches, in which order days arrive, or where a run stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marquee.assets import LANDED_AT, SNAPSHOT_DATE
from marquee.plans import publish
from marquee.sources import tables
from marquee.sources.dumps import Landing
from marquee.streaming import ingest

STORED_REPORT_SCHEMA = StructType([*publish.REPORT_SCHEMA.fields, StructField("base", StringType())])


def _stored_reports(spark: SparkSession, reports: str) -> DataFrame:
    """Every report kept so far, with the name of the landings that it is about."""
    found = ingest.read_or_none(lambda: spark.read.schema(STORED_REPORT_SCHEMA).parquet(reports))
    return spark.createDataFrame([], STORED_REPORT_SCHEMA) if found is None else found


def load_complete_days(
    spark: SparkSession,
    store: str,
    reports: str,
    versions: str,
    namespace: str = tables.DEFAULT_NAMESPACE,
    announced: str | None = None,
) -> DataFrame:
    """Check every complete day whose landings are new and publish the latest day that passes.

    Returns the reports of all complete days, four rows each, as
    ``publish.full_refresh`` gives them. The tables stay as they are if they
    hold that day already, or if no day passes. Should the day they hold be
    landed again and fail, they go back to the latest day that passes.
    """
    days = ingest.complete_days(spark, store, announced=announced)
    bases = {day: ingest.store_base(store, landings) for day, landings in days.items()}
    known = {r["base"] for r in _stored_reports(spark, reports).select("base").distinct().collect()}
    for day in sorted(d for d, base in bases.items() if base not in known):
        chosen = {a: Landing(r[SNAPSHOT_DATE], r[LANDED_AT]) for a, r in days[day].items()}
        report, _ = publish.check_day(spark, ingest.stored_dumps(spark, store, days[day]), chosen)
        # One small file, so a run that stops here leaves the whole report or none.
        report.coalesce(1).write.mode("overwrite").parquet(f"{reports.rstrip('/')}/base={bases[day]}")
    current = _stored_reports(spark, reports).where(F.col("base").isin(*bases.values()))
    latest = current.where("published").agg(F.max(SNAPSHOT_DATE)).first()[0]
    if latest is not None and not tables.is_built_from(spark, publish.VIEW_TABLE, bases[latest], namespace):
        publish.publish_day(spark, ingest.stored_dumps(spark, store, days[latest]), bases[latest], versions, namespace, latest)
    return current.drop("base")


def streamed_refresh(
    spark: SparkSession,
    incoming: str,
    store: str,
    checkpoint: str,
    reports: str,
    versions: str,
    namespace: str = tables.DEFAULT_NAMESPACE,
    max_files_per_trigger: int | None = None,
    file_format: str = "parquet",
    announced: str | None = None,
) -> DataFrame:
    """Ingest the available landings, loading each day once its four dumps are in; returns the days' reports.

    ``announced`` is a folder that ``ingest.announce_landing`` writes to: a
    landing counts once all its lines are in. Without it a landing counts from
    its first line on, so each should arrive in one batch.
    """

    def after_batch(session: SparkSession, landed: str) -> None:
        load_complete_days(session, landed, reports, versions, namespace, announced)

    query = ingest.ingest_landings(
        spark,
        incoming,
        store,
        checkpoint,
        max_files_per_trigger=max_files_per_trigger,
        after_batch=after_batch,
        file_format=file_format,
    )
    query.awaitTermination()
    # A run that stopped between landing and loading, or an announcement since, leaves a day to load.
    return load_complete_days(spark, store, reports, versions, namespace, announced)
