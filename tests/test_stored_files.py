"""Stored tables are kept in files that several tasks can share, however few tasks wrote them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.assets import LANDED_AT, SNAPSHOT_DATE, TITLE_RATINGS
from marquee.sources import landing, tables
from marquee.streaming import ingest

ROWS = 1_200_000


def _version(lines, folder):
    return tables.write_version(lines, folder, "title_ratings")


def _landed(lines, folder):
    landing.land(lines.sparkSession, lines, folder, TITLE_RATINGS)
    return landing.store_folder(folder, TITLE_RATINGS)


def _streamed(lines, folder):
    fields = F.array(*TITLE_RATINGS.raw_columns).alias("fields")
    ingest.land_batch(lines.select(F.lit(TITLE_RATINGS.label).alias("asset_label"), SNAPSHOT_DATE, LANDED_AT, fields), 0, folder)
    return folder


@pytest.mark.parametrize("write", [_version, _landed, _streamed])
def test_rows_of_one_task_are_spread_over_files(spark, scratch, write):
    # Made-up ratings, all written by one task.
    lines = spark.range(0, ROWS, 1, 1).select(
        F.concat(F.lit("tt"), "id").alias("tconst"),
        F.lit("7.0").alias("averageRating"),
        F.lit("10").alias("numVotes"),
        F.lit(dt.date(2027, 1, 1)).alias(SNAPSHOT_DATE),
        F.lit("2027-01-01 02:00:00").cast("timestamp_ntz").alias(LANDED_AT),
    )
    stored = spark.read.parquet(write(lines, scratch))
    files = [r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()]
    assert sum(files) == ROWS
    assert max(files) <= 500_000
