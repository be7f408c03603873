"""Any dataset declared as an Asset runs through the same extract, type, transform, check and load steps."""

import datetime as dt

from pyspark.sql import functions as F

from marquee.assets import Asset, Field
from marquee.plans import publish
from marquee.sources import tables

# A made-up fifth dataset for the test: alternative titles per region.
AKAS = Asset(
    name="title.akas",
    raw_table="raw_title_akas",
    fields=(Field("titleId", "string"), Field("ordering", "int"), Field("title", "string"), Field("region", "string")),
    table="title_akas",
    key=None,
    id_columns=("titleId",),
    transform=lambda df: df.where(F.col("region").isNotNull()),
)
KEYED = Asset(
    name="title.akas.keyed",
    raw_table="raw_title_akas",
    fields=AKAS.fields,
    table="title_akas_keyed",
    key="titleId",
    id_columns=("titleId",),
)
SCHEMA = "titleId string, ordering string, title string, region string, snapshot_date date, landed_at timestamp_ntz"
DAY, AT = dt.date(2027, 1, 3), dt.datetime(2027, 1, 3, 4, 0)


def test_declared_asset_is_typed_transformed_and_published(spark, scratch):
    rows = [
        ("tt1", "1", "Alpha", "US", DAY, AT),
        ("tt1", "2", "Alfa", "\\N", DAY, AT),
        ("tt2", " 3", "Beta", "GB", DAY, AT),
        ("tt9", "1", "Old", "FR", DAY, dt.datetime(2027, 1, 3, 1, 0)),
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/raw/raw_title_akas.parquet")
    report = {r["asset"]: r for r in publish.asset_job(spark, f"{scratch}/raw", (AKAS, KEYED), store=f"{scratch}/store", namespace="akas").collect()}
    assert report["title.akas"]["rows_read"] == 3 and report["title.akas"]["rows_loaded"] == 2
    assert report["title.akas"]["published"] is True
    # The keyed variant repeats tt1, so it is refused and nothing is written.
    assert report["title.akas.keyed"]["bad_keys"] == 2 and report["title.akas.keyed"]["published"] is False
    assert tables.published_location(spark, "title_akas_keyed", "akas") is None
    got = sorted(tuple(r) for r in tables.read_published(spark, "title_akas", "akas").collect())
    assert got == [("tt1", 1, "Alpha", "US"), ("tt2", 3, "Beta", "GB")]
