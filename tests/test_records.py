"""JSON records and storage labels."""

import datetime as dt
import json

from pyspark.sql import functions as F

from marquee.functions.records import asset_label, date_label, dump_path, leaderboard_record

BOARD = "name string, score double, number_of_titles_as_principal bigint, total_runtime_minutes bigint"


def test_records_keep_null_names_and_scores_and_drop_a_null_runtime(spark):
    # Made-up ranking rows, one with a name needing escapes and non-ASCII text.
    rows = [("Zoë \"Q\" Quinn", 7.5, 2, 150), (None, None, 1, None), ("Ann", 8.0, 3, 0)]
    got = [json.loads(r[0]) for r in spark.createDataFrame(rows, BOARD).select(leaderboard_record()).collect()]
    assert got == [
        {"name": "Zoë \"Q\" Quinn", "score": 7.5, "number_of_titles_as_principal": 2, "total_runtime_minutes": 150},
        {"name": None, "score": None, "number_of_titles_as_principal": 1},
        {"name": "Ann", "score": 8.0, "number_of_titles_as_principal": 3, "total_runtime_minutes": 0},
    ]


def test_storage_labels(spark):
    df = spark.createDataFrame([("title.ratings", dt.date(2027, 1, 3)), ("name.basics", dt.date(2026, 12, 31))], "a string, d date")
    got = df.select(asset_label(F.col("a")), date_label(F.col("d")), dump_path(F.col("a"), F.col("d"))).collect()
    assert [tuple(r) for r in got] == [
        ("title_ratings", "2027-01-03", "title_ratings/2027-01-03/title.ratings.tsv.gz"),
        ("name_basics", "2026-12-31", "name_basics/2026-12-31/name.basics.tsv.gz"),
    ]
