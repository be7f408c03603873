"""Reports over the small hand-checked catalogue, with every expected row worked out by hand."""

import datetime as dt

import pytest
from test_golden import DUMPS, EXPECTED

from marquee.assets import NAME_BASICS, TITLE_BASICS, TITLE_PRINCIPALS, TITLE_RATINGS
from marquee.plans import daily, publish
from marquee.sources import landing
from marquee.streaming.ingest import raw_schema

DAY, BROKEN_OFF, WHOLE = dt.date(2027, 1, 1), dt.datetime(2027, 1, 1, 1), dt.datetime(2027, 1, 1, 2)
# Made up for the test: a title line that ended early, and a credit line that is there already.
MORE = {TITLE_BASICS: ["tt10|short|Cut"], TITLE_PRINCIPALS: [r"tt01|6|nm05|director|director|\N"]}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landed"))
    for asset, text in DUMPS.items():
        lines = [line.split("|") for line in text.split("\n")[1:] + MORE.get(asset, [])]
        landed = [(line, WHOLE) for line in lines]
        if asset is TITLE_RATINGS:
            landed += [(line, BROKEN_OFF) for line in lines[:2]]
        rows = [(*line, *[None] * (len(asset.raw_columns) - len(line)), DAY, at) for line, at in landed]
        spark.createDataFrame(rows, raw_schema(asset)).write.parquet(f"{folder}/{asset.raw_table}.parquet")
    return folder


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_known_for_coverage(spark, root):
    # Kit Moss lists no title, and Sam Lee does not list tt09.
    assert rows(daily.known_for_coverage(spark, root)) == [("actor", 14, 12, 2), ("actress", 4, 4, 0)]


def test_merged_namesakes(spark, root):
    # One Sam Lee acts in the listed tt01, tt02, tt04 and tt05, the other in tt01 and tt03.
    assert rows(daily.merged_namesakes(spark, root)) == [("actor", "Sam Lee", 2, 5)]


def test_landing_audit(spark, root):
    assert rows(landing.landing_audit(spark, root)) == [
        (NAME_BASICS.name, DAY, WHOLE, 10, True, None),
        (TITLE_BASICS.name, DAY, WHOLE, 10, True, None),
        (TITLE_PRINCIPALS.name, DAY, WHOLE, 20, True, None),
        (TITLE_RATINGS.name, DAY, BROKEN_OFF, 2, False, -7),
        (TITLE_RATINGS.name, DAY, WHOLE, 9, True, None),
    ]


def test_quarantined_lines(spark, root, scratch):
    assert rows(publish.quarantine_ragged(spark, root, store=scratch, namespace="by_hand")) == [(TITLE_BASICS.name, "tt10", 3)]


def test_distinct_rows(spark, root):
    kept = daily.distinct_rows(spark, root)
    assert kept.count() == 19
    assert kept.where("category = 'director'").select("tconst", "nconst", "ordering").collect() == [("tt01", "nm05", 6)]


def test_exported_rankings(spark, root, scratch):
    board = publish.leaderboard_export(spark, root, store=scratch, namespace="by_hand").collect()
    for profession, expected in EXPECTED.items():
        ranked = sorted((r for r in board if r["category"] == profession), key=lambda r: r["rank"])
        columns = ("name", "score", "number_of_titles_as_principal", "total_runtime_minutes")
        assert [tuple(r[c] for c in columns) for r in ranked] == expected
        assert [r["rank"] for r in ranked] == list(range(1, len(expected) + 1))
