"""A small hand-checked catalogue, from dump files to rankings, under both typings."""

import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from marquee.assets import NAME_BASICS, TITLE_BASICS, TITLE_PRINCIPALS, TITLE_RATINGS
from marquee.functions.records import leaderboard_record
from marquee.operators.cleaning import typed
from marquee.plans import credits as C
from marquee.sources import tsv

# Made-up dump files for the test; "|" stands for a tab, "\N" is the missing marker.
DUMPS = {
    TITLE_BASICS: r"""tconst|titleType|primaryTitle|originalTitle|isAdult|startYear|endYear|runtimeMinutes|genres
tt01|movie|Alpha|Alpha|0|2001|\N|100|Drama,Crime
tt02|movie|Beta|Beta|0|2002|\N|90|Comedy
tt03|tvSeries|Gamma|Gamma|0|2003|2005|30|\N
tt04|movie|No Runtime|No Runtime|0|2004|\N|\N|Drama
tt05|movie|Unrated|Unrated|0|2005|\N|80|Drama
tt06|movie|Flagged|Flagged|1|2006|\N|60|Drama
tt07|movie|Null Rating|Null Rating|0|2007|\N|50|Drama
tt08|movie|"Open quote|Open quote|0|2008|\N|40|Drama
tt09|movie|Not Listed|Not Listed|0|2009|\N|120|Drama""",
    TITLE_RATINGS: r"""tconst|averageRating|numVotes
tt01|8.0|1000
tt02|6.0|10
tt03|9.0|5
tt04|7.0|50
tt06|7.1|20
tt07|\N|0
tt08|5.0|30
tt09|2.0|40
tt99|4.0|7""",
    NAME_BASICS: r"""nconst|primaryName|birthYear|deathYear|primaryProfession|listedTitles
nm01|Sam Lee|1970|\N|actor,producer|tt01,tt02,tt04,tt05
nm02|Sam Lee|1985|\N|actor|tt01,tt03
nm03|Ria Cole|1940|2020|actress|tt01,tt06
nm04|Kit Moss|\N|\N|actor|\N
nm05|Dee Rao|1960|\N|actor,director|tt01
nm06|Alex Kim|1990|\N|\N|tt02,tt03
nm07|Noa Vale|1991|\N|actor|tt07
nm08|Zoë Quinn|1992|\N|actress|tt08
nm09|\N|\N|\N|actor|tt02
nm10|Lou Park|1975|\N|actor|tt01,tt07,tt09""",
    TITLE_PRINCIPALS: r"""tconst|ordering|nconst|category|job|characters
tt01|1|nm01|actor|\N|["Hero"]
tt01|2|nm01|actor|\N|["Twin"]
tt01|3|nm02|actor|\N|\N
tt01|4|nm03|actress|\N|\N
tt01|5|nm04|actor|\N|\N
tt01|6|nm05|director|director|\N
tt01|7|nm10|actor|\N|\N
tt02|1|nm01|actor|\N|\N
tt02|2|nm06|actor|\N|\N
tt02|3|nm09|actor|\N|\N
tt03|1|nm02|actor|\N|\N
tt03|2|nm06|actress|\N|\N
tt04|1|nm01|actor|\N|\N
tt05|1|nm01|actor|\N|\N
tt06|1|nm03|actress|\N|\N
tt07|1|nm07|actor|\N|\N
tt07|2|nm10|actor|\N|\N
tt08|1|nm08|actress|\N|\N
tt09|1|nm01|actor|\N|\N""",
}
KEYS = {TITLE_BASICS: "titles", TITLE_RATINGS: "ratings", TITLE_PRINCIPALS: "credits", NAME_BASICS: "people"}

EXPECTED = {
    "actor": [
        ("Noa Vale", None, 1, 50),
        ("Lou Park", 8.0, 2, 150),
        ("Sam Lee", 23.0 / 3, 3, 220),
        ("Alex Kim", 6.0, 1, 90),
        (None, 6.0, 1, 90),
    ],
    "actress": [("Alex Kim", 9.0, 1, 30), ("Ria Cole", 7.55, 2, 160), ("Zoë Quinn", 5.0, 1, 40)],
}


@pytest.fixture(scope="module")
def lines(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    out = {}
    for asset, text in DUMPS.items():
        folder = os.path.join(root, asset.label)
        os.makedirs(folder)
        with gzip.open(os.path.join(folder, asset.file_name), "wt", encoding="utf-8") as f:
            f.write(text.replace("|", "\t") + "\n")
        out[asset] = tsv.read_dump(spark, folder, asset)
    return out


def tables_of(lines, profile):
    return {KEYS[a]: typed(df, a, profile) for a, df in lines.items()}


@pytest.mark.parametrize("profession", ["actor", "actress"])
def test_golden_leaderboard(lines, profession):
    got = [tuple(r) for r in C.leaderboard(tables_of(lines, "clean"), profession).collect()]
    assert got == EXPECTED[profession]


def test_golden_counts_under_both_typings(lines):
    clean, compat = tables_of(lines, "clean"), tables_of(lines, "compat")
    assert clean["people"].count() == 17 and compat["people"].count() == 18
    assert clean["titles"].where(F.col("isAdult").isNotNull()).count() == 9
    assert compat["titles"].where(F.col("isAdult").isNotNull()).count() == 0
    assert C.credit_details(clean).count() == 12 and C.credit_details(compat).count() == 11
    names = {k: t["people"].where(F.col("nconst") == "nm09").first()["primaryName"] for k, t in (("clean", clean), ("compat", compat))}
    assert names == {"clean": None, "compat": "\\N"}
    assert lines[NAME_BASICS].where("ragged").count() == 0


def test_golden_records(lines):
    board = C.leaderboard(tables_of(lines, "clean"), "actor").select(leaderboard_record().alias("r")).collect()
    records = [json.loads(r["r"]) for r in board]
    assert records[0] == {"name": "Noa Vale", "score": None, "number_of_titles_as_principal": 1, "total_runtime_minutes": 50}
    assert records[4]["name"] is None and records[4]["score"] == 6.0


def test_header_only_dumps_give_empty_tables(spark, tmp_path):
    tables = {}
    for asset in DUMPS:
        folder = tmp_path / asset.label
        folder.mkdir()
        with gzip.open(folder / asset.file_name, "wt", encoding="utf-8") as f:
            f.write("\t".join(asset.raw_columns) + "\n")
        tables[KEYS[asset]] = typed(tsv.read_dump(spark, str(folder), asset), asset)
    assert all(t.count() == 0 for t in tables.values())
    assert C.leaderboard(tables).count() == 0
    assert C.leaderboard_all_professions(tables).count() == 0
