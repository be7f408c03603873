"""Typing dump text: the repaired typing, and the compat typing checked against Spark's CSV reader."""

import math

import pytest
from pyspark.sql import functions as F

from marquee.assets import TITLE_BASICS
from marquee.functions.typing import as_double, as_flag, as_float_widened, as_int, as_text
from marquee.operators.cleaning import type_fields


def one(spark, expr, text):
    return spark.createDataFrame([(text,)], "t string").select(expr(F.col("t")).alias("v")).first()["v"]


@pytest.mark.parametrize(
    "text, value",
    [
        ("12", 12), (" 12 ", 12), ("+5", 5), ("-5", -5), ("0007", 7), ("2147483647", 2147483647),
        ("2147483648", None), ("-2147483649", None), ("1.5", None), ("abc", None), ("\\N", None),
        ("", None), (None, None), ("1 2", None), ("99999", 99999),
    ],
)
def test_integers(spark, text, value):
    assert one(spark, as_int, text) == value


@pytest.mark.parametrize(
    "text, value",
    [
        ("7.1", 7.1), (" 9.0", 9.0), ("11.5", 11.5), ("10", 10.0), (".5", 0.5), ("-1.25", -1.25),
        ("7,5", None), ("abc", None), ("1e5", None), ("NaN", None), ("Infinity", None), ("\\N", None), ("", None),
    ],
)
def test_ratings(spark, text, value):
    assert one(spark, as_double, text) == value


@pytest.mark.parametrize(
    "text, value",
    [("0", False), ("1", True), ("true", True), ("FALSE", False), ("True", True), (" 1", None), ("2", None),
     ("\\N", None), ("", None), (None, None), ("yes", None)],
)
def test_flags(spark, text, value):
    assert one(spark, as_flag, text) == value


@pytest.mark.parametrize("text, value", [("abc", "abc"), ("\\N", None), ("", None), (None, None), (' "x', ' "x'), ("a ", "a ")])
def test_text_kept_as_written(spark, text, value):
    assert one(spark, as_text, text) == value


def test_widened_rating_is_the_nearest_float(spark):
    assert one(spark, as_float_widened, "7.1") == 7.099999904632568
    assert one(spark, as_float_widened, "8.0") == 8.0
    assert one(spark, as_float_widened, "x") is None


# Made-up title lines for the test, with the quirks the dumps carry.
COMPAT_LINES = [
    ["tt1", "movie", "Plain", "Plain", "0", "1999", "\\N", "90", "Drama"],
    ["tt2", "short", '"Quoted"', "Orig", "1", "2001", "2002", "12", "Comedy,Drama"],
    ["tt3", "movie", '"Unclosed start', "Other", "true", "2005", "\\N", "101", "\\N"],
    ["tt4", "movie", "Mid\"quote", "x", "FALSE", " 1999", "abc", "-5", ""],
    ["tt5", "tvSeries", "Ends early"],
    ["tt6", "video", "\\N", "\\N", "\\N", "\\N", "\\N", "\\N", "\\N"],
    ["tt7", "movie", "Two", '"Unclosed in original', "0", "2010", "\\N", "88", "Action"],
    ["tt8", "tvEpisode", '"Episode #9.8', '"Episode #9.8', "0", "1990", "\\N", "57", "Adult,Action"],
    ["tt9", "movie", '""', 'say "hi"', "1", "1999", "\\N", "7", "Drama"],
]


def test_compat_typing_matches_spark_csv_reader(spark, scratch):
    path = f"{scratch}/titles.tsv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("\t".join(TITLE_BASICS.raw_columns) + "\n")
        for line in COMPAT_LINES:
            f.write("\t".join(line) + "\n")
    schema = ", ".join(f"{f.name} {f.kind}" for f in TITLE_BASICS.fields)
    # The plain read: a header, tabs and a fixed schema; every other option is Spark's default.
    want = spark.read.schema(schema).options(header=True, sep="\t").csv(path)
    want = want.select([F.col(f.name).cast("double") if f.kind == "double" else F.col(f.name) for f in TITLE_BASICS.fields])
    raw = spark.createDataFrame(
        [tuple(line + [None] * (9 - len(line))) for line in COMPAT_LINES],
        ", ".join(f"{c} string" for c in TITLE_BASICS.raw_columns),
    )
    got = type_fields(raw, TITLE_BASICS, "compat")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_clean_typing_keeps_quotes_and_repairs_markers(spark):
    raw = spark.createDataFrame(
        [tuple(line + [None] * (9 - len(line))) for line in COMPAT_LINES],
        ", ".join(f"{c} string" for c in TITLE_BASICS.raw_columns),
    )
    rows = {r["tconst"]: r for r in type_fields(raw, TITLE_BASICS, "clean").collect()}
    assert rows["tt3"]["primaryTitle"] == '"Unclosed start'
    assert rows["tt3"]["runtimeMinutes"] == 101
    assert rows["tt1"]["isAdult"] is False and rows["tt1"]["endYear"] is None
    assert rows["tt4"]["startYear"] == 1999 and rows["tt4"]["endYear"] is None and rows["tt4"]["runtimeMinutes"] == -5
    assert rows["tt4"]["genres"] is None
    assert rows["tt5"]["primaryTitle"] == "Ends early" and rows["tt5"]["isAdult"] is None
    assert all(rows["tt6"][c] is None for c in ("primaryTitle", "isAdult", "startYear", "genres"))


def test_unknown_profile_is_rejected(spark):
    raw = spark.createDataFrame([("tt1",) + (None,) * 8], ", ".join(f"{c} string" for c in TITLE_BASICS.raw_columns))
    with pytest.raises(ValueError):
        type_fields(raw, TITLE_BASICS, "lenient")


def test_nan_never_appears(spark):
    assert not math.isnan(one(spark, as_double, "0.0"))


def test_numbers_end_with_their_last_digit(spark):
    texts = ["120", "120\n", "120\r", " 7.5 ", "7.5\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(as_int(F.col("t")), as_double(F.col("t")))
    assert [tuple(r) for r in rows.collect()] == [(120, 120.0), (None, None), (None, None), (None, 7.5), (None, None)]
