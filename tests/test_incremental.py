"""Merging the stored view forward a day, on made-up tables with each kind of change."""

from marquee.plans import credits as C
from marquee.plans.incremental import changed_titles, merged_view

TITLES = "tconst string, runtimeMinutes int"
RATINGS = "tconst string, averageRating double"
CREDITS = "tconst string, nconst string, category string"
PEOPLE = "nconst string, primaryName string, tconst string"

# Made-up day A and day B: t1 is re-rated only, t2 gains a second rating row, t3 gains a
# credit, t4's person is renamed, t5's runtime changes, t6 is new on B, t7 does not change.
DAY_A = {
    "titles": [("t1", 10), ("t2", 20), ("t3", 30), ("t4", 40), ("t5", 50), ("t7", 70)],
    "ratings": [("t1", 5.0), ("t2", 6.0), ("t3", 7.0), ("t4", 8.0), ("t5", 9.0), ("t7", 1.0)],
    "credits": [("t1", "a", "actor"), ("t2", "a", "actor"), ("t3", "a", "actor"), ("t4", "b", "actress"),
                ("t5", "a", "actor"), ("t7", "a", "actor")],
    "people": [("a", "Ann", "t1"), ("a", "Ann", "t2"), ("a", "Ann", "t3"), ("a", "Ann", "t5"), ("a", "Ann", "t7"),
               ("c", "Cid", "t3"), ("b", "Bea", "t4")],
}
DAY_B = {
    "titles": [("t1", 10), ("t2", 20), ("t3", 30), ("t4", 40), ("t5", 55), ("t6", 60), ("t7", 70)],
    "ratings": [("t1", 5.5), ("t2", 6.0), ("t2", 6.5), ("t3", 7.0), ("t4", 8.0), ("t5", 9.0), ("t6", None), ("t7", 1.0)],
    "credits": DAY_A["credits"] + [("t3", "c", "actor"), ("t6", "a", "actor")],
    "people": [("a", "Ann", "t1"), ("a", "Ann", "t2"), ("a", "Ann", "t3"), ("a", "Ann", "t5"), ("a", "Ann", "t6"),
               ("a", "Ann", "t7"), ("c", "Cid", "t3"), ("b", "Bea R", "t4")],
}
SCHEMAS = {"titles": TITLES, "ratings": RATINGS, "credits": CREDITS, "people": PEOPLE}


def frames(spark, day):
    return {k: spark.createDataFrame(rows, SCHEMAS[k]) for k, rows in day.items()}


def test_changes_are_classified(spark):
    a, b = frames(spark, DAY_A), frames(spark, DAY_B)
    got = {r["tconst"]: r["structural"] for r in changed_titles(a, b).collect()}
    assert got == {"t1": False, "t2": True, "t3": True, "t4": True, "t5": True, "t6": True}


def test_merge_equals_the_later_view_both_ways(spark):
    a, b = frames(spark, DAY_A), frames(spark, DAY_B)
    for old, new in ((a, b), (b, a)):
        stored = C.credit_details(old)
        got = sorted(map(tuple, merged_view(stored, old, new).collect()), key=str)
        assert got == sorted(map(tuple, C.credit_details(new).collect()), key=str)
