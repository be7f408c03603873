"""The credit view and rankings on small hand-built tables, against a brute-force computation."""

from fractions import Fraction

import pytest

from marquee.assets import NAME_BASICS
from marquee.plans import credits as C

TITLES = "tconst string, runtimeMinutes int"
RATINGS = "tconst string, averageRating double"
CREDITS = "tconst string, nconst string, category string"
PEOPLE = "nconst string, primaryName string, tconst string"

# Made-up catalogue rows covering each rule of the view and the ranking.
TITLE_ROWS = [("t1", 100), ("t2", 90), ("t3", None), ("t4", 80), ("t5", 70), ("t6", 60), ("t7", 50), ("t8", 40)]
RATING_ROWS = [("t1", 7.3), ("t2", 7.3), ("t3", 9.0), ("t4", None), ("t5", 7.2), ("t6", 7.4), ("t7", 8.0), ("t9", 5.0)]
CREDIT_ROWS = [
    ("t1", "n1", "actor"), ("t1", "n1", "actor"),            # a repeated credit counts once
    ("t2", "n1", "actor"),
    ("t3", "n1", "actor"),                                   # no runtime: drops out
    ("t4", "n2", "actress"),                                 # NULL rating: counted and summed, not averaged
    ("t5", "n3", "actor"), ("t6", "n3", "actor"),
    ("t1", "n4", "actor"),                                   # namesake of n1 on a shared title
    ("t7", "n5", "Actor"), ("t7", "n5", "actor "),           # not acting categories
    ("t8", "n6", "actor"),                                   # not listed by the person
    ("t7", "n7", "actor"), ("t7", "n7", "actress"),          # one NULL name, both professions
    ("t9", "n8", "actor"),                                   # rated but no title row
    (None, "n1", "actor"),
]
PEOPLE_ROWS = [
    ("n1", "Ann", "t1"), ("n1", "Ann", "t2"), ("n1", "Ann", "t3"),
    ("n2", "Bea", "t4"),
    ("n3", "Cid", "t5"), ("n3", "Cid", "t6"),
    ("n4", "Ann", "t1"),
    ("n5", "Dee", "t7"),
    ("n6", "Eve", "t1"),
    ("n7", None, "t7"),
    ("n8", "Fay", "t9"),
    ("n1", "Ann", None),
]


@pytest.fixture(scope="module")
def tables(spark):
    return {
        "titles": spark.createDataFrame(TITLE_ROWS, TITLES),
        "ratings": spark.createDataFrame(RATING_ROWS, RATINGS),
        "credits": spark.createDataFrame(CREDIT_ROWS, CREDITS),
        "people": spark.createDataFrame(PEOPLE_ROWS, PEOPLE),
    }


def brute_view():
    rated = [(t, rt, r) for t, rt in TITLE_ROWS if rt is not None for t2, r in RATING_ROWS if t2 == t]
    acting = {
        (name, t, cat)
        for n, name, t in PEOPLE_ROWS
        for t2, n2, cat in CREDIT_ROWS
        if t is not None and t == t2 and n == n2 and cat in ("actor", "actress")
    }
    return sorted(
        ((name, t, cat, rt, r) for name, t, cat in acting for t2, rt, r in rated if t2 == t), key=str
    )


def brute_board(profession):
    groups = {}
    for name, t, cat, rt, r in brute_view():
        if cat == profession:
            groups.setdefault(name, []).append((t, rt, r))
    out = []
    for name, rows in groups.items():
        ratings = [Fraction(repr(r)) for _, _, r in rows if r is not None]
        score = float(sum(ratings) / len(ratings)) if ratings else None
        out.append((name, score, len({t for t, _, _ in rows}), sum(rt for _, rt, _ in rows)))
    return sorted(out, key=lambda x: (x[1] is not None, -(x[1] or 0), x[0] is None, x[0] or ""))


def test_view_follows_the_rules(tables):
    got = sorted((tuple(r) for r in C.credit_details(tables).collect()), key=str)
    assert got == brute_view()


@pytest.mark.parametrize("profession", ["actor", "actress"])
def test_leaderboard_matches_brute_force_in_order(tables, profession):
    got = [tuple(r) for r in C.leaderboard(tables, profession).collect()]
    assert got == brute_board(profession)


def test_equal_means_tie_and_break_by_name(spark):
    # Ann's mean (7.3 + 7.3) / 2 and Cid's (7.2 + 7.4) / 2 are equal; Ann comes first.
    titles = spark.createDataFrame([(f"t{i}", 10) for i in range(1, 7)], TITLES)
    ratings = spark.createDataFrame([("t1", 7.3), ("t2", 7.3), ("t3", 7.2), ("t4", 7.4), ("t5", 7.1), ("t6", 7.5)], RATINGS)
    credits = spark.createDataFrame([(f"t{i}", n, "actor") for i, n in [(1, "a"), (2, "a"), (3, "c"), (4, "c"), (5, "b"), (6, "b")]], CREDITS)
    people = spark.createDataFrame([(n, nm, f"t{i}") for i, n, nm in [(1, "a", "Ann"), (2, "a", "Ann"), (3, "c", "Cid"), (4, "c", "Cid"), (5, "b", "Bob"), (6, "b", "Bob")]], PEOPLE)
    board = C.leaderboard({"titles": titles, "ratings": ratings, "credits": credits, "people": people}).collect()
    assert [r["name"] for r in board] == ["Ann", "Bob", "Cid"]
    assert board[0]["score"] == board[1]["score"] == board[2]["score"] == 7.3


def test_all_professions_ranks_are_positions(tables):
    got = C.leaderboard_all_professions(tables).collect()
    for profession in ("actor", "actress"):
        rows = sorted((r for r in got if r["category"] == profession), key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert [(r["name"], r["score"], r["number_of_titles_as_principal"], r["total_runtime_minutes"]) for r in rows] == brute_board(profession)


def test_repeating_credits_changes_nothing(tables):
    doubled = dict(tables, credits=tables["credits"].unionAll(tables["credits"]).repartition(5))
    assert C.leaderboard(doubled).collect() == C.leaderboard(tables).collect()


@pytest.mark.parametrize("bad", ["Actor", "director", " actor", "", None, 1])
def test_invalid_profession_raises(tables, bad):
    with pytest.raises(ValueError):
        C.leaderboard(tables, bad)
    with pytest.raises(ValueError):
        C.check_profession(bad)


def test_known_for_list_splits_on_every_comma(spark):
    people = spark.createDataFrame(
        [("n1", "A", "a,,a, b,"), ("n2", "B", None), ("n3", "C", "tt1")],
        "nconst string, primaryName string, knownForTitles string",
    )
    rows = NAME_BASICS.transform(people).orderBy("nconst").collect()
    assert [(r["nconst"], r["tconst"]) for r in rows] == [
        ("n1", "a"), ("n1", ""), ("n1", "a"), ("n1", " b"), ("n1", ""), ("n3", "tt1")
    ]


def test_view_ranking_matches_table_ranking(tables):
    view = C.credit_details(tables)
    for profession in ("actor", "actress"):
        assert C.leaderboard_from_view(view, profession).collect() == C.leaderboard(tables, profession).collect()


def test_rated_titles_pairs_every_repeat(spark):
    titles = spark.createDataFrame([("t1", 10), ("t1", 20), ("t2", None), (None, 5)], TITLES)
    ratings = spark.createDataFrame([("t1", 5.0), ("t1", 6.0), (None, 1.0)], RATINGS)
    got = sorted(tuple(r) for r in C.rated_titles(titles, ratings).collect())
    assert got == [("t1", 10, 5.0), ("t1", 10, 6.0), ("t1", 20, 5.0), ("t1", 20, 6.0)]


def test_huge_ratings_have_the_same_mean(spark):
    titles = spark.createDataFrame([("t1", 10), ("t2", 20), ("t3", 30)], TITLES)
    ratings = spark.createDataFrame([("t1", 1.0e30), ("t2", 3.0), ("t3", 5.0)], RATINGS)
    credits = spark.createDataFrame([("t1", "a", "actor"), ("t2", "a", "actor"), ("t3", "b", "actor")], CREDITS)
    people = spark.createDataFrame([("a", "Ann", "t1"), ("a", "Ann", "t2"), ("b", "Bob", "t3")], PEOPLE)
    tables = {"titles": titles, "ratings": ratings, "credits": credits, "people": people}
    board = C.leaderboard(tables).collect()
    assert [(r["name"], r["score"]) for r in board] == [("Ann", (1.0e30 + 3.0) / 2), ("Bob", 5.0)]
    view = C.leaderboard_from_view(C.credit_details(tables)).collect()
    assert [(r["name"], r["score"]) for r in view] == [("Ann", (1.0e30 + 3.0) / 2), ("Bob", 5.0)]


def test_repeated_title_and_rating_rows_rank_as_their_pairings(spark):
    # A made-up day failing its key check: t1 has three title rows and two rating rows.
    titles = spark.createDataFrame([("t1", 10), ("t1", 20), ("t1", 20), ("t2", 5), ("t2", None)], TITLES)
    ratings = spark.createDataFrame([("t1", 6.0), ("t1", None), ("t1", 8.5), ("t2", 7.0), ("t2", 7.0)], RATINGS)
    credits = spark.createDataFrame([("t1", "a", "actor"), ("t2", "a", "actor"), ("t2", "b", "actress")], CREDITS)
    people = spark.createDataFrame([("a", "Ann", "t1"), ("a", "Ann", "t2"), ("b", "Bea", "t2")], PEOPLE)
    tables = {"titles": titles, "ratings": ratings, "credits": credits, "people": people}
    view = C.credit_details(tables)
    assert view.count() == 3 * 3 + 1 * 2 + 1 * 2
    for profession in ("actor", "actress"):
        assert C.leaderboard(tables, profession).collect() == C.leaderboard_from_view(view, profession).collect()
    all_ranked = {(r["category"], r["name"]): r for r in C.leaderboard_all_professions(tables).collect()}
    ann = all_ranked[("actor", "Ann")]
    assert ann["total_runtime_minutes"] == (10 + 20 + 20) * 3 + 5 * 2
    assert ann["number_of_titles_as_principal"] == 2
