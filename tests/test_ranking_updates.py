"""Rankings updated from changes equal rankings computed from whole dumps."""

from collections import Counter

import pytest

from marquee.plans import daily, publish, ranking_updates
from marquee.sources import tables

DAYS = ("2027-01-02", "2027-01-03")


def board(df):
    return {(r["category"], r["name"]): tuple(r)[1:2] + tuple(r)[3:] for r in df.collect()}


def plain_moves(before, after, boards):
    """What the update reports, from both whole views."""
    rows = [Counter(tuple(r) for r in v.collect()) for v in (before, after)]
    found = {}
    for row in rows[0].keys() | rows[1].keys():
        name, tconst, category = row[:3]
        titles = found.setdefault((category, name), {}).setdefault(tconst, [0, 0, False])
        titles[0] += rows[0][row]
        titles[1] += rows[1][row]
        titles[2] |= rows[0][row] != rows[1][row]
    want = {}
    for key, titles in found.items():
        moved = [t for t in titles.values() if t[2]]
        if moved:
            figures = [boards[i].get(key, (None,) * 4)[1:] for i in (0, 1)]
            counts = [sum(not t[0] for t in moved), sum(not t[1] for t in moved), sum(bool(t[0] and t[1]) for t in moved)]
            want[key] = (*[f[i] for i in range(3) for f in figures], *counts)
    return want


@pytest.mark.parametrize("folder", ["odd", "sf01"])
def test_updates_both_ways(spark, request, scratch, folder):
    root, ns = request.getfixturevalue(folder), f"updated_{folder}"
    boards = [board(daily.leaderboard_all_professions(spark, root, d)) for d in DAYS]
    views = [daily.credit_details(spark, root, d) for d in DAYS]
    moves = ranking_updates.leaderboard_update(spark, root, store=scratch, namespace=ns).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in moves} == plain_moves(*views, boards) and moves
    assert board(tables.read_published(spark, publish.LEADERBOARD_TABLE, ns)) == boards[1]
    back = ranking_updates.update_rankings(spark, root, DAYS[0], scratch, ns).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in back} == plain_moves(*views[::-1], boards[::-1])
    assert board(tables.read_published(spark, publish.LEADERBOARD_TABLE, ns)) == boards[0]
    assert ranking_updates.update_rankings(spark, root, DAYS[0], scratch, ns).count() == 0


def test_huge_ratings_leave_no_rounding(spark):
    # Made-up view rows: a rating of 1e30 would swallow the others in a plain sum.
    schema = "name string, tconst string, category string, runtimeminutes int, averagerating double"
    a = [("Ann", "t1", "actor", 10, 1e30), ("Ann", "t2", "actor", 10, 7.1), (None, "t2", "actor", 10, 7.1), ("Bo", "t3", "actor", 5, None)]
    b = [("Ann", "t2", "actor", 10, 7.1), (None, "t2", "actor", 10, 7.1), (None, "t1", "actor", 10, 3.0)]
    old, new = spark.createDataFrame(a, schema), spark.createDataFrame(b, schema)
    for x, y in ((old, new), (new, old)):
        found = ranking_updates.updated_sums(ranking_updates.name_sums(x), x, y, y)
        assert sorted(map(repr, found.collect())) == sorted(map(repr, ranking_updates.name_sums(y).collect()))


def test_digests_tell_what_the_view_depends_on(spark):
    made = {
        "titles": ("tconst string, runtimeMinutes int", [("t", 10), ("u", None)]),
        "ratings": ("tconst string, averageRating double", [("t", 5.0)]),
        "credits": ("tconst string, nconst string, category string", [("t", "a", "actor"), ("t", "b", "writer")]),
        "people": ("nconst string, primaryName string, tconst string", [("a", None, "t")]),
    }

    def digests(**changes):
        rows = {k: spark.createDataFrame(changes.get(k, rows), schema) for k, (schema, rows) in made.items()}
        return {tuple(r) for r in ranking_updates.title_digests(rows).collect()}

    same = digests()
    assert digests(credits=[("t", "a", "actor")] * 2 + [(None, "a", "actor")], people=[("a", None, "t")] * 3) == same
    for change in (
        {"titles": [("t", 10), ("t", 10)]}, {"ratings": [("t", 5.0)] * 2}, {"ratings": [("t", None)]},
        {"credits": [("t", "a", "actress")]}, {"people": [("a", "", "t")]}, {"people": [("a", None, "t"), ("a", "A", "t")]},
    ):
        assert digests(**change) != same
