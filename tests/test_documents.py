"""Title records, the reports over them, steps between performers and broken landings, against plain loops."""

import os
from collections import defaultdict

import pytest

from compare import duckdb_rows, rows_match
from marquee.assets import ASSETS
from marquee.plans import costars, documents
from marquee.sources import landing, tables
from plain_view import PlainDay

DAYS = (None, "2027-01-02")


def last(values):
    """Ascending, with None last."""
    return [(v is None, v if v is not None else "") if isinstance(v, str) or v is None else (False, v) for v in values]


def plain_documents(root, day):
    rows = PlainDay(root, day).rows
    titles, ratings, credits, names = defaultdict(set), defaultdict(set), defaultdict(set), defaultdict(set)
    for t in rows["titles"]:
        titles[t["tconst"]].add(tuple(t.values()))
    for r in rows["ratings"]:
        ratings[r["tconst"]].add(tuple(r.values())[1:])
    for c in rows["credits"]:
        credits[c["tconst"]].add(tuple(c.values())[1:])
    # People without any listed title have no typed row, but a name.
    when = f"DATE '{day}'" if day else "DATE '2027-01-03'"
    named = f"FROM raw_name_basics WHERE snapshot_date = {when} AND landed_at = (SELECT max(landed_at) FROM raw_name_basics WHERE snapshot_date = {when})"
    for nconst, name in duckdb_rows(root, f"SELECT nconst, primaryName {named} AND primaryName NOT IN ('', '\\N')")[1]:
        names[nconst].add(name)
    found = []
    for tconst, versions in titles.items():
        rated = ratings.get(tconst, ())
        if tconst is None or len(versions) > 1 or len(rated) > 1:
            continue
        cast = sorted(credits.get(tconst, ()), key=last)
        cast = [(o, n, min(names.get(n, ()), key=str.encode, default=None), *rest) for o, n, *rest in cast]
        found.append((*next(iter(versions)), *(next(iter(rated)) if rated else (None, None)), cast))
    return found


@pytest.mark.parametrize("day", DAYS)
@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_title_documents(spark, request, scratch, folder, day):
    root, ns = request.getfixturevalue(folder), f"documents_{folder}_{(day or 'last')[-2:]}"
    got = [(*r[:-1], [tuple(c) for c in r.credits]) for r in documents.title_documents(spark, root, day, scratch, ns).collect()]
    want = plain_documents(root, day)
    assert sorted(got, key=lambda r: r[0]) == sorted(want, key=lambda r: r[0]) and want
    apart = {r.tconst for r in tables.read_published(spark, documents.SET_ASIDE_TABLE, ns).collect()}
    everything = {t["tconst"] for t in PlainDay(root, day).rows["titles"]} - {None}
    assert apart == everything - {r[0] for r in want}


@pytest.mark.parametrize("day", DAYS)
def test_genre_report(spark, odd, day):
    groups = defaultdict(list)
    for row in plain_documents(odd, day):
        year, genres, rating, votes = row[5], row[8], row[9], row[10]
        for g in {None} if genres is None else set(genres.split(",")):
            groups["genre_year", g, year].append((rating, votes))
            groups["genre", g, None].append((rating, votes))
        groups["year", None, year].append((rating, votes))
        groups["all", None, None].append((rating, votes))
    want = []
    for key, rows in groups.items():
        ratings, votes = [r for r, _ in rows if r is not None], [v for _, v in rows if v is not None]
        want.append((*key, len(rows), len(ratings), sum(ratings) / len(ratings) if ratings else None, sum(votes) if votes else None))
    ok, message = rows_match([tuple(r) for r in documents.genre_report(spark, odd, day).collect()], want)
    assert ok, message


def plain_distances(pairs, start):
    people, titles = defaultdict(set), defaultdict(set)
    for n, t in pairs:
        people[t].add(n)
        titles[n].add(t)
    found, newest = ({start: 0}, [start]) if start in titles else ({}, [])
    while newest:
        newest = [m for n in newest for t in titles[n] for m in people[t] if m not in found and not found.update({m: found[n] + 1})]
    return {(n, found.get(n)) for n in titles}


@pytest.mark.parametrize("start", ["nm4999999999", "nobody"])
def test_costar_distance(spark, odd, start):
    credits = PlainDay(odd).rows["credits"]
    pairs = {(c["nconst"], c["tconst"]) for c in credits if c["category"] in ("actor", "actress") and c["nconst"] and c["tconst"]}
    got = [tuple(r) for r in costars.costar_distance(spark, odd, start).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_distances(pairs, start)


def test_long_chains_of_costars(spark):
    # Made-up credits: a chain of 25 people, each sharing one title with the next, and one apart.
    pairs = [(f"n{i}", f"t{i + j}") for i in range(25) for j in (0, 1)] + [("n99", "t99"), (None, "t1"), ("n1", None)]
    rows = spark.createDataFrame(pairs, "nconst string, tconst string")
    want = {(f"n{i}", i) for i in range(25)} | {("n99", None)}
    assert {tuple(r) for r in costars.distances(rows, "n0").collect()} == want
    assert costars.distances(rows.limit(0), "n0").collect() == []


def plain_broken(rows, share):
    """asset to {(landed_at, day): ids} in, one row per landing out."""
    found = set()
    for asset, landings in rows.items():
        sound = None
        for key in sorted(landings):
            ids = landings[key]
            lost = len(landings[sound] - ids) if sound else None
            broken = bool(sound) and lost > share * len(landings[sound])
            found.add((asset, key[1], key[0], len(ids), sound and sound[0], lost, len(ids - landings[sound]) if sound else None, broken))
            sound = sound if broken else key
    return found


@pytest.mark.parametrize("share", [0.1, 0.0, 0.6])
def test_broken_landings(spark, odd, share):
    rows = {}
    for a in ASSETS:
        path = os.path.join(odd, f"{a.raw_table}.parquet")
        for at, day, key in duckdb_rows(odd, f"SELECT DISTINCT landed_at, snapshot_date, {a.raw_columns[0]} FROM '{path}'")[1]:
            rows.setdefault(a.name, {}).setdefault((at, day), set()).add(key)
    got = {tuple(r) for r in landing.broken_landings(spark, odd, share).collect()}
    assert got == plain_broken(rows, share)
    assert share or any(r[-1] for r in got)
