"""The ranking on generated small catalogues against a brute-force computation of its rules."""

from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marquee.plans import credits as C

TITLE_IDS = ["t1", "t2", "t3", "t4"]
PEOPLE_IDS = ["n1", "n2", "n3"]

catalogue = st.fixed_dictionaries(
    {
        "titles": st.lists(st.tuples(st.sampled_from(TITLE_IDS), st.sampled_from([10, 25, None])), max_size=6),
        "ratings": st.lists(st.tuples(st.sampled_from(TITLE_IDS), st.sampled_from([7.3, 7.2, 7.4, 5.0, None])), max_size=6),
        "credits": st.lists(
            st.tuples(st.sampled_from(TITLE_IDS), st.sampled_from(PEOPLE_IDS), st.sampled_from(["actor", "actress", "Actor"])),
            max_size=10,
        ),
        "people": st.lists(
            st.tuples(st.sampled_from(PEOPLE_IDS), st.sampled_from(["Ann", "Bob", None]), st.sampled_from(TITLE_IDS)),
            max_size=8,
        ),
    }
)
SCHEMAS = {
    "titles": "tconst string, runtimeMinutes int",
    "ratings": "tconst string, averageRating double",
    "credits": "tconst string, nconst string, category string",
    "people": "nconst string, primaryName string, tconst string",
}


def brute(cat, profession):
    rated = [(t, rt, r) for t, rt in cat["titles"] if rt is not None for t2, r in cat["ratings"] if t2 == t]
    acting = {
        (name, t, c)
        for n, name, t in cat["people"]
        for t2, n2, c in cat["credits"]
        if t == t2 and n == n2 and c == profession
    }
    groups = {}
    for name, t, _ in acting:
        for t2, rt, r in rated:
            if t2 == t:
                groups.setdefault(name, []).append((t, rt, r))
    out = []
    for name, rows in groups.items():
        ratings = [Fraction(repr(r)) for _, _, r in rows if r is not None]
        score = float(sum(ratings) / len(ratings)) if ratings else None
        out.append((name, score, len({t for t, _, _ in rows}), sum(rt for _, rt, _ in rows)))
    return sorted(out, key=lambda x: (x[1] is not None, -(x[1] or 0), x[0] is None, x[0] or ""))


def test_ranking_follows_its_rules(spark):
    @settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(cat=catalogue)
    def check(cat):
        tables = {k: spark.createDataFrame(v, SCHEMAS[k]) for k, v in cat.items()}
        for profession in ("actor", "actress"):
            got = [tuple(r) for r in C.leaderboard(tables, profession).collect()]
            assert got == brute(cat, profession)

    check()
