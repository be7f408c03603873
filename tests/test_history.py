"""Histories over landed days, and rankings served by page."""

import datetime as dt
from itertools import permutations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from compare import rows_match
from marquee.plans import daily, history, publish
from marquee.sources.dumps import landing_base

DAYS = ("2027-01-02", "2027-01-03")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_days_restore_exactly_in_any_order(spark, odd, scratch):
    stored = []
    for n, order in enumerate(permutations(DAYS)):
        folder = None
        for day in order + order[:1]:
            folder = history.add_title_day(spark, odd, day, folder, f"{scratch}/{n}")
        stored.append(history.stored_runs(spark, f"{scratch}/{n}", folder))
    assert rows(stored[0]) == rows(stored[1])
    for day in DAYS:
        assert rows(history.titles_on(stored[0], day)) == rows(daily.clean_titles(spark, odd, day))


def test_runs_of_versions(spark):
    # One made-up title: once, then twice, then once on two days around a day without it.
    copies = {1: 1, 2: 2, 3: 1, 4: 0, 5: 1}
    schema = "tconst string, titleType string, primaryTitle string, originalTitle string, isAdult boolean, startYear int, endYear int, runtimeMinutes int, genres string"
    title = ("tt1", "movie", "A", None, False, 2000, None, 90, None)
    want = [(1, 1, 2), (2, 2, 3), (1, 3, 4), (1, 5, None)]
    for order in ([1, 2, 3, 4, 5], [5, 3, 1, 4, 2], [2, 5, 4, 3, 1, 4]):
        runs, days = None, []
        for d in order:
            day = dt.date(2027, 1, d)
            runs = history.with_day(runs, days, spark.createDataFrame([title] * copies[d], schema), day)
            days.append(day)
        found = [(r.copies, r.valid_from.day, r.valid_to and r.valid_to.day) for r in runs.orderBy("valid_from").collect()]
        assert found == want


def test_newest_days_leave_ended_runs_alone(spark, scratch, monkeypatch):
    # Made-up titles: one stays, one is gone on day 2 and back on day 3, one is doubled on day 3, one comes on day 4.
    schema = history.RUN_SCHEMA.split(", copies")[0]
    days = {1: "abc", 2: "ac", 3: "abcc", 4: "abcd"}
    monkeypatch.setattr(
        history.daily,
        "clean_titles",
        lambda spark, root, day: spark.createDataFrame([(i, "movie", None, None, None, 2000, None, 90, None) for i in days[day.day]], schema),
    )
    folder, runs, written = None, None, []
    for d in days:
        day = dt.date(2027, 1, d)
        runs = history.with_day(runs, [dt.date(2027, 1, i) for i in range(1, d)], history.daily.clean_titles(spark, "", day), day)
        folder = history.add_title_day(spark, "", day, folder, scratch)
        found = history.stored_runs(spark, scratch, folder)
        assert rows(found) == rows(runs)
        state = spark.read.parquet(folder).first()
        written.append(history._additions(spark, scratch, state.additions[-1:]).where("not open").count())
        assert len(state.additions) == d
    # Each ended run was written once, on the day it ended.
    assert written == [0, 1, 1, 1]
    # The plan for a newest day reads the last addition's open runs only.
    plan = history._additions(spark, scratch, ["last"]).where("open")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(addition" in plan and "open" in plan.split("PartitionFilters")[1]


def test_only_days_with_new_landings_are_computed(spark, odd, scratch, monkeypatch):
    first = rows(history.leaderboard_history(spark, odd, scratch))
    real, computed = history.C.leaderboard_all_professions, []

    def ranking(t):
        computed.append(t)
        return real(t)

    monkeypatch.setattr(history.C, "leaderboard_all_professions", ranking)
    assert rows(history.leaderboard_history(spark, odd, scratch)) == first and not computed
    raws = history.read_all_raw(spark, odd)
    # A made-up third landing of one asset's latest day, cut short.
    for asset, raw in raws.items():
        if asset is history.TITLE_BASICS:
            again = raw.where("snapshot_date = '2027-01-03' and crc32(cast(tconst as binary)) % 2 = 0")
            raw = raw.unionByName(again.selectExpr(*asset.raw_columns, "snapshot_date", "landed_at + interval 9 days as landed_at"))
        raw.write.parquet(f"{scratch}-again/{asset.raw_table}.parquet")
    monkeypatch.setattr(history, "landing_base", lambda root, chosen: landing_base(odd, chosen))
    changed = rows(history.leaderboard_history(spark, f"{scratch}-again", scratch))
    assert len(computed) == 1 and changed != first
    assert changed == rows(history.leaderboard_history(spark, f"{scratch}-again"))


def test_titles_over_spans(spark, odd, scratch):
    found = {}
    for day in DAYS:
        for r in daily.credit_details(spark, odd, day).collect():
            found.setdefault((r.category, r.name), {}).setdefault(day, set()).add(r.tconst)
    for first, last in ((None, None), (DAYS[0], DAYS[0]), (DAYS[1], None), (None, "2027-01-01")):
        want = set()
        for key, by_day in found.items():
            span = [d for d in by_day if (first or "") <= d <= (last or "9")]
            if span:
                want.add((*key, len(span), len(set().union(*(by_day[d] for d in span)))))
        got = [tuple(r) for r in history.titles_over_days(spark, odd, first, last, scratch).collect()]
        assert len(got) == len(want) and set(got) == want
    with pytest.raises(ValueError):
        history.titles_over_days(spark, odd, DAYS[1], DAYS[0])


def test_sketches_of_many_titles(spark):
    # Made-up names with overlapping titles on two days; one name has more than a sketch holds.
    sizes = {"few": 20, "many": 16_000, "most": 120_000}
    days = []
    for shift in (0, 1):
        parts = [spark.range(shift * n // 2, n + shift * n // 2).selectExpr(f"'{name}' as name", "'t' || id as tconst") for name, n in sizes.items()]
        days.append(parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("name").agg(F.theta_sketch_agg("tconst", history.SKETCH_SIZE).alias("s")))
    merged = days[0].unionByName(days[1]).groupBy("name").agg(F.theta_sketch_estimate(F.theta_union_agg("s", history.SKETCH_SIZE)).alias("n"))
    found = {r.name: r.n for r in merged.collect()}
    assert found["few"] == 30 and all(abs(found[name] / (1.5 * n) - 1) < 0.05 for name, n in sizes.items())


def test_ranking_moves(spark, odd):
    found = {(r.snapshot_date.isoformat(), r.category, r.name): r for r in history.leaderboard_history(spark, odd).collect()}
    boards = {d: {(r.category, r.name): r for r in daily.leaderboard_all_professions(spark, odd, d).collect()} for d in DAYS}
    assert set(found) == {(d, *key) for d, board in boards.items() for key in board}
    for (day, *key), r in found.items():
        before = boards[DAYS[0]].get(tuple(key)) if day == DAYS[1] else None
        assert r.rank == boards[day][tuple(key)].rank
        assert r.previous_rank == (before.rank if before else None)
        assert r.rank_change == (before.rank - r.rank if before else None)


def test_view_versions_are_recorded(spark, odd, scratch):
    ns = "view_history"
    assert history.view_versions(spark, ns).count() == 0
    history.credit_view_history(spark, odd, scratch, ns)
    with pytest.raises(AnalysisException):
        publish.view_refresh(spark, f"{odd}/missing", DAYS[0], scratch, ns)
    # Any job that publishes the view adds a version.
    publish.table_scan(spark, odd, DAYS[0], scratch, ns)
    publish.table_overwrite(spark, odd, store=scratch, namespace=ns)
    found = history.view_versions(spark, ns).orderBy("version").collect()
    days = [*DAYS, DAYS[0]]
    assert [(r.version, r.snapshot_date.isoformat(), r.current) for r in found] == [
        (n + 1, d, n == 2) for n, d in enumerate(days)
    ]
    assert [r.rows for r in found] == [daily.credit_details(spark, odd, d).count() for d in days]
    assert [r.published_at for r in found] == sorted(r.published_at for r in found)


def test_pages(spark, sf001, scratch):
    ranking = publish.stored_ranking(spark, sf001, store=scratch, namespace="pages")
    whole = publish.leaderboard_page(spark, sf001, page_size=7, store=scratch, namespace="pages").orderBy("rank").collect()
    for page in (3, 1, whole[-1].page):
        served = publish.ranking_page(ranking, 7 * page - 6, 7 * page).collect()
        ok, message = rows_match([tuple(r) for r in served], [tuple(r)[1:] for r in whole if r.page == page], ordered=True)
        assert ok and served, message
    assert publish.ranking_page(ranking, len(whole) + 1, len(whole) + 9).count() == 0
    for first, last, profession in ((0, 5, "actor"), (5, 4, "actor"), (1, 5, "Actor")):
        with pytest.raises(ValueError):
            publish.ranking_page(ranking, first, last, profession)
