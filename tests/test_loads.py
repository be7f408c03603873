"""The daily load is all or nothing, reruns are idempotent and readers never see a partial table."""

import pytest

from marquee.assets import ASSETS, TITLE_BASICS
from marquee.plans import daily, incremental, publish
from marquee.sources import tables, tsv


def locations(spark, namespace):
    return {a.table: tables.published_location(spark, a.table, namespace) for a in ASSETS} | {
        publish.VIEW_TABLE: tables.published_location(spark, publish.VIEW_TABLE, namespace)
    }


def test_failed_day_publishes_nothing_and_leaves_tables_untouched(spark, sf001, scratch):
    ns = "loads_all_or_nothing"
    failed = publish.full_refresh(spark, sf001, day="2027-01-02", store=scratch, namespace=ns).collect()
    assert not any(r["published"] for r in failed)
    assert not all(r["passed"] for r in failed)
    assert all(v is None for v in locations(spark, ns).values())

    good = publish.full_refresh(spark, sf001, day="2027-01-03", store=scratch, namespace=ns).collect()
    assert all(r["passed"] and r["published"] for r in good)
    before = locations(spark, ns)
    view_rows = sorted(map(tuple, tables.read_published(spark, publish.VIEW_TABLE, ns).collect()), key=str)
    assert view_rows == sorted(map(tuple, daily.credit_details(spark, sf001, "2027-01-03").collect()), key=str)

    publish.full_refresh(spark, sf001, day="2027-01-02", store=scratch, namespace=ns)
    assert locations(spark, ns) == before

    again = publish.full_refresh(spark, sf001, day="2027-01-03", store=scratch, namespace=ns).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, good))
    assert sorted(map(tuple, tables.read_published(spark, publish.VIEW_TABLE, ns).collect()), key=str) == view_rows


def test_report_counts_the_dump(spark, sf001, scratch):
    report = {r["asset"]: r for r in publish.full_refresh(spark, sf001, store=scratch, namespace="loads_counts").collect()}
    titles = daily.clean_titles(spark, sf001)
    people = daily.clean_people(spark, sf001)
    assert report["title.basics"]["rows_read"] == report["title.basics"]["rows_loaded"] == titles.count()
    assert report["name.basics"]["rows_loaded"] == people.count()
    assert report["name.basics"]["rows_read"] >= people.select("nconst").distinct().count()


def test_readers_keep_the_version_they_started_with(spark, sf001, scratch):
    ns = "loads_versions"
    old = publish.view_refresh(spark, sf001, day="2027-01-02", store=scratch, namespace=ns)
    old_rows = sorted(map(tuple, old.collect()), key=str)
    new = publish.view_refresh(spark, sf001, day="2027-01-03", store=scratch, namespace=ns)
    assert sorted(map(tuple, old.collect()), key=str) == old_rows
    assert sorted(map(tuple, new.collect()), key=str) == sorted(
        map(tuple, daily.credit_details(spark, sf001, "2027-01-03").collect()), key=str
    )
    assert old_rows != sorted(map(tuple, new.collect()), key=str)


def test_table_overwrite_keeps_only_the_last_write(spark, sf001, scratch):
    got = publish.table_overwrite(spark, sf001, days=["2027-01-03", "2027-01-02"], store=scratch, namespace="loads_tables")
    want = daily.clean_titles(spark, sf001, "2027-01-02")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert got.schema == want.schema or [f.name for f in got.schema] == [f.name for f in want.schema]


def test_asset_job_publishes_each_passing_asset(spark, sf001, scratch):
    ns = "loads_assets"
    report = publish.asset_job(spark, sf001, day="2027-01-02", store=scratch, namespace=ns).collect()
    for r in report:
        table = next(a.table for a in ASSETS if a.name == r["asset"])
        assert r["published"] == r["passed"]
        assert (tables.published_location(spark, table, ns) is not None) == r["passed"]


def test_tsv_binds_by_position_and_flags_short_lines(spark, scratch):
    path = f"{scratch}/title_basics/2027-01-03/title.basics.tsv.gz"
    import gzip
    import os

    os.makedirs(path)
    # Made-up dump lines; the header names deliberately differ from the layout.
    lines = [
        "a\tb\tc\td\te\tf\tg\th\ti",
        "tt1\tmovie\t\"Open quote\tOrig\t0\t1999\t\\N\t90\tDrama",
        "",
        "tt2\tshort\tShort line",
        "tt3\tmovie\tT\tT\t1\t2000\t2001\t\t",
    ]
    with gzip.open(f"{path}/part-0.tsv.gz", "wt", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    rows = {r["tconst"]: r for r in tsv.read_dump(spark, path, TITLE_BASICS).collect()}
    assert set(rows) == {"tt1", "tt2", "tt3"}
    assert rows["tt1"]["primaryTitle"] == '"Open quote' and rows["tt1"]["runtimeMinutes"] == "90"
    assert rows["tt1"]["ragged"] is False
    assert rows["tt2"]["ragged"] is True and rows["tt2"]["isAdult"] is None
    assert rows["tt3"]["runtimeMinutes"] == "" and rows["tt3"]["ragged"] is False


def test_tsv_round_trip_equals_clean_titles(spark, odd, scratch):
    got = publish.tsv_scan(spark, odd, folder=scratch, files=1).drop("ragged")
    want = daily.clean_titles(spark, odd)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_profession_is_checked_before_reading(spark):
    with pytest.raises(ValueError):
        daily.filter_profession(spark, "/nonexistent-folder", "director")
    with pytest.raises(ValueError):
        daily.leaderboard(spark, "/nonexistent-folder", None)


def test_asset_load_refuses_a_failing_dump(spark, odd, sf001, scratch):
    ns = "loads_refused"
    # The odd copy's latest title dump repeats keys, so it is typed but not written.
    rows = publish.load_titles(spark, odd, store=scratch, namespace=ns).count()
    assert rows == daily.clean_titles(spark, odd).count()
    assert tables.published_location(spark, TITLE_BASICS.table, ns) is None
    publish.load_titles(spark, sf001, store=scratch, namespace=ns)
    assert tables.published_location(spark, TITLE_BASICS.table, ns) is not None


def test_json_lines_files_are_in_rank_order(spark, sf001, scratch):
    import glob
    import json

    folder = f"{scratch}/board"
    ranked = publish.leaderboard_json(spark, sf001, "actress", folder=folder)
    by_position = [r["record"] for r in sorted(ranked.collect(), key=lambda r: r["position"])]
    lines = []
    for path in sorted(glob.glob(f"{folder}/part-*")):
        with open(path, encoding="utf-8") as f:
            lines.extend(line.rstrip("\n") for line in f)
    assert [json.loads(x) for x in lines] == [json.loads(x) for x in by_position]
    assert all("total_runtime_minutes" in json.loads(x) for x in lines)


def test_stop_before_the_view_leaves_every_table(spark, sf001, scratch, monkeypatch):
    ns = "loads_stopped"
    publish.full_refresh(spark, sf001, store=scratch, namespace=ns)
    before = locations(spark, ns)
    assert all(before.values())
    real_write = tables.write_version

    def stop_at_view(df, store, table, base=None):
        if table == publish.VIEW_TABLE:
            raise RuntimeError("stopped before the view was written")
        return real_write(df, store, table, base)

    monkeypatch.setattr(tables, "write_version", stop_at_view)
    with pytest.raises(RuntimeError):
        publish.full_refresh(spark, sf001, store=scratch, namespace=ns)
    assert locations(spark, ns) == before
    monkeypatch.setattr(tables, "write_version", real_write)
    assert all(r["published"] for r in publish.full_refresh(spark, sf001, store=scratch, namespace=ns).collect())
    after = locations(spark, ns)
    assert all(after[t] != before[t] for t in after)


def test_late_asset_fails_the_day(spark, sf001, scratch):
    for asset in ASSETS:
        raw = spark.read.parquet(f"{sf001}/{asset.raw_table}.parquet")
        late = raw.where("snapshot_date < '2027-01-03'") if asset is TITLE_BASICS else raw
        late.write.parquet(f"{scratch}/late/{asset.raw_table}.parquet")
    report = publish.full_refresh(spark, f"{scratch}/late", store=scratch, namespace="loads_late").collect()
    assert {r["asset"]: r["passed"] for r in report}[TITLE_BASICS.name] is False
    assert not any(r["published"] for r in report)


def test_served_ranking_reads_the_published_view(spark, sf001, scratch):
    ns = "loads_served"
    publish.full_refresh(spark, sf001, store=scratch, namespace=ns)
    before = tables.published_location(spark, publish.VIEW_TABLE, ns)
    board = publish.served_leaderboard(spark, sf001, store=scratch, namespace=ns)
    assert tables.published_location(spark, publish.VIEW_TABLE, ns) == before
    assert all(publish.VIEW_TABLE in f for f in board.inputFiles())
    want = daily.leaderboard_actor(spark, sf001).collect()
    assert [r["name"] for r in board.collect()] == [r["name"] for r in want]


def test_merging_into_another_view_is_refused(spark, sf001, scratch):
    publish.view_refresh(spark, sf001, "2027-01-03", scratch, "loads_merge")
    with pytest.raises(ValueError):
        incremental.merge_credit_view(spark, sf001, "2027-01-02", "2027-01-03", scratch, "loads_merge")


def test_strict_load_raises(spark, odd, scratch):
    with pytest.raises(ValueError):
        publish.load_asset(spark, odd, TITLE_BASICS, store=scratch, namespace="loads_strict", strict=True)



def test_a_day_that_never_landed_publishes_nothing(spark, sf001, scratch):
    ns = "loads_missing_day"
    report = publish.full_refresh(spark, sf001, day="2031-01-01", store=scratch, namespace=ns).collect()
    assert [(r["rows_read"], r["passed"], r["published"], r["landed_at"]) for r in report] == [(0, False, False, None)] * 4
    assert all(v is None for v in locations(spark, ns).values())
    assert publish.tsv_scan(spark, sf001, day="2031-01-01", folder=scratch).count() == 0


def test_a_failed_table_write_switches_no_table(spark, sf001, scratch, monkeypatch):
    ns = "loads_together"
    publish.full_refresh(spark, sf001, store=scratch, namespace=ns)
    before = locations(spark, ns)
    real_write = tables.write_version

    def fail_credits(df, store, table, *args):
        if table == "title_principals":
            raise RuntimeError("write failed")
        return real_write(df, store, table, *args)

    monkeypatch.setattr(tables, "write_version", fail_credits)
    with pytest.raises(RuntimeError):
        publish.full_refresh(spark, sf001, store=scratch, namespace=ns)
    assert locations(spark, ns) == before
