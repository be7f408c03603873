"""Publications switch, go back and are cleaned up as a whole."""

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from marquee.assets import ASSETS
from marquee.plans import credits as C
from marquee.plans import daily, publications, publish
from marquee.sources import tables
from marquee.sources.dumps import Landing

NAMES = [*(a.table for a in ASSETS), publish.VIEW_TABLE]
DAYS = ("2027-01-02", "2027-01-03")


def locations(spark, namespace):
    return {t: tables.published_location(spark, t, namespace) for t in NAMES}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def day_tables(spark, root, store, ns, day):
    dumps = publish.read_day_dumps(spark, root, ASSETS, day)[0]
    publish.publish_day(spark, dumps, day, store, ns, dt.date.fromisoformat(day))


@pytest.mark.parametrize("first", [True, False])
def test_a_switch_that_fails_at_any_table_moves_none(spark, sf001, scratch, monkeypatch, first):
    ns = f"publications_failed_{first}"
    if not first:
        day_tables(spark, sf001, scratch, ns, DAYS[0])
    before = locations(spark, ns)
    real = tables.point_table
    for nth in range(len(NAMES)):
        calls = []

        def fail(session, namespace, table, folder):
            calls.append(table)
            if len(calls) == nth + 1:
                raise RuntimeError("the catalog did not answer")
            real(session, namespace, table, folder)

        monkeypatch.setattr(tables, "point_table", fail)
        with pytest.raises(RuntimeError):
            day_tables(spark, sf001, scratch, ns, DAYS[1])
        monkeypatch.setattr(tables, "point_table", real)
        assert locations(spark, ns) == before
    day_tables(spark, sf001, scratch, ns, DAYS[1])
    assert all(now != before[t] for t, now in locations(spark, ns).items())


class Stopped(BaseException):
    """Stands for the end of the process: no handler of errors runs."""


@pytest.mark.parametrize("nth", [1, 4])
def test_a_switch_that_was_stopped_is_finished_by_the_next_job(spark, sf001, scratch, monkeypatch, nth):
    ns = f"publications_stopped_{nth}"
    day_tables(spark, sf001, scratch, ns, DAYS[0])
    before = locations(spark, ns)
    real, calls = tables.point_table, []

    def stop(session, namespace, table, folder):
        if len(calls) == nth:
            raise Stopped
        calls.append(table)
        real(session, namespace, table, folder)

    monkeypatch.setattr(tables, "point_table", stop)
    with pytest.raises(Stopped):
        day_tables(spark, sf001, scratch, ns, DAYS[1])
    monkeypatch.setattr(tables, "point_table", real)
    assert sum(now != before[t] for t, now in locations(spark, ns).items()) == nth
    tables.settle(spark, ns)
    assert all(now != before[t] for t, now in locations(spark, ns).items())
    assert rows(tables.read_published(spark, publish.VIEW_TABLE, ns)) == rows(daily.credit_details(spark, sf001, DAYS[1]))
    # Undoing works the same way when it is stopped.
    calls.clear()
    monkeypatch.setattr(tables, "point_table", stop)
    with pytest.raises(Stopped):
        tables.undo_publication(spark, ns)
    monkeypatch.setattr(tables, "point_table", real)
    tables.settle(spark, ns)
    assert locations(spark, ns) == before


def test_undoing_goes_back_publication_by_publication(spark, sf001, scratch):
    ns, seen = "publications_undone", []
    for day in (DAYS[0], DAYS[1], DAYS[0]):
        day_tables(spark, sf001, scratch, ns, day)
        seen.append(locations(spark, ns))
    for want in (seen[1], seen[0]):
        tables.undo_publication(spark, ns)
        assert locations(spark, ns) == want
    with pytest.raises(ValueError):
        tables.undo_publication(spark, ns)
    assert locations(spark, ns) == seen[0]
    day_tables(spark, sf001, scratch, ns, DAYS[1])
    found = publications.publications(spark, ns).where(f"table = '{publish.VIEW_TABLE}'").orderBy("publication").collect()
    assert [(r.restorable, r.current) for r in found] == [(True, False), (False, False), (False, False), (True, True)]
    tables.undo_publication(spark, ns)
    assert locations(spark, ns) == seen[0]
    with pytest.raises(ValueError):
        tables.undo_publication(spark, "publications_never")


def test_cleaning_up_keeps_what_kept_publications_need(spark, sf001, scratch):
    ns = "publications_cleaned"
    for n in range(10):
        # Every other publication renews the view alone, so it shares its tables with the one before.
        if n % 2:
            publish.view_refresh(spark, sf001, DAYS[1], scratch, ns)
        else:
            day_tables(spark, sf001, scratch, ns, DAYS[n % 4 // 2])
    reader = spark.read.parquet(tables.published_location(spark, publish.VIEW_TABLE, ns))
    tables.undo_publication(spark, ns)
    before = {t: rows(tables.read_published(spark, t, ns)) for t in NAMES}
    for _ in range(2):
        assert tables.clean_up(spark, 1, ns) == []
        left = {t: len(os.listdir(f"{scratch}/{t}")) for t in NAMES}
        assert left == dict.fromkeys(NAMES, 1)
        assert {t: rows(tables.read_published(spark, t, ns)) for t in NAMES} == before
        log = publications.publications(spark, ns).collect()
        assert {r.publication for r in log} == set(range(1, 11)) and {r.publication for r in log if r.restorable} == {9}
    del reader
    with pytest.raises(ValueError):
        tables.undo_publication(spark, ns)
    with pytest.raises(ValueError):
        tables.clean_up(spark, 0, ns)


def test_versions_of_other_processes_are_listed_not_removed(spark, sf001, scratch, monkeypatch):
    ns = "publications_others"
    folders = [tables.publish(spark, spark.range(n), scratch, "numbers", ns) for n in (1, 2, 3)]
    monkeypatch.setattr(tables, "_written", set())
    assert tables.clean_up(spark, 2, ns) == folders[:1] and all(map(os.path.exists, folders))
    assert tables.clean_up(spark, 1, ns) == folders[:2] and tables.read_published(spark, "numbers", ns).count() == 3


def test_sessions_add_to_a_shared_log_at_the_same_time(spark):
    ns, at = "publications_shared", dt.datetime(2027, 1, 3, tzinfo=dt.timezone.utc)

    entries = [tables._new_entry(spark, ns, 0) for _ in range(32)]
    assert len(set(entries)) == 32

    def add(n):
        tables._record(spark, ns, [tables.Switch(n, tables.PUBLISHED, n, f"t{n}", "folder", None, None, 1, at)])

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(add, entries))
    assert [s.table for s in tables.publication_log(spark, ns)] == [f"t{n}" for n in sorted(entries)]


def test_arrivals():
    # Made-up landings: day 2 is complete at 5, lands again in part at 6; day 1 is complete at 6, too.
    a, b, c, d = ASSETS
    one, two = dt.date(2027, 1, 1), dt.date(2027, 1, 2)

    def at(hour):
        return dt.datetime(2027, 1, 3, hour)

    landings = [(a, two, 1), (b, two, 5), (c, two, 3), (d, two, 3), (a, two, 6), (a, one, 6), (b, one, 2), (c, one, 2), (d, one, 2), (a, dt.date(2027, 1, 3), 7)]
    found = publications.complete_arrivals([(asset, Landing(day, at(hour))) for asset, day, hour in landings])
    assert [(s[a].snapshot_date.day, s[a].landed_at.hour, s[b].landed_at.hour) for s in found] == [(2, 1, 5), (1, 6, 2), (2, 6, 5)]
    assert publications.complete_arrivals([]) == []


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_rollback_shows_the_publication_before(spark, request, scratch, folder):
    root = request.getfixturevalue(folder)
    raws = publish.read_all_raw(spark, root)
    landed = [(a, Landing(*r)) for a in ASSETS for r in raws[a].select("snapshot_date", "landed_at").distinct().collect()]
    states = publications.complete_arrivals(landed)
    views = []
    for state in states:
        dumps = {a: publications.select_landing(raws[a], landing) for a, landing in state.items()}
        views.append(C.credit_details({publish.TABLE_KEYS[a]: publish.typed(dump, a) for a, dump in dumps.items()}))
    assert len(states) > 1
    assert rows(publications.publication_rollback(spark, root, scratch)) == rows(views[-2])
    log = publications.publication_cleanup(spark, root, 1, scratch).orderBy("publication", "table").collect()
    assert [(r.publication, r.table) for r in log] == [(n + 1, t) for n in range(len(states)) for t in sorted(NAMES)]
    assert [r.rows for r in log if r.table == publish.VIEW_TABLE] == [v.count() for v in views]
    assert all(r.restorable == r.current == (r.publication == len(states)) for r in log)


def test_serving_reads_the_published_view_only(spark, sf001, scratch):
    ns = "publications_served"
    publish.view_refresh(spark, sf001, DAYS[0], scratch, ns)
    # The folder of dumps is only named: serving finds the view published from it without reading it.
    served = publish.served_leaderboard(spark, sf001, namespace=ns)
    assert {publish.VIEW_TABLE} == {f.split("/")[-3] for f in served.inputFiles()}
    assert [r.name for r in served.collect()] == [r.name for r in daily.leaderboard_actor(spark, sf001, DAYS[0]).collect()]
    publish.served_leaderboard(spark, sf001, day=DAYS[1], store=scratch, namespace=ns)
    found = publications.publications(spark, ns).orderBy("publication").collect()
    assert [r.snapshot_date.isoformat() for r in found] == [*DAYS]
