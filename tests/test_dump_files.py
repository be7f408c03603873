"""From dump files to published rankings: land gzip TSV dumps by day, then load the day from the store."""

import datetime as dt

from marquee.assets import ASSETS
from marquee.plans import daily, publish
from marquee.sources import landing, tsv
from marquee.sources.dumps import read_day_dumps


def test_dump_files_land_and_load(spark, sf001, scratch):
    files, store = f"{scratch}/files", f"{scratch}/store"
    dumps, chosen = read_day_dumps(spark, sf001)
    for asset in ASSETS:
        landing_ = chosen[asset]
        path = tsv.dump_folder(files, asset, landing_.snapshot_date)
        tsv.write_dump(dumps[asset], path, asset)
        landing.land_dump_file(spark, path, asset, landing_.snapshot_date, landing_.landed_at, store, partitions=4)
    summary = sorted(tuple(r) for r in landing.store_summary(spark, store).collect())
    assert [(r[0], r[1], r[2]) for r in summary] == sorted(
        (a.label, chosen[a].snapshot_date, chosen[a].landed_at) for a in ASSETS
    )
    # The store serves as the input folder of the daily jobs.
    for profession in ("actor", "actress"):
        assert daily.leaderboard(spark, store, profession).collect() == daily.leaderboard(spark, sf001, profession).collect()
    report = publish.full_refresh(spark, store, store=f"{scratch}/catalogue", namespace="dump_files").collect()
    assert all(r["published"] for r in report)


def test_landing_time_comes_from_the_caller(spark, scratch):
    import gzip
    import os

    from marquee.assets import TITLE_RATINGS

    folder = f"{scratch}/ratings"
    os.makedirs(folder)
    # Made-up rating lines for the test.
    with gzip.open(f"{folder}/part-0.tsv.gz", "wt", encoding="utf-8") as f:
        f.write("tconst\taverageRating\tnumVotes\ntt1\t7.0\t3\ntt2\t\\N\t1\n")
    day, at = dt.date(2030, 5, 1), dt.datetime(2030, 5, 1, 3, 0)
    landing.land_dump_file(spark, folder, TITLE_RATINGS, day, at, f"{scratch}/store")
    rows = landing.snapshot_read(spark, f"{scratch}/store").collect()
    assert sorted((r["tconst"], r["averageRating"], r["snapshot_date"], r["landed_at"]) for r in rows) == [
        ("tt1", "7.0", day, at), ("tt2", "\\N", day, at)
    ]


def test_lines_survive_as_written(spark, scratch):
    from marquee.assets import TITLE_RATINGS

    # Made-up lines with control characters, quotes, blanks and empty fields.
    rows = [("a\u0001b", "7.0", "3"), ("", "", ""), ('"x', " 1 ", '"'), ("tt\r", "\\N", "\u0000"), ("tt5", "2", None), (None, None, None)]
    dump = spark.createDataFrame(rows, "tconst string, averageRating string, numVotes string").repartition(2)
    tsv.write_dump(dump, scratch + "/dump", TITLE_RATINGS, header=["other", "names", "here"])
    found = tsv.read_dump(spark, scratch + "/dump", TITLE_RATINGS).collect()
    # A row without any field is a blank line, which gives no row.
    assert sorted(map(str, found)) == sorted(str(r) for r in _rows(rows[:-1]))


def test_headers_go_without_python(spark, scratch):
    import os

    from marquee.assets import TITLE_RATINGS

    os.makedirs(f"{scratch}/plain")
    # Made-up rating lines: many small files, one without lines, one with a header only, one read in many parts.
    wanted = []
    for i in range(40):
        lines = [f"tt{i}-{j}\t{j % 10}\t3" for j in range({0: 0, 1: 20_000}.get(i, 3))]
        wanted += [line.split("\t")[0] for line in lines]
        with open(f"{scratch}/plain/part-{i}.tsv", "w", encoding="utf-8") as f:
            f.write("\n".join(["tconst\taverageRating\tnumVotes", *lines]) + "\n" if i != 2 else "")
    wanted = [w for w in wanted if not w.startswith("tt2-")]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = tsv.read_dump(spark, f"{scratch}/plain", TITLE_RATINGS)
        assert sorted(r.tconst for r in found.collect()) == sorted(wanted)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "InPandas" not in plan and "Union" not in plan
    assert found.sparkSession is spark


def _rows(fields):
    from pyspark.sql import Row

    return [Row(tconst=t, averageRating=r, numVotes=v, ragged=v is None) for t, r, v in fields]


def test_settings_of_the_whole_application_do_not_stop_a_read(spark, scratch):
    from marquee.assets import TITLE_RATINGS

    session = spark.newSession()
    # As after a second ``getOrCreate`` that names another folder: the session holds a setting that none may set.
    session._jsparkSession.sessionState().conf().setConfString("spark.checkpoint.dir", f"{scratch}/other")
    # Made-up rating lines for the test.
    rows = [("tt1", "7.0", "3"), ("tt2", "5.5", "1")]
    tsv.write_dump(session.createDataFrame(rows, "tconst string, averageRating string, numVotes string"), f"{scratch}/dump", TITLE_RATINGS)
    assert sorted(tuple(r)[:3] for r in tsv.read_dump(session, f"{scratch}/dump", TITLE_RATINGS).collect()) == rows
