"""Each daily job against SQL stating what it returns, run by DuckDB over the same landed tables."""

import os

import pytest

from compare import duckdb_rows, rows_match
from marquee.plans import careers, daily, history, publish
from marquee.plans import daily_sql as S
from marquee.sources import landing

JOBS = {
    "lenient_cast": (daily.lenient_cast, S.LENIENT_CAST_SQL),
    "distinct_rows": (daily.distinct_rows, S.DISTINCT_ROWS_SQL),
    "primary_key_check": (daily.primary_key_check, S.PRIMARY_KEY_CHECK_SQL),
    "length_check": (daily.length_check, S.LENGTH_CHECK_SQL),
    "type_failure_report": (daily.type_failure_report, S.TYPE_FAILURE_REPORT_SQL),
    "orphan_references": (daily.orphan_references, S.ORPHAN_REFERENCES_SQL),
    "widen_rating": (daily.widen_rating, S.WIDEN_RATING_SQL),
    "clean_titles": (daily.clean_titles, S.CLEAN_TITLES_SQL),
    "clean_ratings": (daily.clean_ratings, S.CLEAN_RATINGS_SQL),
    "clean_credits": (daily.clean_credits, S.CLEAN_CREDITS_SQL),
    "clean_people": (daily.clean_people, S.CLEAN_PEOPLE_SQL),
    "snapshot_read": (landing.snapshot_read, S.SNAPSHOT_READ_SQL),
    "snapshot_labels": (landing.snapshot_labels, S.SNAPSHOT_LABELS_SQL),
    "landing_audit": (landing.landing_audit, S.LANDING_AUDIT_SQL),
    "snapshot_land": (landing.snapshot_land, S.SNAPSHOT_LAND_SQL),
    "quarantine_ragged": (daily.quarantine_ragged, S.QUARANTINE_RAGGED_SQL),
    "merged_namesakes": (daily.merged_namesakes, S.MERGED_NAMESAKES_SQL),
    "title_changes": (daily.title_changes, S.TITLE_CHANGES_SQL),
    "rating_changes": (daily.rating_changes, S.RATING_CHANGES_SQL),
    "known_for_coverage": (daily.known_for_coverage, S.KNOWN_FOR_COVERAGE_SQL),
    "full_refresh": (publish.full_refresh, S.FULL_REFRESH_SQL),
    "table_overwrite": (publish.table_overwrite, S.CLEAN_TITLES_SQL),
    "tsv_scan": (publish.tsv_scan, S.TSV_SCAN_SQL),
    "load_titles": (publish.load_titles, S.CLEAN_TITLES_SQL),
    "load_ratings": (publish.load_ratings, S.CLEAN_RATINGS_SQL),
    "load_credits": (publish.load_credits, S.CLEAN_CREDITS_SQL),
    "load_people": (publish.load_people, S.CLEAN_PEOPLE_SQL),
    "quarantine_ragged_table": (publish.quarantine_ragged, S.QUARANTINE_RAGGED_SQL),
    "career_summary": (careers.career_summary, S.CAREER_SUMMARY_SQL),
    "credit_outcomes": (careers.credit_outcomes, S.CREDIT_OUTCOMES_SQL),
    "title_history": (history.title_history, S.TITLE_HISTORY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, name, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job, sql = JOBS[name]
    df = job(spark, root)
    cols, want = duckdb_rows(root, sql)
    assert df.columns == cols
    ok, msg = rows_match([tuple(r) for r in df.collect()], want)
    assert ok, msg


@pytest.mark.parametrize(
    "job, sql",
    [
        (daily.primary_key_check, S.primary_key_check_sql),
        (daily.length_check, S.length_check_sql),
        (daily.type_failure_report, S.type_failure_report_sql),
        (daily.orphan_references, S.orphan_references_sql),
        (publish.full_refresh, S.full_refresh_sql),
        (careers.career_summary, S.career_summary_sql),
        (careers.credit_outcomes, S.credit_outcomes_sql),
    ],
)
def test_dirty_day_matches_sql(spark, odd, job, sql):
    # The earlier day carries repeated and empty keys, ids over the limit and a broken-off landing.
    df = job(spark, odd, day="2027-01-02")
    _, want = duckdb_rows(odd, sql("2027-01-02"))
    ok, msg = rows_match([tuple(r) for r in df.collect()], want)
    assert ok, msg


def test_approx_counts_within_five_percent(spark, sf01):
    exact = {(r["category"], r["name"]): r for r in daily.leaderboard_all_professions(spark, sf01).collect()}
    approx = daily.approx_leaderboard(spark, sf01).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r["category"], r["name"])]
        assert (r["rank"], r["score"], r["total_runtime_minutes"]) == (e["rank"], e["score"], e["total_runtime_minutes"])
        n = e["number_of_titles_as_principal"]
        if n <= 20:
            assert r["number_of_titles_as_principal"] == n
        else:
            assert abs(r["number_of_titles_as_principal"] - n) <= 0.05 * n
