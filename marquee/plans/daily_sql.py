"""SQL stating what each daily job returns, in DuckDB's dialect, used to test the jobs.

Each constant computes the same result as the job of the same name in
``daily.py`` (or ``publish.py``), with default parameters, over the landed raw
tables registered as views under their own names (``raw_title_basics``,
``raw_title_ratings``, ``raw_title_principals``, ``raw_name_basics``). The
builders take the day(s) as arguments so tests can check other days too.

The SQL spells out the same rules as the jobs, independently of Spark: the
dump of a day is its latest landing; ``\\N``, empty text and NULL are missing;
integers are trimmed sign-and-digits within 32 bits; ratings are trimmed
decimal numbers; flags are 0/1/true/false in any case.
"""

from __future__ import annotations

# Raw table, typed alias and dotted asset name of the four assets.
RAW_TABLES = {
    "titles": ("raw_title_basics", "title.basics"),
    "ratings": ("raw_title_ratings", "title.ratings"),
    "credits": ("raw_title_principals", "title.principals"),
    "people": ("raw_name_basics", "name.basics"),
}

INT_RE = "'[+-]?[0-9]+'"
DECIMAL_RE = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"


def text_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} = '' OR {c} = '\\N' THEN NULL ELSE {c} END"


def int_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), {INT_RE}) THEN TRY_CAST(trim({c}) AS INTEGER) END"


def double_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), {DECIMAL_RE}) THEN TRY_CAST(trim({c}) AS DOUBLE) END"


def flag_sql(c: str) -> str:
    return f"CASE WHEN lower({c}) IN ('1', 'true') THEN true WHEN lower({c}) IN ('0', 'false') THEN false END"


def missing_sql(c: str) -> str:
    return f"({c} IS NULL OR {c} = '' OR {c} = '\\N')"


# Typed columns of each asset, in dump order.
TYPED_COLUMNS = {
    "titles": [
        ("tconst", text_sql), ("titleType", text_sql), ("primaryTitle", text_sql),
        ("originalTitle", text_sql), ("isAdult", flag_sql), ("startYear", int_sql),
        ("endYear", int_sql), ("runtimeMinutes", int_sql), ("genres", text_sql),
    ],
    "ratings": [("tconst", text_sql), ("averageRating", double_sql), ("numVotes", int_sql)],
    "credits": [
        ("tconst", text_sql), ("ordering", int_sql), ("nconst", text_sql),
        ("category", text_sql), ("job", text_sql), ("characters", text_sql),
    ],
    "people": [
        ("nconst", text_sql), ("primaryName", text_sql), ("birthYear", int_sql),
        ("deathYear", int_sql), ("primaryProfession", text_sql),
    ],
}

# The non-string fields of each asset and how they type.
TYPED_FIELDS = {
    "titles": [("isAdult", "flag"), ("startYear", "int"), ("endYear", "int"), ("runtimeMinutes", "int")],
    "ratings": [("averageRating", "double"), ("numVotes", "int")],
    "credits": [("ordering", "int")],
    "people": [("birthYear", "int"), ("deathYear", "int")],
}
TYPERS = {"flag": flag_sql, "int": int_sql, "double": double_sql}


def day_sql(day: str | None, tables: list[str]) -> str:
    """The day to read: the given one, else the latest day every given raw table has."""
    if day is not None:
        return f"DATE '{day}'"
    common = " INTERSECT ".join(f"SELECT snapshot_date FROM {RAW_TABLES[t][0]}" for t in tables)
    return f"(SELECT max(snapshot_date) FROM ({common}))"


def dump_cte(alias: str, day: str) -> str:
    """``<alias>_dump``: the rows of the latest landing of the day."""
    raw = RAW_TABLES[alias][0]
    return (
        f"{alias}_dump AS (SELECT * FROM {raw} WHERE snapshot_date = {day} AND landed_at = "
        f"(SELECT max(landed_at) FROM {raw} WHERE snapshot_date = {day}))"
    )


def typed_cte(alias: str) -> str:
    """``<alias>``: the typed table of the dump (people exploded per listed title)."""
    cols = ", ".join(f"{fn(c)} AS {c}" for c, fn in TYPED_COLUMNS[alias])
    if alias == "people":
        cols += f", unnest(string_split({text_sql('knownForTitles')}, ',')) AS tconst"
    return f"{alias} AS (SELECT {cols} FROM {alias}_dump)"


def with_typed(aliases: list[str], day: str | None, body: str) -> str:
    d = day_sql(day, aliases)
    ctes = [dump_cte(a, d) for a in aliases] + [typed_cte(a) for a in aliases]
    return "WITH " + ",\n".join(ctes) + "\n" + body


# -- typing -------------------------------------------------------------------


def clean_table_sql(alias: str, day: str | None = None) -> str:
    return with_typed([alias], day, f"SELECT * FROM {alias}")


CLEAN_TITLES_SQL = clean_table_sql("titles")
CLEAN_RATINGS_SQL = clean_table_sql("ratings")
CLEAN_CREDITS_SQL = clean_table_sql("credits")
CLEAN_PEOPLE_SQL = clean_table_sql("people")


def distinct_rows_sql(day: str | None = None) -> str:
    return with_typed(["credits"], day, "SELECT DISTINCT * FROM credits")


DISTINCT_ROWS_SQL = distinct_rows_sql()


def lenient_cast_sql() -> str:
    pairs = " UNION ".join(
        f"SELECT '{c}' AS \"column\", {c} AS text FROM {RAW_TABLES[a][0]}"
        for a, fields in TYPED_FIELDS.items()
        for c, _ in fields
    )
    kinds = {c: k for fields in TYPED_FIELDS.values() for c, k in fields}
    ints = ", ".join(f"'{c}'" for c, k in kinds.items() if k == "int")
    return (
        f"WITH pairs AS ({pairs})\n"
        f"SELECT \"column\", text,\n"
        f"  CASE WHEN \"column\" IN ({ints}) THEN {int_sql('text')} END AS int_value,\n"
        f"  CASE WHEN \"column\" = 'averageRating' THEN {double_sql('text')} END AS double_value,\n"
        f"  CASE WHEN \"column\" = 'isAdult' THEN {flag_sql('text')} END AS bool_value\n"
        f"FROM pairs"
    )


LENIENT_CAST_SQL = lenient_cast_sql()

WIDEN_RATING_SQL = (
    "SELECT DISTINCT averageRating AS text, CAST(CAST(trim(averageRating) AS FLOAT) AS DOUBLE) AS value, "
    "CAST(trim(averageRating) AS DOUBLE) AS exact FROM raw_title_ratings "
    f"WHERE regexp_full_match(trim(averageRating), {DECIMAL_RE})"
)


# -- checks and reports ---------------------------------------------------------


def primary_key_check_sql(day: str | None = None) -> str:
    parts = []
    for alias in ("titles", "ratings"):
        parts.append(
            f"SELECT '{RAW_TABLES[alias][1]}' AS asset, tconst, count(*) AS rows FROM {alias} "
            f"GROUP BY tconst HAVING count(*) > 1 OR tconst IS NULL"
        )
    # Each asset's own latest day when no day is given.
    if day is None:
        d_t, d_r = day_sql(None, ["titles"]), day_sql(None, ["ratings"])
        ctes = [dump_cte("titles", d_t), dump_cte("ratings", d_r), typed_cte("titles"), typed_cte("ratings")]
        return "WITH " + ",\n".join(ctes) + "\n" + " UNION ALL ".join(parts)
    return with_typed(["titles", "ratings"], day, " UNION ALL ".join(parts))


PRIMARY_KEY_CHECK_SQL = primary_key_check_sql()

ID_COLUMNS = [("titles", "tconst"), ("ratings", "tconst"), ("credits", "tconst"), ("credits", "nconst"),
              ("people", "nconst"), ("people", "tconst")]


def length_check_sql(day: str | None = None) -> str:
    parts = [
        f"SELECT '{RAW_TABLES[a][1]}' AS asset, '{c}' AS \"column\", {c} AS id, "
        f"CAST(length({c}) AS INTEGER) AS length, count(*) AS rows FROM {a} WHERE length({c}) > 255 GROUP BY {c}"
        for a, c in ID_COLUMNS
    ]
    return with_typed(list(RAW_TABLES), day, " UNION ALL ".join(parts))


LENGTH_CHECK_SQL = length_check_sql()


def type_failure_report_sql(day: str | None = None) -> str:
    parts = []
    for alias, fields in TYPED_FIELDS.items():
        for c, kind in fields:
            parts.append(
                f"SELECT '{RAW_TABLES[alias][1]}' AS asset, '{c}' AS \"column\", count(*) AS rows, "
                f"count(*) FILTER (WHERE {missing_sql(c)}) AS missing, "
                f"count(*) FILTER (WHERE NOT {missing_sql(c)} AND {TYPERS[kind](c)} IS NULL) AS failed "
                f"FROM {alias}_dump"
            )
    d = day_sql(day, list(RAW_TABLES))
    return "WITH " + ",\n".join(dump_cte(a, d) for a in RAW_TABLES) + "\n" + " UNION ALL ".join(parts)


TYPE_FAILURE_REPORT_SQL = type_failure_report_sql()


def orphan_references_sql(day: str | None = None) -> str:
    refs = [
        ("credit_title", "credits", "tconst", "titles", "tconst"),
        ("credit_person", "credits", "nconst", "people", "nconst"),
        ("rating_title", "ratings", "tconst", "titles", "tconst"),
        ("listed_title", "people", "tconst", "titles", "tconst"),
    ]
    parts = [
        f"SELECT '{name}' AS reference, count(*) AS rows FROM {src} s "
        f"WHERE s.{sc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {dst} d WHERE d.{dc} = s.{sc})"
        for name, src, sc, dst, dc in refs
    ]
    return with_typed(list(RAW_TABLES), day, " UNION ALL ".join(parts))


ORPHAN_REFERENCES_SQL = orphan_references_sql()


def quarantine_ragged_sql(day: str | None = None) -> str:
    fields = {
        "titles": ["tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear", "endYear",
                   "runtimeMinutes", "genres"],
        "ratings": ["tconst", "averageRating", "numVotes"],
        "credits": ["tconst", "ordering", "nconst", "category", "job", "characters"],
        "people": ["nconst", "primaryName", "birthYear", "deathYear", "primaryProfession", "knownForTitles"],
    }
    parts = []
    for alias, cols in fields.items():
        present = " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in cols)
        any_null = " OR ".join(f"{c} IS NULL" for c in cols)
        parts.append(
            f"SELECT '{RAW_TABLES[alias][1]}' AS asset, {cols[0]} AS id, CAST({present} AS INTEGER) AS fields "
            f"FROM {alias}_dump WHERE {any_null}"
        )
    d = day_sql(day, list(RAW_TABLES))
    return "WITH " + ",\n".join(dump_cte(a, d) for a in RAW_TABLES) + "\n" + " UNION ALL ".join(parts)


QUARANTINE_RAGGED_SQL = quarantine_ragged_sql()


# -- people and credits -----------------------------------------------------------


def merged_namesakes_sql(day: str | None = None) -> str:
    return with_typed(
        ["credits", "people"],
        day,
        "SELECT c.category, p.primaryName AS name, count(DISTINCT p.nconst) AS people, "
        "count(DISTINCT c.tconst) AS titles FROM people p JOIN credits c ON p.tconst = c.tconst AND p.nconst = c.nconst "
        "WHERE c.category IN ('actor', 'actress') GROUP BY c.category, p.primaryName HAVING count(DISTINCT p.nconst) > 1",
    )


MERGED_NAMESAKES_SQL = merged_namesakes_sql()


def known_for_coverage_sql(day: str | None = None) -> str:
    return with_typed(
        ["credits", "people"],
        day,
        ", cats AS (SELECT * FROM (VALUES ('actor'), ('actress')) v(category)), "
        "flagged AS (SELECT c.category, EXISTS (SELECT 1 FROM people p WHERE p.tconst = c.tconst AND p.nconst = c.nconst) "
        "AS matched FROM credits c WHERE c.category IN ('actor', 'actress'))\n"
        "SELECT cats.category, count(f.category) AS credits, count(*) FILTER (WHERE f.matched) AS matched, "
        "count(f.category) - count(*) FILTER (WHERE f.matched) AS unmatched "
        "FROM cats LEFT JOIN flagged f ON f.category = cats.category GROUP BY cats.category",
    ).replace(")\n, cats", "), cats")


KNOWN_FOR_COVERAGE_SQL = known_for_coverage_sql()


# -- day-to-day changes -----------------------------------------------------------


def _latest_two(alias: str) -> tuple[str, str]:
    """The asset's second-latest and latest landed days, as SQL expressions."""
    raw = RAW_TABLES[alias][0]
    latest = f"(SELECT max(snapshot_date) FROM {raw})"
    return f"(SELECT max(snapshot_date) FROM {raw} WHERE snapshot_date < {latest})", latest


def _two_days(aliases: list[str], day_a: str | None, day_b: str | None) -> str:
    ctes = []
    default_a, default_b = _latest_two(aliases[0])
    for tag, day, default in (("a", day_a, default_a), ("b", day_b, default_b)):
        d = f"DATE '{day}'" if day else default
        for alias in aliases:
            ctes.append(dump_cte(alias, d).replace(f"{alias}_dump AS", f"{alias}_dump_{tag} AS", 1))
            ctes.append(
                typed_cte(alias)
                .replace(f"{alias} AS (", f"{alias}_{tag} AS (", 1)
                .replace(f"FROM {alias}_dump)", f"FROM {alias}_dump_{tag})")
            )
    return "WITH " + ",\n".join(ctes)


def title_changes_sql(day_a: str | None = None, day_b: str | None = None) -> str:
    return _two_days(["titles"], day_a, day_b) + (
        ", ra AS (SELECT DISTINCT * FROM titles_a WHERE tconst IS NOT NULL), "
        "rb AS (SELECT DISTINCT * FROM titles_b WHERE tconst IS NOT NULL), "
        "only_a AS (SELECT * FROM ra EXCEPT SELECT * FROM rb), only_b AS (SELECT * FROM rb EXCEPT SELECT * FROM ra), "
        "ka AS (SELECT DISTINCT tconst FROM ra), kb AS (SELECT DISTINCT tconst FROM rb), "
        "diff AS (SELECT tconst FROM only_a UNION SELECT tconst FROM only_b)\n"
        "SELECT d.tconst, CASE WHEN d.tconst NOT IN (SELECT tconst FROM ka) THEN 'added' "
        "WHEN d.tconst NOT IN (SELECT tconst FROM kb) THEN 'removed' ELSE 'changed' END AS change FROM diff d"
    )


TITLE_CHANGES_SQL = title_changes_sql()


def rating_changes_sql(day_a: str | None = None, day_b: str | None = None) -> str:
    return _two_days(["ratings"], day_a, day_b) + (
        ", sa AS (SELECT tconst, max(averageRating) AS r, max(numVotes) AS v FROM ratings_a WHERE tconst IS NOT NULL "
        "GROUP BY tconst HAVING count(*) = 1), "
        "sb AS (SELECT tconst, max(averageRating) AS r, max(numVotes) AS v FROM ratings_b WHERE tconst IS NOT NULL "
        "GROUP BY tconst HAVING count(*) = 1)\n"
        "SELECT sa.tconst, sa.r AS old_rating, sb.r AS new_rating, sa.v AS old_votes, sb.v AS new_votes, "
        "CAST(sb.v AS BIGINT) - CAST(sa.v AS BIGINT) AS votes_gained FROM sa JOIN sb ON sa.tconst = sb.tconst "
        "WHERE sa.r IS DISTINCT FROM sb.r OR sa.v IS DISTINCT FROM sb.v"
    )


RATING_CHANGES_SQL = rating_changes_sql()


# -- landings ---------------------------------------------------------------------


def _landings() -> str:
    return " UNION ALL ".join(
        f"SELECT '{asset}' AS asset, snapshot_date, landed_at, count(*) AS rows FROM {raw} GROUP BY snapshot_date, landed_at"
        for raw, asset in RAW_TABLES.values()
    )


LANDING_AUDIT_SQL = (
    f"WITH l AS ({_landings()}), "
    "cur AS (SELECT asset, snapshot_date, max(landed_at) AS latest FROM l GROUP BY asset, snapshot_date)\n"
    "SELECT l.asset, l.snapshot_date, l.landed_at, l.rows, l.landed_at = cur.latest AS current, "
    "CASE WHEN l.landed_at <> cur.latest THEN l.rows - (SELECT l2.rows FROM l l2 WHERE l2.asset = l.asset "
    "AND l2.snapshot_date = l.snapshot_date AND l2.landed_at = cur.latest) END AS superseded_rows "
    "FROM l JOIN cur ON l.asset = cur.asset AND l.snapshot_date = cur.snapshot_date"
)

SNAPSHOT_LABELS_SQL = (
    "WITH days AS ("
    + " UNION ".join(f"SELECT DISTINCT '{asset}' AS asset, snapshot_date FROM {raw}" for raw, asset in RAW_TABLES.values())
    + ")\nSELECT asset, snapshot_date, replace(asset, '.', '_') AS asset_label, "
    "strftime(snapshot_date, '%Y-%m-%d') AS date_label, "
    "replace(asset, '.', '_') || '/' || strftime(snapshot_date, '%Y-%m-%d') || '/' || asset || '.tsv.gz' AS path FROM days"
)

SNAPSHOT_LAND_SQL = (
    f"WITH l AS ({_landings()})\n"
    "SELECT replace(asset, '.', '_') AS asset_label, snapshot_date, landed_at, rows FROM l "
    "WHERE (asset, snapshot_date, landed_at) IN (SELECT asset, snapshot_date, max(landed_at) FROM l GROUP BY ALL)"
)


def snapshot_read_sql(day: str | None = None) -> str:
    d = day_sql(day, ["ratings"])
    return (
        f"WITH {dump_cte('ratings', d)}\n"
        "SELECT tconst, averageRating, numVotes, snapshot_date, landed_at FROM ratings_dump"
    )


SNAPSHOT_READ_SQL = snapshot_read_sql()


# -- loads and exports ------------------------------------------------------------


def full_refresh_sql(day: str | None = None) -> str:
    long_ids = {
        "titles": "length(tconst) > 255",
        "ratings": "length(tconst) > 255",
        "credits": "length(tconst) > 255 OR length(nconst) > 255",
        "people": "length(nconst) > 255 OR length(tconst) > 255",
    }
    parts = []
    for alias, (_, asset) in RAW_TABLES.items():
        if alias in ("titles", "ratings"):
            bad = (
                f"(SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT tconst, count(*) AS n FROM {alias} "
                f"GROUP BY tconst) k WHERE tconst IS NULL OR n > 1)"
            )
        else:
            bad = "CAST(0 AS BIGINT)"
        parts.append(
            f"SELECT '{asset}' AS asset, (SELECT max(landed_at) FROM {alias}_dump) AS landed_at, "
            f"(SELECT count(*) FROM {alias}_dump) AS rows_read, (SELECT count(*) FROM {alias}) AS rows_loaded, "
            f"{bad} AS bad_keys, (SELECT count(*) FROM {alias} WHERE {long_ids[alias]}) AS long_ids"
        )
    return with_typed(
        list(RAW_TABLES),
        day,
        f", m AS ({' UNION ALL '.join(parts)})\n"
        f"SELECT asset, {day_sql(day, list(RAW_TABLES))} AS snapshot_date, landed_at, rows_read, rows_loaded, "
        "bad_keys, long_ids, bad_keys = 0 AND long_ids = 0 AS passed, "
        "bool_and(bad_keys = 0 AND long_ids = 0) OVER () AS published FROM m",
    )


FULL_REFRESH_SQL = full_refresh_sql()


def tsv_scan_sql(day: str | None = None) -> str:
    """Typed titles with ``ragged``: a line ends after its last non-NULL field, so it is short when
    ``genres`` is NULL; a line with no text at all is blank and gives no row."""
    raw = [c for c, _ in TYPED_COLUMNS["titles"]]
    blank = " AND ".join([f"coalesce({raw[0]}, '') = ''"] + [f"{c} IS NULL" for c in raw[1:]])
    cols = ", ".join(f"{fn(c)} AS {c}" for c, fn in TYPED_COLUMNS["titles"])
    d = day_sql(day, ["titles"])
    return (
        f"WITH {dump_cte('titles', d)}\nSELECT {cols}, ({raw[-1]} IS NULL) AS ragged FROM titles_dump "
        f"WHERE NOT ({blank})"
    )


TSV_SCAN_SQL = tsv_scan_sql()


# -- careers, credit outcomes and histories ---------------------------------------


def career_summary_sql(day: str | None = None) -> str:
    body = f"""
SELECT nconst, category, name, count(tconst) AS titles, sum(points) / sum(votes) AS score,
  CAST(sum(runtime) AS BIGINT) AS total_runtime_minutes, min(first) AS first_year, max(last) AS last_year
FROM (SELECT DISTINCT nconst, category, tconst FROM credits WHERE nconst IS NOT NULL AND category IS NOT NULL)
LEFT JOIN (SELECT tconst, sum(runtimeMinutes) AS runtime, min(startYear) AS first, max(startYear) AS last
           FROM titles GROUP BY tconst) USING (tconst)
LEFT JOIN (SELECT tconst, sum(averageRating) AS points, nullif(count(averageRating), 0) AS votes
           FROM ratings GROUP BY tconst) USING (tconst)
LEFT JOIN (SELECT {text_sql('nconst')} AS nconst, min({text_sql('primaryName')}) AS name FROM people_dump GROUP BY 1) USING (nconst)
GROUP BY nconst, category, name"""
    return with_typed(list(RAW_TABLES), day, body)


CAREER_SUMMARY_SQL = career_summary_sql()


def credit_outcomes_sql(day: str | None = None) -> str:
    body = f"""
SELECT *, listed AND has_runtime AND has_rating AS counts FROM (
  SELECT nconst, tconst, category,
    EXISTS (SELECT 1 FROM people_dump p WHERE {text_sql('p.nconst')} = c.nconst) AS known_person,
    EXISTS (SELECT 1 FROM people p WHERE p.nconst = c.nconst AND p.tconst = c.tconst) AS listed,
    EXISTS (SELECT 1 FROM titles t WHERE t.tconst = c.tconst) AS known_title,
    EXISTS (SELECT 1 FROM titles t WHERE t.tconst = c.tconst AND t.runtimeMinutes IS NOT NULL) AS has_runtime,
    EXISTS (SELECT 1 FROM ratings r WHERE r.tconst = c.tconst) AS has_rating
  FROM (SELECT DISTINCT nconst, tconst, category FROM credits WHERE category IN ('actor', 'actress')) c)"""
    return with_typed(list(RAW_TABLES), day, body)


CREDIT_OUTCOMES_SQL = credit_outcomes_sql()


def title_history_sql() -> str:
    names = ", ".join(c for c, _ in TYPED_COLUMNS["titles"])
    cols = ", ".join(f"{fn(c)} AS {c}" for c, fn in TYPED_COLUMNS["titles"])
    return f"""
WITH days AS (SELECT snapshot_date, max(landed_at) AS landed_at, row_number() OVER (ORDER BY snapshot_date) AS n
              FROM raw_title_basics GROUP BY snapshot_date),
versions AS (SELECT {cols}, n FROM raw_title_basics JOIN days USING (snapshot_date, landed_at)),
counted AS (SELECT {names}, n, count(*) AS copies FROM versions GROUP BY ALL),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY {names}, copies ORDER BY n) AS run FROM counted),
spans AS (SELECT {names}, copies, min(n) AS since, max(n) + 1 AS until FROM runs GROUP BY {names}, copies, run)
SELECT {names}, copies, a.snapshot_date AS valid_from, b.snapshot_date AS valid_to
FROM spans JOIN days a ON a.n = since LEFT JOIN days b ON b.n = until"""


TITLE_HISTORY_SQL = title_history_sql()
