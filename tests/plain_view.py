"""The credit view and its rankings by plain loops over a day's typed rows, to hold the jobs against."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction

from compare import duckdb_rows
from marquee.plans import daily_sql

ACTING = ("actor", "actress")


class PlainDay:
    """The typed rows of a day, and what follows from them."""

    def __init__(self, folder: str, day: str | None = None):
        self.rows = {}
        for table in ("titles", "ratings", "credits", "people"):
            columns, rows = duckdb_rows(folder, daily_sql.clean_table_sql(table, day))
            self.rows[table] = [dict(zip(columns, r, strict=True)) for r in rows]

    def rated_titles(self) -> list[tuple]:
        ratings = defaultdict(list)
        for r in self.rows["ratings"]:
            ratings[r["tconst"]].append(r["averageRating"])
        found = []
        for t in self.rows["titles"]:
            if t["tconst"] is not None and t["runtimeMinutes"] is not None:
                found += [(t["tconst"], t["runtimeMinutes"], rating) for rating in ratings[t["tconst"]]]
        return found

    def acting_credits(self) -> set[tuple]:
        names = defaultdict(set)
        for p in self.rows["people"]:
            if p["nconst"] is not None and p["tconst"] is not None:
                names[p["nconst"], p["tconst"]].add(p["primaryName"])
        found = set()
        for c in self.rows["credits"]:
            if c["category"] in ACTING:
                found |= {(name, c["tconst"], c["category"]) for name in names.get((c["nconst"], c["tconst"]), ())}
        return found

    def view(self) -> list[tuple]:
        rated = defaultdict(list)
        for tconst, runtime, rating in self.rated_titles():
            rated[tconst].append((runtime, rating))
        return [(*credit, *measures) for credit in self.acting_credits() for measures in rated[credit[1]]]

    def ranking(self, category: str) -> list[tuple]:
        """name, score, titles and runtime, in rank order; true means decide ties."""
        per_name = defaultdict(list)
        for name, tconst, of, runtime, rating in self.view():
            if of == category:
                per_name[name].append((tconst, runtime, rating))
        board = []
        for name, rows in per_name.items():
            ratings = [Fraction(str(r)) for _, _, r in rows if r is not None]
            mean = sum(ratings) / len(ratings) if ratings else None
            board.append((mean, name, len({t for t, _, _ in rows}), sum(m for _, m, _ in rows)))
        board.sort(key=lambda r: (r[0] is not None, -(r[0] or 0), r[1] is None, (r[1] or "").encode()))
        return [(name, None if mean is None else float(mean), titles, runtime) for mean, name, titles, runtime in board]

    def rankings(self) -> list[tuple]:
        """category, rank and measures of both professions."""
        return [(c, n, *row) for c in ACTING for n, row in enumerate(self.ranking(c), 1)]
