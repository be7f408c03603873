"""The four catalogue assets, declared as data.

An asset is a named daily dump with a fixed positional layout. Each spec
holds the dump's fields in order with the type each loads as, the declared
key, the id columns whose length the stored tables limit, the name of the
typed table and an optional transform applied after typing. Adding a dataset
means adding a spec; the same job code extracts, types, checks and loads it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Longest id the stored tables accept, in characters.
ID_LIMIT = 255

# Columns every landed dump carries after its fields.
SNAPSHOT_DATE = "snapshot_date"
LANDED_AT = "landed_at"


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # string, int, double or boolean
    typed_name: str | None = None  # column name once typed, if it differs

    @property
    def output(self) -> str:
        return self.typed_name or self.name


@dataclass(frozen=True)
class Asset:
    name: str  # dotted asset name, such as title.basics
    raw_table: str  # landed raw table holding every dump of the asset
    fields: tuple[Field, ...]
    table: str  # typed table name
    key: str | None = None  # column that must be unique and present
    id_columns: tuple[str, ...] = ()  # typed columns limited to ID_LIMIT characters
    transform: Callable[[DataFrame], DataFrame] | None = field(default=None, compare=False)

    @property
    def label(self) -> str:
        """Storage label: the asset name with every dot replaced by an underscore."""
        return self.name.replace(".", "_")

    @property
    def file_name(self) -> str:
        return f"{self.name}.tsv.gz"

    @property
    def raw_columns(self) -> list[str]:
        return [f.name for f in self.fields]


def explode_title_list(df: DataFrame) -> DataFrame:
    """One row per element of a person's known-for list.

    The list is split on every comma with no trimming and no repeat removal, so
    ``a,,a, b,`` gives five rows. A NULL list gives no row.
    """
    cols = [c for c in df.columns if c != "knownForTitles"]
    return df.select(*cols, F.explode(F.split("knownForTitles", ",", -1)).alias("tconst"))


TITLE_BASICS = Asset(
    name="title.basics",
    raw_table="raw_title_basics",
    fields=(
        Field("tconst", "string"),
        Field("titleType", "string"),
        Field("primaryTitle", "string"),
        Field("originalTitle", "string"),
        Field("isAdult", "boolean"),
        Field("startYear", "int"),
        Field("endYear", "int"),
        Field("runtimeMinutes", "int"),
        Field("genres", "string"),
    ),
    table="title_basics",
    key="tconst",
    id_columns=("tconst",),
)

TITLE_RATINGS = Asset(
    name="title.ratings",
    raw_table="raw_title_ratings",
    fields=(
        Field("tconst", "string"),
        Field("averageRating", "double"),
        Field("numVotes", "int"),
    ),
    table="title_ratings",
    key="tconst",
    id_columns=("tconst",),
)

TITLE_PRINCIPALS = Asset(
    name="title.principals",
    raw_table="raw_title_principals",
    fields=(
        Field("tconst", "string"),
        Field("ordering", "int"),
        Field("nconst", "string"),
        Field("category", "string"),
        Field("job", "string"),
        Field("characters", "string"),
    ),
    table="title_principals",
    id_columns=("tconst", "nconst"),
)

NAME_BASICS = Asset(
    name="name.basics",
    raw_table="raw_name_basics",
    fields=(
        Field("nconst", "string"),
        Field("primaryName", "string"),
        Field("birthYear", "int"),
        Field("deathYear", "int"),
        Field("primaryProfession", "string"),
        Field("knownForTitles", "string"),
    ),
    table="name_basics",
    id_columns=("nconst", "tconst"),
    transform=explode_title_list,
)

ASSETS = (TITLE_BASICS, TITLE_RATINGS, TITLE_PRINCIPALS, NAME_BASICS)
ASSETS_BY_NAME = {a.name: a for a in ASSETS}
# The key under which jobs pass each asset's typed table around.
TABLE_KEYS = {TITLE_BASICS: "titles", TITLE_RATINGS: "ratings", TITLE_PRINCIPALS: "credits", NAME_BASICS: "people"}
