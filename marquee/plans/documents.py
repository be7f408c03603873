"""The catalogue as one self-contained record per title, and reports over those records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.assets import ASSETS, NAME_BASICS, TITLE_BASICS, TITLE_PRINCIPALS, TITLE_RATINGS, Asset
from marquee.operators.cleaning import type_fields
from marquee.operators.ranking import mean_of_partials, merged_partials, rating_partials
from marquee.operators.spread import join_spread
from marquee.plans import publish
from marquee.sources import tables
from marquee.sources.dumps import Day, landing_base, read_day_dumps

DOCUMENTS_TABLE, SET_ASIDE_TABLE = "title_documents", "title_documents_set_aside"
TITLE_COLUMNS = [f.output for f in TITLE_BASICS.fields]
CREDIT_COLUMNS = ["ordering", "nconst", "category", "job", "characters"]


def _single_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Of the different rows per title: those of titles with just one, and the titles with several."""
    others = [c for c in rows.columns if c != "tconst"]
    distinct = rows.where("tconst is not null").distinct()
    counted = distinct.groupBy("tconst").agg(F.count(F.lit(1)).alias("_n"), F.first(F.struct(*others)).alias("_row"))
    return counted.where("_n = 1").select("tconst", "_row.*"), counted.where("_n > 1").select("tconst")


def rated_documents(titles: DataFrame, ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Titles with their rating and votes, and the titles set aside: those with differing title or rating rows.

    Rows that are equal in all columns count once.
    """
    single, several = _single_rows(titles)
    rated, disputed = _single_rows(ratings)
    apart = several.withColumn("reason", F.lit("titles")).unionByName(
        disputed.join(titles.select("tconst").distinct(), "tconst", "left_semi").withColumn("reason", F.lit("ratings"))
    )
    return single.join(disputed, "tconst", "left_anti").join(rated, "tconst", "left"), apart


def title_credits(credits: DataFrame, people: DataFrame) -> DataFrame:
    """``tconst`` and its ``credits``: different credits of every category with the person's name, in order.

    Of a person's differing names the first by code points counts. A title's
    credits meet in one task, which is why repeats are removed before.
    """
    names = people.where("nconst is not null").groupBy("nconst").agg(F.min("primaryName").alias("name"))
    rows = join_spread(credits.where("tconst is not null").distinct(), names, "nconst", by="tconst", sizes=credits)
    # Nulls come last in every field, so each field is led by whether it is missing.
    order = [F.struct(F.isnull(c).alias("missing"), F.col(c).alias("value")).alias(c) for c in CREDIT_COLUMNS]
    listed = F.sort_array(F.collect_list(F.struct(*order, F.col("name").alias("name"))))

    def credit(c: Column) -> Column:
        fields = {n: c[n]["value"] for n in CREDIT_COLUMNS} | {"name": c["name"]}
        return F.struct(*[fields[n].alias(n) for n in ("ordering", "nconst", "name", "category", "job", "characters")])

    return rows.groupBy("tconst").agg(listed.alias("credits")).select("tconst", F.transform("credits", credit).alias("credits"))


def document_tables(t: Mapping[Asset, DataFrame]) -> dict[str, DataFrame]:
    """The records and the titles set aside, from a day's dumps with typed fields."""
    titles, apart = rated_documents(t[TITLE_BASICS], t[TITLE_RATINGS])
    documents = titles.join(title_credits(t[TITLE_PRINCIPALS], t[NAME_BASICS]), "tconst", "left")
    credits = F.coalesce("credits", F.array().cast(documents.schema["credits"].dataType))
    documents = documents.select(*TITLE_COLUMNS, "averageRating", "numVotes", credits.alias("credits"))
    return {DOCUMENTS_TABLE: documents, SET_ASIDE_TABLE: apart}


def title_documents(
    spark: SparkSession,
    root: str,
    day: Day = None,
    store: str | None = None,
    namespace: str = tables.DEFAULT_NAMESPACE,
) -> DataFrame:
    """Publish a day's titles as records with rating, cast and crew, replacing the previous ones; returns the records.

    Titles whose rows contradict each other are published apart, with the kind
    of rows that do.
    """
    dumps, chosen = read_day_dumps(spark, root, ASSETS, day)
    frames = document_tables({a: type_fields(dump, a) for a, dump in dumps.items()})
    day = next((c.snapshot_date for c in chosen.values() if c), None)
    tables.publish_together(spark, frames, publish._store(spark, store), namespace, base=landing_base(root, chosen), day=day)
    return tables.read_published(spark, DOCUMENTS_TABLE, namespace)


def genre_report(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """Titles, ratings and votes by genre and year, by genre, by year and in all.

    A title counts once in every row, so those of several genres make the sum
    over genres larger than the total. Only the titles and ratings are read.
    """
    dumps, _ = read_day_dumps(spark, root, (TITLE_BASICS, TITLE_RATINGS), day)
    titles, _ = rated_documents(*[type_fields(dumps[a], a) for a in (TITLE_BASICS, TITLE_RATINGS)])
    genres = F.coalesce(F.array_distinct(F.split("genres", ",", -1)), F.array(F.lit(None).cast("string")))
    measures = ["averageRating", "numVotes", F.col("startYear").alias("start_year")]
    sums = [F.count(F.lit(1)).alias("titles"), *rating_partials(F.col("averageRating")), F.sum("numVotes").alias("votes")]
    # One row per genre and year, and one per year: the wider levels only add these up.
    by_genre = titles.select(F.explode(genres).alias("genre"), *measures).groupBy("genre", "start_year").agg(*sums)
    by_year = titles.select(*measures).groupBy("start_year").agg(*sums)
    levels = [
        ("genre_year", by_genre, ["genre", "start_year"]), ("genre", by_genre, ["genre"]),
        ("year", by_year, ["start_year"]), ("all", by_year, []),
    ]
    merged = [F.sum("titles").cast("bigint").alias("titles"), *merged_partials(), F.sum("votes").alias("votes")]
    parts = []
    for level, rows, keys in levels:
        group = [F.col(c) if c in keys else F.lit(None).cast(t).alias(c) for c, t in (("genre", "string"), ("start_year", "int"))]
        found = rows.groupBy(*keys).agg(*merged).where("titles > 0")
        parts.append(
            found.select(
                F.lit(level).alias("level"), *group, "titles", F.col("ratings").alias("rated_titles"),
                mean_of_partials().alias("score"), "votes",
            )
        )
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report
