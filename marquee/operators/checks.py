"""Load checks and data-quality reports over typed and raw dumps.

Every check is an aggregate with map-side partial aggregation, so a key held
by a large share of the rows reaches its reducer as one partial row per map
task. Orphan checks count each referencing id before matching it, which
collapses a hot id the same way before it meets the referenced ids.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.assets import ID_LIMIT, Asset
from marquee.functions.typing import CLEAN_TYPERS, as_float_widened, is_missing


def _union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def key_violations(table: DataFrame, asset: Asset) -> DataFrame:
    """Keys of a typed table that are NULL or held by more than one row: asset, key, rows."""
    k = asset.key
    return (
        table.groupBy(k)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col(k).isNull() | (F.col("rows") > 1))
        .select(F.lit(asset.name).alias("asset"), F.col(k).alias(k), "rows")
    )


def long_ids(table: DataFrame, asset: Asset, limit: int = ID_LIMIT) -> DataFrame:
    """Ids of a typed table longer than ``limit`` characters: asset, column, id, length, rows.

    Length counts characters, not bytes; exactly ``limit`` passes.
    """
    parts = [
        table.where(F.length(c) > limit)
        .groupBy(c)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.lit(asset.name).alias("asset"),
            F.lit(c).alias("column"),
            F.col(c).alias("id"),
            F.length(c).alias("length"),
            "rows",
        )
        for c in asset.id_columns
    ]
    return _union_all(parts)




def orphan_count(referencing: DataFrame, ref_col: str, referenced: DataFrame, key_col: str) -> DataFrame:
    """Referencing rows whose non-NULL id has no match among the referenced ids.

    Ids are counted per value first, so a hot id costs one row per map task,
    and only the distinct ids meet the referenced keys. The match is a left
    outer join kept where no key matched: the optimizer would move an
    anti-join below the count and join every referencing row instead. Ids
    compare exactly.
    """
    counts = referencing.where(F.col(ref_col).isNotNull()).groupBy(F.col(ref_col).alias("_id")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    keys = referenced.where(F.col(key_col).isNotNull()).select(F.col(key_col).alias("_id")).distinct()
    unmatched = counts.join(keys.withColumn("_found", F.lit(True)), "_id", "left").where(F.col("_found").isNull())
    return unmatched.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"))


def orphan_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Counts of references to ids missing from the referenced asset: reference, rows."""
    titles, ratings, credits, people = (tables[k] for k in ("titles", "ratings", "credits", "people"))
    checks = [
        ("credit_title", credits, "tconst", titles, "tconst"),
        ("credit_person", credits, "nconst", people, "nconst"),
        ("rating_title", ratings, "tconst", titles, "tconst"),
        ("listed_title", people, "tconst", titles, "tconst"),
    ]
    return _union_all(
        orphan_count(src, sc, dst, dc).select(F.lit(name).alias("reference"), "rows")
        for name, src, sc, dst, dc in checks
    )


def typed_columns(asset: Asset) -> list:
    """The asset's fields that type to something other than a string."""
    return [f for f in asset.fields if f.kind != "string"]


def type_failures(dump: DataFrame, asset: Asset) -> DataFrame:
    """Per typed column of a dump: rows read, missing fields and fields that failed to type.

    Missing means NULL, empty or the missing marker; failed means any other
    text that typed to NULL.
    """
    cols = typed_columns(asset)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(cols):
        raw = F.col(f.name)
        aggs.append(F.count(F.when(is_missing(raw), 1)).alias(f"_m{i}"))
        aggs.append(F.count(F.when(~is_missing(raw) & CLEAN_TYPERS[f.kind](raw).isNull(), 1)).alias(f"_f{i}"))
    summary = dump.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column"),
                    F.col(f"_m{i}").alias("missing"),
                    F.col(f"_f{i}").alias("failed"),
                )
                for i, f in enumerate(cols)
            ]
        )
    ).alias("c")
    return summary.select(F.col("_rows").alias("rows"), stacked).select(
        F.lit(asset.name).alias("asset"),
        F.col("c.column").alias("column"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("c.missing").cast("bigint").alias("missing"),
        F.col("c.failed").cast("bigint").alias("failed"),
    )


def type_failure_report(dumps: Mapping[Asset, DataFrame]) -> DataFrame:
    return _union_all(type_failures(d, a) for a, d in dumps.items())


def ragged_lines(dump: DataFrame, asset: Asset) -> DataFrame:
    """Lines that ended early (a NULL dump field): asset, id (first field) and fields present."""
    fields = [F.col(f.name) for f in asset.fields]
    present = sum((F.when(c.isNotNull(), 1).otherwise(0) for c in fields), F.lit(0))
    any_null = F.lit(False)
    for c in fields:
        any_null = any_null | c.isNull()
    return dump.where(any_null).select(
        F.lit(asset.name).alias("asset"), fields[0].alias("id"), present.cast("int").alias("fields")
    )


def quarantine_ragged(dumps: Mapping[Asset, DataFrame]) -> DataFrame:
    return _union_all(ragged_lines(d, a) for a, d in dumps.items())


def cast_catalogue(raws: Mapping[Asset, DataFrame]) -> DataFrame:
    """Every distinct (column, text) of the typed non-string fields, with its typed value.

    ``int_value`` is set for integer columns, ``double_value`` for ratings and
    ``bool_value`` for flags. Copies are removed map-side, so the shuffle
    carries one row per distinct text per task.
    """
    parts = []
    for asset, raw in raws.items():
        cols = typed_columns(asset)
        if not cols:
            continue
        stacked = F.explode(
            F.array(*[F.struct(F.lit(f.name).alias("column"), F.col(f.name).alias("text")) for f in cols])
        ).alias("p")
        parts.append(raw.select(stacked).select("p.column", "p.text"))
    pairs = _union_all(parts).distinct()
    kinds = {f.name: f.kind for a in raws for f in typed_columns(a)}
    kind = F.col("column")

    def typed_if(k: str, cast: str) -> Column:
        names = [n for n, v in kinds.items() if v == k]
        return F.when(kind.isin(*names), CLEAN_TYPERS[k](F.col("text"))).otherwise(F.lit(None).cast(cast))

    return pairs.select(
        "column",
        "text",
        typed_if("int", "int").alias("int_value"),
        typed_if("double", "double").alias("double_value"),
        typed_if("boolean", "boolean").alias("bool_value"),
    )


def widened_ratings(ratings_raw: DataFrame) -> DataFrame:
    """Each distinct decimal rating text with its 32-bit-float value and its exact double."""
    return (
        ratings_raw.select(F.col("averageRating").alias("text"))
        .distinct()
        .select(
            "text",
            as_float_widened(F.col("text")).alias("value"),
            CLEAN_TYPERS["double"](F.col("text")).alias("exact"),
        )
        .where(F.col("exact").isNotNull())
    )
