"""Shaping result rows as JSON records and storage labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# to_json drops NULL fields by default; records keep a NULL name or score.
_KEEP_NULLS = {"ignoreNullFields": "false"}


def leaderboard_record() -> Column:
    """A ranking row as a JSON object.

    Keys are name, score and number_of_titles_as_principal, plus
    total_runtime_minutes only when it is not NULL. A NULL name or score is
    JSON null; strings keep their exact Unicode content.
    """
    base = [F.col("name"), F.col("score"), F.col("number_of_titles_as_principal")]
    with_runtime = F.to_json(F.struct(*base, F.col("total_runtime_minutes")), _KEEP_NULLS)
    without_runtime = F.to_json(F.struct(*base), _KEEP_NULLS)
    return F.when(F.col("total_runtime_minutes").isNotNull(), with_runtime).otherwise(without_runtime)


def asset_label(asset_name: Column) -> Column:
    """Storage label of an asset: its name with every dot replaced by an underscore."""
    return F.translate(asset_name, ".", "_")


def date_label(day: Column) -> Column:
    """A day as ISO text, YYYY-MM-DD."""
    return F.date_format(day, "yyyy-MM-dd")


def dump_path(asset_name: Column, day: Column) -> Column:
    """Relative path of a landed dump: label/date/name.tsv.gz."""
    return F.concat_ws("/", asset_label(asset_name), date_label(day), F.concat(asset_name, F.lit(".tsv.gz")))
