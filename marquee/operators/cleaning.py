"""Typing a dump into its table.

Fields bind by position: the asset spec lists them in dump order, and each is
typed with the expression for its declared kind. Nothing is inferred and no
row is dropped; a value that cannot be typed becomes NULL and its row stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.assets import Asset
from marquee.functions.typing import CLEAN_TYPERS, compat_parsed

PROFILES = ("clean", "compat")


def type_fields(dump: DataFrame, asset: Asset, profile: str = "clean") -> DataFrame:
    """The asset's fields typed by position, before any transform.

    ``dump`` carries the raw text fields under the spec's names (extra columns
    are ignored). ``clean`` is the repaired typing; ``compat`` is a plain
    CSV read of the same lines with the fixed schema, quotes included.
    """
    if profile not in PROFILES:
        raise ValueError(f"unknown typing profile {profile!r}; expected one of {PROFILES}")
    if profile == "compat":
        # Parse once per line, then take the typed fields out of the struct.
        kinds = [f.kind for f in asset.fields]
        parsed = dump.select(compat_parsed([F.col(f.name) for f in asset.fields], kinds).alias("_line"))
        return parsed.select(
            *[
                (F.col(f"_line._{i}").cast("double") if f.kind == "double" else F.col(f"_line._{i}")).alias(f.output)
                for i, f in enumerate(asset.fields)
            ]
        )
    return dump.select(*[CLEAN_TYPERS[f.kind](F.col(f.name)).alias(f.output) for f in asset.fields])


def typed(dump: DataFrame, asset: Asset, profile: str = "clean") -> DataFrame:
    """The asset's typed table: typed fields, then the asset's own transform."""
    out = type_fields(dump, asset, profile)
    if asset.transform is not None:
        out = out.transform(asset.transform)
    return out


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove fully repeated rows; NULL equals NULL and text compares exactly.

    Optional in loads. Spark removes copies map-side before the shuffle, so a
    row repeated a huge number of times reaches its reducer once per map task.
    """
    return df.distinct()
