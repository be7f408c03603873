"""Gzip tab-separated dumps: writing them under their label and day, and reading them back.

A dump file has one header line, then one line per row with the fields joined
by tabs. A line that ended early simply has fewer fields, which is how the
landed raw tables record it (trailing NULL fields). Reading binds fields by
position to the asset's fixed layout; header names are ignored and nothing is
inferred. Quotes are not interpreted, so a field starting with a quote keeps
it and later fields stay intact.

Each write task produces its own gzip part file with its own header line, so
both writing and reading run one task per part instead of one per dump.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.assets import Asset
from marquee.functions.typing import dump_text

LINE = "line"


def dump_folder(root: str, asset: Asset, day) -> str:
    """Where a day's dump of an asset lives: root/label/YYYY-MM-DD/name.tsv.gz."""
    label = day if isinstance(day, str) else day.isoformat()
    return f"{root.rstrip('/')}/{asset.label}/{label}/{asset.file_name}"


def dump_line(asset: Asset) -> Column:
    """A row's raw fields as one tab-separated line, ending after its last non-NULL field."""
    return dump_text([F.col(c) for c in asset.raw_columns])


def write_dump(dump: DataFrame, path: str, asset: Asset, header: list[str] | None = None) -> None:
    """Write a dump's raw text fields as gzip TSV part files, each starting with a header line."""
    header_line = F.lit("\t".join(header or asset.raw_columns))
    # Ids start anew in every task, with the task's number in the upper bits.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    lines = dump.select(dump_line(asset).alias(LINE), first.alias("first"))
    lines = lines.select(F.explode(F.when(F.col("first"), F.array(header_line, LINE)).otherwise(F.array(LINE))))
    lines.write.mode("overwrite").option("compression", "gzip").option("lineSep", "\n").text(path)


def read_dump(spark: SparkSession, path: str, asset: Asset, partitions: int | None = None) -> DataFrame:
    """Read gzip TSV dumps into the asset's raw text fields, by position, with a ragged flag.

    Each file's first line is its header and is skipped; blank lines give no
    row. A line is split on every tab and field i is its i-th piece, so header
    names never matter. ``ragged`` is true for a line with fewer fields than
    the layout; its missing fields are NULL, and extra fields are ignored.

    A gzip file cannot be split, so one task reads each file. For a dump
    published as a single large file, ``partitions`` spreads the lines over
    that many partitions (one round-robin shuffle) before anything else runs.
    """
    text = _tasks_per_file(spark).read.option("lineSep", "\n").text(path)
    # Rows are numbered from 0 in every task, in the lower 33 bits.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    text = text.select(F.col("value").alias(LINE), (first & (F.col("_metadata.file_block_start") == 0)).alias("header"))
    # Joined to nothing of the caller's session, the lines belong to that session and follow its settings.
    lines = spark.sql(f"SELECT '' AS {LINE}, false AS header WHERE false").unionByName(text)
    lines = lines.where(~F.col("header") & (F.col(LINE) != "")).select(LINE)
    if partitions:
        lines = lines.repartition(partitions)
    return lines.select(*positional_fields(asset))


def _tasks_per_file(spark: SparkSession) -> SparkSession:
    """A session like ``spark`` whose scans never read two files in one task.

    Opening a file is declared to cost as much as a task may read, so a file's
    first line is the first row of its task.
    """
    alone = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if alone.conf.get(name, None) != value:
            try:
                alone.conf.set(name, value)
            except AnalysisException as err:
                # Settings of the whole application can't be set for one session.
                if not err.getCondition().startswith("CANNOT_MODIFY"):
                    raise
    alone.conf.unset("spark.sql.files.maxPartitionNum")
    alone.conf.set("spark.sql.files.openCostInBytes", alone.conf.get("spark.sql.files.maxPartitionBytes"))
    return alone


def data_lines(text: DataFrame) -> DataFrame:
    """The lines of streamed dump files (``line``, ``file``), without each file's header and blank lines.

    A stream can't number its rows, so headers are told by the file they begin.
    Lines stay exactly as written, whatever characters they hold. Only a file's
    beginning has a header, should a file be read in several parts.
    """
    begins = F.when(F.col("_metadata.file_block_start") == 0, F.col("_metadata.file_path"))
    lines = text.select(F.col("value").alias(LINE), F.col("_metadata.file_path").alias("file"), begins.alias("begins"))

    def without_headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            if len(batch):
                header = batch.begins.notna() & (batch.begins != batch.begins.shift(fill_value=last))
                last = batch.begins.iloc[-1]
                yield batch.loc[~header & (batch.line != ""), [LINE, "file"]]

    return lines.mapInPandas(without_headers, f"{LINE} string, file string")


def positional_fields(asset: Asset) -> list[Column]:
    """The asset's raw fields from the ``line`` column, by position, and the ``ragged`` flag."""
    fields = F.split(F.col(LINE), "\t", -1)
    n = len(asset.raw_columns)
    return [F.try_element_at(fields, F.lit(i + 1)).alias(c) for i, c in enumerate(asset.raw_columns)] + [
        (F.size(fields) < n).alias("ragged")
    ]
