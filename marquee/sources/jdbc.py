"""Relational database tables over JDBC: replacing a table's rows and reading them back.

Replacing truncates the existing table and inserts the new rows in large
batches, so the table's own definition (column types, keys, grants) is kept
rather than recreated. Inserts run in parallel, one connection per write
task; ``connections`` caps that number so the database is not flooded.
A row the database rejects (a key or type violation) fails the write.

Truncating first is not atomic: between the truncate and the last insert
readers see a partial table. Jobs therefore check their data before calling
``replace_rows``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Rows sent per insert batch.
BATCH_ROWS = 500_000


def replace_rows(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_rows: int = BATCH_ROWS,
    connections: int | None = None,
) -> None:
    """Replace every row of an existing database table with the DataFrame's rows, keeping its definition."""
    out = df.coalesce(connections) if connections else df
    writer = (
        out.write.format("jdbc")
        .mode("overwrite")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .option("batchsize", str(batch_rows))
        .option("isolationLevel", "READ_COMMITTED")
    )
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def read_rows(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int = 1,
) -> DataFrame:
    """Read a database table; with a numeric partition column and bounds the read runs in parallel."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column and bounds:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(bounds[0]))
            .option("upperBound", str(bounds[1]))
            .option("numPartitions", str(partitions))
        )
    return reader.load()
