"""Helpers shared by the corpus operators: reading corpus tables and cutting lineage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from marquee.session import scratch_folder


# Rows handed to a Python worker at a time, against Spark's default of 10000: texts can be long.
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
SPARK_DEFAULT, TEXTS_PER_BATCH = "10000", "1000"


def use_small_batches(spark: SparkSession) -> None:
    """Sets smaller Arrow batches for the session, unless it has chosen a size of its own."""
    if spark.conf.get(BATCH_ROWS) == SPARK_DEFAULT:
        spark.conf.set(BATCH_ROWS, TEXTS_PER_BATCH)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Smaller Arrow batches for the jobs that run inside; afterwards the session's own size holds again."""
    before = spark.conf.get(BATCH_ROWS)
    use_small_batches(spark)
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later stages reread the files instead of recomputing the plan, survive lost
    executors, and plan their joins with the table's true size.
    """
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
