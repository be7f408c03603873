"""Ordering operators: exact means and gap-free positions over sorted data.

``with_positions`` numbers rows 1, 2, ... within groups in a given order. A
window function partitioned by the group would sort each group inside one
task; with only two professions that puts every ranked name through two
tasks. Instead the rows are range-partitioned and sorted across all tasks,
each task's rows get increasing ids, and a small table of per-task counts
(one row per task and group) turns ids into positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A rating is summed as its whole part and as multiples of 1e-12, both without
# rounding errors, so a mean does not depend on the order in which partial sums
# meet and names with the same true mean tie. Twelve places keep a rating that
# passed through a 32-bit float (7.099999904632568) to within 5e-13.
PART_SCALE = 1e12

PARTIALS = ("whole_sum", "part_sum", "ratings")


def rating_partials(c: Column) -> list[Column]:
    """Aggregates of a rating column that later sums merge: sums of whole parts and of fractions, and the count."""
    part = F.nanvl(c % 1, F.lit(0.0))
    return [
        F.sum(c - part).alias("whole_sum"),
        F.sum(F.rint(part * PART_SCALE).cast("decimal(18,0)")).alias("part_sum"),
        F.count(c).alias("ratings"),
    ]


def merged_partials() -> list[Column]:
    """Sums of ``rating_partials`` columns, for a second level of aggregation."""
    return [F.sum(n).alias(n) for n in PARTIALS]


def mean_from(whole_sum: Column, part_sum: Column, ratings: Column) -> Column:
    """The mean from its partials; NULL when there is no rating."""
    return F.when(ratings > 0, (whole_sum * PART_SCALE + part_sum.cast("double")) / (ratings * PART_SCALE))


def mean_rating(c: Column) -> Column:
    """Aggregate: the order-independent mean of a rating column."""
    return mean_from(*rating_partials(c))


def mean_of_partials() -> Column:
    """The mean over columns named as in ``rating_partials``."""
    return mean_from(*[F.col(n) for n in PARTIALS])


def score_order(score: str = "score", name: str = "name") -> list[Column]:
    """Rank order: score descending with NULL scores first, then name ascending with NULL last."""
    return [F.col(score).desc_nulls_first(), F.col(name).asc_nulls_last()]


def with_positions(df: DataFrame, group_by: list[str], order_by: list[Column], position: str = "position") -> DataFrame:
    """Add the 1-based position of each row within its group in ``order_by`` order.

    ``order_by`` must be a total order within a group, so positions are
    reproducible. The sorted rows are checkpointed to the session's reliable
    checkpoint folder before ids are read, so a lost executor cannot reshuffle
    them between the count and the numbering.
    """
    from marquee.session import checkpoint_folder

    checkpoint_folder(df.sparkSession)
    keys = [F.col(g).asc_nulls_first() for g in group_by] + list(order_by)
    numbered = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_task", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_task = numbered.groupBy("_task", *group_by).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_id").alias("_first")
    )
    earlier = Window.partitionBy(*group_by).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.withColumn("_offset", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows")
    offsets = offsets.select("_task", "_first", "_offset", *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group_by)])
    # Groups may be NULL, so they match null-safely.
    cond = numbered["_task"] == offsets["_task"]
    for i, g in enumerate(group_by):
        cond = cond & numbered[g].eqNullSafe(offsets[f"_g{i}"])
    return numbered.join(offsets, cond, "inner").select(
        *[numbered[c] for c in df.columns],
        (offsets["_offset"] + numbered["_id"] - offsets["_first"] + 1).cast("bigint").alias(position),
    )
