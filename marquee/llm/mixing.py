"""Mixing sources to target weights by temperature.

A source's natural weight is its share of all tokens. Raising the shares to an
exponent below 1 lifts small sources; 1 keeps them, 0 makes all equal. The
exponent is found by bisection, so that the mixture reaches a wanted entropy
or no source is repeated more often than allowed.

The weights are realised by reading each source in passes. Documents fall into
blocks by hash, every pass has its own random order of blocks, and the last
pass stops where the source's budget is used up. Everything but one small table
per source happens where the documents are: no document is sorted or moved.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import stored

# Blocks per source: the last pass meets its budget to within one block.
BLOCKS = 1024
# Exponents tried in one job: each job does the work of five halvings.
TRIED_AT_ONCE = 31
EXPONENT_STEPS = 8


def _order(source: Column, block: Column, epoch: Column, seed: int) -> Column:
    """A block's place in a pass, spread evenly over 0 to 1."""
    return F.shiftrightunsigned(F.xxhash64(source, block, epoch.cast("int"), F.lit(seed)), 11) / F.lit(2.0**53)


def _block(id_column: str) -> Column:
    return F.pmod(F.xxhash64(F.col(id_column)), F.lit(BLOCKS)).cast("int")


def mixture(shares: DataFrame, exponents: list[float]) -> dict[float, tuple[float, float, float]]:
    """For each exponent: the entropy of the weights (nats), and the least and most passes a source is read per budget share.

    ``shares`` has one row per source with a positive ``share``.
    """
    tried = F.explode(F.array(*[F.lit(e) for e in exponents])).alias("exponent")
    lifted = shares.select("share", tried).withColumn("w", F.pow("share", "exponent"))
    sums = lifted.groupBy("exponent").agg(
        F.sum("w").alias("z"),
        F.sum(F.col("w") * F.log("w")).alias("wlogw"),
        F.min(F.col("w") / F.col("share")).alias("least"),
        F.max(F.col("w") / F.col("share")).alias("most"),
    )
    return {r.exponent: (math.log(r.z) - r.wlogw / r.z, r.least / r.z, r.most / r.z) for r in sums.collect()}


def _bisect(shares: DataFrame, flat_enough: Callable[[tuple[float, float, float]], bool]) -> tuple[float, float]:
    """The last exponent of 0 to 1 that is flat enough and the first that is not."""
    low, high = 0.0, 1.0
    if flat_enough(mixture(shares, [1.0])[1.0]):
        return 1.0, 1.0
    for _ in range(EXPONENT_STEPS):
        tried = [low + (high - low) * i / (TRIED_AT_ONCE + 1) for i in range(1, TRIED_AT_ONCE + 1)]
        for exponent, result in sorted(mixture(shares, tried).items()):
            if not flat_enough(result):
                high = exponent
                break
            low = exponent
    return low, high


def source_plan(
    documents: DataFrame,
    id_column: str,
    source_column: str,
    tokens: Column,
    target_entropy: float | None = None,
    repetition_limit: float | None = None,
    budget: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """One row per source: ``source``, ``tokens``, ``share``, ``weight``, ``repeats``, ``passes`` and ``cut``.

    The exponent is the largest whose weights reach ``target_entropy`` (nats),
    raised where needed to keep repeats within ``repetition_limit``; without an
    entropy it is the smallest that keeps the limit, and with neither it is 1.
    ``budget`` is the number of tokens to read; without one it is the smallest
    that reads every source whole. A source is read ``repeats`` times: ``passes``
    whole ones, then the blocks whose order is at most ``cut``. Where no exponent
    meets an aim, the nearest end of 0 to 1 is used. Sources without tokens are
    read once. A null source is a source of its own.
    """
    rows = documents.select(
        F.col(source_column).alias("source"), _block(id_column).alias("block"), F.coalesce(tokens, F.lit(0)).alias("tokens")
    )
    blocks = stored(rows.groupBy("source", "block").agg(F.sum("tokens").cast("double").alias("tokens")), "blocks")
    sums = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    total = sums.agg(F.sum("tokens")).first()[0] or 0.0
    sums = stored(sums.withColumn("share", F.when(F.lit(total) > 0, F.col("tokens") / F.lit(total or 1.0)).otherwise(0.0)), "sums")
    shares = sums.where("share > 0")
    exponent = 1.0 if target_entropy is None else 0.0
    if total and target_entropy is not None:
        exponent = _bisect(shares, lambda m: m[0] >= target_entropy)[0]
    if total and repetition_limit is not None:
        scale = None if budget is None else budget / total

        def repeats_too_much(m: tuple[float, float, float]) -> bool:
            return (m[2] / m[1] if scale is None else m[2] * scale) > repetition_limit

        exponent = max(exponent if target_entropy is not None else 0.0, _bisect(shares, repeats_too_much)[1])
    least, z = 1.0, 1.0
    if total:
        _, least, _ = mixture(shares, [exponent])[exponent]
        z = shares.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0]
    scale = 1 / least if budget is None else budget / (total or 1.0)
    plan = sums.withColumn("weight", F.when(F.col("share") > 0, F.pow("share", F.lit(exponent)) / F.lit(z)).otherwise(0.0))
    repeats = F.when(F.col("share") > 0, F.round(F.lit(scale) * F.col("weight") / F.col("share"), 9)).otherwise(1.0)
    plan = plan.withColumn("repeats", repeats).withColumn("passes", F.floor("repeats").cast("int"))
    parts = blocks.select(F.col("source").alias("of"), "block", F.col("tokens").alias("part"))
    order = _order(F.col("source"), F.col("block"), F.col("passes"), seed)
    last = parts.join(plan, F.col("of").eqNullSafe(F.col("source"))).withColumn("place", order)
    read = F.sum("part").over(Window.partitionBy("source").orderBy("place"))
    last = last.withColumn("read", read).where("repeats > passes").where(F.col("read") <= (F.col("repeats") - F.col("passes")) * F.col("tokens"))
    cuts = last.groupBy(F.col("source").alias("cut_source")).agg(F.max("place").alias("cut"))
    plan = plan.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left").drop("cut_source")
    return stored(plan.withColumn("cut", F.coalesce("cut", F.lit(-1.0))), "mixture")


def mix_sources(documents: DataFrame, plan: DataFrame, id_column: str, source_column: str, seed: int = 0) -> DataFrame:
    """``documents`` repeated as ``plan`` (from ``source_plan``, same seed) says, with ``epoch`` and ``position``.

    ``epoch`` counts a document's passes from 0. Reading rows by ``position``
    (0 to 1) mixes the sources at their weights from start to end. Both replace
    columns of those names. A document read no more than zero times is absent,
    which needs a ``budget`` too small for its source. Rows with equal ids are
    read together. An empty table gives an empty result.
    """
    read = plan.select(F.struct("source", "repeats", "passes", "cut").alias("_read"))
    rows = documents.join(read, F.col(source_column).eqNullSafe(F.col("_read.source")))

    def place(epoch: Column) -> Column:
        return _order(F.col(source_column), _block(id_column), epoch, seed)

    last = F.when(place(F.col("_read.passes")) <= F.col("_read.cut"), 1).otherwise(0)
    copies = F.filter(F.sequence(F.lit(0), F.col("_read.passes")), lambda e: e < F.col("_read.passes") + last)
    rows = rows.select(*[c for c in documents.columns if c not in ("epoch", "position")], "_read", F.explode(copies).alias("epoch"))
    position = (F.col("epoch") + place(F.col("epoch"))) / F.greatest(F.col("_read.repeats"), F.lit(1e-9))
    return rows.withColumn("position", F.least(position, F.lit(1.0))).drop("_read")
