"""Exact top-k search by inner product, with bounds from segment statistics.

A vector is cut into segments; a segment's mean and standard deviation, scaled
by the root of its length, give two numbers. The distance between the vectors
of these numbers is never larger than the true distance, so it bounds the
inner product, which is (|q|^2 + |x|^2 - distance^2) / 2, from above. Bounds
are taken with few segments first, then with more; only candidates that could
still enter the best k are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Segments per resolution, coarse to fine.
RESOLUTIONS = (4, 16)
# Small tables are cut into blocks of this many vectors, larger ones into SPREAD blocks, until these are full.
CANDIDATES_PER_BLOCK = 4096
SPREAD = 64
# Numbers that a full block holds: 32 MB.
BLOCK_NUMBERS = 2**22
QUERIES_AT_ONCE = 128
# Sums of whole numbers below this are exact in doubles.
EXACT = 2.0**53
LONGS = np.iinfo(np.int64)


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Scaled mean and deviation of each segment; products of two rows bound the products of the vectors."""
    parts = [p for p in np.array_split(vectors, segments, axis=1) if p.shape[1]]
    size = [np.sqrt(p.shape[1]) for p in parts]
    means = [p.mean(axis=1) * s for p, s in zip(parts, size, strict=True)]
    return np.stack(means + [p.std(axis=1) * s for p, s in zip(parts, size, strict=True)], axis=1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered rows, held within the range of a long."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < EXACT:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    exact = a.astype(np.int64).astype(object) @ b.astype(np.int64).astype(object).T
    return np.clip(exact, LONGS.min, LONGS.max).astype(np.int64)


def block_top(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The best ``k`` rows of a block for each query: (query_id, id, score); equal scores go to smaller ids."""
    q, x = queries.astype(float), vectors.astype(float)
    levels = [(segment_statistics(q, n), segment_statistics(x, n)) for n in RESOLUTIONS]
    found = []
    for at in range(0, len(q), QUERIES_AT_ONCE):
        part = slice(at, at + QUERIES_AT_ONCE)
        own = query_ids[part]
        bound = levels[0][0][part] @ levels[0][1].T
        # The k-th best score among the most promising rows is what others must reach.
        likely = np.unique(np.argpartition(-bound, min(k, len(ids) - 1), axis=1)[:, : k + 1])
        scores = _products(queries[part], vectors[likely]).astype(float)
        scores[own[:, None] == ids[likely]] = -np.inf
        least = np.sort(scores, axis=1)[:, -k] if len(likely) >= k else np.full(len(own), -np.inf)
        slack = 1e-9 * (np.linalg.norm(q[part], axis=1) * np.linalg.norm(x, axis=1).max() + 1)
        alive = np.flatnonzero((bound >= (least - slack)[:, None]).any(axis=0))
        for query_level, level in levels[1:]:
            bound = query_level[part] @ level[alive].T
            alive = alive[(bound >= (least - slack)[:, None]).any(axis=0)]
        scores = _products(queries[part], vectors[alive])
        row, column = np.nonzero((scores >= (least - slack)[:, None]) & (own[:, None] != ids[alive]))
        score, candidate = scores[row, column], ids[alive[column]]
        # The complement orders scores downwards, without overflow.
        order = np.lexsort((candidate, ~score, row))
        row = row[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append(pd.DataFrame({"query_id": own[row[best]], "id": candidate[order][best], "score": score[order][best]}))
    return pd.concat(found, ignore_index=True)


def _block_count(vectors: DataFrame) -> int:
    """Into how many blocks the vectors are cut: enough to share the work, and none larger than a task can hold."""
    rows, numbers = vectors.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("vector")), F.lit(0))).first()
    return max(1, min(SPREAD, -(-rows // CANDIDATES_PER_BLOCK)), -(-numbers // BLOCK_NUMBERS))


def _rows(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return frame.id.to_numpy(np.int64), np.stack(frame.vector.to_numpy()).astype(np.int64)


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product, for each query.

    Both tables have ``id`` (long) and ``vector`` (array of longs); other
    columns are ignored. Rows with a null id, vector or component, and empty
    vectors, take no part. A query is compared with vectors of its length whose
    id is not its own. Returns ``query_id``, ``rank`` (from 1), ``id`` and
    ``score``; equal scores go to smaller ids, and scores beyond a long's range
    are held at its ends. Rows that repeat an id are found once each, and
    queries that repeat an id are answered together.

    Every query meets every block of vectors once. A task holds one block and a
    batch of queries at a time, and brings back ``k`` rows per query and block.
    """
    whole = F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())
    vectors = vectors.where(whole).select("id", "vector", F.size("vector").alias("dims"))
    queries = queries.where(whole).select("id", "vector", F.size("vector").alias("dims")).dropDuplicates(["id"])
    blocks = _block_count(vectors)
    own = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    placed = vectors.select("*", own.alias("block"), F.lit(False).alias("asks"))
    placed = placed.unionByName(queries.select("*", every.alias("block"), F.lit(True).alias("asks")))
    # The vectors of a block come before the queries that they are compared with.
    placed = placed.repartition("dims", "block").sortWithinPartitions("dims", "block", "asks")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held_key, held = None, []
        for batch in batches:
            for key, rows in batch.groupby(["dims", "block"]):
                if key != held_key:
                    held_key, held = key, []
                asks = rows.asks.to_numpy(bool)
                if not asks.all():
                    held.append(_rows(rows[~asks]))
                if asks.any() and held:
                    held = [tuple(map(np.concatenate, zip(*held, strict=True)))]
                    yield block_top(*_rows(rows[asks]), *held[0], k)

    found = placed.mapInPandas(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
