import math

import numpy as np

from marquee.llm import jobs
from marquee.llm import vector_search
from marquee.llm.vector_search import segment_statistics, top_products


def slow_top(queries, rows, k=5):
    found = []
    for q, v in queries:
        scores = sorted((-sum(a * b for a, b in zip(v, x, strict=True)), i) for i, x in rows if i != q and len(x) == len(v))
        found += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:k], 1)]
    return sorted(found)


def test_embeddings(spark, odd):
    table = spark.read.parquet(f"{odd}/embeddings.parquet").collect()
    rows = [(r.vec_id, [math.floor(256 * x) for x in r.embedding]) for r in table if r.embedding]
    assert sorted(map(tuple, jobs.nearest_vectors(spark, odd).collect())) == slow_top([r for r in rows if r[0] % 50 == 0], rows)


def test_ties_lengths_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATES_PER_BLOCK", 7)
    rng = np.random.default_rng(2)
    rows = [(i, rng.integers(-2, 3, 6 if i % 4 else 3).tolist()) for i in range(60)]
    rows += [(60, [2**40, 1, 1, 1, 1, 1]), (61, [2**20, -1, 0, 0, 0, 0])]
    odd_rows = [(None, [1, 1, 1]), (70, None), (71, [1, None, 1]), (72, [])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd_rows], "id long, vector array<long>, rank string")
    found = top_products(table.where("id % 3 = 0 or id > 59"), table, 4).collect()
    assert sorted(map(tuple, found)) == slow_top([r for r in rows if r[0] % 3 == 0 or r[0] > 59], rows, 4)
    assert top_products(table.limit(0), table).collect() == [] and top_products(table, table.limit(0)).collect() == []


def test_bounds_never_fall_below_the_product():
    x = np.random.default_rng(3).normal(size=(50, 10))
    for segments in (1, 4, 16):
        stats = segment_statistics(x, segments)
        assert (stats @ stats.T >= x @ x.T - 1e-9).all()


def test_full_blocks_and_queries_in_several_batches(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SPREAD", 2)
    monkeypatch.setattr(vector_search, "BLOCK_NUMBERS", 100)
    rng = np.random.default_rng(4)
    rows = [(i, rng.integers(-3, 4, 5).tolist()) for i in range(90)]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = top_products(table, table, 3).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(map(tuple, found)) == slow_top(rows, rows, 3)
