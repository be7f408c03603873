import hashlib

import numpy as np
import pytest

from marquee.llm import jobs
from marquee.llm.vector_codes import GridCells, compress_vectors, decode_vectors, encode_vectors, learn_codebooks, whole_vectors


def plain_nearest(rows, entries):
    apart = ((rows[:, None] - entries[None]) ** 2).sum(axis=2)
    return apart.argmin(axis=1), apart.min(axis=1)


def plain_codes(rows, parts=4, entries=256, rounds=4):
    """The same codebooks and codes by measuring every distance."""
    cut = np.split(rows, parts, axis=1)
    books, codes, errors = [], [], 0
    for part in cut:
        book = part[:entries].copy()
        for _ in range(rounds):
            near, _ = plain_nearest(part, book)
            for e in set(near):
                book[e] = part[near == e].sum(axis=0) // (near == e).sum()
        near, apart = plain_nearest(part, book)
        books.append(book)
        codes.append(near)
        errors = errors + apart
    return np.stack(books), np.stack(codes, axis=1), errors


@pytest.mark.parametrize("cell", [1, 7, 64, 5000])
def test_cells_list_every_nearest_entry(cell):
    rng = np.random.default_rng(cell)
    entries = np.repeat(rng.integers(-300, 300, (20, 5)), 2, axis=0)
    rows = np.concatenate([rng.integers(-400, 400, (700, 5)), entries])
    grid = GridCells(entries, cell)
    for got, want in zip(grid.nearest(rows), plain_nearest(rows, entries), strict=True):
        assert (got == want).all()


def test_embeddings(spark, odd):
    found = {r.vec_id: r for r in jobs.vector_codes(spark, odd).collect()}
    kept = []
    for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect():
        if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding):
            kept.append((r.vec_id, r.label, np.floor(1024 * np.array(r.embedding)).astype(np.int64)))
    kept.sort(key=lambda r: r[0])
    books, codes, errors = plain_codes(np.stack([v for _, _, v in kept]))
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    by_label = {}
    for (_, label, _), error in zip(kept, errors.tolist(), strict=True):
        by_label[label] = by_label.get(label, 0) + error
    assert len(found) == len(kept)
    for (vec_id, label, _), code, error in zip(kept, codes, errors.tolist(), strict=True):
        want = (vec_id, "".join(f"{c:02x}" for c in code), error, by_label[label], digest)
        assert tuple(found[vec_id]) == want


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.5, 0.001, 3e30]), (1, [0.5, -0.5, 0.001, 3e30]), (2, None), (3, [0.1, None, 0.1, 0.1]), (4, [nan] * 4), (5, [1.0, inf, 0.0, 0.0])]
    rows = spark.createDataFrame(rows, "id long, embedding array<float>").withColumn("code", whole_vectors("embedding", 10))
    vectors = rows.select("id", "code", rows.code.alias("vector"))
    codes, codebooks = compress_vectors(vectors)
    # Repeated rows are entries of their own, and the first of them is the nearest.
    assert [(r.id, bytes(r.code), r.error) for r in codes.collect()] == [(1, bytes(4), 0)] * 2
    assert decode_vectors([bytes(4)], codebooks).tolist() == [[5, -5, 0, 1 << 26]]
    empty, codebooks = compress_vectors(vectors.limit(0))
    assert empty.collect() == [] and codebooks.size == 0
    with pytest.raises(ValueError):
        learn_codebooks(vectors, parts=3)
    assert encode_vectors(vectors.where("id = 2"), learn_codebooks(vectors)).collect() == []
