"""Compresses vectors to short codes: each part of a vector becomes the number of the nearest entry in that part's codebook.

Space is cut into a grid. All vectors of one cell share a list of the entries
that can be nearest anywhere in the cell's box: an entry is left out if even its
smallest distance to the box exceeds another entry's largest. A task works that
list out once per cell, remembers it, and then measures exact distances to the
listed entries only.

Codebooks are small (parts times entries), so they pass through the driver;
vectors never do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import stored

# Width of a grid cell in every dimension, in the vectors' whole-numbered units.
CELL = 64
# Cells remembered by a task. Beyond this many the memory is emptied; codes do not change.
REMEMBERED = 50_000
# Vectors measured at a time.
AT_ONCE = 256
# Components are held within this range, so that squared distances and their sums fit a long.
LARGEST = 1 << 26


def whole_vectors(vector: Column | str, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null for a null vector or one with a null or non-finite component."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class GridCells:
    """Assigns vectors to the nearest entry of one codebook; equally near entries: the first."""

    def __init__(self, entries: np.ndarray, cell: int = CELL):
        self.entries, self.cell = entries, cell
        self._listed: dict[bytes, np.ndarray] = {}

    def _candidates(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, which entries can be nearest to a point of its box."""
        least = np.zeros((len(cells), len(self.entries)), np.int64)
        most = np.zeros_like(least)
        for axis in range(cells.shape[1]):
            # Many cells share a side, whose distances to the entries are worked out once.
            sides, side = np.unique(cells[:, axis], return_inverse=True)
            low = sides[:, None] * self.cell
            below, above = low - self.entries[:, axis], self.entries[:, axis] - (low + self.cell - 1)
            least += (np.maximum(np.maximum(below, above), 0) ** 2)[side]
            most += (np.maximum(np.abs(below), np.abs(above)) ** 2)[side]
        return least <= most.min(axis=1, keepdims=True)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every vector, and its squared distance."""
        codes = np.zeros(len(vectors), np.int64)
        apart = np.zeros(len(vectors), np.int64)
        for at in range(0, len(vectors), AT_ONCE):
            some = vectors[at : at + AT_ONCE]
            cells = some // self.cell
            keys = [c.tobytes() for c in cells]
            new = {k: n for n, k in enumerate(keys) if k not in self._listed}
            if len(self._listed) > REMEMBERED:
                self._listed.clear()
                new = {k: n for n, k in enumerate(keys)}
            if new:
                self._listed.update(zip(new, self._candidates(cells[list(new.values())]), strict=True))
            row, entry = np.nonzero(np.stack([self._listed[k] for k in keys]))
            distance = ((some[row] - self.entries[entry]) ** 2).sum(axis=1)
            first = np.flatnonzero(np.diff(row, prepend=-1))
            best = np.minimum.reduceat(distance, first)
            hit = np.flatnonzero(distance == best[row])
            hit = hit[np.diff(row[hit], prepend=-1) > 0]
            codes[at : at + AT_ONCE], apart[at : at + AT_ONCE] = entry[hit], best
        return codes, apart


def _parts(vectors: pd.Series, codebooks: np.ndarray) -> np.ndarray:
    """A batch of vectors as an array of part, vector and component."""
    parts, _, size = codebooks.shape
    if any(len(v) != parts * size for v in vectors):
        raise ValueError(f"all vectors must have {parts * size} components")
    rows = np.stack(vectors.to_numpy()).astype(np.int64)
    return np.clip(rows, -LARGEST, LARGEST).reshape(len(rows), parts, size).swapaxes(0, 1)


def _improved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with every entry moved to the mean of its parts, rounded down; entries without any stay."""
    parts, entries, size = codebooks.shape

    def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grids = [GridCells(c) for c in codebooks]
        counts, sums = np.zeros((parts, entries), np.int64), np.zeros_like(codebooks)
        for batch in batches:
            if len(batch):
                for part, rows in enumerate(_parts(batch.vector, codebooks)):
                    codes, _ = grids[part].nearest(rows)
                    np.add.at(sums[part], codes, rows)
                    counts[part] += np.bincount(codes, minlength=entries)
        part, entry = np.nonzero(counts)
        if len(part):
            yield pd.DataFrame({"part": part, "entry": entry, "n": counts[part, entry], "sums": list(sums[part, entry])})

    found = vectors.select("vector").mapInPandas(total, "part int, entry int, n long, sums array<long>")
    sums = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(size)]
    better = codebooks.copy()
    for part, entry, n, *values in found.groupBy("part", "entry").agg(F.sum("n"), *sums).collect():
        better[part, entry] = np.array(values, np.int64) // n
    return better


def learn_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """One codebook for each of ``parts`` equal parts: an array of part, entry and component.

    ``vectors`` has ``id`` and ``vector`` (whole numbers, all of one length,
    which ``parts`` divides). The vectors of the smallest ids are the first
    entries, so fewer vectors give fewer entries; an empty table gives none.
    Each round assigns every vector and moves the entries. All rows count,
    repeated ones too; those with a null id or vector do not.
    """
    usable = vectors.where("id is not null and vector is not null")
    first = [r.vector for r in usable.orderBy("id", "vector").limit(entries).collect()]
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    if len({len(v) for v in first}) > 1 or len(first[0]) % parts:
        raise ValueError(f"vectors must have one length that {parts} divides")
    rows = np.clip(np.array(first, np.int64), -LARGEST, LARGEST)
    codebooks = np.ascontiguousarray(rows.reshape(len(rows), parts, -1).swapaxes(0, 1))
    for _ in range(rounds):
        codebooks = _improved(usable, codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vectors`` with ``code`` (one byte per part) and ``error``, which replace columns of those names.

    ``error`` is the squared distance to the vector that the code stands for. Rows with a null vector go.
    """
    if codebooks.shape[1] > 256:
        raise ValueError("a code has one byte per part, so a codebook holds up to 256 entries")

    @F.pandas_udf("code binary, error long")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        grids = [GridCells(c) for c in codebooks]
        for batch in batches:
            found = [grid.nearest(rows) for grid, rows in zip(grids, _parts(batch, codebooks), strict=True)] if len(batch) else []
            codes = np.stack([c for c, _ in found], axis=1).astype(np.uint8) if found else []
            yield pd.DataFrame({"code": [c.tobytes() for c in codes], "error": sum(e for _, e in found) if found else []})

    found = vectors.where("vector is not null").withColumn("code", encode("vector"))
    return found.withColumn("error", F.col("code.error")).withColumn("code", F.col("code.code"))


def decode_vectors(codes: pd.Series, codebooks: np.ndarray) -> np.ndarray:
    """The vectors that codes stand for."""
    entries = np.array([list(c) for c in codes], np.int64)
    return np.concatenate([book[entries[:, part]] for part, book in enumerate(codebooks)], axis=1)


def compress_vectors(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Learns codebooks from ``vectors`` and encodes them; see ``learn_codebooks`` and ``encode_vectors``."""
    vectors = stored(vectors, "vectors")
    codebooks = learn_codebooks(vectors)
    return encode_vectors(vectors, codebooks), codebooks
