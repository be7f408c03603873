"""Groups of near-identical documents, by SimHash over word shingles.

A document's 64-bit fingerprint holds, bit by bit, the majority among the
hashes of its shingles. Documents whose fingerprints differ in few bits are
linked, and linked documents form a group.

Candidates: the 64 bits are cut into ``radius + 4`` blocks. Two fingerprints
within ``radius`` bits agree on at least four blocks, so they meet in a bucket
of one of the tables keyed by four blocks. No bucket is capped: the bits
outside the key limit how many different fingerprints it can hold.

Comparison: a sorted run of fingerprints is stored as 64 bit planes, one long
integer each, with one bit per fingerprint. A plane XOR itself shifted by
``s`` tells for every fingerprint at once whether it differs from the one
``s`` places later; carry-save counters add up the planes, and a comparison
stops as soon as every pair has exceeded the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.tables import stored

BITS = 64
# Blocks that a bucket's members share.
SHARED_BLOCKS = 4
# Shingles whose bits are counted at a time, so that long texts need little memory.
SHINGLES_AT_ONCE = 65536


def simhash(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The unsigned 64-bit fingerprint of a text.

    Words are runs without ASCII white space, A-Z lower-cased. Every shingle
    counts, repeats included; a text shorter than a shingle is one shingle.
    Null and texts without words give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    size = min(shingle_words, len(words))
    spans = zip(starts.tolist(), ends[size - 1 :].tolist(), strict=False)
    total = len(words) - size + 1
    hashed = (xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in spans)
    votes = np.zeros(BITS, np.int64)
    for at in range(0, total, SHINGLES_AT_ONCE):
        hashes = np.fromiter(hashed, ">u8", min(SHINGLES_AT_ONCE, total - at))
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > total).tobytes(), "big")


def fingerprints(documents: DataFrame, id_column: str, text_column: str, shingle_words: int = 3) -> DataFrame:
    """One row (``id``, ``fingerprint`` as a signed long) per row of ``documents``."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return documents.select(F.col(id_column).alias("id"), fingerprint(text_column).alias("fingerprint"))


def block_masks(radius: int) -> list[int]:
    """Signed 64-bit masks of the bits that each table's buckets share."""
    cuts = [round(i * BITS / (radius + SHARED_BLOCKS)) for i in range(radius + SHARED_BLOCKS + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:], strict=False)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in map(sum, combinations(blocks, SHARED_BLOCKS))]


def _planes(rows: np.ndarray) -> list[int]:
    """For every column of a 0/1 matrix an integer whose bit i is row i's value."""
    return [int.from_bytes(np.packbits(column, bitorder="little").tobytes(), "little") for column in rows.T]


def _ones(bits: int) -> np.ndarray:
    """The positions of the set bits."""
    data = np.frombuffer(bits.to_bytes(bits.bit_length() // 8 + 1, "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(data, bitorder="little"))


def _within(planes: list[int], shift: int, pairs: int, radius: int) -> int:
    """Those of ``pairs`` (bit i: rows i and i + shift) that differ in at most ``radius`` bits."""
    width = (radius + 1).bit_length()
    # Starting this far up, a counter overflows with the first difference beyond the radius.
    start = (1 << width) - 1 - radius
    counters = [pairs if start >> j & 1 else 0 for j in range(width)]
    for plane in planes:
        carry = (plane ^ (plane >> shift)) & pairs
        for j in range(width):
            counters[j], carry = counters[j] ^ carry, counters[j] & carry
        pairs &= ~carry
        if not pairs:
            break
    return pairs


def _merge(group: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``group`` (each row's smallest known partner) after linking left[i] and right[i]."""
    while (apart := group[left] != group[right]).any():
        left, right = left[apart], right[apart]
        a, b = group[left], group[right]
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(group, jumped := group[group]):
            group = jumped
    return group


def bucket_links(prints: np.ndarray, buckets: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the near fingerprints of every bucket; ``buckets`` is non-decreasing.

    Returns indices of linked rows: each row with the first row of its group,
    so the links number fewer than the rows, however many pairs are near.
    """
    planes = _planes(np.unpackbits(prints.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1))
    adjacent = _planes((buckets[1:] == buckets[:-1]).reshape(-1, 1))[0]
    group = np.arange(len(prints))
    shift, pairs = 1, adjacent
    while pairs:
        if near := _within(planes, shift, pairs, radius):
            at = _ones(near)
            group = _merge(group, at, at + shift)
        pairs &= adjacent >> shift
        shift += 1
    linked = np.flatnonzero(group != np.arange(len(group)))
    return linked, group[linked]


def _search(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Links within the buckets of a partition sorted by bucket; a bucket may span batches."""
    rest = None
    for batch in batches:
        if batch.empty:
            continue
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        buckets = ((rows.bucket != rows.bucket.shift()) | (rows.block_table != rows.block_table.shift())).cumsum()
        cut = int(np.searchsorted(buckets, buckets.iloc[-1]))
        rest = rows.iloc[cut:]
        if cut:
            yield _links(rows.fingerprint.to_numpy()[:cut], buckets.to_numpy()[:cut], radius)
    if rest is not None:
        yield _links(rest.fingerprint.to_numpy(), np.zeros(len(rest)), radius)


def _links(prints: np.ndarray, buckets: np.ndarray, radius: int) -> pd.DataFrame:
    a, b = bucket_links(prints.view(np.uint64), buckets, radius)
    return pd.DataFrame({"a": prints[a], "b": prints[b]})


def fingerprint_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links (``a``, ``b``) that connect all different fingerprints within ``radius`` bits."""
    tables = F.array(
        *[
            F.struct(F.lit(i).alias("block_table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bucket"))
            for i, m in enumerate(block_masks(radius))
        ]
    )
    rows = prints.select("fingerprint").distinct().select("fingerprint", F.inline(tables))
    rows = rows.repartition("block_table", "bucket").sortWithinPartitions("block_table", "bucket", "fingerprint")
    return rows.mapInPandas(lambda batches: _search(batches, radius), "a long, b long").distinct()


def near_copy_groups(
    documents: DataFrame, id_column: str, text_column: str, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """One row (``id``, ``fingerprint``, ``group_id``) per row of ``documents``.

    ``group_id`` is the smallest id reachable over links of at most ``radius``
    differing bits, the row's own included. Null and empty texts share the
    fingerprint 0 and are grouped like any other; ids that repeat keep their
    rows; null ids never name a group unless all its ids are null. Other
    columns are ignored. An empty table gives an empty result.
    """
    prints = stored(fingerprints(documents, id_column, text_column, shingle_words), "fingerprints")
    parts = connected_components(fingerprint_links(prints, radius)).withColumnRenamed("node", "fingerprint")
    first = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    named = first.join(parts, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = named.groupBy("component").agg(F.min("first_id").alias("group_id"))
    groups = named.join(names, "component").select("fingerprint", "group_id")
    return prints.join(groups, "fingerprint").select("id", "fingerprint", "group_id")
