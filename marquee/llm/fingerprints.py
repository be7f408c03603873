"""Document fingerprints by SimHash over weighted terms, and the search for near ones.

A term is a word with the word after it, in lower case; its weight is the
length of the first word, so that long words count more than short ones. Each
term's hash votes for or against every bit of the fingerprint with its weight.
Near fingerprints are found through tables keyed by permuted blocks of bits.

Everything here is built from DataFrame functions only.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
HALF = BITS // 2
# Two votes of 32 bits fit one long: bit k and bit 32 + k are counted in one sum.
TWO_VOTES = (1 << HALF) + 1


def _print(weight: Column, votes: list[Column]) -> Column:
    """The fingerprint of a text from the summed weights of its set bits."""
    low = [2 * v.bitwiseAND(F.lit((1 << HALF) - 1)) > weight for v in votes]
    high = [2 * F.shiftrightunsigned(v, HALF) > weight for v in votes]
    bits = [F.when(won, F.lit(1 << k if k < BITS - 1 else -(1 << k))).otherwise(0) for k, won in enumerate(low + high)]
    return reduce(Column.bitwiseOR, bits)


def fingerprints(texts: DataFrame, id_columns: list[str], text_column: str) -> DataFrame:
    """``id_columns`` and the 64-bit ``fingerprint`` (a signed long) of every text.

    Equal texts have equal fingerprints; null, empty and blank texts have 0.
    The id columns tell texts apart: rows that agree in all of them are read as
    one text, so a repeated row gives one result.
    """
    words = F.split(F.lower(F.trim(F.coalesce(F.col(text_column), F.lit("")))), r"\s+")
    rows = texts.select(*id_columns, words.alias("_words"))
    pairs = F.arrays_zip(F.col("_words").alias("a"), F.slice("_words", 2, F.size("_words")).alias("b"))
    terms = rows.select(*id_columns, F.inline(pairs).alias("_word", "_next"))
    terms = terms.select(*id_columns, F.length("_word").cast("long").alias("_w"), F.xxhash64("_word", "_next").alias("_h"))
    votes = [
        F.sum(F.shiftrightunsigned("_h", k).bitwiseAND(F.lit(TWO_VOTES)) * F.col("_w")).alias(f"_v{k}") for k in range(HALF)
    ]
    sums = terms.groupBy(*id_columns).agg(F.sum("_w").alias("_w"), *votes)
    return sums.select(*id_columns, _print(F.col("_w"), [F.col(f"_v{k}") for k in range(HALF)]).alias("fingerprint"))


def likeness(a: Column | str, b: Column | str) -> Column:
    """The share of equal bits of two fingerprints."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def _keys(radius: int, shared: int) -> list[int]:
    """Masks of ``shared`` out of ``radius + shared`` blocks, one for each table."""
    count = radius + shared
    cuts = [round(i * BITS / count) for i in range(count + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:], strict=False)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in map(sum, combinations(blocks, shared))]


def near_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = 3, shared: int = 3) -> DataFrame:
    """All pairs (``query``, ``found``, ``distance``) of different fingerprints at most ``radius`` bits apart.

    Both tables have a column ``fingerprint``; repeats and nulls are dropped.
    Fingerprints so near agree on ``shared`` blocks, and meet in the table
    keyed by those. A pair that meets in several tables is reported by the
    first of them only. More shared blocks mean more tables with fewer
    candidates. The result can be as large as the pairs that are near: pass the
    fingerprints to look up, not all of a corpus with many near copies.
    """
    masks = _keys(radius, shared)

    def keyed(table: DataFrame, name: str) -> DataFrame:
        keys = [F.struct(F.lit(i).alias("n"), F.col(name).bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(masks)]
        return table.select(F.col("fingerprint").alias(name)).dropna().distinct().select(name, F.inline(F.array(*keys)))

    apart = F.col("query").bitwiseXOR(F.col("found"))
    first = F.coalesce(*[F.when(apart.bitwiseAND(F.lit(m)) == 0, i) for i, m in enumerate(masks)])
    pairs = keyed(queries, "query").join(keyed(prints, "found"), ["n", "key"])
    near = pairs.where((F.bit_count(apart) <= radius) & (apart != 0) & (first == F.col("n")))
    return near.select("query", "found", F.bit_count(apart).alias("distance"))
