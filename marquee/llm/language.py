"""Language identification by rank-order profiles of character n-grams.

A language's profile is the list of its most frequent n-grams of one to three
letters. A text's own list is compared with each profile by out-of-place
distance: how far every n-gram stands from its place in the profile, with the
profile's length for one that is missing. The nearest profile names the
language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# N-grams in a profile. Collected profiles hold this many rows per language.
PROFILE_SIZE = 400
UNDETERMINED = "und"
# Code points take 21 bits, so a long holds three.
CODE_BITS = 21
# A text's n-grams are counted in pieces of this many letters.
LETTERS_AT_ONCE = 1 << 20


@cache
def _letters() -> np.ndarray:
    """For every code point, itself if it is a letter, else 0."""
    return np.fromiter((c if chr(c).isalpha() else 0 for c in range(0x110000)), np.int64, 0x110000)


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams of a text's words, ascending, and their counts; each word is framed by blanks."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    found, counts = [], []
    for at in range(0, len(codes), LETTERS_AT_ONCE):
        c = _letters()[np.concatenate(([32], codes[at : at + LETTERS_AT_ONCE], [32]))]
        pairs = c[:-1] << CODE_BITS | c[1:]
        triples = (pairs[:-1] << CODE_BITS | c[2:])[c[1:-1] > 0]
        grams = np.concatenate((c[c > 0], pairs[(c[:-1] > 0) & (c[1:] > 0)], triples))
        g, n = np.unique(grams, return_counts=True)
        found.append(g)
        counts.append(n)
    if len(found) < 2:
        return (found[0], counts[0]) if found else (np.empty(0, np.int64), np.empty(0, np.int64))
    grams, place = np.unique(np.concatenate(found), return_inverse=True)
    return grams, np.bincount(place, np.concatenate(counts)).astype(np.int64)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang").text:
            sums: dict[int, int] = {}
            for text in texts:
                for gram, n in zip(*(x.tolist() for x in ngrams(text)), strict=True):
                    sums[gram] = sums.get(gram, 0) + n
            yield pd.DataFrame({"lang": lang, "gram": list(sums), "n": list(sums.values())})


def language_profiles(labelled: DataFrame, text_column: str, lang_column: str, size: int = PROFILE_SIZE) -> DataFrame:
    """The ``size`` most frequent n-grams of every language: ``lang``, ``gram``, ``place`` (from 0).

    All rows with a text and a language count. Equally frequent n-grams stand
    in the order of their letters.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).dropna()
    counts = rows.mapInPandas(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    # A limit on the row number itself lets every task drop the n-grams that are not among its most frequent.
    return counts.withColumn("place", place).where(F.col("place") <= size).select("lang", "gram", (F.col("place") - 1).alias("place"))


class Profiles:
    """Profiles of all languages, laid out to place a text's n-grams in every language at once."""

    def __init__(self, profiles: pd.DataFrame, size: int = PROFILE_SIZE):
        self.size = size
        self.langs = sorted(profiles.lang.unique())
        self.grams, row = np.unique(profiles.gram.to_numpy(np.int64), return_inverse=True)
        self.places = np.full((len(self.grams) + 1, len(self.langs)), -1, np.int32)
        column = np.searchsorted(np.array(self.langs, object), profiles.lang.to_numpy(object))
        self.places[row, column] = profiles.place

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The nearest language and one minus its distance as a share of the largest possible distance."""
        grams, counts = ngrams(text)
        if not len(grams) or not self.langs:
            return UNDETERMINED, 0.0
        grams = grams[np.argsort(-counts, kind="stable")[: self.size]]
        row = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        places = self.places[np.where(self.grams[row] == grams, row, len(self.grams))]
        apart = np.where(places < 0, self.size, np.abs(places - np.arange(len(grams))[:, None])).sum(axis=0)
        best = int(apart.argmin())
        return self.langs[best], 1 - float(apart[best]) / (self.size * len(grams))


def predict_language(documents: DataFrame, text_column: str, profiles: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` (0 to 1), which replace columns of those names.

    A null text, a text without letters and an empty table of profiles give
    ``und`` with score 0. Equally near languages: the first by name. The
    profiles are collected: ``size`` rows for each language.
    """
    known = Profiles(profiles.toPandas(), size)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([known.nearest(t) for t in texts], columns=["lang_pred", "score"])

    found = documents.withColumn("lang_pred", predict(text_column))
    return found.withColumn("score", F.col("lang_pred.score")).withColumn("lang_pred", F.col("lang_pred.lang_pred"))
