"""Groups spelling variants: words one letter apart, each pointing to its more usual form.

Near words share most of their grams, short pieces of letters. Frequent grams
make long lists of words, so grams have a variable length: a dictionary holds the
frequent ones, and from every letter of a word the gram grows until it is no
longer frequent. One inserted, deleted or replaced letter touches only the grams
around it. The most that it can touch in a word bounds how many of the word's
rarest grams must be looked up: one more than that, and a near word is met in the
list of at least one of them, at the same place or shifted by one. What is met
there is then verified by edit distance.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from heapq import nsmallest
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[A-Za-zÀ-ÿ]+"
# Letters in a gram.
SHORTEST_GRAM, LONGEST_GRAM = 2, 4
# A gram is frequent if it starts at more than one in so many letters. At most as many grams of each length are.
FREQUENT = 10_000
# Fills the grams at the end of a word.
END = "\0"
# A form must be this many times as frequent as its variant.
MORE_USUAL = 2


def text_words(text: Column | str) -> Column:
    """All words of a text, in order, with A-Z in lower case; none for null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))


def word_counts(words: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """The different ``word`` values of at least ``shortest`` letters, and how often they occur (``n``, at least ``least``)."""
    counts = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= least)


def _grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found: Counter[str] = Counter()
        for word in batch.word:
            padded = word + END * LONGEST_GRAM
            for size in range(SHORTEST_GRAM, LONGEST_GRAM + 1):
                found.update(padded[i : i + size] for i in range(len(word)))
        yield pd.DataFrame({"gram": list(found), "n": list(found.values())})


def gram_dictionary(words: DataFrame) -> dict[str, int]:
    """The frequent grams of all words, with the number of places at which they start."""
    letters = words.agg(F.sum(F.length("word"))).first()[0] or 0
    counts = words.select("word").mapInPandas(_grams, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return {r.gram: r.n for r in counts.where(F.col("n") * FREQUENT > letters).collect()}


def variable_grams(word: str, frequent: dict[str, int]) -> list[str]:
    """The gram that starts at each letter: the shortest that is not frequent, or the longest."""
    padded, grams = word + END * LONGEST_GRAM, []
    for i in range(len(word)):
        size = SHORTEST_GRAM
        while size < LONGEST_GRAM and padded[i : i + size] in frequent:
            size += 1
        grams.append(padded[i : i + size])
    return grams


def rarest_grams(word: str, frequent: dict[str, int]) -> list[tuple[str, int]]:
    """The grams to look a word up by, with their places.

    One edit touches no more grams than overlap at some letter. Where that can
    be all of them, as in words of few letters, an empty gram is added, under
    which such words meet.
    """
    grams = variable_grams(word, frequent)
    starts_less_ends = [0] * (len(word) + 1)
    for i, gram in enumerate(grams):
        starts_less_ends[i] += 1
        starts_less_ends[min(i + len(gram), len(word))] -= 1
    touched = max(accumulate(starts_less_ends))
    places = nsmallest(touched + 1, range(len(word)), key=lambda i: (frequent.get(grams[i], 0), grams[i], i))
    return [(grams[i], i) for i in places] + ([("", 0)] if touched >= len(word) else [])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (``word``, ``near``, ``near_n``) of words one edit apart, each in both directions.

    ``words`` has different ``word`` values and their ``n``.
    """
    frequent = gram_dictionary(words)

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for word, n in zip(batch.word, batch.n, strict=True):
                letters = 0
                for letter in set(word):
                    letters |= 1 << ord(letter) % 63
                rows += [(word, n, letters, len(word), gram, at) for gram, at in rarest_grams(word, frequent)]
            yield pd.DataFrame(rows, columns=["word", "n", "letters", "size", "gram", "at"])

    lists = words.select("word", "n").mapInPandas(look_up, "word string, n long, letters long, size int, gram string, at int")
    lists = stored(lists, "grams")
    # The longer word of a pair has the shared gram at the same place, or one later if the letter was inserted before it.
    size, at = F.col("size"), F.col("at")
    met = [F.xxhash64("gram", s, a) for s, a in ((size, at), (size + 1, at), (size + 1, at + 1))]
    short = lists.select(F.explode(F.array(*met)).alias("key"), *[F.col(c).alias(f"short_{c}") for c in ("word", "n", "letters", "size")])
    long = lists.select(F.xxhash64("gram", "size", "at").alias("key"), "word", "n", "letters", "size")
    # One edit changes up to two kinds of letters, which is quicker to see than the edit distance.
    alike = F.bit_count(F.col("letters").bitwiseXOR(F.col("short_letters"))) <= 2
    once = (F.col("short_size") < F.col("size")) | (F.col("short_word") < F.col("word"))
    verified = F.levenshtein("short_word", "word", 1) == 1
    pairs = short.join(long, "key").where(alike & once & verified).select("short_word", "short_n", "word", "n").distinct()
    both = F.array(
        F.struct(F.col("word"), F.col("short_word").alias("near"), F.col("short_n").alias("near_n")),
        F.struct(F.col("short_word").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    return pairs.select(F.inline(both))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for rows of ``word`` and ``form``: the end of the chain of forms, which must not be a circle."""
    steps = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        # Each pass doubles the length of the steps.
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stored(steps.join(onward, "root", "left"), "forms")
        if longer.where("further is not null").isEmpty():
            return steps
        steps = longer.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(words: DataFrame) -> DataFrame:
    """Every word's more usual form: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``words`` has ``word`` and ``n``, how often it occurs. A word's form is the
    most frequent word one edit away (equally frequent: the first in code-point
    order), if it is at least twice as frequent as the word; else null. ``root``
    is where following the forms ends: the word itself if it has none.
    ``n_near`` counts all words one edit away. Rows that repeat a word are added
    up, null words are left out, and other columns are ignored.
    """
    words = words.where("word is not null").groupBy("word").agg(F.sum(F.coalesce("n", F.lit(0))).alias("n"))
    words = stored(words, "words")
    most = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), F.col("near"))).alias("most")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), most)
    rows = words.join(near, "word", "left")
    usual = F.col("most.near_n") >= F.greatest(MORE_USUAL * F.col("n"), F.lit(1))
    rows = rows.select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("most.near")).alias("form"),
        F.when(usual, F.col("most.near_n")).alias("form_n"),
    )
    rows = stored(rows, "variants")
    return rows.join(last_forms(rows.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
