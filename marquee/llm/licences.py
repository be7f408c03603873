"""Finds licences named or quoted in texts through an index of their rarest words.

Each notice is indexed by the words of it that the fewest texts hold, with their
places in it. A text is looked up by its rarest licence words only: wherever it has
the rarest word of a notice's key phrase, the notice may start that many words
before. From that start, the key phrase must be there word by word, and the other
indexed words must mostly stand at their own places.

Everything here is built from DataFrame functions only, and no text is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Digits, a-z and all code points beyond ASCII. Java matches a negated class of the others many times more slowly.
WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"
# Words by which a notice is indexed.
INDEXED = 6
# Share of the indexed words' weight that must be in place.
ENOUGH = 0.6


@dataclass(frozen=True)
class Notice:
    """Words that show a licence; ``phrase`` is the part of ``text`` that must be there exactly (by default all of it)."""

    label: str
    text: str
    phrase: str = ""

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def key(self) -> list[str]:
        return (self.phrase or self.text).split()

    @property
    def key_at(self) -> int:
        """Where the phrase starts in the text."""
        size = len(self.key)
        return next(i for i in range(len(self.words)) if self.words[i : i + size] == self.key)


# Names of licences, and opening sentences of their notices, in lower case without punctuation.
NOTICES = (
    Notice("mit", "mit license"),
    Notice("apache", "apache license"),
    Notice("gpl", "general public license"),
    Notice("lgpl", "lesser general public license"),
    Notice("agpl", "affero general public license"),
    Notice("mpl", "mozilla public license"),
    Notice("bsd", "bsd license"),
    Notice("cc-by", "cc by 4 0"),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by", "creative commons attribution"),
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
        " documentation files the software to deal in the software without restriction",
        "permission is hereby granted free of charge",
    ),
    Notice(
        "apache",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at",
        "except in compliance with the license",
    ),
    Notice(
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general"
        " public license as published by the free software foundation",
        "you can redistribute it and or modify it",
    ),
    Notice(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the"
        " following conditions are met",
        "redistribution and use in source and binary forms",
    ),
    Notice(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        "with or without fee is hereby granted",
    ),
    Notice(
        "unlicense",
        "this is free and unencumbered software released into the public domain",
        "free and unencumbered software",
    ),
)


def text_words(text: Column | str) -> Column:
    """All words of a text, in order, with A-Z in lower case; none for null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))


def word_weights(texts: DataFrame, text_column: str, notices: tuple[Notice, ...] = NOTICES) -> dict[str, float]:
    """For each word of the notices, how rare it is among all texts: the logarithm of the inverse share that hold it.

    The result is as long as the notices' vocabulary, whatever the number of texts.
    """
    known = F.array(*[F.lit(w) for w in sorted({w for n in notices for w in n.words})])
    # The empty word counts all texts.
    held = F.concat(F.array(F.lit("")), F.array_intersect(text_words(text_column), known))
    counts = texts.select(F.explode(held).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    found = {r["word"]: r["n"] for r in counts.collect()}
    total = found.get("", 0)
    return {w: log((total + 2) / (found.get(w, 0) + 1)) for n in notices for w in n.words}


def _rarest(words: list[str], weights: dict[str, float]) -> list[int]:
    """The places of ``words``, those of the rarest words first."""
    return sorted(range(len(words)), key=lambda i: (-weights[words[i]], words[i], i))


def _found(notice: Notice, weights: dict[str, float]) -> Column:
    """Where a notice stands in a text, from its ``words`` and its ``hits``: rare licence words with their places."""
    leading = _rarest(notice.key, weights)[0]
    indexed = _rarest(notice.words, weights)[:INDEXED]
    total = sum(weights[notice.words[i]] for i in indexed)

    def there(start: Column, place: int, word: str) -> Column:
        return F.coalesce(F.get("words", start + F.lit(place)) == word, F.lit(False))

    def match(hit: Column) -> Column:
        start = hit["place"] - F.lit(leading + notice.key_at)
        phrase = reduce(Column.__and__, [there(start, notice.key_at + i, w) for i, w in enumerate(notice.key)])
        weight = [F.when(there(start, i, notice.words[i]), weights[notice.words[i]]).otherwise(0.0) for i in indexed]
        score = F.least(reduce(Column.__add__, weight) / F.lit(total), F.lit(1.0))
        return F.struct(
            F.lit(notice.label).alias("label"),
            F.lit(" ".join(notice.key)).alias("phrase"),
            (start + F.lit(notice.key_at)).cast("long").alias("place"),
            F.when(phrase, score).otherwise(0.0).alias("score"),
        )

    hits = F.filter("hits", lambda h: h["word"] == notice.key[leading])
    return F.filter(F.transform(hits, match), lambda m: m["score"] >= ENOUGH)


def find_licences(texts: DataFrame, text_column: str, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """``texts`` with ``n_words`` and ``licences``, which replace columns of those names.

    ``licences`` lists every place of every notice, in the order of ``notices``:
    ``label``, the key ``phrase``, the ``place`` of its first word (from 0) and
    ``score``, the share of the notice's rare words in place, weighted by their
    rarity. Null, empty and wordless texts have none. Repeated rows stay, and are
    counted each when words are weighed. ``notices`` become one expression, so
    they should number hundreds at most.
    """
    weights = word_weights(texts, text_column, notices)
    leading = sorted({n.key[_rarest(n.key, weights)[0]] for n in notices})
    placed = F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("place")))
    rows = texts.select(F.struct("*").alias("row"), text_words(text_column).alias("words"))
    rows = rows.withColumn("hits", F.filter(placed, lambda h: h["word"].isin(leading)))
    found = F.concat(*[_found(n, weights) for n in notices]) if notices else F.array()
    rows = rows.select("row", F.size("words").cast("long").alias("n_words"), found.alias("licences"))
    kept = [F.col("row").getField(c).alias(c) for c in texts.columns if c.lower() not in ("n_words", "licences")]
    return rows.select(*kept, "n_words", "licences")
