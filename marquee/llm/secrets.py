"""Secrets in texts: credential assignments, access keys, long hex strings, and values that are hard to guess.

Three fixed patterns always count. Beside them, values in a credential context
("pwd: …", "Authorization: Bearer …") that the patterns do not cover, or only
in part, count if guessing them would take many tries. That cost comes from
the cheapest way to build the value from words, dates, repeats, keyboard walks
and single characters, found by dynamic programming over its prefixes. A word
costs its place in a list: frequent passwords first, then the frequent words of
the texts themselves.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from math import log10

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
# Both take a whole run; a run that is too short holds no other match.
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# A text without any of these has no assignment, or no credential context: searching for them first is fast.
ASSIGNMENT_HINTS = ("password", "passwd", "secret", "token", "apikey", "api_key")
CONTEXT_HINTS = ("pwd", "pass", "secret", "token", "credential", "auth", "key")
# The fewest characters of an assigned value that count.
ASSIGNED = 6
# Kinds in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "guess")
# Names of credentials. The first ones count anywhere in a longer name, the others at its end: "dbPassword", "DB_PWD".
NAME = (
    r"(?:password|passwd|secret|token|api[ _-]?key|(?<![a-z0-9])(?:pwd|pass|passphrase|passcode|credentials?|auth|authorization"
    r"|(?:private|access|client|secret)[ _-]?key))"
)
# A name and its value. Another name with its own value is no value: "token: pwd: …".
CONTEXT = re.compile(
    rf"""{NAME}["']?[ \t]*[:=][ \t]*["']?(?:(?:bearer|basic)[ ]+)?"""
    rf"""(?![\w-]{{0,40}}{NAME}(?:["' \t]+[:=]|[:=]["' \t]))([^\s"'<>,;]+)""",
    re.ASCII | re.IGNORECASE,
)
# Tries, as a power of ten, from which a value in a credential context counts as a secret.
HARD_TO_GUESS = 10.0

# Frequent parts of chosen passwords, most frequent first: an attacker tries them in this order.
COMMON_WORDS = (
    "password pass admin welcome login letmein monkey dragon master sunshine princess football baseball "
    "shadow superman michael jordan hunter test user guest root secret changeme default example love "
    "summer winter spring autumn hello freedom whatever trustno ninja flower cheese computer internet"
).split()
# Their places in that order; the words of texts follow.
PASSWORD_RANKS = {word: rank for rank, word in enumerate(COMMON_WORDS, 2)}
# Words taken from texts, and how many letters they may have.
TEXT_WORDS, FEWEST_LETTERS, MOST_LETTERS = 20_000, 4, 20
# What follows a colon or equals sign may be a secret that many copies of a text repeat, so it is not a known word.
TEXT_WORD = rf"\b(?<![:=]['\x22 ]{{0,2}})[a-z]{{{FEWEST_LETTERS},{MOST_LETTERS}}}\b"
# Rows of keys; neighbours in a row, and neighbours in the alphabet or among digits, make a walk.
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz", "0123456789")
STEPS = {pair for row in KEY_ROWS for a, b in zip(row, row[1:], strict=False) for pair in (a + b, b + a)}
LOOKALIKES = str.maketrans("@4301!5$7", "aaeoiisst")
DATE = re.compile(r"(?:19|20)\d\d([-/.]?)[01]\d\1[0-3]\d|[0-3]\d([-/.]?)[01]\d\2(?:19|20)\d\d|(?:19|20)\d\d", re.ASCII)
WORD_LIKE = re.compile(r"(?:[b-df-hj-np-tv-z]{0,3}[aeiouy]{1,3})+[b-df-hj-np-tv-z]{0,3}", re.IGNORECASE)
# Tries as powers of ten: a pronounceable word that is not listed, a day, a walk's start and step.
WORD, DAY, WALK, STEP = 5.0, 4.5, 1.7, 0.3
# Kinds of characters and how many there are of each: an unknown character is one of the kinds that its value uses.
CHARACTERS = ((re.compile("[0-9]"), 10), (re.compile("[a-z]"), 26), (re.compile("[A-Z]"), 26), (re.compile("[^0-9a-zA-Z]"), 33))
LONGEST_PERIOD = 8


def word_ranks(texts: DataFrame, text_column: str, size: int = TEXT_WORDS) -> dict[str, int]:
    """The place of every word that an attacker would try: frequent passwords, then the ``size`` most frequent words of ``texts``."""
    words = F.regexp_extract_all(F.lower(F.coalesce(F.col(text_column), F.lit(""))), F.lit(TEXT_WORD), F.lit(0))
    counts = texts.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    found = [row["word"] for row in counts.orderBy(F.desc("n"), "word").limit(size).collect()]
    return {word: rank for rank, word in enumerate(dict.fromkeys([*COMMON_WORDS, *found]), 2)}


def guess_cost(value: str, ranks: Mapping[str, int] = PASSWORD_RANKS) -> float:
    """The power of ten of the tries needed to guess ``value``; 0 for an empty one."""
    size = len(value)
    plain = value.lower().translate(LOOKALIKES)
    ends: dict[int, list[tuple[int, float]]] = {}
    for pattern, cost in ((DATE, DAY), (WORD_LIKE, WORD)):
        for found in pattern.finditer(value):
            ends.setdefault(found.end(), []).append((found.start(), cost))
    for start in range(size - FEWEST_LETTERS + 1):
        for end in range(start + FEWEST_LETTERS, min(start + MOST_LETTERS, size) + 1):
            if rank := ranks.get(plain[start:end]):
                changed = STEP * (value[start:end] != plain[start:end])
                ends.setdefault(end, []).append((start, log10(rank) + changed))
    character = log10(sum(count for kind, count in CHARACTERS if kind.search(value)) or 1)
    best, walk = [0.0] * (size + 1), float("inf")
    same = [0] * (LONGEST_PERIOD + 1)
    for i in range(1, size + 1):
        cost = best[i - 1] + character
        if i > 1 and value[i - 2 : i].lower() in STEPS:
            walk = min(walk, best[i - 2] + WALK) + STEP
            cost = min(cost, walk)
        else:
            walk = float("inf")
        for start, span in ends.get(i, ()):
            cost = min(cost, best[start] + span)
        for period in range(1, min(LONGEST_PERIOD, i - 1) + 1):
            same[period] = same[period] + 1 if value[i - 1] == value[i - 1 - period] else 0
            if times := same[period] // period:
                cost = min(cost, best[i - period] + log10((times + 1) / times))
        best[i] = cost
    return best[size]


def find_secrets(text: str | None, ranks: Mapping[str, int] = PASSWORD_RANKS) -> list[tuple[str, int, int, float]]:
    """Every secret as (kind, start, end, guess cost), by start and then kind; null and empty texts have none.

    Positions are code points, ends are exclusive. Spans of different kinds may
    overlap, but no ``guess`` span lies within another kind's.
    """
    text = text or ""
    lower = text.lower()
    spans = []
    if any(hint in lower for hint in ASSIGNMENT_HINTS):
        spans += [("assign", *m.span(), guess_cost(m[2], ranks)) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= ASSIGNED]
    for kind, pattern in (("access", ACCESS_KEY), ("hex", HEX)):
        spans += [(kind, *m.span(), guess_cost(m[0], ranks)) for m in pattern.finditer(text)]
    if any(hint in lower for hint in CONTEXT_HINTS):
        fixed = [span[1:3] for span in spans]
        for m in CONTEXT.finditer(text):
            start, end = m.span(1)
            if (cost := guess_cost(m[1], ranks)) >= HARD_TO_GUESS and not any(a <= start and end <= b for a, b in fixed):
                spans.append(("guess", start, end, cost))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def redacted(text: str | None, ranks: Mapping[str, int] = PASSWORD_RANKS) -> str | None:
    """The text with every stretch covered by secrets replaced by ``[secret]``; null stays null."""
    parts, at = [], 0
    for _, start, end, _ in find_secrets(text, ranks):
        if start >= at:
            parts += [text[at:start], "[secret]"]
        at = max(at, end)
    return text if not parts else "".join(parts) + text[at:]


def secret_spans(text: Column | str, ranks: Mapping[str, int] = PASSWORD_RANKS) -> Column:
    """The secrets of a text column, as ``find_secrets`` lists them; empty for null."""
    names = ("kind", "start", "end", "cost")

    @F.pandas_udf("array<struct<kind string, start long, end long, cost double>>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(names, s, strict=True)) for s in find_secrets(t, ranks)] for t in texts], dtype=object)

    return found(text)


def redact_secrets(text: Column | str, ranks: Mapping[str, int] = PASSWORD_RANKS) -> Column:
    """A text column without its secrets; texts that have none stay exactly as they are."""

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        return pd.Series([redacted(t, ranks) for t in texts], dtype=object)

    return cleaned(text)
