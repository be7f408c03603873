"""Byte-level BPE: encoding texts by the merge ranks of a vocabulary, and decoding the ids.

Texts repeat their words, so a task encodes every word it has not met yet once,
all new words together. Their tokens lie in one array, beside the rank of the
merge due at each place. In every round each word applies its merge of lowest
rank, and only the pairs beside a merged place are looked up again. Long words,
which need many rounds, replay their merges from an inverted index of ranks to
places instead. Both give the same ids.
"""

from __future__ import annotations

import base64
import re
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Stretches of text remembered with their ids. Beyond this many the memory is emptied; ids do not change.
REMEMBERED = 500_000
TEXTS_AT_ONCE = 1000
# Code points with the Unicode property White_Space, as a character class.
SPACE = r"\t-\r \x85\xa0  -     　"

# Bytes from which a word counts as long.
LONG_WORD = 48
# Stands for "no merge is due here".
NONE = np.iinfo(np.int64).max


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks in a file of lines "base64 token, blank, rank"."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def replay_merges(words: list[bytes], ranks: dict[bytes, int]) -> list[list[int]]:
    """The ids of every word, by applying the merges to all words at once in rank order.

    All single bytes must have a rank. Where one merge fits overlapping places,
    the leftmost goes first.
    """
    piece = [data[i : i + 1] for data in words for i in range(len(data))]
    after, before = list(range(1, len(piece) + 1)), list(range(-1, len(piece) - 1))
    starts, at = [], 0
    for data in words:
        starts.append(at)
        if data:
            before[at] = after[at + len(data) - 1] = -1
            at += len(data)
    index: dict[int, list[int]] = {}
    due = [-1] * len(piece)
    for i, j in enumerate(after):
        if j >= 0 and (rank := ranks.get(piece[i] + piece[j], -1)) >= 0:
            due[i] = rank
            index.setdefault(rank, []).append(i)
    order = list(index)
    heapify(order)
    while order:
        rank = heappop(order)
        places = sorted(index.pop(rank))
        for n, i in enumerate(places):
            if due[i] != rank:
                continue
            j = after[i]
            piece[i] += piece[j]
            due[j] = due[i] = -1
            after[i] = k = after[j]
            if k >= 0:
                before[k] = i
            sooner = False
            for left, right in ((before[i], i), (i, k)):
                if left >= 0 and right >= 0:
                    due[left] = found = ranks.get(piece[left] + piece[right], -1)
                    if found >= 0:
                        if found not in index:
                            index[found] = []
                            heappush(order, found)
                        index[found].append(left)
                        sooner |= found <= rank
            if sooner:
                # A merge that now comes first must not wait for the rest of this one's places.
                if rank not in index:
                    index[rank] = []
                    heappush(order, rank)
                index[rank] += places[n + 1 :]
                break
    encoded = []
    for start, data in zip(starts, words, strict=True):
        ids, i = [], start if data else -1
        while i >= 0:
            ids.append(ranks[piece[i]])
            i = after[i]
        encoded.append(ids)
    return encoded


class MergeTable:
    """The merges of a vocabulary as sorted arrays, to look up many pairs of tokens at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.size = max(ranks.values(), default=0) + 1
        merges = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                if (a := ranks.get(token[:cut])) is not None and (b := ranks.get(token[cut:])) is not None:
                    merges[a * self.size + b] = rank
        self.pairs = np.array(sorted(merges) or [-1], np.int64)
        self.ranks = np.array([merges.get(p, NONE) for p in self.pairs.tolist()], np.int64)
        self.bytes = np.array([ranks.get(bytes([b]), 0) for b in range(256)], np.int64)

    def due(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair of tokens, or NONE."""
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NONE)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The packed ids of every word; none may be empty."""
        ids = [b""] * len(words)
        number = np.arange(len(words))
        length = np.fromiter(map(len, words), np.int64, len(words))
        token = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        due = np.append(self.due(token[:-1], token[1:]), NONE)
        due[np.cumsum(length) - 1] = NONE
        while len(number):
            lowest = np.minimum.reduceat(due, np.cumsum(length) - length)
            ended = lowest == NONE
            if ended.any():
                inside = np.repeat(ended, length)
                packed, at = token[inside].astype("<u4").tobytes(), 0
                for n, size in zip(number[ended].tolist(), (4 * length[ended]).tolist(), strict=True):
                    ids[n] = packed[at : at + size]
                    at += size
                token, due = token[~inside], due[~inside]
                number, length, lowest = number[~ended], length[~ended], lowest[~ended]
                if not len(number):
                    break
            word = np.repeat(np.arange(len(number)), length)
            at = np.flatnonzero(due == lowest[word])
            at = at[np.diff(word[at], prepend=-1) > 0]  # the leftmost place in each word
            token[at] = lowest
            kept = np.ones(len(token), bool)
            kept[at + 1] = False
            token, due, length = token[kept], due[kept], length - 1
            at -= np.arange(len(at))
            last = np.cumsum(length) - 1
            due[at] = NONE
            open_right, open_left = at[at < last], at[at > last - length + 1]
            due[open_right] = self.due(token[open_right], token[open_right + 1])
            due[open_left - 1] = self.due(token[open_left - 1], token[open_left])
        return ids


class ByteBpe:
    """Encodes and decodes texts; ids are packed as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self._known: dict[str, bytes] = {}
        self._tools: tuple | None = None

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "_known": {}, "_tools": None}

    def _prepared(self) -> tuple:
        if self._tools is None:
            # A text falls apart at white space first; each stretch is then cut as the whole text would be.
            stretch = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
            word = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+")
            pieces = np.full(max(self.ranks.values(), default=-1) + 1, b"", object)
            for token, rank in self.ranks.items():
                pieces[rank] = token
            self._tools = stretch, word, pieces, MergeTable(self.ranks)
        return self._tools

    def _learn(self, stretches: set[str]) -> None:
        _, word, _, merges = self._prepared()
        # Most stretches are one word of letters; only the others need cutting.
        alone = {s for s in stretches if (s[1:] if s[0] == " " else s).isalpha()}
        cut = {s: word.findall(s) for s in stretches - alone}
        # A word cut from a stretch is remembered like a stretch: alone, it is cut the same way.
        words = {w: w.encode() for w in alone.union(*cut.values()) if w not in self._known}
        ids = {w: self.ranks[data].to_bytes(4, "little") for w, data in words.items() if data in self.ranks}
        short = [w for w, data in words.items() if w not in ids and len(data) < LONG_WORD]
        long = [w for w, data in words.items() if w not in ids and len(data) >= LONG_WORD]
        ids.update(zip(short, merges.encode([words[w] for w in short]), strict=True))
        for w, found in zip(long, replay_merges([words[w] for w in long], self.ranks), strict=True):
            ids[w] = np.array(found, "<u4").tobytes()
        self._known.update(ids)
        self._known.update((s, b"".join([self._known[w] for w in ws])) for s, ws in cut.items())

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The packed ids of every text."""
        stretch, _, _, _ = self._prepared()
        encoded = []
        # Some texts at a time, as their stretches are held in full.
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            cut = [stretch.findall(t) for t in texts[at : at + TEXTS_AT_ONCE]]
            if len(self._known) > REMEMBERED:
                self._known.clear()
            self._learn({s for ss in cut for s in ss if s not in self._known})
            encoded += [b"".join(map(self._known.__getitem__, ss)) for ss in cut]
        return encoded

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        _, _, pieces, _ = self._prepared()
        return b"".join(pieces[np.frombuffer(packed, "<u4")].tolist())


class Tokenizer:
    """Column functions of one vocabulary, which every executor receives once."""

    def __init__(self, spark: SparkSession, ranks_path: str):
        shared = spark.sparkContext.broadcast(ByteBpe(read_ranks(ranks_path)))

        @F.pandas_udf("binary")
        def encode(texts: pd.Series) -> pd.Series:
            return pd.Series(shared.value.encode_all([t or "" for t in texts]), dtype=object)

        @F.pandas_udf("binary")
        def decode(ids: pd.Series) -> pd.Series:
            return pd.Series([shared.value.decode(i or b"") for i in ids], dtype=object)

        @F.pandas_udf("ids binary, decoded binary")
        def round_trip(texts: pd.Series) -> pd.DataFrame:
            ids = shared.value.encode_all([t or "" for t in texts])
            decoded = pd.Series([shared.value.decode(i) for i in ids], dtype=object)
            return pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded": decoded})

        self._encode, self._decode, self._round_trip = encode, decode, round_trip

    def encode(self, text: Column | str) -> Column:
        """A text column's ids, packed as little-endian unsigned 32-bit integers; none for null and empty texts."""
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        """The UTF-8 bytes that packed ids stand for; empty for null."""
        return self._decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """A text column's packed ``ids`` and the bytes that they decode to (``decoded``), encoding each text once."""
        return self._round_trip(text)
