import hashlib
import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm import jobs
from marquee.llm.byte_bpe import ByteBpe, Tokenizer, read_ranks, replay_merges

RANKS = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANKS_FILE))
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LIBRARY = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={})
BPE = ByteBpe(RANKS)
PIECES = ["a", "the", "ing", " ", "  ", "\n", "\r\n", "\t", "'s", "'", "é", "中文", "½", "٣", "_", "...", "\u3000", "\x1c", "\x85", "😀", "\u0301", "7"]


def ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(), st.lists(st.sampled_from(PIECES), max_size=30).map("".join)))
def test_ids_match_the_library(text):
    (packed,) = BPE.encode_all([text])
    assert ids(packed) == LIBRARY.encode_ordinary(text)
    assert BPE.decode(packed) == text.encode()


@pytest.mark.parametrize("text", ["a" * 30_000, "ab" * 5000, " " * 999, "thequickbrownfox" * 40, "中文" * 500])
def test_long_words(text):
    assert ids(BPE.encode_all([text])[0]) == LIBRARY.encode_ordinary(text)


def test_replay_of_merges_that_come_out_of_order():
    # "abc" ranks before "ab": once "ab" exists, its merge with "c" goes first.
    ranks = {b"a": 0, b"b": 1, b"c": 2, b"abc": 3, b"ab": 4, b"aba": 5}
    small = ByteBpe(ranks)
    for word in (b"ababc", b"abab", b"abcab", b"aaab", b"cabacab"):
        (want,) = replay_merges([word], ranks)
        assert ids(small.encode_all([word.decode()])[0]) == want
    assert replay_merges([b"ababc", b""], ranks) == [[4, 3], []]


def test_documents(spark, odd):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    rows = jobs.document_tokens(spark, odd).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = np.array(LIBRARY.encode_ordinary(texts[r.doc_id]), "<u4")
        assert (r.n_tokens, r.ids_sha256) == (len(want), hashlib.sha256(want.tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_odd_columns(spark):
    bpe = Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANKS_FILE))
    rows = spark.createDataFrame([(None,), ("",), ("word " * 100_000,)], "text string")
    packed = [bytes(r[0] or b"") for r in rows.select(bpe.encode("text")).collect()]
    assert packed[:2] == [b"", b""] and ids(packed[2]) == LIBRARY.encode_ordinary("word " * 100_000)
    assert rows.limit(0).select(bpe.encode("text")).collect() == []
