import random
import re

import xxhash

from marquee.llm.fingerprints import fingerprints, likeness, near_fingerprints

SCHEMA = "id long, text string, fingerprint string"


def apart(a, b):
    return ((a ^ b) & (2**64 - 1)).bit_count()


def test_equal_texts_have_equal_fingerprints(spark):
    base = "one two three four five six seven eight nine ten eleven twelve " * 4
    texts = [base, base, base + "thirteen", "quite another text about other things " * 6, None, "", " \n", "word", "long " * 200_000]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    found = {r.id: r.fingerprint for r in fingerprints(rows, ["id"], "text").collect()}
    assert found[0] == found[1] and found[4] == found[5] == found[6] == 0 and len(found) == len(texts)
    assert apart(found[0], found[2]) < 9 < apart(found[0], found[3])
    assert fingerprints(rows.limit(0), ["id"], "text").collect() == []


def test_votes_match_a_count_by_hand(spark):
    text = "The cat and the bird saw the dog"
    words = text.lower().split()
    pairs = spark.createDataFrame(list(zip(words, words[1:] + [None], strict=True)), "a string, b string")
    hashes = [(len(r.a), r.h & (2**64 - 1)) for r in pairs.selectExpr("a", "xxhash64(a, b) as h").collect()]
    total = sum(w for w, _ in hashes)
    want = sum(1 << b for b in range(64) if 2 * sum(w for w, h in hashes if h >> b & 1) > total)
    got = fingerprints(spark.createDataFrame([(1, text, "x")], SCHEMA), ["id"], "text").first().fingerprint
    assert got & (2**64 - 1) == want


def test_likeness(spark):
    row = spark.createDataFrame([(0, -1, 1)], "a long, b long, c long").select(likeness("a", "a"), likeness("a", "b"), likeness("a", "c"))
    assert tuple(row.first()) == (1.0, 0.0, 1 - 1 / 64)


def test_search_finds_all_near_fingerprints_once(spark):
    rng = random.Random(4)
    prints = {rng.getrandbits(64) for _ in range(60)}
    prints |= {p ^ sum(1 << b for b in rng.sample(range(64), n)) for p in list(prints) for n in (1, 2, 3, 4)}
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    rows = spark.createDataFrame([(p,) for p in signed] * 2 + [(None,)], "fingerprint long")
    some = rows.where("fingerprint % 3 = 0")
    got = [tuple(r) for r in near_fingerprints(some, rows, 3).collect()]
    want = {(a, b, apart(a, b)) for a in signed if abs(a) % 3 == 0 for b in signed if 0 < apart(a, b) <= 3}
    assert len(got) == len(set(got)) and set(got) == want


def plain_fingerprint(text):
    words = re.split(r"\s+", (text or "").strip(" ").lower(), flags=re.ASCII)
    votes, total = [0] * 64, 0
    for word, following in zip(words, [*words[1:], None]):
        h = xxhash.xxh64_intdigest(word.encode(), 42)
        if following is not None:
            h = xxhash.xxh64_intdigest(following.encode(), h)
        total += len(word)
        for bit in range(64):
            votes[bit] += len(word) * (h >> bit & 1)
    return sum(1 << bit for bit in range(64) if 2 * votes[bit] > total)


def test_a_whole_table_matches_a_plain_count(spark, odd):
    texts = spark.read.parquet(f"{odd}/documents.parquet").where("length(text) < 3000 or text is null").distinct()
    want = {r.doc_id: plain_fingerprint(r.text) for r in texts.collect()}
    found = {r.doc_id: r.fingerprint & (2**64 - 1) for r in fingerprints(texts, ["doc_id"], "text").collect()}
    assert found == want
