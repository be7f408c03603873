import random
import re

from marquee.llm import jobs
from marquee.llm.licences import NOTICES, Notice, find_licences

SCHEMA = "id long, text string, licences string"


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def places(words, phrase):
    phrase = phrase.split()
    return [i for i in range(len(words) - len(phrase) + 1) if words[i : i + len(phrase)] == phrase]


def test_names_in_documents(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    found = {r.doc_id: r for r in jobs.document_licences(spark, odd).collect()}
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        words, r = split(text), found[doc_id]
        at = {label: places(words, phrase) for phrase, label in jobs.NAMED_LICENCES.items()}
        every = sorted(i for starts in at.values() for i in starts)
        assert (r.n_words, r.n_base) == (len(words), len(every))
        assert (r.first_word, r.last_word) == ((every[0], every[-1]) if every else (None, None))
        assert r.base_labels == ",".join(sorted(label for label, starts in at.items() if starts))
        assert {*r.base_labels.split(",")} <= {*r.labels.split(","), ""} and (r.score > 0) == (r.labels != "")


def test_every_place_of_every_name(spark):
    # Made up from few words, so that names overlap, repeat and break off.
    rng = random.Random(13)
    notices = (Notice("a", "x y"), Notice("b", "x x"), Notice("c", "y x y"), Notice("d", "é 1"))
    texts = [" ".join(rng.choices(["x", "Y", "y-x", "é", "1"], k=rng.randint(0, 30))) for _ in range(150)]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    for r in find_licences(rows, "text", notices).collect():
        want = [(n.label, i) for n in notices for i in places(split(texts[r.id]), n.text)]
        assert [(m.label, m.place) for m in r.licences] == want and all(m.score == 1.0 for m in r.licences)


def test_damaged_notices(spark):
    whole = [n for n in NOTICES if n.phrase]
    texts = [f"word {n.text}." for n in whole]
    # One word outside the key phrase is changed: still found. One inside: not found.
    outside = [" ".join("changed" if i == len(n.words) - 1 and not n.text.endswith(n.phrase) else w for i, w in enumerate(n.words)) for n in whole]
    inside = [n.text.replace(n.phrase, n.phrase.replace(n.key[1], "changed", 1)) for n in whole]
    # The phrase alone, far from the rest of its notice, is not enough.
    alone = ["redistribution and use in source and binary forms is another matter"]
    rows = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts + outside + inside + alone)], SCHEMA)
    found = {r.id: {(m.phrase, m.place) for m in r.licences} for r in find_licences(rows, "text", tuple(whole)).collect()}
    for i, n in enumerate(whole):
        assert (n.phrase, n.key_at + 1) in found[i] and (n.phrase, n.key_at) in found[i + len(whole)]
        assert not found[i + 2 * len(whole)]
    assert not found[3 * len(whole)]


def test_odd_texts(spark):
    texts = [None, "", "...", "MIT LICENSE", "MIT License", "mit " * 200_000 + "license"]
    rows = spark.createDataFrame([(1, t, "x") for t in texts], SCHEMA)
    found = find_licences(rows, "text").collect()
    assert [len(r.licences) for r in found] == [0, 0, 0, 1, 1, 1] and found[5].n_words == 200_001
    assert find_licences(rows.limit(0), "text").collect() == []
    assert [r.licences for r in find_licences(rows, "text", ()).collect()] == [[]] * len(texts)
