import random

from marquee.llm.spelling import last_forms, rarest_grams, spelling_variants, text_words, word_counts


def plain_variants(counts):
    """The same result by trying every edit of every word."""
    letters = {c for w in counts for c in w}

    def edits(w):
        for i in range(len(w) + 1):
            yield w[:i] + w[i + 1 :]
            for c in letters:
                yield w[:i] + c + w[i:]
                yield w[:i] + c + w[i + 1 :]

    forms = {}
    near = {w: {e for e in edits(w) if e in counts and e != w} for w in counts}
    for w, found in near.items():
        best = min(found, key=lambda e: (-counts[e], e), default=None)
        forms[w] = best if best is not None and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w, form in forms.items():
        root = w
        while forms[root] is not None:
            root = forms[root]
        rows.add((w, form, root, counts[w], len(near[w]), counts.get(form)))
    return rows


def test_variants_match_every_edit_tried(spark):
    rng = random.Random(12)
    counts = {}
    for alphabet, sizes, many in (("ab", (1, 9), 150), ("abcdé😀", (3, 8), 400), ("aeinrst", (5, 12), 300)):
        for _ in range(many):
            word = "".join(rng.choices(alphabet, k=rng.randint(*sizes)))
            counts[word] = rng.randint(1, 60)
            for _ in range(rng.randint(0, 3)):
                i = rng.randrange(len(word))
                counts[word[:i] + rng.choice(["", word[i] * 2, "a"]) + word[i + 1 :]] = rng.randint(1, 60)
    # Made up to be hard: a very long word with a variant, and repeats of one letter.
    counts |= {"xy" * 30_000: 3, "xy" * 30_000 + "z": 9, "a" * 40: 5, "a" * 41: 50, "a" * 42: 5}
    rows = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string")
    short = {w: n for w, n in counts.items() if len(w) < 100}
    found = {tuple(r) for r in spelling_variants(rows).collect()}
    assert {r for r in found if len(r[0]) < 100} == plain_variants(short)
    assert [(len(r[1]), r[4]) for r in found if len(r[0]) == 60_000] == [(60_001, 1)]


def test_odd_words(spark):
    rows = spark.createDataFrame([("color", 2), ("color", 1), ("colour", 6), (None, 9), ("", None), ("a", 0)], "word string, n long")
    assert sorted(tuple(r) for r in spelling_variants(rows).collect()) == [
        ("", None, "", 0, 1, None),
        ("a", None, "a", 0, 1, None),
        ("color", "colour", "colour", 3, 1, 6),
        ("colour", None, "colour", 6, 1, None),
    ]
    assert spelling_variants(rows.limit(0)).collect() == []


def test_chains_end_at_the_root(spark):
    chain = [(f"w{i:02}", f"w{i + 1:02}") for i in range(40)]
    rows = last_forms(spark.createDataFrame(chain, "word string, form string")).collect()
    assert len(rows) == 40 and {r.root for r in rows} == {"w40"}


def test_words_of_texts(spark):
    texts = ["Ab-ÀB cd\nİx", None, "", "1 2", "abcde ABCDE abcde abcdf", "z" * 300_000]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "word long, text string")
    words = {r.word: r.words for r in rows.select("word", text_words("text").alias("words")).collect()}
    assert words[0] == ["ab", "Àb", "cd", "x"] and words[1] == words[2] == words[3] == [] and len(words[5][0]) == 300_000
    counted = word_counts(rows.selectExpr("explode(split(text, ' ')) as word"), least=2)
    assert [tuple(r) for r in counted.collect()] == [("abcde", 2)]


def test_a_word_is_looked_up_by_more_grams_than_an_edit_touches():
    assert len(rarest_grams("abcdefgh", {})) == 3
    assert ("", 0) in rarest_grams("ab", {}) and ("", 0) not in rarest_grams("abc", {})
