import corpus_pipeline
from marquee.llm.secrets import find_secrets

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra int"


def test_every_stage_returns_documents_and_keeps_clean_ones(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    ids = {r.doc_id for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf001), "stage")
        assert docs.columns == corpus_pipeline.COLUMNS
        kept = {r.doc_id for r in docs.select("doc_id").collect()}
        assert kept <= ids and len(kept) > 0.85 * len(ids)
    assert all(not find_secrets(r.text) for r in docs.collect())
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert tokens.count() == docs.count() and tokens.where("n_tokens = 0").count() == 0


def test_odd_rows_and_empty_tables(spark, sf001):
    rows = [(1, None, None, None, None, 1), (2, "", "en", "a", 0, 1), (2, "", "en", "a", 0, 1), (None, "Some words here", None, "a", 3, 1)]
    for table in (rows, [], rows[:1]):
        docs = spark.createDataFrame(table, SCHEMA)
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, docs, sf001).collect()


def test_very_long_texts_pass_every_stage(spark, sf001):
    words = " ".join(f"word{i}" for i in range(100_000))
    docs = spark.createDataFrame([(1, words, "en", "a", len(words), 1), (2, "Some short text", "en", "a", 15, 1)], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, sf001), "stage")
        assert {r.doc_id for r in docs.select("doc_id").collect()} == {1, 2}
    assert docs.where("doc_id = 1").first().n_tokens > 100_000


def test_one_document_of_each_group_stays_whatever_the_ids(spark, sf001):
    texts = [" ".join(f"{word}{i}" for word in "some words that no other text here has in common with it".split()) for i in range(7)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[2]), (5, texts[3]), (5, texts[4]), (5, texts[4])]
    rows += [(8, texts[5]), (7, texts[5]), (None, texts[5]), (None, texts[6]), (None, texts[6])]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t), 1) for i, t in rows], SCHEMA)
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, docs, sf001).collect()]
    want = [(None, texts[0]), (None, texts[1]), (None, texts[2]), (5, texts[3]), (5, texts[4]), (7, texts[5]), (None, texts[6])]
    assert sorted(kept, key=str) == sorted(want, key=str)


def test_sources_are_written_mixed(spark, sf001):
    rows = [(i, f"text {i}", "en", "a" if i < 200 else "b", 8, 1) for i in range(400)]
    mixed = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, SCHEMA), sf001).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(400))
    assert 25 < sum(r.source == "a" for r in mixed[:100]) < 75


def test_run(spark, sf001):
    assert corpus_pipeline.run(spark, sf001).count() >= 150
