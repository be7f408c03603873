import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee.llm import jobs
from marquee.llm.mixing import mix_sources, source_plan

SIZES = {"large": 4000, "middle": 1000, "small": 250, None: 125}


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, s, 10, "x") for s, n in SIZES.items() for i in range(n)]
    return spark.createDataFrame(rows, "id long, source string, n int, epoch string").repartition(4)


def plan(documents, **aims):
    made = source_plan(documents, "id", "source", F.col("n"), **aims)
    return made, {r.source: r for r in made.collect()}


def test_repetition_limit_sets_the_smallest_source_apart(documents):
    made, by_source = plan(documents, repetition_limit=3.0)
    assert by_source["large"].repeats == pytest.approx(1)
    assert by_source[None].repeats == pytest.approx(3, rel=1e-6)
    assert sum(r.weight for r in by_source.values()) == pytest.approx(1)
    # Temperature: the log of the weights is linear in the log of the shares.
    slope = {s: math.log(by_source[s].weight / by_source["large"].weight) / math.log(n / 4000) for s, n in SIZES.items() if n < 4000}
    assert max(slope.values()) - min(slope.values()) < 1e-6
    rows = mix_sources(documents, made, "id", "source").select("id", "source", "epoch", "position").collect()
    copies = Counter((r.source, r.id) for r in rows)
    assert len(copies) == sum(SIZES.values()) and len({(r.source, r.id, r.epoch) for r in rows}) == len(rows)
    read = Counter(r.source for r in rows)
    for source, size in SIZES.items():
        assert read[source] == pytest.approx(size * by_source[source].repeats, rel=0.02)
    first_half = Counter(r.source for r in rows if r.position < 0.5)
    assert first_half["small"] / first_half["large"] == pytest.approx(read["small"] / read["large"], rel=0.25)


def test_target_entropy_is_met(documents):
    _, by_source = plan(documents, target_entropy=1.2)
    assert -sum(r.weight * math.log(r.weight) for r in by_source.values()) == pytest.approx(1.2, abs=1e-6)
    _, flat = plan(documents, target_entropy=5.0)
    assert {round(r.weight, 9) for r in flat.values()} == {0.25}


def test_budget_reads_no_more_than_asked(documents):
    made, _ = plan(documents, budget=20_000.0)
    read = mix_sources(documents, made, "id", "source").agg(F.sum("n")).first()[0]
    assert 19_000 < read <= 20_000


def test_odd_tables(spark):
    schema = "id long, source string, n int, position string"
    empty = spark.createDataFrame([], schema)
    assert mix_sources(empty, plan(empty, repetition_limit=2.0)[0], "id", "source").collect() == []
    rows = spark.createDataFrame([(1, "a", None, "x"), (None, None, 0, "x"), (2, "b", 5, "x"), (2, "b", 5, "x")], schema)
    mixed = mix_sources(rows, plan(rows, repetition_limit=2.0)[0], "id", "source").collect()
    assert sorted(r.id or 0 for r in mixed) == [0, 1, 2, 2]


def test_documents_are_read_by_weights_found_in_closed_form(spark, sf001):
    texts = {r.doc_id: (r.source, len(re.findall(r"\S+", r.text or "", re.ASCII))) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    sizes = Counter()
    for source, words in texts.values():
        sizes[source] += words
    # The smallest source is read as often as allowed for one pass over the largest, or all alike if that takes less.
    spread = math.log(max(sizes.values()) / min(sizes.values()))
    exponent = max(0.0, 1 - math.log(jobs.REPETITION_LIMIT) / spread)
    lifted = {s: n**exponent for s, n in sizes.items()}
    rows = jobs.source_mixture(spark, sf001).collect()
    assert {r.doc_id for r in rows} == texts.keys()
    for r in rows:
        assert r.source == texts[r.doc_id][0] and 0 <= r.position <= 1
        assert r.weight == pytest.approx(lifted[r.source] / sum(lifted.values()), rel=1e-6)
    assert max(Counter(r.doc_id for r in rows).values()) <= jobs.REPETITION_LIMIT
