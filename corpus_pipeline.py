"""Prepares a corpus for training, stage by stage.

Each stage takes ``(spark, docs, root)`` and returns the documents it keeps;
the last returns their tokens. ``run`` writes every stage's result to shared
storage, so a stage that fails does not repeat the ones before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import mixing
from marquee.llm.byte_bpe import Tokenizer
from marquee.llm.jobs import RANKS_FILE, word_count
from marquee.llm.language import UNDETERMINED, language_profiles, predict_language
from marquee.llm.near_copies import near_copy_groups
from marquee.llm.secrets import redact_secrets, word_ranks
from marquee.llm.tables import read_table, stored, use_small_batches

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# No source is read more often than this for one pass over the largest.
REPETITION_LIMIT = 2.0


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with their language by content in ``lang``; those without any letter go."""
    use_small_batches(spark)
    found = predict_language(docs.select(COLUMNS), "text", language_profiles(docs, "text", "lang"))
    # Without labelled documents there are no profiles, and nothing to reject by.
    kept = F.regexp_like(F.coalesce("text", F.lit("")), F.lit(r"\p{L}"))
    lang = F.when(F.col("lang_pred") == UNDETERMINED, F.col("lang")).otherwise(F.col("lang_pred"))
    return found.where(kept).withColumn("lang", lang).select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near copies.

    Ids may be missing or repeat: documents are told apart by id and text.
    """
    use_small_batches(spark)
    docs = docs.select(*COLUMNS, F.md5(F.coalesce("text", F.lit(""))).alias("digest"))
    # Missing ids come last, so that they name a group only where all are missing.
    key = F.struct(F.isnull("doc_id").alias("unnamed"), F.col("doc_id").alias("id"), F.col("digest").alias("of"))
    groups = near_copy_groups(docs.select(key.alias("key"), "text"), "key", "text")
    first = groups.select("group_id.id", "group_id.of").distinct()
    kept = docs.join(first, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("of")), "left_semi")
    return kept.dropDuplicates(["doc_id", "digest"]).select(COLUMNS)


def remove_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with ``[secret]`` in place of every secret; null texts stay null, and so does their ``n_chars``."""
    use_small_batches(spark)
    cleaned = docs.select(COLUMNS).withColumn("text", redact_secrets("text", word_ranks(docs, "text")))
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents in the order of the mixture, those of small sources repeated to lift their share.

    Documents without a source form one of their own; null texts count no words and stay.
    """
    plan = mixing.source_plan(docs, "doc_id", "source", word_count("text"), repetition_limit=REPETITION_LIMIT)
    mixed = mixing.mix_sources(docs.select(COLUMNS), plan, "doc_id", "source")
    # The text's hash spreads documents without an id, which share a position.
    return mixed.orderBy("position", "doc_id", F.xxhash64("text")).select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document's token ids, packed as little-endian unsigned 32-bit integers, and their number.

    Null texts have no tokens.
    """
    use_small_batches(spark)
    bpe = Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    tokens = docs.select("doc_id", "lang", "source", bpe.encode("text").alias("token_ids"))
    return tokens.withColumn("n_tokens", (F.length("token_ids") / 4).cast("long"))


STAGES = [
    ("language", identify_language),
    ("near copies", drop_near_copies),
    ("secrets", remove_secrets),
    ("source mixture", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The tokens of the whole corpus under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
