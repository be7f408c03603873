"""Jobs that run the corpus operators over whole tables.

Each takes ``(spark, root)`` and reads ``documents``, ``embeddings`` or
``pages`` as Parquet under ``root``. Texts stay out of the results: digests
tell whether two runs agree.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import mixing
from marquee.llm.byte_bpe import Tokenizer
from marquee.llm.language import language_profiles, predict_language
from marquee.llm.licences import find_licences
from marquee.llm.near_copies import near_copy_groups
from marquee.llm.secrets import secret_spans, word_ranks
from marquee.llm.site_text import extract_text
from marquee.llm.tables import read_table, small_batches, stored
from marquee.llm.url_filter import Rule, judge_urls
from marquee.llm.vector_codes import compress_vectors, whole_vectors
from marquee.llm.vector_search import top_products

# No source is read more often than this for one pass over the largest.
REPETITION_LIMIT = 4.0
URL_RULES = [
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Licences whose plain mention is counted apart from other signs.
NAMED_LICENCES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def word_count(text: str) -> Column:
    """Words of a text column, as a measure of its tokens."""
    return F.regexp_count(F.col(text), F.lit(r"\S+"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The order in which to read all documents so that small sources count for more.

    One row per reading of a document: ``doc_id``, ``source``, ``epoch``,
    ``position`` (0 to 1) and its source's target ``weight``.
    """
    documents = read_table(spark, root, "documents").select("doc_id", "source", word_count("text").alias("words"))
    documents = stored(documents, "words")
    plan = mixing.source_plan(documents, "doc_id", "source", F.col("words"), repetition_limit=REPETITION_LIMIT)
    mixed = mixing.mix_sources(documents, plan, "doc_id", "source")
    weights = plan.select(F.col("source").alias("of"), "weight")
    mixed = mixed.join(weights, F.col("source").eqNullSafe(F.col("of")))
    return mixed.select("doc_id", "source", "epoch", "position", "weight")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its url."""
    return judge_urls(read_table(spark, root, "pages"), "page_id", "url", URL_RULES)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth one, in whole numbers."""
    vectors = read_table(spark, root, "embeddings")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    vectors = vectors.where(usable).select(F.col("vec_id").alias("id"), whole.alias("vector"))
    found = top_products(vectors.where(F.col("id") % 50 == 0), vectors, 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked by at most two differing bits."""
    groups = near_copy_groups(read_table(spark, root, "documents"), "doc_id", "text")
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select(F.col("id").alias("doc_id"), fingerprint.alias("fingerprint"), F.col("group_id").alias("component_id"))


def held_out(doc_id: str) -> Column:
    """A fixed fifth of all documents, kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, from profiles of the documents that are not held out."""
    documents = read_table(spark, root, "documents").withColumn("held_out", held_out("doc_id"))
    profiles = language_profiles(documents.where(~F.col("held_out")), "text", "lang")
    return predict_language(documents.select("doc_id", "held_out", "text"), "text", profiles).drop("text")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    texts = extract_text(read_table(spark, root, "pages"), ["page_id", "url"], "url", "html")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _counted(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds secrets: counts by kind, all spans, and a digest of those of the fixed patterns."""
    documents = read_table(spark, root, "documents")
    found = documents.select("doc_id", secret_spans("text", word_ranks(documents, "text")).alias("spans"))
    fixed = F.filter("spans", lambda s: s["kind"] != "guess")
    return found.select(
        "doc_id",
        *[_counted(kind) for kind in ("assign", "access", "hex")],
        F.sha2(_listed(fixed).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the bytes they decode to.

    ``tokenizers`` is the folder of vocabulary files, by default that of the
    environment variable TOKENIZER_DIR.
    """
    bpe = Tokenizer(spark, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    encoded = read_table(spark, root, "documents").select("doc_id", bpe.round_trip("text").alias("tokens"))
    digests = encoded.select(
        "doc_id",
        (F.length("tokens.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )
    with small_batches(spark):
        return stored(digests, "tokens")


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as four one-byte codes, with its error, that of its label, and a digest of the codebooks."""
    vectors = read_table(spark, root, "embeddings")
    vectors = vectors.select(F.col("vec_id").alias("id"), "label", whole_vectors("embedding", 1024).alias("vector"))
    codes, codebooks = compress_vectors(vectors.where("vector is not null"))
    codes = stored(codes.select(F.col("id").alias("vec_id"), "label", F.lower(F.hex("code")).alias("code"), "error"), "codes")
    errors = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licences that every document names or quotes, and where it names the three commonest."""
    found = find_licences(read_table(spark, root, "documents").select("doc_id", "text"), "text")
    named = F.filter("licences", lambda m: m["phrase"].isin(list(NAMED_LICENCES)))

    def labels(matches: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(f"{matches}.label"))), ",")

    return found.select("doc_id", "n_words", "licences", named.alias("named")).select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min("named.place").alias("first_word"),
        F.array_max("named.place").alias("last_word"),
        labels("named").alias("base_labels"),
        labels("licences").alias("labels"),
        F.coalesce(F.array_max("licences.score"), F.lit(0.0)).alias("score"),
    )
