"""The corpus operators applied to the tables of a folder.

Each job takes a session and a folder with one ``<table>.parquet`` per table, reads all rows of its
table and returns one row per document or page (for token lengths: one per length).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import alignment, decontamination, mixing, ngram_scores, quality, sharding, shingle_join, simhash, templates, token_lengths, url_model, warc
from .storage import written

SHARDS = 40
#: What becomes of some sites whatever the URL model says; the longest fitting entry decides.
SITE_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def archive_records(spark: SparkSession, root: str) -> DataFrame:
    """Pages written to WARC archives and read back: size and digest of each payload, and which record holds it."""
    pages = read_table(spark, root, "pages")
    chunks = warc.archived(pages, F.col("page_id"), F.col("url"), F.col("html"))
    return chunks.where("last").select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", F.when(F.col("record_type") == "revisit", F.col("payload_digest")).otherwise(F.col("digest")).alias("payload_digest"),
        "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def context_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of all documents that each context limit keeps and cuts."""
    histogram = token_lengths.length_histogram(read_table(spark, root, "documents"), token_lengths.vocabulary_file())
    return token_lengths.context_totals(written(histogram, "lengths"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"), F.col("doc_id"), F.col("text"))
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document comes from benchmark items, and from which."""
    leaks = decontamination.document_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    n_hit = decontamination.hit_words(F.col("spans"))
    return leaks.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), decontamination.contaminated(n_hit, F.col("n_words")).alias("contaminated"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by site rules and the character model."""
    judged = url_model.judge_urls(read_table(spark, root, "pages").select("page_id", "url"), "url", url_model.seeded(F.col("url")), SITE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of each document, with the size and target of its source."""
    mixed = mixing.document_copies(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of each document, and whether it is kept."""
    measured = written(quality.measures(read_table(spark, root, "documents"), [F.col("doc_id")], F.col("text")), "measures")
    failed = quality.too_poor()
    return quality.judged(measured).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                                           (~failed & F.col("accepted")).alias("kept"), "probability")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of each document under a model that never saw a seventh of them."""
    documents = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return ngram_scores.scores(documents, F.col("doc_id"), F.col("text"), held_out).withColumnRenamed("key", "doc_id")


def article_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each page."""
    return templates.extract_articles(read_table(spark, root, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of each document in a shuffle of all documents."""
    text = F.coalesce("text", F.lit(""))
    sized = read_table(spark, root, "documents").select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shuffle_into_shards(sized, [F.col("doc_id"), F.col("text_crc32"), F.col("size")], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group of documents that share most of their four-word shingles with each document."""
    found = shingle_join.similar_documents(read_table(spark, root, "documents"), F.col("doc_id"), F.col("text"))
    return found.withColumnRenamed("id", "doc_id")


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer align in each document."""
    return alignment.alignment(read_table(spark, root, "documents"), F.col("doc_id"), F.col("text"), alignment.tokenizer_pair())[0].withColumnRenamed("id", "doc_id")
