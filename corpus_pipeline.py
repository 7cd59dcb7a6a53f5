"""A training corpus from raw documents: filtered, free of near-copies and test items, mixed and sharded.

``STAGES`` lists the steps in order. Each takes a session, the documents that the step before
it kept, and the folder of the other tables. All but the last return the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_marts.llm import decontamination, mixing, quality, sharding, simhash
from spark_marts.llm.storage import written
from spark_marts.llm.words import count_words
from spark_marts.sources.tables import read_table


def row_key() -> Column:
    """Tells documents apart by id and text, so that missing or repeated ids do no harm. Rows without an id come last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.xxhash64("text").alias("text_hash"))


def without(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """``documents`` whose row key isn't in column ``key`` of ``keys``. Rejected keys are few, so mostly they alone are moved."""
    return documents.join(written(keys.select(F.col("key").alias("_dropped")).distinct(), "dropped"), row_key() == F.col("_dropped"), "left_anti")


def drop_poor_quality(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Leave out documents that the quality rules reject; null and empty texts are rejected."""
    measured = written(quality.measures(documents, [F.struct("*").alias("row")], F.col("text")), "measures")
    return quality.judged(measured).where(~quality.too_poor() & F.col("accepted")).select("row.*")


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id; of repeated rows one stays."""
    found = written(simhash.near_duplicates(documents, row_key(), F.col("text"), shingle=3, distance=2), "near-duplicates")
    first = found.where("id = component_id").groupBy("id").count()
    repeated = written(first.where("count > 1").select(F.col("id").alias("_key")), "repeated")
    others = without(documents, found.where("id != component_id").select(F.col("id").alias("key")).union(repeated))
    single = documents.withColumn("_key", row_key()).join(repeated, "_key", "left_semi").dropDuplicates(["_key"])
    return others.union(single.select(*documents.columns))


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Leave out documents of which benchmark items make up a twentieth or more; all others stay as they are."""
    items = read_table(spark, root, "benchmark")
    leaks = decontamination.find_leaks(documents, items, [row_key()], F.col("text"), F.col("item_id"), F.col("text"))
    leaked = decontamination.contaminated(decontamination.hit_words(F.col("spans")), F.col("n_words"))
    return without(documents, leaks.where(leaked).select(F.col("key0").alias("key")))


def mix_sources(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' words come near their target weights."""
    taken = mixing.copies(documents, [F.col("doc_id"), F.xxhash64("text")], F.col("source"), count_words(F.col("text"))).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def deal_to_shards(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Shuffle all documents into 40 shards: adds ``shard`` and ``slot``."""
    return sharding.shuffle_into_shards(documents, [F.col("doc_id"), F.xxhash64("text")], 40)


STAGES = [
    ("quality rules", drop_poor_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", deal_to_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in order over the ``documents`` table in folder ``root``; each stage's result is written and read again."""
    documents = read_table(spark, root, "documents")
    for name, stage in STAGES:
        documents = written(stage(spark, documents, root), name.replace(" ", "-"))
    return documents
