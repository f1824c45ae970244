"""Corpus jobs: each reads the tables in a folder and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstudy.llm import quality
from tabstudy.llm.centroids import cluster_vectors
from tabstudy.llm.decontamination import find_contamination
from tabstudy.llm.embeddings import link_vectors
from tabstudy.llm.licenses import scan_licences, train_scanner
from tabstudy.llm.mixing import mix
from tabstudy.llm.sharding import assign_shards
from tabstudy.llm.simhash import simhash_groups
from tabstudy.llm.substrings import drop_repeated_windows
from tabstudy.llm.suffixes import drop_repeated_strings
from tabstudy.llm.toxicity import score_documents, train_on
from tabstudy.llm.urls import judge_urls
from tabstudy.llm.whitening import whiten

#: Crawl rules: allow example sites, but not their English pages or other foreign ones.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
SHARDS = 24


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the documents that hold a benchmark item, exact or edited."""
    return find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Decide for every document whether a mix of flatter source and language shares samples it."""
    return mix(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by the longest URL rule that fits it."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a fifth of the labelled ids is held out of training."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = train_on(docs, _table(spark, folder, "labels").where(~held_out))
    return score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in two bits or less."""
    return simhash_groups(_table(spark, folder, "documents"))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into shards of nearly equal bytes, equal texts together."""
    return assign_shards(_table(spark, folder, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings with a cosine of at least 0.95."""
    return link_vectors(_table(spark, folder, "embeddings"), 0.95)


def repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word windows that an earlier document holds, and digest what is left."""
    return drop_repeated_windows(_table(spark, folder, "documents"), 13).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Find every paragraph that holds a licence notice, and its licence family."""
    docs = _table(spark, folder, "documents")
    return scan_licences(docs, train_scanner(spark, docs))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every 200-byte string that occurs twice anywhere, and digest what is left."""
    return drop_repeated_strings(_table(spark, folder, "documents"), 200).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2(F.col("kept"), 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of every document; a third of the labelled ids is held out of training."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = quality.train_on(docs, _table(spark, folder, "labels").where(~held_out))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten the embeddings to their eight strongest components.

    A deviation too large for 64 bits becomes null; ``whiten`` itself returns it as a decimal.
    """
    return whiten(_table(spark, folder, "embeddings"), 8, scale=1024, shift=100_000).withColumn(
        "deviation", F.col("deviation").try_cast("long"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the embeddings around eight centroids."""
    return cluster_vectors(_table(spark, folder, "embeddings"), 8, rounds=10, size=64)
