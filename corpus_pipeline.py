"""Turns a document table into training shards.

The stages drop toxic documents, near copies and documents that hold benchmark
items, sample the rest to the wanted mix of sources and languages, and deal it
into shards. Each stage works on all that its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabstudy.llm.decontamination import drop_contaminated
from tabstudy.llm.mixing import sample_mix
from tabstudy.llm.sharding import assign_shards
from tabstudy.llm.simhash import drop_near_copies
from tabstudy.session import stored
from tabstudy.llm.toxicity import drop_toxic, train_on


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model trained on the labels table calls toxic."""
    return drop_toxic(docs, train_on(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item, exact or edited."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents towards flatter source and language shares."""
    return sample_mix(docs)


def deal_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document its shard and its slot there."""
    return assign_shards(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near copies", remove_near_copies),
    ("benchmark leaks", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each result is stored and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
