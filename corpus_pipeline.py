"""Prepares a text corpus for training: filters, removes repeats and test passages, mixes and shards it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.llm import decontaminate, mixing, quality_rules, sharding, similar_documents
from feedlens.llm.tables import read_table, saved


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the strict quality policy."""
    return quality_rules.passing_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of every group that shares 80% of its five-word shingles."""
    return similar_documents.distinct_documents(docs)


def drop_test_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return decontaminate.clean_documents(docs, read_table(spark, base_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixing.mixed_documents(docs)


def cut_into_shards(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Every document with its shard and its place there."""
    return sharding.shard_documents(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("similar documents", keep_one_of_each),
    ("test passages", drop_test_passages),
    ("source mix", mix_sources),
    ("shards", cut_into_shards),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each reads what the one before has written."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
