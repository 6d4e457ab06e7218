"""Prepare a corpus for training: one pass over a folder's documents in five stages.

Each stage is a function of (spark, docs, data_dir).  Its result is written as
Parquet under the session's checkpoint folder, and the next stage reads that, so
a stage can be repeated without the ones before it.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listingscope.llm import decontaminate, language_id, mixing, near_dedup, sharding
from listingscope.llm.shared import table
from listingscope.session import work_dir


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language is not recognised."""
    return language_id.keep_known(docs, language_id.learned(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return near_dedup.keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontaminate.drop_leaks(docs, table(spark, data_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents up to three times each, so that the sources reach their target weights."""
    return mixing.repeat_documents(docs)


def in_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put every row, text and all, into one of 24 shards of equal row counts, each numbered without gaps."""
    return sharding.deal_rows(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("mix", mixed_sources),
    ("shards", in_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents of a folder and return the last one's rows."""
    root, docs = work_dir(spark, "corpus"), table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{root}/{number}-{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
