"""From raw documents to token files.

Each stage takes all that the one before it kept, written as Parquet, and
returns the columns of ``documents``; the last returns the digest of the token
files.  ``run`` applies the stages to the ``documents`` table of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.llm import decontamination, language, mixing, near_dedup, scratch, token_files


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without text in one of the labelled languages."""
    found = language.identify(docs, language.fit(docs))
    return found.filter("not rejected").select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_dedup.drop_near_duplicates(docs)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold an item of the ``benchmark`` table."""
    return decontamination.remove_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes documents, some of them twice, so that sources meet their targets."""
    return mixing.mix_documents(docs)


def tokenised(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Writes token files and returns what they hold."""
    return token_files.encoded_digest(docs)


STAGES = [
    ("language", known_languages),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("mixing", mixed_sources),
    ("tokens", tokenised),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.written(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
