"""The text operators applied to a folder of stored tables, each ``(spark, folder) -> DataFrame``.

The folder holds ``documents``, ``benchmark``, ``labels`` and ``pages`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.llm import bpe, decontaminate, divergence, jaccard, line_dedup, pages, quality_model, rules, sharding, simhash, toxicity
from tripmart.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of ids and decoded text for every document."""
    return bpe.round_trip_digests(_table(spark, folder, "documents"), bpe.read_definition())


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document."""
    return sharding.shard_report(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return pages.main_texts(_table(spark, folder, "pages"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.toxicity_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and rule verdict of every document."""
    return rules.rule_report(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return quality_model.quality_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.group_report(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in every document."""
    return decontaminate.contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from every document because many documents share them."""
    return line_dedup.line_report(_table(spark, folder, "documents"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Terms that each source overuses, and its distance from the other sources of its language."""
    return divergence.divergence_report(_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with similar sets of word shingles."""
    return jaccard.similar_groups(_table(spark, folder, "documents"))
