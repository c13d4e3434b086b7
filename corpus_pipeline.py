"""A training corpus from raw documents: quality filter, line and near-duplicate removal, decontamination, tokenization.

Each stage takes (spark, docs, folder), where docs is what the stage before it
kept and folder holds the tables ``labels`` and ``benchmark``, and returns a
DataFrame that is written as Parquet before the next stage reads it. All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tripmart.llm import bpe, decontaminate, line_dedup, quality_model, simhash
from tripmart.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts. Null and empty texts are scored like any other; repeated rows fare alike."""
    return quality_model.accepted_documents(docs, spark.read.parquet(table_path(folder, "labels")))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that many of them share. A null text becomes empty; repeated rows count as documents."""
    return line_dedup.without_shared_lines(docs)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates. Texts without words are one group; rows that repeat a kept id all stay."""
    return simhash.one_per_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any benchmark passage. Null and empty texts stay, and so do repeated rows."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(table_path(folder, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Id and token ids of each document; null and empty texts have none. Repeated rows each give a row."""
    return bpe.encode_documents(docs, bpe.read_definition()).select("doc_id", "token_ids")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", keep_one_near_duplicate),
    ("benchmark decontamination", drop_benchmark_text),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document that passes all stages; each stage's output lies under ``spark.checkpoint.dir``."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    docs = spark.read.parquet(table_path(folder, "documents"))
    base = f"{shared.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
