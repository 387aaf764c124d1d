"""From raw documents to token digests: the corpus preparation in five stages.

Each stage takes (spark, docs, data folder) and works on all that the stage
before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from breachlens.llm.batches import written
from breachlens.llm.byte_pairs import digest_documents, read_definition
from breachlens.llm.decontamination import drop_leaking_documents
from breachlens.llm.near_duplicates import drop_near_duplicates
from breachlens.llm.quality_classifier import keep_likely_good
from breachlens.llm.quality_rules import keep_good_documents


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return keep_good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def apply_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model takes for bad ones."""
    return keep_likely_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return drop_leaking_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode what is left and decode it again."""
    return digest_documents(docs, read_definition())


STAGES = [
    ("quality rules", apply_rules),
    ("quality classifier", apply_classifier),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("byte-pair encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing what each one keeps."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
