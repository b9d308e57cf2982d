"""From raw documents to packed training sequences.

Quality rules and a quality classifier drop poor documents, one of each group of near duplicates
stays, and what is left is packed. Each stage is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snaptrail.llm import jobs, packing, quality_rules, simhash
from snaptrail.llm.common import stored, table


def drop_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def drop_by_score(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier scores as good."""
    return jobs.good_documents(spark, sf_dir, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences, with their token ids."""
    return packing.pack_documents(docs, jobs.tokenizer_file(jobs.WORD_TOKENIZER))


STAGES = [
    ("quality rules", drop_by_rules),
    ("quality classifier", drop_by_score),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies every stage to the documents of ``sf_dir``; returns the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
