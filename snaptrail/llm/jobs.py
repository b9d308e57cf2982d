"""The corpus jobs: each applies one operator to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.llm import (
    best_fit,
    byte_bpe,
    divergence,
    packing,
    periodic_runs,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    top_k,
    toxicity,
)
from snaptrail.llm.common import learning_part, table

#: Splits text for the byte-level vocabularies: contractions, letters, digits, marks, blanks.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
WORD_TOKENIZER = "word_bpe_49k.json"
ENGLISH_RANKS = "byte_bpe_50k.tiktoken"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"

TOXIC_FROM = 0.3
GOOD_FROM = 0.7
SAMPLE_PER_CLASS = 1600
SAMPLE_LONGEST = 20_000


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, learned from labels outside the held-out quarter.

    The machine learns from at most ``SAMPLE_PER_CLASS`` toxic and as many clean documents; its
    scores hold for the mix of all labels it may use.
    """
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    known = labels.where(learning_part(F.col("doc_id")) != 2)
    sample = toxicity.labelled_sample(docs, known, SAMPLE_PER_CLASS, SAMPLE_LONGEST)
    rows = sorted(sample.select("id", "toxic", "text").collect())
    totals = toxicity.label_totals(known)
    model = toxicity.fit([r["text"] for r in rows], [r["toxic"] for r in rows], totals)
    return toxicity.score_texts(docs, model).select(
        "doc_id",
        (learning_part(F.col("doc_id")) == 2).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    docs = table(spark, folder, "documents")
    return packing.pack_documents(docs, tokenizer_file(WORD_TOKENIZER)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The measures and verdicts of the quality rules on each document."""
    judged = quality_rules.judge(table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select(
        "row.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector."""
    return top_k.search(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's tokens and of the text they decode to."""
    ranks = tokenizer_file(BYTE_RANKS)
    tokens = byte_bpe.encode(table(spark, folder, "documents"), ranks, SPLIT_PATTERN)
    return byte_bpe.decode(tokens, ranks, SPLIT_PATTERN).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's labels outside the held-out quarter; another quarter calibrates."""
    part = learning_part(F.col("doc_id"))
    return table(spark, folder, "labels").where(part != 2).withColumn("calibrate", part == 3)


def good_documents(spark: SparkSession, folder: str, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score as good, learned from all labelled documents of the folder.

    ``docs`` may be a selection that holds no poor labelled document, so it can't teach the
    difference itself. Where the folder's labels can't either, every row stays.
    """
    known = table(spark, folder, "documents")
    model = quality_classifier.learn(known, quality_labels(spark, folder))
    return docs if model is None else quality_classifier.keep_good(docs, model, GOOD_FROM)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is, learned from labels outside the held-out quarter."""
    docs = table(spark, folder, "documents")
    scored = quality_classifier.score_quality(docs, quality_labels(spark, folder))
    return scored.select(
        "doc_id",
        (learning_part(F.col("doc_id")) == 2).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document among 16, its slot there, and its shard among 17."""
    placed = sharding.assign(table(spark, folder, "documents"), 16)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's vocabulary departs from the other sources of its language."""
    return divergence.audit(table(spark, folder, "documents"))


def densely_packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies when few sequences are used, whatever the order."""
    docs = table(spark, folder, "documents")
    return best_fit.pack_best_fit(docs, tokenizer_file(ENGLISH_RANKS), SPLIT_PATTERN).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Digests of each document's periodic runs and of the text they fold into."""
    best = F.array_max(
        F.transform(
            "runs",
            lambda r: F.struct(
                r["length"].alias("length"),
                (-r["start"]).alias("earlier"),
                (-r["period"]).alias("shorter"),
                r["start"].alias("start"),
                r["period"].alias("period"),
            ),
        )
    )
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    ended = F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), "")
    found = periodic_runs.find_runs(docs).withColumn("best", best)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(ended, 256).alias("runs_sha256"),
        F.sha2("folded", 256).alias("collapsed_sha256"),
    )
