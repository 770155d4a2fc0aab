"""Prepares a text corpus for training: filter, remove near copies and benchmark passages, redact, encode.

Each stage works on everything its predecessor kept and is written as Parquet
before the next one reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm import bpe, decontamination, near_duplicates, quality_rules, secret_scan
from fleetgauge.llm.queries import vocabulary_path
from fleetgauge.session import scratch_path
from fleetgauge.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_rules.apply_rules(docs).where("kept").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the least id."""
    return near_duplicates.drop_near_duplicates(docs).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not repeat benchmark passages."""
    found = decontamination.find_benchmark(docs, read_table(spark, data_dir, "benchmark"))
    return found.where("NOT contaminated").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mark."""
    clean = secret_scan.redact(secret_scan.find_secrets(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their token ids; ``decodes`` tells that the ids give back the text."""
    tokenizer = bpe.Tokenizer(spark, vocabulary_path())
    encoded = bpe.encode_documents(docs, tokenizer)
    return encoded.withColumn("decodes", tokenizer.decode("token_ids") == F.coalesce("text", F.lit("")))


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", redact_secrets),
    ("byte-pair encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table ``documents`` after all stages; each stage's table stays in the shared checkpoint folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
