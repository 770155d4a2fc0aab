"""Corpus jobs: one function per operator, ``(spark, data_dir) -> DataFrame``, over the whole table it is meant for.

Long outputs are returned as digests, so that results can be compared without
the texts.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm import (
    bpe, decontamination, license_scan, merkle, near_duplicates, personal_data, quality_classifier, quality_rules, repeated_text,
    secret_scan, set_similarity, vector_codes,
)
from fleetgauge.sources.tables import read_table


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels of four fifths of the ids; the rest are held out."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    known = labels.where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = quality_classifier.score_documents(docs, quality_classifier.fit(docs, known))
    return scored.select("doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the plain kinds, a digest of their spans, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    of_kind = lambda kind: F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long")
    plain = F.filter("personal_data", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    return found.select(
        "doc_id", *(of_kind(kind).alias(f"n_{kind}") for kind in personal_data.BASE_KINDS),
        F.sha2(joined_spans(plain), 256).alias("base_sha256"), joined_spans(F.col("personal_data")).alias("spans"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known license text or notice in the documents."""
    return license_scan.find_licenses(read_table(spark, data_dir, "documents"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    found = quality_rules.apply_rules(read_table(spark, data_dir, "documents"), measures=quality_rules.MEASURES)
    failed = F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    return found.select("doc_id", *quality_rules.MEASURES, failed.alias("base_failed"), "kept")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed credentials in every document: how many, and their spans."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    kinds = F.transform("secrets", lambda s: F.struct(F.lit("secret").alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select("doc_id", F.size("secrets").cast("long").alias("n_secrets"), joined_spans(kinds).alias("spans"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and of which items."""
    docs, benchmark = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    found = decontamination.find_benchmark(docs, benchmark)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document occurs again somewhere, and a digest of what is left without it."""
    found = repeated_text.remove_repeated(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the least id in its group of near copies."""
    found = near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def token_digests(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text decoded from them."""
    tokenizer = bpe.Tokenizer(spark, vocabulary or vocabulary_path())
    encoded = bpe.encode_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer)
    decoded = bpe.decode_documents(encoded, tokenizer)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which every seventh or so has a wrong length."""
    wrong = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    length = F.when(wrong, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    seen = merkle.leaf_digest([length if f == "n_chars" else f for f in merkle.FIELDS])
    found = merkle.build_manifest(read_table(spark, data_dir, "documents"), extra={"seen": seen})
    found = found.withColumn("folded_root", merkle.folded_root("seen", "proof"))
    return found.select(
        "doc_id", "leaf", "subroot", "root", merkle.siblings_digest("proof").alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def vector_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every vector, its error, the error of all vectors with the same label, and a digest of the codebooks."""
    codes, codebooks = vector_codes.compress(read_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("code", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0"))), "")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def similar_document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of shingles of every document and the least id in its group of similar ones, which is kept."""
    found = set_similarity.similar_groups(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
