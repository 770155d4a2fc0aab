"""Quality classifier: labelled neighbours in a latent-semantic space vote on every document.

A text is described by how its characters follow each other, with letters and
digits reduced to their kind, and by words that repeat the one before.  These
counts are weighted by inverse document frequency and projected onto the main
directions of a labelled sample (singular value decomposition).  The labelled
vectors are broadcast; each document is compared with all of them in blocks,
and its nearest neighbours vote with their cosine similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.batches import in_small_batches

TERMS = 2048
DIRECTIONS = 48
NEIGHBOURS = 7
REPEAT_WEIGHT = 4
"""Repeated words are one term, against hundreds for the characters of a text."""
TRAINING_TEXTS = 4000
"""Labelled texts that the model holds; this bounds the fit and the broadcast, while every document is scored."""

KIND = np.arange(256, dtype=np.int64)
KIND[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = 0x61
KIND[0x41:0x5B] = 0x41
KIND[0x30:0x3A] = 0x30


def term_counts(text: str | None) -> np.ndarray:
    """Hashed counts of three successive character kinds; the last term counts words equal to the word before."""
    raw = (text or "").encode()
    kinds = KIND[np.frombuffer(b"\n" + raw + b"\n", np.uint8)]
    codes = ((kinds[:-2] * 131 + kinds[1:-1]) * 131 + kinds[2:]) * 40503 >> 4
    counts = np.bincount(codes % (TERMS - 1), minlength=TERMS).astype(np.float32)
    words = raw.split()
    counts[-1] = sum(map(eq, words, words[1:]))
    return counts


class NeighbourVote:
    """Labelled vectors and the projection that made them."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray):
        self.labels = labels.astype(np.float32)
        self.weight = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        self.weight[-1] *= REPEAT_WEIGHT
        self.directions = np.eye(TERMS, 1, dtype=np.float32)
        if len(counts):
            weighted = self._weighted(counts)
            self.directions = np.linalg.eigh(weighted.T @ weighted)[1][:, : -DIRECTIONS - 1 : -1].copy()
        self.vectors = self.project(counts)

    def _weighted(self, counts: np.ndarray) -> np.ndarray:
        out = np.log1p(counts) * self.weight
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def project(self, counts: np.ndarray) -> np.ndarray:
        out = self._weighted(counts) @ self.directions
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The share of label 1 among the nearest labelled texts, weighted by similarity; 0.5 where nothing is similar."""
        if not len(self.vectors):
            return np.full(len(counts), 0.5)
        cosine = self.project(counts) @ self.vectors.T
        near = np.argpartition(-cosine, min(NEIGHBOURS, cosine.shape[1]) - 1, axis=1)[:, :NEIGHBOURS]
        weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 0).astype(float) ** 4
        total = weight.sum(axis=1)
        return np.where(total > 0, (weight * self.labels[near]).sum(axis=1) / np.maximum(total, 1e-12), 0.5).clip(0, 1)


def fit(docs: DataFrame, labels: DataFrame, training_texts: int = TRAINING_TEXTS) -> NeighbourVote:
    """A model from at most ``training_texts`` rows of ``labels`` (``doc_id``, ``label`` 0 or 1) and their ``docs``.

    The rows with the least hashes of their id are taken, a bounded table that
    is broadcast to find their texts.  Other labels and ids without a document
    are left out; equal texts count once.  Only term counts reach the driver.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [term_counts(t).astype("<f4").tobytes() for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], ["counts", "label"])

    known = labels.where("label IN (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(training_texts)
    texts = in_small_batches(docs).select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    found = texts.dropDuplicates(["text"]).mapInArrow(counted, "counts binary, label int").collect()
    counts = np.array([np.frombuffer(r.counts, "<f4") for r in found], np.float32).reshape(-1, TERMS)
    return NeighbourVote(counts, np.array([r.label for r in found], np.float32))


def quality_score(text: Column | str, model) -> Column:
    """The score of each text under a broadcast model."""

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            counts = np.array([term_counts(t.as_py()) for t in batch], np.float32).reshape(-1, TERMS)
            yield pa.array(model.value.score(counts), pa.float64())

    return scored(text)


def score_documents(docs: DataFrame, model: NeighbourVote) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, higher for better texts; it replaces a column of that name.

    Null and empty texts are scored like any short text.
    """
    shared = in_small_batches(docs).sparkSession.sparkContext.broadcast(model)
    return docs.withColumn("score", quality_score("text", shared))
