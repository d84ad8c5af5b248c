"""Text quality by the votes of the most similar labelled documents."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupulse.llm.blocks import Block, filter_blocks, map_blocks
from edupulse.llm.ngrams import (MOST_TEXTS, draw_labelled, held_out, labelled_counts, learn_idf, ngram_counts,
                                 tfidf)

BITS, SIZES = 12, (1, 2, 3)
THRESHOLD = 0.3
# Odd factors per position, to tell words apart by a sum over their bytes.
WEIGHTS = np.random.default_rng(3).integers(1, 1 << 62, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def style_counts(block: Block) -> np.ndarray:
    """N-gram counts in which the first 16 columns count words that repeat the word before.

    Stuttering text has ordinary n-grams; 16 columns let its repetitions weigh as much as
    the letters do.
    """
    counts = ngram_counts(block, BITS, SIZES, letters=False)
    counts[:, :16] = 0
    inside = block.data > 32
    begins = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if len(begins):
        place = np.arange(begins[0], len(block.data)) - np.repeat(begins, np.diff([*begins, len(block.data)]))
        letters = np.where(inside, block.data, 0)[begins[0]:] * WEIGHTS[place % len(WEIGHTS)]
        words = np.add.reduceat(letters, begins - begins[0])
        owner = np.searchsorted(block.starts, begins, side="right") - 1
        again = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
        counts[:, :16] = np.bincount(owner[1:][again], minlength=len(counts))[:, None]
    return counts


class QualityModel(NamedTuple):
    """IDF weights, the latent-semantic projection and the labelled vectors with their labels."""

    idf: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int


def latent_axes(vectors: np.ndarray, dims: int, rounds: int = 4) -> np.ndarray:
    """The leading right singular vectors, by subspace iteration from a fixed start."""
    dims = min(dims, *vectors.shape)
    axes = np.random.default_rng(7).standard_normal((vectors.shape[1], dims)).astype(np.float32)
    for _ in range(rounds):
        axes, _ = np.linalg.qr(vectors.T @ (vectors @ axes))
    return axes


def _unit(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(length > 0, length, 1)


def train_quality(docs: DataFrame, labels: DataFrame, per_label: int = 1500, dims: int = 64,
                  neighbours: int = 15) -> QualityModel:
    """Learn from about ``per_label`` documents of each quality (0 or 1) in ``labels``.

    The labels are drawn first, so a few thousand ids are broadcast to the documents.
    """
    drawn = draw_labelled(labels.select("doc_id", "quality"), "quality", per_label)
    labelled = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    counts, labels = labelled_counts(labelled, "quality", BITS, style_counts)
    idf = learn_idf(counts)
    vectors = tfidf(counts, idf)
    axes = latent_axes(vectors, dims) if len(vectors) else np.zeros((1 << BITS, 1), np.float32)
    return QualityModel(idf, axes, _unit(vectors @ axes), (labels == "1").astype(np.float32), neighbours)


def _votes(model: QualityModel, block: Block) -> np.ndarray:
    """Similarity-weighted share of label 1 among the nearest labelled vectors."""
    docs = len(block.starts) - 1
    if not len(model.labels):
        return np.full(docs, 0.5)
    latent = _unit(tfidf(style_counts(block), model.idf) @ model.projection)
    k, scores = min(model.neighbours, len(model.labels)), np.empty(docs)
    for a in range(0, docs, 256):
        cosines = latent[a:a + 256] @ model.vectors.T
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weight = np.take_along_axis(cosines, near, axis=1).clip(1e-3, 1) ** 4
        scores[a:a + 256] = (weight * model.labels[near]).sum(1) / weight.sum(1)
    return np.where(np.diff(block.starts) > 0, scores, 0.0)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Per row of ``docs``: doc_id and score from 0 (poor) to 1 (good).

    Null and empty texts score 0.  Without any labelled row, other texts score 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(block: Block) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [block.rows.column("doc_id"), pa.array(_votes(shared.value, block), pa.float64())],
            ["doc_id", "score"])

    return map_blocks(docs, work, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double",
                      most=MOST_TEXTS)


def keep_good_quality(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return filter_blocks(docs, lambda block: _votes(shared.value, block) >= threshold, MOST_TEXTS)


def learnable_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality labels without those of the documents kept for checks."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return labels.where(~held_out(F.col("doc_id")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and class of every document; a fifth of them is never learned from."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    scored = score_quality(docs, train_quality(docs, learnable_labels(spark, tables_dir)))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
