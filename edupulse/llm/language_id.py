"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupulse.llm.blocks import Block, filter_blocks, map_blocks
from edupulse.llm.ngrams import (MOST_TEXTS, draw_labelled, held_out, labelled_counts, learn_idf, ngram_counts,
                                 tfidf)

UNDETERMINED = "und"
BITS, SIZES = 11, (2, 3)
# Fewer n-grams (about 40 letters) say too little to call a text foreign.
EVIDENCE = 80
# Share of the learned rows of a language that are taken as typical of it.
TYPICAL = 0.98
LETTER = regex.compile(r"\p{L}")


def letter_counts(block: Block) -> np.ndarray:
    return ngram_counts(block, BITS, SIZES, letters=True)


class LanguageModel(NamedTuple):
    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    max_distances: np.ndarray


def cluster_centroids(vectors: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids of ``vectors`` grouped by cosine; starts from evenly spaced rows."""
    vectors = vectors[np.linalg.norm(vectors, axis=1) > 0]
    centroids = vectors[np.linspace(0, len(vectors) - 1, min(clusters, len(vectors))).astype(int)]
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(1)
        sums = np.array([vectors[nearest == k].sum(0) for k in np.unique(nearest)])
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def train_languages(labelled: DataFrame, per_language: int = 400, clusters: int = 4) -> LanguageModel:
    """Learn centroids from doc_id, text and lang of about ``per_language`` rows a language.

    A text counts as being in no known language if its distance from the nearest centroid is
    more than halfway from that of the language's typical texts to 1, where nothing is shared,
    unless it is very short.  A few odd rows in the sample do not move that limit.
    """
    counts, langs = labelled_counts(draw_labelled(labelled, "lang", per_language), "lang", BITS, letter_counts)
    idf = learn_idf(counts)
    vectors = tfidf(counts, idf)
    parts = {lang: cluster_centroids(vectors[langs == lang], clusters) for lang in sorted(set(langs))
             if vectors[langs == lang].any()}
    if not parts:
        return LanguageModel(idf, np.zeros((0, 1 << BITS), np.float32), np.zeros(0, object), np.zeros(0))
    centroids = np.concatenate(list(parts.values())).astype(np.float32)
    limits = []
    for lang, own in parts.items():
        distances = 1 - (vectors[(langs == lang) & (counts.sum(1) >= EVIDENCE)] @ own.T).max(1, initial=0)
        limits.append((1 + np.quantile(distances, TYPICAL)) / 2 if len(distances) else 1.0)
    sizes = [len(c) for c in parts.values()]
    return LanguageModel(idf, centroids, np.repeat(list(parts), sizes).astype(object), np.repeat(limits, sizes))


def _nearest(model: LanguageModel, block: Block) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, cosine and rejection of each text; undetermined without letters or centroids."""
    docs = len(block.starts) - 1
    if not len(model.centroids):
        return [UNDETERMINED] * docs, np.zeros(docs), np.ones(docs, bool)
    counts = letter_counts(block)
    cosines = tfidf(counts, model.idf) @ model.centroids.T
    letters = np.array([bool(LETTER.search(block.raw(i).decode(errors="replace"))) for i in range(docs)])
    nearest = cosines.argmax(1)
    langs = np.where(letters, model.languages[nearest], UNDETERMINED)
    far = (1 - cosines.max(1) > model.max_distances[nearest]) & (counts.sum(1) >= EVIDENCE)
    return langs.tolist(), np.where(letters, cosines.max(1).clip(0, 1), 0.0), far | ~letters


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row of ``docs``: doc_id, lang_pred, score (cosine to the nearest centroid) and
    rejected (too far from every centroid, or without letters).

    Null, empty and letterless texts are ``und`` with score 0 and rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(block: Block) -> pa.RecordBatch:
        langs, cosines, far = _nearest(shared.value, block)
        return pa.RecordBatch.from_arrays(
            [block.rows.column("doc_id"), pa.array(langs, pa.string()), pa.array(cosines, pa.float64()),
             pa.array(far, pa.bool_())], ["doc_id", "lang_pred", "score", "rejected"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return map_blocks(docs, work, f"doc_id {doc_id}, lang_pred string, score double, rejected boolean",
                      most=MOST_TEXTS)


def keep_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text is in a language that the model knows."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    return filter_blocks(docs, lambda block: ~_nearest(shared.value, block)[2], MOST_TEXTS)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is never learned from."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train_languages(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")
