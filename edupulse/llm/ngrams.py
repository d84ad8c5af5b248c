"""Hashed n-gram vectors of texts and bounded samples of labelled rows to learn from."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edupulse.llm.blocks import Block, map_blocks

# Every text takes a row of counts, however short it is.
MOST_TEXTS = 500
MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)


def letters_only(data: np.ndarray) -> np.ndarray:
    """ASCII and Latin-1 capitals in lower case; ASCII signs and digits as spaces."""
    data = data.copy()
    data[(data >= 65) & (data <= 90)] += 32
    data[(data < 97) | ((data > 122) & (data < 128))] = 32
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    accented = accented[data[accented] <= 0x9E]
    data[accented] += 32
    return data


def ngram_counts(block: Block, bits: int, sizes: tuple[int, ...], letters: bool) -> np.ndarray:
    """Counts of byte n-grams hashed to ``2 ** bits`` columns, one row per document.

    With ``letters``, case and all but letters are ignored.
    """
    docs = len(block.starts) - 1
    counts = np.zeros(docs << bits, np.int64)
    data = (letters_only(block.data) if letters else block.data).astype(np.uint32)
    owner = block.owner << bits
    for n in sizes:
        if len(data) < n:
            continue
        hashed = np.full(len(data) - n + 1, n, np.uint32)
        for j in range(n):
            hashed += data[j:len(data) - n + 1 + j] * np.uint32(MULTIPLIERS[j])
        hashed ^= hashed >> np.uint32(15)
        hashed *= np.uint32(MULTIPLIERS[0])
        same = owner[:len(hashed)] == owner[n - 1:]
        counts += np.bincount((owner[:len(hashed)] + (hashed >> np.uint32(32 - bits)))[same],
                              minlength=docs << bits)
    return counts.reshape(docs, 1 << bits).astype(np.float32)


def tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Damped counts times ``idf`` with unit length; an empty text stays the zero vector."""
    weighted = np.log1p(counts) * idf
    length = np.linalg.norm(weighted, axis=1, keepdims=True)
    return weighted / np.where(length > 0, length, 1)


def learn_idf(counts: np.ndarray) -> np.ndarray:
    return (np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 0.1).astype(np.float32)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents that models never learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def draw_labelled(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, drawn by a hash of doc_id: the same every time."""
    totals = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    if not totals:
        return rows.limit(0)
    steps = 1 << 30
    share = F.create_map(*[F.lit(x) for k, v in totals.items()
                           for x in (k, min(steps, steps * per_label // v))])
    return rows.where(F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(steps)) < F.element_at(share, F.col(label)))


def labelled_counts(drawn: DataFrame, label: str, bits: int,
                    count: Callable[[Block], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Count vectors (made by ``count``) and labels of rows drawn to learn from.

    Only the vectors travel to the driver, in an order that does not depend on partitions.
    """
    def work(block: Block) -> pa.RecordBatch:
        counts = np.minimum(count(block), 65535).astype(np.uint16)
        return pa.RecordBatch.from_arrays(
            [block.rows.column(label).cast(pa.string()), pa.array([c.tobytes() for c in counts], pa.binary())],
            ["label", "counts"])

    rows = map_blocks(drawn, work, "label string, counts binary", ("text", label), MOST_TEXTS).toPandas()
    rows = rows.sort_values(["label", "counts"])
    counts = np.frombuffer(b"".join(map(bytes, rows["counts"])), np.uint16).reshape(len(rows), 1 << bits)
    return counts.astype(np.float32), rows["label"].to_numpy(object)
