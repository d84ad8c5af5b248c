"""Texts as flat byte arrays.

Operators that look at every byte run over blocks of whole documents laid end to end, so
that NumPy does the work and memory stays bounded by the block, not by the Arrow batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20
# Fewer rows in one task are worked through sooner than they are dealt out.
FEW_ROWS = 5000


class Block(NamedTuple):
    """Whole documents: their Arrow rows, joined UTF-8 bytes and n + 1 byte offsets."""

    rows: pa.RecordBatch
    data: np.ndarray
    starts: np.ndarray

    def raw(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.starts[i + 1]].tobytes()

    @property
    def owner(self) -> np.ndarray:
        """The document number of every byte."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def spread_rows(docs: DataFrame, few: int = FEW_ROWS) -> DataFrame:
    """``docs``, just read from files, dealt out evenly if one task would read too many of its rows.

    A row group is read by one task, so a file with few large ones would leave most cores idle.
    Counting the rows of each task reads no column.
    """
    most, total = docs.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    fair = (total or 0) / docs.sparkSession.sparkContext.defaultParallelism
    return docs.repartition(F.monotonically_increasing_id()) if (most or 0) > max(few, 2 * fair) else docs


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                size: int = BLOCK_BYTES, most: int | None = None) -> Iterator[Block]:
    """Cut batches into blocks of about ``size`` bytes, of at most ``most`` documents if given;
    null texts count as empty.

    A document is never cut, so one longer than ``size`` makes a block of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(ends, ends[first] + size, side="right")) - 1
            last = min(max(last, first + 1), len(texts), first + (most or len(texts)))
            yield Block(batch.slice(first, last - first), data[ends[first]:ends[last]],
                        ends[first:last + 1] - ends[first])
            first = last


def map_blocks(docs: DataFrame, work: Callable[[Block], pa.RecordBatch], schema: str,
               columns: tuple[str, ...] = ("doc_id", "text"), most: int | None = None) -> DataFrame:
    """One output batch per block of documents, without a shuffle."""
    def run(batches):
        for block in text_blocks(batches, most=most):
            yield work(block)
    return docs.select(*columns).mapInArrow(run, schema)


def filter_blocks(docs: DataFrame, keep: Callable[[Block], np.ndarray], most: int | None = None) -> DataFrame:
    """The rows for which ``keep`` is true, with all their columns and without a shuffle."""
    def run(batches):
        for block in text_blocks(batches, most=most):
            yield block.rows.filter(pa.array(keep(block), pa.bool_()))
    return docs.mapInArrow(run, docs.schema)


def groups_of(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows sorted by ``key``, regrouped so that each table holds one key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if held and b > a and held[-1].column(key)[-1].as_py() != keys[a]:
                yield pa.Table.from_batches(held)
                held = []
            if b > a:
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)
