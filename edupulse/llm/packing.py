"""Packing of tokenised documents into fixed-length training sequences.

Documents are laid end to end and cut every ``window`` tokens.  The first pass tokenises
and counts, the prefix sums of the partitions' totals give every document its global
offset, and the second pass cuts where windows end.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupulse.llm.blocks import text_blocks
from edupulse.llm.pretokens import read_ranks, word_encoder
from edupulse.session import new_run_dir

WINDOW = 2048
END_OF_TEXT = 1


def tokenize(docs: DataFrame, ranks: bytes, end_id: int = END_OF_TEXT) -> DataFrame:
    """Per row: doc_id, ids (32-bit integers, ending with ``end_id``), part and the number
    of tokens before it in its part."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    tail = np.array([end_id], "<u4").tobytes()

    def run(batches):
        encoder, part, before = word_encoder(shared.value), TaskContext.get().partitionId(), 0
        for block in text_blocks(batches):
            ids = [x + tail for x in encoder.ids(
                [block.raw(i).decode(errors="replace") for i in range(len(block.starts) - 1)])]
            ends = before + np.cumsum([len(x) // 4 for x in ids])
            starts = np.concatenate([[before], ends[:-1]])
            before = int(ends[-1])
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), pa.array(ids, pa.binary()),
                 pa.array(np.full(len(ids), part), pa.int32()), pa.array(starts, pa.int64())],
                ["doc_id", "ids", "part", "before"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {doc_id}, ids binary, part int, before bigint")


def pack_documents(docs: DataFrame, ranks: bytes, window: int = WINDOW) -> DataFrame:
    """Pieces of documents in sequences of ``window`` tokens; only the last one may be shorter.

    One row per piece: doc_id, start (its document's ids before it), length, ids, doc_tokens,
    sequence_id and offset in the sequence.  A document that crosses the end of a sequence
    goes on at offset 0 of the next.  Null and empty texts are packed as their end id alone;
    repeated rows are packed each; an empty table gives no rows.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "tokens")
    tokenize(docs, ranks).write.option("compression", "zstd").parquet(path)
    tokens = spark.read.parquet(path)
    totals = sorted(tokens.groupBy("part").agg(
        F.max(F.col("before") + F.length("ids") / 4).cast("long")).collect())
    offsets = dict(zip([r[0] for r in totals], accumulate([r[1] for r in totals], initial=0)))
    shared = spark.sparkContext.broadcast(offsets)

    def cut(batches):
        for batch in batches:
            rows, ids = [], []
            for row, raw, part, before in zip(range(batch.num_rows), *(batch.column(c).to_pylist() for c in ("ids", "part", "before"))):
                at, count = shared.value[part] + before, len(raw) // 4
                edges = [0, *range(window - at % window, count, window), count]
                for a, b in zip(edges, edges[1:]):
                    rows.append((row, a, b - a, count, (at + a) // window, (at + a) % window))
                    ids.append(raw[4 * a:4 * b])
            if rows:
                row, *numbers = np.array(rows, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), *map(pa.array, numbers), pa.array(ids, pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return tokens.mapInArrow(cut, f"doc_id {doc_id}, start bigint, length bigint, doc_tokens bigint, "
                                  "sequence_id bigint, offset bigint, ids binary")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens, with a checksum of each piece."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(docs, read_ranks("byte_bpe_50k.tiktoken")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
