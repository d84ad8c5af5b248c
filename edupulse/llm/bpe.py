"""Byte-level BPE encoding and decoding of whole texts.

Each distinct word is merged once and its ids are reused wherever the word stands; decoding
concatenates the byte pieces of the ids.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupulse.llm.blocks import Block, map_blocks
from edupulse.llm.pretokens import parse_ranks, read_ranks, word_encoder


@lru_cache(maxsize=2)
def token_bytes(ranks: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in parse_ranks(ranks).items()}


def decode_ids(ids: bytes, pieces: dict[int, bytes]) -> bytes:
    """The bytes that little-endian unsigned 32-bit ids stand for."""
    return b"".join(map(pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Per row of ``docs``: doc_id, ids (little-endian unsigned 32-bit) and the bytes they decode to.

    Null and empty texts have no ids; repeated rows are encoded each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def work(block: Block) -> pa.RecordBatch:
        texts = [block.raw(i).decode(errors="replace") for i in range(len(block.starts) - 1)]
        ids, pieces = word_encoder(shared.value).ids(texts), token_bytes(shared.value)
        return pa.RecordBatch.from_arrays(
            [block.rows.column("doc_id"), pa.array(ids, pa.binary()),
             pa.array([decode_ids(x, pieces) for x in ids], pa.binary())], ["doc_id", "ids", "decoded"])

    return map_blocks(docs, work, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary, decoded binary")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and checksums of every document's ids and of what they decode to."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return encode_documents(docs, read_ranks("byte_bpe_multi_50k.tiktoken")).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
