"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, and its result is written and
read again, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edupulse.llm.blocks import spread_rows
from edupulse.llm.language_id import keep_known_languages, train_languages
from edupulse.llm.near_duplicates import near_duplicate_groups
from edupulse.llm.packing import pack_documents
from edupulse.llm.pretokens import read_ranks
from edupulse.llm.quality import keep_good_quality, train_quality
from edupulse.llm.repeated_spans import without_repeated_spans
from edupulse.session import new_run_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled ones are in."""
    return keep_known_languages(spread_rows(docs), train_languages(docs))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that resemble those labelled as poor."""
    return keep_good_quality(docs, train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    kept = near_duplicate_groups(docs, similarity=80).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")


def no_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document already has."""
    return without_repeated_spans(docs)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack into sequences of equal length."""
    return pack_documents(docs, read_ranks("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", known_languages),
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("repeated passages", no_repeated_passages),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; intermediate results lie in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = new_run_dir(spark, f"corpus-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
