"""Captured message topics, read in batch or as a stream.

A message is identified by ``(topic, partition, offset)``.  The capture may hold a row
twice; such copies count once.  A message redelivered under a new offset is a new
message and counts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edupulse.schemas import TOPIC_SCHEMA
from edupulse.session import apply_job_settings
from edupulse.sources.landing import table_path

MESSAGE_ID = ["topic", "partition", "offset"]


def messages(df: DataFrame) -> DataFrame:
    """One row per message id, by a keyed de-duplication.

    A stream keeps every id it has seen in its state.  There is no watermark: captures may
    arrive in any order, and a late message must count like any other.
    """
    return df.dropDuplicates(MESSAGE_ID)


def read_topic(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """All captured messages of a topic table, copies removed."""
    apply_job_settings(spark)
    raw = spark.read.schema(TOPIC_SCHEMA).parquet(table_path(tables_dir, name))
    return messages(raw)


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A captured topic as a stream, with a fixed schema and copies removed.

    ``path`` is a folder (or glob) of Parquet files in which new captures appear.  Rate
    limiting is per trigger through ``maxFilesPerTrigger``; with a broker the same job
    reads ``format("kafka")`` with ``maxOffsetsPerTrigger``.
    """
    apply_job_settings(spark)
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return messages(reader.parquet(path))


def read_kafka_stream(spark: SparkSession, servers: str, topic: str,
                      starting_offsets: str = "earliest",
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A topic read from brokers, with the same columns as a captured topic.

    The source delivers each offset once, so nothing has to be de-duplicated.

    ``starting_offsets`` takes ``earliest`` or a JSON offset map, for example the one
    built from the offset ledger by :func:`edupulse.plans.ledger.starting_offsets_json`.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().selectExpr(
        "topic", "partition", "offset", "timestamp",
        "CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
