"""Publishing lines to a message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish(messages: DataFrame, servers: str, acks: str = "1") -> None:
    """Write ``topic, key, value`` rows to brokers; ``acks=1`` waits for the leader only.

    Each task runs its own producer, so the write is as parallel as ``messages``.
    """
    (messages.selectExpr("topic", "CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
     .write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("kafka.acks", acks).save())


def publish_file_lines(spark, path: str, topic: str, servers: str, acks: str = "1") -> None:
    """Replay every line of a text file (or folder) as one keyless message."""
    lines = spark.read.text(path)
    publish(lines.selectExpr(f"'{topic}' AS topic", "CAST(NULL AS STRING) AS key", "value"),
            servers, acks)
