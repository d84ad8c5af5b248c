"""Raw archive: every page message value as Snappy-compressed text, partitioned by topic
and broker day.

The file sink writes each micro-batch into new files and commits them in its metadata
log together with the checkpoint, so files are immutable once visible and a restart
neither loses nor repeats messages.  Readers of the folder see committed files only.
Every message is one line: line breaks inside a value are escaped and restored on reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edupulse.plans.pages import archive_rows
from edupulse.sources.topics import read_topic_stream
from edupulse.streaming.runner import FILES_PER_TRIGGER, run_to_end, start, topic_glob

ARCHIVE_SCHEMA = "value string, topic string, dt string"


def one_line(value: str) -> Column:
    """Text without line breaks: these become ``\\n`` and ``\\r``, and a backslash two."""
    for plain, escaped in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        value = F.replace(value, F.lit(plain), F.lit(escaped))
    return value


def from_one_line(value: str) -> Column:
    """The text that :func:`one_line` was given."""
    parts = F.split(value, r"\\\\", -1)
    return F.array_join(F.transform(parts, lambda p: F.replace(
        F.replace(p, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))), "\\")


def start_archive(spark: SparkSession, source: str, base: str, checkpoint: str,
                  codec: str = "snappy", max_files_per_trigger: int | None = FILES_PER_TRIGGER,
                  available_now: bool = False, every: str = "3 seconds"):
    rows = archive_rows(read_topic_stream(spark, source, max_files_per_trigger)).withColumn("value", one_line("value"))
    return start(rows, checkpoint, output_mode="append", sink_format="text", path=base,
                 options={"compression": codec}, partition_by=("topic", "dt"),
                 every=every, available_now=available_now)


def read_archive(spark: SparkSession, base: str) -> DataFrame:
    """Archived values with their topic and day, as committed by the sink."""
    return spark.read.schema(ARCHIVE_SCHEMA).text(base).select("topic", "dt", from_one_line("value").alias("value"))


def archive_raw_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the whole captured page topic, then read the archive back as rows."""
    from edupulse.session import new_run_dir
    base = new_run_dir(spark, "raw-archive")
    run_to_end(start_archive(spark, topic_glob(tables_dir, "page_topic"), f"{base}/data",
                             f"{base}/_checkpoint", available_now=True))
    return read_archive(spark, f"{base}/data")
