"""Registration stream: all-time counts per platform with the ledger, and sliding windows.

The totals query keeps two kinds of keyed state: registrations per platform and the
greatest offset per topic partition.  Both are few, so it runs in complete mode and every
batch writes the complete totals and the ledger under its own batch id.  The window query
counts each message once, in its pane of six seconds and platform; readers add up the ten
panes of a window.  All panes are kept, so late messages still count in their own windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupulse.functions.dates import day_key
from edupulse.plans.ledger import GROUPS, ledger_table
from edupulse.plans.registrations import (classify_registrations, count_by_pane, registration_records,
                                          registration_rejects, windows_of_panes)
from edupulse.session import new_run_dir
from edupulse.sinks.tables import COMPACT_EVERY, ChangeLogTable
from edupulse.sources.topics import read_topic_stream
from edupulse.streaming.runner import FILES_PER_TRIGGER, run_to_end, start, topic_glob

GROUP = GROUPS["register_topic"]


def running_state(messages: DataFrame) -> DataFrame:
    """Valid messages per platform, and the greatest offset per topic partition.

    A row has either a platform or a topic partition.
    """
    none = F.lit(None)
    registration = F.struct(F.col("platform"), none.cast("string").alias("topic"), none.cast("int").alias("partition"))
    place = F.struct(none.cast("string").alias("platform"), F.col("topic"), F.col("partition"))
    keys = F.when(F.col("valid"), F.array(registration, place)).otherwise(F.array(place))
    return (classify_registrations(messages).select(F.explode(keys).alias("key"), "offset")
            .groupBy("key.platform", "key.topic", "key.partition")
            .agg(F.count(F.lit(1)).alias("registrations"), F.max("offset").alias("max_offset")))


class RegisterServingTables:
    def __init__(self, spark: SparkSession, base: str):
        self.base = base
        self.totals = ChangeLogTable(spark, f"{base}/registration_totals", ["platform"],
                                     "platform string, registrations bigint")
        self.ledger = ledger_table(spark, base)

    def write(self, current: DataFrame, batch_id: int) -> None:
        """Store the complete current totals and the ledger of one batch."""
        current = current.persist()
        try:
            is_total = F.col("platform").isNotNull()
            self.totals.write_batch(current.where(is_total).select("platform", "registrations"), batch_id)
            self.ledger.write_batch(current.where(~is_total).select(
                F.lit(GROUP).alias("groupid"), "topic", "partition",
                (F.col("max_offset") + 1).alias("untiloffset")), batch_id)
            if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
                self.totals.compact()
                self.ledger.compact()
        finally:
            current.unpersist()


def start_totals(spark: SparkSession, source: str, base: str, checkpoint: str,
                 max_files_per_trigger: int | None = FILES_PER_TRIGGER, available_now: bool = False,
                 every: str = "3 seconds"):
    tables = RegisterServingTables(spark, base)
    state = running_state(read_topic_stream(spark, source, max_files_per_trigger))
    return start(state, checkpoint, foreach_batch=tables.write, output_mode="complete",
                 every=every, available_now=available_now)


def start_register_rejects(spark: SparkSession, source: str, base: str, checkpoint: str,
                           max_files_per_trigger: int | None = FILES_PER_TRIGGER, available_now: bool = False,
                           every: str = "3 seconds"):
    """Quarantine registration messages that cannot be read, by broker day.

    It reads the same source as :func:`start_totals` with a checkpoint of its own.
    """
    rejects = registration_rejects(read_topic_stream(spark, source, max_files_per_trigger))
    return start(rejects.withColumn("dt", day_key("timestamp")), checkpoint, output_mode="append",
                 sink_format="parquet", path=f"{base}/quarantine/register_topic", partition_by=("dt",),
                 every=every, available_now=available_now)


def panes_table(spark: SparkSession, base: str) -> ChangeLogTable:
    return ChangeLogTable(spark, f"{base}/registration_panes", ["pane", "platform"],
                          "pane timestamp, platform string, registrations bigint")


def read_windows(spark: SparkSession, base: str) -> DataFrame:
    """The sliding windows, each the sum of the stored panes that it covers."""
    return windows_of_panes(panes_table(spark, base).read())


def start_windows(spark: SparkSession, source: str, base: str, checkpoint: str,
                  max_files_per_trigger: int | None = FILES_PER_TRIGGER, available_now: bool = False,
                  every: str = "6 seconds"):
    table = panes_table(spark, base)

    def write(changed: DataFrame, batch_id: int) -> None:
        table.write_batch(changed, batch_id)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            table.compact()

    panes = count_by_pane(registration_records(read_topic_stream(spark, source, max_files_per_trigger)))
    return start(panes, checkpoint, foreach_batch=write, output_mode="update",
                 every=every, available_now=available_now)


def registration_stream_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the totals stream and its quarantine over the whole captured topic and read the
    totals back."""
    base, source = new_run_dir(spark, "register-stream"), topic_glob(tables_dir, "register_topic")
    run_to_end(start_totals(spark, source, base, f"{base}/_checkpoint", available_now=True))
    run_to_end(start_register_rejects(spark, source, base, f"{base}/_checkpoint_rejects", available_now=True))
    return RegisterServingTables(spark, base).totals.read().select("platform", "registrations")


def streamed_registration_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the window stream over the whole captured topic and read its table back."""
    base = new_run_dir(spark, "register-windows")
    run_to_end(start_windows(spark, topic_glob(tables_dir, "register_topic"), base, f"{base}/_checkpoint",
                             available_now=True))
    return read_windows(spark, base).select("window_start", "window_end", "platform", "registrations")
