"""Page stream to page counts with conversion rates, province totals, the top three
provinces and the ledger.

Messages are parsed once; the IP ranges are joined as static data (bucketed, see
:mod:`edupulse.operators.ranges`).  One streaming aggregation keeps three kinds of
keyed state: per page (count and smallest neighbour pair), per province (count) and per
topic partition (greatest offset).  The keys are few (pages, provinces, topic
partitions), so the query runs in complete mode and ``foreachBatch`` receives the whole
current result: page rows with their conversion rate (rates are only set on pages
already in the result), province totals, the top-three snapshot and the ledger, each
batch writing under its own batch id.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupulse.functions.dates import day_key
from edupulse.functions.ip import ip_to_number
from edupulse.functions.text import field_at
from edupulse.operators.ranges import MAX_BROADCAST_RANGES, bucketed_ranges, size_checked_broadcast
from edupulse.plans.ledger import GROUPS, ledger_table
from edupulse.plans.pages import (_page_id, classify_pages, conversion, ip_ranges,
                                  page_rejects, top_provinces_of)
from edupulse.session import new_run_dir
from edupulse.sinks.tables import COMPACT_EVERY, ChangeLogTable
from edupulse.sources.topics import read_topic_stream
from edupulse.streaming.runner import FILES_PER_TRIGGER, run_to_end, start, topic_glob

GROUP = GROUPS["page_topic"]


def keyed_records(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Each message as up to three records: page, province and offset."""
    parsed = classify_pages(messages)
    ids = {c: _page_id(c) for c in ("last_page_id", "page_id", "next_page_id")}
    parsed = parsed.withColumns(ids).withColumn("_ip", ip_to_number("ip"))
    buckets = size_checked_broadcast(bucketed_ranges(ranges), MAX_BROADCAST_RANGES)
    located = parsed.join(
        buckets, (F.shiftright(F.col("_ip"), 16) == F.col("_bucket"))
        & (F.col("_ip") >= F.col("ip_start")) & (F.col("_ip") <= F.col("ip_end")), "left")
    located = located.withColumn("province", field_at("region", "|", 2))
    is_event = (F.col("valid") & F.col("last_page_id").isNotNull() & F.col("page_id").isNotNull()
                & F.col("next_page_id").isNotNull())

    def rec(kind, page=None, province=None, topic=None, partition=None, offset=None):
        return F.struct(
            F.lit(kind).alias("kind"),
            (page if page is not None else F.lit(None).cast("bigint")).alias("page_id"),
            (F.struct("last_page_id", "next_page_id") if page is not None
             else F.lit(None).cast("struct<last_page_id:bigint,next_page_id:bigint>")).alias("pair"),
            (province if province is not None else F.lit(None).cast("string")).alias("province"),
            (topic if topic is not None else F.lit(None).cast("string")).alias("topic"),
            (partition if partition is not None else F.lit(None).cast("int")).alias("partition"),
            (offset if offset is not None else F.lit(None).cast("bigint")).alias("offset"))

    page = rec("page", page=F.col("page_id"))
    prov = rec("province", province=F.col("province"))
    off = rec("offset", topic=F.col("topic"), partition=F.col("partition"), offset=F.col("offset"))
    records = F.filter(
        F.array(F.when(is_event, page), F.when(F.col("valid") & F.col("province").isNotNull(), prov), off),
        lambda r: r.isNotNull())
    return located.select(F.explode(records).alias("r")).select("r.*")


def running_state(records: DataFrame) -> DataFrame:
    return records.groupBy("kind", "page_id", "province", "topic", "partition").agg(
        F.count(F.lit(1)).alias("num"), F.min("pair").alias("pair"),
        F.max("offset").alias("max_offset"))


class PageServingTables:
    def __init__(self, spark: SparkSession, base: str):
        self.base = base
        self.pages = ChangeLogTable(spark, f"{base}/page_jump_rate", ["page_id"],
                                    "page_id bigint, last_page_id bigint, next_page_id bigint, num bigint, jump_rate string")
        self.provinces = ChangeLogTable(spark, f"{base}/tmp_city_num_detail", ["province"], "province string, num bigint")
        # Each batch has all ranks, so it replaces the whole snapshot.
        self.top = ChangeLogTable(spark, f"{base}/top_city_num", ["rank"],
                                  "rank int, province string, num bigint")
        self.ledger = ledger_table(spark, base)

    def write(self, current: DataFrame, batch_id: int) -> None:
        """Store the complete current result of one batch (pages, provinces and
        partitions are few, so the complete result is small).  The four outputs are
        independent and are written together."""
        current = current.persist()
        try:
            pages = current.where(F.col("kind") == "page").select(
                "page_id", F.col("pair.last_page_id").alias("last_page_id"),
                F.col("pair.next_page_id").alias("next_page_id"), "num")
            # Rates are attached to pages already in the result only: an update, never
            # an insert of a page without events.
            rates = conversion(pages.select("page_id", "num")).select("page_id", "jump_rate")
            provinces = current.where(F.col("kind") == "province").select("province", "num")
            ledger = current.where(F.col("kind") == "offset").select(
                F.lit(GROUP).alias("groupid"), "topic", "partition",
                (F.col("max_offset") + 1).alias("untiloffset"))
            jobs = [lambda: self.pages.write_batch(pages.join(rates, "page_id", "left"), batch_id),
                    lambda: self.provinces.write_batch(provinces, batch_id),
                    lambda: self.top.write_batch(top_provinces_of(provinces), batch_id),
                    lambda: self.ledger.write_batch(ledger, batch_id)]
            with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
                for done in [pool.submit(job) for job in jobs]:
                    done.result()
            if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
                self.pages.compact()
                self.provinces.compact()
                self.top.compact()
                self.ledger.compact()
        finally:
            current.unpersist()


def start_page_app(spark: SparkSession, source: str, ranges: DataFrame, base: str,
                   checkpoint: str, max_files_per_trigger: int | None = FILES_PER_TRIGGER,
                   available_now: bool = False, every: str = "3 seconds"):
    tables = PageServingTables(spark, base)
    stream = read_topic_stream(spark, source, max_files_per_trigger)
    state = running_state(keyed_records(stream, ranges))
    return start(state, checkpoint, foreach_batch=tables.write, output_mode="complete",
                 every=every, available_now=available_now)


def start_page_rejects(spark: SparkSession, source: str, base: str, checkpoint: str,
                       max_files_per_trigger: int | None = FILES_PER_TRIGGER, available_now: bool = False,
                       every: str = "3 seconds"):
    """Quarantine page messages that are no JSON object, by broker day.

    It reads the same source as :func:`start_page_app` with a checkpoint of its own.
    """
    rejects = page_rejects(read_topic_stream(spark, source, max_files_per_trigger))
    return start(rejects.withColumn("dt", day_key("timestamp")), checkpoint, output_mode="append",
                 sink_format="parquet", path=f"{base}/quarantine/page_topic", partition_by=("dt",),
                 every=every, available_now=available_now)


def run_page_app(spark: SparkSession, tables_dir: str) -> PageServingTables:
    """Run the page stream over the whole captured topic and return its serving tables."""
    base = new_run_dir(spark, "page-stream")
    run_to_end(start_page_app(spark, topic_glob(tables_dir, "page_topic"), ip_ranges(spark, tables_dir),
                              base, f"{base}/_checkpoint", available_now=True))
    return PageServingTables(spark, base)


def streamed_page_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per page with a neighbour pair, as the page stream stores them."""
    return run_page_app(spark, tables_dir).pages.read().select("page_id", "last_page_id", "next_page_id", "num")


def streamed_province_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per province, as the page stream stores them."""
    return run_page_app(spark, tables_dir).provinces.read().select("province", "num")


def page_metrics_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the page stream over the whole captured topic, then report each serving
    table's row count."""
    tables = run_page_app(spark, tables_dir)
    run_to_end(start_page_rejects(spark, topic_glob(tables_dir, "page_topic"), tables.base,
                                  f"{tables.base}/_checkpoint_rejects", available_now=True))
    out = None
    for name, df in (("page_jump_rate", tables.pages.read()),
                     ("tmp_city_num_detail", tables.provinces.read()),
                     ("top_city_num", tables.top.read()),
                     ("offset_manager", tables.ledger.read())):
        rows = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("target"), "rows")
        out = rows if out is None else out.unionByName(rows)
    return out
