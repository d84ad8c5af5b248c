"""Taking over the serving tables of the relational application.

The stored totals reach back before the captured messages and cannot be computed anew.  So
the stored rows become the first batch of the serving tables, the streams keep state for
the messages that the old application had not read, and each micro-batch writes, for the
keys that it changed, the stored row and that state merged.  Both are absolute values, so a
replayed batch changes nothing, and no old message is read again.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupulse.functions.arrays import id_list_text, merge_id_sets
from edupulse.functions.typing import ratio
from edupulse.operators.merge import update_matched
from edupulse.plans.answers import POINT_KEY, QUESTIONS_PER_POINT
from edupulse.plans.ledger import ledger_table
from edupulse.plans.pages import conversion, ip_ranges
from edupulse.session import new_run_dir
from edupulse.sinks.tables import COMPACT_EVERY, ChangeLogTable
from edupulse.sources.landing import read_table
from edupulse.sources.topics import read_topic_stream
from edupulse.streaming import page_app, quiz_app
from edupulse.streaming.runner import FILES_PER_TRIGGER, run_to_end, start, topic_glob

_POINT = "userid bigint, courseid bigint, pointid bigint"
_TIMES = "createtime timestamp, updatetime timestamp"
# The serving tables with their keys and columns, as the relational application has them.
RELATIONS = {
    "qz_point_history": (POINT_KEY, f"{_POINT}, questionids string, {_TIMES}"),
    "qz_point_detail": (POINT_KEY, f"{_POINT}, qz_sum bigint, qz_count bigint, qz_istrue bigint, correct_rate double, "
                                   f"mastery_rate double, {_TIMES}"),
    "page_jump_rate": (["page_id"], "page_id bigint, last_page_id bigint, next_page_id bigint, num bigint, jump_rate string"),
    "tmp_city_num_detail": (["province"], "province string, num bigint"),
    "offset_manager": (["groupid", "topic", "partition"], "groupid string, topic string, partition int, untiloffset bigint"),
}
COLUMNS = ["relation", *POINT_KEY, "page_id", "province", "groupid", "topic", "partition", "questionids", "qz_sum",
           "qz_count", "qz_istrue", "correct_rate", "mastery_rate", "last_page_id", "next_page_id", "num", "jump_rate",
           "untiloffset", "createtime", "updatetime"]


def stored_relations(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The rows of the relational serving tables, one for each key."""
    return {name: read_table(spark, tables_dir, f"db_{name}").dropDuplicates(keys)
            for name, (keys, _) in RELATIONS.items()}


def in_one_table(relations: dict[str, DataFrame]) -> DataFrame:
    """All relations as rows of one table; columns that a relation lacks are null."""
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (
        df.select(F.lit(name).alias("relation"), *df.columns) for name, df in relations.items()))
    return rows.select(*COLUMNS)


def import_serving_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored rows of all relational serving tables, for joins and checks."""
    return in_one_table(stored_relations(spark, tables_dir))


def unread(messages: DataFrame, ledger: DataFrame, group: str) -> DataFrame:
    """Messages that the group has not read by its ledger, which has a row for each topic partition."""
    seen = F.broadcast(ledger.where(F.col("groupid") == group).select("topic", "partition", "untiloffset"))
    return messages.join(seen, ["topic", "partition"], "left") \
        .where(F.col("untiloffset").isNull() | (F.col("offset") >= F.col("untiloffset"))).drop("untiloffset")


class TakenOverTables:
    """Serving tables that go on from stored rows."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self.tables = {name: ChangeLogTable(spark, f"{base}/{name}", keys, schema) for name, (keys, schema) in RELATIONS.items()}
        self.stored = {name: ChangeLogTable(spark, f"{base}/stored/{name}", keys, schema)
                       for name, (keys, schema) in RELATIONS.items()}
        # Each stream numbers its own batches, so each has a ledger of its own.
        self.ledgers = {group: ledger_table(spark, f"{base}/{group}") for group in (quiz_app.GROUP, page_app.GROUP)}

    def take_over(self, relations: dict[str, DataFrame]) -> None:
        """Store the rows to go on from; readers see them before the first message."""
        for name, rows in relations.items():
            for table in (self.stored[name], self.tables[name]):
                table.write_batch(rows, -1)
        for group, table in self.ledgers.items():
            table.write_batch(relations["offset_manager"].where(F.col("groupid") == group), -1)

    def read(self) -> dict[str, DataFrame]:
        """All current rows; the pages of the conversion steps carry their rates."""
        rows = {name: table.read() for name, table in self.tables.items()}
        pages = rows["page_jump_rate"]
        rows["page_jump_rate"] = update_matched(pages, conversion(pages.select("page_id", "num")).drop("num"), ["page_id"])
        others = rows["offset_manager"].where(~F.col("groupid").isin(list(self.ledgers)))
        rows["offset_manager"] = reduce(DataFrame.unionByName, (t.read() for t in self.ledgers.values()), others)
        return rows

    def _write(self, changes: dict[str, DataFrame], state: DataFrame, group: str, batch_id: int) -> None:
        """Store changed rows and, from the running state, the group's ledger."""
        ledger = state.where("kind = 'offset'").select(
            F.lit(group).alias("groupid"), "topic", "partition", (F.col("max_offset") + 1).alias("untiloffset"))
        writes = [*((self.tables[name], rows) for name, rows in changes.items()), (self.ledgers[group], ledger)]
        with ThreadPoolExecutor(max_workers=len(writes)) as pool:
            list(pool.map(lambda write: write[0].write_batch(write[1], batch_id), writes))
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            for table, _ in writes:
                table.compact()

    def _with_stored(self, new: DataFrame, name: str) -> DataFrame:
        """``new`` with the stored row of its key as the struct ``old``, null for an unknown key."""
        keys, _ = RELATIONS[name]
        stored = self.stored[name].read()
        return new.join(stored.select(*keys, F.struct(*[c for c in stored.columns if c not in keys]).alias("old")), keys, "left")

    def write_answers(self, changed: DataFrame, batch_id: int) -> None:
        """Merge the changed points of the answer stream into the stored ones."""
        changed = changed.persist()
        try:
            points = changed.where("kind = 'point'")
            added = lambda c: F.coalesce(F.col(f"old.{c}"), F.lit(0)) + F.col(c)
            since = F.when(F.col("old").isNull(), F.col("first_time")).otherwise(F.col("old.createtime")).alias("createtime")
            # A stored list may be missing or empty; its ids stand between commas.
            old_ids = F.filter(F.split("old.questionids", ","), lambda q: q != "")
            history = self._with_stored(points, "qz_point_history").select(
                *POINT_KEY, merge_id_sets(old_ids, "questionids").alias("ids"), since, F.col("updated").alias("updatetime"))
            detail = self._with_stored(points.join(history.select(*POINT_KEY, F.size("ids").cast("bigint").alias("qz_count")),
                                                   POINT_KEY), "qz_point_detail") \
                .select(*POINT_KEY, added("qz_sum").alias("qz_sum"), "qz_count", added("qz_istrue").alias("qz_istrue"),
                        since, F.col("updated").alias("updatetime")) \
                .withColumn("correct_rate", ratio("qz_istrue", "qz_sum")) \
                .withColumn("mastery_rate", F.col("qz_count") / F.lit(float(QUESTIONS_PER_POINT)) * F.col("correct_rate"))
            self._write({"qz_point_history": history.withColumn("questionids", id_list_text("ids")).drop("ids"),
                         "qz_point_detail": detail}, changed, quiz_app.GROUP, batch_id)
        finally:
            changed.unpersist()

    def write_pages(self, current: DataFrame, batch_id: int) -> None:
        """Add the page and province counts of the page stream to the stored ones."""
        current = current.persist()
        try:
            total = (F.coalesce(F.col("old.num"), F.lit(0)) + F.col("num")).alias("num")
            side = lambda c: F.when(F.col("old").isNull(), F.col(f"pair.{c}")).otherwise(F.col(f"old.{c}")).alias(c)
            pages = self._with_stored(current.where("kind = 'page'").select("page_id", "pair", "num"), "page_jump_rate")
            provinces = self._with_stored(current.where("kind = 'province'").select("province", "num"), "tmp_city_num_detail")
            self._write({"page_jump_rate": pages.select("page_id", side("last_page_id"), side("next_page_id"), total,
                                                        F.col("old.jump_rate").alias("jump_rate")),
                         "tmp_city_num_detail": provinces.select("province", total)}, current, page_app.GROUP, batch_id)
        finally:
            current.unpersist()


def start_answers(tables: TakenOverTables, source: str, ledger: DataFrame, checkpoint: str,
                  max_files_per_trigger: int | None = FILES_PER_TRIGGER, available_now: bool = False):
    messages = unread(read_topic_stream(tables.spark, source, max_files_per_trigger), ledger, quiz_app.GROUP)
    return start(quiz_app.running_state(quiz_app.keyed_records(messages)), checkpoint,
                 foreach_batch=tables.write_answers, output_mode="update", every="3 seconds", available_now=available_now)


def start_pages(tables: TakenOverTables, source: str, ledger: DataFrame, ranges: DataFrame, checkpoint: str,
                max_files_per_trigger: int | None = FILES_PER_TRIGGER, available_now: bool = False):
    messages = unread(read_topic_stream(tables.spark, source, max_files_per_trigger), ledger, page_app.GROUP)
    return start(page_app.running_state(page_app.keyed_records(messages, ranges)), checkpoint,
                 foreach_batch=tables.write_pages, output_mode="complete", every="3 seconds", available_now=available_now)


def take_over_serving_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The relational serving tables after all messages that their application had not read.

    Messages that cannot be parsed go to the quarantine of their stream.
    """
    base = new_run_dir(spark, "takeover")
    tables, stored = TakenOverTables(spark, base), stored_relations(spark, tables_dir)
    tables.take_over(stored)
    answers, pages, ledger = (*(topic_glob(tables_dir, t) for t in ("quiz_topic", "page_topic")), stored["offset_manager"])
    run_to_end(start_answers(tables, answers, ledger, f"{base}/_answers", available_now=True))
    run_to_end(start_pages(tables, pages, ledger, ip_ranges(spark, tables_dir), f"{base}/_pages", available_now=True))
    run_to_end(quiz_app.start_quiz_rejects(spark, answers, base, f"{base}/_answer_rejects", available_now=True))
    run_to_end(page_app.start_page_rejects(spark, pages, base, f"{base}/_page_rejects", available_now=True))
    return in_one_table(tables.read())
