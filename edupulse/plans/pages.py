"""Page-view messages: parsing, page paths and totals, conversion, provinces by IP,
device counts, the raw archive and replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edupulse import schemas as S
from edupulse.functions.dates import day_key
from edupulse.functions.ip import ip_to_number
from edupulse.functions.text import field_at, percent_text
from edupulse.operators.ranges import locate
from edupulse.session import reliable_checkpoint
from edupulse.sources.files import json_object
from edupulse.sources.landing import read_table
from edupulse.sources.topics import read_topic

PAGE_TOPIC = "page_topic"
# Pages of the conversion funnel, in step order.
CONVERSION_STEPS = (1, 2, 3)
# Broker-time cut between stored page totals and the later batch merged into them.
MERGE_CUTOFF = "2024-03-08 00:00:00"
REPLAY_TOPIC = "page_topic_replay"
PAGE_SCHEMA = ", ".join(f"`{f}` string" for f in S.PAGE_EVENT_FIELDS)


def classify_pages(messages: DataFrame) -> DataFrame:
    """Every message with its 12 text fields and ``valid`` (the value is a JSON object)."""
    obj = json_object(F.col("value"), PAGE_SCHEMA)
    return messages.select(
        "topic", "partition", "offset", "timestamp", "value",
        *[obj.getField(f).alias(f) for f in S.PAGE_EVENT_FIELDS],
        obj.isNotNull().alias("valid"))


def page_records(messages: DataFrame) -> DataFrame:
    """Valid page messages: partition, offset and the 12 text fields, unchanged."""
    return classify_pages(messages).where("valid").select(
        "partition", "offset", *S.PAGE_EVENT_FIELDS)


def page_rejects(messages: DataFrame) -> DataFrame:
    return (classify_pages(messages).where(~F.col("valid"))
            .select("partition", "offset", "timestamp", "value"))


def parse_page_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_records(read_topic(spark, tables_dir, PAGE_TOPIC))


def _page_id(c):
    return F.when(F.col(c).rlike(r"^[0-9]+\z"), F.col(c).try_cast("bigint"))


def page_events(records: DataFrame) -> DataFrame:
    """Valid messages whose three page ids are decimal-digit integers, typed."""
    ids = {c: _page_id(c) for c in ("last_page_id", "page_id", "next_page_id")}
    df = records.withColumns(ids)
    return df.where(F.col("last_page_id").isNotNull() & F.col("page_id").isNotNull()
                    & F.col("next_page_id").isNotNull())


def path_counts(events: DataFrame) -> DataFrame:
    return (events.groupBy("last_page_id", "page_id", "next_page_id")
            .agg(F.count(F.lit(1)).alias("events")))


def page_path_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return path_counts(page_events(parse_page_events(spark, tables_dir)))


def page_state(events: DataFrame) -> DataFrame:
    """Events per page with the smallest neighbour pair: the streaming state per page."""
    return (events.groupBy("page_id")
            .agg(F.count(F.lit(1)).alias("num"),
                 F.min(F.struct("last_page_id", "next_page_id")).alias("pair"))
            .select("page_id", F.col("pair.last_page_id").alias("last_page_id"),
                    F.col("pair.next_page_id").alias("next_page_id"), "num"))


def page_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_state(page_events(parse_page_events(spark, tables_dir)))


def conversion(totals: DataFrame, steps=CONVERSION_STEPS) -> DataFrame:
    """Step-to-step rate of the funnel pages as whole-number percent text.

    The first step is 100%; each later step is its count over the previous step's
    count (0% when that step has no events).  A ratio of event counts, so it can pass
    100%.  ``totals`` has one row per page, so this reads a handful of rows.
    """
    spark = totals.sparkSession
    step_table = spark.createDataFrame(
        [(int(p), int(steps[i - 1]) if i else None) for i, p in enumerate(steps)],
        "page_id bigint, prev_page bigint")
    prev = totals.select(F.col("page_id").alias("prev_page"), F.col("num").alias("prev_num"))
    joined = (totals.where(F.col("num") > 0).join(F.broadcast(step_table), "page_id")
              .join(prev, "prev_page", "left"))
    rate = F.when(F.col("prev_page").isNull(), F.lit("100%")).otherwise(
        percent_text(F.col("num"), F.col("prev_num")))
    return joined.select("page_id", "num", rate.alias("jump_rate"))


def page_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    # One row per page, read twice: as a step and as the step before.
    return conversion(reliable_checkpoint(page_totals(spark, tables_dir).select("page_id", "num")))


def ip_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ip_ranges").select("ip_start", "ip_end", "region")


def with_province(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Adds ``province``: the third ``|`` part of the region of the range holding the IP."""
    located = locate(records, ip_to_number("ip"), ranges, ["region"])
    return located.withColumn("province", field_at("region", "|", 2)).drop("region")


def locate_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    located = with_province(parse_page_events(spark, tables_dir), ip_ranges(spark, tables_dir))
    return located.select("partition", "offset", "ip", "province")


def count_provinces(located: DataFrame) -> DataFrame:
    return (located.where(F.col("province").isNotNull()).groupBy("province")
            .agg(F.count(F.lit(1)).alias("num")))


def province_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_provinces(with_province(parse_page_events(spark, tables_dir),
                                         ip_ranges(spark, tables_dir)))


def top_k(df: DataFrame, k: int, order: list, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in a total order, numbered from 1.

    ``limit`` after ``orderBy`` plans as a per-partition top-k followed by one merge of
    at most ``k`` rows per partition, never a full sort of the input.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_provinces_of(totals: DataFrame, k: int = 3) -> DataFrame:
    return top_k(totals, k, [F.col("num").desc(), F.col("province").asc()]).select(
        "rank", "province", "num")


def top_provinces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_provinces_of(province_totals(spark, tables_dir))


def merge_totals(before: DataFrame, delta: DataFrame, key: str = "page_id") -> DataFrame:
    """Stored counts plus a later batch's counts; a side missing a key counts 0."""
    joined = before.select(key, F.col("num").alias("num_before")).join(
        delta.select(key, F.col("num").alias("num_delta")), key, "full")
    b = F.coalesce(F.col("num_before"), F.lit(0).cast("bigint"))
    d = F.coalesce(F.col("num_delta"), F.lit(0).cast("bigint"))
    return joined.select(key, b.alias("num_before"), d.alias("num_delta"), (b + d).alias("num"))


def merge_page_totals(spark: SparkSession, tables_dir: str, cutoff: str = MERGE_CUTOFF) -> DataFrame:
    records = classify_pages(read_topic(spark, tables_dir, PAGE_TOPIC)).where("valid")
    events = page_events(records)
    early = F.col("timestamp") < F.lit(cutoff).cast("timestamp")
    counts = reliable_checkpoint(
        events.groupBy("page_id", early.alias("early")).agg(F.count(F.lit(1)).alias("num")))
    return merge_totals(counts.where("early"), counts.where("not early"))


def top_page_paths(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    order = [F.col("events").desc(), F.col("last_page_id").asc(), F.col("page_id").asc(),
             F.col("next_page_id").asc()]
    return top_k(page_path_counts(spark, tables_dir), k, order).select(
        "rank", "last_page_id", "page_id", "next_page_id", "events")


def approx_distinct_devices(records: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct device estimate per page from mergeable HLL sketches.

    Each task builds one sketch per page and only sketches are shuffled, so the cost
    grows with pages, not with devices.  With ``lg_config_k = 14`` the relative standard
    error is under 1%, and small cardinalities stay in the sketch's exact list mode.
    """
    return (records.where(F.col("page_id").isNotNull() & F.col("device_id").isNotNull())
            .groupBy("page_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("device_id", lg_config_k))
                 .cast("double").alias("devices")))


def approx_distinct_devices_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_devices(parse_page_events(spark, tables_dir))


def archive_rows(messages: DataFrame) -> DataFrame:
    """Rows of the raw archive: topic, broker day (UTC ``yyyyMMdd``) and the value as is."""
    return messages.select("topic", day_key("timestamp").alias("dt"), "value")


def to_messages(lines: DataFrame, topic: str, column: str = "value") -> DataFrame:
    """Keyless messages for a topic, one per line."""
    return lines.select(F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("key"),
                        F.col(column).alias("value"))


def publish_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages that replaying the archived page lines writes to the replay topic."""
    return to_messages(archive_rows(read_topic(spark, tables_dir, PAGE_TOPIC)), REPLAY_TOPIC)


# Reference SQL (DuckDB dialect) stating what each query returns, used by the tests.

_PAGE_FIELDS_SQL = ",\n  ".join(f"json_extract_string(j, '$.\"{f}\"') AS {f}"
                                 for f in S.PAGE_EVENT_FIELDS)

PAGE_RECORDS_SQL = f"""
WITH msg AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM page_topic),
j AS (SELECT "partition", "offset", timestamp, try_cast(value AS JSON) AS j FROM msg)
SELECT "partition", "offset", {_PAGE_FIELDS_SQL}
FROM j WHERE json_type(j) = 'OBJECT'
"""

PAGE_EVENTS_SQL = f"""
SELECT * REPLACE (last_page_id::BIGINT AS last_page_id, page_id::BIGINT AS page_id,
                  next_page_id::BIGINT AS next_page_id)
FROM ({PAGE_RECORDS_SQL})
WHERE regexp_full_match(last_page_id, '[0-9]+') AND regexp_full_match(page_id, '[0-9]+')
  AND regexp_full_match(next_page_id, '[0-9]+')
"""

PAGE_PATH_COUNTS_SQL = f"""
SELECT last_page_id, page_id, next_page_id, count(*) AS events FROM ({PAGE_EVENTS_SQL}) GROUP BY ALL
"""

PAGE_TOTALS_SQL = f"""
SELECT page_id, arg_min(last_page_id, (last_page_id, next_page_id)) AS last_page_id,
  arg_min(next_page_id, (last_page_id, next_page_id)) AS next_page_id, count(*) AS num
FROM ({PAGE_EVENTS_SQL}) GROUP BY ALL
"""

PAGE_CONVERSION_SQL = f"""
WITH t AS ({PAGE_TOTALS_SQL})
SELECT s.page_id, s.num,
  CASE WHEN s.page_id = 1 THEN '100%'
       WHEN p.num IS NULL OR p.num = 0 THEN '0%'
       ELSE format('{{:,}}', round_even(s.num::DOUBLE / p.num * 100, 0)::BIGINT) || '%' END AS jump_rate
FROM t s LEFT JOIN t p ON p.page_id = s.page_id - 1
WHERE s.page_id IN (1, 2, 3) AND s.num > 0
"""

LOCATE_IP_SQL = f"""
WITH r AS ({PAGE_RECORDS_SQL}),
n AS (SELECT "partition", "offset", ip,
        CASE WHEN regexp_full_match(ip, '([0-9]{{1,3}})\\.([0-9]{{1,3}})\\.([0-9]{{1,3}})\\.([0-9]{{1,3}})')
             AND list_bool_and(list_transform(string_split(ip, '.'), lambda x: x::INT <= 255))
        THEN (string_split(ip, '.')[1]::BIGINT * 16777216 + string_split(ip, '.')[2]::BIGINT * 65536
              + string_split(ip, '.')[3]::BIGINT * 256 + string_split(ip, '.')[4]::BIGINT) END AS num
      FROM r)
SELECT n."partition", n."offset", n.ip, split_part(g.region, '|', 3) AS province
FROM n LEFT JOIN ip_ranges g ON n.num BETWEEN g.ip_start AND g.ip_end
"""

PROVINCE_TOTALS_SQL = f"""
SELECT province, count(*) AS num FROM ({LOCATE_IP_SQL}) WHERE province IS NOT NULL GROUP BY ALL
"""

TOP_PROVINCES_SQL = f"""
SELECT (row_number() OVER (ORDER BY num DESC, province ASC))::INT AS rank, province, num
FROM ({PROVINCE_TOTALS_SQL}) QUALIFY rank <= 3
"""

MERGE_PAGE_TOTALS_SQL = f"""
WITH msg AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM page_topic),
e AS (SELECT m.timestamp, p.page_id FROM msg m JOIN ({PAGE_EVENTS_SQL}) p
      ON m."partition" = p."partition" AND m."offset" = p."offset"),
b AS (SELECT page_id, count(*) AS n FROM e WHERE timestamp < TIMESTAMPTZ '{MERGE_CUTOFF}+00' GROUP BY ALL),
d AS (SELECT page_id, count(*) AS n FROM e WHERE timestamp >= TIMESTAMPTZ '{MERGE_CUTOFF}+00' GROUP BY ALL)
SELECT coalesce(b.page_id, d.page_id) AS page_id, coalesce(b.n, 0) AS num_before,
  coalesce(d.n, 0) AS num_delta, coalesce(b.n, 0) + coalesce(d.n, 0) AS num
FROM b FULL JOIN d ON b.page_id = d.page_id
"""

TOP_PAGE_PATHS_SQL = f"""
SELECT (row_number() OVER (ORDER BY events DESC, last_page_id, page_id, next_page_id))::INT AS rank,
  last_page_id, page_id, next_page_id, events
FROM ({PAGE_PATH_COUNTS_SQL}) QUALIFY rank <= 10
"""

ARCHIVE_RAW_LOGS_SQL = """
SELECT topic, strftime(timestamp AT TIME ZONE 'UTC', '%Y%m%d') AS dt, value
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM page_topic)
"""

PUBLISH_LINES_SQL = f"""
SELECT '{REPLAY_TOPIC}' AS topic, NULL::VARCHAR AS key, value FROM ({ARCHIVE_RAW_LOGS_SQL})
"""
