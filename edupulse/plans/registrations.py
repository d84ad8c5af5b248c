"""Registration messages: parsing with rejects, all-time and windowed counts per platform."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupulse.functions.dates import utc_timestamp
from edupulse.plans.answers import split_fields
from edupulse.sources.topics import read_topic

REGISTER_TOPIC = "register_topic"
REGISTER_FIELDS = 3
# Platform names by app id; any other app id is rejected.
PLATFORMS = {"1": "PC", "2": "APP", "3": "Other"}
# Windows start every SLIDE seconds and last PANES times as long.
SLIDE = 6
PANES = 10


def _platform(appid):
    name = F.lit(None).cast("string")
    for code, label in reversed(list(PLATFORMS.items())):
        name = F.when(appid == code, F.lit(label)).otherwise(name)
    return name


def classify_registrations(messages: DataFrame) -> DataFrame:
    """Every message with its parsed fields, platform and ``valid``."""
    parts = split_fields(F.col("value"), REGISTER_FIELDS)
    df = messages.select(
        "topic", "partition", "offset", "value", "timestamp",
        F.get(parts, 0).alias("uid"), F.get(parts, 1).alias("appid"),
        utc_timestamp(F.get(parts, 2)).alias("createtime"))
    df = df.withColumn("platform", _platform(F.col("appid")))
    return df.withColumn("valid", F.col("platform").isNotNull())


def registration_records(messages: DataFrame) -> DataFrame:
    """Valid registrations: uid, appid, platform and createtime."""
    return (classify_registrations(messages).where("valid")
            .select("partition", "offset", "uid", "appid", "platform", "createtime"))


def registration_rejects(messages: DataFrame) -> DataFrame:
    return (classify_registrations(messages).where(~F.col("valid"))
            .select("partition", "offset", "timestamp", "value"))


def parse_register_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message.  Valid rows carry the parsed fields and a null ``rejected``;
    rejected rows carry the raw value, ``rejected`` true and whatever fields did parse."""
    df = classify_registrations(read_topic(spark, tables_dir, REGISTER_TOPIC))
    bad = ~F.col("valid")
    return df.select(
        "partition", "offset",
        F.when(bad, F.col("value")).alias("value"),
        "uid", "appid", "platform", "createtime",
        F.when(bad, F.lit(True)).alias("rejected"))


def registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registration_records(read_topic(spark, tables_dir, REGISTER_TOPIC))


def count_by_platform(rows: DataFrame) -> DataFrame:
    """All-time registrations per platform; a user registering twice counts twice."""
    return rows.groupBy("platform").agg(F.count(F.lit(1)).alias("registrations"))


def registration_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_by_platform(registrations(spark, tables_dir))


def count_by_pane(rows: DataFrame) -> DataFrame:
    """Registrations per platform and pane; panes are SLIDE seconds long and start at whole
    multiples of that since the epoch."""
    return (rows.where(F.col("createtime").isNotNull())
            .groupBy(F.window("createtime", f"{SLIDE} seconds").alias("w"), "platform")
            .agg(F.count(F.lit(1)).alias("registrations"))
            .select(F.col("w.start").alias("pane"), "platform", "registrations"))


def windows_of_panes(panes: DataFrame) -> DataFrame:
    """Sliding event-time windows as sums of their panes; windows without messages have no row.

    Panes are few however many messages they count, so each is repeated for its windows.
    """
    starts = F.transform(F.sequence(F.lit(0), F.lit(PANES - 1)), lambda k: F.timestamp_micros(
        F.unix_micros("pane") - k.cast("bigint") * SLIDE * 1_000_000))
    return (panes.select(F.explode(starts).alias("window_start"), "platform", "registrations")
            .groupBy("window_start", "platform").agg(F.sum("registrations").alias("registrations"))
            .select("window_start", (F.col("window_start") + F.expr(f"INTERVAL {SLIDE * PANES} SECONDS")).alias("window_end"),
                    "platform", "registrations"))


def count_by_window(rows: DataFrame) -> DataFrame:
    return windows_of_panes(count_by_pane(rows))


def registration_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_by_window(registrations(spark, tables_dir))


def daily_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations and distinct registering uids per UTC day and platform."""
    return (registrations(spark, tables_dir).where(F.col("createtime").isNotNull())
            .groupBy(F.to_date("createtime").alias("day"), "platform")
            .agg(F.count(F.lit(1)).alias("registrations"),
                 F.count_distinct("uid").alias("distinct_users")))


# Reference SQL (DuckDB dialect) stating what each query returns, used by the tests.

REGISTER_PARSED_SQL = r"""
WITH msg AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM register_topic
), f AS (
  SELECT "partition", "offset", value,
    string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS p FROM msg
), t AS (
  SELECT "partition", "offset", value,
    CASE WHEN len(p) = 3 THEN p[1] END AS uid, CASE WHEN len(p) = 3 THEN p[2] END AS appid,
    CASE WHEN len(p) = 3 THEN try_strptime(p[3], '%Y-%m-%d %H:%M:%S')::TIMESTAMP END AS createtime
  FROM f
)
SELECT "partition", "offset", value, uid, appid,
  CASE appid WHEN '1' THEN 'PC' WHEN '2' THEN 'APP' WHEN '3' THEN 'Other' END AS platform,
  createtime
FROM t
"""

PARSE_REGISTER_RECORDS_SQL = f"""
SELECT "partition", "offset", CASE WHEN platform IS NULL THEN value END AS value, uid, appid,
  platform, createtime, CASE WHEN platform IS NULL THEN TRUE END AS rejected
FROM ({REGISTER_PARSED_SQL})
"""

REGISTRATION_TOTALS_SQL = f"""
SELECT platform, count(*) AS registrations FROM ({REGISTER_PARSED_SQL})
WHERE platform IS NOT NULL GROUP BY ALL
"""

REGISTRATION_WINDOWS_SQL = f"""
WITH v AS (SELECT platform, createtime FROM ({REGISTER_PARSED_SQL})
           WHERE platform IS NOT NULL AND createtime IS NOT NULL),
w AS (SELECT platform, to_timestamp((floor(epoch(createtime) / 6) * 6 - 6 * k)::DOUBLE)::TIMESTAMP AS window_start
      FROM v, range(0, 10) r(k))
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, platform,
  count(*) AS registrations
FROM w GROUP BY ALL
"""

DAILY_REGISTRATIONS_SQL = f"""
SELECT createtime::DATE AS day, platform, count(*) AS registrations,
  count(DISTINCT uid) AS distinct_users
FROM ({REGISTER_PARSED_SQL}) WHERE platform IS NOT NULL AND createtime IS NOT NULL GROUP BY ALL
"""

REPLAY_TOPIC = "register_topic_replay"


def publish_register_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyless messages that replaying every registration line writes, malformed
    lines included."""
    from edupulse.plans.pages import to_messages
    return to_messages(read_topic(spark, tables_dir, REGISTER_TOPIC), REPLAY_TOPIC)


PUBLISH_REGISTER_LINES_SQL = f"""
SELECT '{REPLAY_TOPIC}' AS topic, NULL::VARCHAR AS key, value
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM register_topic)
"""
