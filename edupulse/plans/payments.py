"""Payments: typed amounts, daily totals, the VIP level join, daily history deltas,
the cumulative payment history and the reports built on them."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupulse import schemas as S
from edupulse.functions.dates import day_to_date, open_end
from edupulse.functions.typing import money_amount
from edupulse.operators.history import preview_changes, rebuild_history
from edupulse.operators.joins import join_null_safe
from edupulse.operators.ranges import size_checked_broadcast
from edupulse.plans.loads import (MEMBER_DETAIL_SQL, PAYMENT_DETAIL_SQL, VIP_LEVEL_LOOKUP_SQL,
                                  lookup, records)
from edupulse.session import reliable_checkpoint
from edupulse.sinks.erased import without_erased
from edupulse.sinks.history_store import PaymentHistoryStore
from edupulse.sinks.tables import VersionedTable

def _zero():
    return F.lit(0).cast("decimal(20,4)")

# Lookups (VIP levels, ads, member sites) are broadcast up to this many rows.
MAX_LOOKUP_ROWS = 1_000_000
# Day whose changes the history preview shows, and the day of the payer reports.
PREVIEW_DAY = "20240308"
REPORT_DAY = "20240307"


def payments(spark: SparkSession, tables_dir: str, detail_dir: str | None = None) -> DataFrame:
    """Accepted payment rows with the typed amount as ``amount`` (null when invalid)."""
    return records(spark, tables_dir, S.PAYMENT, detail_dir).withColumn("amount", money_amount("paymoney"))


def payment_totals(spark: SparkSession, tables_dir: str, detail_dir: str | None = None) -> DataFrame:
    """Sum of typed amounts per member, paying site, VIP id, day and dn."""
    return (payments(spark, tables_dir, detail_dir)
            .groupBy("uid", "siteid", "vip_id", "dt", "dn")
            .agg(F.sum("amount").cast("decimal(20,4)").alias("paymoney")))


def vip_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup(spark, tables_dir, S.VIP_LEVEL)


def payments_with_vip_level(spark: SparkSession, tables_dir: str, detail_dir: str | None = None) -> DataFrame:
    """Payments whose ``(vip_id, dn)`` names a known VIP level, with that level's name.

    The VIP lookup has one row per level and site and does not grow with traffic, while
    its few keys would be very hot in a shuffled join; it is broadcast after a count
    confirms its size.
    """
    levels = size_checked_broadcast(
        vip_levels(spark, tables_dir).select("vip_id", "dn", "vip_level"), MAX_LOOKUP_ROWS)
    return (payments(spark, tables_dir, detail_dir).join(levels, ["vip_id", "dn"], "inner")
            .select("uid", F.col("amount").alias("paymoney"), "siteid", "vip_id", "vip_level",
                    "dt", "dn"))


def daily_payment_delta(spark: SparkSession, tables_dir: str, detail_dir: str | None = None) -> DataFrame:
    """One history delta per member, site and day: amount paid and highest level name."""
    return (payments_with_vip_level(spark, tables_dir, detail_dir)
            .groupBy("uid", "dn", "dt")
            .agg(F.coalesce(F.sum("paymoney"), _zero()).cast("decimal(20,4)").alias("paymoney"),
                 F.max("vip_level").alias("vip_level"))
            .select("uid", "dn", "dt", "paymoney", "vip_level",
                    day_to_date("dt").alias("start_time"), open_end().alias("end_time")))


def daily_payment_delta_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount paid per member, VIP level name, site and day."""
    return (payments_with_vip_level(spark, tables_dir)
            .groupBy("uid", "vip_level", "dn", "dt")
            .agg(F.coalesce(F.sum("paymoney"), _zero()).cast("decimal(20,4)").alias("paymoney")))


def rebuild_payment_history(spark: SparkSession, tables_dir: str, detail_dir: str | None = None) -> DataFrame:
    """The whole cumulative history from all payment days at once."""
    return rebuild_history(daily_payment_delta(spark, tables_dir, detail_dir))


def replace_payment_history(spark: SparkSession, tables_dir: str, warehouse: str,
                            detail_dir: str | None = None) -> DataFrame:
    """Rebuild the history and make it the current version of ``dws_member_zipper``."""
    table = VersionedTable(spark, f"{warehouse}/dws_member_zipper")
    table.replace(without_erased(rebuild_payment_history(spark, tables_dir, detail_dir), warehouse))
    return table.read()


def advance_payment_history(spark: SparkSession, tables_dir: str,
                            warehouse: str | None = None) -> DataFrame:
    """Apply every payment day in order to an empty history, one daily run per day.

    Each run reads only the open rows and writes the rows it closes plus the new open
    rows (see :class:`edupulse.sinks.history_store.PaymentHistoryStore`).  The day list
    is the distinct ``dt`` values of the deltas: bounded by the calendar, not the data.
    """
    if warehouse is None:
        from edupulse.session import new_run_dir
        warehouse = new_run_dir(spark, "payment-history")
    store = PaymentHistoryStore(spark, f"{warehouse}/dws_member_zipper")
    # The deltas are computed once and stored by day; each daily run then reads only
    # its own partition instead of re-parsing the payment log.
    staged = f"{warehouse}/daily_payment_delta"
    computed = daily_payment_delta(spark, tables_dir).where(F.col("start_time").isNotNull())
    without_erased(computed, warehouse).write.mode("overwrite").partitionBy("dt").parquet(staged)
    deltas = spark.read.schema(computed.schema).parquet(staged)
    days = sorted(r["dt"] for r in deltas.select("dt").distinct().collect())
    for day in days:
        store.apply_day(deltas.where(F.col("dt") == day), day)
    return store.read()


def preview_history_changes(spark: SparkSession, tables_dir: str,
                            day: str = PREVIEW_DAY) -> DataFrame:
    """Rows of the history before ``day`` plus the rows that the day opens, marked."""
    # The deltas are read several times; the checkpoint parses the payments once.
    deltas = reliable_checkpoint(daily_payment_delta(spark, tables_dir).where(F.col("dt") <= day))
    before = rebuild_history(deltas.where(F.col("dt") < day))
    date = _dt.datetime.strptime(day, "%Y%m%d").date()
    return preview_changes(before, deltas.where(F.col("dt") == day), date)


def members_without_payment(spark: SparkSession, tables_dir: str,
                            day: str = REPORT_DAY) -> DataFrame:
    """Members registered by ``day`` (per site) with no payment row on that day."""
    members = (records(spark, tables_dir, S.MEMBER).where(F.col("dt") <= day)
               .select("uid", "dn").distinct())
    payers = (records(spark, tables_dir, S.PAYMENT).where(F.col("dt") == day)
              .select("uid", "dn"))
    return join_null_safe(members, payers, ["uid", "dn"], "left_anti")


def paid_before_and_on(spark: SparkSession, tables_dir: str, day: str) -> DataFrame:
    """Per member and site paying on ``day``: that day's total, and the total of earlier days
    (null for a first payment)."""
    def total(when):
        return F.sum(F.when(when, F.col("paymoney"))).cast("decimal(20,4)")

    return (daily_payment_delta(spark, tables_dir).where(F.col("dt") <= day).groupBy("uid", "dn")
            .agg(total(F.col("dt") < day).alias("paid_before"), total(F.col("dt") == day).alias("paid_today"))
            .where("paid_today is not null"))


def first_time_payers(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """Members whose first known-level payment on a site falls on ``day``."""
    return (paid_before_and_on(spark, tables_dir, day).where("paid_before is null")
            .select("uid", "dn", F.col("paid_today").alias("paymoney")))


def returning_payers(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """Members paying on ``day`` who paid before on the same site, with both totals."""
    return paid_before_and_on(spark, tables_dir, day).where("paid_before is not null").select(
        "uid", "dn", "paid_before", "paid_today",
        (F.col("paid_before") + F.col("paid_today")).cast("decimal(20,4)").alias("total"))


def member_lifetime_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time payment count, valid total and first and last payment day per member and site."""
    return (payments(spark, tables_dir).groupBy("uid", "dn")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.count("amount").alias("valid_payments"),
                 F.coalesce(F.sum("amount"), _zero()).cast("decimal(20,4)").alias("total"),
                 F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt")))


def site_vip_revenue_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, payment count and paying members per day, site and VIP level name."""
    return (payments_with_vip_level(spark, tables_dir).groupBy("dt", "dn", "vip_level")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.coalesce(F.sum("paymoney"), _zero()).cast("decimal(20,4)").alias("revenue"),
                 F.count_distinct("uid").alias("payers")))


# Reference SQL (DuckDB dialect) stating what each query returns, used by the tests.

PAYMENTS_SQL = f"""
SELECT *, CASE WHEN regexp_full_match(trim(paymoney), '-?[0-9]{{1,6}}(\\.[0-9]+)?')
          THEN round(try_cast(trim(paymoney) AS DECIMAL(38,18)), 4)::DECIMAL(10,4) END AS amount
FROM ({PAYMENT_DETAIL_SQL})
"""

PAYMENT_TOTALS_SQL = f"""
SELECT uid, siteid, vip_id, dt, dn, sum(amount)::DECIMAL(20,4) AS paymoney
FROM ({PAYMENTS_SQL}) GROUP BY ALL
"""

PAYMENTS_WITH_VIP_LEVEL_SQL = f"""
SELECT p.uid, p.amount AS paymoney, p.siteid, p.vip_id, v.vip_level, p.dt, p.dn
FROM ({PAYMENTS_SQL}) p JOIN ({VIP_LEVEL_LOOKUP_SQL}) v ON p.vip_id = v.vip_id AND p.dn = v.dn
"""

DAILY_PAYMENT_DELTA_SQL = f"""
SELECT uid, dn, dt, coalesce(sum(paymoney), 0)::DECIMAL(20,4) AS paymoney,
       max(vip_level) AS vip_level, try_strptime(dt, '%Y%m%d')::DATE AS start_time,
       DATE '9999-12-31' AS end_time
FROM ({PAYMENTS_WITH_VIP_LEVEL_SQL}) GROUP BY uid, dn, dt
"""

DAILY_PAYMENT_DELTA_BY_LEVEL_SQL = f"""
SELECT uid, vip_level, dn, dt, coalesce(sum(paymoney), 0)::DECIMAL(20,4) AS paymoney
FROM ({PAYMENTS_WITH_VIP_LEVEL_SQL}) GROUP BY ALL
"""


def _history_sql(where: str) -> str:
    return f"""
SELECT uid, dn,
  sum(paymoney) OVER (PARTITION BY uid, dn ORDER BY start_time
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(20,4) AS paymoney,
  vip_level, start_time,
  coalesce(lead(start_time) OVER (PARTITION BY uid, dn ORDER BY start_time),
           DATE '9999-12-31') AS end_time
FROM ({DAILY_PAYMENT_DELTA_SQL}) WHERE {where}
"""


REBUILD_PAYMENT_HISTORY_SQL = _history_sql("TRUE")
ADVANCE_PAYMENT_HISTORY_SQL = _history_sql("start_time IS NOT NULL")

PREVIEW_HISTORY_CHANGES_SQL = f"""
WITH old AS ({_history_sql(f"dt < '{PREVIEW_DAY}'")}),
d AS (SELECT * FROM ({DAILY_PAYMENT_DELTA_SQL}) WHERE dt = '{PREVIEW_DAY}'),
marked AS (
  SELECT o.*, EXISTS (SELECT 1 FROM d WHERE d.uid IS NOT DISTINCT FROM o.uid
                      AND d.dn IS NOT DISTINCT FROM o.dn) AND o.end_time = DATE '9999-12-31' AS hit
  FROM old o)
SELECT uid, dn, paymoney, vip_level, start_time,
       CASE WHEN hit THEN DATE '{PREVIEW_DAY[:4]}-{PREVIEW_DAY[4:6]}-{PREVIEW_DAY[6:]}' ELSE end_time END,
       CASE WHEN hit THEN 'closed' ELSE 'untouched' END
FROM marked
UNION ALL
SELECT d.uid, d.dn, (coalesce(o.paymoney, 0) + d.paymoney)::DECIMAL(20,4), d.vip_level,
       DATE '{PREVIEW_DAY[:4]}-{PREVIEW_DAY[4:6]}-{PREVIEW_DAY[6:]}', DATE '9999-12-31', 'new'
FROM d LEFT JOIN (SELECT * FROM old WHERE end_time = DATE '9999-12-31') o
  ON d.uid IS NOT DISTINCT FROM o.uid AND d.dn IS NOT DISTINCT FROM o.dn
"""

MEMBERS_WITHOUT_PAYMENT_SQL = f"""
SELECT DISTINCT uid, dn FROM ({MEMBER_DETAIL_SQL}) m WHERE dt <= '{REPORT_DAY}'
AND NOT EXISTS (SELECT 1 FROM ({PAYMENT_DETAIL_SQL}) p WHERE p.dt = '{REPORT_DAY}'
                AND p.uid IS NOT DISTINCT FROM m.uid AND p.dn IS NOT DISTINCT FROM m.dn)
"""

FIRST_TIME_PAYERS_SQL = f"""
WITH d AS ({DAILY_PAYMENT_DELTA_SQL})
SELECT uid, dn, paymoney FROM d t WHERE dt = '{REPORT_DAY}'
AND NOT EXISTS (SELECT 1 FROM d e WHERE e.dt < '{REPORT_DAY}'
                AND e.uid IS NOT DISTINCT FROM t.uid AND e.dn IS NOT DISTINCT FROM t.dn)
"""

RETURNING_PAYERS_SQL = f"""
WITH d AS ({DAILY_PAYMENT_DELTA_SQL}),
e AS (SELECT uid, dn, sum(paymoney)::DECIMAL(20,4) AS paid_before FROM d
      WHERE dt < '{REPORT_DAY}' GROUP BY ALL)
SELECT t.uid, t.dn, e.paid_before, t.paymoney AS paid_today,
       (e.paid_before + t.paymoney)::DECIMAL(20,4) AS total
FROM d t JOIN e ON t.uid IS NOT DISTINCT FROM e.uid AND t.dn IS NOT DISTINCT FROM e.dn
WHERE t.dt = '{REPORT_DAY}'
"""

MEMBER_LIFETIME_PAYMENTS_SQL = f"""
SELECT uid, dn, count(*) AS payments, count(amount) AS valid_payments,
       coalesce(sum(amount), 0)::DECIMAL(20,4) AS total, min(dt) AS first_dt, max(dt) AS last_dt
FROM ({PAYMENTS_SQL}) GROUP BY ALL
"""

SITE_VIP_REVENUE_BY_DAY_SQL = f"""
SELECT dt, dn, vip_level, count(*) AS payments,
       coalesce(sum(paymoney), 0)::DECIMAL(20,4) AS revenue, count(DISTINCT uid) AS payers
FROM ({PAYMENTS_WITH_VIP_LEVEL_SQL}) GROUP BY ALL
"""
