"""Reports across sources: unusable messages, retention of new users, questions to practise
again or to check, references that the catalog does not resolve, the return of
advertisements, daily figures per site, and visits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edupulse import schemas as S
from edupulse.functions.typing import ratio, strict_signed_bigint
from edupulse.plans.answers import parse_quiz_records
from edupulse.plans.loads import AD_LOOKUP_SQL, MEMBER_DETAIL_SQL, QUIZ_DETAIL_SQL, lookup, records
from edupulse.plans.members import first_registrations
from edupulse.plans.pages import CONVERSION_STEPS, PAGE_RECORDS_SQL, PAGE_TOPIC, classify_pages
from edupulse.plans.payments import (MEMBER_LIFETIME_PAYMENTS_SQL, PAYMENTS_SQL, member_lifetime_payments,
                                     payments)
from edupulse.plans.quiz_dims import (build_chapter_dim, build_course_dim, build_major_dim,
                                      build_paper_dim, build_question_dim)
from edupulse.plans.registrations import registrations
from edupulse.plans.topic_jobs import PARSERS
from edupulse.sources.topics import read_topic


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that the answer, registration and page streams cannot use, as received."""
    return reduce(DataFrame.unionByName, (
        classify(read_topic(spark, tables_dir, source)).where(~F.col("valid"))
        .select(F.lit(source).alias("source"), "topic", "partition", "offset", "timestamp", "value")
        for source, (classify, _) in PARSERS.items()))


def registration_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the users first registered on a day who answer questions that day or later.

    Users and their active days are distinct before the join, so a busy learner adds one row a day.
    """
    cohorts = (registrations(spark, tables_dir)
               .select(strict_signed_bigint("uid").alias("userid"), F.to_date("createtime").alias("day"))
               .where("userid is not null and day is not null")
               .groupBy("userid").agg(F.min("day").alias("cohort_day")))
    active = (parse_quiz_records(spark, tables_dir).where("createtime is not null")
              .select("userid", F.to_date("createtime").alias("day")).distinct())
    sizes = cohorts.groupBy("cohort_day").agg(F.count(F.lit(1)).alias("registered"))
    return (active.join(cohorts, "userid").where("day >= cohort_day")
            .groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_after"))
            .agg(F.count(F.lit(1)).alias("active"))
            .join(sizes, "cohort_day")
            .select("cohort_day", "days_after", "registered", "active",
                    (F.col("active") / F.col("registered")).alias("retention")))


def wrong_question_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions that a learner's latest answer got wrong, with text, right answer and analysis.

    Of several answers at the latest time, one wrong answer is enough.
    """
    wrong = ~F.col("istrue").eqNullSafe("1")
    asked = (records(spark, tables_dir, S.QZ_MEMBER_PAPER_QUESTION)
             .where("questionid is not null and dn is not null")
             .groupBy("userid", "dn", "questionid")
             .agg(F.count(F.lit(1)).alias("answers"), F.count_if(wrong).alias("wrong"),
                  F.max(F.struct("lasttime", wrong.alias("wrong"))).alias("latest"))
             .where("latest.wrong"))
    questions = (build_question_dim(spark, tables_dir)
                 .select("questionid", "dn", "content", "answer", "analysis").distinct())
    return (asked.join(questions, ["questionid", "dn"], "left")
            .select("userid", "dn", "questionid", "answers", "wrong",
                    F.col("latest.lasttime").alias("last_time"), "content", "answer", "analysis"))


def missing_references(rows: DataFrame, target: str, catalogs: dict[str, DataFrame]) -> DataFrame:
    """Per field and site: all rows of ``rows`` and those whose id its catalog lacks.

    ``catalogs`` maps each field to the ids (``id``, ``dn``) that exist.  The rows are read
    once for all fields and counted per id before they meet the catalogs.
    """
    links = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("id")) for f in catalogs]))
    counted = (rows.select("dn", links.alias("link")).groupBy("link.field", "link.id", "dn")
               .agg(F.count(F.lit(1)).alias("n")))
    known = reduce(DataFrame.unionByName, (
        ids.select(F.lit(field).alias("field"), "id", "dn").distinct() for field, ids in catalogs.items()))
    return (counted.join(known.withColumn("known", F.lit(True)), ["field", "id", "dn"], "left")
            .groupBy(F.lit(target).alias("target"), "field", "dn")
            .agg(F.sum("n").alias("rows"),
                 F.sum(F.when(F.col("known").isNull(), F.col("n")).otherwise(0)).alias("missing")))


def audit_missing_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail rows whose catalog entry is missing, which joins would drop or leave blank."""
    def ids(catalog: DataFrame, name: str) -> DataFrame:
        return catalog.select(F.col(name).alias("id"), "dn")

    links = {
        S.QZ_MEMBER_PAPER_QUESTION: {
            "chapterid": ids(build_chapter_dim(spark, tables_dir), "chapterid"),
            "sitecourseid": ids(build_course_dim(spark, tables_dir), "sitecourseid"),
            "majorid": ids(build_major_dim(spark, tables_dir), "majorid"),
            "paperviewid": ids(build_paper_dim(spark, tables_dir), "paperviewid"),
            "questionid": ids(build_question_dim(spark, tables_dir), "questionid")},
        S.MEMBER: {"ad_id": ids(lookup(spark, tables_dir, S.AD), "adid")},
        S.REGTYPE: {"websiteid": ids(lookup(spark, tables_dir, S.WEBSITE), "siteid")},
        S.PAYMENT: {"vip_id": ids(lookup(spark, tables_dir, S.VIP_LEVEL), "vip_id")},
    }
    return reduce(DataFrame.unionByName, (
        missing_references(records(spark, tables_dir, spec), spec.table, catalogs)
        for spec, catalogs in links.items()))


def ad_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members won by each advertisement, how many of them paid on its site, and their revenue."""
    paid = member_lifetime_payments(spark, tables_dir).select("uid", "dn", "valid_payments", "total")
    ads = lookup(spark, tables_dir, S.AD).select(F.col("adid").alias("ad_id"), "dn", "adname")
    won = (first_registrations(records(spark, tables_dir, S.MEMBER)).join(paid, ["uid", "dn"], "left")
           .groupBy("dn", "ad_id")
           .agg(F.count(F.lit(1)).alias("members"), F.count_if(F.col("valid_payments") > 0).alias("payers"),
                F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(20,4)").alias("revenue")))
    return won.join(ads, ["dn", "ad_id"], "left").select(
        "dn", "ad_id", "adname", "members", "payers", "revenue",
        ratio("revenue", "members").alias("revenue_per_member"))


def site_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations, payments and answers per site and day, by the day of the record."""
    paid = payments(spark, tables_dir)
    answers = records(spark, tables_dir, S.QZ_MEMBER_PAPER_QUESTION)
    parts = [
        first_registrations(records(spark, tables_dir, S.MEMBER)).groupBy("dt", "dn")
        .agg(F.count(F.lit(1)).alias("registered")),
        paid.groupBy("dt", "dn").agg(F.count_distinct(F.when(F.col("amount").isNotNull(), F.col("uid"))).alias("payers"),
                                     F.sum("amount").cast("decimal(20,4)").alias("revenue")),
        answers.groupBy("dt", "dn").agg(F.count_distinct("userid").alias("learners"), F.count(F.lit(1)).alias("answers"),
                                        F.count_if(F.col("istrue") == "1").alias("correct"))]
    counts = ("registered", "payers", "revenue", "learners", "answers", "correct")
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("dt", "dn").agg(
        *(F.coalesce(F.max(c), F.lit(0)).alias(c) for c in counts))
    return merged.withColumn("revenue", F.col("revenue").cast("decimal(20,4)"))


def question_discrimination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether learners who do well elsewhere on the site also do well on each question.

    Answers are summed per learner and question first, so a busy learner adds one row a question.
    """
    learner = Window.partitionBy("dn", "userid")
    tried = (records(spark, tables_dir, S.QZ_MEMBER_PAPER_QUESTION).where("questionid is not null and dn is not null")
             .groupBy("dn", "userid", "questionid")
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("istrue") == "1").alias("right"))
             .withColumn("others", F.sum("n").over(learner) - F.col("n"))
             .withColumn("y", ratio(F.sum("right").over(learner) - F.col("right"), "others"))
             .withColumn("x", F.when(F.col("y").isNotNull(), ratio("right", "n"))))
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    spread = F.stddev_pop("x") * F.stddev_pop("y")
    return tried.groupBy("dn", "questionid").agg(
        F.count("y").alias("learners"), F.when(varies, ratio(F.covar_pop("x", "y"), spread)).alias("discrimination"))


def learner_visits(spark: SparkSession, tables_dir: str, idle_minutes: int = 30) -> DataFrame:
    """Visits of each learner, which end after ``idle_minutes`` without a page event.

    ``step`` tells how many of the conversion pages were reached in their order.  The events
    of a learner pass one by one through a task, in running windows that hold no more than
    a row at a time.
    """
    order = ["timestamp", "partition", "offset"]
    learner = Window.partitionBy("uid").orderBy(*order)
    pause = F.unix_micros("timestamp") - F.unix_micros(F.lag("timestamp").over(learner))
    events = (classify_pages(read_topic(spark, tables_dir, PAGE_TOPIC)).where("valid and uid <> ''")
              .select("uid", "page_id", *order)
              .withColumn("starts", F.coalesce(pause > idle_minutes * 60_000_000, F.lit(True)).cast("int"))
              .withColumn("visit", F.sum("starts").over(learner)))
    so_far = Window.partitionBy("uid", "visit").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = F.lit(True)
    for page in CONVERSION_STEPS:
        name = f"reached_{page}"
        events = events.withColumn(name, F.coalesce(F.max((F.col("page_id") == str(page)) & reached).over(so_far), F.lit(False)))
        reached = F.col(name)
    step = sum(F.max(F.col(f"reached_{page}").cast("int")) for page in CONVERSION_STEPS)
    place = F.struct(*order, "page_id")
    return events.groupBy("uid", "visit").agg(
        F.min("timestamp").alias("visit_start"), F.max("timestamp").alias("visit_end"), F.count(F.lit(1)).alias("events"),
        F.min(place)["page_id"].alias("entry_page"), F.max(place)["page_id"].alias("exit_page"), step.cast("int").alias("step")) \
        .drop("visit")


# Reference SQL (DuckDB dialect) stating what each query returns, used by the tests.

_MEMBERS_SQL = f"""
SELECT uid, dn, min(dt) AS dt, min(ad_id) FILTER (WHERE dt IS NOT DISTINCT FROM first_dt) AS ad_id
FROM (SELECT *, min(dt) OVER (PARTITION BY uid, dn) AS first_dt FROM ({MEMBER_DETAIL_SQL})) GROUP BY uid, dn
"""

AD_RETURN_SQL = f"""
SELECT m.dn, m.ad_id, any_value(a.adname) AS adname, count(*) AS members, count(*) FILTER (WHERE p.valid_payments > 0) AS payers,
  coalesce(sum(p.total), 0)::DECIMAL(20,4) AS revenue, coalesce(sum(p.total), 0)::DOUBLE / count(*) AS revenue_per_member
FROM ({_MEMBERS_SQL}) m LEFT JOIN ({MEMBER_LIFETIME_PAYMENTS_SQL}) p ON p.uid = m.uid AND p.dn = m.dn
LEFT JOIN ({AD_LOOKUP_SQL}) a ON a.adid = m.ad_id AND a.dn = m.dn
GROUP BY m.dn, m.ad_id
"""

_ANSWERS_SQL = QUIZ_DETAIL_SQL["dwd_qz_member_paper_question"]

SITE_DAILY_REPORT_SQL = f"""
WITH r AS (SELECT dt, dn, count(*) AS registered FROM ({_MEMBERS_SQL}) GROUP BY ALL),
p AS (SELECT dt, dn, count(DISTINCT uid) FILTER (WHERE amount IS NOT NULL) AS payers, sum(amount) AS revenue
      FROM ({PAYMENTS_SQL}) GROUP BY ALL),
a AS (SELECT dt, dn, count(DISTINCT userid) AS learners, count(*) AS answers, count(*) FILTER (WHERE istrue = '1') AS correct
      FROM ({_ANSWERS_SQL}) GROUP BY ALL),
d AS (SELECT dt, dn FROM r UNION SELECT dt, dn FROM p UNION SELECT dt, dn FROM a)
SELECT d.dt, d.dn, coalesce(registered, 0) AS registered, coalesce(payers, 0) AS payers,
  coalesce(revenue, 0)::DECIMAL(20,4) AS revenue, coalesce(learners, 0) AS learners, coalesce(answers, 0) AS answers,
  coalesce(correct, 0) AS correct
FROM d LEFT JOIN r ON r.dt IS NOT DISTINCT FROM d.dt AND r.dn IS NOT DISTINCT FROM d.dn
LEFT JOIN p ON p.dt IS NOT DISTINCT FROM d.dt AND p.dn IS NOT DISTINCT FROM d.dn
LEFT JOIN a ON a.dt IS NOT DISTINCT FROM d.dt AND a.dn IS NOT DISTINCT FROM d.dn
"""

QUESTION_DISCRIMINATION_SQL = f"""
WITH a AS (SELECT dn, userid, questionid, coalesce(istrue = '1', false)::INT AS ok FROM ({_ANSWERS_SQL})
           WHERE questionid IS NOT NULL AND dn IS NOT NULL),
q AS (SELECT dn, userid, questionid, count(*) AS n, sum(ok) AS c FROM a GROUP BY ALL),
u AS (SELECT dn, userid, count(*) AS n, sum(ok) AS c FROM a GROUP BY ALL),
v AS (SELECT q.dn, q.questionid, q.c / q.n AS x, (u.c - q.c) / (u.n - q.n) AS y
      FROM q JOIN u ON u.dn = q.dn AND u.userid = q.userid WHERE u.n > q.n),
s AS (SELECT dn, questionid, count(*) AS learners,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(x, y), 6) END AS discrimination FROM v GROUP BY ALL)
SELECT k.dn, k.questionid, coalesce(s.learners, 0) AS learners, s.discrimination
FROM (SELECT DISTINCT dn, questionid FROM a) k LEFT JOIN s ON s.dn = k.dn AND s.questionid = k.questionid
"""

LEARNER_VISITS_SQL = f"""
WITH e AS (
  SELECT p.uid, p.page_id, m.timestamp AS ts, m."partition" AS part, m."offset" AS off
  FROM ({PAGE_RECORDS_SQL}) p JOIN (SELECT DISTINCT ON (topic, "partition", "offset") * FROM page_topic) m
    ON m."partition" = p."partition" AND m."offset" = p."offset" WHERE p.uid <> ''),
s AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true)::INT AS starts FROM e
      WINDOW w AS (PARTITION BY uid ORDER BY ts, part, off)),
v AS (SELECT *, sum(starts) OVER (PARTITION BY uid ORDER BY ts, part, off ROWS UNBOUNDED PRECEDING) AS visit FROM s),
g AS (SELECT uid, visit, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS events,
        list(page_id ORDER BY ts, part, off) AS path FROM v GROUP BY ALL)
SELECT uid, visit_start, visit_end, events, path[1] AS entry_page, path[-1] AS exit_page,
  CASE WHEN regexp_matches(t, ',1,(.*,)?2,(.*,)?3,') THEN 3 WHEN regexp_matches(t, ',1,(.*,)?2,') THEN 2
       WHEN contains(t, ',1,') THEN 1 ELSE 0 END AS step
FROM (SELECT *, ',' || array_to_string(list_transform(path, lambda x: coalesce(x, '-')), ',') || ',' AS t FROM g)
"""
