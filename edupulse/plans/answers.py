"""Answer messages: parsing, per-point mastery, question history and learner reports.

The transforms take a DataFrame of messages, batch or streaming, so one definition
serves the nightly report and the live serving tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupulse import schemas as S
from edupulse.functions.dates import audit_time, utc_timestamp
from edupulse.functions.typing import ratio, strict_signed_bigint
from edupulse.plans.loads import QUIZ_DETAIL_SQL, records
from edupulse.sources.topics import read_topic

QUIZ_TOPIC = "quiz_topic"
QUIZ_FIELDS = 6
# Questions per knowledge point assumed by the mastery rate.
QUESTIONS_PER_POINT = 30
POINT_KEY = ["userid", "courseid", "pointid"]


def split_fields(value, n: int):
    """Fields of a tab-separated value with trailing tabs removed, or null when the
    count is not ``n``."""
    parts = F.split(F.regexp_replace(value, r"\t+\z", ""), "\t", -1)
    return F.when(F.size(parts) == n, parts)


def classify_quiz(messages: DataFrame) -> DataFrame:
    """Every message with its parsed fields and ``valid``."""
    parts = split_fields(F.col("value"), QUIZ_FIELDS)
    df = messages.select(
        "topic", "partition", "offset", "value", "timestamp",
        strict_signed_bigint(F.get(parts, 0)).alias("userid"),
        strict_signed_bigint(F.get(parts, 1)).alias("courseid"),
        strict_signed_bigint(F.get(parts, 2)).alias("pointid"),
        F.get(parts, 3).alias("questionid"),
        (F.get(parts, 4) == "1").alias("is_correct"),
        utc_timestamp(F.get(parts, 5)).alias("createtime"),
        parts.isNotNull().alias("_shape"))
    valid = (F.col("_shape") & F.col("userid").isNotNull() & F.col("courseid").isNotNull()
             & F.col("pointid").isNotNull())
    return df.withColumn("valid", valid).drop("_shape")


def quiz_records(messages: DataFrame) -> DataFrame:
    """Valid answer rows: partition, offset, userid, courseid, pointid, questionid,
    is_correct and createtime."""
    return (classify_quiz(messages).where("valid")
            .select("partition", "offset", "userid", "courseid", "pointid", "questionid",
                    "is_correct", "createtime"))


def quiz_rejects(messages: DataFrame) -> DataFrame:
    """Messages that do not parse, with their raw value, for the quarantine table."""
    return (classify_quiz(messages).where(~F.col("valid"))
            .select("partition", "offset", "timestamp", "value"))


def parse_quiz_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quiz_records(read_topic(spark, tables_dir, QUIZ_TOPIC))


def answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_quiz_records(spark, tables_dir)


def summarize_answers(rows: DataFrame) -> DataFrame:
    """Attempts, distinct questions, correct attempts and first answer time per point."""
    return rows.groupBy(*POINT_KEY).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("questionid").alias("questions"),
        F.count_if("is_correct").alias("correct"),
        F.min("createtime").alias("first_time"))


def answer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summarize_answers(answers(spark, tables_dir))


def mastery_state(rows: DataFrame) -> DataFrame:
    """Running state per point: the aggregate a stream keeps in its state store.

    The question set is bounded by the point's question bank, so it stays small even
    for the heaviest learner.
    """
    return rows.groupBy(*POINT_KEY).agg(
        F.count(F.lit(1)).alias("qz_sum"),
        F.array_sort(F.collect_set("questionid")).alias("questionids"),
        F.count_if("is_correct").alias("qz_istrue"),
        F.min("createtime").alias("first_time"))


def mastery_from_state(state: DataFrame, questions_per_point: int = QUESTIONS_PER_POINT,
                       clock=None) -> DataFrame:
    """Correct and mastery rates from the running state; mastery is not capped at 1."""
    qz_count = F.size("questionids").cast("bigint")
    correct_rate = ratio("qz_istrue", "qz_sum")
    return state.select(
        *POINT_KEY, "qz_sum", qz_count.alias("qz_count"), "qz_istrue",
        correct_rate.alias("correct_rate"),
        ((qz_count.cast("double") / F.lit(float(questions_per_point))) * correct_rate)
        .alias("mastery_rate"),
        "first_time", audit_time(clock).alias("updatetime"))


def point_mastery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mastery_from_state(mastery_state(answers(spark, tables_dir)))


def question_history_from_state(state: DataFrame, clock=None) -> DataFrame:
    now = audit_time(clock)
    return state.select(*POINT_KEY, "questionids", now.alias("createtime"),
                        now.alias("updatetime"))


def point_question_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return question_history_from_state(mastery_state(answers(spark, tables_dir)))


def course_mastery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learners, points and mean rates per course over the mastery rows."""
    return (point_mastery(spark, tables_dir).groupBy("courseid")
            .agg(F.count_distinct("userid").alias("learners"),
                 F.count_distinct("pointid").alias("points"),
                 F.avg("correct_rate").alias("avg_correct_rate"),
                 F.avg("mastery_rate").alias("avg_mastery_rate")))


def daily_active_learners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct learners, answers and correct answers per UTC day of answering."""
    return (answers(spark, tables_dir).where(F.col("createtime").isNotNull())
            .groupBy(F.to_date("createtime").alias("day"))
            .agg(F.count_distinct("userid").alias("learners"),
                 F.count(F.lit(1)).alias("answers"),
                 F.count_if("is_correct").alias("correct")))


# Reports over the paper answers of the detail load.

def paper_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records(spark, tables_dir, S.QZ_MEMBER_PAPER_QUESTION)


def question_correct_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each question is answered correctly per site, and how long it takes."""
    return (paper_answers(spark, tables_dir).groupBy("dn", "questionid")
            .agg(F.count(F.lit(1)).alias("answers"),
                 F.count_if(F.col("istrue") == "1").alias("correct"),
                 F.avg("spendtime").alias("avg_spendtime"),
                 F.count_distinct("userid").alias("learners"))
            .select("dn", "questionid", "answers", "correct",
                    ratio("correct", "answers").alias("correct_rate"), "avg_spendtime",
                    "learners"))


def learner_paper_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each learner's answers, correct answers and exact score total per paper view."""
    return (paper_answers(spark, tables_dir).groupBy("userid", "paperviewid", "dn")
            .agg(F.count(F.lit(1)).alias("answers"),
                 F.count_if(F.col("istrue") == "1").alias("correct"),
                 F.sum("score").cast("decimal(38,18)").alias("total_score"),
                 F.max("lasttime").alias("last_time")))


def approx_spendtime_quantiles(spark: SparkSession, tables_dir: str,
                               accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of answer time per site.

    ``percentile_approx`` keeps a mergeable quantile summary per site and task, so the
    cost does not depend on how many answers a site has; the rank error is at most
    ``n / accuracy``.
    """
    return (paper_answers(spark, tables_dir).where(F.col("spendtime").isNotNull())
            .groupBy("dn")
            .agg(F.count("spendtime").alias("n"),
                 F.percentile_approx("spendtime", [0.5, 0.9], accuracy).alias("q"))
            .select("dn", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


# Reference SQL (DuckDB dialect) stating what each query returns, used by the tests.

QUIZ_RECORDS_SQL = r"""
WITH msg AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM quiz_topic
), f AS (
  SELECT "partition", "offset", string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS p
  FROM msg
), t AS (
  SELECT "partition", "offset", p,
    CASE WHEN regexp_full_match(p[1], '-?[0-9]+') THEN try_cast(p[1] AS BIGINT) END AS userid,
    CASE WHEN regexp_full_match(p[2], '-?[0-9]+') THEN try_cast(p[2] AS BIGINT) END AS courseid,
    CASE WHEN regexp_full_match(p[3], '-?[0-9]+') THEN try_cast(p[3] AS BIGINT) END AS pointid
  FROM f WHERE len(p) = 6
)
SELECT "partition", "offset", userid, courseid, pointid, p[4] AS questionid,
  p[5] = '1' AS is_correct, try_strptime(p[6], '%Y-%m-%d %H:%M:%S')::TIMESTAMP AS createtime
FROM t WHERE userid IS NOT NULL AND courseid IS NOT NULL AND pointid IS NOT NULL
"""

ANSWER_SUMMARY_SQL = f"""
SELECT userid, courseid, pointid, count(*) AS attempts, count(DISTINCT questionid) AS questions,
  count(*) FILTER (WHERE is_correct) AS correct, min(createtime) AS first_time
FROM ({QUIZ_RECORDS_SQL}) GROUP BY ALL
"""

POINT_MASTERY_SQL = f"""
SELECT userid, courseid, pointid, attempts AS qz_sum, questions AS qz_count, correct AS qz_istrue,
  correct::DOUBLE / attempts AS correct_rate,
  (questions::DOUBLE / {QUESTIONS_PER_POINT}) * (correct::DOUBLE / attempts) AS mastery_rate,
  first_time
FROM ({ANSWER_SUMMARY_SQL})
"""

POINT_QUESTION_HISTORY_SQL = f"""
SELECT userid, courseid, pointid, list_sort(list(DISTINCT questionid)) AS questionids
FROM ({QUIZ_RECORDS_SQL}) GROUP BY ALL
"""

COURSE_MASTERY_SUMMARY_SQL = f"""
SELECT courseid, count(DISTINCT userid) AS learners, count(DISTINCT pointid) AS points,
  avg(correct_rate) AS avg_correct_rate, avg(mastery_rate) AS avg_mastery_rate
FROM ({POINT_MASTERY_SQL}) GROUP BY ALL
"""

DAILY_ACTIVE_LEARNERS_SQL = f"""
SELECT createtime::DATE AS day, count(DISTINCT userid) AS learners, count(*) AS answers,
  count(*) FILTER (WHERE is_correct) AS correct
FROM ({QUIZ_RECORDS_SQL}) WHERE createtime IS NOT NULL GROUP BY ALL
"""

QUESTION_CORRECT_RATES_SQL = f"""
SELECT dn, questionid, count(*) AS answers, count(*) FILTER (WHERE istrue = '1') AS correct,
  (count(*) FILTER (WHERE istrue = '1'))::DOUBLE / count(*) AS correct_rate,
  avg(spendtime) AS avg_spendtime, count(DISTINCT userid) AS learners
FROM ({QUIZ_DETAIL_SQL["dwd_qz_member_paper_question"]}) GROUP BY ALL
"""

LEARNER_PAPER_SCORES_SQL = f"""
SELECT userid, paperviewid, dn, count(*) AS answers,
  count(*) FILTER (WHERE istrue = '1') AS correct, sum(score)::DECIMAL(38,18) AS total_score,
  max(lasttime) AS last_time
FROM ({QUIZ_DETAIL_SQL["dwd_qz_member_paper_question"]}) GROUP BY ALL
"""
