"""Chance that a learner answers a question correctly, learned from past answers.

An additive logit model in the spirit of item response theory: a learner's smoothed
correct rate stands for ability, a question's smoothed correct rate for easiness, and
the prediction combines both against the overall rate:

    logit(p) = logit(learner_rate) + logit(question_rate) - logit(overall_rate)

Rates are shrunk toward the overall rate with ``prior`` pseudo-answers, so a learner or
question with few answers predicts close to the overall rate.  Fitting is three grouped
aggregations (learners, questions, overall); predicting is two equi-joins, so both run
in parallel at any scale and nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edupulse.plans.answers import answers
from edupulse.session import reliable_checkpoint

PRIOR = 50.0
EPS = 1e-6


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(EPS)), F.lit(1 - EPS))
    return F.log(p / (F.lit(1.0) - p))


def answer_pairs(history: DataFrame) -> DataFrame:
    """Attempts and correct attempts per learner, course and question (one aggregation
    with map-side combining; a heavy learner adds one row per question)."""
    return history.groupBy("userid", "courseid", "questionid").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if("is_correct").alias("correct"))


def fit_pairs(pairs: DataFrame, prior: float = PRIOR) -> tuple[DataFrame, DataFrame, float]:
    """Learner and question rates from per-pair counts; returns
    ``(learners, questions, overall_rate)``.  The overall rate is one number."""
    row = pairs.agg(F.sum("correct").alias("k"), F.sum("attempts").alias("n")).first()
    overall = float(row["k"]) / float(row["n"]) if row["n"] else 0.5
    o = F.lit(overall)

    def smoothed(k, n):
        return (k + F.lit(prior) * o) / (n + F.lit(prior))

    learners = (pairs.groupBy("userid").agg(F.sum("attempts").alias("n"), F.sum("correct").alias("k"))
                .select("userid", smoothed(F.col("k"), F.col("n")).alias("learner_rate")))
    questions = (pairs.groupBy("courseid", "questionid")
                 .agg(F.sum("attempts").alias("n"), F.sum("correct").alias("k"))
                 .select("courseid", "questionid",
                         smoothed(F.col("k"), F.col("n")).alias("question_rate")))
    return learners, questions, overall


def fit(history: DataFrame, prior: float = PRIOR) -> tuple[DataFrame, DataFrame, float]:
    """Model from answer rows (``userid, courseid, questionid, is_correct``)."""
    return fit_pairs(answer_pairs(history), prior)


def predict(model: tuple[DataFrame, DataFrame, float], pairs: DataFrame) -> DataFrame:
    """Adds ``p_correct`` to rows with ``userid, courseid, questionid``; unseen learners
    or questions fall back to the overall rate."""
    learners, questions, overall = model
    o = F.lit(overall)
    df = pairs.join(learners, "userid", "left").join(questions, ["courseid", "questionid"], "left")
    lr = F.coalesce(F.col("learner_rate"), o)
    qr = F.coalesce(F.col("question_rate"), o)
    z = _logit(lr) + _logit(qr) - _logit(o)
    return df.withColumn("p_correct", F.lit(1.0) / (F.lit(1.0) + F.exp(-z)))


def predict_answer_correctness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted chance of a correct answer for every learner and question answered so far.

    Pairs are distinct ``(userid, courseid, questionid)`` of the answers, so the output
    grows with activity, never with learners times questions.  The pair counts are
    computed once and checkpointed: the model and the scored rows all read that copy.
    """
    history = answers(spark, tables_dir).select("userid", "courseid", "questionid", "is_correct")
    pairs = reliable_checkpoint(answer_pairs(history))
    return predict(fit_pairs(pairs), pairs).select(
        "userid", "courseid", "questionid", "attempts", "correct", "learner_rate",
        "question_rate", "p_correct")
