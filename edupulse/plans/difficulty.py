"""How hard each question is, allowing for how able its answerers are.

Every learner has an ability and every question a difficulty; the odds of a right answer
are ability / difficulty.  In logarithms both are found together as the most likely values
under a standard normal prior, which makes the solution unique.  Learners and questions are
improved in turn, each value by one Newton step from sums over its answers, so a sweep is
two joins and grouped sums of pair counts, and nothing is held by one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupulse.plans.answers import answers
from edupulse.session import new_run_dir, reliable_checkpoint

# Steps longer than Newton's save sweeps when learners and questions push each other.
STRETCH = 1.4
LONGEST_STEP = 1.0


def dealt_out(pairs: DataFrame, key: str) -> DataFrame:
    """``pairs`` stored by ``key``, so that joins on it do not shuffle them again.

    Spark knows how stored rows are dealt out only if no adaptive plan wrote them.
    """
    conf, setting = pairs.sparkSession.conf, "spark.sql.adaptive.enabled"
    before = conf.get(setting)
    conf.set(setting, "false")
    try:
        return reliable_checkpoint(pairs.repartition(int(conf.get("spark.sql.shuffle.partitions")), key))
    finally:
        conf.set(setting, before)


def improve(pairs: DataFrame, learners: DataFrame, questions: DataFrame, key: str) -> DataFrame:
    """One step for all learners (``key`` userid) or all questions (questionid).

    The values that stay meet the pairs first, so that these are shuffled once, by ``key``.
    Returns the key, its new value and ``slope``, the derivative of the log posterior before
    the step.
    """
    value, sign = ("ability", 1.0) if key == "userid" else ("difficulty", -1.0)
    chance = 1 / (1 + F.exp(F.col("difficulty") - F.col("ability")))
    sides = [(questions.select("questionid", "difficulty"), "questionid"), (learners.select("userid", "ability"), "userid")]
    (first, on_first), (last, on_last) = sides if key == "userid" else sides[::-1]
    sums = (pairs.join(first, on_first).join(last, on_last).withColumn("chance", chance)
            .groupBy(key).agg(F.first(value).alias(value),
                              F.sum(F.col("correct") - F.col("attempts") * F.col("chance")).alias("surplus"),
                              F.sum(F.col("attempts") * F.col("chance") * (1 - F.col("chance"))).alias("bend")))
    slope = sign * F.col("surplus") - F.col(value)
    step = F.greatest(F.lit(-LONGEST_STEP), F.least(F.lit(LONGEST_STEP), STRETCH * slope / (F.col("bend") + 1)))
    return sums.select(key, (F.col(value) + step).alias(value), slope.alias("slope"))


def fit_difficulty(pairs: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """``questionid`` and the logarithm of its ``difficulty``, from attempts and correct
    answers per ``userid`` and ``questionid``.

    The log posterior bends by at least one in every direction, so the length of its slope
    bounds the distance to the solution; sweeps go on until that is below ``tolerance``.
    """
    spark, path = pairs.sparkSession, new_run_dir(pairs.sparkSession, "difficulty")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    learners = pairs.select("userid", F.lit(0.0).alias("ability")).distinct()
    questions = pairs.select("questionid", F.lit(0.0).alias("difficulty")).distinct()
    by_learner, by_question = dealt_out(pairs, "userid"), dealt_out(pairs, "questionid")
    sweep, distance = 0, float("inf")
    while distance > tolerance:
        learners = stored(improve(by_question, learners, questions, "userid"), f"learners-{sweep}")
        questions = stored(improve(by_learner, learners, questions, "questionid"), f"questions-{sweep}")
        sweep += 1
        slopes = learners.select("slope").unionByName(questions.select("slope"))
        distance = (slopes.agg(F.sum(F.col("slope") * F.col("slope"))).first()[0] or 0.0) ** 0.5
    return questions.select("questionid", "difficulty")


def calibrate_question_difficulty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers and difficulty of every question, to match practice to the learner.

    A difficulty of 1 is met by a learner of ability 1 every other time.
    """
    pairs = reliable_checkpoint(answers(spark, tables_dir).groupBy("userid", "questionid").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if("is_correct").alias("correct")))
    counts = pairs.groupBy("questionid").agg(F.sum("attempts").alias("answers"))
    return counts.join(fit_difficulty(pairs), "questionid").select(
        "questionid", "answers", F.exp("difficulty").alias("difficulty"))
