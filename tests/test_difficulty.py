"""Question difficulty against a plain Newton solution on small made-up answers."""

import math
import random

import numpy as np

from edupulse.plans.difficulty import calibrate_question_difficulty, dealt_out

TOPIC = "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"


def solve(answers):
    """Log difficulties by Newton's method on all values at once."""
    users, questions = sorted({u for u, _, _ in answers}), sorted({q for _, q, _ in answers})
    x = np.zeros(len(users) + len(questions))
    rows = np.zeros((len(answers), len(x)))
    for i, (u, q, _) in enumerate(answers):
        rows[i, users.index(u)], rows[i, len(users) + questions.index(q)] = 1, -1
    right = np.array([float(r) for _, _, r in answers])
    for _ in range(50):
        p = 1 / (1 + np.exp(-rows @ x))
        bend = rows.T @ (rows * (p * (1 - p))[:, None]) + np.eye(len(x))
        x += np.linalg.solve(bend, rows.T @ (right - p) - x)
    return dict(zip(questions, x[len(users):]))


def test_difficulty_equals_a_plain_solution(spark, tables):
    rng = random.Random(3)
    # one learner gives half of the answers; two groups share no question; q9 is never right
    answers = [(7 if rng.random() < 0.5 else u, f"q{rng.randint(0, 5)}", rng.random() < 0.6) for u in range(120)]
    answers += [(200 + u % 5, f"r{u % 7}", u % 3 > 0) for u in range(60)] + [(u, "q9", False) for u in range(40)]
    lines = [("qz_log", 0, i, None, None, f"{u}\t1\t1\t{q}\t{int(r)}\t2024-03-01 00:00:00") for i, (u, q, r) in enumerate(answers)]
    lines.append(("qz_log", 0, len(lines), None, None, "broken"))
    got = {r.questionid: r for r in calibrate_question_difficulty(spark, tables(quiz_topic=(lines, TOPIC))).collect()}
    want = solve(answers)
    assert set(got) == set(want) and max(want, key=want.get) == "q9"
    for q, value in want.items():
        assert abs(math.log(got[q].difficulty) - value) < 0.01
        assert got[q].answers == sum(x[1] == q for x in answers)


def test_no_answers_give_no_questions(spark, tables):
    assert calibrate_question_difficulty(spark, tables(quiz_topic=([], TOPIC))).count() == 0


def test_stored_pairs_are_not_shuffled_again(spark):
    pairs = spark.range(100).selectExpr("id % 7 AS userid", "cast(id % 11 AS string) AS questionid", "1L AS attempts", "0L AS correct")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    for key in ("userid", "questionid"):
        stored = dealt_out(pairs, key)
        assert "Exchange" not in stored.groupBy(key).count()._jdf.queryExecution().executedPlan().toString()
        assert sorted(stored.collect()) == sorted(pairs.collect())
    assert spark.conf.get("spark.sql.adaptive.enabled") == adaptive
