"""Every query with a reference SQL statement returns the same rows as DuckDB running
that statement over the same tables (sf0.01 and the table copy with odd rows)."""

import os

import pytest
from pyspark.sql import functions as F

from edupulse.plans import (answers, pages, registrations, reports,
                            )
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_mastery_matches_reference_without_audit_columns(spark, sf001):
    cols = ["userid", "courseid", "pointid", "qz_sum", "qz_count", "qz_istrue", "correct_rate",
            "mastery_rate", "first_time"]
    assert_same(answers.point_mastery(spark, sf001), duck(sf001), answers.POINT_MASTERY_SQL, cols)


def test_question_history_matches_reference_without_audit_columns(spark, sf001):
    cols = ["userid", "courseid", "pointid", "questionids"]
    assert_same(answers.point_question_history(spark, sf001), duck(sf001),
                answers.POINT_QUESTION_HISTORY_SQL, cols)


def test_question_discrimination_matches_reference_to_six_places(spark, scale_dir):
    got = reports.question_discrimination(spark, scale_dir).withColumn("discrimination", F.round("discrimination", 6))
    assert_same(got, duck(scale_dir), reports.QUESTION_DISCRIMINATION_SQL)
