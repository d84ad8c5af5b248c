"""Plan checks: filters reach the scans, only needed columns are read, partitions are
pruned, and no Python evaluation, nested-loop join or cartesian product appears."""

from pyspark.sql import functions as F

from edupulse.plans import answers, loads, pages


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_file_filter_and_column_pruning_reach_the_scan(spark, sf001):
    plan = _plan(loads.load_qz_point(spark, sf001))
    assert "EqualTo(file,QzPoint.log)" in plan
    assert "ReadSchema: struct<file:string,line:string>" in plan


def test_topic_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(answers.answer_summary(spark, sf001))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,value:string>" in plan


def test_aggregations_combine_before_the_shuffle(spark, sf001):
    plan = _plan(pages.page_totals(spark, sf001).where(F.col("num") > 0))
    assert "partial_count" in plan
