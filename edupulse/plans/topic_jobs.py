"""Batch parse jobs for the captured topics: valid rows to a parsed table, malformed
messages with their raw value to a quarantine table.

The messages are classified once and persisted, so both outputs come from one parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupulse import schemas as S
from edupulse.functions.dates import day_key
from edupulse.plans.answers import QUIZ_TOPIC, classify_quiz
from edupulse.plans.pages import PAGE_TOPIC, classify_pages
from edupulse.plans.registrations import REGISTER_TOPIC, classify_registrations
from edupulse.sources.topics import read_topic

PARSERS = {
    QUIZ_TOPIC: (classify_quiz, ["partition", "offset", "userid", "courseid", "pointid",
                                 "questionid", "is_correct", "createtime"]),
    REGISTER_TOPIC: (classify_registrations, ["partition", "offset", "uid", "appid", "platform",
                                              "createtime"]),
    PAGE_TOPIC: (classify_pages, ["partition", "offset", *S.PAGE_EVENT_FIELDS]),
}


def write_topic_parse(spark: SparkSession, tables_dir: str, topic_table: str,
                      warehouse: str) -> DataFrame:
    """Parse a captured topic into ``<warehouse>/<topic>_records`` and quarantine its
    malformed messages in ``<warehouse>/quarantine/<topic>``, both by broker day."""
    classify, columns = PARSERS[topic_table]
    classified = classify(read_topic(spark, tables_dir, topic_table)).withColumn(
        "dt", day_key("timestamp")).persist()
    try:
        target = f"{warehouse}/{topic_table}_records"
        (classified.where("valid").select(*columns, "dt").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(target))
        (classified.where(~F.col("valid")).select("partition", "offset", "timestamp", "value", "dt")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("dt").parquet(f"{warehouse}/quarantine/{topic_table}"))
    finally:
        classified.unpersist()
    return spark.read.schema(classified.select(*columns, "dt").schema).parquet(target)
