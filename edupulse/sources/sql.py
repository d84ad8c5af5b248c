"""SQL text over DataFrames registered as temporary views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, text: str, args: dict | None = None, **frames: DataFrame) -> DataFrame:
    """Register each frame under its keyword name and run ``text``.

    ``args`` binds named parameters (``:day``) instead of formatting values into the
    text, so values are never parsed as SQL.
    """
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=args) if args else spark.sql(text)
