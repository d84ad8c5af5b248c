"""Landed tables: raw log lines per file and day, and other Parquet tables by name.

A tables folder holds one Parquet table per name (``<folder>/<name>.parquet``).  Readers
pass the file filter down to the scan so that only the needed row groups are decoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupulse.session import apply_job_settings


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table of the tables folder."""
    apply_job_settings(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread an under-split input over the cluster's cores before CPU-heavy parsing.

    A large input already scans as many splits and is left alone; a few big
    unsplittable files (one row group each) would otherwise be parsed by one task
    each.  Only the number of planned splits is inspected; no job runs.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without direct access to the cluster context keep the scan as it is.
        return df
    return df.repartition(target) if splits < target else df


def landed_lines(spark: SparkSession, tables_dir: str, landing: str,
                 files: str | list[str] | None = None, spread_out: bool = False) -> DataFrame:
    """Rows ``(file, dt, line)`` of a landing table, optionally for some files only.

    ``spread_out`` spreads an under-split scan over the cores (see :func:`spread`); it
    pays off when every line of a large table is parsed.
    """
    df = read_table(spark, tables_dir, landing).select("file", "dt", "line")
    if files is not None:
        names = [files] if isinstance(files, str) else list(files)
        df = df.where(F.col("file").isin(names))
    return spread(df) if spread_out else df
