"""Selection of the latest version of each entity from daily re-exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, keys: list[str], order_col: str = "dt") -> DataFrame:
    """Rows whose ``order_col`` is the greatest of their key; ties are all kept.

    One shuffle on the key and a windowed max; keys hold one row per export day, so no
    key grows with traffic.
    """
    w = Window.partitionBy(*keys)
    return (df.withColumn("_latest", F.max(order_col).over(w))
            .where(F.col(order_col) == F.col("_latest")).drop("_latest"))


def one_latest_row(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Exactly one row per key: one with the greatest ``order_col`` (any one among ties)."""
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
