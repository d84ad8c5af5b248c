"""Rows that name one of a set of members."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEMBER_COLUMNS = ("uid", "userid")


def member_of(df: DataFrame) -> Column | None:
    """The member id of each row; in raw landed lines the id that the text names, even where
    the line is cut short.  None for tables without members."""
    for name in MEMBER_COLUMNS:
        if name in df.columns:
            return F.col(name)
    if "line" in df.columns:
        return F.regexp_extract("line", r'"(?:uid|userid)"\s*:\s*"?(-?[0-9]+)', 1).try_cast("bigint")
    return None


class MemberSet:
    """Member ids in a DataFrame with the column ``member``; Spark broadcasts it where it is small."""

    def __init__(self, ids: DataFrame):
        self.ids = ids

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        keyed = df.withColumn("_member", member_of(df))
        return keyed.join(self.ids.select(F.col("member").alias("_member")), "_member", how).select(*df.columns)

    def rows_of(self, df: DataFrame) -> DataFrame:
        """The rows that name one of the members."""
        return self._join(df, "left_semi")

    def removed_from(self, df: DataFrame) -> DataFrame:
        """All other rows, those without a member included."""
        return self._join(df, "left_anti")
