"""Range join: find the non-overlapping inclusive range ``[start, end]`` holding a number.

A bare ``between`` predicate plans as a nested-loop join.  Instead each range is cut
into fixed-width buckets (the number shifted right by ``bits``), the lookup becomes an
equi-join on the bucket, and the ``between`` test only checks the few ranges sharing a
bucket.  Because the ranges do not overlap, the bucketed table has at most
``2^(32 - bits) + number of ranges`` rows for 32-bit numbers, whatever their widths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Broadcast the bucketed ranges only up to this many rows; past it the join shuffles.
MAX_BROADCAST_RANGES = 2_000_000


def bucketed_ranges(ranges: DataFrame, start: str = "ip_start", end: str = "ip_end",
                    bits: int = 16) -> DataFrame:
    """One row per range and bucket that the range touches."""
    return ranges.withColumn(
        "_bucket", F.explode(F.sequence(F.shiftright(F.col(start), bits),
                                        F.shiftright(F.col(end), bits))))


def size_checked_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast hint only after counting the rows (a cheap action on lookup data)."""
    return F.broadcast(df) if df.count() <= max_rows else df


def locate(df: DataFrame, number: Column | str, ranges: DataFrame, columns: list[str],
           start: str = "ip_start", end: str = "ip_end", bits: int = 16,
           max_broadcast: int = MAX_BROADCAST_RANGES) -> DataFrame:
    """Left join that adds ``columns`` of the range holding ``number`` (null if none)."""
    number = F.col(number) if isinstance(number, str) else number
    buckets = bucketed_ranges(ranges.select(start, end, *columns), start, end, bits)
    buckets = size_checked_broadcast(buckets, max_broadcast)
    probe = df.withColumn("_number", number).withColumn(
        "_probe_bucket", F.shiftright(F.col("_number"), bits))
    cond = ((F.col("_probe_bucket") == F.col("_bucket"))
            & (F.col("_number") >= F.col(start)) & (F.col("_number") <= F.col(end)))
    return (probe.join(buckets, cond, "left")
            .drop("_number", "_probe_bucket", "_bucket", start, end))
