"""Row numbers over a total order that stay parallel at any size.

``row_number()`` over a window with no partition (or with a hot partition key) sorts
all rows of the group in one task.  Here the rows are range-partitioned on the group
and order keys instead, so a large group spreads over many tasks: each task numbers
its own rows, a small table of per-task group counts gives each task's starting
offset, and a join adds it.  Ties on every key may come out in either order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edupulse.operators.joins import join_null_safe
from edupulse.session import reliable_checkpoint


def _order_columns(order):
    return [F.col(c) if isinstance(c, str) else c for c in order]


def scalable_row_number(df: DataFrame, order: list, partition_by: list[str] | None = None,
                        name: str = "rn", num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` within its group."""
    partition_by = list(partition_by or [])
    order = _order_columns(order)
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from sampling, so two evaluations may cut differently.  The
    # task assignment is therefore checkpointed (written once to the shared checkpoint
    # folder) and both the local numbering and the per-task counts read that one copy.
    ranged = reliable_checkpoint(
        df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in partition_by], *order)
        .withColumn("_task", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_task", *partition_by).orderBy(*order)))
    counts = ranged.groupBy("_task", *partition_by).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*partition_by).orderBy("_task").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    joined = join_null_safe(local, offsets, ["_task", *partition_by], "inner")
    return (joined.withColumn(name, (F.col("_local") + F.col("_offset")).cast("bigint"))
            .drop("_task", "_local", "_offset"))
