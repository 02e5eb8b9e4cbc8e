"""Row numbering within groups that does not funnel a group into one task.

``row_number() over (partition by g order by o)`` sorts each group in a
single task, so a group holding a third of the rows becomes the bottleneck.
Here rows are range-partitioned on (g, o) -- a hot group spreads over many
partitions in order -- each partition numbers its own rows, and a small
table of per-partition counts gives every partition its starting offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within(df: DataFrame, group: list[str], order: list[str], out: str = "n",
                  partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1-based position of each row within its group by ``order``.

    The range-partitioned rows are checkpointed so the numbering pass and
    the counting pass see the same partitions.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *group, *order).withColumn("_pid", F.spark_partition_id()) \
        .checkpoint(eager=True)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid", *group).orderBy(*order)))
    counts = ranged.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", *group, F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    return local.join(offsets, ["_pid", *group]) \
        .withColumn(out, (F.col("_local") + F.col("_off")).cast("int")).drop("_pid", "_local", "_off")


def running_total(df: DataFrame, group: list[str], order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``, the sum of ``value`` over the rows of the group up to each one by ``order``, in the same way."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *group, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    so_far = Window.partitionBy("_pid", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    sums = ranged.groupBy("_pid", *group).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_pid", *group, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_off"))
    return ranged.withColumn("_local", F.sum(value).over(so_far)).join(offsets, ["_pid", *group]) \
        .withColumn(out, F.col("_local") + F.col("_off")).drop("_pid", "_local", "_off")
