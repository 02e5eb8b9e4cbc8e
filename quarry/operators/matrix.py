"""Sparse matrices as (i, j, value) tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matrix_add(a: DataFrame, b: DataFrame) -> DataFrame:
    """Element-wise sum; a cell absent from one side counts as zero.

    A union then one grouped sum: partial aggregation combines cells within
    each partition before the shuffle on (i, j).
    """
    cells = a.select("i", "j", "value").unionByName(b.select("i", "j", "value"))
    return cells.groupBy("i", "j").agg(F.sum("value").alias("value"))
