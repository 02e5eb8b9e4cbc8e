"""Intermediate tables in the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quarry.session import work_dir


def new_folder(spark: SparkSession, label: str) -> str:
    """A path of its own in the shared folder, not yet created."""
    return f"{work_dir(spark)}/quarry/llm/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new shared table and read it from there.

    Later steps then start from files that every executor reaches, so a lost
    executor costs no more than its own tasks.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
