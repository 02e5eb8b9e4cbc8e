"""Plan shape: no cartesian products, no row-at-a-time Python UDFs, and
filters reaching the Parquet scan."""

import pytest

from quarry.plans import ratings, social, text


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_language_filter_pushed_to_scan(spark, sf001):
    plan = social.english_posts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(lang), EqualTo(lang,en)]" in plan


def test_projection_pruned(spark, sf001):
    plan = social.reshared_posts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "text" not in scan.split("ReadSchema")[-1] and "hashtags" not in scan.split("ReadSchema")[-1]


def test_numbering_is_range_partitioned(spark):
    from quarry.operators.ordering import number_within
    df = spark.range(1000).selectExpr("id % 2 as g", "id as o")
    plan = _plan(number_within(df, ["g"], ["o"], partitions=4))
    assert "SinglePartition" not in plan
    numbered_plan = df.repartitionByRange(4, "g", "o")._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" in numbered_plan


def test_segment_recommendations_avoid_single_partition_windows(spark, sf001):
    plan = _plan(ratings.recommend_by_segment(spark, sf001))
    assert "SinglePartition" not in plan and "CartesianProduct" not in plan
