"""First and revised window rankings."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from quarry.plans.social import TRENDING_HASHTAGS_SQL
from quarry.session import job_dir
from quarry.sources.tables import POSTS, table_path
from quarry.streaming import revisions as R
from tests.oracle import assert_same


def test_same_as_sql(spark, sf001):
    assert_same(R.windowed_hashtag_counts_bounded(spark, sf001), sf001, R.WINDOWED_HASHTAG_COUNTS_BOUNDED_SQL)
    assert_same(R.trending_hashtags_lateness(spark, sf001), sf001, R.TRENDING_HASHTAGS_LATENESS_SQL)


def test_only_first_editions_when_nothing_is_late(spark, sf0001):
    every = R.trending_hashtags_lateness(spark, sf0001, allowed_lateness="9000 days")
    assert every.where("edition <> 'first'").count() == 0
    assert_same(every.drop("edition"), sf0001, TRENDING_HASHTAGS_SQL)


def test_late_posts_revise_published_windows(spark, scratch):
    # Made-up posts; the second file brings a late one, and a newer delivery with other words.
    start = datetime(2026, 3, 2, 12)

    def deliver(*rows):
        made = [(i, 1, start, start + timedelta(minutes=m), "en", text, 0, []) for i, m, text in rows]
        spark.createDataFrame(made, POSTS).coalesce(1).write.mode("append").parquet(f"{scratch}/posts.parquet")
        counts = R.trending_hashtags_lateness(spark, scratch).where(F.col("window_start") == start).collect()
        return sorted((r.edition, r["rank"], r.tag, r.n) for r in counts)

    assert deliver((1, 0, "#a #a #b"), (2, 1, "#b"), (9, 60, "no tag")) == [("first", 1, "#a", 2), ("first", 2, "#b", 2)]
    first = [("first", 1, "#a", 2), ("first", 2, "#b", 2)]
    assert deliver((3, 90, "#b"), (9, 95, "#z")) == [*first, ("revised", 1, "#b", 3), ("revised", 2, "#a", 2), ("revised", 3, "#z", 1)]
    assert deliver((1, 120, "#c")) == [*first, ("revised", 1, "#b", 2), ("revised", 2, "#c", 1), ("revised", 3, "#z", 1)]
    folder = job_dir(spark, "trending_editions", table_path(scratch, "posts"), "10 minutes", "30 seconds", "5 seconds")
    published = spark.read.parquet(f"{folder}/rankings").where(F.col("window_start") == start).collect()
    assert sorted((r.batch_id, r.edition) for r in published) == [(1, "first"), (1, "revised"), (2, "revised")]
