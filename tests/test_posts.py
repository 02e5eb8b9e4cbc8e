from pyspark.sql import functions as F

from quarry.operators import posts as P
from quarry.plans import social
from tests.oracle import assert_same


def test_word_counts_matches_sql(spark, sf001):
    assert_same(social.word_counts(spark, sf001), sf001, social.WORD_COUNTS_SQL)


def test_top_hashtags_matches_sql(spark, sf001):
    assert_same(social.top_hashtags(spark, sf001), sf001, social.TOP_HASHTAGS_SQL)


def test_hashtag_entities_match_sql(spark, sf001):
    assert_same(social.hashtag_entity_counts(spark, sf001), sf001, social.HASHTAG_ENTITY_COUNTS_SQL)


def test_english_posts_match_sql(spark, sf001):
    assert_same(social.english_posts(spark, sf001), sf001, social.ENGLISH_POSTS_SQL)


def test_reshared_posts_match_sql(spark, sf001):
    assert_same(social.reshared_posts(spark, sf001), sf001, social.RESHARED_POSTS_SQL)


def test_trending_matches_sql(spark, sf001):
    assert_same(social.trending_hashtags_batch(spark, sf001), sf001, social.TRENDING_HASHTAGS_SQL)


def test_sliding_window_fixture(spark):
    # A made-up post for the test.
    posts = spark.createDataFrame(
        [(1, 7, "1970-01-01 00:01:02", "1970-01-01 00:01:02", "en", "#a #a #b", 0, None)],
        "post_id long, user_id long, created_at string, received_at string, lang string, text string, "
        "retweet_count int, hashtags array<string>",
    ).withColumn("created_at", F.to_timestamp("created_at")).withColumn("received_at", F.to_timestamp("received_at"))
    out = P.windowed_hashtag_counts(posts).collect()
    starts = sorted({r.window_start.second + 60 * r.window_start.minute for r in out})
    assert starts == [35, 40, 45, 50, 55, 60]
    assert all((r.tag, r.n) in {("#a", 2), ("#b", 1)} for r in out)
    assert len(out) == 12


def test_redelivery_keeps_latest(spark):
    # Made-up deliveries for the test.
    rows = [
        (1, 7, "2026-03-02 00:00:00", "2026-03-02 00:00:05", "en", "x", 1, ["A"]),
        (1, 7, "2026-03-02 00:00:00", "2026-03-02 00:10:00", "en", "x", None, ["B"]),
        (1, 7, "2026-03-02 00:00:00", "2026-03-02 00:10:00", "en", "x", 3, ["C"]),
        (2, 8, "2026-03-02 00:00:00", "2026-03-02 00:00:00", None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "post_id long, user_id long, created_at string, received_at string, "
                               "lang string, text string, retweet_count int, hashtags array<string>")
    df = df.withColumn("created_at", F.to_timestamp("created_at")).withColumn("received_at", F.to_timestamp("received_at"))
    got = {r.post_id: r for r in P.current_posts(df).collect()}
    assert got[1].hashtags == ["C"] and got[1].retweet_count == 3
    assert got[2].text is None
