import pytest

from quarry.plans import feeds
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["weather_flatten", "sensor_geo_cells", "sensor_log_ingest", "media_collection",
                                  "media_post_ratings"])
def test_feed_jobs_sql(spark, sf001, name):
    assert_same(getattr(feeds, name)(spark, sf001), sf001, getattr(feeds, name.upper() + "_SQL"))


def test_weather_rounding(spark):
    from pyspark.sql import functions as F

    from quarry.functions.payloads import kelvin_to_celsius
    got = spark.range(1).select(kelvin_to_celsius(F.lit(300.0)).alias("c")).first().c
    assert got == 26.85


def test_annotations(spark):
    # Made-up annotation bodies for the test, one malformed.
    rows = [(1, "annotation", "keywords", 1, None, 200,
             "<results><status> OK </status><k><text>a &amp; b</text></k><text>  c </text></results>"),
            (2, "annotation", "text", 2, None, 200, "<results><status>ERROR</status><text>x</text></results>"),
            (3, "annotation", "text", 2, None, 200, "<results><status>OK</status><text>broken"),
            (3, "annotation", "text", 2, None, 200, "<results><status>OK</status><text>broken")]
    from quarry.operators.feeds import parse_annotations
    from quarry.sources.tables import API_RESPONSES
    df = spark.createDataFrame(rows, API_RESPONSES)
    got = {r.response_id: (r.status, r.ok, r.texts) for r in parse_annotations(df).collect()}
    assert got == {1: ("OK", True, ["a & b", "  c "]), 2: ("ERROR", False, []), 3: (None, False, None)}


def test_media_posts_run(spark, sf001):
    posts = feeds.media_collection(spark, sf001)
    rows = posts.collect()
    assert len({r.media_id for r in rows}) == len(rows)
    assert all(r.url.startswith("http") for r in rows)
    ratings = feeds.media_post_ratings(spark, sf001).collect()
    assert all(1 <= r.user_bucket <= 26 and 1.0 <= r.rating <= 5.0 for r in ratings)
    recs = feeds.media_sentiment_recommendation(spark, sf001).collect()
    rated = {(r.user_bucket, r.tag_id) for r in ratings}
    assert all((r.user_bucket, r.tag_id) not in rated for r in recs)


def test_sensor_hourly_summary_sql(spark, sf001):
    assert_same(feeds.sensor_hourly_summary(spark, sf001), sf001, feeds.SENSOR_HOURLY_SUMMARY_SQL)


def test_hashtag_sentiment_consistent(spark, sf001):
    from quarry.plans import sentiment
    rows = sentiment.hashtag_sentiment(spark, sf001).collect()
    assert rows and all(r.n_scored <= r.n_posts for r in rows)
    assert all(r.mean_rating is None or 1.0 <= r.mean_rating <= 5.0 for r in rows)
    assert all(r.positive_share is None or 0.0 <= r.positive_share <= 1.0 for r in rows)


def test_jobs_pin_utc(spark, sf001):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = feeds.sensor_log_ingest(spark, sf001)
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
        assert_same(got, sf001, feeds.SENSOR_LOG_INGEST_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_shuffle_partitions_only_grow(spark, sf001, monkeypatch):
    from quarry.sources import tables
    before = spark.conf.get("spark.sql.shuffle.partitions")
    tables.load(spark, sf001, "posts")
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    monkeypatch.setattr(tables, "BYTES_PER_PARTITION", 1024)
    try:
        tables.load(spark, sf001, "posts")
        assert int(spark.conf.get("spark.sql.shuffle.partitions")) > int(before)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
