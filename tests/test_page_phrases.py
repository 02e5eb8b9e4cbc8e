"""Microformats, and sentiment toward phrases of a page."""

import math

from quarry.functions.sentiment import Lexicon
from quarry.operators.microformats import microformats
from quarry.operators.sentiment import phrase_sentiment
from quarry.plans.sentiment import topic_sentiment_trend


def test_microformats(spark):
    html = """<div class='h-entry x'><P CLASS="p-name p-name e-title" title="a > b">One &amp;&nbsp; <b>two</b></p>
        <div class="p-author h-card"><a class="u-url p-name" HREF="/a?b=1&amp;c=2&copy=3">Ann</a><img class=u-photo src='p.png'><span class="u-uid">id 1</span></div>
        <time class="dt-published">now</time><br class="p-empty"></div><p class="p-name">outside</p><div class="h-feed"></div>
        <script><i class="h-card"></i></script><!-- <i class="h-card"></i> --><section class="h-review h-card"><i class="p-rating">5</i>"""
    rows = microformats(spark.createDataFrame([(1, html), (2, None), (3, "")], "page_id long, html string")).collect()
    assert sorted(tuple(r)[1:] for r in rows) == sorted([
        (1, "h-entry", 1, "p-name", "One & two"), (1, "h-entry", 2, "e-title", "One & two"),
        (1, "h-entry", 3, "p-author", "Annid 1"), (1, "h-entry", 4, "dt-published", "now"), (1, "h-entry", 5, "p-empty", ""),
        (2, "h-card", 1, "u-url", "/a?b=1&c=2&copy=3"), (2, "h-card", 2, "p-name", "Ann"), (2, "h-card", 3, "u-photo", "p.png"),
        (2, "h-card", 4, "u-uid", "id 1"), (4, "h-review", 1, "p-rating", "5")])


def test_phrase_sentiment(spark):
    lexicon = spark.createDataFrame([("good", "sentiment", "en", 1.0, None), ("bad", "sentiment", "en", -2.0, None)],
                                    "word string, list string, lang string, weight double, target string")
    texts = spark.createDataFrame([(1, "Good Ann Lee. Bad soup! Ann Leeds had soup. SOUP good"), (2, None)], "page_id long, text string")
    phrases = [(1, "keyword", "soup"), (1, "entity", "Ann Lee"), (1, "entity", "soup"), (1, "keyword", "ann lee"), (2, "keyword", "soup")]
    got = phrase_sentiment(texts, spark.createDataFrame(phrases, "page_id long, kind string, phrase string"), Lexicon.from_table(lexicon)).collect()
    assert sorted(tuple(r)[1:] for r in got if r.page_id == 1) == [
        ("entity", "Ann Lee", 1, 1.0, "positive"), ("entity", "soup", 2, -1.0, "negative"),
        ("keyword", "ann lee", 0, None, None), ("keyword", "soup", 3, -1 / 3, "negative")]
    assert [tuple(r)[3:] for r in got if r.page_id == 2] == [(0, None, None)]


def test_topic_trend_covers_every_english_post(spark, sf001):
    rows = topic_sentiment_trend(spark, sf001).collect()
    posts = spark.read.parquet(f"{sf001}/posts.parquet").where("lang = 'en' and text is not null")
    # Deliveries of a post can differ, so posts that are English in any of them bound the sum.
    assert 0.97 * posts.select("post_id").distinct().count() <= sum(r.n for r in rows) <= posts.select("post_id").distinct().count()
    assert all(r.n_rated <= r.n and (r.mean_rating is None or 1 <= r.mean_rating <= 5 and not math.isnan(r.mean_rating)) for r in rows)
    assert {r.topic for r in rows} == {"Movies", "Restaurants", "Sports"}
