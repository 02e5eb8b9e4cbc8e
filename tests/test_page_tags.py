"""Tags and words of web pages and posts are cut the same way everywhere."""

import pytest

from quarry.functions.sentiment import Lexicon
from quarry.operators.sentiment import post_sentiment, stream_labels

HTML = "page_id long, html string"


def test_labels_with_a_long_word_list(spark):
    words = [("good", "sentiment", "en", 1.0, None), ("not", "negation", "en", None, None)]
    lexicon = spark.createDataFrame(words, "word string, list string, lang string, weight double, target string")
    posts = spark.createDataFrame([(1, "good"), (1, "not good"), (2, "good"), (3, "soup"), (4, None)], "post_id long, text string")
    short, long = (sorted(stream_labels(posts, Lexicon.from_table(lexicon, n)).collect(), key=str) for n in (100, 0))
    assert short == long and len(long) == 5
