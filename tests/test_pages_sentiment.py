import math
import re
from collections import Counter

from quarry.functions.sentiment import LABELS, Lexicon
from quarry.plans import sentiment
from quarry.sources.tables import load
from tests.oracle import assert_same

LETTERS = re.compile(r"[^\W\d_]+")


def _lexicon(spark, root):
    lex = load(spark, root, "lexicon").collect()
    stops = {r.word.strip().lower() for r in lex if r.list == "stop"}
    return lex, stops


def test_post_sentiment_brute_force(spark, sf001):
    lex_rows, _ = _lexicon(spark, sf001)
    weights = {}
    for r in lex_rows:
        if r.list == "sentiment" and r.weight is not None:
            weights.setdefault(r.word.strip().lower(), []).append(r.weight)
    weights = {w: sum(v) / len(v) for w, v in weights.items()}
    negators = {r.word.strip().lower() for r in lex_rows if r.list == "negation"}

    def classify(text):
        if text is None:
            return None
        best = None
        for piece in re.split(r"[.!?\r\n]+", text):
            if not LETTERS.search(piece) and not re.search(r"[^\W\d_]", piece):
                continue
            words = LETTERS.findall(piece.lower())
            score = 0.0
            for i, w in enumerate(words):
                v = weights.get(w, 0.0)
                score += -v if i > 0 and words[i - 1] in negators else v
            length = len(piece.strip())
            if best is None or length > best[0]:
                best = (length, score)
        if best is None:
            return None
        s = best[1]
        return 0 if s <= -2 else 1 if s < 0 else 2 if s == 0 else 3 if s < 2 else 4

    posts = {r.post_id: r.text for r in load(spark, sf001, "posts").collect()}
    got = {r.post_id: (r.sentiment_class, r.sentiment_label) for r in sentiment.post_sentiment(spark, sf001).collect()}
    assert set(got) == set(posts)
    bad = [(p, posts[p], got[p]) for p in posts if got[p][0] != classify(posts[p])]
    assert not bad, bad[:3]
    assert all(lbl == (None if c is None else LABELS[c]) for c, lbl in got.values())


def test_lexicon_from_table(spark, sf001):
    lex = Lexicon.from_table(load(spark, sf001, "lexicon"))
    assert lex.weights and lex.negators


def test_post_sentiment_sql(spark, sf001):
    assert_same(sentiment.post_sentiment(spark, sf001), sf001, sentiment.POST_SENTIMENT_SQL)


def test_stream_sentiment_sql(spark, sf001):
    from quarry.streaming import posts as streams
    assert_same(streams.stream_sentiment(spark, sf001), sf001, sentiment.STREAM_SENTIMENT_SQL)


def test_hashtag_sentiment_sql(spark, sf001):
    assert_same(sentiment.hashtag_sentiment(spark, sf001), sf001, sentiment.HASHTAG_SENTIMENT_SQL)


def test_sentiment_join_path_matches_literal(spark, sf001):
    from quarry.operators.posts import current_posts
    from quarry.operators import sentiment as SE
    lexicon = load(spark, sf001, "lexicon")
    posts = current_posts(load(spark, sf001, "posts").select("post_id", "received_at", "retweet_count", "text"))
    literal = SE.post_sentiment(posts, Lexicon.from_table(lexicon))
    joined_lex = Lexicon.from_table(lexicon, max_literal=1)
    assert not joined_lex.literal
    joined = SE.post_sentiment(posts, joined_lex)
    assert literal.exceptAll(joined).count() == 0 and joined.exceptAll(literal).count() == 0


def test_hashtag_and_media_join_paths(spark, sf001, monkeypatch):
    from quarry.functions import sentiment as FS
    from quarry.plans import feeds
    literal_tags = sentiment.hashtag_sentiment(spark, sf001).collect()
    literal_media = feeds.media_post_ratings(spark, sf001).collect()
    original = FS.Lexicon.from_table.__func__
    monkeypatch.setattr(FS.Lexicon, "from_table", classmethod(lambda cls, t, max_literal=1: original(cls, t, 1)))
    joined_tags = sentiment.hashtag_sentiment(spark, sf001).collect()
    joined_media = feeds.media_post_ratings(spark, sf001).collect()
    def key(r):
        return tuple("" if v is None else (round(v, 9) if isinstance(v, float) else v) for v in r)
    assert sorted(map(key, literal_tags)) == sorted(map(key, joined_tags))
    assert sorted(map(key, literal_media)) == sorted(map(key, joined_media))
