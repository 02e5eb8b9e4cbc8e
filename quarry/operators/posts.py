"""Post-feed operators: redelivery merge, word and hashtag counts, trends.

The feed redelivers posts, so most operators first reduce it to one current
row per ``post_id`` (:func:`current_posts`).  Counting then explodes tokens
and aggregates with Spark's partial (map-side) + final hash aggregation, so
the shuffle carries one row per distinct key per partition, not per token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import hashtags, space_tokens

POST_COLUMNS = ["post_id", "user_id", "created_at", "received_at", "lang", "text", "retweet_count", "hashtags"]


def current_posts(posts: DataFrame) -> DataFrame:
    """One row per post_id: the delivery with the greatest received_at.

    On equal received_at the greater retweet_count wins (null lowest).  All
    columns are copied from the chosen delivery.  One shuffle on post_id.
    """
    cols = [c for c in POST_COLUMNS if c in posts.columns]
    order = F.struct(F.col("received_at"), F.col("retweet_count"))
    picked = posts.groupBy("post_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols if c != "post_id"]), order).alias("p"))
    return picked.select("post_id", *[F.col(f"p.{c}").alias(c) for c in cols if c != "post_id"])


def word_counts(posts: DataFrame) -> DataFrame:
    """Occurrences of each space-separated word over all distinct posts."""
    words = current_posts(posts.select("post_id", "received_at", "retweet_count", "text")) \
        .select(F.explode(space_tokens("text")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def hashtag_counts(posts: DataFrame) -> DataFrame:
    """Occurrences of each '#' token over all distinct posts."""
    tags = current_posts(posts.select("post_id", "received_at", "retweet_count", hashtags("text").alias("hashtags"))) \
        .select(F.explode("hashtags").alias("tag"))
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))


def top_k(counts: DataFrame, k: int = 10, key: str = "tag", score: str = "n") -> DataFrame:
    """The ``k`` rows of highest ``score``, ties by ``key`` ascending, ranked.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each partition keeps
    its own top ``k`` and only those reach the final merge.
    """
    top = counts.orderBy(F.col(score).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(score).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, score)


def top_hashtags(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent hashtags, ranked."""
    return top_k(hashtag_counts(posts), k)


def hashtag_entity_counts(posts: DataFrame) -> DataFrame:
    """Counts of the structured hashtag entities of each post's kept delivery."""
    current = current_posts(posts.select("post_id", "received_at", "retweet_count", "hashtags"))
    tags = current.select(F.explode("hashtags").alias("tag")).where(F.col("tag").isNotNull())
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))


def english_posts(posts: DataFrame, lang: str = "en") -> DataFrame:
    """Distinct posts whose lang equals ``lang`` exactly, with their text."""
    kept = posts.where(F.col("lang") == F.lit(lang))
    return current_posts(kept.select("post_id", "received_at", "retweet_count", "text")).select("post_id", "text")


def reshared_posts(posts: DataFrame, min_count: int = 1) -> DataFrame:
    """Posts whose kept delivery has retweet_count >= ``min_count``."""
    current = current_posts(posts.select("post_id", "received_at", "retweet_count"))
    return current.where(F.col("retweet_count") >= F.lit(min_count)).select("post_id", "retweet_count")


def window_counts(tokens: DataFrame, ts: str, token: str, size: str, slide: str | None = None) -> DataFrame:
    """Occurrences of each token per epoch-aligned event-time window."""
    win = F.window(F.col(ts), size, slide) if slide else F.window(F.col(ts), size)
    counted = tokens.groupBy(win.alias("w"), F.col(token)).agg(F.count(F.lit(1)).alias("n"))
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), token, "n")


def windowed_hashtag_counts(posts: DataFrame, size: str = "30 seconds", slide: str = "5 seconds") -> DataFrame:
    """Hashtag occurrences per sliding window over distinct posts."""
    current = current_posts(posts.select("post_id", "received_at", "retweet_count", "created_at", hashtags("text").alias("hashtags")))
    tags = current.select("created_at", F.explode("hashtags").alias("tag"))
    return window_counts(tags, "created_at", "tag", size, slide)


def rank_windows(counts: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` tags per window plus the number of distinct tags per window.

    ``row_number() <= k`` over a window partitioned by window start is planned
    with a WindowGroupLimit, so each partition trims to ``k`` before sorting.
    """
    ranked = Window.partitionBy("window_start").orderBy(F.col("n").desc(), F.col("tag").asc())
    distinct = counts.groupBy("window_start").agg(F.count(F.lit(1)).alias("distinct_tags"))
    top = counts.withColumn("rank", F.row_number().over(ranked).cast("int")).where(F.col("rank") <= k)
    return top.join(distinct, "window_start").select(
        "window_start", "window_end", "rank", "tag", "n", "distinct_tags")


def trending_hashtags(posts: DataFrame, k: int = 10, size: str = "30 seconds", slide: str = "5 seconds") -> DataFrame:
    """Batch form of the trending job: top ``k`` tags per sliding window."""
    return rank_windows(windowed_hashtag_counts(posts, size, slide), k)


def windowed_word_counts(lines: DataFrame, ts: str = "created_at", size: str = "1 second") -> DataFrame:
    """Word counts per tumbling window; every line counts (no identity)."""
    words = lines.where(F.col("text").isNotNull()).select(ts, F.explode(space_tokens("text")).alias("word"))
    return window_counts(words, ts, "word", size)
