"""Post-feed jobs: counts, top tags and sliding-window trends (batch forms).

The streaming jobs of the same names live in :mod:`quarry.streaming.posts`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import posts as P
from quarry.sources.tables import load

# One current row per post: latest delivery, then larger retweet count.
CURRENT_POSTS_SQL = """
with current_posts as (
  select * from (
    select *, row_number() over (partition by post_id
              order by received_at desc, retweet_count desc nulls last) as rn
    from posts) where rn = 1)
"""

WORD_COUNTS_SQL = CURRENT_POSTS_SQL + """
select w as word, count(*) as n
from (select unnest(list_filter(string_split(text, ' '), lambda x: x <> '')) as w from current_posts)
group by w
"""

TOP_HASHTAGS_SQL = CURRENT_POSTS_SQL + """
, tags as (
  select w as tag, count(*) as n
  from (select unnest(list_filter(string_split(text, ' '), lambda x: x <> '')) as w from current_posts)
  where starts_with(w, '#') group by w)
select cast(row_number() over (order by n desc, tag) as integer) as rank, tag, n
from tags order by n desc, tag limit 10
"""

HASHTAG_ENTITY_COUNTS_SQL = CURRENT_POSTS_SQL + """
select tag, count(*) as n
from (select unnest(hashtags) as tag from current_posts)
where tag is not null group by tag
"""

ENGLISH_POSTS_SQL = CURRENT_POSTS_SQL.replace("from posts)", "from posts where lang = 'en')") + """
select post_id, text from current_posts
"""

RESHARED_POSTS_SQL = CURRENT_POSTS_SQL + """
select post_id, retweet_count from current_posts where retweet_count >= 1
"""

WINDOWED_HASHTAG_COUNTS_SQL = CURRENT_POSTS_SQL + """
, tags as (
  select created_at, w as tag
  from (select created_at, unnest(list_filter(string_split(text, ' '), lambda x: x <> '')) as w
        from current_posts)
  where starts_with(w, '#')),
windows as (
  select to_timestamp((floor(epoch_us(created_at) / 5000000) - i) * 5) as window_start, tag
  from tags, range(6) t(i))
select window_start, window_start + interval 30 second as window_end, tag, count(*) as n
from windows group by window_start, tag
"""

TRENDING_HASHTAGS_SQL = WINDOWED_HASHTAG_COUNTS_SQL.replace(
    "select window_start, window_start + interval 30 second as window_end, tag, count(*) as n\nfrom windows group by window_start, tag",
    """, counts as (
  select window_start, window_start + interval 30 second as window_end, tag, count(*) as n
  from windows group by window_start, tag),
ranked as (
  select *, cast(row_number() over (partition by window_start order by n desc, tag) as integer) as rank,
         count(*) over (partition by window_start) as distinct_tags
  from counts)
select window_start, window_end, rank, tag, n, distinct_tags from ranked where rank <= 10""")

WINDOWED_WORD_COUNTS_SQL = """
select to_timestamp(floor(epoch_us(created_at) / 1000000)) as window_start,
       to_timestamp(floor(epoch_us(created_at) / 1000000) + 1) as window_end,
       w as word, count(*) as n
from (select created_at, unnest(list_filter(string_split(text, ' '), lambda x: x <> '')) as w
      from posts where text is not null)
group by all
"""


def word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every space-separated word over all distinct posts."""
    return P.word_counts(load(spark, root, "posts"))


def top_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent hashtags over all distinct posts."""
    return P.top_hashtags(load(spark, root, "posts"))


def hashtag_entity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every structured hashtag entity over all distinct posts."""
    return P.hashtag_entity_counts(load(spark, root, "posts"))


def english_posts(spark: SparkSession, root: str, lang: str = "en") -> DataFrame:
    """Distinct posts in language ``lang`` with their text."""
    return P.english_posts(load(spark, root, "posts"), lang)


def reshared_posts(spark: SparkSession, root: str, min_count: int = 1) -> DataFrame:
    """Posts whose current delivery was reshared at least ``min_count`` times."""
    return P.reshared_posts(load(spark, root, "posts"), min_count)


def trending_hashtags_batch(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 hashtags per 30 s window sliding every 5 s, over the whole table."""
    return P.trending_hashtags(load(spark, root, "posts"))
