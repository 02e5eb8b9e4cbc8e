"""Post sentiment from a word lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.sentiment import Lexicon, class_by_join, sentiment_class
from quarry.functions.text import hashtags
from quarry.operators import sentiment as SE
from quarry.operators.posts import current_posts
from quarry.plans.social import CURRENT_POSTS_SQL
from quarry.operators.textml import TermRules
from quarry.plans.text import load_text_model
from quarry.sources.tables import load


# Sentences, words, lexicon weights with negation, longest sentence, class.
SENTIMENT_CTES_SQL = r""", lex as (
  select lower(regexp_replace(word, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) as w, avg(weight) as weight
  from lexicon where list = 'sentiment' and weight is not null group by 1),
neg as (
  select distinct lower(regexp_replace(word, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) as w
  from lexicon where list = 'negation'),
pieces as (
  select post_id, unnest(regexp_split_to_array(text, '[.!?\r\n]+')) as s,
         unnest(range(1, len(regexp_split_to_array(text, '[.!?\r\n]+')) + 1)) as si
  from current_posts where text is not null),
sents as (select post_id, si, s from pieces where regexp_matches(s, '\p{L}')),
words as (
  select post_id, si, unnest(regexp_extract_all(lower(s), '\p{L}+')) as w,
         unnest(range(1, len(regexp_extract_all(lower(s), '\p{L}+')) + 1)) as wi
  from sents),
scored_words as (
  select words.post_id, words.si, words.wi, coalesce(lex.weight, 0) as weight,
         lag(words.w) over (partition by words.post_id, words.si order by words.wi) as prev
  from words left join lex on lex.w = words.w),
sent_scores as (
  select s.post_id, s.si, length(regexp_replace(s.s, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) as len,
         coalesce(sum(case when sw.prev in (select w from neg) then -sw.weight else sw.weight end), 0) as score
  from sents s left join scored_words sw on sw.post_id = s.post_id and sw.si = s.si
  group by s.post_id, s.si, s.s),
longest as (
  select post_id, score from (
    select *, row_number() over (partition by post_id order by len desc, si) as rn from sent_scores) where rn = 1),
classes as (
  select post_id, cast(case when score <= -2 then 0 when score < 0 then 1 when score = 0 then 2
                            when score < 2 then 3 else 4 end as integer) as c from longest)
"""

POST_SENTIMENT_SQL = CURRENT_POSTS_SQL + SENTIMENT_CTES_SQL + """
select p.post_id, c.c as sentiment_class,
       ['very negative', 'negative', 'neutral', 'positive', 'very positive'][c.c + 1] as sentiment_label,
       cast([0, 1, -1, 3, 4][c.c + 1] as integer) as sentiment_code, cast(c.c + 1 as double) as rating
from current_posts p left join classes c using (post_id)
"""

STREAM_SENTIMENT_SQL = CURRENT_POSTS_SQL.replace("from posts)", "from posts where lang = 'en')") \
    + SENTIMENT_CTES_SQL + """
select p.post_id, p.text,
       case when c.c <> 2 then ['very negative', 'negative', 'neutral', 'positive', 'very positive'][c.c + 1]
       end as sentiment_label
from current_posts p left join classes c using (post_id)
"""


HASHTAG_SENTIMENT_SQL = CURRENT_POSTS_SQL + SENTIMENT_CTES_SQL + """
, tags as (
  select distinct post_id, unnest(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) as tag
  from current_posts where text is not null)
select t.tag, count(*) as n_posts, count(c.c) as n_scored, avg(c.c + 1) as mean_rating,
       avg(case when c.c is not null then cast(c.c >= 3 as double) end) as positive_share
from tags t left join classes c using (post_id) group by t.tag
"""


def post_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Class, label, code and rating of every distinct post."""
    lex = Lexicon.from_table(load(spark, root, "lexicon"))
    posts = current_posts(load(spark, root, "posts").select("post_id", "received_at", "retweet_count", "text"))
    return SE.post_sentiment(posts, lex)


def hashtag_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Mean lexicon sentiment of the posts carrying each hashtag.

    One row per '#' token (as the trend jobs define tags): the number of
    distinct posts with the tag, how many of them have a sentiment class,
    their mean rating (class + 1) and the share rated positive (class 3 or 4).
    """
    lex = Lexicon.from_table(load(spark, root, "lexicon"))
    posts = current_posts(load(spark, root, "posts").select("post_id", "received_at", "retweet_count", "text"))
    if lex.literal:
        scored = posts.select("post_id", F.array_distinct(hashtags("text")).alias("tags"),
                              sentiment_class("text", lex).alias("c"))
    else:
        classes = class_by_join(posts.where(F.col("text").isNotNull()), "post_id", "text", lex)
        scored = posts.select("post_id", F.array_distinct(hashtags("text")).alias("tags")) \
            .join(classes.withColumnRenamed("sentiment_class", "c"), "post_id", "left")
    per_tag = scored.select("post_id", "c", F.explode("tags").alias("tag"))
    return per_tag.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count("c").alias("n_scored"),
        F.avg(F.col("c") + 1).alias("mean_rating"),
        F.avg(F.when(F.col("c").isNotNull(), (F.col("c") >= 3).cast("double"))).alias("positive_share"))


def topic_sentiment_trend(spark: SparkSession, root: str) -> DataFrame:
    """Posts, rated posts and mean rating of each topic and hour, over English posts.

    Topics come from the saved text classifier, which is fitted only if there is none.
    """
    lexicon = load(spark, root, "lexicon")
    posts = current_posts(load(spark, root, "posts").select("post_id", "created_at", "received_at", "retweet_count", "lang", "text")) \
        .where("lang = 'en' and text is not null").select("post_id", F.date_trunc("hour", "created_at").alias("hour_start"), "text").persist()
    topics = load_text_model(spark, root).predict(posts, TermRules.from_lexicon(lexicon), key="post_id")
    ratings = SE.post_sentiment(posts, Lexicon.from_table(lexicon)).select("post_id", "rating")
    return posts.select("post_id", "hour_start").join(topics, "post_id").join(ratings, "post_id") \
        .groupBy("hour_start", F.col("predicted").alias("topic")) \
        .agg(F.count("*").alias("n"), F.count("rating").alias("n_rated"), F.avg("rating").alias("mean_rating"))
