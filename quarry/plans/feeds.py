"""Jobs over outside-service responses and phone sensor logs."""

from __future__ import annotations

import hashlib

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.sentiment import Lexicon, class_by_join, class_rating, sentiment_class
from quarry.functions.text import initial_bucket, letters_only
from quarry.operators import feeds as FD
from quarry.plans.sentiment import SENTIMENT_CTES_SQL
from quarry.operators import recommend as REC
from quarry.operators import sensors as S
from quarry.session import job_dir, work_dir
from quarry.sources.sinks import write_delimited, write_report
from quarry.sources.tables import load, table_path

WEATHER_FLATTEN_SQL = """
with w as (
  select distinct on (response_id) response_id, query as city, try_cast(body as json) as j
  from api_responses where source = 'weather' and status = 200)
select response_id, city, j->'weather'->0->>'description' as description,
       floor((cast(j->'main'->>'temp' as double) - 273.15) * 100 + 0.5) / 100 as temp_c,
       floor((cast(j->'main'->>'temp_min' as double) - 273.15) * 100 + 0.5) / 100 as temp_min_c,
       floor((cast(j->'main'->>'temp_max' as double) - 273.15) * 100 + 0.5) / 100 as temp_max_c,
       cast(j->'main'->>'pressure' as double) as pressure,
       cast(j->'main'->>'humidity' as double) as humidity,
       cast(j->'wind'->>'speed' as double) as wind_speed
from w where j is not null
"""

MEDIA_COLLECTION_SQL = r"""
with m as (
  select distinct on (response_id) response_id, query as tag, query_id as tag_id, fetched_at,
         try_cast(body as json) as j
  from api_responses where source = 'media' and status = 200),
ok as (select * from m where j is not null and json_type(j) = 'OBJECT' and json_type(j->'data') = 'ARRAY'),
el as (select response_id, tag, tag_id, fetched_at, j,
              unnest(range(cast(json_array_length(j->'data') as bigint))) as pos from ok),
flat as (
  select response_id, tag, tag_id, fetched_at, pos, json_extract(j, concat('$.data[', pos, ']')) as p from el),
posts as (
  select response_id, tag, tag_id, fetched_at, pos, p->>'id' as media_id, p->'user'->>'username' as username,
         p->'caption'->>'text' as caption, p->'images'->'standard_resolution'->>'url' as url
  from flat),
valid as (
  select * from posts
  where media_id is not null and regexp_full_match(url, '(?i)https?://[^/?#\s]+([/?#].*)?')),
firsts as (
  select * from (select *, row_number() over (partition by media_id order by fetched_at, response_id, pos) as k
                 from valid) where k = 1)
select media_id, tag, tag_id,
       cast(row_number() over (partition by tag order by fetched_at, response_id, pos) as integer) as n,
       username, caption, url
from firsts
"""

MEDIA_POST_RATINGS_SQL = "with collected as (" + MEDIA_COLLECTION_SQL.strip() + """
),
current_posts as (
  select media_id as post_id, lower(regexp_replace(caption, '[^a-zA-Z]', ' ', 'g')) as text,
         lower(regexp_replace(coalesce(username, ''), '[^a-zA-Z]', '', 'g')) as name, tag_id
  from collected where caption is not null)
""" + SENTIMENT_CTES_SQL + """
select p.post_id as media_id, cast(ascii(p.name) - 96 as integer) as user_bucket, p.tag_id,
       cast(c.c + 1 as double) as rating
from current_posts p join classes c using (post_id)
where length(p.name) > 0
"""

SENSOR_GEO_CELLS_SQL = """
select device_id, cast(trunc(lat) as integer) as cell_lat, cast(trunc(lon) as integer) as cell_lon,
       count(*) as n
from sensor_log where lat is not null and lon is not null group by all
"""

SENSOR_LOG_INGEST_SQL = r"""
with t as (
  select *, regexp_replace(recorded, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') as s from sensor_log),
u as (
  select *, case when length(s) >= 2 and starts_with(s, '"') and ends_with(s, '"')
                 then s[2:length(s) - 1] else s end as inner_ts from t)
select device_id, sensor, try_strptime(inner_ts, '%Y%m%d_%H%M%S')::timestamptz as ts, value, lat, lon
from u where regexp_full_match(inner_ts, '[0-9]{8}_[0-9]{6}')
  and try_strptime(inner_ts, '%Y%m%d_%H%M%S') is not null
"""

SENSOR_HOURLY_SUMMARY_SQL = "with readings as (" + SENSOR_LOG_INGEST_SQL + """)
select device_id, date_trunc('hour', ts) as hour_start,
       count(case when sensor = 'heart_rate' and value > 0 then value end) as hr_readings,
       avg(case when sensor = 'heart_rate' and value > 0 then value end) as hr_mean,
       min(case when sensor = 'heart_rate' and value > 0 then value end) as hr_min,
       max(case when sensor = 'heart_rate' and value > 0 then value end) as hr_max,
       max(case when sensor = 'step_counter' then value end)
         - min(case when sensor = 'step_counter' then value end) as steps
from readings group by all
"""


def weather_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per successful weather response, temperatures in Celsius."""
    return FD.flatten_weather(load(spark, root, "api_responses"))


def media_collection(spark: SparkSession, root: str) -> DataFrame:
    """Media posts with valid links, numbered per tag and filed by tag."""
    responses = load(spark, root, "api_responses")
    out = job_dir(spark, "media_collection", table_path(root, "api_responses"))
    status = FD.media_responses(responses).agg(F.count(F.when(~F.col("usable"), 1)).alias("skipped")).first()
    posts = FD.flatten_media_posts(responses).checkpoint(eager=True)
    write_delimited(posts.select("username", "caption", "tag", "tag_id", "url", "n", "media_id"),
                    f"{out}/posts", sep=";", header=True, partition_by=["tag"], quote_all=True, mode="overwrite")
    write_report(spark, f"{out}/report", skipped_responses=status["skipped"])
    return posts


def _media_ratings(spark, root):
    responses = load(spark, root, "api_responses")
    lex = Lexicon.from_table(load(spark, root, "lexicon"))
    posts = FD.flatten_media_posts(responses)
    caption = letters_only("caption", " ")
    if lex.literal:
        rated = posts.select("media_id", initial_bucket("username").alias("user_bucket"), "tag_id",
                             class_rating(sentiment_class(caption, lex)).alias("rating"))
    else:
        cleaned = posts.select("media_id", caption.alias("text")).where(F.col("text").isNotNull())
        classes = class_by_join(cleaned, "media_id", "text", lex)
        rated = posts.select("media_id", initial_bucket("username").alias("user_bucket"), "tag_id") \
            .join(classes, "media_id", "left").select(
                "media_id", "user_bucket", "tag_id", class_rating(F.col("sentiment_class")).alias("rating"))
    return rated.where(F.col("user_bucket").isNotNull() & F.col("rating").isNotNull())


def media_post_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Each collected media post as (user group from the name initial, tag, caption sentiment rating)."""
    return _media_ratings(spark, root)


def media_sentiment_recommendation(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Rank unrated tags for each user group from sentiment-derived ratings.

    User groups (26) and tags are few, so every group asks the model for all
    tags; rated pairs are then removed, which keeps the ranking exact.
    """
    ratings = _media_ratings(spark, root).persist()
    model = ALS(rank=12, maxIter=20, regParam=0.1, userCol="user_bucket", itemCol="tag_id",
                ratingCol="rating", seed=42, coldStartStrategy="nan").fit(ratings)
    n_tags = ratings.select("tag_id").distinct().count()
    recs = model.recommendForAllUsers(int(n_tags)).select(
        "user_bucket", F.explode("recommendations").alias("r")).select(
        "user_bucket", F.col("r.tag_id").alias("tag_id"), F.col("r.rating").cast("double").alias("predicted"))
    top = REC.top_unrated(recs, ratings, n, user="user_bucket", item="tag_id")
    return top.select(F.col("user_bucket").cast("int"), "rank_no", F.col("tag_id").cast("int"), "predicted")


def parse_annotations(spark: SparkSession, root: str) -> DataFrame:
    """Status, OK flag and extracted text values of each annotation XML response."""
    return FD.parse_annotations(load(spark, root, "api_responses"))


def sensor_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Parsed readings appended per sensor; bad timestamps quarantined."""
    source = table_path(root, "sensor_log")
    log = S.with_parsed_ts(load(spark, root, "sensor_log")).persist()
    out = job_dir(spark, "sensor_log_ingest", source)
    log.where(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine")
    good = log.where(F.col("reject_reason").isNull()).select(*S.SENSOR_COLUMNS)
    stored = append_by_sensor(spark, good, f"{work_dir(spark)}/quarry/sensor_readings", source)
    log.unpersist()
    return stored


def append_by_sensor(spark: SparkSession, readings: DataFrame, path: str, source: str) -> DataFrame:
    """Append readings to one folder per sensor, tagged by their source.

    Dynamic partition overwrite replaces only this source's partitions, so
    re-ingesting the same log never duplicates readings while other logs'
    readings stay.  Returns this source's readings.
    """
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    readings.withColumn("source_log", F.lit(tag)).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("sensor", "source_log").parquet(path)
    return spark.read.parquet(path).where(F.col("source_log") == tag).select(*S.SENSOR_COLUMNS)


def sensor_hourly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Heart rate (glitches and session-start zeros left out) and steps per device and hour."""
    return S.hourly_summary(S.with_parsed_ts(load(spark, root, "sensor_log")))


def sensor_geo_cells(spark: SparkSession, root: str) -> DataFrame:
    """Location readings per device in whole-degree latitude/longitude cells."""
    return S.geo_cells(load(spark, root, "sensor_log"))
