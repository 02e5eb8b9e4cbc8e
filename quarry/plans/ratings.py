"""Restaurant-rating jobs: ingest, upsert, splits, baselines and recommendation."""

from __future__ import annotations

import logging

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import format_ranking, join_ranked
from quarry.operators import ratings as R
from quarry.operators import recommend as REC
from quarry.operators.ordering import number_within
from quarry.operators.posts import current_posts
from quarry.operators.sizing import maybe_broadcast
from quarry.session import job_dir, stage_dir
from quarry.sources.sinks import keyed_merge, materialize, model_saved, save_model, write_outbox, write_report
from quarry.sources.tables import load, table_path

log = logging.getLogger("quarry")

# The account whose hand-entered profile ratings drive the single-user list.
PROFILE_USER = 2147483651

# Tuning grid in trial order: rank, regularisation, iterations.
ALS_GRID = [(rank, reg, iters) for rank in (8, 12) for reg in (0.1, 10.0) for iters in (10, 20)]

VALID_RATINGS_SQL = """
with valid as (
  select user_id, item_id, rating, ts, source from ratings
  where rating is not null and rating between 1 and 5
    and item_id in (select item_id from restaurants))
"""

RATINGS_INGEST_SQL = VALID_RATINGS_SQL + "select * from valid"

LATEST_RATINGS_SQL = VALID_RATINGS_SQL + """
select user_id, item_id, arg_max(rating, (ts, rating)) as rating, max(ts) as ts
from valid group by user_id, item_id
"""

RATING_SUMMARY_SQL = """
select count(*) as n_ratings, count(distinct user_id) as n_users, count(distinct item_id) as n_items
from ratings
"""

SPLIT_SQL = VALID_RATINGS_SQL + """
, split as (
  select *, case when source = 'profile' then 'train'
                 when ts % 10 <= 5 then 'train' when ts % 10 <= 7 then 'validation'
                 else 'test' end as split
  from valid)
"""

RATING_SPLIT_SQL = SPLIT_SQL + """
select s.split, coalesce(n_ratings, 0) as n_ratings, coalesce(n_users, 0) as n_users,
       coalesce(n_items, 0) as n_items
from (values ('train'), ('validation'), ('test')) s(split)
left join (select split, count(*) as n_ratings, count(distinct user_id) as n_users,
                  count(distinct item_id) as n_items from split group by split) c using (split)
"""

POSITIVE_RATINGS_SQL = """
select user_id, item_id, rating, ts from ratings where source = 'profile' and rating > 0
"""

MEAN_RATING_BASELINE_SQL = SPLIT_SQL + """
select (select avg(rating) from split where split <> 'test') as mean_rating,
       sqrt(avg(power((select avg(rating) from split where split <> 'test') - rating, 2))) as baseline_rmse,
       count(*) as n_test
from split where split = 'test'
"""

UNRATED_CANDIDATES_SQL = """
select item_id, name from restaurants
where item_id not in (select item_id from ratings where user_id = 2147483651)
"""

RESTAURANT_CATALOG_SQL = r"""
select item_id, name,
       list_filter(list_transform(string_split(coalesce(tags, ''), '|'),
                                  lambda t: regexp_replace(t, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')),
                   lambda t: t <> '') as tags
from restaurants
"""

RECOMMEND_BY_SEGMENT_SQL = VALID_RATINGS_SQL + """
, cur as (
  select * from (select *, row_number() over (partition by post_id
                 order by received_at desc, retweet_count desc nulls last) as rn from posts) where rn = 1),
langs as (select user_id, lang, count(*) as n from cur where lang is not null group by all),
seg as (select user_id, arg_min(lang, (-n, lang)) as segment from langs group by user_id),
scores as (select s.segment, v.item_id, avg(v.rating) as score
           from valid v join seg s using (user_id) group by all),
cand as (
  select s.user_id, c.item_id, c.score from seg s join scores c using (segment)
  where not exists (select 1 from ratings r where r.user_id = s.user_id and r.item_id = c.item_id)),
ranked as (select *, row_number() over (partition by user_id order by score desc, item_id) as rank_no from cand)
select user_id, cast(rank_no as integer) as rank_no, item_id, score from ranked where rank_no <= 5
"""


def _inputs(spark, root):
    return load(spark, root, "ratings"), load(spark, root, "restaurants")


RATING_FILES_INGEST_SQL = r"""
with fields as (
  select line_id, file, list_transform(string_split(line, case when file = 'ratings.csv' then ',' else '::' end),
                                       lambda f: trim(f, e' \t\r\n')) as f
  from rating_lines where line is not null),
typed as (
  select *, case when regexp_full_match(f[1], '[0-9]+') then try_cast(f[1] as bigint) end as a,
         case when regexp_full_match(f[2], '[0-9]+') then try_cast(f[2] as bigint) end as b,
         case when regexp_full_match(f[3], '-?[0-9]+([.][0-9]+)?') then try_cast(f[3] as double) end as r,
         case when regexp_full_match(f[4], '[0-9]+') then try_cast(f[4] as bigint) end as t
  from fields),
names as (
  select a as item_id, arg_max(f[2], line_id) as name from typed
  where file = 'restaurants.dat' and a is not null and f[2] <> '' group by a)
select line_id, file, a as user_id, b as item_id, name, r as rating, case when file <> 'ratings.csv' then t end as ts
from typed left join names on item_id = b
where a is not null and b is not null and r is not null
  and (file = 'ratings.csv' and len(f) = 3 or file = 'ratings.dat' and t is not null
       or file = 'profile.txt' and t is not null and r > 0)
"""


def ratings_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Valid ratings; invalid rows are quarantined with their reason."""
    ratings, restaurants = _inputs(spark, root)
    out = job_dir(spark, "ratings_ingest", table_path(root, "ratings"))
    checked = R.with_reject_reason(ratings, restaurants).persist()
    checked.where(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine")
    valid = checked.where(F.col("reject_reason").isNull()).select(*R.RATING_COLUMNS)
    valid.write.mode("overwrite").parquet(f"{out}/valid")
    checked.unpersist()
    return spark.read.parquet(f"{out}/valid")


def rating_files_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ratings from delimited files, with restaurant names; malformed lines are quarantined."""
    out = stage_dir(spark, "rating_files_ingest", table_path(root, "rating_lines"))
    ratings, malformed = R.rating_lines(load(spark, root, "rating_lines"))
    malformed.write.mode("overwrite").parquet(f"{out}/quarantine")
    ratings.write.mode("overwrite").parquet(f"{out}/ratings")
    return spark.read.parquet(f"{out}/ratings")


def latest_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Merge valid ratings into the table keyed by (user_id, item_id)."""
    ratings, restaurants = _inputs(spark, root)
    valid = R.valid_ratings(ratings, restaurants).select("user_id", "item_id", "rating", "ts")
    out = job_dir(spark, "latest_ratings", table_path(root, "ratings"))
    return keyed_merge(spark, f"{out}/latest", valid, R.latest_ratings)


def rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct users and distinct restaurants over the raw ratings table."""
    return R.rating_summary(load(spark, root, "ratings"))


def _split(spark, root):
    ratings, restaurants = _inputs(spark, root)
    return R.with_split(R.valid_ratings(ratings, restaurants))


def rating_split(spark: SparkSession, root: str) -> DataFrame:
    """Rows, users and restaurants in each of the train, validation and test splits."""
    return R.split_sizes(_split(spark, root))


def positive_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The hand-entered profile ratings above zero; fails when there are none."""
    return R.positive_ratings(load(spark, root, "ratings"))


def mean_rating_baseline(spark: SparkSession, root: str) -> DataFrame:
    """RMSE on the test split of always predicting the train+validation mean."""
    return R.mean_baseline(_split(spark, root))


def unrated_candidates(spark: SparkSession, root: str, user_id: int = PROFILE_USER) -> DataFrame:
    """Restaurants the user has never rated, as recommendation candidates."""
    ratings, restaurants = _inputs(spark, root)
    return R.unrated_candidates(ratings, restaurants, user_id)


def restaurant_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue with its pipe-separated tags as a cleaned list."""
    return R.restaurant_catalog(load(spark, root, "restaurants"))


def _indexed_valid(spark, root):
    ratings, restaurants = _inputs(spark, root)
    valid = R.with_split(R.valid_ratings(ratings, restaurants))
    users = REC.dense_index(valid, "user_id", "u")
    items = REC.dense_index(valid, "item_id", "i")
    indexed = REC.index_ratings(valid, users, items).persist()
    return ratings, restaurants, indexed, users, items


def als_rating_fit(spark: SparkSession, root: str) -> DataFrame:
    """Rank-10 ALS on all valid ratings, scored on every valid row."""
    _, _, indexed, _, _ = _indexed_valid(spark, root)
    model = REC.fit_als(indexed, rank=10, max_iter=20, reg=0.01)
    err = REC.scored_error(model, indexed)
    indexed.unpersist()
    return spark.createDataFrame([(err["n_scored"], err["mse"], err["rmse"])],
                                 "n_scored bigint, mse double, rmse double")


def _tuned(spark, root):
    """Tune on the splits; save the chosen model and the run figures once.

    The id-to-index tables the model was trained with are saved beside it
    and reused with it, so a reloaded model always meets its own indexes.
    """
    ratings, restaurants = _inputs(spark, root)
    valid = R.with_split(R.valid_ratings(ratings, restaurants))
    out = stage_dir(spark, "tuned_restaurant_recommendation", table_path(root, "ratings"), table_path(root, "restaurants"))
    users = materialize(spark, f"{out}/users", lambda: REC.dense_index(valid, "user_id", "u"))
    items = materialize(spark, f"{out}/items", lambda: REC.dense_index(valid, "item_id", "i"))
    indexed = REC.index_ratings(valid, users, items).persist()
    model_path = f"{out}/model"
    if not model_saved(spark, model_path):
        sizes = R.split_sizes(indexed).collect()
        train = indexed.where(F.col("split") == "train")
        validation = indexed.where(F.col("split") == "validation")
        test = indexed.where(F.col("split") == "test")
        model, setting, val_rmse, tried = REC.tune_als(train, validation, ALS_GRID)
        test_err = REC.scored_error(model, test)
        base = R.mean_baseline(indexed).first()
        improvement = None
        if base["baseline_rmse"] and test_err["rmse"] is not None:
            improvement = (base["baseline_rmse"] - test_err["rmse"]) / base["baseline_rmse"] * 100
        write_report(spark, f"{out}/report", splits=[r.asDict() for r in sizes], tried=tried,
                     rank=setting[0], reg=setting[1], iterations=setting[2], validation_rmse=val_rmse,
                     test_rmse=test_err["rmse"], test_scored=test_err["n_scored"],
                     test_unscored=test_err["n_unscored"], baseline_rmse=base["baseline_rmse"],
                     improvement_pct=improvement)
        save_model(model, model_path, overwrite=True)
    return ratings, restaurants, indexed, users, items, ALSModel.load(model_path), out


def tuned_restaurant_recommendation(spark: SparkSession, root: str, user_id: int = PROFILE_USER) -> DataFrame:
    """Five unrated restaurants for one user from the tuned model, sent to an outbox."""
    ratings, restaurants, indexed, users, items, model, out = _tuned(spark, root)
    candidates = R.unrated_candidates(ratings, restaurants, user_id)
    user_idx = users.where(F.col("user_id") == F.lit(user_id)).select("u").first()
    if user_idx is None:
        raise ValueError(f"user {user_id} has no valid ratings")
    pairs = candidates.join(items, "item_id").withColumn("u", F.lit(user_idx[0]))
    scored = model.transform(pairs).where(~F.isnan("prediction"))
    w = Window.orderBy(F.col("prediction").desc(), F.col("item_id").asc())
    top = scored.orderBy(F.col("prediction").desc(), F.col("item_id").asc()).limit(5) \
        .select(F.row_number().over(w).cast("int").alias("rank_no"), "item_id", "name",
                F.col("prediction").cast("double").alias("predicted")).checkpoint(eager=True)
    msg = top.select("rank_no", format_ranking("rank_no", "name").alias("line")) \
        .agg(join_ranked("rank_no", "line").alias("message"))
    write_outbox(spark, msg, f"{out}/outbox", "recommendation")
    indexed.unpersist()
    return top


def recommend_all_users(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Top five unrated restaurants for every user with a valid rating."""
    ratings, restaurants, indexed, users, items, model, _ = _tuned(spark, root)
    rated_any = ratings.select("user_id", "item_id").distinct()
    rated_idx = rated_any.join(users, "user_id").join(items, "item_id").select("u", "i")
    recs = REC.recommend_all(model, rated_idx, items, n)
    return recs.join(users, "u").select("user_id", "rank_no", "item_id", "predicted")


def _tier(depth):
    """Smallest t with depth <= 2^t."""
    return F.ceil(F.log2(depth.cast("double"))).cast("int")


def recommend_by_segment(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Top restaurants per user from the mean ratings of their language segment.

    Exactness without pairing each user with every scored restaurant: a user
    who rated r items needs at most the segment's best n + r items.  Items
    are replicated into power-of-two depth tiers and users join the single
    tier covering their depth, so each user meets at most 2(n + r) items.
    """
    ratings, restaurants = _inputs(spark, root)
    posts = load(spark, root, "posts")
    cur = current_posts(posts.select("post_id", "user_id", "received_at", "retweet_count", "lang"))
    langs = cur.where(F.col("lang").isNotNull()).groupBy("user_id", "lang").agg(F.count(F.lit(1)).alias("n"))
    seg = langs.groupBy("user_id").agg(F.min_by("lang", F.struct(-F.col("n"), F.col("lang"))).alias("segment"))
    valid = R.valid_ratings(ratings, restaurants)
    scores = valid.join(seg, "user_id").groupBy("segment", "item_id").agg(F.avg("rating").alias("score"))
    ranked = number_within(scores.withColumn("_neg", -F.col("score")), ["segment"], ["_neg", "item_id"],
                           "seg_rank").drop("_neg")
    rated_any = ratings.select("user_id", "item_id").distinct()
    need = seg.join(rated_any.groupBy("user_id").agg(F.count(F.lit(1)).alias("r")), "user_id", "left") \
        .select("user_id", "segment", (F.lit(n) + F.coalesce("r", F.lit(0))).alias("need"))
    need = need.withColumn("tier", _tier(F.col("need")))
    max_tier = need.agg(F.max("tier")).first()[0] or 0
    tiers = ranked.where(F.col("seg_rank") <= F.lit(2) ** F.lit(max_tier)) \
        .withColumn("tier", F.explode(F.sequence(_tier(F.col("seg_rank")), F.lit(max_tier))))
    cand = need.join(maybe_broadcast(tiers), ["segment", "tier"]) \
        .where(F.col("seg_rank") <= F.col("need")).select("user_id", "item_id", "score")
    top = REC.top_unrated(cand, rated_any, n, score="score")
    return top.select("user_id", "rank_no", "item_id", "score")
