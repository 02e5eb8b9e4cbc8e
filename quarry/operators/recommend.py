"""Collaborative filtering: ALS fits, tuning, and exact top-n recommendation.

ALS needs 32-bit ids, while user ids here can exceed that range, so ids are
mapped to dense indexes first (:func:`dense_index`).  Top-n lists exclude
items the user already rated; to stay exact without scoring every pair, each
user is asked for at least ``n + (number of items they rated)`` candidates,
which always contains their best ``n`` unrated items.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.factors import fit_factors
from quarry.operators.sizing import maybe_broadcast

def dense_index(ids: DataFrame, column: str, out: str) -> DataFrame:
    """Map each distinct value of ``column`` to a dense int index 0..n-1.

    Indexes are built from per-partition counts (one small row per partition)
    and monotonically increasing ids; the distinct values are checkpointed so
    both passes see identical partitions.
    """
    distinct = ids.select(column).distinct().withColumn("_m", F.monotonically_increasing_id())
    distinct = distinct.withColumn("_p", F.shiftright("_m", 33)).checkpoint(eager=True)
    counts = sorted((r["_p"], r["count"]) for r in distinct.groupBy("_p").count().collect())
    offsets, total = {}, 0
    for p, c in counts:
        offsets[p] = total
        total += c
    if total >= 2**31:
        raise ValueError("more than 2^31 distinct ids")
    offset_map = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))]) if offsets \
        else F.expr("cast(map() as map<bigint,bigint>)")
    idx = (F.element_at(offset_map, F.col("_p")) + (F.col("_m") - F.shiftleft(F.col("_p"), 33))).cast("int")
    return distinct.select(column, idx.alias(out))


def index_ratings(ratings: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Ratings with dense user (u) and item (i) indexes."""
    return ratings.join(users, "user_id").join(items, "item_id")


# Larger catalogues are fitted by blocks of users and items, one setting at a time.
CATALOGUE_ITEMS = 20_000


def fit_models(train: DataFrame, grid: list[tuple[int, float, int]], seed: int = 42, user_col: str = "u",
               item_col: str = "i", rating_col: str = "rating", parallelism: int = 8) -> list[ALSModel]:
    """An explicit-feedback ALS model for every (rank, reg, iterations); unseen ids predict NaN."""
    def blocks(setting):
        rank, reg, iters = setting
        return ALS(rank=rank, maxIter=iters, regParam=reg, userCol=user_col, itemCol=item_col, ratingCol=rating_col,
                   seed=seed, coldStartStrategy="nan", nonnegative=False).fit(train)

    ratings = train.select(F.col(user_col).cast("int").alias("u"), F.col(item_col).cast("int").alias("i"),
                           F.col(rating_col).alias("rating"))
    items = ratings.groupBy("i").count().limit(CATALOGUE_ITEMS + 1).collect()
    if not 0 < len(items) <= CATALOGUE_ITEMS:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            return list(pool.map(blocks, grid))
    return [_model(rank, users, items, user_col, item_col)
            for (rank, _, _), (users, items) in zip(grid, fit_factors(ratings, sorted(map(tuple, items)), grid, seed))]


def _model(rank: int, users: DataFrame, items: DataFrame, user_col: str, item_col: str) -> ALSModel:
    """Spark's model of the given factors, to score, recommend and save with."""
    made = users.sparkSession.sparkContext._jvm.org.apache.spark.ml.recommendation.ALSModel(
        f"ALS_{uuid.uuid4().hex[:12]}", rank, users._jdf, items._jdf)
    return ALSModel(made).setUserCol(user_col).setItemCol(item_col).setColdStartStrategy("nan")


def fit_als(train: DataFrame, rank: int, max_iter: int, reg: float, seed: int = 42,
            user_col: str = "u", item_col: str = "i", rating_col: str = "rating") -> ALSModel:
    """Explicit-feedback ALS; unseen ids predict NaN (counted, not scored)."""
    return fit_models(train, [(rank, reg, max_iter)], seed, user_col, item_col, rating_col)[0]


def scored_error(model: ALSModel, rows: DataFrame, rating_col: str = "rating") -> dict:
    """Score each row once; rows without factors are counted, not averaged."""
    pred = model.transform(rows)
    ok = ~F.isnan("prediction")
    r = pred.agg(
        F.count(F.when(ok, 1)).alias("n_scored"),
        F.count(F.when(~ok, 1)).alias("n_unscored"),
        F.avg(F.when(ok, F.pow(F.col("prediction") - F.col(rating_col), 2))).alias("mse")).first()
    mse = r["mse"]
    return {"n_scored": r["n_scored"], "n_unscored": r["n_unscored"], "mse": mse,
            "rmse": None if mse is None else mse ** 0.5}


def tune_als(train: DataFrame, validation: DataFrame, grid: list[tuple[int, float, int]], seed: int = 42,
             parallelism: int = 8):
    """Fit every (rank, reg, iterations) setting; lowest validation RMSE wins.

    Settings are fitted together and scored concurrently (Spark runs jobs from
    several threads side by side), then compared in the given order so the
    first wins ties.
    Returns the best model, its setting and the per-setting validation RMSE.
    """
    train = train.select("u", "i", "rating").persist()
    validation = validation.select("u", "i", "rating").persist()
    models = fit_models(train, grid, seed, parallelism=parallelism)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        errors = list(pool.map(lambda model: scored_error(model, validation), models))
    best, best_setting, best_rmse, tried = None, None, None, []
    for (rank, reg, iters), model, err in zip(grid, models, errors):
        tried.append({"rank": rank, "reg": reg, "iterations": iters, "validation_rmse": err["rmse"]})
        if err["rmse"] is not None and (best_rmse is None or err["rmse"] < best_rmse):
            best, best_setting, best_rmse = model, (rank, reg, iters), err["rmse"]
    train.unpersist()
    validation.unpersist()
    if best is None:
        raise ValueError("no setting could score the validation split")
    return best, best_setting, best_rmse, tried


def top_unrated(scored: DataFrame, rated: DataFrame, n: int, user: str = "user_id", item: str = "item_id",
                score: str = "predicted", rank_col: str = "rank_no") -> DataFrame:
    """Per user, the ``n`` best-scored items not in ``rated``, ties by item."""
    fresh = scored.join(rated.select(user, item).distinct(), [user, item], "left_anti")
    w = Window.partitionBy(user).orderBy(F.col(score).desc(), F.col(item).asc())
    return fresh.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)


def _requests(model: ALSModel, tiers: DataFrame, depth_of) -> DataFrame:
    """Ask the model for ``depth_of(tier)`` items for each tier's users; (u, i, predicted, depth)."""
    parts = []
    for row in tiers.select("tier").distinct().orderBy("tier").collect():
        depth = depth_of(row.tier)
        users = tiers.where(F.col("tier") == row.tier).select(F.col("u").alias(model.getUserCol()))
        parts.append(model.recommendForUserSubset(users, depth).withColumn("depth", F.lit(depth)))
    if not parts:
        return None
    recs = parts[0]
    for extra in parts[1:]:
        recs = recs.unionByName(extra)
    return recs.select(F.col(model.getUserCol()).alias("u"), "depth", F.explode("recommendations").alias("r")) \
        .select("u", "depth", F.col(f"r.{model.getItemCol()}").alias("i"),
                F.col("r.rating").cast("double").alias("predicted"))


def _pick(cands: DataFrame, rated_idx: DataFrame, item_keys: DataFrame, n: int) -> DataFrame:
    """Top ``n`` unrated candidates per user, ties by item key, with safety flags.

    A user's list is safe unless the request may have cut a tie group or run
    short: the request came back full and the last pick scores no higher
    than the lowest candidate returned.
    """
    keyed = cands.join(item_keys, "i")
    bounds = keyed.groupBy("u").agg(F.min("predicted").alias("_low"), F.count(F.lit(1)).alias("_got"),
                                    F.first("depth").alias("_depth"))
    fresh = keyed.join(rated_idx.select("u", "i"), ["u", "i"], "left_anti")
    w = Window.partitionBy("u").orderBy(F.col("predicted").desc(), F.col("item_id").asc())
    top = fresh.withColumn("rank_no", F.row_number().over(w).cast("int")).where(F.col("rank_no") <= n)
    last = top.groupBy("u").agg(F.min("predicted").alias("_last"), F.count(F.lit(1)).alias("_picked"))
    flags = bounds.join(last, "u", "left").select(
        "u", ((F.col("_got") >= F.col("_depth"))
              & (F.col("_picked").isNull() | (F.col("_picked") < n) | (F.col("_last") <= F.col("_low"))))
        .alias("unsafe"))
    return top.join(flags, "u")


def recommend_all(model: ALSModel, rated_idx: DataFrame, item_keys: DataFrame, n: int = 5) -> DataFrame:
    """Exact top-``n`` unrated items for every user in ``rated_idx`` (u, i).

    A user who rated r items needs at least n + r candidates.  Users are
    grouped into power-of-two depth tiers (the smallest 2^t >= n + r) and each
    tier asks the model for 2^t items, so a user receives at most 2 (n + r)
    candidates.  Users whose picks touch the lowest score of a full request
    (a tie group may continue past it) are scored against every item.  Ties
    are broken by ``item_keys.item_id``.  Returns (u, i, item_id, predicted, rank_no).
    """
    per_user = rated_idx.groupBy("u").agg(F.count_distinct("i").alias("n_rated"))
    tiers = per_user.select("u", F.ceil(F.log2((F.col("n_rated") + n).cast("double"))).cast("int").alias("tier")) \
        .persist()
    keys = maybe_broadcast(item_keys.select("i", "item_id"))
    cands = _requests(model, tiers, lambda t: 2 ** t)
    if cands is None:
        return rated_idx.sparkSession.createDataFrame([], "u int, i int, item_id bigint, predicted double, rank_no int")
    first = _pick(cands, rated_idx, keys, n).persist()
    cols = ["u", "i", "item_id", "predicted", "rank_no"]
    safe = first.where(~F.col("unsafe")).select(*cols)
    redo = first.where("unsafe").select("u").distinct().withColumn("tier", F.lit(0))
    if redo.isEmpty():
        return safe
    n_items = model.itemFactors.count()
    full = _requests(model, redo, lambda t: int(n_items))
    return safe.unionByName(_pick(full, rated_idx, keys, n).select(*cols))
