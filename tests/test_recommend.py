import numpy as np
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F

from quarry.operators import recommend as REC
from quarry.plans import ratings
from quarry.session import stage_dir
from quarry.sources.tables import table_path


def test_opposite_groups_fit_well(spark):
    # Made-up 4x4 grid: users 0-1 like items 0-1, users 2-3 like items 2-3.
    rows = [(u, i, 5.0 if (u < 2) == (i < 2) else 1.0) for u in range(4) for i in range(4)]
    df = spark.createDataFrame(rows, "u int, i int, rating double")
    model = REC.fit_als(df, rank=10, max_iter=20, reg=0.01)
    assert REC.scored_error(model, df)["mse"] < 1e-3


def test_repeated_pair_scored_once(spark):
    pairs = spark.createDataFrame([(1, 1, 5.0, 4.0), (1, 1, 3.0, 4.0)], "u int, i int, rating double, prediction double")
    from quarry.operators.metrics import regression_error
    r = regression_error(pairs).first()
    assert r.n == 2 and abs(r.rmse - 1.0) < 1e-12


def test_dense_index(spark):
    ids = spark.createDataFrame([(x,) for x in [5, 2147483651, 5, 7, 9999999999]], "user_id long")
    idx = REC.dense_index(ids, "user_id", "u").collect()
    assert sorted(r.u for r in idx) == [0, 1, 2, 3] and len({r.user_id for r in idx}) == 4


def test_recommend_all_users_exact(spark, sf001):
    got = ratings.recommend_all_users(spark, sf001)
    out = stage_dir(spark, "tuned_restaurant_recommendation", table_path(sf001, "ratings"), table_path(sf001, "restaurants"))
    model = ALSModel.load(f"{out}/model")
    users = {r.u: r.user_id for r in spark.read.parquet(f"{out}/users").collect()}
    items = {r.i: r.item_id for r in spark.read.parquet(f"{out}/items").collect()}
    uf = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    itf = {r.id: np.array(r.features, dtype=np.float32) for r in model.itemFactors.collect()}
    rated = {}
    for r in spark.read.parquet(f"{sf001}/ratings.parquet").select("user_id", "item_id").collect():
        rated.setdefault(r.user_id, set()).add(r.item_id)
    want = {}
    for u, f in uf.items():
        scores = sorted(((-float(np.dot(np.float32(f), v)), items[i]) for i, v in itf.items()
                         if items[i] not in rated.get(users[u], set())))
        want[users[u]] = [item for _, item in scores[:5]]
    have = {}
    for r in got.orderBy("user_id", "rank_no").collect():
        have.setdefault(r.user_id, []).append(r.item_id)
    assert set(have) == {u for u in want if want[u]}
    mismatched = [u for u in have if have[u] != want[u]]
    assert not mismatched, mismatched[:5]
    assert got.where(F.col("rank_no") > 5).count() == 0
