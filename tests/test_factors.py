"""Factors of made-up ratings, against Spark's own ALS."""

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS

from quarry.operators import factors, recommend


@pytest.fixture(scope="module")
def ratings(spark):
    # One user has a third of the ratings, some rate an item twice, and ids have gaps.
    rng = np.random.default_rng(4)
    users = np.where(rng.random(9000) < 0.3, 5, rng.integers(0, 700, 9000) * 3)
    rows = zip(users.tolist(), (rng.integers(0, 40, 9000) * 2).tolist(), rng.integers(1, 6, 9000).astype(float).tolist())
    return spark.createDataFrame(list(rows), "u int, i int, rating double").persist()


def features(frame):
    return {r.id: r.features for r in frame.collect()}


@pytest.mark.parametrize("batch", [10_000, 70])
def test_all_settings_have_the_factors_of_als(spark, ratings, monkeypatch, batch):
    monkeypatch.setattr(factors, "TASK_RATINGS", 3000)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    grid = [(3, 0.1, 4), (3, 0.1, 2), (5, 10.0, 1)]
    try:
        models = recommend.fit_models(ratings, grid)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    for model, (rank, reg, iterations) in zip(models, grid, strict=True):
        want = ALS(rank=rank, regParam=reg, maxIter=iterations, userCol="u", itemCol="i", ratingCol="rating", seed=42).fit(ratings)
        assert model.rank == rank
        for got, expected in ((model.userFactors, want.userFactors), (model.itemFactors, want.itemFactors)):
            got, expected = features(got), features(expected)
            assert set(got) == set(expected)
            np.testing.assert_allclose([got[k] for k in sorted(got)], [expected[k] for k in sorted(got)], rtol=1e-4, atol=1e-6)


def test_sums_that_travel_do_not_grow_with_users(spark, ratings, monkeypatch):
    """Each pass returns at most one row of sums for an item and task, however many users there are."""
    sizes = []
    kept = factors._item_sums

    def counted(frame, n_items, ranks, rated):
        sizes.append((n_items, frame.rdd.getNumPartitions()))
        return kept(frame, n_items, ranks, rated)

    monkeypatch.setattr(factors, "_item_sums", counted)
    more = ratings.selectExpr("explode(array(u, u + 10000, u + 20000)) as u", "i", "rating")
    for frame in (ratings, more):
        recommend.fit_als(frame, 3, 2, 0.1)
    assert sizes[1] == sizes[3] == (40, 1)


def test_large_catalogues_are_fitted_by_blocks(spark, ratings, monkeypatch):
    want = features(recommend.fit_als(ratings, 3, 2, 0.1).itemFactors)
    monkeypatch.setattr(recommend, "CATALOGUE_ITEMS", 39)
    monkeypatch.setattr(recommend, "fit_factors", None)
    got = features(recommend.fit_als(ratings, 3, 2, 0.1).itemFactors)
    np.testing.assert_allclose([got[k] for k in sorted(got)], [want[k] for k in sorted(got)], rtol=1e-4, atol=1e-6)
