import numpy as np

from quarry.operators import cluster as C
from quarry.plans import motion
from tests.oracle import assert_same


def test_kmedians_median_rule(spark):
    df = spark.createDataFrame([(0, 1.0), (0, 2.0), (0, 100.0), (1, 4.0), (1, 6.0)], "cluster int, x double")
    assert C.exact_medians(df, ["x"]) == {0: {"x": 2.0}, 1: {"x": 5.0}}


def test_pairwise_sql(spark, sf001):
    assert_same(motion.pairwise_distances(spark, sf001), sf001, motion.PAIRWISE_DISTANCES_SQL)


def test_pairwise_hot_block_split(spark, monkeypatch):
    # Made-up readings for the test, all in one block.
    monkeypatch.setattr(C, "ROWS_PER_BUCKET", 3)
    rows = [(i, 1, float(i), 0.0, 0.0) for i in range(20)]
    df = spark.createDataFrame(rows, "reading_id long, device_id long, x double, y double, z double")
    got = C.block_pairs(df, ["device_id"], "reading_id", ["x", "y", "z"]).collect()
    pairs = {(r.a, r.b): r.distance for r in got}
    assert len(got) == len(pairs) == 190
    assert all(pairs[(a, b)] == b - a for a, b in pairs)


def test_pca_laws(spark, sf001):
    df = motion.pca_scores(spark, sf001).toPandas()
    assert abs(df.pc1.mean()) < 1e-9 and abs(df.pc2.mean()) < 1e-9
    assert abs(np.corrcoef(df.pc1, df.pc2)[0, 1]) < 1e-6


def _check_converged(spark, sf001, assigned, cols, metric):
    pts = C.motion_points(spark.read.parquet(f"{sf001}/motion_readings.parquet")).toPandas()
    a = assigned.toPandas().merge(pts, on="reading_id")
    centres = []
    for c in sorted(a.cluster.unique()):
        members = a[a.cluster == c][cols].to_numpy(float)
        centres.append(np.median(members, axis=0) if metric == "l1" else members.mean(axis=0))
    x = a[cols].to_numpy(float)
    cs = np.array(centres)
    d = (np.abs(x[:, None, :] - cs[None]).sum(-1) if metric == "l1" else ((x[:, None, :] - cs[None]) ** 2).sum(-1))
    assert (np.argmin(d, axis=1) == a.cluster.to_numpy()).all()


def test_kmeans_converged(spark, sf001):
    _check_converged(spark, sf001, motion.kmeans_motion(spark, sf001), ["x", "y", "z"], "l2")


def test_kmedians_converged(spark, sf001):
    _check_converged(spark, sf001, motion.kmedians_motion(spark, sf001), ["x", "y", "z"], "l1")


def test_gmm_and_pca_kmeans_run(spark, sf001):
    g = motion.gaussian_mixture_motion(spark, sf001).toPandas()
    assert g.probability.between(1 / 3 - 1e-9, 1 + 1e-9).all() and set(g.component) <= {0, 1, 2}
    p = motion.pca_kmeans(spark, sf001).toPandas()
    assert p.reading_id.is_unique and p.cluster.between(0, 9).all()


def test_pca_constant_axis(spark):
    # Made-up readings for the test: z never varies.
    df = spark.createDataFrame([(i, float(i), float(i % 3), 5.0) for i in range(10)],
                               "reading_id long, x double, y double, z double")
    fit = C.pca_fit(df, ["x", "y", "z"])
    scores = C.pca_scores(df, ["x", "y", "z"], fit).collect()
    assert len(scores) == 10 and all(r.pc1 is not None for r in scores)
