"""Clustering jobs over three-axis motion readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import cluster as C
from quarry.session import job_dir
from quarry.sources.sinks import write_report
from quarry.sources.tables import load, table_path

AXES = C.AXES

PAIRWISE_DISTANCES_SQL = """
with p as (
  select distinct on (reading_id) reading_id, device_id, date_trunc('hour', recorded_at) as hour_start, x, y, z
  from motion_readings where x is not null and y is not null and z is not null)
select a.device_id, a.hour_start, a.reading_id as a, b.reading_id as b,
       sqrt(power(a.x - b.x, 2) + power(a.y - b.y, 2) + power(a.z - b.z, 2)) as distance
from p a join p b on a.device_id = b.device_id and a.hour_start = b.hour_start and a.reading_id < b.reading_id
"""


def _points(spark, root):
    return C.motion_points(load(spark, root, "motion_readings")).persist()


def _out(spark, root, job):
    return job_dir(spark, job, table_path(root, "motion_readings"))


def pca_scores(spark: SparkSession, root: str) -> DataFrame:
    """First two correlation-matrix principal-component scores of every reading."""
    pts = _points(spark, root)
    fit = C.pca_fit(pts, AXES)
    write_report(spark, f"{_out(spark, root, 'pca_scores')}/report", **fit)
    return C.pca_scores(pts, AXES, fit)


def _converged(spark, pts, cols, k, metric, job, root, key="reading_id"):
    start = C.kmeans_start(pts, cols, k)
    centres, iters = C.lloyd(pts, cols, start, metric)
    assigned = C.assign(pts, cols, centres, metric, key)
    return centres, iters, assigned


def pca_kmeans(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Converged k-means (k = 10) clusters of the readings' first two PCA scores."""
    pts = _points(spark, root)
    fit = C.pca_fit(pts, AXES)
    scores = C.pca_scores(pts, AXES, fit).persist()
    centres, iters, assigned = _converged(spark, scores, ["pc1", "pc2"], k, "l2", "pca_kmeans", root)
    sizes = {r.cluster: r["count"] for r in assigned.groupBy("cluster").count().collect()}
    write_report(spark, f"{_out(spark, root, 'pca_kmeans')}/report", iterations=iters, converged=True,
                 clusters=[{"cluster": i, "size": sizes.get(i, 0), "centre": c} for i, c in enumerate(centres)])
    return assigned


def kmeans_motion(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Converged k-means (k = 3) clusters of the raw readings; centres and a profile are saved."""
    pts = _points(spark, root)
    centres, iters, assigned = _converged(spark, pts, AXES, k, "l2", "kmeans_motion", root)
    out = _out(spark, root, "kmeans_motion")
    spark.createDataFrame([(i, c) for i, c in enumerate(centres)], "cluster int, centre array<double>") \
        .write.mode("overwrite").parquet(f"{out}/centres")
    write_report(spark, f"{out}/report", iterations=iters, converged=True,
                 profile=C.cluster_profile(pts, assigned, AXES))
    return assigned


def kmedians_motion(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Converged k-medians (k = 3, L1 distance) clusters of the readings."""
    pts = _points(spark, root)
    centres, iters, assigned = _converged(spark, pts, AXES, k, "l1", "kmedians_motion", root)
    sizes = {r.cluster: r["count"] for r in assigned.groupBy("cluster").count().collect()}
    write_report(spark, f"{_out(spark, root, 'kmedians_motion')}/report", iterations=iters, converged=True,
                 clusters=[{"cluster": i, "size": sizes.get(i, 0), "median": c} for i, c in enumerate(centres)])
    return assigned


def gaussian_mixture_motion(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Most probable of three full-covariance Gaussian components per reading."""
    pts = _points(spark, root)
    probs, report = C.gaussian_mixture(pts, AXES, k)
    write_report(spark, f"{_out(spark, root, 'gaussian_mixture_motion')}/report", **report)
    return probs


def pairwise_distances(spark: SparkSession, root: str) -> DataFrame:
    """Euclidean distance of every pair of readings from one device within one UTC hour."""
    pts = _points(spark, root).withColumn("hour_start", F.date_trunc("hour", "recorded_at"))
    return C.block_pairs(pts, ["device_id", "hour_start"], "reading_id", AXES)
