"""Clustering and dimension reduction over numeric tables.

Heavy passes (statistics, assignment, centre updates, pair distances) are
Spark aggregates or joins; only model-sized results -- a 3x3 correlation
matrix, k centres, a bounded set of leaf summaries -- reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import GaussianMixture, KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import running_total

AXES = ["x", "y", "z"]


def motion_points(readings: DataFrame) -> DataFrame:
    """Readings with all three axes, one row per reading_id."""
    return readings.where(F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull()) \
        .dropDuplicates(["reading_id"])


# ---------------------------------------------------------------- PCA

def pca_fit(points: DataFrame, cols: list[str]) -> dict:
    """Correlation-matrix PCA: means, population stddevs, components, eigenvalues."""
    aggs = [F.avg(c).alias(f"m_{c}") for c in cols] + [F.stddev_pop(c).alias(f"s_{c}") for c in cols]
    aggs += [F.covar_pop(a, b).alias(f"c_{i}_{j}") for i, a in enumerate(cols) for j, b in enumerate(cols) if i < j]
    row = points.agg(*aggs).first()
    d = len(cols)
    corr = np.eye(d)
    for i in range(d):
        for j in range(i + 1, d):
            si, sj = row[f"s_{cols[i]}"], row[f"s_{cols[j]}"]
            cov = row[f"c_{i}_{j}"]
            corr[i, j] = corr[j, i] = cov / (si * sj) if si and sj and cov is not None else 0.0
    values, vectors = np.linalg.eigh(corr)
    order = np.argsort(-values, kind="stable")
    values, vectors = values[order], vectors[:, order]
    for k in range(d):
        if vectors[np.argmax(np.abs(vectors[:, k])), k] < 0:
            vectors[:, k] = -vectors[:, k]
    return {"means": [row[f"m_{c}"] for c in cols], "stds": [row[f"s_{c}"] for c in cols],
            "components": vectors.T.tolist(), "eigenvalues": values.tolist()}


def pca_scores(points: DataFrame, cols: list[str], fit: dict, k: int = 2, key: str = "reading_id") -> DataFrame:
    """Dot products of standardised columns with the first ``k`` components."""
    z = [((F.col(c) - F.lit(m)) / F.lit(s)) if s else F.lit(0.0)
         for c, m, s in zip(cols, fit["means"], fit["stds"])]
    scores = []
    for i in range(k):
        comp = fit["components"][i]
        expr = sum((zc * F.lit(float(w)) for zc, w in zip(z[1:], comp[1:])), z[0] * F.lit(float(comp[0])))
        scores.append(expr.alias(f"pc{i + 1}"))
    return points.select(key, *scores)


# ------------------------------------------------------- k-means family

def nearest(cols: list[str], centres: list[list[float]], metric: str = "l2") -> Column:
    """Index of the nearest centre (lowest index on ties) as a row-local expression."""
    def dist(c):
        if metric == "l1":
            return sum((F.abs(F.col(a) - F.lit(float(v))) for a, v in zip(cols[1:], c[1:])),
                       F.abs(F.col(cols[0]) - F.lit(float(c[0]))))
        return sum((F.pow(F.col(a) - F.lit(float(v)), 2) for a, v in zip(cols[1:], c[1:])),
                   F.pow(F.col(cols[0]) - F.lit(float(c[0])), 2))
    return F.array_min(F.array(*[F.struct(dist(c).alias("d"), F.lit(i).alias("id"))
                                 for i, c in enumerate(centres)]))["id"]


def exact_medians(assigned: DataFrame, cols: list[str], group: str = "cluster") -> dict:
    """Exact per-group medians (mean of the two middle values on even counts).

    Works on a histogram: counts per (group, axis, value), whose running totals
    are found over ranges of values, so no group meets in one task.
    """
    stacked = assigned.select(group, F.explode(F.array(*[F.struct(F.lit(c).alias("axis"),
                                                                  F.col(c).cast("double").alias("v"))
                                                         for c in cols])).alias("s"))
    hist = stacked.groupBy(group, "s.axis", "s.v").agg(F.count(F.lit(1)).alias("n"))
    total = assigned.groupBy(group).agg(*[F.count(c).alias(c) for c in cols]) \
        .select(group, F.explode(F.array(*[F.struct(F.lit(c).alias("axis"), F.col(c).alias("total")) for c in cols])).alias("t")) \
        .select(group, "t.*")
    cum = running_total(hist.where("v is not null"), [group, "axis"], ["v"], "n", "cum").join(F.broadcast(total), [group, "axis"])
    lo_pos = F.floor((F.col("total") + 1) / 2)
    hi_pos = F.floor(F.col("total") / 2) + 1
    picks = cum.where(((F.col("cum") >= lo_pos) & (F.col("cum") - F.col("n") < lo_pos))
                      | ((F.col("cum") >= hi_pos) & (F.col("cum") - F.col("n") < hi_pos)))
    med = picks.groupBy(group, "axis").agg(F.avg("v").alias("median"))
    out: dict = {}
    for r in med.collect():
        out.setdefault(r[group], {})[r["axis"]] = r["median"]
    return out


def lloyd(points: DataFrame, cols: list[str], centres: list[list[float]], metric: str = "l2",
          max_iter: int = 1_000) -> tuple[list[list[float]], int]:
    """Alternate assignment and centre update until nothing changes.

    ``metric='l2'`` updates centres to member means (k-means), ``'l1'`` to
    exact member medians (k-medians).  An empty cluster keeps its centre.
    Returns the centres and the iterations run.  Not to settle within
    ``max_iter`` iterations is an error.
    """
    centres = [list(map(float, c)) for c in centres]
    for it in range(1, max_iter + 1):
        assigned = points.select(*cols, nearest(cols, centres, metric).alias("cluster"))
        if metric == "l1":
            med = exact_medians(assigned, cols)
            new = [[med.get(i, {}).get(c, centres[i][j]) for j, c in enumerate(cols)] for i in range(len(centres))]
        else:
            rows = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in cols]).collect()
            means = {r["cluster"]: [r[c] for c in cols] for r in rows}
            new = [means.get(i, centres[i]) for i in range(len(centres))]
        # Sums of the same rows can differ in their last digits from run to run.
        if np.allclose(new, centres, rtol=1e-12, atol=1e-12):
            return centres, it
        centres = new
    raise RuntimeError(f"clusters still change after {max_iter} iterations")


def kmeans_start(points: DataFrame, cols: list[str], k: int, seed: int = 42, max_iter: int = 50) -> list[list[float]]:
    """Starting centres from Spark's k-means|| initialisation and fit."""
    distinct = points.select(*cols).distinct().count()
    k = max(1, min(k, distinct))
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(points.select(*cols))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="features").fit(vec)
    return [list(map(float, c)) for c in model.clusterCenters()]


def assign(points: DataFrame, cols: list[str], centres: list[list[float]], metric: str = "l2",
           key: str = "reading_id") -> DataFrame:
    """Nearest-centre cluster id of every point."""
    return points.select(key, nearest(cols, centres, metric).cast("int").alias("cluster"))


def cluster_profile(points: DataFrame, assigned: DataFrame, cols: list[str], key: str = "reading_id") -> list[dict]:
    """Size, per-axis means and exact medians of every cluster."""
    joined = points.join(assigned, key)
    sizes = {r["cluster"]: r for r in joined.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), *[F.avg(c).alias(f"mean_{c}") for c in cols]).collect()}
    med = exact_medians(joined, cols)
    return [{"cluster": c, "size": sizes[c]["size"], **{f"mean_{a}": sizes[c][f"mean_{a}"] for a in cols},
             **{f"median_{a}": med[c][a] for a in cols}} for c in sorted(sizes)]


# ------------------------------------------------------- Gaussian mixture

MIXTURE_ITERATIONS = 2_000


def gaussian_mixture(points: DataFrame, cols: list[str], k: int = 3, seed: int = 42, key: str = "reading_id"):
    """Most probable component and its posterior per point, plus fit figures (log-likelihood, BIC)."""
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(points.select(key, *cols))
    model = GaussianMixture(k=k, seed=seed, maxIter=MIXTURE_ITERATIONS, tol=1e-6, featuresCol="features").fit(vec)
    if model.summary.numIter >= MIXTURE_ITERATIONS:
        raise RuntimeError(f"the mixture still changes after {MIXTURE_ITERATIONS} iterations")
    probs = model.transform(vec).select(key, F.col("prediction").cast("int").alias("component"),
                                        F.array_max(vector_to_array("probability")).alias("probability"))
    n = model.summary.clusterSizes
    ll = model.summary.logLikelihood
    d = len(cols)
    params = (k - 1) + k * d + k * d * (d + 1) // 2
    bic = -2 * ll + params * float(np.log(sum(n)))
    gauss = model.gaussians
    report = {"log_likelihood": ll, "bic": bic, "weights": list(model.weights),
              "means": [list(g.mean.toArray()) for g in gauss],
              "covariances": [g.cov.toArray().tolist() for g in gauss]}
    return probs, report


# ------------------------------------------------------- pair distances

ROWS_PER_BUCKET = 2000


def block_pairs(points: DataFrame, block: list[str], key: str, cols: list[str]) -> DataFrame:
    """All unordered pairs (a < b) within each block with their Euclidean distance.

    Large blocks are split into s sub-buckets and every bucket pair (i <= j)
    becomes its own join key, so a block holding a third of the rows is
    spread over s(s+1)/2 tasks instead of one.
    """
    sizes = points.groupBy(*block).agg(F.count(F.lit(1)).alias("_n"))
    s = F.greatest(F.lit(1), F.ceil(F.col("_n") / ROWS_PER_BUCKET)).cast("int")
    pts = points.join(sizes.where(F.col("_n") > 1).select(*block, s.alias("_s")), block) \
        .withColumn("_b", F.pmod(F.xxhash64(key), F.col("_s")).cast("int"))
    left = pts.select(*block, F.col("_b").alias("_i"), F.explode(F.sequence("_b", F.col("_s") - 1)).alias("_j"),
                      F.col(key).alias("_a"), *[F.col(c).alias(f"a_{c}") for c in cols])
    right = pts.select(*block, F.explode(F.sequence(F.lit(0), "_b")).alias("_i"), F.col("_b").alias("_j"),
                       F.col(key).alias("_bb"), *[F.col(c).alias(f"b_{c}") for c in cols])
    joined = left.join(right, [*block, "_i", "_j"]).where((F.col("_i") < F.col("_j")) | (F.col("_a") < F.col("_bb")))
    dist = F.sqrt(sum((F.pow(F.col(f"a_{c}") - F.col(f"b_{c}"), 2) for c in cols[1:]),
                      F.pow(F.col(f"a_{cols[0]}") - F.col(f"b_{cols[0]}"), 2)))
    return joined.select(*block, F.least("_a", "_bb").alias("a"), F.greatest("_a", "_bb").alias("b"),
                         dist.cast("double").alias("distance"))
