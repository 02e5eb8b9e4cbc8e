"""Evaluation operators: prediction joins, error, accuracy, confusion, ROC/PR.

All are aggregates over a table of (actual, predicted or score) rows, so they
run where the predictions are and return one small table.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_predictions(actual: DataFrame, predicted: DataFrame, keys: list[str]) -> DataFrame:
    """Inner equi-join of actual rows and one prediction per key (each actual row scored once)."""
    one = predicted.dropDuplicates(keys)
    return actual.join(one, keys)


def regression_error(pairs: DataFrame, actual: str = "rating", predicted: str = "prediction") -> DataFrame:
    """n, mse and rmse over rows with a usable (non-NaN) prediction."""
    ok = pairs.where(F.col(predicted).isNotNull() & ~F.isnan(predicted))
    return ok.agg(F.count(F.lit(1)).alias("n"), F.avg(F.pow(F.col(actual) - F.col(predicted), 2)).alias("mse")) \
        .withColumn("rmse", F.sqrt("mse"))


def accuracy(pairs: DataFrame, actual: str = "actual", predicted: str = "predicted") -> float | None:
    """Share of rows whose prediction equals the actual value."""
    return pairs.agg(F.avg((F.col(actual) == F.col(predicted)).cast("double"))).first()[0]


def confusion_matrix(pairs: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Row counts per (actual, predicted) pair."""
    return pairs.groupBy(actual, predicted).agg(F.count(F.lit(1)).alias("n"))


def binary_metrics(scored: DataFrame, label: str = "y", score: str = "score", threshold: float = 0.5) -> dict:
    """True/false positive rates at ``threshold`` and exact ROC / PR areas."""
    pos = F.col(label) == 1
    hit = F.col(score) >= threshold
    r = scored.agg((F.count(F.when(pos & hit, 1)) / F.count(F.when(pos, 1))).alias("tpr"),
                   (F.count(F.when(~pos & hit, 1)) / F.count(F.when(~pos, 1))).alias("fpr")).first()
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, numBins=0)
    return {"tpr": r["tpr"], "fpr": r["fpr"],
            "auc_roc": ev.setMetricName("areaUnderROC").evaluate(scored),
            "auc_pr": ev.setMetricName("areaUnderPR").evaluate(scored)}


def random_split(df: DataFrame, weights: list[float], seed: int, key: str | None = None,
                 names: list[str] | None = None) -> DataFrame:
    """Add a ``split`` column drawn by ``weights``.

    With ``key`` the draw hashes (seed, key), so it ignores partitioning and
    every row of one key lands in the same split; without it Spark's seeded
    ``rand`` is used, which depends on the input partitioning.
    """
    names = names or [f"s{i}" for i in range(len(weights))]
    total = float(sum(weights))
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 30)) / F.lit(float(1 << 30)) if key \
        else F.rand(seed)
    expr, acc = None, 0.0
    for name, w in zip(names[:-1], weights[:-1]):
        acc += w / total
        expr = (F.when(u < acc, name) if expr is None else expr.when(u < acc, name))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(names[-1])
    return df.withColumn("split", expr)
