"""Visual vocabularies: k-means over descriptors, and the word nearest to each.

Descriptors stay where they are cached.  Each pass sends the centres to all
tasks, which find the nearest ones by matrix products and return sums for each
centre, so what travels doesn't grow with the number of descriptors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Vocabulary(NamedTuple):
    """Centres (one row each), the summed squared distance to them, and the passes that moved them."""
    centres: np.ndarray
    cost: float
    iterations: int


def matrix(column: pa.ListArray) -> np.ndarray:
    """Descriptors as rows; different lengths are an error."""
    if not len(column):
        return np.empty((0, 0))
    width = len(column[0])
    return column.cast(pa.list_(pa.float64(), width)).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of the centre nearest to each row, and the squared distance to it."""
    word = (x @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)
    return word, ((x - centres[word]) ** 2).sum(axis=1)


def _lists(values: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]).cast(pa.list_(pa.float64()))


def _sums(descriptors: DataFrame, centres: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
    """Rows nearest to each centre, the cost of all rows, and the sum of each centre's rows."""
    k = len(centres)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, cost, total = np.zeros(k), np.zeros(k), np.zeros(centres.shape)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column(0))
            word, d2 = nearest(x, centres)
            n += np.bincount(word, minlength=k)
            cost += np.bincount(word, d2, minlength=k)
            order = np.argsort(word, kind="stable")
            starts = np.flatnonzero(np.diff(word[order], prepend=-1))
            total[word[order[starts]]] += np.add.reduceat(x[order], starts)
        met = np.flatnonzero(n)
        if len(met):
            yield pa.RecordBatch.from_pydict({"word": met.astype(np.int32), "n": n[met], "cost": cost[met], "total": _lists(total[met])})

    parts = descriptors.mapInArrow(add_up, "word int, n double, cost double, total array<double>")
    rows = parts.groupBy("word").agg(F.sum("n").alias("n"), F.sum("cost").alias("cost"),
                                     Summarizer.sum(array_to_vector("total")).alias("total")).collect()
    n, total = np.zeros(k), np.zeros(centres.shape)
    for r in rows:
        n[r.word], total[r.word] = r.n, r.total.toArray()
    return n, sum(r.cost for r in rows), total


def _far_rows(descriptors: DataFrame, centres: np.ndarray | None, size: int, seed: int) -> np.ndarray:
    """``size`` rows drawn at random, each as likely as its squared distance to the nearest centre says."""
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        key, rows = np.empty(0), None
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column(0))
            d2 = np.ones(len(x)) if centres is None else nearest(x, centres)[1]
            x, d2 = x[d2 > 0], d2[d2 > 0]
            key = np.concatenate((key, rng.exponential(size=len(x)) / d2))
            rows = x if rows is None else np.concatenate((rows, x))
            first = np.argsort(key)[:size]
            key, rows = key[first], rows[first]
        if len(key):
            yield pa.RecordBatch.from_pydict({"key": key, "row": _lists(rows)})

    drawn = descriptors.mapInArrow(draw, "key double, row array<double>").orderBy("key").limit(size).collect()
    return np.array([r.row for r in drawn]).reshape(len(drawn), -1 if centres is None else centres.shape[1])


def _start(pool: np.ndarray, weight: np.ndarray, k: int, seed: int, rounds: int = 30) -> np.ndarray:
    """``k`` centres of the weighted rows of ``pool``: k-means++, then k-means among them."""
    rng = np.random.default_rng(seed)
    chosen = [rng.choice(len(pool), p=weight / weight.sum())]
    d2 = ((pool - pool[chosen[0]]) ** 2).sum(axis=1)
    while len(chosen) < k:
        share = d2 * np.maximum(weight, 1)
        chosen.append(rng.choice(len(pool), p=share / share.sum()))
        d2 = np.minimum(d2, ((pool - pool[chosen[-1]]) ** 2).sum(axis=1))
    centres = pool[chosen]
    for _ in range(rounds):
        mine = np.zeros((k, len(pool)))
        mine[nearest(pool, centres)[0], np.arange(len(pool))] = weight
        n = mine.sum(axis=1)
        centres = np.where(n[:, None] > 0, mine @ pool / np.maximum(n, 1)[:, None], centres)
    return centres


def fit_words(valid: DataFrame, k: int = 400, max_iter: int = 20, seed: int = 42, tol: float = 1e-4) -> Vocabulary:
    """k-means centres (k, or the number of different descriptors if smaller) of a cached frame's descriptors.

    It starts from rows drawn far from each other over the whole frame
    (k-means||).  A centre that no descriptor is nearest to moves to a far one.
    """
    cores = valid.sparkSession.sparkContext.defaultParallelism
    descriptors = valid.select("descriptor").coalesce(2 * cores)
    if len({tuple(r.descriptor) for r in descriptors.take(4 * k)}) <= k:
        different = valid.select("descriptor").distinct().limit(k + 1).collect()
        if len(different) <= k:
            return Vocabulary(np.array(sorted(r.descriptor for r in different), np.float64), 0.0, 0)
    pool = _far_rows(descriptors, None, 1, seed)
    rounds = 0
    while rounds < 2 or len(pool) < k:
        rounds += 1
        pool = np.unique(np.concatenate((pool, _far_rows(descriptors, pool, 2 * k, seed + rounds))), axis=0)
    centres = _start(pool, _sums(descriptors, pool)[0], k, seed)
    iterations, settled = 0, False
    while iterations < max_iter and not settled:
        iterations += 1
        n, _, total = _sums(descriptors, centres)
        moved = np.where(n[:, None] > 0, total / np.maximum(n, 1)[:, None], centres)
        unused = np.flatnonzero(n == 0)
        if len(unused):
            far = _far_rows(descriptors, moved, len(unused), seed + rounds + iterations)
            moved[unused[:len(far)]] = far
        settled = not len(unused) and ((moved - centres) ** 2).sum(axis=1).max() <= tol ** 2
        centres = moved
    return Vocabulary(centres, _sums(descriptors, centres)[1], iterations)


def count_words(descriptors: DataFrame, centres: np.ndarray) -> DataFrame:
    """(image_id, word, n): how many descriptors of each image are nearest to each centre."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = pa.table({"image_id": batch.column("image_id"),
                                  "word": nearest(matrix(batch.column("descriptor")), centres)[0].astype(np.int32)})
                yield from found.group_by(["image_id", "word"]).aggregate([([], "count_all")]) \
                    .select(["image_id", "word", "count_all"]).rename_columns(["image_id", "word", "n"]).to_batches()

    parts = descriptors.select("image_id", "descriptor").mapInArrow(count, "image_id long, word int, n long")
    return parts.groupBy("image_id", "word").agg(F.sum("n").alias("n"))


def word_histograms(descriptors: DataFrame, centres: np.ndarray) -> DataFrame:
    """(image_id, histogram array<double>): each word's share of an image's descriptors, summing to 1."""
    counts = count_words(descriptors, centres).groupBy("image_id").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("m"), F.sum("n").alias("total"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(len(centres) - 1)),
                        lambda i: F.coalesce(F.try_element_at("m", i), F.lit(0)) / F.col("total"))
    return counts.select("image_id", dense.alias("histogram"))
