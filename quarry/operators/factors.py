"""Factor models of ratings for many users and a catalogue of items.

Alternating least squares needs, for a user, sums over the items they rated and,
for an item, sums over its users.  Ratings stay where they are cached, by user.
Each pass sends the items' factors to all tasks, which work out their users'
factors from them and return the sums of each item.  What travels grows with
the catalogue, but not with the number of users or ratings, and one pass serves
all settings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ratings whose products are held at once (few enough for a processor's cache), and those worth a task of their own.
PIECE = 1024
TASK_RATINGS = 100_000

# Positions of the users and items of some ratings, the ratings, and the users' factors for each kind of model.
Rated = tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]


def _products(factors: np.ndarray) -> np.ndarray:
    """Each row's products of two factors (every pair once), then the factors themselves."""
    a, b = np.triu_indices(factors.shape[1])
    wide = factors.astype(np.float64)
    return np.hstack((wide[:, a] * wide[:, b], wide))


def _add(total: np.ndarray, group: np.ndarray, other: np.ndarray, rating: np.ndarray, products: np.ndarray, rank: int) -> None:
    """Add to each group (in ascending order) the products of the others it has ratings with."""
    for at in range(0, len(group), PIECE):
        part = slice(at, at + PIECE)
        rows = products[other[part]]
        rows[:, -rank:] *= rating[part, None]
        starts = np.flatnonzero(np.diff(group[part], prepend=-1))
        total[group[part][starts]] += np.add.reduceat(rows, starts)


def _solve(total: np.ndarray, n: np.ndarray, rank: int, reg: float) -> np.ndarray:
    """Factors that fit the ratings best, held small in proportion to their number ``n``."""
    a, b = np.triu_indices(rank)
    at = np.zeros((rank, rank), int)
    at[a, b] = at[b, a] = np.arange(len(a))
    left = total[:, at] + np.eye(rank) * (reg * n)[:, None, None]
    return np.linalg.solve(left, total[:, -rank:, None])[:, :, 0].astype(np.float32)


def _lists(values: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]).cast(pa.list_(pa.from_numpy_dtype(values.dtype)))


def _whole_users(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns u, i and rating of rows in order of u, with all rows of a user together."""
    kept: list[list[np.ndarray]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [c.to_numpy() for c in batch.columns]
        last = np.searchsorted(rows[0], rows[0][-1])
        if kept and (last or kept[0][0][0] != rows[0][0]):
            yield [np.concatenate(c) for c in zip(*kept, [c[:last] for c in rows])]
            kept = []
        elif last:
            yield [c[:last] for c in rows]
        kept.append([c[last:] for c in rows])
    if kept:
        yield [np.concatenate(c) for c in zip(*kept)]


def _users(batches: Iterator[pa.RecordBatch], ids: np.ndarray, fits: list[tuple[float, np.ndarray]]) -> Iterator[tuple[np.ndarray, Rated]]:
    """Users and their ratings, with the factors that follow from each (regularisation, items' factors)."""
    products = [_products(items) for _, items in fits]
    for u, i, rating in _whole_users(batches):
        users, n = np.unique(u, return_counts=True)
        user, item, factors = np.repeat(np.arange(len(n)), n), np.searchsorted(ids, i), []
        for (reg, items), p in zip(fits, products):
            total = np.zeros((len(n), p.shape[1]))
            _add(total, user, item, rating, p, items.shape[1])
            factors.append(_solve(total, n, items.shape[1], reg))
        yield users, (user, item, rating, factors)


def _item_sums(ratings: DataFrame, n_items: int, ranks: list[int], rated: Callable[[Iterator[pa.RecordBatch]], Iterator[Rated]]) -> list[np.ndarray]:
    """For each kind of model, the sums of every item over all its ratings."""
    widths = [r * (r + 3) // 2 for r in ranks]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, met = [np.zeros((n_items, w)) for w in widths], np.zeros(n_items, bool)
        for user, item, rating, factors in rated(batches):
            order = np.argsort(item, kind="stable")
            met[item] = True
            for total, x, rank in zip(totals, factors, ranks):
                _add(total, item[order], user[order], rating[order], _products(x), rank)
        found = np.flatnonzero(met)
        if len(found):
            yield pa.RecordBatch.from_pydict({"item": found.astype(np.int32), "sums": _lists(np.hstack([t[found] for t in totals]))})

    parts = ratings.mapInArrow(add_up, "item int, sums array<double>")
    sums = np.zeros((n_items, sum(widths)))
    for r in parts.groupBy("item").agg(Summarizer.sum(array_to_vector("sums")).alias("sums")).collect():
        sums[r.item] = r.sums.toArray()
    return np.split(sums, np.cumsum(widths)[:-1], axis=1)


def _with_starts(ratings: DataFrame, ranks: list[int], seed: int) -> DataFrame:
    """Ratings with the random factors from which ALS starts their users, for each rank."""
    users = ratings.select("u").distinct().withColumns({"i": F.lit(0), "rating": F.lit(0.0)}).persist()
    for rank in ranks:
        start = ALS(rank=rank, maxIter=0, userCol="u", itemCol="i", seed=seed).fit(users).userFactors
        ratings = ratings.join(start.select(F.col("id").alias("u"), F.col("features").alias(f"start_{rank}")), "u")
    users.unpersist()
    return ratings


def fit_factors(ratings: DataFrame, item_counts: list[tuple[int, int]], settings: list[tuple[int, float, int]],
                seed: int) -> list[tuple[DataFrame, DataFrame]]:
    """Factors (id, features) of users and of items for each (rank, regularisation, iterations).

    ``ratings`` has int u, int i and a rating; ``item_counts`` has each i with
    its number of ratings, in ascending order.  Settings that differ only in
    iterations are stages of one fit.
    """
    spark = ratings.sparkSession
    ids, n = (np.array(c) for c in zip(*item_counts))
    tasks = int(min(2 * spark.sparkContext.defaultParallelism, 1 + n.sum() // TASK_RATINGS))
    by_user = ratings.select("u", "i", F.col("rating").cast("float").cast("double").alias("rating")) \
        .repartition(tasks, "u").sortWithinPartitions("u").persist()
    kinds = list(dict.fromkeys((rank, reg) for rank, reg, _ in settings))
    ranks = [rank for rank, _ in kinds]

    def started(batches: Iterator[pa.RecordBatch]) -> Iterator[Rated]:
        for b in batches:
            if b.num_rows:
                _, first, user = np.unique(b.column("u").to_numpy(), return_index=True, return_inverse=True)
                starts = {r: b.column(f"start_{r}").flatten().to_numpy().reshape(-1, r)[first] for r in set(ranks)}
                yield (user, np.searchsorted(ids, b.column("i").to_numpy()), b.column("rating").to_numpy(),
                       [starts[r] for r in ranks])

    stages: list[list[np.ndarray]] = []
    for done in range(max(iterations for _, _, iterations in settings)):
        if done:
            fits = [(reg, items) for (_, reg), items in zip(kinds, stages[-1])]
            sums = _item_sums(by_user, len(ids), ranks, lambda batches, fits=fits: (rated for _, rated in _users(batches, ids, fits)))
        else:
            sums = _item_sums(_with_starts(by_user, sorted(set(ranks)), seed), len(ids), ranks, started)
        stages.append([_solve(total, n, rank, reg) for total, (rank, reg) in zip(sums, kinds)])

    final = [(reg, stages[iterations - 1][kinds.index((rank, reg))]) for rank, reg, iterations in settings]

    def factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for users, (_, _, _, found) in _users(batches, ids, final):
            yield pa.RecordBatch.from_pydict({"id": users} | {f"f{k}": _lists(x) for k, x in enumerate(found)})

    users = by_user.mapInArrow(factors, ", ".join(["id int", *(f"f{k} array<float>" for k in range(len(final)))])).persist()
    users.count()
    by_user.unpersist()
    return [(users.select("id", F.col(f"f{k}").alias("features")),
             spark.createDataFrame([(int(i), x.tolist()) for i, x in zip(ids, items)], "id int, features array<float>"))
            for k, (_, items) in enumerate(final)]
