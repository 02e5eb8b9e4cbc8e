"""Hard negatives: rows of another label that score nearly as high as an anchor's own kind.

Scores are inner products.  Anchors are clustered.  For each cluster, candidates
are sorted once by an upper bound of what any member can score with them, which
follows from the angle between candidate and centre and the cluster's widest
angle.  Every member walks that one list until the bound of the next candidate
shows that no better one can follow.

Anchors are a stated part of all rows.  They go to the tasks that read the
candidates in waves of bounded size, so candidates are never shuffled, and each
task sends back only the best it has found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import new_folder, stored

#: Anchors sent to the tasks at once, and from how many the clusters are learnt.
WAVE_ANCHORS = 16_384
SAMPLE_ANCHORS = 10_000
CLUSTER_ANCHORS = 64
SCORES_AT_ONCE = 1 << 21
FOUND = "anchor_id long, target int, id long, score long"


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Lists of whole numbers as rows; shorter ones are filled up with zeros."""
    rows = vectors.to_pylist()
    width = max([width, *map(len, rows)])
    return np.array([r + [0] * (width - len(r)) for r in rows], np.float64).reshape(len(rows), width)


def directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row at length 1, and its length; a zero row stays zero."""
    length = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(length > 0, length, 1)[:, None], length


def cluster_centres(vectors: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Directions of about one centre for every ``CLUSTER_ANCHORS`` vectors, by k-means on angles."""
    unit, _ = directions(vectors)
    centres = unit[:max(1, len(unit) // CLUSTER_ANCHORS)]
    for _ in range(rounds):
        nearest = (unit @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        centres = np.where(np.bincount(nearest, minlength=len(centres))[:, None] > 0, directions(sums)[0], centres)
    return centres


@dataclass
class Wave:
    """Anchors with their cluster and, for each, what it looks for.

    A target is a range of scores, both ends included, of which the first
    ``wanted`` are kept.  ``same`` says whether candidates must share the anchor's
    label or must not.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    same: bool
    wanted: int
    centres: np.ndarray

    def __post_init__(self) -> None:
        unit, self.lengths = directions(self.vectors)
        self.cluster = (unit @ self.centres.T).argmax(axis=1)
        angle = np.arccos(np.clip((unit * self.centres[self.cluster]).sum(axis=1), -1, 1))
        self.widest = np.zeros(len(self.centres))
        np.maximum.at(self.widest, self.cluster, np.where(self.lengths > 0, angle, 0))
        # Best found so far: anchor and target as one number, score and id.
        self.best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        self.least = self.lowest.copy()

    def offer(self, anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Keep the first ``wanted`` of each target among those kept and these."""
        targets = self.lowest.shape[1]
        fits = (scores[:, None] >= self.least[anchors]) & (scores[:, None] <= self.highest[anchors])
        row, target = np.nonzero(fits)
        key, score, found = (np.concatenate(x) for x in zip(self.best, (anchors[row] * targets + target, scores[row].astype(np.int64), ids[row]), strict=True))
        order = np.lexsort((found, -score, key))
        key, score, found = key[order], score[order], found[order]
        head = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
        rank = np.arange(len(key)) - np.repeat(head, np.diff(np.append(head, len(key))))
        last = rank == self.wanted - 1
        self.least.reshape(-1)[key[last]] = score[last]
        self.best = tuple(x[rank < self.wanted] for x in (key, score, found))

    def walk(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Search a block of candidates for all anchors."""
        if len(ids) == 0:
            return
        width = max(vectors.shape[1], self.vectors.shape[1])
        vectors, own = (np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in (vectors, self.vectors))
        centres = np.pad(self.centres, ((0, 0), (0, width - self.centres.shape[1])))
        unit, lengths = directions(vectors)
        if lengths.max() * self.lengths.max(initial=0) * 2 >= 1 << 53:
            raise ValueError("vectors are too long for exact scores")
        angles = np.arccos(np.clip(unit @ centres.T, -1, 1))
        for cluster in np.unique(self.cluster):
            bound = lengths * np.cos(np.maximum(angles[:, cluster] - self.widest[cluster], 0))
            order = np.argsort(-bound, kind="stable")
            walkers = np.flatnonzero(self.cluster == cluster)
            at, step = 0, 256
            while at < len(order) and len(walkers):
                some = order[at:at + max(1, min(step, SCORES_AT_ONCE // len(walkers)))]
                scores = own[walkers] @ vectors[some].T
                fits = (scores >= self.least[walkers].min(axis=1)[:, None]) \
                    & ((labels[some] == self.labels[walkers][:, None]) == self.same) & (ids[some] != self.ids[walkers][:, None])
                row, column = np.nonzero(fits)
                self.offer(walkers[row], scores[row, column], ids[some[column]])
                at, step = at + len(some), 2 * step
                if at < len(order):
                    # A little more than the bound, as angles are rounded.
                    can = self.lengths[walkers] * (bound[order[at]] + 1e-6 * lengths.max()) + 1e-3
                    walkers = walkers[can >= self.least[walkers].min(axis=1)]

    def found(self) -> pa.RecordBatch:
        key, score, ids = self.best
        targets = self.lowest.shape[1]
        return pa.RecordBatch.from_pydict({"anchor_id": self.ids[key // targets], "target": (key % targets).astype(np.int32),
                                           "id": ids, "score": score})


def whole_numbers(vector: Column, steps: int) -> Column:
    """Each component times ``steps``, rounded down; null if any is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def best_found(rows: DataFrame, anchors: DataFrame, waves: int, centres: np.ndarray, same: bool, wanted: int) -> DataFrame:
    """(anchor_id, target, id, score, rank) of the first ``wanted`` rows for each target of each anchor."""
    folder = new_folder(rows.sparkSession, "found")
    for number in range(waves):
        part = anchors.where(F.col("wave") == number).toArrow()
        lowest, highest = (matrix(part.column(c)) for c in ("lowest", "highest"))
        if not part.num_rows or not lowest.shape[1]:
            continue
        # Anchors with fewer targets than others get some that nothing fits.
        empty = np.arange(lowest.shape[1]) >= np.array([len(x) for x in part.column("lowest").to_pylist()])[:, None]
        wave = Wave(part.column("id").to_numpy(), part.column("label").to_numpy(), matrix(part.column("vector"), centres.shape[1]),
                    np.where(empty, np.inf, lowest), np.where(empty, -np.inf, highest), same, wanted, centres)

        def search(batches: Iterator[pa.RecordBatch], wave: Wave = wave) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                wave.walk(batch.column("id").to_numpy(), batch.column("label").to_numpy(), matrix(batch.column("vector")))
            yield wave.found()

        rows.mapInArrow(search, FOUND).write.mode("append").parquet(folder)
    spark = rows.sparkSession
    spark.createDataFrame([], FOUND).write.mode("append").parquet(folder)
    order = Window.partitionBy("anchor_id", "target").orderBy(F.desc("score"), "id")
    return spark.read.schema(FOUND).parquet(folder).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        least_percent: int = 30, most_percent: int = 90, steps: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has id, label and vector, of whose components ``steps`` times the
    value, rounded down, counts; ``is_anchor`` picks anchors by these columns.  An
    anchor's positives are its best-scoring other rows of the same label.  For each
    of them, its negatives are the best-scoring rows of other labels that score at
    least ``least_percent`` and at most ``most_percent`` of the positive's score.
    Equal scores go by the smaller id.

    Rows without an id, label or vector, or with a component that is null or not
    finite, take no part.  Of rows with the same id, the one with the smallest
    label, then vector, counts.  Vectors of unequal length count as filled up with
    zeros.
    """
    usable = vectors.select("id", F.col("label").cast("long").alias("label"), whole_numbers(F.col("vector"), steps).alias("vector"),
                            is_anchor.alias("anchor")).where("id is not null and label is not null and vector is not null")
    rows = stored(usable.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*"), "vectors")
    anchors = rows.where("anchor")
    waves = -(-anchors.count() // WAVE_ANCHORS)
    sample = anchors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ANCHORS).select("vector").toArrow().column("vector")
    centres = cluster_centres(matrix(sample)) if waves else np.zeros((0, 0))
    rows = rows.select("id", "label", "vector")
    anchors = anchors.select("id", "label", "vector", F.pmod(F.xxhash64("id"), F.lit(max(1, waves))).alias("wave"))
    anything = F.array(F.lit(2**53))
    own = best_found(rows, anchors.withColumns({"lowest": F.transform(anything, lambda x: -x), "highest": anything}), waves, centres, True, positives)
    own = own.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("own"))
    # Whole scores at or above least_percent, and at or below most_percent, of the positive's.
    lowest = F.transform("own", lambda p: -F.floor(-p["score"] * least_percent / 100))
    highest = F.transform("own", lambda p: F.floor(p["score"] * most_percent / 100))
    asked = stored(anchors.join(own.withColumnRenamed("anchor_id", "id"), "id").withColumns({"lowest": lowest, "highest": highest}), "anchors")
    found = best_found(rows, asked, waves, centres, False, negatives)
    positive = asked.select(F.col("id").alias("anchor_id"), F.posexplode("own").alias("target", "positive"))
    return found.join(positive, ["anchor_id", "target"]).select(
        "anchor_id", F.col("positive.id").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"), F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score"))
