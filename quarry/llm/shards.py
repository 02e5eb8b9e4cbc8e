"""Shards of near-equal size that keep equal texts together.

Documents with the same text form a group that is never cut.  The groups stand
in the order of their first document; cutting that sequence into k runs so that
the largest run is as small as possible is a minimax partition.  Whether a
capacity is enough shows a greedy pass that fills each shard as far as it goes,
and the smallest such capacity is found by searching between the mean and the
mean plus the largest group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.operators.ordering import number_within

PROBES = 2_000


def furthest_ends(ends: DataFrame, targets: np.ndarray) -> np.ndarray:
    """For each target the largest ``end_at`` up to it, 0 if there is none."""
    order = np.argsort(targets, kind="stable")
    wanted = targets[order]

    def look(batches):
        best = np.zeros(len(wanted), np.int64)
        for batch in batches:
            values = np.sort(batch.column("end_at").to_numpy())
            at = np.searchsorted(values, wanted, side="right")
            best[at > 0] = np.maximum(best[at > 0], values[at[at > 0] - 1])
        used = np.flatnonzero(best)
        yield pa.RecordBatch.from_pydict({"i": used, "best": best[used]})

    found = np.zeros(len(wanted), np.int64)
    for row in ends.select("end_at").mapInArrow(look, "i long, best long").groupBy("i").agg(F.max("best")).collect():
        found[row[0]] = row[1]
    out = np.empty_like(found)
    out[order] = np.maximum.accumulate(found)
    return out


def greedy_cuts(ends: DataFrame, capacities: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard ends if filled as far as each capacity allows: capacities x shards."""
    cuts, at = [], np.zeros(len(capacities), np.int64)
    for _ in range(shards):
        at = np.maximum(at, furthest_ends(ends, at + capacities))
        cuts.append(at)
    return np.stack(cuts, axis=1)


def minimax_cuts(ends: DataFrame, shards: int) -> list[int]:
    """The ends of the shards for the smallest feasible capacity.

    ``ends`` has the running total ``end_at`` and the ``size`` of each group.
    Every pass over it tries up to 2,000 capacities at once, so the search
    narrows by that factor instead of by half.
    """
    total, largest = ends.agg(F.max("end_at"), F.max("size")).first()
    if total is None:
        return [0] * shards
    mean = -(-total // shards)
    low, high = max(mean, largest), mean + largest
    while True:
        tried = np.unique(np.linspace(low, high, PROBES).astype(np.int64))
        cuts = greedy_cuts(ends, tried, shards)
        enough = int(np.argmax(cuts[:, -1] == total))
        if enough == 0 or tried[enough] - tried[enough - 1] == 1:
            return cuts[enough].tolist()
        low, high = int(tried[enough - 1]) + 1, int(tried[enough])


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every row of ``docs`` (doc_id, text).

    ``size`` is the text's UTF-8 bytes plus one; a null text is an empty one.
    ``slot`` numbers the rows of a shard from 0 by doc_id.  A group larger than
    the mean makes its shard as large as itself.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"),
                              F.unhex(F.sha2(text, 256)).alias("digest")), "sized")
    groups = rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.sum("size").alias("size"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(groups.repartitionByRange(parts, "first", "digest").withColumn("part", F.spark_partition_id()), "groups")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("part").agg(F.sum("size").alias("held")) \
        .select("part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))
    running = Window.partitionBy("part").orderBy("first", "digest").rowsBetween(Window.unboundedPreceding, 0)
    ends = stored(ranged.withColumn("end_at", F.sum("size").over(running)).join(starts, "part")
                  .select("digest", "size", (F.col("end_at") + F.col("before")).alias("end_at")), "ends")
    shard = sum((F.col("end_at") > cut).cast("int") for cut in minimax_cuts(ends, shards)[:-1]) + F.lit(0)
    placed = rows.join(ends.select("digest", shard.alias("shard")), "digest").drop("digest")
    return number_within(placed, ["shard"], ["doc_id", "text_crc32", "size"], "slot") \
        .select("doc_id", "size", "text_crc32", "shard", (F.col("slot") - 1).cast("long").alias("slot"))
