"""Exact nearest neighbours among binary codes.

A vector's code has one bit per dimension, set where it is positive.  Codes are
cut into segments of 16 bits and indexed by each.  A search first looks up the
query's own segments, then all values at one bit from them, at two, and so on.
After radius r in all m segments every code within m (r + 1) - 1 bits has been
seen, so a query is finished once its k-th best distance is within that.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stored

SEGMENT_BITS = 16


def sign_code(vector: Column) -> Column:
    """Segments of the code of an array of numbers; nulls count as 0 and the last segment may be shorter."""
    bits = F.transform(vector, lambda x: (F.coalesce(x, F.lit(0)) > 0).cast("int"))
    starts = F.sequence(F.lit(1), F.size(vector), F.lit(SEGMENT_BITS))
    return F.transform(starts, lambda s: F.aggregate(F.slice(bits, s, SEGMENT_BITS), F.lit(0), lambda a, b: a * 2 + b))


def distance(a: str, b: str) -> Column:
    """Bits in which two codes of equal length differ."""
    differ = F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(differ, F.lit(0), lambda total, n: total + n)


def best(df: DataFrame, by: list[str], order: list[str], k: int) -> DataFrame:
    """The first k rows of each group; each task keeps no more than k of a group before they meet."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def nearest_codes(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, neighbour_id, distance): the k nearest rows of ``vectors`` for each of ``queries``.

    Both have id and vector, all of one length.  Equal distances are ordered by
    id, a row is not its own neighbour, and rows without an id or with a null or
    empty vector are left out.  With fewer than k other rows all are returned.
    Vectors with equal codes are searched as one, which keeps the k + 1 smallest
    ids: no more can be among the nearest.
    """
    def coded(df: DataFrame) -> DataFrame:
        return df.where("id is not null and size(vector) > 0").select("id", sign_code(F.col("vector")).alias("code")).distinct()

    members = stored(best(coded(vectors), ["code"], ["id"], k + 1).select("code", "id"), "codes")
    codes = members.groupBy("code").agg(F.count(F.lit(1)).alias("members"), F.min("id").alias("first"))
    index = stored(codes.select("code", "members", "first", F.posexplode("code").alias("segment", "value")), "index")
    asked = stored(coded(queries), "queries")
    open_ = asked.select(F.col("code").alias("query")).distinct()
    segments = index.agg(F.max("segment")).first()[0]
    found, radius = None, 0
    while segments is not None and radius <= SEGMENT_BITS:
        masks = ",".join(str(sum(1 << b for b in bits)) for bits in combinations(range(SEGMENT_BITS), radius))
        near = F.transform(F.split(F.lit(masks), ",").cast("array<int>"), lambda m: m.bitwiseXOR(F.col("own")))
        probes = open_.select("query", F.posexplode("query").alias("segment", "own")) \
            .select("query", "segment", F.explode(near).alias("value"))
        # The probes multiply with the radius, which Spark's size estimate misses: never broadcast them.
        new = probes.join(index.hint("merge"), ["segment", "value"]).select("query", "code", "members", "first").distinct() \
            .withColumn("distance", distance("query", "code"))
        seen = new if found is None else new.unionByName(found.select(new.columns)).distinct()
        # Codes up to the one with which k + 1 members are reached, and all as near as it.
        found = stored(best(seen, ["query"], ["distance", "first"], k + 1), f"radius-{radius}")
        nearer = Window.partitionBy("query").orderBy("distance").rangeBetween(Window.unboundedPreceding, 0)
        done = found.withColumn("held", F.sum("members").over(nearer)) \
            .where((F.col("held") > k) & (F.col("distance") < (segments + 1) * (radius + 1))).select("query").distinct()
        open_ = open_.join(done, "query", "left_anti")
        radius += 1
        if open_.isEmpty():
            break
    if found is None:
        return asked.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("neighbour_id"), F.lit(0).alias("distance")).limit(0)
    near = found.join(members, "code").select("query", F.col("id").alias("neighbour_id"), "distance")
    pairs = asked.select(F.col("id").alias("query_id"), F.col("code").alias("query")).join(near, "query").where("query_id <> neighbour_id")
    return best(pairs, ["query_id"], ["distance", "neighbour_id"], k).select("query_id", "rank", "neighbour_id", "distance")
