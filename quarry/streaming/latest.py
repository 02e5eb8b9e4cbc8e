"""Latest-delivery changes of a redelivered stream, kept in streaming state.

For each post the version in force is (received_at, retweet_count): later
received first, then the greater count, null lowest.  A streaming
aggregation in update mode keeps, per post, the list of its deliveries in
Spark's state store (a post has only a few), each stamped with the
micro-batch timestamp -- which Spark records in its offset log, so a
replayed batch gets the same stamp.  Every micro-batch therefore receives
exactly the posts it touched, with their full delivery history, and
:func:`signed_changes` derives from it, row-locally, the previous version in
force (deliveries of earlier batches) and the current one.  When the current
one supersedes it, the old payload is retracted (sign -1) and the new one
added (sign +1); summing signed contributions downstream equals recomputing
over the latest deliveries, whatever the arrival order or batch boundaries.
No history is re-read: per-batch work is proportional to the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def delivery_lists(stream: DataFrame, payload: list[str], key: str = "post_id") -> DataFrame:
    """Streaming aggregation (use output mode "update"): key -> all deliveries so far."""
    stamped = stream.withColumn("arrival", F.current_timestamp())
    d = F.struct(F.col("received_at"), F.col("retweet_count"), F.col("arrival"), *[F.col(c) for c in payload])
    return stamped.groupBy(key).agg(F.collect_list(d).alias("deliveries"))


def _version(d: Column) -> Column:
    return F.struct(d["received_at"], d["retweet_count"])


def _best(arr: Column) -> Column:
    start = F.try_element_at(arr, F.lit(1))
    return F.aggregate(arr, start, lambda acc, d: F.when(acc.isNull() | (_version(d) > _version(acc)), d)
                       .otherwise(acc))


def signed_changes(lists: DataFrame, payload: list[str], key: str = "post_id") -> DataFrame:
    """(key, sign, received_at, retweet_count, payload...) rows for one micro-batch of lists."""
    now = F.array_max(F.transform("deliveries", lambda d: d["arrival"]))
    staged = lists.select(key, "deliveries", now.alias("_now"))
    older = F.filter("deliveries", lambda d: d["arrival"] < F.col("_now"))
    both = staged.select(key, _best(F.col("deliveries")).alias("cur"), _best(older).alias("prev"))
    changed = both.where(F.col("prev").isNull() | (_version(F.col("cur")) > _version(F.col("prev"))))
    cols = ["received_at", "retweet_count", *payload]
    add = changed.select(key, F.lit(1).alias("sign"), *[F.col(f"cur.{c}").alias(c) for c in cols])
    retract = changed.where(F.col("prev").isNotNull()) \
        .select(key, F.lit(-1).alias("sign"), *[F.col(f"prev.{c}").alias(c) for c in cols])
    return add.unionByName(retract)
