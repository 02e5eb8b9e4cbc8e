"""What each filter of a chain removes, for every order in which the filters can run.

A row's failures are one bit mask.  For each mask there is one big integer with
a 64-bit field for every order, step and outcome, which is 1 where a row with
that mask has that outcome.  Adding up the integers of all rows of a part then
gives all its counts at once.  A field counts rows, so it never reaches 2**63
and never runs over into the next one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"
#: What can happen to a row at a step: it goes on, is removed, or fails though removed earlier; the last
#: one is that no other filter would have removed it.
OUTCOMES = ("kept", "removed", "redundant", "unique_fails")
COUNTS = "part string, filter_order string, step int, kept long, removed long, redundant long, " \
         "unique_fails long, good_lost long, toxic_lost long, shapley long"


def packed_outcomes(mask: int, filters: int) -> int:
    """The big integer of one row that fails the filters whose bits are set in ``mask``."""
    fields = np.zeros((len(list(permutations(range(filters)))), filters, len(OUTCOMES)), "<u8")
    for order, steps in enumerate(permutations(range(filters))):
        gone = False
        for step, number in enumerate(steps):
            fails = bool(mask >> number & 1)
            fields[order, step] = (not (gone or fails), fails and not gone, fails and gone, mask == 1 << number)
            gone = gone or fails
    return int.from_bytes(fields.tobytes(), "little")


def unpacked(total: int, filters: int) -> np.ndarray:
    """The fields of a sum of such integers, by order, step and outcome."""
    shape = (len(list(permutations(range(filters)))), filters, len(OUTCOMES))
    return np.frombuffer(total.to_bytes(8 * int(np.prod(shape)), "little"), "<u8").reshape(shape).astype(np.int64)


def filter_interactions(failures: DataFrame, filters: Sequence[str]) -> DataFrame:
    """One row for each part, order of the filters and step, with long counts of rows.

    ``failures`` has part, fails (a mask whose lowest bit is the first filter),
    and how many rows these are: n, of which n_good are good and n_toxic toxic.
    A null part is an empty string.  ``shapley`` is what the step's filter
    removes, summed over all orders.  An empty table gives no rows.
    """
    names = ["".join(o) for o in permutations(filters)]
    which = np.array(list(permutations(range(len(filters)))))

    def count(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [0, 0, 0]
        for batch in batches:
            for mask, *rows in zip(*(batch.column(c).to_pylist() for c in ("fails", "n", "n_good", "n_toxic")), strict=True):
                row = packed_outcomes(mask, len(filters))
                sums = [total + n * row for total, n in zip(sums, rows, strict=True)]
        every, good, toxic = (unpacked(total, len(filters)) for total in sums)
        removed = every[:, :, OUTCOMES.index("removed")]
        shapley = np.bincount(which.ravel(), removed.ravel(), len(filters)).astype(np.int64)
        yield pa.RecordBatch.from_pydict({
            "part": [key[0].as_py()] * removed.size, "filter_order": np.repeat(names, len(filters)),
            "step": np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(names)),
            **{name: every[:, :, i].ravel() for i, name in enumerate(OUTCOMES)},
            "good_lost": good[:, :, OUTCOMES.index("removed")].ravel(),
            "toxic_lost": toxic[:, :, OUTCOMES.index("removed")].ravel(), "shapley": shapley[which.ravel()]})

    # At most one row for each part and mask is left before the integers are added up.
    masks = failures.groupBy(F.coalesce("part", F.lit("")).alias("part"), "fails") \
        .agg(*[F.sum(c).alias(c) for c in ("n", "n_good", "n_toxic")])
    return masks.groupBy("part").applyInArrow(count, COUNTS)


def text_failures(text: Column) -> Column:
    """Mask of the filters that look at one text.

    From the lowest bit: under 100 words; under 80 % distinct words; over 10 %
    capitals A to Z; a character of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, WORD_BREAK), "")
    capitals = F.octet_length(F.regexp_replace(text, "[^A-Z]+", ""))
    tests = [F.size(words) < 100, 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
             100 * capitals > 10 * F.length(text), text.rlike("[#$%&*|]")]
    return reduce(lambda a, b: a + b, [F.when(test, 1 << bit).otherwise(0) for bit, test in enumerate(tests)])


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Input of ``filter_interactions`` for the four text filters and, as the fifth, copies.

    ``docs`` has doc_id, text and lang, which is the part; ``labels`` has doc_id,
    quality and toxic.  A copy has the text of a smaller doc_id, anywhere in the
    table; documents without an id are never copies.  Null texts are empty ones.
    Only a digest of each text is shuffled, and equal texts are counted before
    they meet.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"),
                       F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"), text_failures(text).alias("fails"))
    marks = labels.where("doc_id is not null").groupBy("doc_id") \
        .agg(F.max(F.expr("quality <=> 1")).alias("good"), F.max(F.expr("toxic <=> 1")).alias("toxic"))
    rows = rows.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    kinds = ["digest", "part", "fails", "good", "toxic"]
    same = rows.groupBy("doc_id", *kinds).agg(F.count("*").alias("n"))
    groups = same.groupBy(*kinds).agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("unnamed"),
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("first"))
    least = F.min("first.doc_id").over(Window.partitionBy("digest"))
    groups = groups.withColumn("first_n", F.when(F.col("first.doc_id") == least, F.col("first.n")).otherwise(0))
    originals = F.col("unnamed") + F.col("first_n")
    split = F.explode(F.array(F.struct("fails", originals.alias("n")),
                              F.struct((F.col("fails") + 16).alias("fails"), (F.col("n") - originals).alias("n"))))
    return groups.select("part", "good", "toxic", split.alias("some")).where("some.n > 0") \
        .groupBy("part", "some.fails").agg(
            F.sum("some.n").alias("n"), F.sum(F.when(F.col("good"), F.col("some.n")).otherwise(0)).alias("n_good"),
            F.sum(F.when(F.col("toxic"), F.col("some.n")).otherwise(0)).alias("n_toxic"))
