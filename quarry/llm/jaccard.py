"""Documents linked by a Jaccard similarity of word shingles of 80 % or more.

Two such documents share at least one of their rarest shingles, however these
are ordered, so documents that share none of theirs are never compared.  The
others fall into small families, within which signature trees find the links.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrowtext import sorted_unique, text_shingles
from quarry.llm.components import components
from quarry.llm.shared_hashes import shared_hashes
from quarry.llm.storage import stored

PERCENT = 80
LEAF_DOCS = 32
LEAF_HASHES = 60_000
SIGNATURE_WORDS = 32
FAMILY_BLOCK = 2_000
COMMON_TEXTS = 1_000


@dataclass
class Node:
    """Documents ``first`` to ``last`` with their range of sizes and the union of their token bitmaps."""

    first: int
    last: int
    smallest: int
    largest: int
    bits: np.ndarray
    excess: int
    children: tuple[Node, ...] = ()


class SignatureTree:
    """A tree over documents sorted so that similar ones are neighbours."""

    def __init__(self, sizes: np.ndarray, sets: list[np.ndarray]):
        self.sizes, self.sets = sizes, sets
        self.dense: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        leaves, first, held = [], 0, 0
        for i, own in enumerate(sets):
            held += len(own)
            if i + 1 == len(sets) or i + 1 - first == LEAF_DOCS or held + len(sets[i + 1]) > LEAF_HASHES:
                leaves.append(self._leaf(first, i + 1))
                first, held = i + 1, 0
        while len(leaves) > 1:
            leaves = [self._join(leaves[i:i + 4]) for i in range(0, len(leaves), 4)]
        self.root = leaves[0]

    def _leaf(self, first: int, last: int) -> Node:
        bits, excess = np.zeros(SIGNATURE_WORDS * 64, bool), 0
        for own in self.sets[first:last]:
            token = sorted_unique(own % np.uint64(len(bits)))
            bits[token] = True
            excess = max(excess, len(own) - len(token))
        return Node(first, last, int(self.sizes[first:last].min()), int(self.sizes[first:last].max()), np.packbits(bits).view(np.uint64), excess)

    @staticmethod
    def _join(nodes: list[Node]) -> Node:
        return Node(nodes[0].first, nodes[-1].last, min(n.smallest for n in nodes), max(n.largest for n in nodes),
                    np.bitwise_or.reduce([n.bits for n in nodes]), max(n.excess for n in nodes), tuple(nodes))

    @staticmethod
    def may_link(a: Node, b: Node) -> bool:
        """Whether sizes and the most tokens that two documents could share allow a link."""
        if 100 * a.largest < PERCENT * b.smallest or 100 * b.largest < PERCENT * a.smallest:
            return False
        most = int(np.bitwise_count(a.bits & b.bits).sum()) + min(a.excess, b.excess)
        return (100 + PERCENT) * most >= PERCENT * (a.smallest + b.smallest)

    def _table(self, leaf: Node) -> tuple[np.ndarray, np.ndarray]:
        if leaf.first not in self.dense:
            self.dense[leaf.first] = self._rows(leaf, sorted_unique(np.concatenate(self.sets[leaf.first:leaf.last])))
        return self.dense[leaf.first]

    def _rows(self, leaf: Node, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One row per document, one column per hash of ``known``."""
        out = np.zeros((leaf.last - leaf.first, len(known)), np.float32)
        for i, own in enumerate(self.sets[leaf.first:leaf.last]):
            at = np.minimum(np.searchsorted(known, own), max(0, len(known) - 1))
            out[i, at[known[at] == own]] = 1
        return known, out

    def links(self) -> list[tuple[int, int]]:
        """Links that connect the same documents as all links do, without those that close a circle."""
        group, out = np.arange(len(self.sets)), []
        stack = [(self.root, self.root)]
        while stack:
            a, b = stack.pop()
            one = group[a.first]
            if (group[a.first:a.last] == one).all() and (group[b.first:b.last] == one).all() or not self.may_link(a, b):
                continue
            if a.children or b.children:
                left, right = a.children or (a,), b.children or (b,)
                stack += [(x, y) for x in left for y in right if x.first <= y.first]
                continue
            known, rows = self._table(a)
            shared = rows @ (rows if a is b else self._rows(b, known)[1]).T
            union = self.sizes[a.first:a.last, None] + self.sizes[None, b.first:b.last] - shared
            for i, j in zip(*np.nonzero(100 * shared >= PERCENT * union), strict=True):
                x, y = group[a.first + i], group[b.first + j]
                if x != y:
                    out.append((a.first + int(i), b.first + int(j)))
                    group[group == max(x, y)] = min(x, y)
        return out


def rare_keys(batches):
    """The rarest hashes of each document, of which linked documents share one; hashes of one document come first and are left out."""
    for batch in batches:
        docs, keys = [], []
        for doc, size, hashes, spread in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "size", "hashes", "spread")), strict=True):
            own = np.frombuffer(hashes, np.uint64)
            wanted = size - -(-PERCENT * size // 100) + 1 - (size - len(own))
            if wanted > 0:
                order = np.lexsort((own, np.frombuffer(spread, np.uint16)))
                keys.append(own[order[:wanted]].view(np.int64))
                docs.append(np.full(len(keys[-1]), doc))
        if docs:
            yield pa.RecordBatch.from_pydict({"doc_id": np.concatenate(docs), "key": np.concatenate(keys)})


def family_links(table: pa.Table) -> pa.Table:
    """Links within one group of families."""
    table = table.sort_by([("family", "ascending"), ("size", "ascending"), ("doc_id", "ascending")])
    ids = table.column("doc_id").to_numpy()
    sets = [np.frombuffer(h, np.uint64) for h in table.column("hashes").to_pylist()]
    found = SignatureTree(table.column("size").to_numpy(), sets).links()
    return pa.table({"a": pa.array([int(ids[a]) for a, _ in found], pa.int64()), "b": pa.array([int(ids[b]) for _, b in found], pa.int64())})


def compared_in(keys: DataFrame, family: DataFrame, size: int) -> DataFrame:
    """(doc_id, family, task): the tasks in which each document is compared.

    A family of over ``size`` documents is cut into blocks.  A document goes to the
    task of its own block and another one only if both hold one of its keys, so
    a long chain of documents with little in common costs no more than its links.
    """
    blocks = family.groupBy("component").agg(F.ceil(F.count("*") / size).cast("int").alias("blocks"))
    groups = max(1, -(-family.count() // size))
    placed = family.join(blocks, "component").select(F.col("node").alias("doc_id"), F.col("component").alias("family"), "blocks")
    small = placed.where("blocks = 1").select("doc_id", "family", F.pmod(F.xxhash64("family"), F.lit(groups)).alias("task"))
    held = keys.join(placed.where("blocks > 1"), "doc_id") \
        .select("doc_id", "key", "family", F.pmod(F.xxhash64("doc_id"), "blocks").alias("own"))
    reached = held.select("key", "own").distinct()
    both = reached.join(reached.withColumnRenamed("own", "other"), "key")
    large = held.join(both, ["key", "own"]).select(
        "doc_id", "family", F.xxhash64("family", F.least("own", "other"), F.greatest("own", "other")).alias("task"))
    return small.unionByName(large.distinct())


def with_components(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """``sets`` with the component of each one's text from ``groups``, which has ``n`` documents a text.

    At most 1,000 texts can have more than a thousandth of all documents each.
    These go to every task, so that their copies stay where they are.
    """
    same = ["size", "set_hash"]
    common = F.broadcast(groups.where(F.col("n") > sets.count() / COMMON_TEXTS).select(*same, "component_id"))
    sets = sets.select("doc_id", *same)
    settled = sets.join(common, same)
    return settled.unionByName(sets.join(common, same, "left_anti").join(groups.drop("n"), same, "left"))


def jaccard_components(docs: DataFrame, family_block: int = FAMILY_BLOCK) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs`` (doc_id, text) that has an id.

    A document's set has its distinct five-word shingles, or its whole sequence
    if it is shorter; one without words is linked with nothing.  The component
    is the smallest doc_id that links lead to; texts under one id can be linked
    through it.  Equal sets are compared once.
    ``family_block`` bounds the documents that a task takes from one side of a
    comparison; it doesn't change the result.
    """
    sets = stored(shared_hashes(docs, text_shingles), "shingles")
    first = sets.where("size > 0").groupBy("size", "set_hash").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
    # A link needs 80 % of a set in common, so fewer shared hashes rule a document out.
    some = sets.where(f"size > 0 and 100 * octet_length(hashes) / 8 >= {PERCENT} * size") \
        .join(first.drop("n"), ["doc_id", "size", "set_hash"])
    keys = stored(some.select("doc_id", "size", "hashes", "spread").mapInArrow(rare_keys, "doc_id long, key long"), "keys")
    centre = keys.groupBy("key").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last")
    family = components(keys.join(centre, "key").select(F.col("doc_id").alias("a"), "b"))
    links = some.select("doc_id", "size", "hashes").join(compared_in(keys, family, family_block), "doc_id") \
        .groupBy("task").applyInArrow(family_links, "a long, b long")
    linked = components(links).withColumnRenamed("node", "doc_id")
    groups = first.join(linked, "doc_id", "left").select("size", "set_hash", "n", F.coalesce("component", "doc_id").alias("component_id"))
    return with_components(sets, stored(groups, "groups")).select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
