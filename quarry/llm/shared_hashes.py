"""Which hashes of a document also occur in other documents.

A corpus has nearly as many distinct shingles as words, so one row for each
would be far larger than the text.  Documents travel in blocks instead: a block
sends its hashes, sorted and packed, to the task of their range, and gets back
those that another block has too.  A hash that several documents of a block
share is sent once, so even one that every document holds costs no more than a
few bytes a block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from quarry.llm.arrowtext import mix, piecewise, sorted_unique, text_slices

BLOCK_BYTES = 4 << 20
SEVERAL = np.uint64(0xFFFF)
LOW = np.uint64(16)
PACKED = "part int, block long, sent binary, spread binary, kept binary, docs binary, sizes binary, sets binary"
NAMES = [c.split()[0] for c in PACKED.split(", ")]


def packed(**columns) -> pa.RecordBatch:
    """Rows of the exchange; columns not given are null."""
    n = len(next(iter(columns.values())))
    kinds = {"part": pa.int32(), "block": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array(columns.get(c, [None] * n), kinds.get(c, pa.binary())) for c in NAMES], names=NAMES)


def joined(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All packed values of a column in one array, and the row each came from."""
    parts = [np.frombuffer(x, kind) if x is not None else np.zeros(0, kind) for x in column.to_pylist()]
    return np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])


def shared_hashes(docs: DataFrame, find: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """(doc_id, size, set_hash, hashes, spread) of every row of ``docs`` (doc_id, text) that has an id.

    ``find`` gives the text number and 64-bit hash of whatever is compared, of
    which the first 48 bits count.  ``size`` is a document's number of distinct
    hashes and ``set_hash`` stands for all of them.  ``hashes`` has, as packed
    64-bit integers, those that some other document holds as well, ``spread`` in
    how many blocks each occurs, as packed 16-bit integers.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = (np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts))

    def send(batches):
        for number, batch in enumerate(text_slices(batches, limit=BLOCK_BYTES)):
            block = (TaskContext.get().partitionId() << 32) + number
            doc, hashed = piecewise(find, batch.column("text"))
            both = sorted_unique((hashed >> LOW << LOW) | doc.astype(np.uint64))
            same = both[1:] >> LOW == both[:-1] >> LOW
            after, before = np.append(same, False)[:len(both)], np.insert(same, 0, False)[:len(both)]
            out = np.where(after, both | SEVERAL, both)[~before]
            cuts = np.searchsorted(out, bounds)
            pieces = [p.tobytes() for p in np.split(out, cuts)]
            full = [i for i, p in enumerate(pieces) if p]
            if full:
                yield packed(part=full, block=[block] * len(full), sent=[pieces[i] for i in full])
            owner = (both & SEVERAL).astype(np.uint16)
            total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(both[np.argsort(owner, kind="stable")] >> LOW))))
            sizes = np.bincount(owner, minlength=batch.num_rows)
            ends = np.cumsum(sizes)
            yield packed(part=[hash(block) % parts], block=[block], kept=[both[after | before].tobytes()],
                         docs=[batch.column("doc_id").to_numpy().tobytes()], sizes=[sizes.astype(np.int32).tobytes()],
                         sets=[(total[ends] - total[ends - sizes]).tobytes()])

    def compare(table: pa.Table) -> pa.Table:
        """Return to each block those of its hashes that other blocks have sent too."""
        blocks = table.column("block").to_numpy()
        sent, row = joined(table.column("sent"), np.uint64)
        order = np.argsort(sent >> LOW, kind="stable")
        key = sent[order] >> LOW
        head = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
        count = np.diff(np.append(head, len(key)))
        spread = np.zeros(len(sent), np.uint16)
        spread[order] = np.minimum(np.repeat(count, count), 65_535)
        found = np.flatnonzero(spread > 1)
        cuts = np.searchsorted(row[found], np.arange(1, table.num_rows))
        back = [(b, s, w) for b, s, w in zip(blocks.tolist(), np.split(sent[found], cuts), np.split(spread[found], cuts), strict=True) if len(s)]
        passed = table.filter(pa.compute.is_valid(table.column("docs")))
        rows = passed.to_batches()
        if back:
            rows.append(packed(part=[0] * len(back), block=[b for b, _, _ in back], sent=[s.tobytes() for _, s, _ in back],
                               spread=[w.tobytes() for _, _, w in back]))
        return pa.Table.from_batches(rows, table.schema)

    def collect(table: pa.Table) -> pa.Table:
        """Give each document of a block its shared hashes."""
        sent, _ = joined(table.column("sent"), np.uint64)
        spread, _ = joined(table.column("spread"), np.uint16)
        kept, _ = joined(table.column("kept"), np.uint64)
        order = np.argsort(sent)
        sent, spread = sent[order], spread[order]
        own = np.ones(len(kept), np.uint16)
        if len(sent):
            at = np.minimum(np.searchsorted(sent, kept | SEVERAL), len(sent) - 1)
            own = np.where(sent[at] == kept | SEVERAL, spread[at], own)
        single = sent & SEVERAL != SEVERAL
        both, spread = np.concatenate((sent[single], kept)), np.concatenate((spread[single], own))
        doc = (both & SEVERAL).astype(np.uint16)
        order = np.lexsort((both, doc))
        ids, _ = joined(table.column("docs"), np.int64)
        sizes, _ = joined(table.column("sizes"), np.int32)
        sets, _ = joined(table.column("sets"), np.int64)
        cuts = np.searchsorted(doc[order], np.arange(1, len(ids)))
        return pa.table({"doc_id": ids, "size": sizes.astype(np.int64), "set_hash": sets,
                         "hashes": pa.array([x.tobytes() for x in np.split(both[order] >> LOW, cuts)], pa.binary()),
                         "spread": pa.array([x.tobytes() for x in np.split(spread[order], cuts)], pa.binary())})

    blocks = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(send, PACKED)
    return blocks.groupBy("part").applyInArrow(compare, PACKED) \
        .groupBy("block").applyInArrow(collect, "doc_id long, size long, set_hash long, hashes binary, spread binary")
