"""Removal of passages that an earlier document has too.

Every string of 50 bytes that also starts in a document with a smaller doc_id
goes.  Of the 24-byte strings inside such a window the one with the smallest
hash is its anchor.  Equal windows have equal anchors, so only stretches of text
whose anchor occurs in another document are gathered, by anchor.  There a suffix
array of their windows brings equal ones together: multikey quicksort orders it
to a shallow depth, and blind tries order the groups that agree so far.  Of equal
stretches in a block of documents only the first document's are sent there, so the
middle of a passage that a third of all documents share costs a few bytes a block.
At its ends the windows reach into each document's own text, and the stretches of
one anchor all differ.  An anchor with very many of them is given up: each of its
windows is gathered by its own hash instead, so no task gets them all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from quarry.llm.arrowtext import mix, ragged_take, runs, span_hashes, text_bytes, text_slices
from quarry.llm.shared_hashes import joined, shared_hashes
from quarry.llm.storage import stored

LENGTH = 50
ANCHOR = 24
SHALLOW = 24
SLICE_BYTES = 1 << 20
# An anchor with this many different stretches is common; a slice of the texts reports those it has several of.
COMMON = 20_000
SEVERAL = 4
_BASE = 0x9E3779B97F4A7C15
STRETCHES = "part int, block long, doc binary, own binary, start binary, length binary, anchor binary, text binary, size int"
ADDED = ("n_bytes", "n_removed", "n_spans", "kept")
SPANS = {"doc": np.int64, "own": np.int32, "start": np.int32, "length": np.int32}
REMOVED = "block long, doc binary, own binary, start binary, length binary"


def anchored_stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of consecutive windows with the same anchor: document, anchor's hash, first byte in all data, and length in bytes."""
    windows = len(data) - LENGTH + 1
    if windows <= 0:
        return (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    # Hashes of 2, 4, 8 and 16 bytes from those of half the length; 24 are 16 and 8.
    gram = data.astype(np.uint64) + np.uint64(1)
    for size in (1, 2, 4, 8):
        half, gram = gram, gram[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + gram[size:]
    least = mix(gram[:-8] * np.uint64(pow(_BASE, 8, 1 << 64)) + half[16:])
    del half, gram
    width, size = LENGTH - ANCHOR + 1, 1
    while 2 * size <= width:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    least = np.minimum(least[:windows], least[width - size:])
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:windows]
    whole = np.arange(windows) + LENGTH <= offsets[1:][doc]
    new = (least[1:] != least[:-1]) | ~whole[:-1] | ~whole[1:]
    first, last = np.flatnonzero(whole & np.append(True, new)), np.flatnonzero(whole & np.append(new, True))
    # The least of many hashes is small; mixed again, they spread evenly over the tasks.
    return doc[first], mix(least[first]), first, last - first + LENGTH


def text_anchors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Document number and hash of every anchor."""
    return anchored_stretches(*text_bytes(texts))[:2]


def common_anchors(docs: DataFrame) -> np.ndarray:
    """The anchors, in order, under which about ``COMMON`` or more different stretches would meet."""
    def count(batches):
        for batch in text_slices(batches):
            found = []
            for part in text_slices(iter([batch]), limit=SLICE_BYTES):
                data, offsets = text_bytes(part.column("text"))
                _, anchor, start, length = anchored_stretches(data, offsets)
                _, first = np.unique(span_hashes(data, start, start + length), return_index=True)
                found.append(anchor[first])
            anchor, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchor[n >= SEVERAL].view(np.int64)), pa.array(n[n >= SEVERAL])], names=["anchor", "n"])

    counts = docs.where("doc_id is not null").select("text").mapInArrow(count, "anchor long, n long")
    found = counts.groupBy("anchor").agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON).select("anchor").collect()
    return np.sort(np.array([r["anchor"] for r in found], np.int64).view(np.uint64))


def single_windows(data: np.ndarray, row: np.ndarray, anchor: np.ndarray, start: np.ndarray, length: np.ndarray,
                   common: np.ndarray) -> tuple[np.ndarray, ...]:
    """The same stretches, but those with a ``common`` anchor cut into their windows, each with its own hash as anchor."""
    cut = np.isin(anchor, common)
    if not cut.any():
        return row, anchor, start, length
    count = length[cut] - LENGTH + 1
    at = np.repeat(start[cut] - np.cumsum(count) + count, count) + np.arange(count.sum())
    return (np.concatenate((row[~cut], np.repeat(row[cut], count))), np.concatenate((anchor[~cut], span_hashes(data, at, at + LENGTH))),
            np.concatenate((start[~cut], at)), np.concatenate((length[~cut], np.full(len(at), LENGTH))))


def blind_trie(strings: list[bytes]) -> list[list[int]]:
    """Order equally long strings: the places of equal ones together, in ascending order.

    Inner nodes only know the position at which their strings differ.  A new
    string follows them to some leaf without looking at what lies between; one
    comparison there shows where it really branches off.
    """
    size = 8 * len(strings[0])
    values = [int.from_bytes(s) for s in strings]
    root: tuple | list = [0]
    for i in range(1, len(strings)):
        node, own = root, strings[i]
        while type(node) is tuple:
            at, children = node
            node = children.get(own[at]) or next(iter(children.values()))
        if not (differ := values[node[0]] ^ values[i]):
            node.append(i)
            continue
        split, other = (size - differ.bit_length()) >> 3, strings[node[0]]
        node, parent, edge = root, None, 0
        while type(node) is tuple and node[0] < split:
            parent, edge = node, own[node[0]]
            node = node[1][edge]
        if type(node) is tuple and node[0] == split:
            node[1][own[split]] = [i]
            continue
        branch = (split, {other[split]: node, own[split]: [i]})
        if parent:
            parent[1][edge] = branch
        else:
            root = branch
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        if type(node) is tuple:
            stack += [child for _, child in sorted(node[1].items(), reverse=True)]
        else:
            out.append(node)
    return out


def equal_windows(data: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes at ``start`` ordered by their first 50 bytes, and the rank of each, equal for equal windows."""
    letters = np.ndarray((len(data) - 7,), ">u8", np.ascontiguousarray(data), 0, (1,))
    order, group = np.arange(len(start)), np.zeros(len(start), np.int64)
    open_ = np.arange(len(start))
    # Multikey quicksort with eight bytes as one character, all groups side by side.
    for depth in range(0, SHALLOW, 8):
        if not len(open_):
            break
        key = letters[start[order[open_]] + depth].astype(np.uint64)
        by = np.lexsort((key, group[open_]))
        order[open_], key = order[open_][by], key[by]
        head = np.append(True, (key[1:] != key[:-1]) | (group[open_][1:] != group[open_][:-1]))
        group[open_] = open_[np.maximum.accumulate(np.where(head, np.arange(len(head)), 0))]
        alone = head & np.append(head[1:], True)
        open_ = open_[~alone]
    heads = np.flatnonzero(np.append(True, group[open_][1:] != group[open_][:-1])) if len(open_) else open_
    view = memoryview(np.ascontiguousarray(data)).cast("B")
    at = start[order[open_]].tolist()
    for a, b in zip(heads.tolist(), np.append(heads[1:], len(open_)).tolist() if len(heads) else [], strict=True):
        classes = blind_trie([bytes(view[s + SHALLOW:s + LENGTH]) for s in at[a:b]])
        place, held = open_[a], order[open_[a:b]]
        for same in classes:
            order[place:place + len(same)] = held[same]
            group[place:place + len(same)] = place
            place += len(same)
    rank = np.empty_like(group)
    rank[order] = group
    return order, rank


def least_by(key: np.ndarray, value: np.ndarray) -> np.ndarray:
    """For each element the smallest value among those with its key."""
    order = np.lexsort((value, key))
    head = np.append(True, key[order][1:] != key[order][:-1])
    out = np.empty_like(value)
    out[order] = value[order][np.maximum.accumulate(np.where(head, np.arange(len(head)), 0))]
    return out


def repeated_parts(data: np.ndarray, at: np.ndarray, doc: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretch, start in it and length of every part that is made of windows which an earlier document has.

    Stretch i is ``data[at[i]:at[i + 1]]`` from document ``doc[i]``.
    """
    content = span_hashes(data, at[:-1], at[1:])
    first = least_by(content, doc)
    whole = np.flatnonzero(first < doc)
    # Equal stretches need no sorting; of the others, one of each kind stands for all.
    kept = np.flatnonzero(first == doc)
    kinds = np.unique(np.stack((anchor[kept], content[kept])), axis=1)[0]
    several, count = np.unique(kinds, return_counts=True)
    several = several[count > 1]
    kept = kept[np.isin(anchor[kept], several)]
    count = at[kept + 1] - at[kept] - LENGTH + 1
    owner = np.repeat(kept, count)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    if not len(owner):
        return whole, np.zeros(len(whole), np.int64), (at[1:] - at[:-1])[whole]
    _, rank = equal_windows(data, at[owner] + inside)
    gone = least_by(rank, doc[owner]) < doc[owner]
    near = owner[1:] == owner[:-1]
    head = np.flatnonzero(gone & ~np.append(False, gone[:-1] & near))
    tail = np.flatnonzero(gone & ~np.append(gone[1:] & near, False))
    return (np.concatenate((whole, owner[head])), np.concatenate((np.zeros(len(whole), np.int64), inside[head])),
            np.concatenate(((at[1:] - at[:-1])[whole], tail - head + LENGTH)))


def portions(group: np.ndarray, size: np.ndarray, limit: int) -> np.ndarray:
    """Where to cut sorted elements into portions of about ``limit`` that leave every group whole."""
    head = np.flatnonzero(np.append(True, group[1:] != group[:-1])[:len(group)])
    portion = (np.cumsum(size) - size)[head] // limit
    return np.append(head[np.append(True, portion[1:] != portion[:-1])[:len(head)]], len(group))


def united(doc: np.ndarray, own: np.ndarray, start: np.ndarray, length: np.ndarray) -> list[np.ndarray]:
    """The same spans in order of document and text, with those that touch or overlap made one."""
    if not len(doc):
        return [doc, own, start, length]
    order = np.lexsort((start, own, doc))
    doc, own, start, length = doc[order], own[order], start[order].astype(np.int64), length[order]
    text = np.cumsum(np.append(False, (doc[1:] != doc[:-1]) | (own[1:] != own[:-1]))) << 32
    reach = np.maximum.accumulate(text + start + length)
    head = np.flatnonzero(np.append(True, (text + start)[1:] > reach[:-1]))
    end = reach[np.append(head[1:], len(doc)) - 1] - text[head]
    return [doc[head], own[head], start[head].astype(np.int32), (end - start[head]).astype(np.int32)]


def covered(length: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of ``length`` bytes lie in one of the spans."""
    depth = np.bincount(start, minlength=length + 1) - np.bincount(end, minlength=length + 1)
    return np.cumsum(depth[:length]) > 0


def sent_stretches(texts: DataFrame, common: np.ndarray) -> DataFrame:
    """What each block of ``texts`` (doc_id, text, _own, _hashes) sends to be compared, dealt by anchor, and the spans it has settled itself."""
    parts = 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = (np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts))

    def gather(batches):
        for number, batch in enumerate(text_slices(batches, limit=SLICE_BYTES)):
            block = (TaskContext.get().partitionId() << 32) + number
            data, offsets = text_bytes(batch.column("text"))
            row, anchor, start, length = anchored_stretches(data, offsets)
            shared, holder = joined(pa.chunked_array([batch.column("_hashes")]), np.uint64)
            shared = np.sort((shared << np.uint64(16)) | holder.astype(np.uint64))
            wanted = (anchor >> np.uint64(16) << np.uint64(16)) | row.astype(np.uint64)
            at = np.minimum(np.searchsorted(shared, wanted), max(0, len(shared) - 1))
            used = np.flatnonzero(shared[at] == wanted) if len(shared) else np.zeros(0, np.int64)
            if not len(used):
                continue
            row, anchor, start, length = single_windows(data, row[used], anchor[used], start[used], length[used], common)
            order = np.argsort(anchor)
            row, anchor, start, length = row[order], anchor[order], start[order], length[order]
            doc, own = pc.fill_null(batch.column("doc_id"), 0).to_numpy()[row], batch.column("_own").to_numpy()[row]
            spans = (doc, own, (start - offsets[row]).astype(np.int32), length.astype(np.int32))
            again = least_by(span_hashes(data, start, start + length), doc) < doc
            rows = [(block % parts, block, *[x.tobytes() for x in united(*[x[again] for x in spans])], None, None, None)]
            first = np.flatnonzero(~again)
            cuts = np.concatenate(([0], np.searchsorted(anchor[first], bounds), [len(first)]))
            for part, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)):
                if a < b:
                    some = first[a:b]
                    text = np.concatenate([data[s:s + n] for s, n in zip(start[some].tolist(), length[some].tolist(), strict=True)])
                    rows.append((part, block, *[x[some].tobytes() for x in spans], anchor[some].astype(np.uint32).tobytes(),
                                 pa.compress(text.tobytes(), "zstd", asbytes=True), len(text)))
            names = [c.split()[0] for c in STRETCHES.split(", ")]
            kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 6, pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    # A task that runs again gets its rows in another order; sorted, they are cut into the same blocks.
    return texts.sortWithinPartitions("doc_id", "_own", "text").mapInArrow(gather, STRETCHES)


def remove_repeats(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """``docs`` (doc_id, text and others) and the columns n_bytes, n_removed, n_spans and kept.

    ``kept`` has the remaining UTF-8 bytes joined together, which can cut a
    character in two; with ``whole_characters`` it lacks all bytes of such a
    character, though they don't count as removed.  A null text is an empty one.  Windows never cross
    documents and are judged on the texts as they came.  Rows with the same id
    are one document as far as earlier and later go; rows without an id are
    left whole and count for no other.  Columns of these names that ``docs`` has
    already are replaced.
    """
    def compare(table: pa.Table) -> pa.Table:
        """The parts of each block's stretches that an earlier document has; spans sent without text are passed on."""
        passed = table.filter(pc.is_null(table.column("text"))).select(["block", *SPANS])
        table = table.filter(pc.is_valid(table.column("text")))
        if not table.num_rows:
            return passed
        _, row = joined(table.column("doc"), np.int64)
        spans = {c: joined(table.column(c), kind)[0] for c, kind in SPANS.items()}
        anchor, _ = joined(table.column("anchor"), np.uint32)
        text = b"".join(pa.decompress(t, n, "zstd", asbytes=True) for t, n in zip(*(table.column(c).to_pylist() for c in ("text", "size")), strict=True))
        text, at = np.frombuffer(text, np.uint8), np.concatenate(([0], np.cumsum(spans["length"], dtype=np.int64)))
        order, found = np.argsort(anchor, kind="stable"), []
        cuts = portions(anchor[order], spans["length"][order].astype(np.int64), SLICE_BYTES)
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            some = order[a:b]
            data, length = ragged_take(text, at, some)
            which, inside, size = repeated_parts(data, np.concatenate(([0], np.cumsum(length))), spans["doc"][some], anchor[some])
            found.append((some[which], inside, size))
        which, inside, size = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(row[which], kind="stable")
        which, inside, size = which[order], inside[order], size[order]
        cuts = np.searchsorted(row[which], np.arange(1, table.num_rows))
        removed = (spans["doc"][which], spans["own"][which], (spans["start"][which] + inside).astype(np.int32), size.astype(np.int32))
        split = [pa.array([x.tobytes() for x in np.split(v, cuts)], pa.binary()) for v in removed]
        return pa.concat_tables([passed, pa.table([table.column("block"), *split], schema=passed.schema)])

    def merge(table: pa.Table) -> pa.Table:
        """The removed spans of each document of a block."""
        doc, own, start, length = united(*(joined(table.column(c), kind)[0] for c, kind in SPANS.items()))
        ids, first = np.unique(doc, return_index=True)
        spans = np.split(np.stack((own, start, length), axis=1), first[1:])
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "_spans": pa.array([x.tobytes() for x in spans][:len(ids)], pa.binary())})

    def cut(batches):
        for batch in text_slices(batches, limit=SLICE_BYTES):
            data, offsets = text_bytes(batch.column("text"))
            spans, row = joined(pa.chunked_array([batch.column("_spans")]), np.int32)
            spans, row = spans.reshape(-1, 3), row[::3]
            # Rows with the same id but another text have spans of their own.
            own = spans[:, 0] == batch.column("_own").to_numpy()[row]
            start = spans[own, 1] + offsets[row[own]]
            gone = covered(len(data), start, start + spans[own, 2])
            before = np.append(False, gone[:-1])
            before[offsets[:-1][offsets[:-1] < len(data)]] = False
            total, spans = (np.concatenate(([0], np.cumsum(x)))[offsets] for x in (gone, gone & ~before))
            new = [pa.array(np.diff(x), pa.int64()) for x in (offsets, total, spans)]
            if whole_characters and gone.any():
                character = np.cumsum(data & 0xC0 != 0x80) - 1
                gone = (np.bincount(character, gone) > 0)[character]
                total = np.concatenate(([0], np.cumsum(gone)))[offsets]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *new, runs(data[~gone], offsets - total).cast(pa.binary())],
                                             names=[*batch.schema.names[:-2], *ADDED])

    def by_document(df: DataFrame, column: str) -> DataFrame:
        """One row per doc_id, with the packed values of all its rows."""
        return df.groupBy("doc_id").agg(F.unhex(F.array_join(F.collect_list(F.hex(column)), "")).alias(column))

    # Both joins below read the same exchange of the texts.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.drop(*ADDED, "_hashes", "_spans", "_own").withColumn("_own", F.hash("text")).repartition(parts, "doc_id")
    shared = stored(shared_hashes(docs, text_anchors).where("octet_length(hashes) > 0").select("doc_id", F.col("hashes").alias("_hashes")), "anchors")
    anchored = texts.join(by_document(shared, "_hashes").hint("shuffle_hash"), "doc_id", "left")
    removed = sent_stretches(anchored, common_anchors(docs)) \
        .groupBy("part").applyInArrow(compare, REMOVED).groupBy("block").applyInArrow(merge, "doc_id long, _spans binary")
    joined_texts = texts.join(by_document(removed, "_spans").hint("shuffle_hash"), "doc_id", "left")
    added = [StructField(c, BinaryType() if c == "kept" else LongType()) for c in ADDED]
    return joined_texts.mapInArrow(cut, StructType([*joined_texts.schema.fields[:-2], *added]))
