"""Documents that contain benchmark items.

An item is contained if at least 80 % of its word shingles occur in a document.
Items are short and documents long, so their MinHash values cannot be compared
as they are.  Instead items are partitioned by their number of shingles, within
a factor of two, and each partition has sketches of its own: an item with s
shingles of which at most m may be missing is represented by its m + 1 smallest
hashes, so a document that contains the item holds at least one.  A partition is
searched only with documents long enough for its smallest item, and those that
hold a hash of its sketches are verified against all shingles of its items.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrowtext import LOWER, NON_WORDS, SHINGLE_WORDS, joined_hashes, sorted_unique, span_hashes, text_bytes, text_slices, words

CONTAINED = 0.8
ITEMS_AT_ONCE = 20_000
BYTES_AT_ONCE = 16 << 20


@dataclass(frozen=True)
class ItemIndex:
    """Items of similar size whose shingles have ``length`` words: all (hash, item) pairs by hash, and the sketches' hashes.

    A document needs ``fewest`` shingles to contain the smallest of them.
    """

    length: int
    fewest: int
    hashes: np.ndarray
    items: np.ndarray
    sketch: np.ndarray
    sizes: np.ndarray


def index_items(texts: pa.Array, share: float = CONTAINED) -> list[ItemIndex]:
    """Index items by the length of their shingles (five words, or all words of a shorter item) and by how many they have."""
    data, offsets = text_bytes(texts)
    start, end, first = words(LOWER[data], offsets, NON_WORDS)
    word, count = span_hashes(LOWER[data], start, end), np.diff(first)
    out = []
    for length in range(1, SHINGLE_WORDS + 1):
        chosen = np.flatnonzero(count >= length if length == SHINGLE_WORDS else count == length)
        if not len(chosen):
            continue
        joined = joined_hashes(word, length)
        parts = {i: sorted_unique(joined[first[i]:first[i + 1] - length + 1]) for i in chosen.tolist()}
        partition = np.array([len(p).bit_length() for p in parts.values()])
        for number in np.unique(partition):
            out.append(size_partition(length, {i: parts[i] for i in chosen[partition == number].tolist()}, len(texts), share))
    return out


def least_shared(size: int, share: float) -> int:
    """How many of an item's ``size`` shingles a document that contains it holds at least."""
    return int(np.ceil(share * size - 1e-9))


def size_partition(length: int, parts: dict[int, np.ndarray], n_items: int, share: float) -> ItemIndex:
    """Index of the items in ``parts``, which has the sorted hashes of each."""
    sizes = np.zeros(n_items, np.int64)
    sizes[list(parts)] = [len(p) for p in parts.values()]
    sketch = [p[:len(p) - least_shared(len(p), share) + 1] for p in parts.values()]
    hashes, items = np.concatenate(list(parts.values())), np.repeat(list(parts), [len(p) for p in parts.values()])
    order = np.argsort(hashes, kind="stable")
    return ItemIndex(length, least_shared(min(map(len, parts.values())), share), hashes[order], items[order],
                     sorted_unique(np.concatenate(sketch)), sizes)


def is_in(values: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Which values are among the sorted ``members``; a table of 16 leading bits settles most."""
    table = np.zeros(1 << 16, bool)
    table[members >> np.uint64(48)] = True
    maybe = np.flatnonzero(table[values >> np.uint64(48)])
    at = np.minimum(np.searchsorted(members, values[maybe]), len(members) - 1)
    out = np.zeros(len(values), bool)
    out[maybe[members[at] == values[maybe]]] = True
    return out


def contained_items(texts: pa.Array, indexes: list[ItemIndex], share: float = CONTAINED) -> tuple[np.ndarray, ...]:
    """Text, item, shared shingles and item size of every contained item."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    start, end, first = words(data, offsets, NON_WORDS)
    word = span_hashes(data, start, end)
    count = np.diff(first)
    found, length = [], 0
    for index in indexes:
        if index.length != length:
            length = index.length
            joined = joined_hashes(word, length)
            doc = np.repeat(np.arange(len(texts)), count)[:len(joined)]
            whole = np.repeat(first[1:], count)[:len(joined)] >= np.arange(len(joined)) + length
        candidate = np.zeros(len(texts), bool)
        candidate[doc[whole & is_in(joined, index.sketch)]] = True
        candidate &= count - length + 1 >= index.fewest
        if not candidate.any():
            continue
        chosen = np.flatnonzero(whole & candidate[doc])
        chosen = chosen[is_in(joined[chosen], index.hashes)]
        pairs = np.unique(np.stack((doc[chosen].astype(np.uint64), joined[chosen])), axis=1)
        low, high = (np.searchsorted(index.hashes, pairs[1], side) for side in ("left", "right"))
        times = high - low
        item = index.items[np.arange(times.sum()) + np.repeat(low - np.cumsum(times) + times, times)]
        both, shared = np.unique(np.repeat(pairs[0].astype(np.int64), times) * len(index.sizes) + item, return_counts=True)
        text, item = both // len(index.sizes), both % len(index.sizes)
        enough = shared >= share * index.sizes[item] - 1e-9
        found.append((text[enough], item[enough], shared[enough], index.sizes[item][enough]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 4


def item_blocks(items: DataFrame, size: int = ITEMS_AT_ONCE, n_bytes: int = BYTES_AT_ONCE) -> Iterator[pa.Table]:
    """``items`` (item_id, text) in blocks of about ``size`` rows or ``n_bytes`` of text at most, each small enough for every task."""
    rows, held = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, -(-rows // size), -(-held // n_bytes))
    for i in range(blocks):
        part = items.select("item_id", "text").where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i)
        yield part.orderBy("item_id", "text").toArrow().combine_chunks()


def find_contained(docs: DataFrame, items: DataFrame, share: float = CONTAINED) -> DataFrame:
    """(doc_id, item_id, n_shared, n_shingles) for every item contained in a document.

    Words are runs of letters and digits, A-Z lower-cased.  Items and documents
    without words match nothing; an item under five words must occur as a whole;
    an item listed twice is reported twice.  The documents are read once for
    each block of 20,000 items or 16 MB.
    """
    def search(indexes: list[ItemIndex], ids: list):
        def run(batches):
            for batch in text_slices(batches):
                doc, item, shared, size = contained_items(batch.column("text"), indexes, share)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").take(pa.array(doc)), "item_id": pa.array([ids[i] for i in item], pa.int64()),
                    "n_shared": shared, "n_shingles": size})
        return run

    out = None
    for block in item_blocks(items):
        text = block.column("text").combine_chunks() if block.num_rows else pa.array([], pa.string())
        found = docs.select("doc_id", "text").mapInArrow(search(index_items(text, share), block.column("item_id").to_pylist()),
                                                         "doc_id long, item_id long, n_shared long, n_shingles long")
        out = found if out is None else out.unionByName(found)
    return out
