"""Array helpers for texts that arrive in Arrow batches.

Texts are handled as one array of UTF-8 bytes with document offsets, so words,
word hashes and shingles of thousands of documents come from a few numpy calls
instead of a Python loop.  A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
SHINGLE_WORDS = 5
REMEMBERED_BYTES = 64 << 20
# Bytes that Python needs for a remembered run besides its text and result.
RUN_OVERHEAD = 170

# Bytes that end a word: white space, and white space with ASCII punctuation.
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
NON_WORDS = SPACES.copy()
NON_WORDS[[b for b in range(128) if not chr(b).isalnum()]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text and under 65,535 rows.

    A text longer than the limit gets a batch of its own.
    """
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(size, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = total[start - 1] if start else 0
            stop = int(np.searchsorted(total, done + limit, side="right"))
            stop = min(max(stop, start + 1), start + 65_000)
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array, and each text's offset in it."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def piecewise(find: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], texts: pa.Array,
              limit: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """``find(texts)``, a text number and a value each, worked out for about ``limit`` bytes at a time to save memory."""
    docs, values, done = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    for part in text_slices(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]), limit=limit):
        doc, value = find(part.column("text"))
        docs.append(doc + done)
        values.append(value)
        done += part.num_rows
    return np.concatenate(docs), np.concatenate(values)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Distinct values in order; for large arrays much faster than ``np.unique``, which hashes them."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


def cut_places(changes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where to cut bytes: at both ends, at document offsets, and after byte i if ``changes[i]``."""
    cut = np.append(np.append(False, changes), False)
    cut[offsets] = True
    return np.flatnonzero(cut)


def runs(data: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The byte array cut at ``cuts`` (which start with 0 and end with its length), as binary values."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1,
                                            [None, pa.py_buffer(np.ascontiguousarray(cuts, np.int64)),
                                             pa.py_buffer(np.ascontiguousarray(data))])


class RunMemory:
    """What a Python worker has worked out for runs of text, in about ``limit`` bytes.

    New and reused runs go into the recent half; when it is full it becomes the
    older one, whose runs are forgotten unless they come up again.
    """

    def __init__(self, limit: int = REMEMBERED_BYTES):
        self.limit = limit
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.held = 0

    def recall(self, runs: pa.Array, learn: Callable[[list[bytes]], list[bytes]]) -> list[bytes]:
        """The result for each distinct run, with ``learn`` called for unknown ones only."""
        distinct = runs.to_pylist()
        moved = {r: self.older.get(r) for r in distinct if r not in self.recent}
        unknown = [r for r, found in moved.items() if found is None]
        moved.update(zip(unknown, learn(unknown) if unknown else [], strict=True))
        self.recent.update(moved)
        found = [self.recent[r] for r in distinct]
        self.held += sum(map(len, moved)) + sum(map(len, moved.values())) + RUN_OVERHEAD * len(moved)
        if self.held > self.limit // 2:
            self.older, self.recent, self.held = self.recent, {}, 0
        return found


@lru_cache(maxsize=2)
def run_memory(owner: str) -> RunMemory:
    """The memory of a Python worker for ``owner``; it outlives the task."""
    return RunMemory()


def words(data: np.ndarray, offsets: np.ndarray,
          ends_word: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each document."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = ~ends_word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = offsets[1:] > offsets[:-1]
    heads, tails = offsets[:-1][full], offsets[1:][full] - 1
    first[heads], last[tails] = inside[heads], inside[tails]
    start = np.flatnonzero(first)
    return start, np.flatnonzero(last) + 1, np.searchsorted(start, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``data[start:end]`` for every span, whatever its position."""
    n = len(data)
    if len(_powers[0]) <= n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(n + 1, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[0][:n], out=total[1:])
    return mix((total[end] - total[start]) * _powers[1][start])


def joined_hashes(word: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive words, from the words' hashes."""
    n = len(word) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, length, np.uint64)
    for k in range(length):
        total *= np.uint64(_BASE)
        total += word[k:k + n]
    return mix(total)


def shingles(word: np.ndarray, first: np.ndarray, length: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Document number and hash of each shingle of ``length`` words, with repeats.

    A document with fewer words has its whole sequence as its one shingle; one
    without words has none.  ``first`` counts the words before each document.
    """
    count = np.diff(first)
    doc = np.repeat(np.arange(len(count)), np.maximum(count - length + 1, 0))
    at = np.arange(len(doc)) - np.repeat(np.cumsum(np.maximum(count - length + 1, 0)), np.maximum(count - length + 1, 0)) \
        + np.repeat(first[:-1] + np.maximum(count - length + 1, 0), np.maximum(count - length + 1, 0))
    docs, hashes = [doc], [joined_hashes(word, length)[at] if len(doc) else np.zeros(0, np.uint64)]
    for few in range(1, length):
        short = np.flatnonzero(count == few)
        if len(short):
            docs.append(short)
            hashes.append(joined_hashes(word, few)[first[:-1][short]])
    return np.concatenate(docs), np.concatenate(hashes)


def text_shingles(texts: pa.Array, ends_word: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Document number and hash of every word shingle of the texts, A-Z lower-cased."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    start, end, first = words(data, offsets, ends_word)
    return shingles(span_hashes(data, start, end), first)


def ragged_take(values: np.ndarray, offsets: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``values[offsets[i]:offsets[i + 1]]`` for every i of ``index``; also each one's length."""
    length = (offsets[1:] - offsets[:-1])[index]
    ends = np.cumsum(length)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(offsets[:-1][index] - ends + length, length)
    return values[at], length
