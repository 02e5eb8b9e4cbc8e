"""Token-id files: all documents' ids in one run, with Elias-Fano coded boundaries.

A file holds the ids of consecutive documents as 16- or 32-bit integers.  Where
each document ends, and which document it is, are two ascending sequences; both
are stored in Elias-Fano form (2 + log2(range / count) bits a document), with a
sampled select structure, so any document's ids are found without a table of
64-bit offsets.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.arrowtext import SPACES, RunMemory, cut_places, ragged_take, runs, text_bytes, text_slices

HEADER_BYTES = 128
SELECT_STEP = 256
TOKENS_PER_FILE = 16 << 20


class EliasFano:
    """An ascending sequence of non-negative integers in near-minimal space.

    The low bits of each value are stored as they are; the rest is a bit array
    in which the i-th one stands at (value >> low) + i.  ``samples`` has the
    position of every 256th one.
    """

    def __init__(self, count: int, low: int, lows: np.ndarray, highs: np.ndarray, samples: np.ndarray):
        self.count, self.low, self.lows, self.highs, self.samples = count, low, lows, highs, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n = len(values)
        low = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        bits = (values[:, None] >> np.arange(low, dtype=np.uint64)) & np.uint64(1)
        ones = (values >> np.uint64(low)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        return cls(n, low, np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"),
                   np.packbits(high, bitorder="little"), ones[::SELECT_STEP].astype(np.uint32))

    def _low(self, at: np.ndarray) -> np.ndarray:
        where = at[:, None] * self.low + np.arange(self.low)
        bits = (self.lows[where >> 3] >> (where & 7).astype(np.uint8)) & 1
        return (bits.astype(np.uint64) << np.arange(self.low, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)

    def select(self, i: int) -> int:
        """The i-th value, from the nearest sampled one on."""
        at = int(self.samples[i // SELECT_STEP])
        ones = np.flatnonzero(np.unpackbits(self.highs[at >> 3:(at >> 3) + SELECT_STEP], bitorder="little"))
        ones = ones[ones >= (at & 7)]
        left, k = i % SELECT_STEP, at >> 3
        while left >= len(ones):
            left, k = left - len(ones), k + SELECT_STEP
            ones = np.flatnonzero(np.unpackbits(self.highs[k:k + SELECT_STEP], bitorder="little"))
        return (((k << 3) + int(ones[left]) - i) << self.low) | int(self._low(np.array([i]))[0])

    def decode(self) -> np.ndarray:
        """All values."""
        at = np.arange(self.count)
        ones = np.flatnonzero(np.unpackbits(self.highs, bitorder="little"))[:self.count]
        return ((ones - at).astype(np.uint64) << np.uint64(self.low)) | self._low(at)

    def to_bytes(self) -> bytes:
        sizes = np.array([self.count, self.low, len(self.lows), len(self.highs), len(self.samples)], "<i8")
        return b"".join((sizes.tobytes(), self.lows.tobytes(), self.highs.tobytes(), self.samples.astype("<u4").tobytes()))

    @classmethod
    def from_bytes(cls, data: memoryview) -> tuple[EliasFano, memoryview]:
        """The sequence at the start of ``data``, and what follows it."""
        count, low, *sizes = np.frombuffer(data[:40], "<i8").tolist()
        lows, highs, data = data[40:40 + sizes[0]], data[40 + sizes[0]:40 + sizes[0] + sizes[1]], data[40 + sizes[0] + sizes[1]:]
        own = cls(count, low, np.frombuffer(lows, np.uint8), np.frombuffer(highs, np.uint8),
                  np.frombuffer(data[:4 * sizes[2]], "<u4"))
        return own, data[4 * sizes[2]:]


def pack(shard: int, number: int, doc_ids: list[int | None], lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """One file: a text header, the documents' ids and ends, and all token ids.

    Documents without an id come first and are only counted.
    """
    known = np.array([d for d in doc_ids if d is not None], object)
    least = int(known[0]) if len(known) else 0
    header = (f"token-ids 1 shard {shard} file {number} documents {len(doc_ids)} unnamed {len(doc_ids) - len(known)} "
              f"least {least} tokens {len(ids)} width {ids.dtype.itemsize} ")
    return b"".join((header.encode().ljust(HEADER_BYTES), EliasFano.encode((known - least).astype(np.uint64)).to_bytes(),
                     EliasFano.encode(np.cumsum(lengths)).to_bytes(), ids.astype(ids.dtype.newbyteorder("<")).tobytes()))


def unpack(data: bytes) -> tuple[dict, list[int | None], EliasFano, np.ndarray]:
    """Header, document ids, document ends and token ids of a file."""
    view = memoryview(data)
    parts = bytes(view[:HEADER_BYTES]).decode().split()[2:]
    header = {k: int(v) for k, v in zip(parts[::2], parts[1::2], strict=True)}
    names, view = EliasFano.from_bytes(view[HEADER_BYTES:])
    ends, view = EliasFano.from_bytes(view)
    ids = np.frombuffer(view[:header["tokens"] * header["width"]], f"<u{header['width']}")
    return header, [None] * header["unnamed"] + [int(v) + header["least"] for v in names.decode()], ends, ids


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file whose tokens never cross white space.

    Each distinct run between white space is encoded once and remembered; a
    text's ids are those of its runs, one after the other.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.known = RunMemory()
        # Words of Latin letters, and how the model's byte alphabet spells those beyond a to z.
        self.plain = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
        spelling = ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelled = {c: spelling.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100)}
        self.width = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.code = np.dtype(self.width).char
        self.marks = {m: np.array(self.tokenizer.encode(m, add_special_tokens=False).ids, self.width).tobytes()
                      for m in ("", ".", ",")}

    def _learn(self, new: list[bytes]) -> list[bytes]:
        """Plain words go straight to the model, everything else through the whole tokenizer."""
        model, out, rest = self.tokenizer.model, [b""] * len(new), []
        new = [r.decode("utf-8", "replace") for r in new]
        for i, run in enumerate(new):
            if found := self.plain.fullmatch(run):
                word = found[1].lower().translate(self.spelled)
                out[i] = array(self.code, [t.id for t in model.tokenize(word)]).tobytes() + self.marks[found[2]]
            else:
                rest.append(i)
        encoded = self.tokenizer.encode_batch_fast([new[i] for i in rest], add_special_tokens=False)
        for i, e in zip(rest, encoded, strict=True):
            out[i] = array(self.code, e.ids).tobytes()
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, and each text's number of ids."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, self.width), np.zeros(len(texts), np.int64)
        space = SPACES[data]
        cuts = cut_places(space[1:] != space[:-1], offsets)
        coded = runs(data, cuts).dictionary_encode()
        each = self.known.recall(coded.dictionary, self._learn)
        at = np.concatenate(([0], np.cumsum(np.fromiter(map(len, each), np.int64, len(each))))) // np.dtype(self.width).itemsize
        ids, length = ragged_take(np.frombuffer(b"".join(each), self.width), at, coded.indices.to_numpy())
        total = np.concatenate(([0], np.cumsum(length)))
        return ids, np.diff(total[np.searchsorted(cuts, offsets)])


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder for each file and Python worker."""
    return TextEncoder(path)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      tokens_per_file: int = TOKENS_PER_FILE) -> None:
    """Encode ``docs`` (doc_id, text) and write them to ``path`` in ascending doc_id order.

    ``end_id`` closes each document.  Null texts count as empty, documents
    without an id come first, and repeated ids stay separate documents.  Files
    hold about ``tokens_per_file`` ids; the texts are range-partitioned by id,
    so no task sees more than its share and each writes its own files.
    """
    def encode(batches):
        shard, number = TaskContext.get().partitionId(), 0
        names, lengths, ids, held = [], [], [], 0
        for batch in text_slices(batches):
            own, length = encoder(tokenizer).encode(batch.column("text"))
            ends = np.cumsum(length)
            names += batch.column("doc_id").to_pylist()
            ids.append(np.insert(own, ends, end_id))
            lengths.append(length + 1)
            held += len(ids[-1])
            if held >= tokens_per_file:
                yield pa.RecordBatch.from_pydict({"data": [pack(shard, number, names, np.concatenate(lengths), np.concatenate(ids))]})
                names, lengths, ids, held, number = [], [], [], 0, number + 1
        if names:
            yield pa.RecordBatch.from_pydict({"data": [pack(shard, number, names, np.concatenate(lengths), np.concatenate(ids))]})

    by_id = F.col("doc_id").asc_nulls_first()
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    files = docs.select("doc_id", "text").repartitionByRange(parts, by_id).sortWithinPartitions(by_id) \
        .mapInArrow(encode, "data binary")
    # The text writer puts a value's bytes as they are; each file is one value and a line end.
    files.select(F.col("data").cast("string").alias("value")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files in ``path``.

    ``start`` counts the ids of all documents before it, over all files;
    ``ids_crc32`` is the crc32 of its ids as little-endian 32-bit integers.
    """
    def read(batches):
        for batch in batches:
            for data in batch.column("content"):
                header, names, ends, ids = unpack(data.as_buffer())
                ends = ends.decode().astype(np.int64)
                starts = np.concatenate(([0], ends[:-1]))
                wide = ids.astype("<u4")
                yield pa.RecordBatch.from_pydict({
                    "shard": np.full(len(names), header["shard"]), "file": np.full(len(names), header["file"]),
                    "doc_id": pa.array(names, pa.int64()), "start": starts, "n_tokens": ends - starts,
                    "ids_crc32": np.array([zlib.crc32(wide[a:b]) for a, b in zip(starts, ends, strict=True)], np.int64)})

    files = spark.read.format("binaryFile").load(path)
    header = F.split(F.substring("content", 1, HEADER_BYTES).cast("string"), " ")
    sizes = files.select(header[3].cast("long").alias("shard"), header[5].cast("long").alias("file"),
                         header[13].cast("long").alias("tokens"))
    before = Window.orderBy("shard", "file").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("shard", "file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    docs = files.select("content").mapInArrow(
        read, "shard long, file long, doc_id long, start long, n_tokens long, ids_crc32 long")
    return docs.join(sizes, ["shard", "file"]).select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
