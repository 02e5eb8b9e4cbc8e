"""Encoded pictures to visual-word histograms.

Decoding, describing and counting
words happen in one Arrow step, so neither pixels nor descriptors are ever
shuffled.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.operators.media import describe

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
PATCH = 16
#: Bytes a pixel has in each colour type: grey, RGB, grey with alpha, RGB with alpha.
CHANNELS = {0: 1, 2: 3, 4: 2, 6: 4}
#: Weights of red, green and blue in grey.
LUMA = np.array([0.299, 0.587, 0.114])


def png_chunks(data: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Type and content of every chunk up to the end mark; a damaged or missing one is an error."""
    if not data.startswith(PNG_SIGNATURE):
        raise ValueError("not a PNG file")
    at = len(PNG_SIGNATURE)
    while True:
        if at + 12 > len(data):
            raise ValueError("the file is cut off")
        size, kind = struct.unpack_from(">I4s", data, at)
        content = data[at + 8:at + 8 + size]
        if data[at + 8 + size:at + 12 + size] != struct.pack(">I", zlib.crc32(kind + content)):
            raise ValueError("a part of the file is damaged")
        yield kind, content
        if kind == b"IEND":
            return
        at += 12 + size


def unfiltered(rows: np.ndarray, height: int, width: int, channels: int) -> np.ndarray:
    """Pixels from filtered rows, whose first byte names the row's filter.

    A pixel is predicted from its left, upper and upper left neighbours, so all
    pixels on a diagonal can be worked out at once.
    """
    kind, coded = rows[:, 0], rows[:, 1:].reshape(height, width, channels)
    if kind.max() > 4:
        raise ValueError("unknown row filter")
    if not kind.any():
        return coded
    out = np.zeros((height + 1, width + 1, channels), np.int32)
    for diagonal in range(height + width - 1):
        y = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        x = diagonal - y
        left, up, corner = out[y + 1, x], out[y, x + 1], out[y, x]
        estimate = left + up - corner
        off = np.abs(np.stack((left, up, corner)) - estimate)
        nearest = np.where((off[0] <= off[1]) & (off[0] <= off[2]), left, np.where(off[1] <= off[2], up, corner))
        guess = np.choose(kind[y][:, None], (0 * left, left, up, (left + up) // 2, nearest))
        out[y + 1, x + 1] = (coded[y, x] + guess) & 255
    return out[1:, 1:]


def grey_pixels(data: bytes) -> np.ndarray:
    """The grey values (0 to 255) of a PNG file with 8 bits a channel; transparency is ignored."""
    chunks: dict[bytes, bytes] = {}
    for kind, content in png_chunks(data):
        chunks[kind] = chunks.get(kind, b"") + content
    width, height, depth, colour, _, _, interlaced = struct.unpack(">IIBBBBB", chunks[b"IHDR"])
    if depth != 8 or colour not in CHANNELS or interlaced or not width * height:
        raise ValueError("unsupported kind of PNG")
    channels = CHANNELS[colour]
    raw = np.frombuffer(zlib.decompress(chunks.get(b"IDAT", b"")), np.uint8)
    if len(raw) != height * (1 + width * channels):
        raise ValueError("pixels are missing")
    pixels = unfiltered(raw.reshape(height, -1), height, width, channels).astype(np.float64)
    return pixels[..., :3] @ LUMA if channels > 2 else pixels[..., 0]


def descriptors(data: bytes) -> np.ndarray:
    """Descriptors of a whole picture; plain parts have none, unless all of it is plain."""
    grey = grey_pixels(data)
    if min(grey.shape) < PATCH:
        grey = np.pad(grey, [(0, max(0, PATCH - side)) for side in grey.shape], mode="edge")
    every = describe(grey, PATCH)
    lively = every[every.any(axis=1)]
    return lively if len(lively) else every[:1]


def each_picture(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray | None, str | None]]:
    """Descriptors of each ``content``, or why there are none."""
    for content in batch.column("content"):
        try:
            yield descriptors(content.as_py() or b""), None
        except (ValueError, KeyError, struct.error, zlib.error) as exc:
            yield None, str(exc) or type(exc).__name__


def picture_descriptors(pictures: DataFrame) -> DataFrame:
    """(descriptor) of every patch of the readable ``pictures`` (content)."""
    def describe_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found, _ in each_picture(batch):
                if found is not None:
                    yield pa.RecordBatch.from_pydict({"descriptor": pa.FixedSizeListArray.from_arrays(
                        pa.array(found.astype(np.float32).ravel()), found.shape[1]).cast(pa.list_(pa.float32()))})

    return pictures.select("content").mapInArrow(describe_all, "descriptor array<float>")


def picture_histograms(pictures: DataFrame, words: np.ndarray) -> DataFrame:
    """(image_id, label, histogram, error) of every row of ``pictures`` (image_id, label, content).

    The histogram has, for each visual word, the share of the picture's patches
    that are nearest to it; an unreadable picture has an error instead.
    """
    words = words.astype(np.float64)
    offset = (words ** 2).sum(axis=1) / 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares, errors = [], []
            for found, error in each_picture(batch):
                nearest = None if found is None else (found @ words.T - offset).argmax(axis=1)
                shares.append(None if found is None else (np.bincount(nearest, minlength=len(words)) / len(found)).tolist())
                errors.append(error)
            yield pa.RecordBatch.from_pydict({"image_id": batch.column("image_id"), "label": batch.column("label"),
                                              "histogram": pa.array(shares, pa.list_(pa.float64())), "error": pa.array(errors, pa.string())})

    return pictures.select("image_id", "label", "content").mapInArrow(
        count, "image_id long, label string, histogram array<double>, error string")
