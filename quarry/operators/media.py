"""Decoding raw media files into the tables the image and audio jobs use.

* :func:`decode_wav` turns WAV bytes (``binaryFile`` rows) into mono float
  samples with the standard-library ``wave`` module.
* :func:`grey_images` turns Spark's ``image`` source rows (BGR bytes) into
  grey pixel arrays, optionally sub-sampled so the longer side is at most
  ``max_side``; unreadable files get an ``error`` and no pixels.
* :func:`extract_descriptors` describes each grey image by 128-value gradient
  orientation histograms (4x4 cells x 8 orientations) around keypoints on a
  regular grid -- a simple stand-in for SIFT with the same output shape.

Each runs per partition in ``mapInPandas`` with numpy, so rows never leave
their partition and nothing is gathered on the driver.
"""

from __future__ import annotations

import io
import wave
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WAV_SCHEMA = "path string, sample_rate int, n_channels int, samples array<float>, error string"
GREY_SCHEMA = "path string, label string, height int, width int, pixels array<float>, error string"
DESCRIPTOR_SCHEMA = "path string, label string, keypoint_no int, descriptor array<float>"


def _wav(content: bytes) -> tuple[int, int, np.ndarray]:
    """Sample rate, number of channels and the mean of the channels of an uncompressed 8- or 16-bit file."""
    with wave.open(io.BytesIO(content)) as w:
        rate, width, channels, n = w.getframerate(), w.getsampwidth(), w.getnchannels(), w.getnframes()
        raw = w.readframes(n)
    if len(raw) < n * width * channels:
        raise ValueError("the file is cut off")
    if width == 1:
        x = (np.frombuffer(raw, dtype=np.uint8).astype(np.float32) - 128.0) / 128.0
    elif width == 2:
        x = np.frombuffer(raw, dtype="<i2").astype(np.float32) / 32768.0
    else:
        raise ValueError(f"unsupported sample width {width}")
    return rate, channels, x.reshape(-1, channels).mean(axis=1)


def decode_wav(files: DataFrame) -> DataFrame:
    """(path, content) -> (path, sample_rate, n_channels, samples mixed to mono, error)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    rate, channels, x = _wav(bytes(content))
                    out.append((path, int(rate), channels, x.tolist(), None))
                except Exception as exc:  # an unreadable file is reported, not fatal
                    out.append((path, None, None, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["path", "sample_rate", "n_channels", "samples", "error"]) \
                .astype({"sample_rate": "Int32", "n_channels": "Int32"})
    return files.select("path", "content").mapInPandas(run, WAV_SCHEMA)


def grey_images(images: DataFrame, max_side: int | None = None) -> DataFrame:
    """Spark ``image`` rows -> grey float pixels (0..255), row-major, optional stride."""
    flat = images.select(F.col("image.origin").alias("path"), F.col("image.height").alias("height"),
                         F.col("image.width").alias("width"), F.col("image.nChannels").alias("channels"),
                         F.col("image.data").alias("data"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for path, h, w, c, data in pdf.itertuples(index=False):
                label = path.rstrip("/").split("/")[-2] if path and "/" in path else None
                if data is None or h is None or h <= 0 or w <= 0 or len(data) != h * w * c:
                    out.append((path, label, None, None, None, "unreadable image"))
                    continue
                px = np.frombuffer(bytes(data), dtype=np.uint8).reshape(h, w, c).astype(np.float32)
                grey = px[..., 0] if c == 1 else px[..., 2] * 0.299 + px[..., 1] * 0.587 + px[..., 0] * 0.114
                if max_side and max(h, w) > max_side:
                    step = int(np.ceil(max(h, w) / max_side))
                    grey = grey[::step, ::step]
                out.append((path, label, int(grey.shape[0]), int(grey.shape[1]), grey.ravel().tolist(), None))
            yield pd.DataFrame(out, columns=["path", "label", "height", "width", "pixels", "error"])
    return flat.mapInPandas(run, GREY_SCHEMA)


def describe(grey: np.ndarray, patch: int = 16, stride: int = 8) -> np.ndarray:
    """One row of 128 values for every patch of a grey picture: 8 gradient directions in each of its 4x4 cells."""
    gy, gx = np.gradient(grey)
    direction = np.minimum((np.arctan2(gy, gx) % (2 * np.pi) / (2 * np.pi) * 8).astype(int), 7)
    cell = patch // 4
    height, width = grey.shape[0] // cell, grey.shape[1] // cell
    if height < 4 or width < 4:
        return np.zeros((0, 128))
    inside = slice(height * cell), slice(width * cell)
    y, x = np.indices(grey.shape)[:, *inside] // cell
    sums = np.bincount(((y * width + x) * 8 + direction[inside]).ravel(), np.hypot(gx, gy)[inside].ravel(), height * width * 8)
    cells = np.lib.stride_tricks.sliding_window_view(sums.reshape(height, width, 8), (4, 4), axis=(0, 1))
    every = cells[::stride // cell, ::stride // cell].transpose(0, 1, 3, 4, 2).reshape(-1, 128)
    norm = np.linalg.norm(every, axis=1, keepdims=True)
    return np.where(norm > 0, np.minimum(every / np.where(norm > 0, norm, 1) * 512.0, 255.0), every)


def extract_descriptors(grey: DataFrame) -> DataFrame:
    """Grey images -> one row per keypoint with a 128-value descriptor (0..255)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                if r.pixels is None:
                    continue
                img = np.asarray(r.pixels, dtype=np.float64).reshape(r.height, r.width)
                for i, d in enumerate(describe(img)):
                    out.append((r.path, r.label, i, d.astype(np.float32).tolist()))
            yield pd.DataFrame(out, columns=["path", "label", "keypoint_no", "descriptor"])
    return grey.where(F.col("pixels").isNotNull()).select("path", "label", "height", "width", "pixels") \
        .mapInPandas(run, DESCRIPTOR_SCHEMA)
