"""Pictures and sound files in base64: decoding, describing and classifying.  All files here are made up for the tests."""

import base64
import io
import struct
import wave
import zlib

import numpy as np
import pytest

from quarry.operators.photos import CHANNELS, PNG_SIGNATURE, descriptors, grey_pixels
from quarry.plans.audio import recording_classification
from quarry.streaming.photos import CATEGORIES, photo_classification


def chunk(kind: bytes, data: bytes) -> bytes:
    return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))


def png(pixels: np.ndarray, colour: int = 0, row_filter: int = 0) -> bytes:
    """Encode (height, width, channels) pixels byte by byte, as the format's description says."""
    height, width, channels = pixels.shape
    out, above = b"", [0] * (width * channels)
    for row in pixels.reshape(height, -1).tolist():
        coded = []
        for i, value in enumerate(row):
            left, corner = (row[i - channels], above[i - channels]) if i >= channels else (0, 0)
            p = left + above[i] - corner
            paeth = min((abs(p - left), 0, left), (abs(p - above[i]), 1, above[i]), (abs(p - corner), 2, corner))[2]
            coded.append((value - (0, left, above[i], (left + above[i]) // 2, paeth)[row_filter]) % 256)
        out += bytes([row_filter, *coded])
        above = row
    header = struct.pack(">IIBBBBB", width, height, 8, colour, 0, 0, 0)
    return PNG_SIGNATURE + chunk(b"IHDR", header) + chunk(b"tEXt", b"x") + chunk(b"IDAT", zlib.compress(out)) + chunk(b"IEND", b"")


@pytest.mark.parametrize("colour", CHANNELS)
@pytest.mark.parametrize("row_filter", range(5))
def test_png_pixels(colour, row_filter):
    pixels = np.random.default_rng(colour).integers(0, 256, (9, 13, CHANNELS[colour]))
    grey = pixels[..., :3] @ [0.299, 0.587, 0.114] if colour in (2, 6) else pixels[..., 0]
    assert np.allclose(grey_pixels(png(pixels, colour, row_filter)), grey)


def test_incomplete_pictures_are_errors():
    whole = png(np.zeros((20, 20, 1), int))
    for data in (b"", b"nope", whole[:-1], whole[:60], whole[:-20] + b"x" + whole[-19:]):
        with pytest.raises((ValueError, struct.error, zlib.error)):
            grey_pixels(data)
    assert descriptors(whole).shape == (1, 128)


def stripes(category: int, seed: int) -> bytes:
    """A picture with stripes in a direction of its category, plain at the top."""
    y, x = np.indices((64, 48 + seed))
    turn = category * np.pi / len(CATEGORIES)
    wave_ = 127 + 100 * np.sin((x * np.cos(turn) + y * np.sin(turn)) * 0.8 + seed)
    return png(np.where(y < 20, 200, wave_).astype(int)[..., None])


def test_photo_stream(spark, scratch):
    def line(i, split, category, data):
        return (i, f"photos/{split}/{CATEGORIES[category]}/{i}.png", data and base64.encodebytes(data).decode())

    rows = [line(10 * s + c, "train" if s < 6 else "test", c, stripes(c, s)) for s in range(9) for c in range(6)]
    rows += [line(200, "test", 1, rows and stripes(0, 7)), line(201, "test", 0, None), line(202, "test", 0, b"no picture"),
             line(203, "train", 0, stripes(0, 1)[:-9]), (204, "photos/test/beach/204.png", "not base64!")]
    schema = "line_id long, path string, payload string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/image_lines.parquet")
    got = {r.line_id: r.predicted for r in photo_classification(spark, scratch).collect()}
    assert set(got) == {10 * s + c for s in range(6, 9) for c in range(6)} | {200}
    assert np.mean([got[i] == CATEGORIES[i % 10] for i in got if i < 200]) >= 0.8 and got[200] == got[70]
    # Another run goes on where the stream stopped and repeats nothing.
    assert photo_classification(spark, scratch).count() == len(got)


def wav(samples: np.ndarray, width: int = 2, extra: bytes = b"") -> bytes:
    out = io.BytesIO()
    with wave.open(out, "wb") as w:
        w.setnchannels(samples.shape[1])
        w.setsampwidth(width)
        w.setframerate(8_000)
        w.writeframes((samples * 32_000).astype("<i2").tobytes() if width == 2 else (samples * 127 + 128).astype(np.uint8).tobytes())
    data = out.getvalue()
    return data[:4] + struct.pack("<I", len(data) + len(extra) - 8) + data[8:12] + extra + data[12:]


def test_recordings(spark, scratch):
    rng = np.random.default_rng(1)

    def sound(label, i):
        tone = np.sin(np.arange(3_000) * (0.05 + i / 100)) if label == "flute" else rng.uniform(-1, 1, 3_000)
        return tone[:, None] * 0.9

    rows = [(i, split, label, wav(sound(label, i), width)) for i, (split, label, width) in enumerate(
        (s, k, w) for s in ("training", "testing") for k in ("drum", "flute") for w in (1, 2, 2))]
    tone = sound("flute", 3)
    rows += [(20, "testing", "flute", wav(tone)), (21, "testing", "flute", wav(np.repeat(tone, 2, axis=1), extra=b"note" + struct.pack("<I", 4) + b"abcd")),
             (30, "testing", "drum", wav(tone)[:-1]), (31, "testing", "drum", b"RIFF"), (32, "testing", "drum", wav(tone[:500])), (33, "testing", "drum", b"")]
    frame = [(i, f"recordings/{s}/{k}/{i}.wav", base64.b64encode(d).decode() or None) for i, s, k, d in rows]
    spark.createDataFrame(frame, "file_id long, path string, payload string").write.parquet(f"{scratch}/recordings.parquet")
    got = {r.file_id: r for r in recording_classification(spark, scratch).collect()}
    assert set(got) == {*range(12), 20, 21}
    assert got[20].features == got[21].features and (got[20].n_channels, got[21].n_channels, got[21].n_samples) == (1, 2, 3_000)
    assert all(got[i].predicted == k for i, s, k, _ in rows if i in got and s == "testing")
