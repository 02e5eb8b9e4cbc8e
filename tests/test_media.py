import io
import wave

import numpy as np
from pyspark.sql import functions as F

from quarry.operators import media as MD
from quarry.operators import image as IM


def _wav_bytes(x, rate=8000):
    buf = io.BytesIO()
    with wave.open(buf, "wb") as w:
        w.setnchannels(2)
        w.setsampwidth(2)
        w.setframerate(rate)
        pcm = (np.repeat(x[:, None], 2, axis=1) * 32767).astype("<i2")
        w.writeframes(pcm.tobytes())
    return buf.getvalue()


def test_decode_wav(spark):
    # A made-up WAV file and a corrupted one for the test.
    x = np.sin(2 * np.pi * np.arange(1024) * 8 / 512)
    files = spark.createDataFrame([("a.wav", bytearray(_wav_bytes(x))), ("bad.wav", bytearray(b"nope"))],
                                  "path string, content binary")
    got = {r.path: r for r in MD.decode_wav(files).collect()}
    assert got["a.wav"].sample_rate == 8000 and len(got["a.wav"].samples) == 1024
    assert abs(got["a.wav"].samples[128] - x[128]) < 1e-3
    assert got["bad.wav"].samples is None and got["bad.wav"].error


def _image_row(path, grey):
    h, w = grey.shape
    bgr = np.repeat(grey[:, :, None], 3, axis=2).astype(np.uint8)
    return ((path, h, w, 3, 16, bytearray(bgr.tobytes())),)


def test_stripes_separate(spark):
    # Made-up striped images for the test: horizontal against vertical stripes.
    schema = "image struct<origin:string,height:int,width:int,nChannels:int,mode:int,data:binary>"
    rows = []
    for i in range(4):
        stripes = (np.arange(48) // 4 % 2 * 255).astype(float)
        rows.append(_image_row(f"/img/horizontal/{i}.jpg", np.repeat(stripes[:, None], 48, axis=1)))
        rows.append(_image_row(f"/img/vertical/{i}.jpg", np.repeat(stripes[None, :], 48, axis=0)))
    rows.append((("/img/vertical/broken.jpg", 0, 0, 3, 16, bytearray()),))
    images = spark.createDataFrame(rows, schema)
    grey = MD.grey_images(images, max_side=48)
    assert grey.where("error is not null").count() == 1
    desc = MD.extract_descriptors(grey).withColumn("image_id", F.xxhash64("path"))
    centres = IM.class_mean_centres(desc)
    words = IM.nearest_word(desc, centres).join(desc.select("image_id", "keypoint_no", "label"),
                                                ["image_id", "keypoint_no"])
    assert words.where("word = label").count() == words.count()
    shares = IM.word_shares(words).groupBy("image_id").sum("share").collect()
    assert all(abs(r[1] - 1.0) < 1e-9 for r in shares)
