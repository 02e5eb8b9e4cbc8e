"""Jobs that keep models or tables, run again after their input has changed."""

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq

from quarry.plans import audio


def test_grown_clips_are_learnt_from_anew(spark, sf001, scratch):
    clips = pq.read_table(os.path.join(sf001, "audio_clips.parquet"))
    folder = os.path.join(scratch, "audio_clips.parquet")
    os.makedirs(folder)
    half = clips.num_rows // 2
    pq.write_table(clips.slice(0, half), os.path.join(folder, "part-0.parquet"))
    audio.audio_classifier_training(spark, scratch).collect()
    pq.write_table(clips.slice(half), os.path.join(folder, "part-1.parquet"))
    grown = audio.audio_classifier_training(spark, scratch)
    assert sorted(grown.collect()) == sorted(audio.audio_classifier_training(spark, sf001).collect())
