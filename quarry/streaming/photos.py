"""Predict the category of pictures that arrive on a stream as base64 lines."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import NaiveBayesModel
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.payloads import decode_base64
from quarry.operators import image as IM
from quarry.operators.metrics import accuracy
from quarry.operators.photos import picture_descriptors, picture_histograms
from quarry.session import stage_dir
from quarry.sources.sinks import append_batch, model_saved, read_batches, save_model, write_lines, write_report
from quarry.sources.tables import load, stream, table_path
from quarry.streaming.runner import run_to_end

CATEGORIES = ["animal", "beach", "bridge", "dish", "forest", "skyline"]
VISUAL_WORDS = 400
#: The vocabulary is learnt from about this many descriptors, picked by a hash.
VOCABULARY_DESCRIPTORS = 20_000
#: Histograms add up to 1, so a picture weighs little against more smoothing.
SMOOTHING = 0.001
SCORED = "image_id long, label string, predicted string, error string"


def pictures(lines: DataFrame, split: str) -> DataFrame:
    """(image_id, label, content) of the lines of one split; the label comes from the path."""
    def part(i: int) -> Column:
        return F.get(F.split("path", "/"), F.lit(i))

    return lines.where(part(1) == split).select(
        F.col("line_id").alias("image_id"), part(2).alias("label"), decode_base64("payload").alias("content"))


def visual_words(spark: SparkSession, train: DataFrame, path: str) -> np.ndarray:
    """Centres of the saved vocabulary, which is learnt from ``train`` if there is none yet."""
    if not model_saved(spark, path):
        found = picture_descriptors(train).persist()
        share = VOCABULARY_DESCRIPTORS / max(1, found.count())
        some = found.where(F.shiftrightunsigned(F.xxhash64("descriptor"), 11) < share * 2**53) \
            .repartition(spark.sparkContext.defaultParallelism, "descriptor")
        save_model(IM.fit_vocabulary(some, VISUAL_WORDS, start="random"), path, overwrite=True)
        found.unpersist()
    return np.array(KMeansModel.load(path).clusterCenters())


def picture_classifier(spark: SparkSession, train: DataFrame, words: np.ndarray, out: str) -> NaiveBayesModel:
    """The saved classifier; if there is none yet, word histograms are written as text lines and it learns from those."""
    if not model_saved(spark, f"{out}/classifier"):
        every = picture_histograms(train, words)
        every.where("error is not null").select("image_id", "error").write.mode("overwrite").parquet(f"{out}/unreadable_training_lines")
        known = every.where(F.col("error").isNull() & F.col("label").isin(CATEGORIES))
        rows = known.select("image_id", F.lit(0).alias("keypoint_no"), "label", F.col("histogram").alias("descriptor"))
        write_lines(IM.vector_lines(rows, CATEGORIES), f"{out}/histogram_lines", mode="overwrite")
        read = IM.parse_vector_lines(spark.read.text(f"{out}/histogram_lines"))
        label = F.get(F.lit(CATEGORIES), F.col("label").cast("int"))
        model, names = IM.fit_image_classifier(read.select(label.alias("label"), F.col("descriptor").alias("histogram")), SMOOTHING)
        spark.createDataFrame(list(enumerate(names)), "position int, label string").write.mode("overwrite").parquet(f"{out}/classes")
        save_model(model, f"{out}/classifier", overwrite=True)
    return NaiveBayesModel.load(f"{out}/classifier")


def photo_classification(spark: SparkSession, root: str) -> DataFrame:
    """(line_id, predicted) of every readable test line of ``image_lines``, read as a stream.

    The vocabulary, the histogram lines and the classifier are learnt from the
    training lines and saved.  Unreadable lines of both splits are written as
    tables and counted in the report, beside the accuracy.  Another run goes on
    where the stream stopped.
    """
    out = stage_dir(spark, "photo_classification", table_path(root, "image_lines"))
    train = pictures(load(spark, root, "image_lines"), "train")
    words = visual_words(spark, train, f"{out}/vocabulary")
    model = picture_classifier(spark, train, words, out)
    names = [r.label for r in spark.read.parquet(f"{out}/classes").orderBy("position").collect()]

    def on_batch(lines: DataFrame, batch_id: int) -> None:
        every = picture_histograms(pictures(lines, "test"), words).persist()
        predicted = IM.classify(model, every.where("error is null"), names).select("image_id", "label", "predicted", F.lit(None).cast("string").alias("error"))
        failed = every.where("error is not null").select("image_id", "label", F.lit(None).cast("string").alias("predicted"), "error")
        append_batch(predicted.unionByName(failed), f"{out}/predictions", batch_id)
        every.unpersist()

    run_to_end(stream(spark, root, "image_lines"), f"{out}/progress", on_batch, "photo_classification")
    scored = read_batches(spark, f"{out}/predictions", SCORED)
    if scored is None:
        scored = spark.createDataFrame([], SCORED)
    readable = scored.where("error is null")
    write_report(spark, f"{out}/report", accuracy=accuracy(readable, "label", "predicted"), test_lines=readable.count(),
                 unreadable_test_lines=scored.where("error is not null").count(),
                 unreadable_training_lines=spark.read.parquet(f"{out}/unreadable_training_lines").count())
    return readable.select(F.col("image_id").alias("line_id"), "predicted")
