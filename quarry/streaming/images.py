"""Classify images arriving as base64 payload lines on a stream.

A line is ``<image_id>\\t<base64 payload>``; the payload is UTF-8 text of the
image's keypoint descriptors, one descriptor per ';'-separated group of
space-separated numbers.  Lines that are not valid base64 are dropped.  Each
micro-batch is decoded, encoded as a visual-word histogram with the saved
vocabulary, and scored by the saved classifier; results are written per
batch, so a replayed batch overwrites its own output.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.payloads import decode_base64, encode_base64
from quarry.operators.sizing import literal_array
from quarry.operators.vocabulary import word_histograms
from quarry.sources.sinks import append_batch, read_batches
from quarry.streaming.runner import run_to_end


def encode_payload(descriptors: DataFrame) -> DataFrame:
    """(image_id, descriptors array<array<float>>) -> payload lines."""
    text = F.array_join(F.transform("descriptors", lambda d: F.array_join(d.cast("array<string>"), " ")), ";")
    return descriptors.select(F.concat_ws("\t", F.col("image_id").cast("string"),
                                          encode_base64(F.encode(text, "UTF-8"))).alias("value"))


def decode_payload_lines(lines: DataFrame) -> DataFrame:
    """(image_id, keypoint_no, descriptor) rows from payload lines; invalid lines dropped."""
    parts = F.split(F.col("value"), "\t", 2)
    raw = lines.select(F.expr("try_cast(split(value, '\\t', 2)[0] as bigint)").alias("image_id"),
                       decode_base64(F.try_element_at(parts, F.lit(2))).alias("payload"))
    ok = raw.where(F.col("image_id").isNotNull() & F.col("payload").isNotNull() & (F.length("payload") > 0))
    groups = F.split(F.decode("payload", "UTF-8"), ";")
    # Numbers are read before the rows are made, so that the checks below don't read them again.
    numbers = F.transform(groups, lambda d: F.transform(F.filter(F.split(d, " "), lambda s: s != ""),
                                                        lambda s: s.try_cast("float")))
    rows = ok.select("image_id", F.posexplode(numbers).alias("keypoint_no", "descriptor"))
    return rows.where((F.size("descriptor") > 0) & F.forall("descriptor", lambda v: v.isNotNull()))


def classify_payloads(desc: DataFrame, vocab, model, names: list[str]) -> DataFrame:
    """Predicted category of each decoded image via its word histogram."""
    hist = word_histograms(desc, vocab).select("image_id", array_to_vector("histogram").alias("features"))
    scored = model.transform(hist)
    return scored.select("image_id",
                         F.element_at(literal_array(names), F.col("prediction").cast("int") + 1).alias("predicted"))


def classify_image_stream(spark: SparkSession, lines_folder: str, vocab, model, names: list[str],
                          out: str) -> DataFrame:
    """Run the payload stream to the end and return (image_id, predicted)."""
    lines = spark.readStream.format("text").load(lines_folder)

    def on_batch(df, batch_id):
        append_batch(classify_payloads(decode_payload_lines(df), vocab, model, names), f"{out}/predictions", batch_id)

    run_to_end(lines, f"{out}/checkpoint", on_batch, "image_stream")
    preds = read_batches(spark, f"{out}/predictions")
    if preds is None:
        return spark.createDataFrame([], "image_id bigint, predicted string")
    return preds.drop("batch_id").dropDuplicates(["image_id"])
