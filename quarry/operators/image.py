"""Bag-of-visual-words image jobs over a table of keypoint descriptors.

Descriptors are assigned to visual words by a row-local nearest-centre
expression (centres are a small, size-checked literal) or, for a learnt
vocabulary, by matrix products; histograms are grouped counts; the classifier is Spark's
multinomial naive Bayes.  Brute-force descriptor matching between image
pairs runs per pair inside a co-grouped pandas function, so each task holds
two images' descriptors, never a whole class.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.metrics import random_split
from quarry.operators.ordering import number_within
from quarry.operators.sizing import collect_bounded, literal_array
from quarry.operators.vocabulary import word_histograms

SPLIT_SEED = 11
TRAIN_SHARE = 0.6


def image_label(path="path") -> Column:
    """Parent folder of an image path, its class label."""
    return F.try_element_at(F.split(F.col(path), "/"), F.lit(-2))


def valid_descriptors(rows: DataFrame) -> DataFrame:
    """Readable descriptors, each (image_id, keypoint_no) once, with the label."""
    ok = rows.where(F.col("descriptor").isNotNull() & F.col("keypoint_no").isNotNull())
    return ok.dropDuplicates(["image_id", "keypoint_no"]).withColumn("label", image_label())


def unreadable_images(rows: DataFrame) -> DataFrame:
    """Images whose descriptor rows mark them unreadable."""
    return rows.where(F.col("descriptor").isNull()).select("image_id", "path").distinct()


def labels(valid: DataFrame) -> list[str]:
    """Sorted distinct labels of a (small) label column, size-checked."""
    return sorted(r.label for r in collect_bounded(valid.select("label").distinct(), 10_000))


# Class-mean centres become one literal distance expression per class, so
# their number is bounded; larger vocabularies go through a k-means model.
MAX_LITERAL_CENTRES = 256


def class_mean_centres(valid: DataFrame) -> dict[str, list[float]]:
    """Element-wise mean descriptor of each label (Summarizer, no explode)."""
    means = valid.select("label", array_to_vector("descriptor").alias("v")).groupBy("label") \
        .agg(Summarizer.mean(F.col("v")).alias("m"))
    return {r.label: r.m.toArray().tolist() for r in collect_bounded(means, MAX_LITERAL_CENTRES)}


def squared_distance(vec: Column, centre: list[float]) -> Column:
    """Squared Euclidean distance of an array column to a literal centre."""
    return F.aggregate(F.zip_with(vec, literal_array(centre, "double"), lambda a, b: F.pow(a - b, 2)),
                       F.lit(0.0), lambda acc, x: acc + x)


def nearest_word(valid: DataFrame, centres: dict[str, list[float]]) -> DataFrame:
    """Nearest named centre per descriptor (alphabetically first on ties)."""
    cands = F.array(*[F.struct(squared_distance(F.col("descriptor"), c).alias("d2"), F.lit(name).alias("word"))
                      for name, c in sorted(centres.items())])
    best = valid.select("image_id", "keypoint_no", F.array_min(cands).alias("b"))
    return best.select("image_id", "keypoint_no", F.col("b.word").alias("word"),
                       F.sqrt("b.d2").alias("distance"), F.col("b.d2").alias("d2"))


def word_shares(words: DataFrame, word: str = "word") -> DataFrame:
    """Share of each image's descriptors per visual word."""
    counts = words.groupBy("image_id", word).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("image_id"))
    return counts.select("image_id", word, (F.col("n") / total).alias("share"))


def split_images(valid: DataFrame, seed: int = SPLIT_SEED, share: float = TRAIN_SHARE) -> DataFrame:
    """train/test per image from a hash of (seed, image_id): stable under any
    partitioning or re-run, and all keypoints of an image share it."""
    images = valid.select("image_id").distinct()
    return random_split(images, [share, 1 - share], seed, key="image_id", names=["train", "test"])


def vector_lines(valid: DataFrame, names: list[str]) -> DataFrame:
    """'label,v1 v2 ... ' lines: label index with one decimal, values as the
    shortest text that reads back to the same float, each followed by a space."""
    idx = F.array_position(literal_array(names), F.col("label")) - 1
    values = F.array_join(F.transform("descriptor", lambda v: F.concat(v.cast("string"), F.lit(" "))), "")
    return valid.select("image_id", "keypoint_no",
                        F.concat(F.format_string("%.1f", idx.cast("double")), F.lit(","), values).alias("line"))


def parse_vector_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Label and descriptor back from 'label,v1 v2 ... ' text lines."""
    head = F.split(F.col(column), ",", 2)
    vals = F.filter(F.split(F.element_at(head, 2), " ", -1), lambda s: s != "")
    return lines.select(F.element_at(head, 1).cast("double").alias("label"),
                        F.transform(vals, lambda s: s.cast("float")).alias("descriptor"))


def fit_vocabulary(valid: DataFrame, k: int = 400, max_iter: int = 20, seed: int = 42, start: str = "k-means||"):
    """k-means vocabulary (k = min(k, distinct descriptors)) over valid descriptors."""
    distinct = valid.select("descriptor").distinct().limit(k).count()
    k = max(1, distinct)
    feats = valid.select(array_to_vector("descriptor").alias("features"))
    return KMeans(k=k, maxIter=max_iter, seed=seed, initMode=start, featuresCol="features").fit(feats)


def vocabulary_table(spark, centres: np.ndarray) -> DataFrame:
    """Centres of a vocabulary as (centre_id, centre array<double>)."""
    return spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centres)], "centre_id int, centre array<double>")


def histograms(valid: DataFrame, centres: np.ndarray) -> DataFrame:
    """(image_id, label, histogram array<double>) of word shares, summing to 1."""
    labelled = valid.select("image_id", "label").distinct()
    return word_histograms(valid, centres).join(labelled, "image_id").select("image_id", "label", "histogram")


def fit_image_classifier(train: DataFrame, smoothing: float = 1.0) -> tuple:
    """Multinomial naive Bayes on training histograms.

    Labels are indexed among those present in the training split (Spark's
    model numbers classes by that position), and the label list is returned
    so predictions map back to names.
    """
    names = labels(train)
    data = train.select(array_to_vector("histogram").alias("features"),
                        (F.array_position(literal_array(names), F.col("label")) - 1).cast("double").alias("y"))
    model = NaiveBayes(smoothing=smoothing, modelType="multinomial", labelCol="y", featuresCol="features").fit(data)
    return model, names


def classify(model, hist: DataFrame, names: list[str]) -> DataFrame:
    """Predicted label and the probability of every trained label per image."""
    scored = model.transform(hist.withColumn("features", array_to_vector("histogram")))
    return scored.select("image_id", "label",
                         F.element_at(literal_array(names), F.col("prediction").cast("int") + 1).alias("predicted"),
                         vector_to_array("probability").alias("p"))


def rank_tags(scored: DataFrame, names: list[str], categories: list[str] | None = None) -> DataFrame:
    """All ``categories`` of each image ranked by probability (ties by name);
    categories the model never saw in training have probability 0."""
    flat = scored.select("image_id", F.posexplode("p").alias("i", "probability")) \
        .select("image_id", F.element_at(literal_array(names), F.col("i") + 1).alias("category"), "probability")
    unseen = [c for c in (categories or names) if c not in names]
    if unseen:
        zeros = scored.select("image_id", F.explode(literal_array(unseen)).alias("category"),
                              F.lit(0.0).alias("probability"))
        flat = flat.unionByName(zeros)
    w = Window.partitionBy("image_id").orderBy(F.col("probability").desc(), F.col("category").asc())
    return flat.select("image_id", F.row_number().over(w).cast("int").alias("rank"), "category", "probability")


def next_image_pairs(valid: DataFrame) -> DataFrame:
    """Each image paired with the next larger image_id of the same label."""
    imgs = number_within(valid.select("label", "image_id").distinct(), ["label"], ["image_id"], "pos")
    nxt = imgs.select("label", F.col("image_id").alias("image_b"), (F.col("pos") - 1).alias("pos"))
    return imgs.join(nxt, ["label", "pos"]).select("label", F.col("image_id").alias("image_a"), "image_b")


MATCH_SCHEMA = "image_a bigint, keypoint_a int, image_b bigint, keypoint_b int, distance double"


def _match(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    if a.empty or b.empty:
        return pd.DataFrame(columns=["image_a", "keypoint_a", "image_b", "keypoint_b", "distance"])
    b = b.sort_values("keypoint_no", kind="stable")
    xa = np.stack(a["descriptor"].to_numpy()).astype(np.float64)
    xb = np.stack(b["descriptor"].to_numpy()).astype(np.float64)
    step = max(1, 4_000_000 // max(1, xb.size))
    best_j = np.empty(len(xa), dtype=np.int64)
    best_d2 = np.empty(len(xa), dtype=np.float64)
    for lo in range(0, len(xa), step):
        d2 = ((xa[lo:lo + step, None, :] - xb[None, :, :]) ** 2).sum(-1)
        j = np.argmin(d2, axis=1)
        best_j[lo:lo + step] = j
        best_d2[lo:lo + step] = d2[np.arange(len(j)), j]
    return pd.DataFrame({"image_a": a["pair"].to_numpy(), "keypoint_a": a["keypoint_no"].to_numpy(),
                         "image_b": b["image_id"].to_numpy()[best_j], "keypoint_b": b["keypoint_no"].to_numpy()[best_j],
                         "distance": np.sqrt(best_d2)})


def match_descriptors(valid: DataFrame) -> DataFrame:
    """Brute-force nearest keypoint in the next image of the same class, per image pair."""
    pairs = next_image_pairs(valid)
    v, p = valid.alias("v"), pairs.alias("p")
    a = v.join(p, F.col("v.image_id") == F.col("p.image_a")) \
        .select(F.col("p.image_a").alias("pair"), F.col("v.keypoint_no").alias("keypoint_no"),
                F.col("v.descriptor").alias("descriptor"))
    b = v.join(p, F.col("v.image_id") == F.col("p.image_b")) \
        .select(F.col("p.image_a").alias("pair"), F.col("v.image_id").alias("image_id"),
                F.col("v.keypoint_no").alias("keypoint_no"), F.col("v.descriptor").alias("descriptor"))
    return a.groupBy("pair").cogroup(b.groupBy("pair")).applyInPandas(_match, MATCH_SCHEMA)
