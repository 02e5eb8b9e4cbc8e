"""Image jobs: stand-in class-mean words, vocabulary, histograms, classifier."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.ml.classification import NaiveBayesModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import image as IM
from quarry.operators.metrics import accuracy, confusion_matrix
from quarry.operators.vocabulary import fit_words
from quarry.session import stage_dir
from quarry.sources.sinks import (completed, materialize, model_saved, read_report, save_model, write_lines,
                                  write_report)
from quarry.sources.tables import load, table_path

VOCABULARY_SIZE = 400

VALID_SQL = """
with valid as (
  select distinct on (image_id, keypoint_no) image_id, keypoint_no, descriptor,
         string_split(path, '/')[-2] as label
  from image_descriptors where descriptor is not null and keypoint_no is not null),
dims as (select label, unnest(range(1, 129)) as i, unnest(descriptor) as v from valid),
centres as (select label, list(m order by i) as c from (select label, i, avg(v) as m from dims group by all)
            group by label),
dist as (
  select v.image_id, v.keypoint_no, c.label as word,
         list_sum(list_transform(range(1, 129), lambda i: power(v.descriptor[i] - c.c[i], 2))) as d2
  from valid v cross join centres c),
best as (select image_id, keypoint_no, arg_min(word, (d2, word)) as word, min(d2) as d2 from dist group by all)
"""

NEAREST_VISUAL_WORD_SQL = VALID_SQL + "select image_id, keypoint_no, word, sqrt(d2) as distance from best"

VISUAL_WORD_HISTOGRAMS_SQL = VALID_SQL + """
select image_id, word, n / sum(n) over (partition by image_id) as share
from (select image_id, word, count(*) as n from best group by image_id, word)
"""

CLUSTERING_COST_SQL = VALID_SQL + "select sum(d2) as cost, count(*) as n from best"

MATCH_DESCRIPTORS_SQL = VALID_SQL.split("dims as")[0].rstrip().rstrip(",") + """
, imgs as (select label, image_id, row_number() over (partition by label order by image_id) as k
           from (select distinct label, image_id from valid)),
pairs as (select a.image_id as image_a, b.image_id as image_b from imgs a join imgs b
          on a.label = b.label and b.k = a.k + 1),
cand as (
  select p.image_a, va.keypoint_no as keypoint_a, p.image_b, vb.keypoint_no as keypoint_b,
         list_sum(list_transform(range(1, 129), lambda i: power(va.descriptor[i] - vb.descriptor[i], 2))) as d2
  from pairs p join valid va on va.image_id = p.image_a join valid vb on vb.image_id = p.image_b)
select image_a, keypoint_a, image_b, arg_min(keypoint_b, (d2, keypoint_b)) as keypoint_b, sqrt(min(d2)) as distance
from cand group by image_a, keypoint_a, image_b
"""


def _valid(spark, root):
    return IM.valid_descriptors(load(spark, root, "image_descriptors")).persist()


def _out(spark, root, job):
    return stage_dir(spark, job, table_path(root, "image_descriptors"))


def nearest_visual_word(spark: SparkSession, root: str) -> DataFrame:
    """Nearest class-mean centre (a stand-in vocabulary) of every valid descriptor, with its distance."""
    valid = _valid(spark, root)
    return IM.nearest_word(valid, IM.class_mean_centres(valid)).drop("d2")


def visual_word_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Share of each image's descriptors assigned to each class-mean word."""
    valid = _valid(spark, root)
    return IM.word_shares(IM.nearest_word(valid, IM.class_mean_centres(valid)))


def clustering_cost(spark: SparkSession, root: str) -> DataFrame:
    """Sum of squared distances from every valid descriptor to its nearest class-mean centre."""
    valid = _valid(spark, root)
    words = IM.nearest_word(valid, IM.class_mean_centres(valid))
    return words.agg(F.sum("d2").alias("cost"), F.count(F.lit(1)).alias("n"))


def match_descriptors(spark: SparkSession, root: str) -> DataFrame:
    """For each keypoint, its nearest keypoint in the next image of the same class."""
    return IM.match_descriptors(_valid(spark, root))


def image_split(spark: SparkSession, root: str) -> DataFrame:
    """Reproducible 60/40 train/test assignment of every image with a valid descriptor."""
    return IM.split_images(IM.valid_descriptors(load(spark, root, "image_descriptors")))


def export_vector_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines written as text and read back; returns the lines."""
    valid = _valid(spark, root)
    every = load(spark, root, "image_descriptors").withColumn("label", IM.image_label())
    lines = IM.vector_lines(valid, IM.labels(every)).persist()
    out = _out(spark, root, "export_vector_lines")
    write_lines(lines, f"{out}/lines", mode="overwrite")
    back = IM.parse_vector_lines(spark.read.text(f"{out}/lines"))
    write_report(spark, f"{out}/report", lines=lines.count(), read_back=back.count())
    return lines


def _vocabulary(spark, root, valid):
    """The 400-word vocabulary, fitted once and shared by every image job.

    A fit writes its centres and then its report (final cost, k, iterations);
    a later job reuses them only when both were completely written.
    """
    base = f"{_out(spark, root, 'visual_vocabulary')}"
    path, report = f"{base}/centres", f"{base}/report"
    if not (completed(spark, path) and completed(spark, report)):
        found = fit_words(valid, VOCABULARY_SIZE)
        IM.vocabulary_table(spark, found.centres).coalesce(1).write.mode("overwrite").parquet(path)
        write_report(spark, report, cost=float(found.cost), k=len(found.centres), iterations=found.iterations,
                     fit_id=uuid.uuid4().hex)
    centres = np.array([r.centre for r in spark.read.parquet(path).orderBy("centre_id").collect()])
    return centres, read_report(spark, report)["fit_id"]


def visual_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """The vocabulary's centres; its final cost is in the saved report."""
    return IM.vocabulary_table(spark, _vocabulary(spark, root, _valid(spark, root))[0])


def _trained(spark, root):
    """Vocabulary, histograms and model, each reused only when completely saved.

    Histograms and the classifier live under the vocabulary's fit id, so a
    refitted vocabulary never meets histograms built from an older one.
    """
    rows = load(spark, root, "image_descriptors")
    valid = _valid(spark, root)
    vocab, fit_id = _vocabulary(spark, root, valid)
    out = f"{_out(spark, root, 'image_classifier')}/{fit_id}"
    hist = materialize(spark, f"{out}/histograms", lambda: IM.histograms(valid, vocab))
    # Every readable image has a histogram, so the descriptors aren't read again for labels and splits.
    names = IM.labels(hist)
    hist = hist.join(IM.split_images(hist), "image_id")
    model_path, labels_path = f"{out}/naive_bayes", f"{out}/naive_bayes_labels"
    if not (model_saved(spark, model_path) and completed(spark, labels_path)):
        model, trained = IM.fit_image_classifier(hist.where(F.col("split") == "train"))
        save_model(model, model_path, overwrite=True)
        spark.createDataFrame(list(enumerate(trained)), "position int, label string") \
            .write.mode("overwrite").parquet(labels_path)
    model = NaiveBayesModel.load(model_path)
    trained = [r.label for r in spark.read.parquet(labels_path).orderBy("position").collect()]
    return rows, names, trained, hist, model, out


def image_classifier_training(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts of the six-class histogram classifier on test images.

    Unreadable images are written as a table and accuracy to the report.
    """
    rows, names, trained, hist, model, out = _trained(spark, root)
    scored = IM.classify(model, hist.where(F.col("split") == "test"), trained) \
        .select(F.col("label").alias("actual"), "predicted").persist()
    unreadable = IM.unreadable_images(rows)
    unreadable.write.mode("overwrite").parquet(f"{out}/unreadable_images")
    write_report(spark, f"{out}/report", accuracy=accuracy(scored), test_images=scored.count(),
                 unreadable_images=spark.read.parquet(f"{out}/unreadable_images").count())
    return confusion_matrix(scored)


def rank_image_tags(spark: SparkSession, root: str) -> DataFrame:
    """The six categories of every test image ranked by the classifier's probability."""
    _, names, trained, hist, model, _ = _trained(spark, root)
    return IM.rank_tags(IM.classify(model, hist.where(F.col("split") == "test"), trained), trained, names)


def trained_image_model(spark: SparkSession, root: str):
    """(vocabulary, classifier, trained label names) for scoring new images."""
    _, _, trained, _, model, _ = _trained(spark, root)
    return _vocabulary(spark, root, _valid(spark, root))[0], model, trained


