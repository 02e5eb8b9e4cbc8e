"""Audio jobs: frame features, spectral shape, cepstra and the clip classifier."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.payloads import decode_base64
from quarry.operators import audio as AU
from quarry.operators.media import decode_wav
from quarry.operators.metrics import accuracy, binary_metrics, confusion_matrix
from quarry.operators.sizing import literal_array
from quarry.session import stage_dir
from quarry.sources.sinks import completed, materialize, model_saved, save_model, write_report
from quarry.sources.tables import load, table_path


def _frames(spark, root):
    return AU.frames(load(spark, root, "audio_clips")).persist()


def audio_frame_features(spark: SparkSession, root: str) -> DataFrame:
    """RMS, zero crossings, centroid, rolloff and flux of every 512-sample frame of every clip."""
    return AU.frame_features(_frames(spark, root)).select(
        "clip_id", "frame_no", "rms", "zero_crossings", "centroid", "rolloff", "flux")


def clip_spectral_features(spark: SparkSession, root: str) -> DataFrame:
    """Per clip: frame count, mean frame features, low-energy share, spectral variability and compactness."""
    return AU.clip_summary(_frames(spark, root)).select(
        "clip_id", "n_frames", "mean_rms", "mean_centroid", "mean_rolloff", "mean_flux",
        "low_energy_fraction", "variability", "compactness")


def spectral_peaks(spark: SparkSession, root: str, threshold: float = 0.1) -> DataFrame:
    """Local maxima of each frame's magnitude spectrum at or above ``threshold`` times its largest magnitude."""
    return AU.spectral_peaks(_frames(spark, root), threshold)


def spectral_moments(spark: SparkSession, root: str) -> DataFrame:
    """Area, mean, spread, skewness and kurtosis of each frame's power spectrum."""
    return AU.spectral_moments(_frames(spark, root))


def lpc(spark: SparkSession, root: str) -> DataFrame:
    """Tenth-order linear-prediction coefficients of each whole clip (null when the system is singular)."""
    return AU.lpc(load(spark, root, "audio_clips"))


def mfcc(spark: SparkSession, root: str) -> DataFrame:
    """Thirteen mel-frequency cepstral coefficients of every frame."""
    return AU.mfcc(_frames(spark, root))


def constant_q(spark: SparkSession, root: str) -> DataFrame:
    """Frame magnitudes summed into twelve-per-octave bins from 55 Hz up."""
    return AU.constant_q(_frames(spark, root))


def beat_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Autocorrelation of each clip's RMS envelope by lag, its strongest tempo and the total."""
    return AU.beat_histogram(_frames(spark, root))


def area_moments(spark: SparkSession, root: str) -> DataFrame:
    """Raw two-dimensional moments of each clip's spectrogram over frames and bins."""
    return AU.area_moments(_frames(spark, root))


def _drum_or_flute(spark, data, out):
    """Score ``data`` (split, label, features and others) with the model of its training rows.

    The model is fitted only if ``out`` doesn't hold it yet.  Labels are indexed
    among those present in the training rows, in the drum, flute order, and that
    list is saved with the model (Spark's model numbers classes by position
    among the labels it was trained on).
    """
    data = data.withColumn("vec", array_to_vector("features"))
    model_path, labels_path = f"{out}/model", f"{out}/model_labels"
    if not (model_saved(spark, model_path) and completed(spark, labels_path)):
        train = data.where((F.col("split") == "training") & F.col("label").isin(*AU.LABELS))
        present = {r.label for r in train.select("label").distinct().collect()}
        trained = [c for c in AU.LABELS if c in present]
        y = (F.array_position(literal_array(trained), F.col("label")) - 1).cast("double")
        nb = NaiveBayes(smoothing=1.0, modelType="multinomial", labelCol="y", featuresCol="vec")
        save_model(nb.fit(train.withColumn("y", y)), model_path, overwrite=True)
        spark.createDataFrame(list(enumerate(trained)), "position int, label string") \
            .write.mode("overwrite").parquet(labels_path)
    model = NaiveBayesModel.load(model_path)
    trained = [r.label for r in spark.read.parquet(labels_path).orderBy("position").collect()]
    positive = trained.index(AU.LABELS[1]) if AU.LABELS[1] in trained else None
    score = F.get(vector_to_array("probability"), positive) if positive is not None else F.lit(0.0)
    return model.transform(data).withColumns({
        "predicted": F.element_at(literal_array(trained), F.col("prediction").cast("int") + 1), "score": score}) \
        .drop("vec", "rawPrediction", "probability", "prediction")


def _classified(spark, root):
    """The testing clips scored by the saved two-class model."""
    clips = load(spark, root, "audio_clips")
    out = stage_dir(spark, "audio_classifier", table_path(root, "audio_clips"), layout=2)
    data = AU.clip_features(clips).join(AU.clip_paths(clips), "clip_id").where(F.col("label").isin(*AU.LABELS)) \
        .select("clip_id", "split", "label", "features").persist()
    scored = _drum_or_flute(spark, data, out).where(F.col("split") == "testing").select(
        "clip_id", F.col("label").alias("actual"), (F.col("label") == AU.LABELS[1]).cast("double").alias("y"), "predicted", "score")
    return clips, scored, out


def recording_classification(spark: SparkSession, root: str) -> DataFrame:
    """Samples, features and predicted instrument of every WAV file, by a model of the training files.

    Unreadable and too short files are written as a table; accuracy and the
    confusion counts of the testing files go to the report.
    """
    rows = load(spark, root, "recordings")
    out = stage_dir(spark, "recording_classifier", table_path(root, "recordings"))
    files = rows.select(F.col("file_id").cast("string").alias("path"), F.coalesce(decode_base64("payload"), F.lit(b"")).alias("content"))
    sounds = materialize(spark, f"{out}/samples", lambda: decode_wav(files).withColumn("clip_id", F.col("path").cast("long")).drop("path"))
    short = F.size("samples") < AU.FRAME
    skipped = sounds.where(F.col("samples").isNull() | short).select(
        F.col("clip_id").alias("file_id"), F.coalesce("error", F.lit("too short")).alias("reason"))
    skipped.join(rows.select("file_id", "path"), "file_id").write.mode("overwrite").parquet(f"{out}/skipped_files")
    paths = AU.clip_paths(rows.withColumnRenamed("file_id", "clip_id"))
    data = AU.clip_features(sounds).join(paths, "clip_id")
    scored = materialize(spark, f"{out}/scored", lambda: _drum_or_flute(spark, data, out))
    testing = scored.where(F.col("split") == "testing").withColumnRenamed("label", "actual")
    write_report(spark, f"{out}/report", accuracy=accuracy(testing), testing_files=testing.count(),
                 skipped_files=spark.read.parquet(f"{out}/skipped_files").count(),
                 confusion=[list(r) for r in confusion_matrix(testing).orderBy("actual", "predicted").collect()])
    header = sounds.select("clip_id", "sample_rate", "n_channels", F.size("samples").cast("long").alias("n_samples"))
    return scored.join(header, "clip_id").select(
        F.col("clip_id").alias("file_id"), "sample_rate", "n_channels", "n_samples", "features", "predicted")


def audio_classifier_training(spark: SparkSession, root: str) -> DataFrame:
    """Fit the drum/flute naive Bayes model on training clips; confusion counts on testing clips.

    Skipped clips are written as a table and accuracy to the report; the model is saved.
    """
    clips, scored, out = _classified(spark, root)
    scored = scored.persist()
    AU.skipped_clips(clips).write.mode("overwrite").parquet(f"{out}/skipped_clips")
    write_report(spark, f"{out}/report", accuracy=accuracy(scored), evaluated=scored.count(),
                 skipped_clips=spark.read.parquet(f"{out}/skipped_clips").count())
    return confusion_matrix(scored)


def binary_classifier_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Rates at 0.5 and exact ROC / PR areas for the flute-vs-drum model."""
    _, scored, _ = _classified(spark, root)
    m = binary_metrics(scored.persist())
    return spark.createDataFrame([(m["tpr"], m["fpr"], m["auc_roc"], m["auc_pr"])],
                                 "tpr double, fpr double, auc_roc double, auc_pr double")
