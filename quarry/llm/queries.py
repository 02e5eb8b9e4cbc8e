"""The subpackage's jobs: each takes a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import find_contained
from quarry.llm.hamming import nearest_codes
from quarry.llm.interactions import document_failures, filter_interactions
from quarry.llm.jaccard import jaccard_components
from quarry.llm.language import fit_languages, identify_languages
from quarry.llm.pieces import PieceModel, piece_round_trip
from quarry.llm.repeats import remove_repeats
from quarry.llm.secret_scan import KINDS, find_secrets, fit_string_models, labelled_strings, number_of_kind, spelled_spans
from quarry.llm.shards import shard_documents
from quarry.llm.storage import new_folder
from quarry.llm.token_files import read_token_files, write_token_files
from quarry.llm.toxicity import fit_toxicity, score_toxicity, training_sample


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def is_held_out(doc_id: Column) -> Column:
    """One document in five, by the crc32 of its id, is kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents into token-id files and return each one's place and checksum in them."""
    path = new_folder(spark, "token-files")
    write_token_files(table(spark, root, "documents"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return read_token_files(spark, path)


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with a model learnt from the labelled ones that are not held out."""
    docs = table(spark, root, "documents")
    labels = table(spark, root, "labels").where(~is_held_out(F.col("doc_id"))) \
        .select("doc_id", F.col("toxic").alias("label"))
    scored = score_toxicity(docs, fit_toxicity(training_sample(docs, labels)))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes, equal texts together."""
    return shard_documents(table(spark, root, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of all documents, learnt from the labelled ones that are not held out."""
    docs = table(spark, root, "documents")
    model = fit_languages(docs.where(~is_held_out(F.col("doc_id"))))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def piece_model() -> PieceModel:
    return PieceModel.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def text_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The subword pieces of all documents, and whether they give the text back."""
    return piece_round_trip(table(spark, root, "documents"), piece_model())


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of all documents without passages of 50 bytes that an earlier one has."""
    return remove_repeats(table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of all documents that links of 80 % shingle similarity connect."""
    return jaccard_components(table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """All benchmark items that occur in documents."""
    return find_contained(table(spark, root, "documents"), table(spark, root, "benchmark"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest codes among all embeddings for every hundredth one."""
    vectors = table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_codes(vectors, vectors.where("id % 100 = 0"), 10)


def filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from all documents, by language, order of the filters and step."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    return filter_interactions(document_failures(docs, table(spark, root, "labels")), "ABCDE")


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, keys and random-looking strings in all documents."""
    docs = table(spark, root, "documents")
    found = find_secrets(docs, fit_string_models(labelled_strings(docs)))
    formal = F.filter("spans", lambda s: s["kind"] < KINDS.index("random"))
    counts = [number_of_kind("spans", k).alias(f"n_{KINDS[k]}") for k in range(3)]
    return found.select("doc_id", *counts, F.sha2(spelled_spans(formal), 256).alias("base_sha256"),
                        spelled_spans(F.col("spans")).alias("spans"))
