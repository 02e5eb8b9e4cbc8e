"""From raw documents to training pieces in five stages, each written before the next begins.

Every stage takes (spark, docs, sf_dir) and returns the documents it keeps, with
the columns they came with; the last one returns their pieces.  Rows count as
the same document only if both id and text are equal, so a text is never dropped
because another one has its id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import find_contained
from quarry.llm.jaccard import jaccard_components
from quarry.llm.language import UNKNOWN, fit_languages, identify_languages
from quarry.llm.pieces import piece_round_trip
from quarry.llm.queries import piece_model, table
from quarry.llm.repeats import remove_repeats
from quarry.llm.storage import stored


def carried(docs: DataFrame) -> DataFrame:
    """doc_id, text and all other columns in one, which no column that an operator adds can clash with."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", (F.struct(*others) if others else F.lit("")).alias("others"))


def unpacked(carried_docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns as they were before ``carried``."""
    return carried_docs.select(*[F.col(c) if c in ("doc_id", "text") else F.col("others").getField(c).alias(c) for c in columns])


def row_key() -> Column:
    """A number for a document's id and text together."""
    return F.xxhash64("doc_id", "text")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: those without any letter.

    If no document has a label, no language is learnt and the others all stay.
    """
    model = fit_languages(docs)
    known = F.col("lang_pred") != UNKNOWN if model.texts else F.col("text").rlike(r"\p{L}")
    return unpacked(identify_languages(carried(docs), model).where(known), docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates, and one of each set of equal rows."""
    keyed = carried(docs).withColumn("key", row_key())
    groups = stored(jaccard_components(keyed.select(F.col("key").alias("doc_id"), "text")), "groups")
    linked = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("key"), "component_id").distinct()
    members = linked.unionByName(linked.select(F.col("component_id").alias("key"), "component_id").distinct())
    first = members.join(keyed.select("key", "doc_id"), "key").groupBy("component_id") \
        .agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "key"))["key"].alias("key"))
    later = members.join(first, "key", "left_anti").select("key", F.lit(False).alias("stays"))
    several = groups.groupBy(F.col("doc_id").alias("key")).count().where("count > 1") \
        .join(later, "key", "left_anti").select("key", F.lit(True).alias("stays"))
    marked = keyed.join(later.unionByName(several), "key", "left")
    kept = marked.where("stays is null").unionByName(marked.where("stays").dropDuplicates(["key"]))
    return unpacked(kept, docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has, and drop documents of which nothing is left.

    A character that loses some of its bytes goes as a whole.  A column n_chars
    gets the new text's length.
    """
    cut = F.col("n_removed") > 0
    left = remove_repeats(carried(docs), whole_characters=True).where(~cut | (F.octet_length("kept") > 0)) \
        .withColumn("text", F.when(cut, F.col("kept").cast("string")).otherwise(F.col("text")))
    kept = unpacked(left.select("doc_id", "text", "others"), docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    keyed = carried(docs).withColumn("key", row_key())
    leaks = find_contained(keyed.select(F.col("key").alias("doc_id"), "text"), table(spark, sf_dir, "benchmark"))
    return unpacked(keyed.join(leaks.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti"), docs.columns)


def pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The subword pieces of each document."""
    return piece_round_trip(docs, piece_model())


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("benchmark", without_benchmark),
    ("pieces", pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
