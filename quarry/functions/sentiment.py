"""Lexicon sentiment as row-local Column expressions.

A text is cut into sentences at runs of '.', '!', '?' and line breaks; a
sentence's score sums its words' lexicon weights, a weight negated when the
word before it is a negator.  Scores map to five classes.  Everything runs as
higher-order functions over arrays inside one row, so scoring a stream needs
no shuffle and no state.  The lexicon is embedded as a map literal after a
size check (word lists are small by nature).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import lower_words, strip_ws
from quarry.operators.sizing import LITERAL_ROWS, literal_array, literal_map, maybe_broadcast

# Class labels, position = class 0..4.
LABELS = ["very negative", "negative", "neutral", "positive", "very positive"]
# Integer codes per class; neutral is coded -1.
CODES = [0, 1, -1, 3, 4]

SENTENCE_BREAK = r"[.!?\r\n]+"


@dataclass
class Lexicon:
    """Sentiment word weights and negators.

    Small lists (the usual case) are literals for row-local scoring; lists
    above the literal bound stay tables (``weights``/``negators`` are None)
    and batch jobs score by joins instead (:func:`class_by_join`).
    """
    weights: dict[str, float] | None
    negators: list[str] | None
    weight_table: DataFrame | None = None
    negator_table: DataFrame | None = None

    @classmethod
    def from_table(cls, lexicon: DataFrame, max_literal: int = LITERAL_ROWS) -> "Lexicon":
        word = F.lower(strip_ws("word"))
        weights = lexicon.where(F.col("list") == "sentiment").groupBy(word.alias("w")) \
            .agg(F.avg("weight").alias("weight")).where(F.col("weight").isNotNull())
        negators = lexicon.where(F.col("list") == "negation").select(word.alias("w")).distinct()
        small_w = weights.limit(max_literal + 1).collect()
        small_n = negators.limit(max_literal + 1).collect()
        if len(small_w) <= max_literal and len(small_n) <= max_literal:
            return cls({r.w: r.weight for r in small_w}, sorted(r.w for r in small_n))
        return cls(None, None, weights, negators)

    @property
    def literal(self) -> bool:
        return self.weights is not None


def sentence_scores(text, lex: Lexicon) -> Column:
    """array<struct<sentence string, length int, score double>> per text (literal lexicon).

    Each sentence's word array is computed once and bound as a struct field,
    so the scoring lambdas only index into it (linear in the sentence).
    """
    if not lex.literal:
        raise ValueError("lexicon too large for literals; use class_by_join")
    col = F.col(text) if isinstance(text, str) else text
    weights = literal_map(sorted(lex.weights.items()))
    negators = literal_array(lex.negators)
    pieces = F.filter(F.split(col, SENTENCE_BREAK, -1), lambda s: s.rlike(r"\p{L}"))
    staged = F.transform(pieces, lambda s: F.struct(
        s.alias("sentence"), lower_words(s).alias("words")))

    def score(x):
        words = x["words"]
        values = F.transform(words, lambda t: F.coalesce(F.try_element_at(weights, t), F.lit(0.0)))
        negated = F.transform(words, lambda t, i: (i > 0) & F.array_contains(negators, F.get(words, i - 1)))
        total = F.aggregate(F.zip_with(values, negated, lambda v, n: F.when(n, -v).otherwise(v)),
                            F.lit(0.0), lambda a, v: a + v)
        return F.struct(x["sentence"].alias("sentence"), F.length(strip_ws(x["sentence"])).alias("length"),
                        total.alias("score"))

    return F.transform(staged, score)


def score_class(score: Column) -> Column:
    """Sentiment class 0..4 of a score (thresholds -2, 0 and 2)."""
    return (F.when(score.isNull(), None).when(score <= -2, 0).when(score < 0, 1)
            .when(score == 0, 2).when(score < 2, 3).otherwise(4)).cast("int")


def sentiment_class(text, lex: Lexicon) -> Column:
    """Class 0..4 of the longest sentence (earliest on ties); null without sentences."""
    sents = sentence_scores(text, lex)
    start = F.struct(F.lit(-1).alias("length"), F.lit(None).cast("double").alias("score"))
    longest = F.aggregate(sents, start, lambda acc, s: F.when(s["length"] > acc["length"],
                                                              F.struct(s["length"].alias("length"),
                                                                       s["score"].alias("score"))).otherwise(acc))
    return score_class(F.when(longest["length"] >= 0, longest["score"]))


def class_label(cls: Column) -> Column:
    """Label of a class: very negative .. very positive."""
    return F.element_at(literal_array(LABELS), cls + 1)


def class_code(cls: Column) -> Column:
    """Integer code of a class; neutral is -1."""
    return F.element_at(literal_array(CODES, "int"), cls + 1)


def class_rating(cls: Column) -> Column:
    """Rating of a class: class + 1, as a double."""
    return (cls + 1).cast("double")


def sentence_table(docs: DataFrame, key: str, text: str, lex: Lexicon) -> DataFrame:
    """(key, si, sentence, length, score) per sentence, for a lexicon of any size.

    Sentences and words are exploded with their positions, weights come from
    a size-checked join, and a word is negated when the previous word of its
    sentence is a negator (a window per sentence).
    """
    spark = docs.sparkSession
    weights = lex.weight_table if not lex.literal else spark.createDataFrame(
        sorted(lex.weights.items()), "w string, weight double")
    negators = lex.negator_table if not lex.literal else spark.createDataFrame(
        [(w,) for w in lex.negators], "w string")
    pieces = docs.select(key, F.posexplode(F.split(F.col(text), SENTENCE_BREAK, -1)).alias("si", "s")) \
        .where(F.col("s").rlike(r"\p{L}"))
    sentences = pieces.select(key, "si", F.col("s").alias("sentence"), F.length(strip_ws("s")).alias("length"),
                              lower_words("s").alias("words"))
    words = sentences.select(key, "si", F.posexplode("words").alias("wi", "word"))
    words = words.withColumn("prev", F.lag("word").over(Window.partitionBy(key, "si").orderBy("wi")))
    weighted = words.join(maybe_broadcast(weights), words.word == F.col("w"), "left") \
        .select(key, "si", "prev", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    flagged = weighted.join(maybe_broadcast(negators.withColumnRenamed("w", "neg")),
                            F.col("prev") == F.col("neg"), "left") \
        .select(key, "si", F.when(F.col("neg").isNotNull(), -F.col("weight")).otherwise(F.col("weight"))
                .alias("v"))
    scores = flagged.groupBy(key, "si").agg(F.sum("v").alias("score"))
    return sentences.select(key, "si", "sentence", "length").join(scores, [key, "si"], "left") \
        .select(key, "si", "sentence", "length", F.coalesce("score", F.lit(0.0)).alias("score"))


def class_by_join(docs: DataFrame, key: str, text: str, lex: Lexicon) -> DataFrame:
    """(key, sentiment_class): the class of each document's longest sentence
    (earliest on ties), for a lexicon of any size."""
    per_sentence = sentence_table(docs, key, text, lex)
    best = per_sentence.groupBy(key).agg(F.max_by("score", F.struct("length", -F.col("si"))).alias("score"))
    return best.select(key, score_class(F.col("score")).alias("sentiment_class"))
