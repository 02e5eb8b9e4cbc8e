"""Sentiment operators over posts and pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.sentiment import (Lexicon, class_by_join, class_code, class_label, class_rating,
                                        score_class, sentence_scores, sentence_table, sentiment_class)
from quarry.functions.text import lower_words


def post_sentiment(posts: DataFrame, lex: Lexicon) -> DataFrame:
    """Class, label, code and rating of each post's text.

    Row-local with a literal lexicon; by joins when the lexicon is too large
    for literals.
    """
    if lex.literal:
        scored = posts.select("post_id", sentiment_class("text", lex).alias("sentiment_class"))
    else:
        classes = class_by_join(posts.where(F.col("text").isNotNull()), "post_id", "text", lex)
        scored = posts.select("post_id").join(classes, "post_id", "left")
    c = F.col("sentiment_class")
    return scored.select("post_id", "sentiment_class", class_label(c).alias("sentiment_label"),
                         class_code(c).alias("sentiment_code"), class_rating(c).alias("rating"))


def stream_labels(posts: DataFrame, lex: Lexicon, keep: list[str] | None = None) -> DataFrame:
    """Label per post with neutral (and no sentence) left null; ``posts`` is a table or one micro-batch."""
    keep = keep or []
    if lex.literal:
        staged = posts.select("post_id", "text", *keep, sentiment_class("text", lex).alias("c"))
    else:
        # A batch can hold several deliveries of a post, so texts are scored, each once.
        texts = posts.where("text is not null").select("text", F.col("text").alias("said")).distinct()
        classes = class_by_join(texts, "text", "said", lex).withColumnRenamed("sentiment_class", "c")
        staged = posts.select("post_id", "text", *keep).join(classes, "text", "left")
    return staged.select("post_id", "text", *keep,
                         F.when(F.col("c") != 2, class_label(F.col("c"))).alias("sentiment_label"))


def targeted_sentiment(docs: DataFrame, lex: Lexicon, target: str | None = None,
                       key: str = "page_id", text: str = "text") -> DataFrame:
    """Mean sentence score of each document, or of its sentences holding ``target``."""
    if not lex.literal:
        table = sentence_table(docs.where(F.col(text).isNotNull()), key, text, lex)
        if target is not None:
            table = table.where(F.instr(F.lower("sentence"), F.lit(target.lower())) > 0)
        agg = table.groupBy(key).agg(F.count(F.lit(1)).cast("int").alias("n"), F.avg("score").alias("score"))
        joined = docs.select(key).join(agg, key, "left")
        return joined.select(key, F.coalesce("n", F.lit(0)).cast("int").alias("n_sentences"), "score",
                             class_label(score_class(F.col("score"))).alias("sentiment_label"))
    sents = sentence_scores(text, lex)
    if target is not None:
        needle = F.lit(target.lower())
        sents = F.filter(sents, lambda s: F.instr(F.lower(s["sentence"]), needle) > 0)
    scored = docs.select(key, sents.alias("s")).select(
        key, F.when(F.col("s").isNull(), 0).otherwise(F.size("s")).cast("int").alias("n_sentences"),
        F.aggregate(F.col("s.score"), F.lit(0.0), lambda a, x: a + x).alias("total"))
    score = F.when(F.col("n_sentences") > 0, F.col("total") / F.col("n_sentences"))
    return scored.select(key, "n_sentences", score.alias("score"),
                         class_label(score_class(score)).alias("sentiment_label"))


def phrase_sentiment(texts: DataFrame, phrases: DataFrame, lex: Lexicon) -> DataFrame:
    """Mean sentiment of the sentences that mention each phrase of a page.

    ``phrases`` has page_id, kind and phrase, a few for each page.  A keyword is
    mentioned by a sentence that has it as one of its words, lowercased; an entity
    by one that has it with no letter or digit on either side.
    """
    sentences = sentence_table(texts.where(F.col("text").isNotNull()), "page_id", "text", lex) \
        .select("page_id", "score", "sentence", lower_words("sentence").alias("words"))
    bound = F.lit(r"(?<![\p{L}\p{Nd}])\Q"), F.col("phrase"), F.lit(r"\E(?![\p{L}\p{Nd}])")
    mentioned = F.when(F.col("kind") == "keyword", F.array_contains("words", F.col("phrase"))) \
        .otherwise(F.contains("sentence", "phrase") & F.regexp_like("sentence", F.concat(*bound)))
    found = sentences.join(phrases, "page_id").where(mentioned).groupBy("page_id", "kind", "phrase") \
        .agg(F.count("*").alias("n_sentences"), F.avg("score").alias("score"))
    return phrases.join(found, ["page_id", "kind", "phrase"], "left").select(
        "page_id", "kind", "phrase", F.coalesce("n_sentences", F.lit(0)).alias("n_sentences"), "score",
        class_label(score_class(F.col("score"))).alias("sentiment_label"))
