"""Text classification: labelled corpus -> terms -> TF-IDF -> naive Bayes.

Tokenising, lemmatising and stop-word removal are row-local array functions
over size-checked lexicon literals, so no shuffle happens until terms are
counted.  The naive Bayes model is a table (label, term, log_prob) computed
in closed form with Spark aggregates; scoring a document is a join of its
term weights to that table, so both fitting and scoring scale with the data
and the model never has to fit on the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import LETTER_RUN, strip_ws
from quarry.operators.sizing import LITERAL_ROWS, literal_array, literal_map, maybe_broadcast

# The three topic labels, in alphabetical order (their index is the position).
LABELS = ["Movies", "Restaurants", "Sports"]
# Size of the hashed feature space the smoothing denominator assumes (2^20).
FEATURE_SPACE = 1 << 20


def path_parts(corpus: DataFrame) -> DataFrame:
    """split, label (known topics only), label_index and file_name from path."""
    parts = F.split("path", "/")
    parent = F.try_element_at(parts, F.lit(-2))
    label = F.when(parent.isin(*LABELS), parent)
    index = F.array_position(literal_array(LABELS), label) - 1
    return corpus.select("doc_id", F.try_element_at(parts, F.lit(2)).alias("split"), label.alias("label"),
                         F.when(label.isNotNull(), index).cast("int").alias("label_index"),
                         F.try_element_at(parts, F.lit(-1)).alias("file_name"))


@dataclass
class TermRules:
    """Lemma and stop-word lists for turning text into terms.

    Small lists (the usual case) are embedded as literals and applied
    row-locally; lists above the literal bound stay tables and are applied
    with size-checked joins instead (``lemmas``/``stops`` are then None).
    """
    lemmas: dict[str, str] | None
    stops: list[str] | None
    lemma_table: DataFrame | None = None
    stop_table: DataFrame | None = None

    @classmethod
    def from_lexicon(cls, lexicon: DataFrame, max_literal: int = LITERAL_ROWS) -> "TermRules":
        word = F.lower(strip_ws("word"))
        lemmas = lexicon.where((F.col("list") == "lemma") & F.col("target").isNotNull()) \
            .groupBy(word.alias("w")).agg(F.min(F.lower("target")).alias("t"))
        stops = lexicon.where(F.col("list") == "stop").select(word.alias("w")).distinct()
        small_lemmas = lemmas.limit(max_literal + 1).collect()
        small_stops = stops.limit(max_literal + 1).collect()
        if len(small_lemmas) <= max_literal and len(small_stops) <= max_literal:
            return cls({r.w: r.t for r in small_lemmas}, sorted(r.w for r in small_stops))
        return cls(None, None, lemmas, stops)

    def terms(self, text) -> Column:
        """Letter runs, lowercased, lemmatised, then longer than 2 and not stop words."""
        if self.lemmas is None:
            raise ValueError("word lists too large for literals; use explode_terms")
        col = F.col(text) if isinstance(text, str) else text
        lemma_map = literal_map(sorted(self.lemmas.items()), value_type="string")
        stops = literal_array(self.stops)
        tokens = F.transform(F.regexp_extract_all(col, F.lit(LETTER_RUN), 0), F.lower)
        lemmatised = F.transform(tokens, lambda t: F.coalesce(F.try_element_at(lemma_map, t), t))
        return F.filter(lemmatised, lambda t: (F.length(t) > 2) & ~F.array_contains(stops, t))

    def explode_terms(self, docs: DataFrame, key: str, text: str) -> DataFrame:
        """(key, pos, term) rows in text order, with either application path."""
        if self.lemmas is not None:
            return docs.select(key, F.posexplode(self.terms(text)).alias("pos", "term"))
        tokens = docs.select(key, F.posexplode(F.transform(F.regexp_extract_all(text, F.lit(LETTER_RUN), 0), F.lower))
                             .alias("pos", "tok"))
        lemmatised = tokens.join(maybe_broadcast(self.lemma_table), tokens.tok == F.col("w"), "left") \
            .select(key, "pos", F.coalesce("t", "tok").alias("term"))
        kept = lemmatised.where(F.length("term") > 2) \
            .join(maybe_broadcast(self.stop_table), F.col("term") == F.col("w"), "left_anti")
        return kept.select(key, "pos", "term")


def corpus_tokens(corpus: DataFrame, rules: TermRules) -> DataFrame:
    """Kept terms of each document, numbered from 1."""
    kept = rules.explode_terms(corpus, "doc_id", "text")
    if rules.lemmas is not None:
        position = (F.col("pos") + 1).cast("int")
    else:
        position = F.row_number().over(Window.partitionBy("doc_id").orderBy("pos")).cast("int")
    return kept.select("doc_id", position.alias("position"), F.col("term").alias("token"))


def term_frequencies(docs: DataFrame, rules: TermRules, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Count of each kept term per document."""
    return rules.explode_terms(docs, key, text).groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"))


def fit_idf(tf: DataFrame, train_docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """(term, df, idf) learnt on training documents; N counts all of them."""
    n = train_docs.count()
    df = tf.join(train_docs.select(key), key, "left_semi").groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return df.select("term", "df", F.log(F.lit(n + 1.0) / (F.col("df") + 1)).alias("idf")), n


def tf_idf(tf: DataFrame, idf: DataFrame, n_train: int, key: str = "doc_id") -> DataFrame:
    """Weights for documents of any split; unseen terms have df 0."""
    joined = tf.join(idf.select("term", "idf"), "term", "left")
    idf_col = F.coalesce(F.col("idf"), F.log(F.lit(n_train + 1.0)))
    weighted = joined.select(key, "term", "tf", idf_col.alias("idf")).withColumn("weight", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.pow("weight", 2)).over(Window.partitionBy(key)))
    return weighted.withColumn("norm_weight", F.when(norm > 0, F.col("weight") / norm))


def fit_naive_bayes(weights: DataFrame, labelled: DataFrame, key: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Closed-form multinomial naive Bayes with smoothing 1.

    Returns the parameter table (label, term, log_prob) -- priors carry a null
    term -- and the per-label weight totals W_c used for unseen terms.
    """
    spark = weights.sparkSession
    n_docs = labelled.count()
    counts = {r.label: r.n for r in labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    w = weights.join(labelled.select(key, "label"), key)
    per_term = w.groupBy("term").pivot("label", LABELS).agg(F.sum("weight")).na.fill(0.0, LABELS)
    totals = w.groupBy("label").agg(F.sum("weight").alias("total"))
    total_rows = {r.label: r.total for r in totals.collect()}
    totals_df = spark.createDataFrame([(c, float(total_rows.get(c) or 0.0)) for c in LABELS],
                                      "label string, total double")
    stacked = per_term.select("term", F.explode(F.array(*[
        F.struct(F.lit(c).alias("label"), F.col(f"`{c}`").alias("w"),
                 F.lit(float(total_rows.get(c) or 0.0)).alias("total")) for c in LABELS])).alias("s"))
    params = stacked.select(F.col("s.label").alias("label"), "term",
                            F.log((F.col("s.w") + 1) / (F.col("s.total") + FEATURE_SPACE)).alias("log_prob"))
    priors = spark.createDataFrame(
        [(c, None, math.log((counts.get(c, 0) + 1) / (n_docs + len(LABELS)))) for c in LABELS],
        "label string, term string, log_prob double")
    return priors.unionByName(params), totals_df


@dataclass
class TextModel:
    """IDF table, naive Bayes parameters and label totals, stored as tables."""
    idf: DataFrame
    n_train: int
    params: DataFrame
    totals: DataFrame

    def save(self, path: str) -> None:
        self.idf.withColumn("n_train", F.lit(self.n_train)).write.mode("overwrite").parquet(f"{path}/idf")
        self.totals.withColumn("n_train", F.lit(self.n_train)).write.mode("overwrite").parquet(f"{path}/totals")
        self.params.write.mode("overwrite").parquet(f"{path}/params")

    @classmethod
    def load(cls, spark, path: str) -> "TextModel":
        totals = spark.read.parquet(f"{path}/totals")
        n_train = totals.select("n_train").first()[0]
        return cls(spark.read.parquet(f"{path}/idf").drop("n_train"), n_train,
                   spark.read.parquet(f"{path}/params"), totals.drop("n_train"))

    def scores(self, docs: DataFrame, rules: TermRules, key: str = "doc_id", text: str = "text") -> DataFrame:
        """Per document and label the log posterior (up to a constant).

        Terms absent from the model count with the smoothed zero-weight
        parameter; documents without terms score by their priors alone.
        """
        tf = term_frequencies(docs, rules, key, text)
        weights = tf_idf(tf, self.idf, self.n_train, key).select(key, "term", "weight")
        wide = self.params.where(F.col("term").isNotNull()).groupBy("term").pivot("label", LABELS) \
            .agg(F.first("log_prob"))
        unseen = {r.label: math.log(1.0 / (r.total + FEATURE_SPACE)) for r in self.totals.collect()}
        priors = {r.label: r.log_prob for r in self.params.where(F.col("term").isNull()).collect()}
        joined = weights.join(maybe_broadcast(wide), "term", "left")
        sums = joined.groupBy(key).agg(*[
            F.sum(F.col("weight") * F.coalesce(F.col(f"`{c}`"), F.lit(unseen[c]))).alias(c) for c in LABELS])
        all_docs = docs.select(key).join(sums, key, "left")
        return all_docs.select(key, *[(F.lit(priors[c]) + F.coalesce(F.col(c), F.lit(0.0))).alias(c)
                                      for c in LABELS])

    def predict(self, docs: DataFrame, rules: TermRules, key: str = "doc_id", text: str = "text") -> DataFrame:
        s = self.scores(docs, rules, key, text)
        best = F.array_max(F.array(*[F.struct(F.col(c).alias("s"), F.lit(-i).alias("o"), F.lit(c).alias("label"))
                                     for i, c in enumerate(LABELS)]))
        return s.select(key, best["label"].alias("predicted"))

    def probabilities(self, docs: DataFrame, rules: TermRules, key: str = "doc_id", text: str = "text") -> DataFrame:
        """(key, category, probability) for every label, by a stable softmax."""
        s = self.scores(docs, rules, key, text)
        m = F.greatest(*[F.col(c) for c in LABELS])
        exps = s.select(key, *[F.exp(F.col(c) - m).alias(c) for c in LABELS])
        total = sum((F.col(c) for c in LABELS[1:]), F.col(LABELS[0]))
        probs = exps.select(key, F.explode(F.array(*[F.struct(F.lit(c).alias("category"),
                                                                (F.col(c) / total).alias("probability"))
                                                      for c in LABELS])).alias("p"))
        return probs.select(key, "p.category", "p.probability")


def fit_text_model(corpus: DataFrame, rules: TermRules) -> TextModel:
    """Fit IDF on training files and naive Bayes on labelled training files."""
    parts = path_parts(corpus)
    train = parts.where(F.col("split") == "train")
    tf = term_frequencies(corpus, rules).persist()
    idf, n_train = fit_idf(tf, train)
    idf = idf.persist()
    weights = tf_idf(tf, idf, n_train).select("doc_id", "term", "weight")
    params, totals = fit_naive_bayes(weights, train.where(F.col("label").isNotNull()))
    return TextModel(idf, n_train, params, totals)


