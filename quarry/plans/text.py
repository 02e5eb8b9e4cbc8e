"""Corpus jobs: labels, tokens, TF, TF-IDF and the topic classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import textml as TM
from quarry.operators.metrics import accuracy, confusion_matrix
from quarry.session import stage_dir
from quarry.sources.sinks import completed, write_report
from quarry.sources.tables import load, table_path

CORPUS_LABELS_SQL = """
select doc_id, string_split(path, '/')[2] as split,
       case when string_split(path, '/')[-2] in ('Movies', 'Restaurants', 'Sports')
            then string_split(path, '/')[-2] end as label,
       cast(case string_split(path, '/')[-2] when 'Movies' then 0 when 'Restaurants' then 1
            when 'Sports' then 2 end as integer) as label_index,
       string_split(path, '/')[-1] as file_name
from corpus_files
"""

TOKENS_SQL = r"""
with lem as (
  select lower(regexp_replace(word, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) as w, min(lower(target)) as t
  from lexicon where list = 'lemma' and target is not null group by 1),
stops as (
  select distinct lower(regexp_replace(word, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) as w
  from lexicon where list = 'stop'),
raw as (
  select doc_id, regexp_extract_all(lower(text), '\p{L}+') as toks from corpus_files where text is not null),
tok as (select doc_id, unnest(toks) as tok, unnest(range(1, len(toks) + 1)) as pos from raw),
lemm as (select doc_id, pos, coalesce(lem.t, tok) as term from tok left join lem on lem.w = tok.tok),
kept as (select * from lemm where length(term) > 2 and term not in (select w from stops)),
tokens as (
  select doc_id, cast(row_number() over (partition by doc_id order by pos) as integer) as position,
         term as token from kept)
"""

CORPUS_TOKENS_SQL = TOKENS_SQL + "select * from tokens"

TERM_FREQUENCIES_SQL = TOKENS_SQL + "select doc_id, token as term, count(*) as tf from tokens group by all"

TF_IDF_CTE_SQL = TOKENS_SQL + """
, tf as (select doc_id, token as term, count(*) as tf from tokens group by all),
parts as (select doc_id, string_split(path, '/')[2] as split,
                 case when string_split(path, '/')[-2] in ('Movies', 'Restaurants', 'Sports')
                      then string_split(path, '/')[-2] end as label from corpus_files),
ntrain as (select count(*) as n from parts where split = 'train'),
dfs as (select term, count(*) as df from tf join parts using (doc_id) where split = 'train' group by term),
w as (
  select tf.doc_id, tf.term, tf.tf, ln((ntrain.n + 1.0) / (coalesce(dfs.df, 0) + 1)) as idf
  from tf cross join ntrain left join dfs using (term)),
weights as (
  select doc_id, term, tf, idf, tf * idf as weight,
         case when sum(tf * idf * tf * idf) over (partition by doc_id) > 0
              then tf * idf / sqrt(sum(tf * idf * tf * idf) over (partition by doc_id)) end as norm_weight
  from w)
"""

TF_IDF_SQL = TF_IDF_CTE_SQL + "select * from weights"

NAIVE_BAYES_TEXT_MODEL_SQL = TF_IDF_CTE_SQL + """
, labelled as (select doc_id, label from parts where split = 'train' and label is not null),
labels as (select * from (values ('Movies'), ('Restaurants'), ('Sports')) t(label)),
lw as (select l.label, w.term, w.weight from weights w join labelled l using (doc_id)),
totals as (select labels.label, coalesce(sum(lw.weight), 0) as total from labels left join lw using (label)
           group by labels.label),
terms as (select distinct term from lw),
wct as (select label, term, sum(weight) as w from lw group by all),
priors as (select labels.label, null::varchar as term,
                  ln((count(labelled.doc_id) + 1.0) / ((select count(*) from labelled) + 3)) as log_prob
           from labels left join labelled using (label) group by labels.label)
select * from priors
union all
select t.label, terms.term, ln((coalesce(wct.w, 0) + 1) / (t.total + 1048576)) as log_prob
from totals t cross join terms left join wct on wct.label = t.label and wct.term = terms.term
"""


# Scores of test files under the closed-form model: prior + sum of weight * log probability,
# unseen terms at the smoothed zero-weight value; the first label in name order wins ties.
NB_SCORES_SQL = TF_IDF_CTE_SQL + r"""
, labelled as (select doc_id, label from parts where split = 'train' and label is not null),
labels as (select * from (values ('Movies', 0), ('Restaurants', 1), ('Sports', 2)) t(label, pos)),
lw as (select l.label, w.term, w.weight from weights w join labelled l using (doc_id)),
totals as (select labels.label, labels.pos, coalesce(sum(lw.weight), 0) as total
           from labels left join lw using (label) group by labels.label, labels.pos),
wct as (select label, term, sum(weight) as w from lw group by all),
priors as (select labels.label, ln((count(labelled.doc_id) + 1.0) / ((select count(*) from labelled) + 3)) as prior
           from labels left join labelled using (label) group by labels.label),
docs as (select doc_id from corpus_files c join parts using (doc_id) where split = 'test' and c.text is not null),
dw as (select w.doc_id, w.term, w.weight from weights w join docs using (doc_id)),
scores as (
  select d.doc_id, t.label, t.pos,
         p.prior + coalesce(sum(dw.weight * ln((coalesce(wct.w, 0) + 1) / (t.total + 1048576))), 0) as score
  from docs d cross join totals t join priors p on p.label = t.label
  left join dw on dw.doc_id = d.doc_id
  left join wct on wct.label = t.label and wct.term = dw.term
  group by d.doc_id, t.label, t.pos, p.prior, t.total),
predicted as (select doc_id, arg_max(label, (score, -pos)) as predicted from scores group by doc_id)
"""

CLASSIFY_CORPUS_SQL = NB_SCORES_SQL + "select doc_id, predicted from predicted"

TEXT_CLASSIFIER_TRAINING_SQL = NB_SCORES_SQL + """
select p2.label as actual, predicted, count(*) as n
from predicted join parts p2 using (doc_id) where p2.label is not null group by all
"""


def _inputs(spark, root):
    return load(spark, root, "corpus_files"), TM.TermRules.from_lexicon(load(spark, root, "lexicon"))


def corpus_labels(spark: SparkSession, root: str) -> DataFrame:
    """Split, topic label, label index and file name of every corpus file."""
    return TM.path_parts(load(spark, root, "corpus_files"))


def corpus_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Lemmatised, filtered lowercase tokens of every corpus file, numbered."""
    corpus, rules = _inputs(spark, root)
    return TM.corpus_tokens(corpus, rules)


def term_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Count of every term in every corpus file."""
    corpus, rules = _inputs(spark, root)
    return TM.term_frequencies(corpus, rules)


def tf_idf(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF weight of every term in every file, with IDF learnt on training files."""
    corpus, rules = _inputs(spark, root)
    tf = TM.term_frequencies(corpus, rules).persist()
    train = TM.path_parts(corpus).where(F.col("split") == "train")
    idf, n_train = TM.fit_idf(tf, train)
    return TM.tf_idf(tf, idf, n_train).select("doc_id", "term", "tf", "idf", "weight", "norm_weight")


def naive_bayes_text_model(spark: SparkSession, root: str) -> DataFrame:
    """Closed-form naive Bayes parameters (priors and per-term log probabilities)."""
    corpus, rules = _inputs(spark, root)
    return TM.fit_text_model(corpus, rules).params


def _classifier_dir(spark: SparkSession, root: str) -> str:
    return stage_dir(spark, "text_classifier", table_path(root, "corpus_files"), table_path(root, "lexicon"))


def model_dir(spark: SparkSession, root: str) -> str:
    """Folder of the saved topic classifier for the corpus under ``root``."""
    return f"{_classifier_dir(spark, root)}/model"


def text_classifier_training(spark: SparkSession, root: str) -> DataFrame:
    """Fit on labelled training files, save the model, evaluate on test files."""
    corpus, rules = _inputs(spark, root)
    model = TM.fit_text_model(corpus, rules)
    path = model_dir(spark, root)
    model.save(path)
    model = TM.TextModel.load(spark, path)
    parts = TM.path_parts(corpus)
    test = corpus.where(F.col("text").isNotNull()).join(
        parts.where((F.col("split") == "test") & F.col("label").isNotNull()).select("doc_id", "label"), "doc_id")
    pairs = model.predict(test, rules).join(test.select("doc_id", F.col("label").alias("actual")), "doc_id") \
        .checkpoint(eager=True)
    write_report(spark, f"{_classifier_dir(spark, root)}/report", accuracy=accuracy(pairs), n_test=pairs.count())
    return confusion_matrix(pairs).select("actual", "predicted", "n")


def load_text_model(spark: SparkSession, root: str) -> TM.TextModel:
    """The saved classifier, fitted and saved first when none is complete."""
    path = model_dir(spark, root)
    if not all(completed(spark, f"{path}/{p}") for p in ("idf", "params", "totals")):
        corpus, rules = _inputs(spark, root)
        TM.fit_text_model(corpus, rules).save(path)
    return TM.TextModel.load(spark, path)


def classify_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Predicted topic of every test file with text, whatever its folder."""
    corpus, rules = _inputs(spark, root)
    model = load_text_model(spark, root)
    parts = TM.path_parts(corpus)
    test = corpus.where(F.col("text").isNotNull()).join(parts.where(F.col("split") == "test").select("doc_id"),
                                                        "doc_id", "left_semi")
    return model.predict(test, rules)
