import pytest

from quarry.plans import text
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["corpus_labels", "corpus_tokens", "term_frequencies", "tf_idf",
                                  "naive_bayes_text_model", "classify_corpus", "text_classifier_training"])
def test_text_jobs_sql(spark, sf001, name):
    assert_same(getattr(text, name)(spark, sf001), sf001, getattr(text, name.upper() + "_SQL"))


def test_idf_fixture(spark):
    # Made-up term counts for the test.
    from quarry.operators import textml as TM
    tf = spark.createDataFrame([(1, "aaa", 1), (2, "aaa", 1), (3, "aaa", 1), (2, "bbb", 1), (3, "bbb", 1),
                                (3, "ccc", 1)], "doc_id long, term string, tf long")
    docs = spark.createDataFrame([(1,), (2,), (3,)], "doc_id long")
    idf, n = TM.fit_idf(tf, docs)
    got = {r.term: round(r.idf, 6) for r in idf.collect()}
    assert got == {"ccc": 0.693147, "bbb": 0.287682, "aaa": 0.0}


def test_classifier_accuracy(spark, sf001):
    conf = text.text_classifier_training(spark, sf001).collect()
    total = sum(r.n for r in conf)
    right = sum(r.n for r in conf if r.actual == r.predicted)
    assert total > 0 and right / total > 0.8
    preds = text.classify_corpus(spark, sf001).collect()
    assert preds and all(p.predicted in ("Movies", "Restaurants", "Sports") for p in preds)


def test_join_path_matches_literal_path(spark, sf001):
    from quarry.operators import textml as TM
    from quarry.sources.tables import load
    corpus, lexicon = load(spark, sf001, "corpus_files"), load(spark, sf001, "lexicon")
    literal = TM.TermRules.from_lexicon(lexicon)
    joined = TM.TermRules.from_lexicon(lexicon, max_literal=1)
    assert literal.lemmas is not None and joined.lemmas is None
    a = TM.corpus_tokens(corpus, literal)
    b = TM.corpus_tokens(corpus, joined)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    ta, tb = TM.term_frequencies(corpus, literal), TM.term_frequencies(corpus, joined)
    assert ta.exceptAll(tb).count() == 0 and tb.exceptAll(ta).count() == 0
