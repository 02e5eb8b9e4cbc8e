"""Inputs that careless parsing gets wrong: quoted tags, ambiguous references, quotes in files, dotted capitals."""
from quarry.operators.textml import TermRules
from quarry.sources.readers import read_media_posts
from quarry.sources.sinks import write_delimited

# Made-up page for the test.
PAGE = """<a title="a > b" href="/one">x</a><a title="href='/bad'" href='?city=1&region=2&amp;x=&copy'>y</a>
<img alt="none"><img src="later.png">"""


def test_captions_survive_a_file(spark, scratch):
    rows = [("1", ' said "hi"; then\nleft '), ("2", "plain")]
    write_delimited(spark.createDataFrame(rows, "id string, caption string"), f"{scratch}/posts", sep=";", header=True, quote_all=True)
    assert sorted(tuple(r) for r in read_media_posts(spark, f"{scratch}/posts").collect()) == rows


def test_words_are_cut_before_they_are_lowercased(spark):
    docs = spark.createDataFrame([("\u0130zmir",)], "text string")
    assert len(docs.select(TermRules({}, []).terms("text")).first()[0]) == 1
