"""The stages from raw documents to training pieces, on rows with repeated ids and clashing column names."""

from __future__ import annotations

import pytest

from corpus_pipeline import STAGES, known_language
from quarry.llm.storage import new_folder

COLUMNS = "doc_id long, text string, lang string, n_bytes long, kept string, lang_pred string, key long, n_chars long"
LONG = " ".join(f"word{i * 7919 % 1000}" for i in range(80))
OTHER = " ".join(f"other{i * 104729 % 1000}" for i in range(80))


def made(*rows):
    """Made-up documents (doc_id, text) with columns that operators also use."""
    return [(i, t, "en", 777, "k", "p", 5, 1) for i, t in rows]


@pytest.fixture(scope="module")
def benchmark_folder(spark):
    root = new_folder(spark, "test-benchmark")
    spark.createDataFrame([(1, "a question that nobody should have seen before the test")], "item_id long, text string") \
        .write.parquet(f"{root}/benchmark.parquet")
    return root


def kept(spark, root, stage, rows):
    docs = spark.createDataFrame(made(*rows), COLUMNS)
    out = dict(STAGES)[stage](spark, docs, root)
    assert out.columns == docs.columns
    got = out.collect()
    assert all(r[2:7] == ("en", 777, "k", "p", 5) for r in got)
    return sorted(((r.doc_id, r.text) for r in got), key=str)


def test_language_keeps_rows_with_letters(spark, benchmark_folder):
    rows = [(1, LONG), (1, OTHER), (None, LONG), (2, "12 34"), (3, None)]
    assert kept(spark, benchmark_folder, "language", rows) == sorted(rows[:3], key=str)


def test_unlabelled_documents_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 34", None), (3, None, None), (4, "日本", None)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in known_language(spark, docs, "").collect()) == [1, 4]


def test_near_duplicates_leave_other_texts_of_the_same_id(spark, benchmark_folder):
    near = LONG.replace("word0 ", "changed ", 1)
    rows = [(5, LONG), (2, near), (7, LONG), (7, OTHER), (7, OTHER), (None, LONG), (9, ""), (10, None)]
    assert kept(spark, benchmark_folder, "near duplicates", rows) == sorted([(2, near), (7, OTHER), (9, ""), (10, None)], key=str)


def test_repeated_passages_keep_characters_whole(spark, benchmark_folder):
    own = "\N{REPLACEMENT CHARACTER} stays é"
    rows = [(1, f"{LONG} é"), (2, f"{own}{LONG} è"), (3, LONG), (3, own)]
    got = kept(spark, benchmark_folder, "repeated passages", rows)
    # The cut ends within the last letter of document 2, as é and è begin with the same byte.
    assert got == sorted([(1, f"{LONG} é"), (2, own), (3, own)], key=str)


def test_benchmark_leaves_other_texts_of_the_same_id(spark, benchmark_folder):
    leak = f"{LONG} a question that nobody should have seen before the test {OTHER}"
    rows = [(1, leak), (1, LONG), (None, leak), (2, None)]
    assert kept(spark, benchmark_folder, "benchmark", rows) == sorted([(1, LONG), (2, None)], key=str)


def test_pieces_of_every_row(spark, benchmark_folder):
    docs = spark.createDataFrame(made((1, LONG), (1, OTHER), (None, None)), COLUMNS)
    rows = dict(STAGES)["pieces"](spark, docs, benchmark_folder).collect()
    assert sorted(r.n_pieces > 0 for r in rows) == [False, True, True] and all(r.restored for r in rows)
