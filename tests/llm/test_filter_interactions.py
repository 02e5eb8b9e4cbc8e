"""The filter audit against a row-by-row count."""

from __future__ import annotations

import collections
import itertools
import re

from quarry.llm.interactions import document_failures, filter_interactions, packed_outcomes, unpacked

FILTERS = "ABCDE"


def fails(text: str, earlier: set[str]) -> list[bool]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            bool(re.search("[#$%&*|]", text)), text in earlier]


def test_counts_match_a_row_by_row_count(spark):
    # Made-up texts: long and short, repetitive, in capitals, with marks, repeated, null and empty.
    words = [f"w{i}" for i in range(150)]
    texts = [" ".join(words), " ".join(words[:50] * 3), "SHOUTED " * 30, "a | b", "", None, " ".join(words), "a | b", "",
             " ".join(words).upper(), "é\x1c" * 300, " ".join(words), "x" * 5_000, "\t\n"]
    rows = [(i, t, (None, "de", "en", "")[i % 4], "p") for i, t in enumerate(texts)]
    rows += [(20, texts[0], "en", "p"), (20, texts[0], "en", "p"), (0, texts[0], "de", "p"), (None, texts[0], "en", "p")]
    labels = [(0, 1, 0), (1, 1, 1), (2, 0, 1), (6, 1, 1), (6, 1, 1), (7, None, 1), (99, 1, 1), (None, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, part string")
    got = filter_interactions(document_failures(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")), FILTERS)

    want: dict = collections.defaultdict(lambda: [0] * 6)
    shapley: dict = collections.Counter()
    good, toxic = {i for i, q, _ in labels if q}, {i for i, _, t in labels if t}
    for doc_id, text, lang, _ in rows:
        failed = fails(text or "", {t or "" for i, t, *_ in rows if None not in (i, doc_id) and i < doc_id})
        for order in itertools.permutations(range(5)):
            gone = False
            for step, f in enumerate(order, 1):
                now = failed[f] and not gone
                cell = want[lang or "", "".join(FILTERS[i] for i in order), step]
                for k, true in enumerate((not (gone or failed[f]), now, failed[f] and gone, failed[f] and sum(failed) == 1,
                                          now and doc_id is not None and doc_id in good, now and doc_id is not None and doc_id in toxic)):
                    cell[k] += true
                shapley[lang or "", f] += now
                gone = gone or failed[f]
    rows = {(r.part, r.filter_order, r.step): [*r[3:]] for r in got.collect()}
    assert len(rows) == got.count() == 3 * 600
    assert rows == {k: [*v, shapley[k[0], FILTERS.index(k[1][k[2] - 1])]] for k, v in want.items()}


def test_fields_hold_very_large_counts():
    total = sum(2**57 * packed_outcomes(mask, 5) for mask in range(32))
    # Half of all masks fail the first filter of an order.
    assert unpacked(total, 5)[:, 0, 1].tolist() == [16 * 2**57] * 120


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_interactions(document_failures(docs, labels), FILTERS).count() == 0
