"""The training-text operators against brute force, round trips and odd rows."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import queries, repeats
from quarry.llm.arrowtext import RunMemory
from quarry.llm.chat import chat_digest, format_chats
from quarry.llm.decontamination import find_contained
from quarry.llm.hamming import nearest_codes
from quarry.llm.jaccard import jaccard_components
from quarry.llm.language import fit_languages, identify_languages
from quarry.llm.pieces import decode_pieces, encode_pieces, piece_round_trip
from quarry.llm.repeats import blind_trie, remove_repeats
from quarry.llm.shards import shard_documents
from quarry.llm.shared_hashes import shared_hashes
from quarry.llm.storage import new_folder
from quarry.llm.token_files import EliasFano, encoder, read_token_files, write_token_files
from quarry.llm.toxicity import fit_toxicity, score_toxicity

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_texts() -> list[str | None]:
    """Made-up texts: random words, exact and near copies, shared passages, and odd ones."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7)))
    texts = [" ".join(word() for _ in range(rng.randint(30, 200))) for _ in range(40)]
    passage = " ".join(word() for _ in range(60))
    near = [t.replace(t.split()[10], "changed", 1) for t in texts[:10]]
    return [*texts, *near, *texts[:5], *[f"{t} {passage} {word()}" for t in texts[20:30]], passage, "one two", "one two",
            None, "", " \n\t", "a", "Don't▁ 日本 🙂 \x1c x", "ab " * 3000, "x" * 500]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(made_texts())), "doc_id long, text string").repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


def test_elias_fano():
    for values in ([], [0], [5, 5, 9], sorted(random.Random(1).randrange(10**12) for _ in range(2000)), [*range(700), 10**9]):
        coded, rest = EliasFano.from_bytes(memoryview(EliasFano.encode(np.array(values, np.uint64)).to_bytes()))
        assert coded.decode().tolist() == [coded.select(i) for i in range(len(values))] == values and not len(rest)


def test_token_files_hold_what_the_tokenizer_gives(spark, docs):
    path = new_folder(spark, "test-tokens")
    write_token_files(docs, path, TOKENIZER, end_id=1, tokens_per_file=3_000)
    start = 0
    for row, text in zip(read_token_files(spark, path).orderBy("doc_id").collect(), made_texts(), strict=True):
        ids = [*encoder(TOKENIZER).tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_shards_are_the_smallest_possible(docs):
    rows = shard_documents(docs, 4).toPandas().merge(docs.toPandas(), on="doc_id")
    rows["text"] = rows.text.fillna("")
    groups = rows.groupby("text").agg(first=("doc_id", "min"), size=("size", "sum")).sort_values("first")["size"].tolist()

    def shards(capacity: int) -> int:
        n, held = 1, 0
        for size in groups:
            n, held = (n + 1, size) if held + size > capacity else (n, held + size)
        return n

    least = next(c for c in range(max(groups), sum(groups) + 1) if shards(c) <= 4)
    assert rows.groupby("shard")["size"].sum().max() == least
    assert (rows.groupby("text").shard.nunique() == 1).all()
    assert all(sorted(g) == list(range(len(g))) for _, g in rows.groupby("shard").slot)


def test_pieces_give_the_text_back(docs):
    rows = piece_round_trip(docs, queries.piece_model()).collect()
    assert len(rows) == docs.count() and all(r.restored for r in rows)


def test_pieces_score_best(spark):
    model = queries.piece_model()
    score = {p: s for p, s in zip(model.pieces, model.scores.tolist(), strict=True)}
    texts = ["the cat sat on it", " two  spaces ", "naïve 日本 🙂", "aaaaaaaaaa", "unbelievably"]

    def best(data: bytes) -> float:
        """Highest score of any way to cut the bytes."""
        at = [0.0] + [-math.inf] * len(data)
        for i in range(len(data)):
            for j in range(i + 1, len(data) + 1):
                at[j] = max(at[j], at[i] + score.get(data[i:j], -math.inf))
            char = len(data[i:].decode("utf-8", "ignore")[:1].encode()) if data[i] & 0xC0 != 0x80 else 0
            if char:
                at[i + char] = max(at[i + char], at[i] + model.unknown)
        return at[-1]

    spelled, byte = dict(zip(model.ids.tolist(), model.pieces, strict=True)), {i: b for b, i in enumerate(model.byte_ids.tolist())}
    for row in encode_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect():
        own = bytes(byte[i] for i in row.pieces if i in byte).decode()
        total = sum(score[spelled[i]] for i in row.pieces if i not in byte) + model.unknown * len(own)
        assert math.isclose(total, best(f" {texts[row.doc_id]}".encode())), texts[row.doc_id]


def test_pieces_decode(docs):
    model = queries.piece_model()
    back = {r.doc_id: r.text for r in decode_pieces(encode_pieces(docs, model), model).collect()}
    assert back == {i: t or "" for i, t in enumerate(made_texts())}


def test_run_memory_is_bounded():
    memory, learnt = RunMemory(limit=100_000), []
    for i in range(50):
        runs = [b"common", *[f"run {i} {j}".encode() for j in range(100)]]
        assert memory.recall(pa.array(runs), lambda new: learnt.extend(new) or [r[::-1] for r in new]) == [r[::-1] for r in runs]
        assert len(memory.recent) + len(memory.older) < 800
    assert learnt.count(b"common") == 1


def test_blind_trie_sorts():
    rng = random.Random(3)
    for _ in range(200):
        strings = [bytes(rng.choice(b"ab") for _ in range(5)) for _ in range(rng.randint(1, 40))]
        classes = blind_trie(strings)
        assert [strings[c[0]] for c in classes] == sorted(set(strings))
        assert sorted(i for c in classes for i in c) == list(range(len(strings)))


@pytest.mark.parametrize("common", [repeats.COMMON, 4])
def test_repeats_are_removed_byte_by_byte(docs, monkeypatch, common):
    monkeypatch.setattr(repeats, "COMMON", common)
    got = {r.doc_id: r for r in remove_repeats(docs).collect()}
    seen: dict[bytes, int] = {}
    for i, text in enumerate(made_texts()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 49):
            if seen.setdefault(data[at:at + 50], i) < i:
                gone[at:at + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = sum(1 for part in bytes(gone).split(b"\0") if part)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (len(data), sum(gone), spans, kept)


def test_common_phrase_is_compared_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(repeats, "COMMON", 200)
    # Made-up texts: a phrase of 45 bytes that all share, between digits of their own.
    own, phrase = F.sha2(F.col("id").cast("string"), 256), F.lit(" all rights reserved by the owners of this pa")
    docs = spark.range(5_000).select(F.col("id").alias("doc_id"), F.concat(F.substring(own, 1, 30), phrase, F.substring(own, 31, 30)).alias("text"))
    anchors = shared_hashes(docs, repeats.text_anchors).select("doc_id", F.col("hashes").alias("_hashes"))
    texts = docs.withColumn("_own", F.hash("text")).join(anchors, "doc_id")
    sent = repeats.sent_stretches(texts, repeats.common_anchors(docs)).groupBy("part").agg(F.sum("size").alias("size")).toPandas()["size"]
    assert sent.max() < 0.1 * sent.sum()


def test_blocks_do_not_depend_on_the_order_of_rows(spark):
    # Made-up texts of over 1 MB in all, so that there are several blocks.
    docs = spark.range(3_000).select(F.col("id").alias("doc_id"), F.repeat(F.sha2((F.col("id") % 1_000).cast("string"), 512), 4).alias("text"))
    anchors = shared_hashes(docs, repeats.text_anchors).select("doc_id", F.col("hashes").alias("_hashes"))
    texts = docs.withColumn("_own", F.hash("text")).join(anchors, "doc_id").cache()
    one, other = (repeats.sent_stretches(texts.coalesce(1).sortWithinPartitions(F.xxhash64("doc_id", F.lit(seed))), np.zeros(0, np.uint64)).collect() for seed in (1, 2))
    assert len({r.block for r in one}) > 1 and one == other


def test_repeats_with_odd_ids(spark):
    a, b = (" ".join(f"{w}{i}" for i in range(30)) for w in ("left", "right"))
    rows = [(2, a), (2, b), (2, b), (1, f"{b} end"), (None, a), (3, f"{a} {a}"), (3, None)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in got) == sorted(
        [(2, len(a), 0), (2, len(b), len(b)), (2, len(b), len(b)), (1, len(b) + 4, 0), (0, len(a), 0), (3, 2 * len(a) + 1, 2 * len(a)), (3, 0, 0)])


@pytest.mark.parametrize("family_block", [2_000, 3])
def test_jaccard_components_match_all_pairs(docs, family_block):
    sets = []
    for text in made_texts():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    least = list(range(len(sets)))
    for _ in sets:
        for a, b in ((a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])):
            least[a] = least[b] = min(least[a], least[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(docs, family_block).collect()}
    assert got == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, least, strict=True))}


def test_near_copies_of_one_text_across_blocks(spark):
    """Made-up near copies, each with a word of its own, a text with many copies, and repeated ids: 5 links both of its texts."""
    words = [f"w{i}" for i in range(80)]
    near = [(i, " ".join([*words[:i], f"own{i}", *words[i + 1:]])) for i in range(60)]
    rows = [*near, *[(100 + i, near[0][1]) for i in range(300)], (5, "something else altogether"), near[7], (500, "a b c d e f g")]
    got = jaccard_components(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), 7).collect()
    assert len(got) == len(rows)
    assert collections.Counter(r.component_id for r in got) == {0: 362, 500: 1}


def test_contained_items_match_all_pairs(spark):
    """Made-up items of 1 to 300 words in documents that hold all, most or little of them."""
    rng = random.Random(3)
    items = [[f"t{rng.randrange(5000)}" for _ in range(n)] for n in (1, 2, 4, 5, 6, 9, 14, 30, 31, 64, 120, 300)]
    texts = [["x", *item[:int(len(item) * part)], "y", *item[int(len(item) * part) + skip:], "z"]
             for item in items for part in (0, 0.1, 0.5, 0.9, 1) for skip in (0, 1, 3)]
    texts += [sum(items, []), [], ["x"] * 9]

    def shingles(words, n):
        return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}

    want = set()
    for i, item in enumerate(items):
        own = shingles(item, min(5, len(item)))
        want |= {(d, i, len(own & shingles(t, min(5, len(item)))), len(own)) for d, t in enumerate(texts)
                 if 10 * len(own & shingles(t, min(5, len(item)))) >= 8 * len(own)}
    frame = lambda rows, key: spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], f"{key} long, text string")
    got = [tuple(r) for r in find_contained(frame(texts, "doc_id"), frame(items, "item_id")).collect()]
    assert len(got) == len(want) and set(got) == want


def test_contained_items(spark, docs):
    texts = made_texts()
    items = spark.createDataFrame([(0, " ".join(texts[3].split()[5:30]).upper().replace("É", "é")), (1, None), (2, ""), (3, "one two"), (4, "not in there at all, never")],
                                  "item_id long, text string")
    found = collections.defaultdict(set)
    for row in find_contained(docs, items).collect():
        found[row.item_id].add(row.doc_id)
    assert found[0] >= {3} and found[3] == {i for i, t in enumerate(texts) if t and "one two" in t} and set(found) == {0, 3}


def test_chat_reads_back(spark):
    # Made-up turns, some with the template's own marks in them.
    turns = [(1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "a <\\|b| <\\\\| c<"), (2, 0, "assistant", None),
             (2, 0, "assistant", None), (3, 1, None, "x"), (3, 0, "sys\\n\ntem", "\n\n")]
    got = {r.conv_id: r for r in chat_digest(format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))).collect()}
    for conv in (1, 2, 3):
        own = sorted((t, r or "", x or "") for c, t, r, x in turns if c == conv)
        loss = "".join(x for _, r, x in own if r == "assistant")
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        assert (got[conv].n_turns, got[conv].loss_chars, got[conv].loss_sha256) == (len(own), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert [got[c].in_order for c in (1, 2, 3)] == [True, False, False]


def test_nearest_codes_match_all_distances(spark):
    rng = np.random.default_rng(5)
    vectors = [*rng.normal(size=(150, 32)).tolist(), *[[1.0] * 32] * 30]
    frame = spark.createDataFrame([*enumerate(vectors), (999, None), (998, [])], "id long, vector array<double>")
    got = collections.defaultdict(list)
    for r in nearest_codes(frame, frame.where("id % 50 = 0"), 5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.distance, r.neighbour_id))
    bits = np.array(vectors) > 0
    for q in range(0, 180, 50):
        assert got[q] == sorted((int(d), i) for i, d in enumerate((bits != bits[q]).sum(axis=1)) if i != q)[:5]


def test_models_on_held_out_documents(spark, sf0001):
    rows = queries.languages(spark, sf0001).where("held_out").join(queries.table(spark, sf0001, "documents").select("doc_id", "lang"), "doc_id")
    assert rows.where(F.col("lang_pred") == F.col("lang")).count() >= 0.9 * rows.count()
    # Made-up labels: one word decides.
    made = [(f"some words {i} and {'vile' if i % 4 == 0 else 'nice'} things {i * 7}", int(i % 4 == 0)) for i in range(400)]
    model = fit_toxicity(spark.createDataFrame(made, "text string, label int"))
    ask = spark.createDataFrame([(1, "other vile text"), (2, "other nice text"), (3, None)], "doc_id long, text string")
    score = {r.doc_id: r.score for r in score_toxicity(ask, model).collect()}
    assert score[1] > score[2] and 0 <= score[3] <= 1


def test_rare_language_leaves_the_others_whole(spark):
    # Made-up texts: 100 in one language, three short ones in another.
    many = [(i, " ".join(f"word{i * j}" for j in range(60)), "aa") for i in range(100)]
    few = [(200 + i, f"rare text {i} " * 20, "bb") for i in range(3)]
    learnt = fit_languages(spark.createDataFrame(many + few, "doc_id long, text string, lang string")).texts
    assert len(learnt["aa"]) >= 30_000 and all(t.encode() in learnt["bb"] for _, t, _ in few)


def test_empty_tables(spark, nothing):
    write_token_files(nothing, path := new_folder(spark, "test-no-tokens"), TOKENIZER, end_id=1)
    assert read_token_files(spark, path).count() == piece_round_trip(nothing, queries.piece_model()).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    vectors = spark.createDataFrame([], "id long, vector array<double>")
    assert chat_digest(format_chats(turns)).count() == nearest_codes(vectors, vectors, 3).count() == 0
    assert identify_languages(nothing, fit_languages(nothing)).count() == 0
    assert jaccard_components(nothing).count() == remove_repeats(nothing).count() == shard_documents(nothing, 3).count() == 0
    assert find_contained(nothing, nothing.withColumnRenamed("doc_id", "item_id")).count() == 0
