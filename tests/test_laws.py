"""Laws the jobs' results must satisfy where no exact answer is fixed."""

import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from quarry.functions.sentiment import Lexicon
from quarry.plans import audio, feeds, images, motion, ratings, text
from quarry.sources.tables import load

LETTERS = re.compile(r"[^\W\d_]+")


def test_als_fit_laws(spark, sf001):
    r = ratings.als_rating_fit(spark, sf001).first()
    valid = ratings.ratings_ingest(spark, sf001)
    var = valid.agg(F.var_pop("rating")).first()[0]
    assert r.n_scored == valid.count() and r.mse < var and abs(r.rmse - r.mse ** 0.5) < 1e-12


def test_tuned_list_laws(spark, sf001):
    top = ratings.tuned_restaurant_recommendation(spark, sf001).orderBy("rank_no").collect()
    rated = {r.item_id for r in load(spark, sf001, "ratings").where("user_id = 2147483651").collect()}
    names = {r.item_id: r.name for r in load(spark, sf001, "restaurants").collect()}
    assert [r.rank_no for r in top] == list(range(1, len(top) + 1)) and len(top) == 5
    assert all(r.item_id not in rated and names[r.item_id] == r.name for r in top)
    assert all(a.predicted >= b.predicted for a, b in zip(top, top[1:]))


def test_media_recommendation_laws(spark, sf001):
    recs = feeds.media_sentiment_recommendation(spark, sf001).orderBy("user_bucket", "rank_no").collect()
    by_user = defaultdict(list)
    for r in recs:
        by_user[r.user_bucket].append(r)
    for rows in by_user.values():
        assert [r.rank_no for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 5
        assert all(a.predicted >= b.predicted for a, b in zip(rows, rows[1:]))


def test_media_post_ratings_brute_force(spark, sf001):
    lex = Lexicon.from_table(load(spark, sf001, "lexicon"))
    posts = feeds.media_collection(spark, sf001).collect()
    want = {}
    for p in posts:
        name = re.sub(r"[^a-zA-Z]", "", p.username or "").lower()
        if not name or p.caption is None:
            continue
        cap = re.sub(r"[^a-zA-Z]", " ", p.caption).lower()
        words = LETTERS.findall(cap)
        if not words:
            continue
        score = sum(-lex.weights.get(w, 0.0) if i > 0 and words[i - 1] in lex.negators else lex.weights.get(w, 0.0)
                    for i, w in enumerate(words))
        cls = 0 if score <= -2 else 1 if score < 0 else 2 if score == 0 else 3 if score < 2 else 4
        want[p.media_id] = (ord(name[0]) - 96, p.tag_id, cls + 1.0)
    got = {r.media_id: (r.user_bucket, r.tag_id, r.rating) for r in feeds.media_post_ratings(spark, sf001).collect()}
    assert got == want


def test_image_tag_ranking_laws(spark, sf001):
    rows = images.rank_image_tags(spark, sf001).collect()
    per_image = defaultdict(list)
    for r in rows:
        per_image[r.image_id].append(r)
    for ranked in per_image.values():
        assert len(ranked) == 6 and abs(sum(r.probability for r in ranked) - 1.0) < 1e-9
        top = sorted(ranked, key=lambda r: r.rank)
        assert all(a.probability >= b.probability for a, b in zip(top, top[1:]))


def test_vocabulary_within_data_range(spark, sf001):
    rows = images.visual_vocabulary(spark, sf001).collect()
    assert rows and all(0.0 <= v <= 255.0 and np.isfinite(v) for r in rows for v in r.centre)
    assert [r.centre_id for r in sorted(rows, key=lambda r: r.centre_id)] == list(range(len(rows)))


def test_pca_kmeans_converged(spark, sf001):
    scores = motion.pca_scores(spark, sf001).toPandas()
    assigned = motion.pca_kmeans(spark, sf001).toPandas().merge(scores, on="reading_id")
    x = assigned[["pc1", "pc2"]].to_numpy()
    ids = sorted(assigned.cluster.unique())
    centres = np.array([x[assigned.cluster.to_numpy() == c].mean(axis=0) for c in ids])
    nearest = np.array(ids)[np.argmin(((x[:, None, :] - centres[None]) ** 2).sum(-1), axis=1)]
    assert (nearest == assigned.cluster.to_numpy()).mean() > 0.999


def test_corpus_classification_is_deterministic(spark, sf001):
    a = sorted(tuple(r) for r in text.classify_corpus(spark, sf001).collect())
    b = sorted(tuple(r) for r in text.classify_corpus(spark, sf001).collect())
    assert a == b and a


def test_lpc_matches_numpy(spark, sf001):
    clips = load(spark, sf001, "audio_clips").toPandas()
    got = {r.clip_id: r.coefficients for r in audio.lpc(spark, sf001).collect()}
    for cid, s in zip(clips.clip_id, clips.samples):
        if s is None or len(s) < 11:
            assert cid not in got
            continue
        x = np.asarray(s, dtype=np.float64)
        r = np.array([np.dot(x[: len(x) - j], x[j:]) for j in range(11)])
        if r[0] == 0:
            assert got[cid] is None
            continue
        mat = np.array([[r[abs(i - j)] for j in range(10)] for i in range(10)])
        assert np.allclose(got[cid], np.linalg.solve(mat, r[1:]), rtol=1e-6, atol=1e-9)


def test_recommendation_outbox_lines(spark, sf001):
    from quarry.session import stage_dir
    from quarry.sources.tables import table_path
    top = ratings.tuned_restaurant_recommendation(spark, sf001).orderBy("rank_no").collect()
    out = stage_dir(spark, "tuned_restaurant_recommendation", table_path(sf001, "ratings"), table_path(sf001, "restaurants"))
    lines = [r.value for r in spark.read.text(f"{out}/outbox").collect()]
    assert lines == [f"{r.rank_no:2d}: {r.name}" for r in top]


def test_grouped_rating_summary(spark, sf001):
    from quarry.operators.ratings import rating_summary
    df = load(spark, sf001, "ratings")
    per_source = rating_summary(df, by=["source"]).collect()
    assert sum(r.n_ratings for r in per_source) == df.count()


def test_hashtag_sentiment_brute_force(spark, sf001):
    from quarry.plans import sentiment
    lex = Lexicon.from_table(load(spark, sf001, "lexicon"))

    def classify(text):
        best = None
        for piece in re.split(r"[.!?\r\n]+", text):
            if not LETTERS.search(piece):
                continue
            words = LETTERS.findall(piece.lower())
            score = sum(-lex.weights.get(w, 0.0) if i > 0 and words[i - 1] in lex.negators else lex.weights.get(w, 0.0)
                        for i, w in enumerate(words))
            if best is None or len(piece.strip()) > best[0]:
                best = (len(piece.strip()), score)
        if best is None:
            return None
        s = best[1]
        return 0 if s <= -2 else 1 if s < 0 else 2 if s == 0 else 3 if s < 2 else 4

    latest = {}
    for r in load(spark, sf001, "posts").collect():
        version = (r.received_at, r.retweet_count is not None, r.retweet_count or 0)
        if r.post_id not in latest or version > latest[r.post_id][0]:
            latest[r.post_id] = (version, r.text)
    per_tag = defaultdict(list)
    for _, text in latest.values():
        if text is None:
            continue
        c = classify(text)
        for tag in {t for t in text.split(" ") if t.startswith("#")}:
            per_tag[tag].append(c)
    got = {r.tag: r for r in sentiment.hashtag_sentiment(spark, sf001).collect()}
    assert set(got) == set(per_tag)
    for tag, classes in per_tag.items():
        scored = [c for c in classes if c is not None]
        r = got[tag]
        assert (r.n_posts, r.n_scored) == (len(classes), len(scored))
        if scored:
            assert abs(r.mean_rating - (sum(scored) / len(scored) + 1)) < 1e-9
            assert abs(r.positive_share - sum(c >= 3 for c in scored) / len(scored)) < 1e-9
