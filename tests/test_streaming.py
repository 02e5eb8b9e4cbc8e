import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quarry.operators import posts as P
from quarry.plans import social
from quarry.session import job_dir
from quarry.streaming import posts as S
from quarry.sources.tables import load
from tests.oracle import assert_same


def test_stream_jobs_equal_batch_sql(spark, sf001):
    assert_same(S.posts_upsert(spark, sf001), sf001, S.POSTS_UPSERT_SQL)
    assert_same(S.windowed_hashtag_counts(spark, sf001), sf001, social.WINDOWED_HASHTAG_COUNTS_SQL)
    assert_same(S.trending_hashtags(spark, sf001), sf001, social.TRENDING_HASHTAGS_SQL)
    assert_same(S.windowed_word_counts(spark, sf001), sf001, social.WINDOWED_WORD_COUNTS_SQL)
    assert_same(S.harvest_topic_corpus(spark, sf001), sf001, S.HARVEST_TOPIC_CORPUS_SQL)


def test_stream_sentiment_matches_batch(spark, sf001):
    from quarry.functions.sentiment import Lexicon
    from quarry.operators.sentiment import stream_labels
    lex = Lexicon.from_table(load(spark, sf001, "lexicon"))
    want = {(r.post_id, r.sentiment_label) for r in stream_labels(
        P.english_posts(load(spark, sf001, "posts")), lex).collect()}
    got = S.stream_sentiment(spark, sf001).collect()
    assert len(got) == len({r.post_id for r in got})
    assert {(r.post_id, r.sentiment_label) for r in got} == want


def test_restart_neither_loses_nor_repeats(spark, sf001, scratch):
    table = pq.read_table(os.path.join(sf001, "posts.parquet")).sort_by("received_at")
    folder = os.path.join(scratch, "posts.parquet")
    os.makedirs(folder)
    cut = [0, table.num_rows // 3, 2 * table.num_rows // 3, table.num_rows]
    pq.write_table(table.slice(cut[0], cut[1] - cut[0]), os.path.join(folder, "part-0.parquet"))
    first = S.windowed_hashtag_counts(spark, scratch).count()
    upsert_first = S.posts_upsert(spark, scratch).count()
    assert first > 0 and upsert_first > 0
    for i in (1, 2):
        pq.write_table(table.slice(cut[i], cut[i + 1] - cut[i]), os.path.join(folder, f"part-{i}.parquet"))
    counts = S.windowed_hashtag_counts(spark, scratch)
    want = P.windowed_hashtag_counts(load(spark, sf001, "posts"))
    assert counts.exceptAll(want).count() == 0 and want.exceptAll(counts).count() == 0
    current = S.posts_upsert(spark, scratch)
    want_current = P.current_posts(load(spark, sf001, "posts")).select(*P.POST_COLUMNS)
    assert current.exceptAll(want_current).count() == 0 and want_current.exceptAll(current).count() == 0
    again = S.windowed_hashtag_counts(spark, scratch)
    assert again.exceptAll(counts).count() == 0 and counts.exceptAll(again).count() == 0


def test_redelivery_with_changed_text_counts_latest(spark, scratch):
    # Made-up deliveries: the later copy of post 1 changes its tags.
    import datetime as dt

    import pyarrow as pa
    folder = os.path.join(scratch, "posts.parquet")
    os.makedirs(folder)
    t0 = dt.datetime(2026, 3, 2, 0, 0, 3, tzinfo=dt.timezone.utc)
    schema = pa.schema([("post_id", pa.int64()), ("user_id", pa.int64()), ("created_at", pa.timestamp("us", "UTC")),
                        ("received_at", pa.timestamp("us", "UTC")), ("lang", pa.string()), ("text", pa.string()),
                        ("retweet_count", pa.int32()), ("hashtags", pa.list_(pa.string()))])

    def batch(rows, name):
        cols = list(zip(*rows))
        pq.write_table(pa.table([pa.array(c, type=f.type) for c, f in zip(cols, schema)], schema=schema),
                       os.path.join(folder, name))

    batch([(1, 7, t0, t0, "en", "#a #b", None, None), (2, 7, t0, t0, "en", "#a", 1, None)], "p0.parquet")
    first = {(r.tag, r.n) for r in S.windowed_hashtag_counts(spark, scratch).where("window_start = "
             "timestamp'2026-03-02 00:00:00'").collect()}
    assert first == {("#a", 2), ("#b", 1)}
    later = t0 + dt.timedelta(minutes=5)
    batch([(1, 7, t0, later, "en", "#c", None, None), (2, 7, t0, t0 - dt.timedelta(seconds=1), "en", "#z", 5, None)],
          "p1.parquet")
    got = {(r.tag, r.n) for r in S.windowed_hashtag_counts(spark, scratch).where("window_start = "
           "timestamp'2026-03-02 00:00:00'").collect()}
    assert got == {("#a", 1), ("#c", 1)}


def test_trending_writes_each_window_once(spark, sf001, scratch, monkeypatch):
    table = pq.read_table(os.path.join(sf001, "posts.parquet")).sort_by("received_at")
    folder = os.path.join(scratch, "posts.parquet")
    os.makedirs(folder)
    third = table.num_rows // 3
    pq.write_table(table.slice(0, third), os.path.join(folder, "part-0.parquet"))
    S.trending_hashtags(spark, scratch)
    pq.write_table(table.slice(third, third), os.path.join(folder, "part-1.parquet"))

    def stopped(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(S, "write_outbox", stopped)
        S.trending_hashtags(spark, scratch)
    pq.write_table(table.slice(2 * third), os.path.join(folder, "part-2.parquet"))
    full = S.trending_hashtags(spark, scratch)
    assert_same(full, sf001, social.TRENDING_HASHTAGS_SQL)
    out = job_dir(spark, "trending_hashtags", folder, layout=S.STATE_LAYOUT)
    written = spark.read.parquet(f"{out}/rankings").select(full.columns)
    latest = full.agg(F.max("window_end")).first()[0]
    finished = full.where(F.col("window_end") <= F.lit(latest) - F.expr("INTERVAL 3 HOURS"))
    assert written.count() > 0
    assert written.exceptAll(finished).count() == finished.exceptAll(written).count() == 0
    # Some tags hold line breaks, at which the text reader cuts too.
    lines = finished.select(F.explode(F.split(F.format_string("%s (%d tweets)", "tag", "n"), "\r\n|\r|\n")).alias("value"))
    sent = spark.read.text(f"{out}/outbox").select("value")
    assert sent.exceptAll(lines).count() == lines.exceptAll(sent).count() == 0


def test_upsert_snapshots_keep_the_same_table(spark, sf001, scratch):
    table = pq.read_table(os.path.join(sf001, "posts.parquet")).sort_by("received_at")
    folder = os.path.join(scratch, "posts.parquet")
    os.makedirs(folder)
    step = table.num_rows // 4 + 1
    for i in range(4):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i}.parquet"))
        got = S.posts_upsert(spark, scratch, compact_every=2)
    want = P.current_posts(load(spark, sf001, "posts")).select(*P.POST_COLUMNS)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    out = job_dir(spark, "posts_upsert", os.path.join(scratch, "posts.parquet"))
    assert os.path.isdir(os.path.join(out, "deliveries_snapshots"))


def test_many_micro_batches_in_one_run(spark, sf001, scratch):
    # The feed is cut into files by arrival time, so redeliveries land in later files.
    table = pq.read_table(os.path.join(sf001, "posts.parquet")).sort_by("received_at")
    folder = os.path.join(scratch, "posts.parquet")
    os.makedirs(folder)
    step = table.num_rows // 5 + 1
    for i in range(5):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i}.parquet"))
    got = S.windowed_hashtag_counts(spark, scratch, max_files_per_trigger=1)
    want = P.windowed_hashtag_counts(load(spark, sf001, "posts"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
