"""Streaming jobs over the post feed.

* ``posts_upsert``      -- delivery log merged into one current row per post
* ``windowed_hashtag_counts`` / ``trending_hashtags`` -- sliding-window tag
  counts, kept as per-batch partial sums (pre-aggregated before they are
  written) and ranked per window once a window is finished
* ``windowed_word_counts`` -- the feed as a line stream, tumbling word counts
* ``stream_sentiment``  -- stateless scoring of English posts
* ``harvest_topic_corpus`` -- tokens filed as test data and per-topic training data

"Each post once" follows the latest-delivery rule (:mod:`quarry.streaming.latest`):
per-post delivery state lives in Spark's state store, and a later delivery
retracts the earlier one's contribution, so results never depend on arrival
order or batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.sentiment import Lexicon
from quarry.functions.text import contains_any, hashtags, join_ranked, space_tokens
from quarry.operators import posts as P
from quarry.operators.sentiment import stream_labels
from quarry.session import job_dir
from quarry.sources.sinks import append_batch, complete_batches, exists, read_merged_log, write_outbox
from quarry.sources.tables import POSTS, load, stream, table_path
from quarry.streaming.latest import delivery_lists, signed_changes
from quarry.streaming.runner import run_to_end

TOPICS = ["Restaurants", "Movies", "Sports"]

# Version of the saved state of the jobs that keep latest-delivery state.
STATE_LAYOUT = 5

# What the streaming jobs return, stated over the whole posts table.
CURRENT = """
with cur as (
  select * from (
    select *, row_number() over (partition by post_id
              order by received_at desc, retweet_count desc nulls last) as rn
    from posts) where rn = 1)
"""

POSTS_UPSERT_SQL = CURRENT + """
select post_id, user_id, created_at, received_at, lang, text, retweet_count, hashtags from cur
"""

HARVEST_TOPIC_CORPUS_SQL = CURRENT + """
, toks as (
  select post_id, unnest(list_filter(string_split(text, ' '), lambda x: x <> '')) as token,
         unnest(range(1, len(list_filter(string_split(text, ' '), lambda x: x <> '')) + 1)) as position
  from cur where text is not null)
select 'test' as split, null::varchar as topic, post_id, cast(position as integer) as position, token from toks
union all
select 'train', t.topic, post_id, cast(position as integer), token
from toks, (values ('Restaurants'), ('Movies'), ('Sports')) t(topic) where contains(token, t.topic)
"""


def _source(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    return stream(spark, root, "posts", max_files)


def _posts_path(root: str) -> str:
    """The posts table: a single Parquet file or a folder of them."""
    return table_path(root, "posts")


def posts_upsert(spark: SparkSession, root: str, out: str | None = None, compact_every: int = 32) -> DataFrame:
    """Merge the redelivered feed into one current row per post_id.

    Each micro-batch's deliveries are appended to a delivery log; the keyed
    table is the log reduced by the latest-delivery rule, which is
    associative, so any split of the input into batches gives the same table.
    Reads start from the latest snapshot of the merged table, refreshed every
    ``compact_every`` batches.
    """
    out = out or job_dir(spark, "posts_upsert", _posts_path(root))

    def on_batch(df, batch_id):
        append_batch(P.current_posts(df), f"{out}/deliveries", batch_id)

    run_to_end(_source(spark, root), f"{out}/checkpoint", on_batch, "posts_upsert")
    merged = read_merged_log(spark, f"{out}/deliveries", P.current_posts, compact_every)
    if merged is None:
        return spark.createDataFrame([], POSTS)
    return merged.select(*P.POST_COLUMNS)


def _sum_by(key: str):
    """Associative merge of partial window counts: sum n per (window, key)."""
    def reduce(rows: DataFrame) -> DataFrame:
        return rows.groupBy("window_start", "window_end", key).agg(F.sum("n").cast("bigint").alias("n"))
    return reduce


def _latest_label(rows: DataFrame) -> DataFrame:
    """Associative merge of label rows: the latest delivery's label per post."""
    order = F.struct("received_at", "retweet_count")
    picked = rows.groupBy("post_id").agg(
        F.max_by(F.struct("text", "received_at", "retweet_count", "sentiment_label"), order).alias("r"))
    return picked.select("post_id", "r.text", "r.received_at", "r.retweet_count", "r.sentiment_label")


def _partial_window_counts(spark, root, out, size, slide, max_files_per_trigger=None):
    """Signed per-batch partial counts of hashtags per window, then summed.

    Only the latest delivery of a post counts: each batch retracts the tags
    of deliveries it supersedes, so the sum equals the batch definition.
    """
    source = _source(spark, root, max_files_per_trigger).select(
        "post_id", "received_at", "retweet_count", "created_at", hashtags("text").alias("tags"))
    lists = delivery_lists(source, ["created_at", "tags"])

    def on_batch(df, batch_id):
        changes = signed_changes(df, ["created_at", "tags"])
        tags = changes.select("created_at", "sign", F.explode("tags").alias("tag"))
        win = F.window("created_at", size, slide)
        partial = tags.groupBy(win.alias("w"), "tag").agg(F.sum("sign").alias("n")) \
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tag", "n")
        append_batch(partial.where(F.col("n") != 0), f"{out}/partials", batch_id)

    run_to_end(lists, f"{out}/checkpoint", on_batch, "hashtag_windows", output_mode="update")
    summed = read_merged_log(spark, f"{out}/partials", _sum_by("tag"))
    if summed is None:
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, tag string, n bigint")
    return summed.where(F.col("n") > 0)


def windowed_hashtag_counts(spark: SparkSession, root: str, size: str = "30 seconds",
                            slide: str = "5 seconds", max_files_per_trigger: int | None = None) -> DataFrame:
    """Hashtag occurrences per sliding window, each post counted once.

    No row is ever dropped and the latest delivery of a post counts (exact at
    any lateness).  ``max_files_per_trigger`` bounds the input of each
    micro-batch.
    """
    out = job_dir(spark, "windowed_hashtag_counts", _posts_path(root), layout=STATE_LAYOUT)
    return _partial_window_counts(spark, root, out, size, slide, max_files_per_trigger)


def trending_hashtags(spark: SparkSession, root: str, k: int = 10, size: str = "30 seconds",
                      slide: str = "5 seconds", lateness: str = "3 hours") -> DataFrame:
    """Top ``k`` tags per sliding window with the window's distinct-tag count.

    A window is finished when it ends ``lateness`` or more before the latest
    one, as posts may arrive that late.  Each run adds the rankings of newly
    finished windows to ``rankings/`` and then, from these, one notification per
    window, a line 'tag (n tweets)' per ranked tag, to ``outbox/``.  Messages
    that a stopped run did not write follow in the next.
    """
    out = job_dir(spark, "trending_hashtags", _posts_path(root), layout=STATE_LAYOUT)
    counts = _partial_window_counts(spark, root, out, size, slide).checkpoint()
    ranked = P.rank_windows(counts, k)
    rankings, outbox = f"{out}/rankings", f"{out}/outbox"
    latest = counts.agg(F.max("window_end").alias("latest"))
    finished = ranked.join(F.broadcast(latest), F.col("window_end") <= F.col("latest") - F.expr(f"INTERVAL {lateness}")) \
        .drop("latest")
    written = complete_batches(spark, rankings)
    if written:
        done = spark.read.parquet(*[f"{rankings}/batch_id={i}" for i in written]).select("window_start").distinct()
        finished = finished.join(done, "window_start", "left_anti")
    written.append(written[-1] + 1 if written else 0)
    append_batch(finished, rankings, written[-1])
    for batch in sorted(set(written) - set(complete_batches(spark, outbox))):
        lines = spark.read.parquet(f"{rankings}/batch_id={batch}") \
            .select("window_start", "rank", F.format_string("%s (%d tweets)", "tag", "n").alias("line"))
        write_outbox(spark, lines.groupBy("window_start").agg(join_ranked("rank", "line").alias("message")), outbox, batch)
    return ranked


def windowed_word_counts(spark: SparkSession, root: str, size: str = "1 second", preview_rows: int = 5) -> DataFrame:
    """Word counts per tumbling window over the feed read as lines.

    A line stream has no identity, so every row counts.  Each batch's head is
    shown (console preview) and its partial counts are saved per batch.
    """
    out = job_dir(spark, "windowed_word_counts", _posts_path(root))
    lines = _source(spark, root).select("created_at", "text")

    def on_batch(df, batch_id):
        counts = P.windowed_word_counts(df, "created_at", size).persist()
        counts.orderBy(F.col("n").desc(), "word").show(preview_rows, truncate=40)
        append_batch(counts, f"{out}/partials", batch_id)
        counts.unpersist()

    run_to_end(lines, f"{out}/checkpoint", on_batch, "word_windows")
    summed = read_merged_log(spark, f"{out}/partials", _sum_by("word"))
    if summed is None:
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, word string, n bigint")
    return summed


def stream_sentiment(spark: SparkSession, root: str, lang: str = "en") -> DataFrame:
    """Label English posts as they arrive; neutral posts get no label.

    The language filter runs before scoring and scoring is row-local, so the
    stream keeps no state; the sink log is reduced to one row per post_id.
    """
    lex = Lexicon.from_table(load(spark, root, "lexicon"))
    out = job_dir(spark, "stream_sentiment", _posts_path(root), layout=STATE_LAYOUT)
    english = _source(spark, root).where(F.col("lang") == F.lit(lang))

    def on_batch(df, batch_id):
        labelled = stream_labels(df.select("post_id", "text", "received_at", "retweet_count"), lex,
                                 keep=["received_at", "retweet_count"])
        append_batch(labelled, f"{out}/labels", batch_id)

    run_to_end(english, f"{out}/checkpoint", on_batch, "stream_sentiment")
    labels = read_merged_log(spark, f"{out}/labels", _latest_label)
    if labels is None:
        return spark.createDataFrame([], "post_id bigint, text string, sentiment_label string")
    return labels.select("post_id", "text", "sentiment_label")


def topic_tokens(posts: DataFrame, topics: list[str] = TOPICS) -> DataFrame:
    """All tokens as split 'test'; topic-matching tokens again as split 'train'."""
    toks = posts.where(F.col("text").isNotNull()).select(
        "post_id", F.posexplode(space_tokens("text")).alias("pos", "token"))
    toks = toks.select("post_id", (F.col("pos") + 1).cast("int").alias("position"), "token")
    test = toks.select(F.lit("test").alias("split"), F.lit(None).cast("string").alias("topic"),
                       "post_id", "position", "token")
    train = toks.select(F.lit("train").alias("split"), F.explode(contains_any("token", topics)).alias("topic"),
                        "post_id", "position", "token")
    return test.unionByName(train)


def harvest_topic_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Collect test tokens and per-topic training tokens from all available posts, and file them under ``corpus/``."""
    out = job_dir(spark, "harvest_topic_corpus", _posts_path(root), layout=STATE_LAYOUT + 2)

    lists = delivery_lists(_source(spark, root), ["text"])

    def on_batch(df, batch_id):
        accepted = signed_changes(df, ["text"]).where(F.col("sign") > 0).drop("sign").persist()
        append_batch(accepted.drop("text"), f"{out}/accepted", batch_id)
        toks = topic_tokens(accepted).join(accepted.select("post_id", "received_at", "retweet_count"), "post_id") \
            .persist()
        append_batch(toks.where(F.col("split") == "test").drop("topic"), f"{out}/test", batch_id)
        train = toks.where(F.col("split") == "train").drop("split").withColumn("batch_id", F.lit(batch_id))
        train.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("topic", "batch_id").parquet(f"{out}/train")
        toks.unpersist()
        accepted.unpersist()

    run_to_end(lists, f"{out}/checkpoint", on_batch, "harvest", output_mode="update")
    schema = "split string, topic string, post_id bigint, position int, token string"
    if not exists(spark, f"{out}/accepted"):
        return spark.createDataFrame([], schema)
    versions = spark.read.parquet(f"{out}/accepted")
    latest = P.current_posts(versions.select("post_id", "received_at", "retweet_count")) \
        .select("post_id", "received_at", "retweet_count")
    parts = []

    def current(rows: DataFrame) -> DataFrame:
        r, v = rows.alias("r"), latest.alias("v")
        cond = (F.col("r.post_id") == F.col("v.post_id")) & (F.col("r.received_at") == F.col("v.received_at")) \
            & F.col("r.retweet_count").eqNullSafe(F.col("v.retweet_count"))
        return r.join(v, cond, "left_semi")

    if exists(spark, f"{out}/test"):
        test = current(spark.read.parquet(f"{out}/test"))
        parts.append(test.select(
            F.lit("test").alias("split"), F.lit(None).cast("string").alias("topic"), "post_id", "position", "token"))
    if exists(spark, f"{out}/train"):
        train = current(spark.read.parquet(f"{out}/train"))
        parts.append(train.select(F.lit("train").alias("split"), "topic", "post_id", "position", "token"))
    if not parts:
        return spark.createDataFrame([], schema)
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    # The batch folders still hold replaced deliveries; readers of the corpus take this one.
    result.write.mode("overwrite").partitionBy("split", "topic").parquet(f"{out}/corpus")
    return spark.read.schema(schema).parquet(f"{out}/corpus").select("split", "topic", "post_id", "position", "token")
