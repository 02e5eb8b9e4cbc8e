"""Window counts as they stood when a window's allowed lateness ended, beside the final ones.

Every delivery of a post is in force from its arrival until the next one's.  It
counts for a window's first edition if it was in force when the lateness ended,
and for the final counts if none has replaced it.  Both follow from the arrival
times alone, so the order in which rows are read doesn't matter and nothing is
dropped as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import hashtags
from quarry.operators.posts import rank_windows
from quarry.session import job_dir
from quarry.sources.sinks import append_batch, complete_batches, read_merged_log
from quarry.sources.tables import stream, table_path
from quarry.streaming.latest import delivery_lists
from quarry.streaming.runner import run_to_end

# All that ``editions`` returns, for a lateness of 10 minutes.
HASHTAG_EDITIONS_SQL = """
with deliveries as (
  select *, lead(received_at) over (partition by post_id order by received_at, retweet_count nulls first) as until from posts),
tags as (
  select created_at, received_at, until, unnest(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) as tag
  from deliveries where text is not null),
placed as (
  select *, to_timestamp(floor(epoch_us(created_at) / 5000000) * 5 - 5 * step) as window_start
  from tags, range(6) steps(step)),
counts as (
  select window_start, window_start + interval 30 second as window_end, tag,
         count(*) filter (epoch_us(received_at) <= epoch_us(window_start) + 630000000
                          and (until is null or epoch_us(until) > epoch_us(window_start) + 630000000)) as n_in_time,
         count(*) filter (until is null) as n
  from placed group by window_start, tag)
"""

WINDOWED_HASHTAG_COUNTS_BOUNDED_SQL = HASHTAG_EDITIONS_SQL + """
select * from counts where n_in_time > 0 or n > 0
"""

TRENDING_HASHTAGS_LATENESS_SQL = HASHTAG_EDITIONS_SQL + """
, both_editions as (
  select window_start, window_end, 'first' as edition, tag, n_in_time as n from counts where n_in_time > 0
  union all select window_start, window_end, 'revised', tag, n from counts where n > 0),
ranked as (
  select window_start, window_end, edition,
         cast(row_number() over (partition by window_start, edition order by n desc, tag) as integer) as rank, tag, n,
         count(*) over (partition by window_start, edition) as distinct_tags
  from both_editions qualify rank <= 10),
changed as (
  select window_start from ranked group by window_start
  having list((rank, tag, n, distinct_tags) order by rank) filter (edition = 'first')
         is distinct from list((rank, tag, n, distinct_tags) order by rank) filter (edition = 'revised'))
select * from ranked where edition = 'first' or window_start in (select window_start from changed)
"""

COUNTS = "window_start timestamp, window_end timestamp, tag string, n_in_time long, n long, last_arrival timestamp"


def in_force(lists: DataFrame) -> DataFrame:
    """Changes (sign, created_at, tags, received_at, until) that a micro-batch makes to the posts it touches.

    Each delivery counts anew with sign 1, and as it stood before with sign -1.
    ``until`` is when the next delivery arrived, null for the last.
    """
    now = F.array_max(F.transform("deliveries", lambda d: d["arrival"]))
    older = F.filter("deliveries", lambda d: d["arrival"] < F.col("now"))
    sides = lists.withColumn("now", now).select(F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.array_sort("deliveries").alias("all")),
        F.struct(F.lit(-1).alias("sign"), F.array_sort(older).alias("all")))).alias("side"))
    one = sides.select("side.sign", "side.all", F.posexplode("side.all").alias("i", "d"))
    return one.select("sign", "d.created_at", "d.tags", "d.received_at", F.get("all", F.col("i") + 1)["received_at"].alias("until"))


def summed(rows: DataFrame) -> DataFrame:
    """Counts by window and tag; the sum of sums is the sum of all."""
    return rows.groupBy("window_start", "window_end", "tag").agg(
        F.sum("n_in_time").alias("n_in_time"), F.sum("n").alias("n"), F.max("last_arrival").alias("last_arrival"))


def editions(spark: SparkSession, root: str, out: str, allowed_lateness: str, size: str, slide: str,
             max_files: int | None = None) -> DataFrame:
    """Run the stream to its end and return all counts so far (see ``COUNTS``)."""
    source = stream(spark, root, "posts", max_files).select("post_id", "received_at", "retweet_count", "created_at", hashtags("text").alias("tags"))

    def on_batch(lists: DataFrame, batch_id: int) -> None:
        tags = in_force(lists).select("*", F.explode("tags").alias("tag"), F.window("created_at", size, slide).alias("w"))
        closes = F.col("w.end") + F.expr(f"INTERVAL {allowed_lateness}")
        in_time = (F.col("received_at") <= closes) & (F.col("until").isNull() | (F.col("until") > closes))
        counts = tags.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tag",
                             F.when(in_time, F.col("sign")).otherwise(0).alias("n_in_time"),
                             F.when(F.col("until").isNull(), F.col("sign")).otherwise(0).alias("n"), F.col("received_at").alias("last_arrival"))
        append_batch(summed(counts), f"{out}/partials", batch_id)

    run_to_end(delivery_lists(source, ["created_at", "tags"]), f"{out}/progress", on_batch, "hashtag_editions", output_mode="update")
    every = read_merged_log(spark, f"{out}/partials", summed)
    return spark.createDataFrame([], COUNTS) if every is None else every


def windowed_hashtag_counts_bounded(spark: SparkSession, root: str, allowed_lateness: str = "10 minutes", size: str = "30 seconds",
                                    slide: str = "5 seconds", max_files_per_trigger: int | None = None) -> DataFrame:
    """Occurrences of each hashtag in each window when its lateness ended (``n_in_time``) and by now (``n``)."""
    out = job_dir(spark, "hashtag_editions", table_path(root, "posts"), allowed_lateness, size, slide)
    return editions(spark, root, out, allowed_lateness, size, slide, max_files_per_trigger) \
        .where("n_in_time > 0 or n > 0").drop("last_arrival")


def ranked_editions(counts: DataFrame, k: int) -> DataFrame:
    """First rankings of all windows, and revised ones of those where any of it differs."""
    def edition(name: str, column: str) -> DataFrame:
        some = counts.where(F.col(column) > 0).select("window_start", "window_end", "tag", F.col(column).alias("n"))
        return rank_windows(some, k).withColumn("edition", F.lit(name))

    both = edition("first", "n_in_time").unionByName(edition("revised", "n"))

    def whole(name: str):
        return F.array_sort(F.collect_list(F.when(F.col("edition") == name, F.struct("rank", "tag", "n", "distinct_tags"))))

    changed = both.groupBy("window_start").agg(whole("first").alias("a"), whole("revised").alias("b")).where("a <> b").select("window_start")
    revised = both.where("edition = 'revised'").join(changed, "window_start", "left_semi")
    return both.where("edition = 'first'").unionByName(revised) \
        .select("window_start", "window_end", "edition", "rank", "tag", "n", "distinct_tags")


def publish(spark: SparkSession, rankings: DataFrame, latest: DataFrame, allowed_lateness: str, out: str) -> None:
    """Add to ``out`` each ranking of a window whose lateness has passed that isn't there yet as it is now.

    A first ranking is written once, a revised one whenever later posts have
    changed it; readers take the newest ``batch_id`` of each.
    """
    whole = rankings.groupBy("window_start", "window_end", "edition").agg(
        F.array_sort(F.collect_list(F.struct("rank", "tag", "n", "distinct_tags"))).alias("ranking"))
    ready = whole.join(F.broadcast(latest), F.col("window_end") + F.expr(f"INTERVAL {allowed_lateness}") < F.col("latest")).drop("latest")
    written = complete_batches(spark, out)
    if written:
        newest = spark.read.option("basePath", out).parquet(*[f"{out}/batch_id={i}" for i in written]) \
            .groupBy("window_start", "edition").agg(F.max_by("ranking", "batch_id").alias("ranking"))
        done = newest.where("edition = 'first'").select("window_start", "edition")
        ready = ready.join(done, ["window_start", "edition"], "left_anti").join(newest, ["window_start", "edition", "ranking"], "left_anti")
    append_batch(ready, out, written[-1] + 1 if written else 0)


def trending_hashtags_lateness(spark: SparkSession, root: str, allowed_lateness: str = "10 minutes", k: int = 10, size: str = "30 seconds",
                               slide: str = "5 seconds", max_files_per_trigger: int | None = None) -> DataFrame:
    """Top ``k`` hashtags of each window when its lateness ended, and again if later posts have changed them.

    Finished windows are also published under the job's folder, first rankings
    once and revised ones as they change.
    """
    out = job_dir(spark, "trending_editions", table_path(root, "posts"), allowed_lateness, size, slide)
    counts = editions(spark, root, out, allowed_lateness, size, slide, max_files_per_trigger).checkpoint()
    rankings = ranked_editions(counts, k)
    publish(spark, rankings, counts.agg(F.max("last_arrival").alias("latest")), allowed_lateness, f"{out}/rankings")
    return rankings
