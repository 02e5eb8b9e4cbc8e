"""Explicit schemas and loaders for the Parquet tables the jobs read.

Every table lives at ``<root>/<name>.parquet``.  Loading with a declared
schema (instead of inferring it) keeps column types stable across files and
lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("retweet_count", T.IntegerType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
])

FRIEND_LISTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("friends", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.LongType()),
    T.StructField("source", T.StringType()),
])

RESTAURANTS = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("tags", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("price_level", T.IntegerType()),
])

API_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("query_id", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

SENSOR_LOG = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("sensor", T.StringType()),
    T.StructField("recorded", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

MOTION_READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("z", T.IntegerType()),
])

CORPUS_FILES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("text", T.StringType()),
])

WEB_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

AUDIO_CLIPS = T.StructType([
    T.StructField("clip_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("sample_rate", T.IntegerType()),
    T.StructField("samples", T.ArrayType(T.FloatType())),
])

IMAGE_DESCRIPTORS = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("keypoint_no", T.IntegerType()),
    T.StructField("descriptor", T.ArrayType(T.FloatType())),
])

LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("list", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("target", T.StringType()),
])

IMAGE_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("payload", T.StringType()),
])

RECORDINGS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("payload", T.StringType()),
])

RATING_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "posts": POSTS,
    "friend_lists": FRIEND_LISTS,
    "ratings": RATINGS,
    "restaurants": RESTAURANTS,
    "api_responses": API_RESPONSES,
    "sensor_log": SENSOR_LOG,
    "motion_readings": MOTION_READINGS,
    "corpus_files": CORPUS_FILES,
    "web_pages": WEB_PAGES,
    "audio_clips": AUDIO_CLIPS,
    "image_descriptors": IMAGE_DESCRIPTORS,
    "lexicon": LEXICON,
    "image_lines": IMAGE_LINES,
    "recordings": RECORDINGS,
    "rating_lines": RATING_LINES,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def use_utc(spark: SparkSession) -> None:
    """All timestamps in these tables are UTC; parse, truncate and show them so."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


# Target input bytes per shuffle partition, and the most partitions to ask for.
BYTES_PER_PARTITION = 256 * 1024 * 1024
MAX_PARTITIONS = 200_000


def size_shuffles(spark: SparkSession, path: str) -> None:
    """Raise ``spark.sql.shuffle.partitions`` to about input bytes / 256 MB.

    The setting is only ever raised (capped at MAX_PARTITIONS), so a large
    table never shuffles through a handful of huge partitions; AQE coalesces
    partitions that turn out small.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return
    size = fs.getContentSummary(p).getLength()
    wanted = min(MAX_PARTITIONS, -(-size // BYTES_PER_PARTITION))
    current = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if wanted > current:
        spark.conf.set("spark.sql.shuffle.partitions", str(wanted))


# Most bytes of rows that Spark hands to Python at once.
BYTES_PER_BATCH = 4 * 1024 * 1024


def bound_batches(spark: SparkSession) -> None:
    """Set ``spark.sql.execution.arrow.maxBytesPerBatch`` to 4 MB, for rows that can be long, unless it is set.

    By default a batch has 10,000 rows however long they are, and each Python
    worker holds several copies of it.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, str(BYTES_PER_BATCH))


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema.

    Frames cached over the same path are brought up to date, as they would
    otherwise stand in for files that have changed or been added since.
    """
    use_utc(spark)
    path = table_path(root, name)
    size_shuffles(spark, path)
    spark.catalog.refreshByPath(path)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` as a stream of files, schema declared.

    A table stored as a folder of Parquet files streams as that folder (new
    files are picked up as they land); a table stored as one file streams
    from its parent folder filtered to that file name.
    """
    use_utc(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))
