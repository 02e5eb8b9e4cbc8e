"""Readers for the text and file formats the jobs accept besides Parquet.

Every reader declares its schema, so malformed lines become nulls (or are
dropped where the format says so) instead of failing a whole job.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import strip_ws
from quarry.operators.sensors import parse_compact_ts
from quarry.sources.tables import use_utc


def read_ratings(spark: SparkSession, path: str, sep: str = "::") -> DataFrame:
    """'user::item::rating::ts' lines (or 'user,item,rating' with sep=',')."""
    if sep == ",":
        schema = "user_id bigint, item_id bigint, rating double"
    else:
        schema = "user_id bigint, item_id bigint, rating double, ts bigint"
    return spark.read.schema(schema).option("sep", sep).option("mode", "PERMISSIVE").csv(path)


def read_items(spark: SparkSession, path: str) -> DataFrame:
    """'id::name::tag1|tag2' lines to (item_id, name, tags array)."""
    lines = spark.read.text(path)
    parts = F.split("value", "::", 3)
    tags = F.filter(F.transform(F.split(F.coalesce(F.try_element_at(parts, F.lit(3)), F.lit("")), r"\|", -1), strip_ws),
                    lambda t: t != "")
    return lines.select(F.try_element_at(parts, F.lit(1)).try_cast("bigint").alias("item_id"),
                        F.try_element_at(parts, F.lit(2)).alias("name"), tags.alias("tags")) \
        .where(F.col("item_id").isNotNull())


def read_numeric_table(spark: SparkSession, path: str, header: bool = True, label_last: bool = True) -> DataFrame:
    """CSV of numbers with inferred types; last column split off as ``label``,
    the others assembled into a ``features`` vector."""
    df = spark.read.option("header", header).option("inferSchema", True).csv(path)
    cols = df.columns
    feats = cols[:-1] if label_last else cols
    out = VectorAssembler(inputCols=feats, outputCol="features", handleInvalid="keep").transform(df)
    return out.withColumnRenamed(cols[-1], "label") if label_last else out


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """'user friend friend ...' lines to (user_id, friends) as the graph jobs expect."""
    lines = spark.read.text(path)
    trimmed = strip_ws("value")
    first = F.regexp_extract(trimmed, r"^(\S+)", 1)
    rest = F.regexp_replace(trimmed, r"^\S+\s*", "")
    return lines.select(first.try_cast("bigint").alias("user_id"), rest.alias("friends")) \
        .where(F.col("user_id").isNotNull())


def read_corpus(spark: SparkSession, pattern: str) -> DataFrame:
    """One (path, text) row per file matching ``pattern`` (whole files)."""
    return spark.read.text(pattern, wholetext=True) \
        .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("text"))


def read_media(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """One row per media file under class folders: (path, label, content)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob) \
        .option("recursiveFileLookup", True).load(root)
    return files.select("path", F.try_element_at(F.split("path", "/"), F.lit(-2)).alias("label"), "content")


def read_vectors(spark: SparkSession, path: str, labelled: bool = True) -> DataFrame:
    """Space-separated doubles per line, optionally prefixed by 'label,'."""
    lines = spark.read.text(path)
    if labelled:
        head = F.split("value", ",", 2)
        label = F.try_element_at(head, F.lit(1)).try_cast("double")
        body = F.try_element_at(head, F.lit(2))
    else:
        label, body = F.lit(None).cast("double"), F.col("value")
    vals = F.transform(F.filter(F.split(strip_ws(body), r"\s+"), lambda s: s != ""), lambda s: s.try_cast("double"))
    return lines.select(label.alias("label"), vals.alias("features"))


def read_media_posts(spark: SparkSession, path: str) -> DataFrame:
    """';'-separated collected media posts with a header and quoted fields."""
    return spark.read.option("sep", ";").option("header", True).option("multiLine", True) \
        .option("escape", '"').csv(path)


def read_sensor_log(spark: SparkSession, path: str, sensor: str) -> DataFrame:
    """Quoted '"value","yyyyMMdd_HHmmss"' records of one sensor; bad times are null."""
    use_utc(spark)
    raw = spark.read.schema("value double, recorded string").option("quote", '"').csv(path)
    return raw.select(F.lit(sensor).alias("sensor"), "value", "recorded", parse_compact_ts("recorded").alias("ts"))


def line_stream(spark: SparkSession, fmt: str = "text", path: str | None = None, **options) -> DataFrame:
    """A stream of text lines (``value``) from files, or from a socket host/port."""
    reader = spark.readStream.format(fmt)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path) if path else reader.load()


def post_stream(spark: SparkSession, path: str, schema, track: list[str] | None = None) -> DataFrame:
    """Posts as a stream of JSON or Parquet files, optionally keeping only
    posts whose hashtags include one of ``track`` (case-insensitive)."""
    fmt = "parquet" if path.rstrip("/").endswith(".parquet") else "json"
    df = spark.readStream.schema(schema).format(fmt).load(path)
    if track:
        wanted = F.array(*[F.lit(t.lower()) for t in track])
        df = df.where(F.arrays_overlap(F.transform(F.coalesce("hashtags", F.array().cast("array<string>")),
                                                   lambda t: F.lower(t)), wanted))
    return df
