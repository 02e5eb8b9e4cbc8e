"""Flattening of outside-service responses: weather, media posts, annotations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import number_within
from quarry.functions.payloads import is_web_url, kelvin_to_celsius, parse_annotation_xml, parse_json, vget


def one_per_response(responses: DataFrame) -> DataFrame:
    """Responses stored twice are copies; keep one row per response_id."""
    return responses.dropDuplicates(["response_id"])


def flatten_weather(responses: DataFrame) -> DataFrame:
    """One typed row per successful weather response, kelvin converted to Celsius."""
    ok = one_per_response(responses.where((F.col("source") == "weather") & (F.col("status") == 200)))
    v = parse_json("body")
    parsed = ok.select("response_id", F.col("query").alias("city"), v.alias("v")).where(F.col("v").isNotNull())
    first_desc = vget(F.col("v"), "$.weather[0].description", "string")
    return parsed.select(
        "response_id", "city", first_desc.alias("description"),
        kelvin_to_celsius(vget(F.col("v"), "$.main.temp", "double")).alias("temp_c"),
        kelvin_to_celsius(vget(F.col("v"), "$.main.temp_min", "double")).alias("temp_min_c"),
        kelvin_to_celsius(vget(F.col("v"), "$.main.temp_max", "double")).alias("temp_max_c"),
        vget(F.col("v"), "$.main.pressure", "double").alias("pressure"),
        vget(F.col("v"), "$.main.humidity", "double").alias("humidity"),
        vget(F.col("v"), "$.wind.speed", "double").alias("wind_speed"))


def media_responses(responses: DataFrame) -> DataFrame:
    """Media responses with status 200, flagged ``usable`` when the body is a
    JSON object holding a ``data`` array."""
    media = one_per_response(responses.where((F.col("source") == "media") & (F.col("status") == 200)))
    v = parse_json("body")
    data = vget(v, "$.data", "array<variant>")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    return media.select("response_id", "query", "query_id", "fetched_at",
                        F.when(is_object, data).alias("data")).withColumn("usable", F.col("data").isNotNull())


def flatten_media_posts(responses: DataFrame) -> DataFrame:
    """One row per media post with a valid image link, deduplicated and numbered.

    A post seen in several responses is kept from the earliest fetch (then
    lowest response_id); ``n`` numbers kept posts within each tag by fetch
    time, response_id and position in the response.
    """
    usable = media_responses(responses).where("usable")
    posts = usable.select("response_id", F.col("query").alias("tag"), F.col("query_id").alias("tag_id"),
                          "fetched_at", F.posexplode("data").alias("pos", "p"))
    flat = posts.select(
        "response_id", "tag", "tag_id", "fetched_at", "pos",
        vget(F.col("p"), "$.id", "string").alias("media_id"),
        vget(F.col("p"), "$.user.username", "string").alias("username"),
        vget(F.col("p"), "$.caption.text", "string").alias("caption"),
        vget(F.col("p"), "$.images.standard_resolution.url", "string").alias("url"))
    valid = flat.where(F.col("media_id").isNotNull() & is_web_url("url"))
    order = F.struct("fetched_at", "response_id", "pos")
    first = valid.groupBy("media_id").agg(F.min_by(F.struct(*[c for c in valid.columns if c != "media_id"]),
                                                    order).alias("r")).select("media_id", "r.*")
    numbered = number_within(first, ["tag"], ["fetched_at", "response_id", "pos"])
    return numbered.select(
        "media_id", "tag", "tag_id", "n", "username", "caption", "url")


def parse_annotations(responses: DataFrame) -> DataFrame:
    """Status, OK flag and text values of each annotation response (one per id)."""
    rows = one_per_response(responses.where((F.col("source") == "annotation") & F.col("body").isNotNull()))
    parsed = rows.select("response_id", F.col("query").alias("kind"), parse_annotation_xml("body").alias("a"))
    return parsed.select("response_id", "kind", "a.status", "a.ok", "a.texts")
