"""Phone sensor logs: compact timestamps, quarantine, geo cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import strip_ws

SENSOR_COLUMNS = ["device_id", "sensor", "ts", "value", "lat", "lon"]


def parse_compact_ts(recorded) -> F.Column:
    """``yyyyMMdd_HHmmss`` (trimmed, one pair of double quotes removed) in UTC;
    null unless it is a real calendar date and time."""
    col = F.col(recorded) if isinstance(recorded, str) else recorded
    s = strip_ws(col)
    quoted = s.startswith('"') & s.endswith('"') & (F.length(s) >= 2)
    inner = F.when(quoted, F.regexp_replace(s, r'^"|"$', "")).otherwise(s)
    return F.when(inner.rlike(r"^[0-9]{8}_[0-9]{6}$"), F.try_to_timestamp(inner, F.lit("yyyyMMdd_HHmmss")))


def with_parsed_ts(log: DataFrame) -> DataFrame:
    """Sensor rows with parsed ``ts`` and a bad_timestamp reason where it fails."""
    return log.withColumn("ts", parse_compact_ts("recorded")).withColumn(
        "reject_reason", F.when(F.col("ts").isNull(), F.lit("bad_timestamp")))


def geo_cells(log: DataFrame) -> DataFrame:
    """Readings per device in whole-degree cells (truncation toward zero)."""
    located = log.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return located.groupBy("device_id", F.col("lat").cast("int").alias("cell_lat"),
                           F.col("lon").cast("int").alias("cell_lon")).agg(F.count(F.lit(1)).alias("n"))


def hourly_summary(readings: DataFrame) -> DataFrame:
    """Heart rate and steps per device and UTC hour from parsed readings.

    Heart-rate values of 0 (session starts) or below (glitches) are left out;
    steps are the rise of the cumulative step counter within the hour.
    """
    hour = F.date_trunc("hour", "ts").alias("hour_start")
    hr = F.when((F.col("sensor") == "heart_rate") & (F.col("value") > 0), F.col("value"))
    steps = F.when(F.col("sensor") == "step_counter", F.col("value"))
    return readings.where(F.col("ts").isNotNull()).groupBy("device_id", hour).agg(
        F.count(hr).alias("hr_readings"), F.avg(hr).alias("hr_mean"), F.min(hr).alias("hr_min"),
        F.max(hr).alias("hr_max"), (F.max(steps) - F.min(steps)).alias("steps"))
