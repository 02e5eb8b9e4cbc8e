"""Sinks: delimited text, vector lines, label folders, outboxes, reports,
append logs keyed by micro-batch, and stage materialisation.

Every writer is idempotent for a given target: re-running a batch overwrites
that batch's own folder, so a replayed micro-batch never duplicates output.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("quarry")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def completed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its _SUCCESS marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = False,
                    partition_by: list[str] | None = None, mode: str = "errorifexists",
                    quote_all: bool = False) -> None:
    """Write ``df`` as delimited text (one folder per partition value if asked).

    An existing ``path`` is an error unless the caller chooses another mode.
    """
    writer = df.write.mode(mode).option("sep", sep).option("header", header).option("escape", '"') \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if quote_all:
        writer = writer.option("quoteAll", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_lines(df: DataFrame, path: str, column: str = "line", mode: str = "errorifexists") -> None:
    """Write one text line per row; an existing ``path`` is an error unless ``mode`` says otherwise."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)


def preview(df: DataFrame, n: int = 20, checkpoint: str | None = None):
    """Print the head of a batch frame, or of every micro-batch of a stream.

    For a stream this starts a console sink (append mode) and returns the
    running query; the caller stops it.
    """
    if not df.isStreaming:
        df.show(n, truncate=False)
        return None
    writer = df.writeStream.format("console").option("numRows", n).option("truncate", False)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()


def write_report(spark: SparkSession, path: str, **fields) -> dict:
    """Write one JSON object of run figures (sizes, errors, settings) to ``path``."""
    clean = {k: (v if isinstance(v, (int, float, str, bool, list, dict)) or v is None else str(v))
             for k, v in fields.items()}
    spark.createDataFrame([(json.dumps(clean, sort_keys=True),)], "value string") \
        .coalesce(1).write.mode("overwrite").text(path)
    log.info("report %s: %s", path, clean)
    return clean


def read_report(spark: SparkSession, path: str) -> dict:
    """The JSON object a report holds."""
    return json.loads(spark.read.text(path).first()[0])


def write_outbox(spark: SparkSession, messages: DataFrame, path: str, batch_id: int | str) -> None:
    """Append notification lines for one batch; replaying the batch rewrites it."""
    messages.select(F.col("message").alias("value")).coalesce(1) \
        .write.mode("overwrite").text(f"{path.rstrip('/')}/batch_id={batch_id}")


def append_batch(df: DataFrame, path: str, batch_id: int | str, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows into ``path/batch_id=N`` (idempotent)."""
    df.write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """All appended batches under ``path`` (with a batch_id column) or None."""
    if not exists(spark, path):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def materialize(spark: SparkSession, path: str, build, fmt: str = "parquet") -> DataFrame:
    """Reuse the stage output at ``path`` only when it was completely written.

    Otherwise compute ``build()``, write it, and read it back, so later stages
    start from the saved table rather than recomputing the lineage.
    """
    if not completed(spark, path):
        build().write.mode("overwrite").format(fmt).save(path)
    return spark.read.format(fmt).load(path)


def save_model(model, path: str, overwrite: bool = False) -> None:
    """Save a fitted model; replacing an existing one must be asked for."""
    writer = model.write()
    (writer.overwrite() if overwrite else writer).save(path)


def model_saved(spark: SparkSession, path: str) -> bool:
    """True when a model was completely saved at ``path``."""
    return completed(spark, f"{path.rstrip('/')}/metadata")


def _versions(spark: SparkSession, path: str) -> list[int]:
    return _versions_named(spark, path, "v=")


def keyed_merge(spark: SparkSession, path: str, new_rows: DataFrame, reduce, replaced: DataFrame | None = None) -> DataFrame:
    """Merge ``new_rows`` into the keyed table at ``path`` and return the result.

    ``reduce`` turns a bag of rows into one row per key; it must be
    associative (latest-wins rules are), so merging batch by batch equals
    reducing everything at once.  Stored rows whose key is in ``replaced`` are
    left out, whether or not a new row takes their place.  Each merge writes a new complete version
    ``v=N`` beside the old one, so a failed merge never damages the table.
    """
    versions = _versions(spark, path)
    rows = new_rows
    if versions:
        stored = spark.read.parquet(f"{path}/v={versions[-1]}").select(*new_rows.columns)
        if replaced is not None:
            stored = stored.join(replaced, replaced.columns, "left_anti")
        rows = stored.unionByName(new_rows)
    target = f"{path}/v={(versions[-1] + 1) if versions else 0}"
    reduce(rows).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def read_keyed(spark: SparkSession, path: str) -> DataFrame | None:
    """Latest complete version of a keyed table, or None."""
    versions = _versions(spark, path)
    return spark.read.parquet(f"{path}/v={versions[-1]}") if versions else None


def complete_batches(spark: SparkSession, path: str) -> list[int]:
    """Ids of the ``batch_id=N`` folders under ``path`` that were completely written."""
    return _versions_named(spark, path, "batch_id=")


def _batch_ids(spark: SparkSession, path: str) -> list[int]:
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(p)
                  if st.getPath().getName().startswith("batch_id="))


def read_merged_log(spark: SparkSession, path: str, reduce, compact_every: int = 32) -> DataFrame | None:
    """Reduce an append log of ``batch_id=N`` folders to its current state.

    Reading starts from the latest complete snapshot (``<path>_snapshots/upto=M``)
    plus the batches after it, which partition pruning on ``batch_id`` keeps
    to the recent folders.  When ``compact_every`` batches have accumulated
    since the snapshot, the reduced state is written as a new snapshot, so
    reads stop growing with the log.  ``reduce`` must be associative (a
    latest-wins rule or a sum), so snapshot + batches equals the whole log.
    """
    ids = _batch_ids(spark, path)
    if not ids:
        return None
    snaps = _versions_named(spark, f"{path}_snapshots", "upto=")
    upto = snaps[-1] if snaps else -1
    recent = spark.read.parquet(path).where(F.col("batch_id") > upto).drop("batch_id")
    rows = recent
    if upto >= 0:
        rows = spark.read.parquet(f"{path}_snapshots/upto={upto}").select(*recent.columns).unionByName(recent)
    state = reduce(rows)
    newer = [i for i in ids if i > upto]
    if len(newer) >= compact_every:
        target = f"{path}_snapshots/upto={newer[-1]}"
        state.write.mode("overwrite").parquet(target)
        return spark.read.parquet(target)
    return state


def _versions_named(spark: SparkSession, path: str, prefix: str) -> list[int]:
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith(prefix) and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(name[len(prefix):]))
    return sorted(out)
