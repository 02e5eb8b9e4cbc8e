"""Session construction and the shared work folder.

Jobs that persist state (stream checkpoints, keyed tables, saved models) write
under the folder named by ``spark.checkpoint.dir``.  On a cluster that folder
must be shared storage, so it is read from the session; only a local session
with no setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpointed intermediates are removed once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keyed stream state (one entry per post) lives in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def get_session(app: str = "quarry", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with UTC time, AQE and Arrow enabled."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Uses ``spark.checkpoint.dir`` when the session names one.  A local session
    without the setting gets a new private folder, which is then registered as
    the checkpoint folder; any other session without it is an error, since a
    machine-local folder is not visible to executors on other hosts.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    path = tempfile.mkdtemp(prefix="quarry-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir()


def job_dir(spark: SparkSession, job: str, *inputs: str, layout: int = 1) -> str:
    """A stable folder for one job over one set of inputs.

    The same job over the same inputs maps to the same folder, so a restarted
    stream resumes from its saved progress; other inputs get their own folder.
    ``layout`` versions the state a job keeps: a job whose saved state changes
    shape bumps it, so old progress is never resumed into the new layout.
    """
    names = [os.path.abspath(p) if "://" not in p else p for p in inputs] + [f"layout={layout}"]
    key = hashlib.sha1("\x00".join(names).encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/quarry/{job}/{key}"


def stage_dir(spark: SparkSession, job: str, *inputs: str, layout: int = 1) -> str:
    """A folder for what a job has learnt from its inputs as they are now.

    Names, sizes and change times of the input files are part of its key, so a
    saved model or table is found again only while its inputs stay the same.
    """
    files = [spark.read.format("binaryFile").option("recursiveFileLookup", True).load(p) for p in inputs]
    state = [f.agg(F.expr("bit_xor(xxhash64(path, length, modificationTime))"), F.count("path")).first() for f in files]
    return f"{job_dir(spark, job, *inputs, layout=layout)}/inputs={hashlib.sha1(repr([tuple(s) for s in state]).encode()).hexdigest()[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
