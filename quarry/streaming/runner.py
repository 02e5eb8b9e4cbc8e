"""Running a stream to completion with exactly-once, idempotent sinks.

Every job reads a replayable file source, keeps its progress in a checkpoint
under the job folder, and writes each micro-batch into ``.../batch_id=N``
with overwrite: if the process dies after writing but before committing, the
replayed batch (same id, same rows) rewrites the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def run_to_end(stream: DataFrame, checkpoint: str, on_batch, name: str | None = None,
               output_mode: str = "append", timeout_s: int | None = None) -> None:
    """Process all available input with ``on_batch(df, batch_id)``, then stop."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode) \
        .foreachBatch(on_batch).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise RuntimeError(f"stream {name or ''} failed: {query.exception()}")
