"""Incremental cleaning of device status lines.

Lines do not depend on each other, so the stream applies the batch parser
to each micro-batch.  Each batch appends its clean rows and its quarantined
lines as one attempt of that batch (see ``batches``); readers keep one
attempt per batch, so the output holds every line exactly once even when a
batch is replayed after a failure.  Progress lives in the checkpoint
folder, so a stopped job resumes where it stopped.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.operators.devices import DEVICE_COLUMNS, parse_device_status
from laborlens.session import checkpoint_root
from laborlens.streaming.batches import append_attempt, read_batches, waiting_files
from laborlens.sources.tables import DEVICE_STATUS, stream_path


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_device_status(batch).persist()
        try:
            append_attempt(parsed.where(F.col("reason").isNull()).select(*DEVICE_COLUMNS), f"{out_dir}/clean", batch_id)
            append_attempt(
                parsed.where(F.col("reason").isNotNull()).select("line_id", "line", "reason"),
                f"{out_dir}/quarantine",
                batch_id,
            )
        finally:
            parsed.unpersist()

    return write


def run_device_stream(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None,
) -> None:
    """Clean every line available under ``source`` and stop (availableNow)."""
    lines = waiting_files(spark, source, max_files_per_trigger)
    query = (
        lines.writeStream.foreachBatch(_write_batch(out_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_stream_output(spark: SparkSession, out_dir: str, part: str = "clean") -> DataFrame:
    parsed = parse_device_status(spark.createDataFrame([], "line_id bigint, line string"))
    columns = DEVICE_COLUMNS if part == "clean" else ("line_id", "line", "reason")
    schema = ", ".join(f"`{name}` {kind}" for name, kind in parsed.select(*columns).dtypes)
    return read_batches(spark, f"{out_dir}/{part}", schema).drop("batch")


def job_folder(spark: SparkSession, name: str, source: str) -> str:
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/laborlens/{name}/{tag}"


def device_status_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the device status table through the cleaner and return the
    accumulated clean rows."""
    source = stream_path(root, DEVICE_STATUS)
    base = job_folder(spark, "device_status_stream", source)
    run_device_stream(spark, source, f"{base}/out", f"{base}/checkpoint")
    return read_stream_output(spark, f"{base}/out", "clean").select(*DEVICE_COLUMNS)
