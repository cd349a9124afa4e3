"""Per-user request counts kept current as log files arrive.

The count per user is a streaming aggregation: Spark keeps the running
count of every user in its state store, checkpointed with the stream's
progress, so each line counts once across stops and restarts, whichever
file or day it arrives in.  After each micro-batch the users whose count
changed are appended as one attempt of that batch (see ``batches``), and
the current table is the latest count per user.  Unparsable lines go to a
quarantine by a second query with Spark's exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.operators.weblog import parse_weblog
from laborlens.sources.tables import WEBLOG, stream_path
from laborlens.streaming.batches import append_attempt, folder_exists, latest_per_key, read_batches, waiting_files
from laborlens.streaming.devices import job_folder


COUNT_SCHEMA = "user_id string, requests bigint"


def _write_updates(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        append_attempt(batch, f"{out_dir}/updates", batch_id)

    return write


def run_request_count_stream(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None,
) -> None:
    """Count requests per user over every file available under ``source``
    and stop (availableNow)."""
    lines = waiting_files(spark, source, max_files_per_trigger)
    parsed = parse_weblog(lines)
    counts = parsed.where(F.col("ok")).groupBy("user_id").agg(F.count(F.lit(1)).alias("requests"))
    count_query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_write_updates(out_dir))
        .option("checkpointLocation", f"{checkpoint}/counts")
        .trigger(availableNow=True)
        .start()
    )
    quarantine_query = (
        parsed.where(~F.col("ok"))
        .select("line_id", "file_name", "line")
        .writeStream.format("parquet")
        .option("path", f"{out_dir}/quarantine")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    count_query.awaitTermination()
    quarantine_query.awaitTermination()


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts table: for each user, the count of the latest batch that
    changed it.  Reads the newest snapshot and only the updates after it
    (partition pruning on ``batch``)."""
    updates = read_batches(spark, f"{out_dir}/updates", COUNT_SCHEMA)
    snapshots = f"{out_dir}/snapshots"
    if folder_exists(spark, snapshots):
        snap = spark.read.parquet(snapshots)
        through = snap.agg(F.max("through")).first()[0]
        base = snap.where(F.col("through") == through).select("user_id", "requests", F.col("through").alias("batch"))
        updates = base.unionByName(updates.where(F.col("batch") > through).select("user_id", "requests", "batch"))
    latest = latest_per_key(updates, "user_id")
    return latest.select("user_id", F.col("requests").cast("bigint").alias("requests"))


def compact_counts(spark: SparkSession, out_dir: str) -> None:
    """Write the current counts as a snapshot through the last batch, so
    later reads skip the older updates.  Nothing is deleted; a snapshot
    that exists already is left as it is."""
    last = read_batches(spark, f"{out_dir}/updates", COUNT_SCHEMA).agg(F.max("batch")).first()[0]
    if last is None:
        return
    target = f"{out_dir}/snapshots/through={last}"
    if not folder_exists(spark, target):
        current_counts(spark, out_dir).write.mode("errorifexists").parquet(target)


def requests_per_user_stream(spark: SparkSession, root: str) -> DataFrame:
    source = stream_path(root, WEBLOG)
    base = job_folder(spark, "requests_per_user_stream", source)
    run_request_count_stream(spark, source, f"{base}/out", f"{base}/checkpoint")
    compact_counts(spark, f"{base}/out")
    return current_counts(spark, f"{base}/out")
