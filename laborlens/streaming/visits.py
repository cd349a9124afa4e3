"""Visits of each user, kept current as log files arrive.

Every batch appends the visits that its own lines form.  The table of visits
joins those that touch, whichever batches they come from: a late line can open
a visit, lengthen one at either end, or turn two into one.  Merging merged
visits again gives the same result, so a snapshot can stand for all batches
before it and keep later reads short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.operators.weblog import daily_visits, merge_visits
from laborlens.sources.tables import WEBLOG, stream_path
from laborlens.streaming.batches import append_attempt, folder_exists, read_batches, waiting_files
from laborlens.streaming.devices import job_folder

VISIT_SCHEMA = "user_id string, visit_start timestamp, visit_end timestamp, requests bigint"
GAP = "30 MINUTES"


def run_visit_stream(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None,
) -> None:
    """Add every line available under ``source`` to the visits and stop; a later run goes on from there."""

    def write(batch: DataFrame, batch_id: int) -> None:
        append_attempt(merge_visits(daily_visits(batch, GAP), ["user_id"], GAP), f"{out_dir}/visits", batch_id)

    lines = waiting_files(spark, source, max_files_per_trigger)
    lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def current_visits(spark: SparkSession, out_dir: str) -> DataFrame:
    """The visits formed by all lines read so far, from the newest snapshot and the batches after it."""
    parts = read_batches(spark, f"{out_dir}/visits", VISIT_SCHEMA)
    if folder_exists(spark, f"{out_dir}/snapshots"):
        snapshots = spark.read.schema(f"{VISIT_SCHEMA}, through int").parquet(f"{out_dir}/snapshots")
        through = snapshots.agg(F.max("through")).first()[0]
        parts = parts.where(F.col("batch") > through).drop("batch").unionByName(snapshots.where(F.col("through") == through).drop("through"))
    return merge_visits(parts.select("user_id", "visit_start", "visit_end", "requests"), ["user_id"], GAP)


def compact_visits(spark: SparkSession, out_dir: str) -> None:
    """Write the current visits as a snapshot through the last batch; one that exists already stays."""
    last = read_batches(spark, f"{out_dir}/visits", VISIT_SCHEMA).agg(F.max("batch")).first()[0]
    target = f"{out_dir}/snapshots/through={last}"
    if last is not None and not folder_exists(spark, target):
        current_visits(spark, out_dir).write.parquet(target)


def user_visits_live(spark: SparkSession, root: str) -> DataFrame:
    source = stream_path(root, WEBLOG)
    base = job_folder(spark, "user_visits_live", source)
    run_visit_stream(spark, source, f"{base}/out", f"{base}/checkpoint")
    compact_visits(spark, f"{base}/out")
    return current_visits(spark, f"{base}/out")
