"""Requests and active users per day, kept current as log files arrive.

Two streams read the lines.  One counts the requests of each batch per day.
The other passes every (day, user) on only the first time it occurs: Spark
keeps the pairs seen so far in its state store, spread over the tasks by day
and user, so a busy day is no hot spot.  Both append what a batch adds to a
day, and the table of days is the sum.  A line counts under the day written in
it, however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.operators.weblog import dated_requests
from laborlens.sources.tables import WEBLOG, stream_path
from laborlens.streaming.batches import append_attempt, read_batches, waiting_files
from laborlens.streaming.devices import job_folder

ADDED_SCHEMA = "day date, added bigint"


def _add_per_day(rows: DataFrame, path: str, checkpoint: str):
    """Start a stream that appends the number of rows per day of every batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        append_attempt(batch.groupBy("day").agg(F.count("*").alias("added")), path, batch_id)

    return rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def run_daily_users_stream(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None,
) -> None:
    """Count every line available under ``source`` and stop; a later run goes on from there."""
    requests = dated_requests(waiting_files(spark, source, max_files_per_trigger))
    first_seen = requests.where(F.col("user_id") != "-").dropDuplicates(["day", "user_id"])
    streams = [_add_per_day(rows, f"{out_dir}/{name}", f"{checkpoint}/{name}") for name, rows in (("requests", requests), ("users", first_seen))]
    for stream in streams:
        stream.awaitTermination()


def current_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """The table of days: requests, and distinct users other than ``-``."""
    parts = [read_batches(spark, f"{out_dir}/{name}", ADDED_SCHEMA).select("day", F.lit(name).alias("kind"), "added") for name in ("requests", "users")]
    added = {name: F.coalesce(F.sum(F.when(F.col("kind") == name, F.col("added"))), F.lit(0)).alias(name) for name in ("requests", "users")}
    return parts[0].unionByName(parts[1]).groupBy("day").agg(*added.values())


def daily_users_stream(spark: SparkSession, root: str) -> DataFrame:
    source = stream_path(root, WEBLOG)
    base = job_folder(spark, "daily_users_stream", source)
    run_daily_users_stream(spark, source, f"{base}/out", f"{base}/checkpoint")
    return current_days(spark, f"{base}/out")
