"""Idempotent micro-batch output without deleting anything.

Each micro-batch appends its rows under ``batch=<id>/attempt=<uuid>`` and,
once that write has returned, records the attempt as committed.  Files of one
write appear one after another, so an attempt that was cut short can leave
some; it has no record and is never read.  A batch replayed after a restart
adds a second committed attempt.  Readers keep exactly one committed attempt
per batch, so every batch counts once however often it ran.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ATTEMPT_SCHEMA = "batch int, attempt string"


def folder_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path)


def append_attempt(df: DataFrame, path: str, batch_id: int) -> None:
    attempt = uuid.uuid4().hex
    marked = {"batch": F.lit(int(batch_id)), "attempt": F.lit(attempt)}
    df.withColumns(marked).write.mode("append").partitionBy("batch", "attempt").parquet(f"{path}/rows")
    record = df.sparkSession.range(1).select(*(c.alias(name) for name, c in marked.items()))
    record.coalesce(1).write.mode("append").parquet(f"{path}/committed")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of one committed attempt per batch, with the ``batch`` column.

    ``schema`` declares the columns of the rows; before the first batch, or
    when no batch had a row, the result is empty.
    """
    if not (folder_exists(spark, f"{path}/committed") and folder_exists(spark, f"{path}/rows")):
        return spark.createDataFrame([], f"{schema}, batch int")
    rows = spark.read.schema(f"{schema}, {ATTEMPT_SCHEMA}").parquet(f"{path}/rows")
    committed = spark.read.schema(ATTEMPT_SCHEMA).parquet(f"{path}/committed")
    chosen = committed.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return rows.join(chosen, ["batch", "attempt"], "left_semi").drop("attempt")


def latest_per_key(df: DataFrame, key: str) -> DataFrame:
    """The row of the latest batch for each key."""
    w = Window.partitionBy(key).orderBy(F.col("batch").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "batch")


def waiting_files(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    """A stream over the Parquet files at ``source``: all waiting ones at once, unless a limit is given."""
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)
