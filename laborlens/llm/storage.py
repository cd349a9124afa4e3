"""Intermediate tables of multi-step jobs.

A job that reads an expensive result several times writes it once as Parquet
below ``spark.checkpoint.dir`` and goes on from the written table, so a lost
executor costs one reread instead of a recomputation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.session import checkpoint_root
from laborlens.sources.tables import table_path


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path in the shared folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared table and read it back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Text of one bucket, which a task holds at a time.
BUCKET_BYTES = 8_000_000


def bucket_count(docs: DataFrame) -> int:
    """Buckets for ``docs`` of about BUCKET_BYTES of text each, and more than there are shuffle partitions.

    A task's memory then stays the same when the corpus grows.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return 1 + max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)


def spread_sample(df: DataFrame, key: str, n: int, value: Column, by: str | None = None, among: Column | None = None) -> list[tuple]:
    """(group, value) of up to ``n`` rows for each value of ``by``, the same in every run.

    Keys are hashed into ``n`` buckets and the lowest hash of each bucket is
    taken, so the sample is spread over the table and bounded whatever its
    size; only hashes are compared to choose it.  Only rows that fulfil
    ``among`` count, which is checked after the hashes where these leave few.
    """
    among = F.lit(True) if among is None else among
    keyed = df.withColumn("_hash", F.xxhash64(key)).withColumn("_bucket", F.pmod("_hash", F.lit(n)))
    groups = ["_bucket"] if by is None else [by, "_bucket"]
    lowest = keyed.where(among).groupBy(*groups).agg(F.min("_hash").alias("h")).select("h").distinct()
    chosen = [row["h"] for row in lowest.collect()]
    group = F.lit(None).cast("string") if by is None else F.col(by)
    # Repeated keys leave one value each.
    values = keyed.where(F.col("_hash").isin(chosen)).where(among).select(group.alias("g"), "_bucket", F.struct("_hash", value.alias("v")).alias("s"))
    rows = values.groupBy("g", "_bucket").agg(F.min("s").alias("s")).select("g", "_bucket", "s.v").collect()
    return [(r["g"], r["v"]) for r in sorted(rows, key=lambda r: (r["g"] or "", r["_bucket"]))]
