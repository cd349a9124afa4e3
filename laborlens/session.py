"""Session settings the jobs are designed for.

``build_session`` is a convenience for command-line runs; on a cluster the
session usually comes from the platform and ``tune_session`` applies the
settings that matter to these jobs without touching master or memory.
"""

from __future__ import annotations

import re
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins from runtime
# sizes, coalesces small shuffle partitions and splits skewed join keys.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def tune_session(spark: SparkSession) -> SparkSession:
    for k, v in JOB_SETTINGS.items():
        spark.conf.set(k, v)
    return spark


def build_session(app_name: str = "laborlens", master: str | None = None, **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for k, v in {**JOB_SETTINGS, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming state and intermediate tables go below it.  On a cluster it
    must be set, because a machine-local folder would not survive the loss of
    an executor.  A ``local[n]`` session, which is a single process, gets a
    scratch folder of its own when none is set.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path and re.fullmatch(r"local(\[.*\])?", context.master):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        path = context.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return path.rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared one and go on from the written table.

    What is read several times is then computed once, and a lost executor
    costs a reread."""
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
