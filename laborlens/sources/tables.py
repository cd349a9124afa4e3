"""Access to the raw input tables.

Every input is one Parquet dataset named ``<root>/<name>.parquet``.  Readers
return lazy DataFrames; a projection or filter applied later reaches the
scan (``ReadSchema`` / ``PushedFilters`` in the physical plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PETITIONS = "petitions"
WAGE_LINES = "wage_lines"
WAGE_PAGES = "wage_pages"
POSTINGS = "postings"
POSTING_PAGES = "posting_pages"
WEBLOG = "weblog"
ACCOUNTS = "accounts"
DEVICE_STATUS = "device_status"

INPUT_TABLES = (PETITIONS, WAGE_LINES, WAGE_PAGES, POSTINGS, POSTING_PAGES, WEBLOG, ACCOUNTS, DEVICE_STATUS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, spread: int | None = None) -> DataFrame:
    """Read one input table.

    ``spread`` deals the rows to that many tasks, for a table stored as one
    row group whose rows need much work; by default it is read as stored.
    """
    df = spark.read.parquet(table_path(root, name))
    return df if spread is None else df.repartition(spread)


def stream_path(root: str, name: str) -> str:
    """Path for a file-stream source over a table.

    A streaming file source watches a folder or a glob pattern; the one-name
    brace pattern matches the table whether it is a single Parquet file or a
    folder of part files, and new part files added to the folder are
    picked up by later micro-batches.
    """
    return f"{root.rstrip('/')}/{{{name}.parquet}}"
