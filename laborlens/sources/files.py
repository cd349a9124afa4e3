"""Readers for the text formats at the edges of the pipelines.

Between stages the jobs use Parquet; text and CSV appear only where data
enters or leaves.  Readers are lazy and take a file or a directory.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def scan_text(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Lines of text files as a ``value`` column."""
    return spark.read.text(path if isinstance(path, str) else list(path))


# Spark reads both an unquoted empty field and a quoted "" as null unless the
# null marker differs from the empty string; the writers below quote empty
# strings, so readers mark nulls with a character that never occurs in text.
_NULL_MARK = "\u0000"


def scan_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, keep_empty: bool = True,
             **options) -> DataFrame:
    """CSV with a header; a declared schema avoids the inference pass.  With
    ``keep_empty`` a quoted empty field reads back as an empty string and an
    unquoted one as null."""
    reader = spark.read.option("header", True).option("escape", '"')
    if keep_empty:
        reader = reader.option("nullValue", _NULL_MARK).option("emptyValue", "")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def scan_delimited(
    spark: SparkSession, path: str, sep: str, schema: StructType | str, multi_line: bool = True
) -> DataFrame:
    """Delimited text with a header line in every file (each file's header
    is dropped) and a literal, possibly multi-character separator.  Values
    that hold the separator or a line break are quoted by ``sink_delimited``."""
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("nullValue", _NULL_MARK)
        .option("emptyValue", "")
        .schema(schema)
        .csv(path)
    )


def split_cells(lines: DataFrame, header: Sequence[str], sep: str) -> tuple[DataFrame, DataFrame]:
    """Cells of unquoted text lines in the column ``value``, and the lines rejected for their number of cells.

    The header line that every file begins with is left out.  A separator is
    literal, and an empty last cell is a cell.
    """
    cells = F.split(F.col("value"), re.escape(sep), -1)
    body = lines.where(F.col("value") != sep.join(header))
    fits = F.size(cells) == len(header)
    return body.where(fits).select(*[F.get(cells, i).alias(name) for i, name in enumerate(header)]), body.where(~fits).select("value")


def scan_tuple_text(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """``(a,b,c,d)`` lines: every parenthesis is deleted, then the line is
    split on commas and the fields are cast to the schema's types.  A
    parenthesis inside a value is lost, as the format cannot tell it apart."""
    lines = spark.read.text(path)
    fields = F.split(F.translate(F.col("value"), "()", ""), ",", -1)
    return bind_schema(lines.select(fields.alias("_fields")), "_fields", schema)


def bind_schema(df: DataFrame, fields: str, schema: StructType) -> DataFrame:
    """Name positional fields of an array column and cast them (null when a
    field is missing or does not cast)."""
    return df.select(
        *[F.get(F.col(fields), i).try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    )


def union_batches(frames: Sequence[DataFrame]) -> DataFrame:
    """Append batches with the same columns, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)
