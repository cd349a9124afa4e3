"""Token-id files in a word-aligned binary code.

Ids are packed into 64-bit words: the top four bits select how many ids a
word holds, the other 60 hold them in fields of equal width.  Ids too wide
for the packed fields take a word of their own.  A file row is one chunk of
whole documents; its ids form blocks of ``BLOCK`` ids that start on a word,
with the word offset of each, so blocks decode independently and all words
of one selector decode in one vector operation.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborlens.llm.arrow import ranges, text_slices
from laborlens.llm.storage import documents, scratch_path
from laborlens.llm.tokens import encoder, vocabulary_path

BLOCK = 1024
# Ids per word by selector, widest fields first.
PER_WORD = (1, 2, 3, 4, 5, 6, 8, 12)
WIDTHS = tuple(60 // n for n in PER_WORD)

FILE_SCHEMA = (
    "part int, first_id long, n_ids long, words binary, block_words binary, doc_ids array<bigint>, doc_ends array<bigint>"
)
LENGTH_OF = np.array(PER_WORD, np.int64)


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of an id array, and the word offset of every block."""
    n = len(ids)
    n_blocks = -(-n // BLOCK)
    padded = np.zeros(n_blocks * BLOCK + max(PER_WORD), np.uint64)
    padded[:n] = ids
    bits = np.zeros(len(padded), np.uint8)
    for limit in (5, 7, 10, 12, 15, 20, 30):
        bits[padded >= (1 << limit)] = limit + 1
    # Widest id of the next `count` ids, grown one id at a time.
    selector = np.zeros(n_blocks * BLOCK, np.uint8)
    widest, reach = bits.copy(), 1
    for code, (count, width) in enumerate(zip(PER_WORD, WIDTHS)):
        while reach < count:
            widest[:-reach] = np.maximum(widest[:-reach], bits[reach:])
            reach += 1
        selector[widest[: len(selector)] <= width] = code
    # All blocks are cut into words side by side.  A word may reach past its
    # block's end; the reader drops what is too much.
    at = np.arange(n_blocks, dtype=np.int64) * BLOCK
    ends = np.minimum(at + BLOCK, n)
    starts_word = np.zeros(n_blocks * BLOCK, bool)
    while len(at):
        starts_word[at] = True
        at = at + LENGTH_OF[selector[at]]
        open_blocks = at < ends
        at, ends = at[open_blocks], ends[open_blocks]
    starts = np.flatnonzero(starts_word)
    codes = selector[starts]
    words = codes.astype(np.uint64) << np.uint64(60)
    for code, (count, width) in enumerate(zip(PER_WORD, WIDTHS)):
        mine = np.flatnonzero(codes == code)
        for k in range(count):
            words[mine] |= padded[starts[mine] + k] << np.uint64(k * width)
    return words, np.searchsorted(starts, np.arange(n_blocks, dtype=np.int64) * BLOCK)


def unpack(words: np.ndarray, block_words: np.ndarray, n: int) -> np.ndarray:
    """The ids behind ``pack``'s words."""
    codes = (words >> np.uint64(60)).astype(np.int64)
    counts = LENGTH_OF[codes]
    starts = np.cumsum(counts) - counts
    fields = np.zeros(int(counts.sum()), np.uint32)
    for code, (count, width) in enumerate(zip(PER_WORD, WIDTHS)):
        mine = np.flatnonzero(codes == code)
        mask = np.uint64((1 << width) - 1)
        for k in range(count):
            fields[starts[mine] + k] = (words[mine] >> np.uint64(k * width)) & mask
    # A block's last word can hold fields past the block's end.
    sizes = np.minimum(BLOCK, n - np.arange(len(block_words), dtype=np.int64) * BLOCK)
    return fields[ranges(starts[block_words], sizes)] if n else fields


def write_token_files(docs: DataFrame, path: str, vocabulary: str | None = None) -> None:
    """Write the ids of all documents to ``path`` in ascending order of ``doc_id``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A null
    text is empty, and every text is followed by the end id.  Null ids come
    first; rows with the same id follow each other, each kept.  Rows are
    range-partitioned, so files hold consecutive stretches of the order.
    """
    vocabulary = vocabulary or vocabulary_path()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in text_slices(batch, "text"):
                ids, offsets = encoder(vocabulary).encode(rows["text"])
                words, block_words = pack(ids)
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array([part], pa.int32()),
                        "first_id": [first],
                        "n_ids": [len(ids)],
                        "words": [words.tobytes()],
                        "block_words": [block_words.astype(np.int64).tobytes()],
                        "doc_ids": pa.array([rows["doc_id"].to_pylist()], pa.list_(pa.int64())),
                        "doc_ends": pa.array([offsets[1:]], pa.list_(pa.int64())),
                    }
                )
                first += len(ids)

    # The row number tells rows of one id apart, so a frequent id can be split.
    ordered = (
        docs.select("doc_id", "text")
        .withColumn("row", F.monotonically_increasing_id())
        .repartitionByRange("doc_id", "row")
        .sortWithinPartitions("doc_id", "row")
        .select("doc_id", "text")
    )
    ordered.mapInArrow(encode, FILE_SCHEMA).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str, ids: bool = True) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``start`` counts the ids of all documents before; ``ids_crc32`` is taken
    over the ids as little-endian 32-bit integers.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                flat = unpack(np.frombuffer(row["words"], np.uint64), np.frombuffer(row["block_words"], np.int64), row["n_ids"])
                ends = np.array(row["doc_ends"], np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                out = {
                    "part": pa.array([row["part"]] * len(ends), pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": starts + row["first_id"],
                    "n_tokens": ends - starts,
                    "ids_crc32": pa.array([zlib.crc32(flat[a:b]) for a, b in zip(starts, ends)], pa.int64()),
                }
                if ids:
                    out["ids"] = pa.ListArray.from_arrays(np.append(starts, ends[-1]).astype(np.int32), flat.astype(np.int32))
                yield pa.RecordBatch.from_pydict(out)

    schema = "part int, doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<int>" if ids else "")
    # One row per partition of the writer: few enough for a single window.
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return (
        files.mapInArrow(decode, schema)
        .join(offsets, "part")
        .withColumn("start", F.col("start") + F.col("before"))
        .drop("part", "before")
    )


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and digest what they hold."""
    path = scratch_path(spark, "token-files")
    write_token_files(documents(spark, root), path)
    return read_token_files(spark, path, ids=False)
