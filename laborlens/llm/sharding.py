"""Sharding of documents by size with histogram sort.

Documents get a sort key in which equal texts are neighbours.  The splitters
between shards are found by counting exact bytes below candidate keys: each
pass cuts the key ranges that still hold an undecided splitter into finer
bins, until some bin edge has the wanted number of bytes below it.  Then the
rows are exchanged once.  Only bin totals reach the driver, at most
``BINS`` per undecided splitter and pass.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from laborlens.llm.storage import documents, written

KEY_BITS = 60
TEXT_BITS = 36
BIN_BITS = 12
BINS = 1 << BIN_BITS
ROWS_PER_SLICE = 100_000


def sort_key(text: Column, row_id: Column) -> Column:
    """A key below 2**60: a hash of the text, then a hash that tells rows apart.

    A group of equal texts is one stretch of the key range, and can still be
    cut where it is larger than a shard.
    """
    low_bits = KEY_BITS - TEXT_BITS
    high = F.shiftrightunsigned(F.xxhash64(text), 64 - TEXT_BITS)
    low = F.shiftrightunsigned(F.xxhash64(row_id), 64 - low_bits)
    return F.shiftleft(high, low_bits).bitwiseOR(low)


def find_splitters(keys: DataFrame, n_shards: int, tolerance: float) -> list[int]:
    """Keys that cut ``keys`` (``key``, ``size``) into shards of near equal size.

    A splitter is settled as soon as the bytes below it are within
    ``tolerance`` (a share of the mean shard) of the wanted number, or when
    the key has no finer bins left.
    """
    # (first key of the range, its width in bits, bytes below it) -> wanted totals.
    total = keys.agg(F.sum("size")).first()[0] or 0
    targets = {i: total * i / n_shards for i in range(1, n_shards)}
    slack = tolerance * total / n_shards
    ranges = {i: (0, KEY_BITS, 0) for i in targets}
    splitters: dict[int, int] = {}
    while ranges:
        bits = next(iter(ranges.values()))[1]
        step = bits - BIN_BITS
        starts = {low for low, _, _ in ranges.values()}
        within = F.shiftright("key", bits).isin([low >> bits for low in starts])
        counted = (
            keys.where(within).groupBy(F.shiftright("key", step).alias("bin")).agg(F.sum("size").alias("size")).collect()
        )
        sizes: dict[int, dict[int, int]] = {low: {} for low in starts}
        for row in counted:
            sizes[row["bin"] >> BIN_BITS << bits][row["bin"]] = row["size"]
        following = {}
        for i, (low, _, below) in ranges.items():
            bins = sorted(sizes[low])
            upto = [below, *accumulate((sizes[low][b] for b in bins), initial=below)][1:]
            # upto[k] bytes lie below bins[k]; the last entry closes the range.
            edges = [b << step for b in bins] + [(bins[-1] + 1) << step if bins else low]
            k = bisect_left(upto, targets[i])
            near = min((j for j in (k - 1, k) if 0 <= j < len(upto)), key=lambda j: abs(upto[j] - targets[i]))
            if abs(upto[near] - targets[i]) <= slack or step == 0 or k == 0:
                splitters[i] = edges[near]
            else:
                following[i] = (edges[k - 1], step, upto[k - 1])
        ranges = following
    return [splitters[i] for i in sorted(splitters)]


def shard_by_size(docs: DataFrame, n_shards: int, tolerance: float = 0.002) -> DataFrame:
    """Deal documents to shards of near equal size.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``size`` (UTF-8 bytes plus 1, a null text having none),
    ``text_crc32``, ``shard`` from 0 and ``slot``, the place in the shard
    without gaps from 0.  Equal texts share a shard unless a boundary falls
    inside their group; repeated rows and null ids are rows like any other.
    An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        # The written table fixes the row ids, which differ between runs.
        sort_key(text, F.struct("doc_id", F.monotonically_increasing_id())).alias("key"),
    )
    keys = written(rows, "shard-keys")
    splitters = find_splitters(keys, n_shards, tolerance)
    shard = F.lit(0)
    for s in splitters:
        shard = shard + (F.col("key") >= s).cast("int")
    # Slots are numbered in slices of a shard, so no task sorts a whole shard.
    n_slices = max(1, -(-keys.count() // (n_shards * ROWS_PER_SLICE)))
    dealt = keys.withColumn("shard", shard).withColumn("slice", F.pmod("key", F.lit(n_slices)).cast("int"))
    counts = dealt.groupBy("shard", "slice").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    numbered = dealt.withColumn(
        "place", F.row_number().over(Window.partitionBy("shard", "slice").orderBy("key", "doc_id")) - 1
    )
    return numbered.join(offsets, ["shard", "slice"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place")).cast("bigint").alias("slot")
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes."""
    dealt = shard_by_size(documents(spark, root), 16)
    return dealt.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
