"""Near-duplicate embeddings by Euclidean p-stable hashing.

1. Equal vectors become one node with a number of copies.
2. Unit vectors are projected on random normal directions, and every
   projection is cut into steps of equal width.  A table combines the steps of
   several directions into one bucket number.  Near vectors fall into the same
   bucket of a table with a known probability, so the number of tables follows
   from the recall that is asked for; the number of directions in each follows
   from the number of vectors, so that buckets do not fill up as a table grows.
3. Vectors that share a bucket are compared by their exact cosine, each pair
   in its first common table only.  A bucket of very many vectors is cut into
   blocks, and every pair of blocks is a unit of work of its own.  Tasks send
   on a count of links and one root per vector, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.llm.arrow import ranges
from laborlens.llm.hashing import mix
from laborlens.llm.storage import written
from laborlens.operators.components import connected_components
from laborlens.sources.tables import table_path

SEED = 20240611
# Width of a step, in distances of two vectors that are just near enough.
STEP = 6
# Unrelated vectors that a bucket may hold on average.
UNRELATED = 50
# Larger buckets are compared in blocks of about this many vectors.
BLOCK = 2048
PAIRS = 1_000_000


def same_step(distance: float, width: float) -> float:
    """Probability that a random projection puts two points at a distance into the same step."""
    r = width / distance
    return math.erf(r / math.sqrt(2)) - math.sqrt(2 / math.pi) / r * (1 - math.exp(-r * r / 2))


@dataclass(frozen=True)
class StepHash:
    """``tables`` bucket numbers from ``directions`` projections each."""

    tables: int
    directions: int
    width: float

    @classmethod
    def for_recall(cls, vectors: int, threshold: float, recall: float) -> StepHash:
        """Hashes that find a pair at the threshold with probability ``recall``; right angles are unrelated."""
        near = math.sqrt(2 - 2 * threshold)
        width = STEP * near
        directions = max(1, math.ceil(math.log(max(vectors, 1) / UNRELATED) / -math.log(same_step(math.sqrt(2), width))))
        tables = math.ceil(math.log(1 - recall) / math.log(1 - same_step(near, width) ** directions))
        return cls(tables, directions, width)

    def __call__(self, unit: np.ndarray) -> np.ndarray:
        """A row of bucket numbers for every unit vector."""
        rng = np.random.default_rng([SEED, unit.shape[1]])
        directions = rng.standard_normal((unit.shape[1], self.tables * self.directions))
        shift = rng.uniform(0, self.width, self.tables * self.directions)
        steps = np.floor((unit @ directions + shift) / self.width).astype(np.int64).view(np.uint64)
        steps = steps.reshape(len(unit), self.tables, self.directions)
        bucket = np.full((len(unit), self.tables), unit.shape[1], np.uint64)
        for k in range(self.directions):
            bucket = mix(bucket + steps[:, :, k])
        return bucket.astype(np.uint32).view(np.int32)


def unit_vectors(values: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, without overflow."""
    values = values.astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def comparable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, one of them not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest of 0 ... n-1 that each is connected to by the pairs (a, b)."""
    root = np.arange(n)
    while True:
        x, y = root[a], root[b]
        open_ = x != y
        if not open_.any():
            return root
        np.minimum.at(root, np.maximum(x, y)[open_], np.minimum(x, y)[open_])
        while (root[root] != root).any():
            root = root[root]


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int) -> Iterator[pa.Table]:
    """Sorted batches as tables of at least ``rows`` rows that end where a group of equal keys ends."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) < rows:
            continue
        table = pa.Table.from_batches(waiting)
        last = [table[k][-1] for k in keys]
        end = len(table)
        while end and all(table[k][end - 1] == v for k, v in zip(keys, last)):
            end -= 1
        if end:
            yield table.slice(0, end)
        waiting = table.slice(end).to_batches()
    if waiting:
        yield pa.Table.from_batches(waiting)


def candidate_pairs(keys: np.ndarray, block: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows to compare, about PAIRS at a time.

    ``keys`` are sorted columns table, bucket, a, b.  Rows of one group meet
    each other if its blocks a and b are the same, else those of the other block.
    """
    n = keys.shape[1]
    new = np.ones(n, bool)
    new[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
    group = np.cumsum(new) - 1
    end = np.append(np.flatnonzero(new)[1:], n)[group]
    inside = keys[2] == keys[3]
    in_first = block == keys[2]
    other = (np.flatnonzero(new) + np.bincount(group, in_first).astype(np.int64))[group]
    first = np.where(inside, np.arange(n) + 1, np.where(in_first, other, end))
    count = end - first
    total = np.cumsum(count)
    begin = 0
    while begin < n:
        stop = max(begin + 1, int(np.searchsorted(total, total[begin] - count[begin] + PAIRS, side="right")))
        yield np.repeat(np.arange(begin, stop), count[begin:stop]), ranges(first[begin:stop], count[begin:stop])
        begin = stop


def similar_vectors(vectors: DataFrame, threshold: float = 0.95, recall: float = 0.99) -> DataFrame:
    """Links between vectors with a cosine of at least ``threshold``, and the groups they form.

    ``vectors`` has an integer ``vec_id`` and ``embedding``, an array of
    numbers; other columns are ignored.  Returns for every row ``vec_id``,
    ``n_links`` (other rows linked directly), ``component_id`` (smallest id
    reachable by links) and ``kept``, true for one row of each group.

    A pair just at the threshold is found with probability ``recall``, closer
    ones with more; equal vectors always.  No pair below it is linked.
    Vectors that are null, empty or zero, or hold null or non-finite
    components, link with nothing, nor do rows with a null id, whose component
    is null, or vectors of different lengths.  Every row counts as a vector, so
    a row given twice links with itself.  An empty table gives an empty result.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.withColumn("embedding", F.when(F.col("vec_id").isNotNull() & comparable(F.col("embedding")), F.col("embedding")))
    classes = rows.where("embedding is not null").groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    classes = written(classes, "vector-classes")
    hashes = StepHash.for_recall(classes.count(), threshold, recall)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["embedding"].value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                same = batch.filter(pa.array(sizes == size))
                unit = unit_vectors(same["embedding"].flatten().to_numpy().reshape(-1, size))
                buckets = hashes(unit)
                columns = [same["node"], same["copies"], *(pa.array([r.tobytes() for r in x], pa.binary()) for x in (unit, buckets))]
                listed = pa.ListArray.from_arrays(np.arange(0, buckets.size + 1, hashes.tables, dtype=np.int32), buckets.ravel())
                yield pa.RecordBatch.from_arrays([*columns, listed], ["node", "copies", "unit", "signature", "buckets"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["table", "bucket", "a", "b"], BLOCK):
            keys = np.stack([table[k].to_numpy() for k in ("table", "bucket", "a", "b")])
            node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
            signature = np.frombuffer(b"".join(table["signature"].to_pylist()), np.int32).reshape(len(table), -1).T.copy()
            sizes = np.array([len(u) // 8 for u in table["unit"].to_pylist()])
            unit = np.zeros((len(table), sizes.max()))
            unit[np.arange(sizes.max()) < sizes[:, None]] = np.frombuffer(b"".join(table["unit"].to_pylist()), np.float64)
            for i, j in candidate_pairs(keys, table["block"].to_numpy()):
                fresh = sizes[i] == sizes[j]
                for earlier in range(int(keys[0].max())):
                    fresh &= (signature[earlier][i] != signature[earlier][j]) | (keys[0][i] <= earlier)
                i, j = i[fresh], j[fresh]
                near = np.einsum("ij,ij->i", unit[i], unit[j]) >= threshold
                i, j = i[near], j[near]
                links = np.bincount(i, copies[j], len(table)) + np.bincount(j, copies[i], len(table))
                linked = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[linked]), pa.array(node[roots(i, j, len(table))[linked]]), pa.array(links[linked].astype(np.int64))], ["node", "root", "links"]
                )

    signed = written(classes.mapInArrow(sign, "node long, copies long, unit binary, signature binary, buckets array<int>"), "vector-hashes")
    placed = signed.select("node", F.posexplode("buckets").alias("table", "bucket"))
    shared = placed.groupBy("table", "bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1")
    blocks = placed.join(shared, ["table", "bucket"]).withColumn("block", F.expr("cast(pmod(xxhash64(node), blocks) as int)"))
    met = blocks.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "node", "table", "bucket", "block", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b")
    )
    units = met.join(signed.drop("buckets"), "node").repartition("table", "bucket", "a", "b").sortWithinPartitions("table", "bucket", "a", "b", "block")
    found = written(units.mapInArrow(compare, "node long, root long, links long"), "vector-links")

    groups = connected_components(found.select(F.col("node").alias("u"), F.col("root").alias("v")))
    counted = found.groupBy("node").agg(F.sum("links").alias("links"))
    described = classes.join(counted, "node", "left").join(groups, "node", "left").select(
        "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component")
    )
    return rows.join(described, "embedding", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("component").isNull() | (F.col("component") == F.col("vec_id")), F.lit(True)).alias("kept"),
    )


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, at a cosine of 0.95."""
    return similar_vectors(spark.read.parquet(table_path(root, "embeddings")))
