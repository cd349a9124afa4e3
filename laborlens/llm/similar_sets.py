"""Exact Jaccard join of documents on their sets of word shingles.

1. Documents with the same set are one node from here on.
2. Every shingle gets a frequency, counted over all documents.  Linked sets
   share a shingle among the first few of each, rarest first, and shingles
   that only one document has cannot be it.  Nodes that share such a shingle
   form candidate groups.  Nodes of one bucket of documents are grouped before
   they are exchanged, so a shingle of very many nodes adds one entry each.
3. Links inside a group come from an inverted index over the rarest
   shingles.  Its lists are sorted by the position of the shingle in the set,
   and everything behind the last position that can still reach the
   threshold is skipped.  A set that links to another one takes over that
   one's answers: whatever is in its component needs no comparison.

No link is lost: steps 2 and 3 only leave out pairs that cannot reach the
threshold or are connected already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.llm.arrow import DEALT, deal, gathered, text_slices
from laborlens.llm.hashing import mix
from laborlens.llm.shingles import shingle_sets
from laborlens.llm.storage import bucket_count, documents, written
from laborlens.operators.components import connected_components

# Larger groups are compared in blocks of about this many shingles.
GROUP_SHINGLES = 4_000_000


def set_id(hashes: np.ndarray) -> int:
    """A signed 64-bit id of a set."""
    with np.errstate(over="ignore"):
        total = mix(hashes).sum(dtype=np.uint64) + np.uint64(len(hashes))
    return int(mix(np.array([total]))[0].astype(np.int64))


def prefix_size(n: int | np.ndarray, percent: int) -> int | np.ndarray:
    """Linked sets share one of the first n - t * n + 1 shingles of each, in any common order."""
    return n + 1 + -n * percent // 100


def frequency_class(counts: np.ndarray) -> np.ndarray:
    """0 for a shingle of one document, then growing with the logarithm of the count."""
    return np.where(counts < 2, 0, np.minimum(4 * np.log2(np.maximum(counts, 2)), 255)).astype(np.uint8)


def rare_shared(hashes: np.ndarray, classes: np.ndarray, percent: int) -> np.ndarray:
    """The shingles among a set's rarest ones that other documents have too."""
    order = (classes.astype(np.uint64) << np.uint64(56)) | (hashes >> np.uint64(8))
    n = prefix_size(len(hashes), percent)
    first = np.argpartition(order, n - 1)[:n]
    return hashes[first[classes[first] > 0]]


def bucket_entries(nodes: np.ndarray, shingles: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(shingle, node) entries that connect the nodes of a bucket as their shingles do.

    Every shingle is listed once, with the smallest node that has it.  The
    other nodes hang on that one under a key of their own.
    """
    key = np.concatenate(shingles)
    node = np.repeat(nodes, [len(s) for s in shingles])
    order = np.lexsort((node, key))
    key, node = key[order], node[order]
    first = np.ones(len(key), bool)
    first[1:] = key[1:] != key[:-1]
    root = node[first][np.cumsum(first) - 1]
    pairs = np.unique(np.stack([root[node != root], node[node != root]]), axis=1)
    roots = np.unique(pairs[0])
    own = mix(nodes.astype(np.uint64)).sum(dtype=np.uint64)
    hung = np.concatenate([pairs, np.stack([roots, roots])], axis=1)
    return np.concatenate([key[first], mix(hung[0].astype(np.uint64) ^ own)]), np.concatenate([node[first], hung[1]])


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Component number of every set, for links of at least ``percent`` Jaccard similarity."""
    n_sets = len(sets)
    label = np.arange(n_sets)
    members = {i: [i] for i in range(n_sets)}
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(n_sets), sizes)
    _, token, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Rarest shingles first, the same order in all sets.
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    n_single = int((counts == 1).sum())
    token = rank[token]
    order = np.lexsort((token, owner))
    token = token[order]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    position = np.arange(len(token)) - bounds[owner]
    prefix = prefix_size(sizes, percent)
    indexed = np.flatnonzero((position < prefix[owner]) & (token >= n_single))
    by_token = indexed[np.lexsort((position[indexed], token[indexed]))]
    list_token, list_set, list_position = token[by_token], owner[by_token], position[by_token]
    present = np.zeros(len(counts), bool)
    for x in np.argsort(sizes, kind="stable"):
        mine = token[bounds[x] : bounds[x + 1]]
        first = int(np.searchsorted(mine, n_single))
        marked = False
        compared: set[int] = set()
        for i in range(first, int(prefix[x])):
            start, end = np.searchsorted(list_token, (mine[i], mine[i] + 1))
            # Shingles before the first common one are differences.
            furthest = sizes[x] * (100 - percent) // percent - i
            end = start + np.searchsorted(list_position[start:end], furthest, side="right")
            others = list_set[start:end]
            for y in others[label[others] != label[x]]:
                if label[y] == label[x] or int(y) in compared:
                    continue
                compared.add(int(y))
                if not marked:
                    present[mine] = marked = True
                common = int(present[token[bounds[y] : bounds[y + 1]]].sum())
                if 100 * common >= percent * (sizes[x] + sizes[y] - common):
                    small, large = sorted((int(label[x]), int(label[y])), key=lambda c: len(members[c]))
                    label[members[small]] = large
                    members[large] += members.pop(small)
        if marked:
            present[mine] = False
    return label


def similar_documents(docs: DataFrame, percent: int = 90, words: int = 3) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of at least ``percent``.

    ``docs`` has an integer ``doc_id`` and ``text``; other columns are
    ignored.  Returns ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest id reachable by links, for every row.  Null, empty and blank
    texts have no shingles and stay alone, as do rows with a null id, whose
    component is null.  An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")

    n_buckets = bucket_count(docs)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                sets = shingle_sets(rows["text"], words)
                counts, ids = pa.array([len(s) for s in sets], pa.int64()), pa.array([set_id(s) for s in sets], pa.int64())
                yield pa.RecordBatch.from_arrays([rows["doc_id"], counts, ids], ["doc_id", "n_shingles", "node"])

    def distinct_sets(texts: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
        sets = [s for b in texts.to_batches() for rows in text_slices(b, "text") for s in shingle_sets(rows["text"], words) if len(s)]
        ids, first = np.unique(np.array([set_id(s) for s in sets], np.int64), return_index=True)
        return ids, [sets[i] for i in first]

    def short_keys(hashes: np.ndarray) -> np.ndarray:
        """Hash bucket above, 32 more bits below: enough to count by."""
        return hashes % np.uint64(n_buckets) << np.uint64(32) | (hashes // np.uint64(n_buckets)) & np.uint64(0xFFFFFFFF)

    def count_local(texts: pa.Table) -> pa.Table:
        _, sets = distinct_sets(texts)
        if not sets:
            return deal(np.empty(0, np.int64))
        keys, counts = np.unique(short_keys(np.concatenate(sets)), return_counts=True)
        buckets = (keys >> np.uint64(32)).astype(np.int64)
        return deal(buckets, keys.astype(np.uint32), np.minimum(counts, 65535).astype(np.uint16), origin=texts["bucket"][0].as_py())

    def count_all(table: pa.Table) -> pa.Table:
        rows = table["columns"].to_pylist()
        keys, counts, origins = gathered(table, "u4", "u2", "i8")
        _, place = np.unique(keys, return_inverse=True)
        classes = frequency_class(np.bincount(place, counts))[place]
        ends = np.cumsum([len(r[0]) // 4 for r in rows])
        out = [[c.tobytes(), np.int64(table["bucket"][0].as_py()).tobytes()] for c in np.split(classes, ends[:-1])]
        return pa.table({"bucket": pa.array(origins, pa.int32()), "columns": pa.array(out, pa.list_(pa.binary()))})

    def list_rare(texts: pa.Table, frequencies: pa.Table) -> pa.Table:
        ids, sets = distinct_sets(texts)
        if not sets:
            return deal(np.empty(0, np.int64))
        # Classes come back in the order of the keys that were sent.
        rows = sorted(frequencies["columns"].to_pylist(), key=lambda r: int.from_bytes(r[1], "little"))
        classes = np.frombuffer(b"".join(r[0] for r in rows), np.uint8)
        _, place = np.unique(short_keys(np.concatenate(sets)), return_inverse=True)
        by_set = np.split(classes[place], np.cumsum([len(s) for s in sets])[:-1])
        key, node = bucket_entries(ids, [rare_shared(s, c, percent) for s, c in zip(sets, by_set)])
        return deal((key % np.uint64(n_buckets)).astype(np.int64), key, node)

    def connect(table: pa.Table) -> pa.Table:
        key, node = gathered(table, "u8", "i8")
        order = np.lexsort((node, key))
        key, node = key[order], node[order]
        first = np.ones(len(key), bool)
        first[1:] = key[1:] != key[:-1]
        root = node[first][np.cumsum(first) - 1]
        u, v = np.unique(np.stack([node[node != root], root[node != root]]), axis=1)
        return pa.table({"u": u, "v": v})

    measured = written(docs.mapInArrow(measure, "doc_id long, n_shingles long, node long"), "shingle-sets")
    nodes = measured.where("doc_id is not null and n_shingles > 0")
    texts = docs.where("doc_id is not null").withColumn("bucket", F.pmod("doc_id", F.lit(n_buckets)).cast("int")).groupBy("bucket")
    frequencies = texts.applyInArrow(count_local, DEALT).groupBy("bucket").applyInArrow(count_all, DEALT)
    rare = texts.cogroup(frequencies.groupBy("bucket")).applyInArrow(list_rare, DEALT)
    near = rare.groupBy("bucket").applyInArrow(connect, "u long, v long")
    groups = connected_components(near)

    # One document stands for each node of a group.
    chosen = nodes.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n")).join(groups, "node")
    blocks = chosen.groupBy("component").agg(F.ceil(F.sum("n") / GROUP_SHINGLES).cast("int").alias("blocks"))
    # A group of several blocks is compared block by block, each pair of blocks once.
    dealt = chosen.join(blocks, "component").withColumn("block", F.pmod("node", F.col("blocks")).cast("int"))
    placed = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.greatest(F.col("blocks") - 1, F.lit(0))))).select(
        "doc_id", "component", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b")
    )

    def link(table: pa.Table) -> pa.Table:
        sets = [s for rows in table.to_batches() for part in text_slices(rows, "text") for s in shingle_sets(part["text"], words)]
        ids = np.array([set_id(s) for s in sets], np.int64)
        label = link_sets(sets, percent)
        return pa.table({"u": ids, "v": ids[label]})

    links = docs.join(placed, "doc_id").groupBy("component", "a", "b").applyInArrow(link, "u long, v long")
    linked = connected_components(links)

    rooted = measured.select("doc_id", "n_shingles", "node").join(linked, "node", "left")
    rooted = rooted.withColumn("root", F.coalesce("component", "node")).drop("component", "node")
    firsts = rooted.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("first"))
    alone = F.col("doc_id").isNull() | (F.col("n_shingles") == 0)
    return rooted.join(firsts, "root", "left").select(
        "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("first")).alias("component_id")
    )


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, on three-word shingles at 0.9."""
    return similar_documents(documents(spark, root))
