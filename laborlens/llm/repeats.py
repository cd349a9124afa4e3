"""Removal of passages that occur earlier in the corpus.

A byte goes if a string of ``MATCH`` bytes around it also starts earlier: in
a document of smaller id, or earlier in the same one.  All comparisons are
between substrings by two hashes, 95 bits together, taken from prefix hashes of
each text.

1. Every window of MATCH bytes has a seed, its SEED-byte substring of
   smallest hash, so equal windows meet under equal seeds.  The windows of
   one seed occurrence form a run; the runs are sorted by seed and by the
   hash of all their text.  Runs equal to an earlier one are repeats as a
   whole.
2. Runs that share only their seed with others are taken apart, and their
   windows are sorted by their own hashes.

Rows between steps carry numpy columns for a bucket of hashes or documents,
which keeps the hundreds of millions of positions out of Spark's row format.
Copies inside one slice of input are settled before anything is exchanged,
so a passage that many documents share adds one entry per slice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.llm.arrow import DEALT, deal, gathered, ranges, text_bytes, text_slices
from laborlens.llm.hashing import PrefixHash
from laborlens.llm.storage import bucket_count, documents, written

MATCH = 100
SEED = 32
# Text that is hashed at a time; the arrays for it take many times as much memory.
SLICE_BYTES = 2_000_000


def seed_runs(buf: np.ndarray, offsets: np.ndarray, prefix: PrefixHash) -> tuple[np.ndarray, ...]:
    """Runs of windows that share a seed: (row, seed position, first window, last window)."""
    n = len(buf) - MATCH + 1
    if n <= 0:
        return (np.empty(0, np.int64),) * 4
    at = np.arange(len(buf) - SEED + 1)
    # Hash above, position below: the leftmost of equal seeds wins.
    best = (prefix(at, at + SEED) >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
    width, reach = MATCH - SEED + 1, 1
    while 2 * reach <= width:
        best = np.minimum(best[:-reach], best[reach:])
        reach *= 2
    best = np.minimum(best[:n], best[width - reach : width - reach + n])
    seed = (best & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    inside = np.arange(n) + MATCH <= offsets[1:][row]
    new = np.ones(n, bool)
    new[1:] = (seed[1:] != seed[:-1]) | (row[1:] != row[:-1])
    bounds = np.flatnonzero(new)
    last = np.minimum(np.append(bounds[1:], n) - 1, offsets[1:][row[bounds]] - MATCH)
    kept = inside[bounds]
    return row[bounds][kept], seed[bounds][kept], bounds[kept], last[kept]


def not_first(content: np.ndarray, check: np.ndarray, doc: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort order of entries by content and place, which of them repeat an earlier one, and where contents begin.

    Contents are equal if their hashes and the second hashes in ``check`` are.
    An entry at the same place as the first is the first: the row was given twice.
    """
    order = np.lexsort((at, doc, content))
    same = content[order][1:] == content[order][:-1]
    if (same & (check[order][1:] != check[order][:-1])).any():  # a collision, which the second hash parts
        order = np.lexsort((at, doc, check, content))
        same = (content[order][1:] == content[order][:-1]) & (check[order][1:] == check[order][:-1])
    doc, at = doc[order], at[order]
    first = np.ones(len(order), bool)
    first[1:] = ~same
    head = np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
    return order, (doc != doc[head]) | (at != at[head]), first


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every byte covered by a MATCH-byte string that also starts earlier.

    ``docs`` has an integer ``doc_id`` and ``text``; other columns are
    ignored.  Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept``, the remaining bytes.  Matches never
    cross documents and are judged on the input.  A null text is empty.  An
    id stands for one text: a row given twice is the same document, with the
    same result twice.  Rows with a null id are kept whole and match nothing.
    """
    docs = docs.select("doc_id", "text")
    n_buckets = bucket_count(docs)
    buckets = np.uint64(n_buckets)

    def slices(batches) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            batch = batch.filter(batch["doc_id"].is_valid())
            for rows in text_slices(batch, "text", SLICE_BYTES):
                yield rows["doc_id"].to_numpy().astype(np.int64), *text_bytes(rows["text"])

    def to_documents(doc: np.ndarray, first: np.ndarray, count: np.ndarray, repeated: np.ndarray) -> pa.Table:
        return deal(doc % n_buckets, doc, first.astype(np.uint32), count.astype(np.uint8), repeated.astype(np.uint8))

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, buf, offsets in slices(batches):
            prefix = PrefixHash(buf)
            row, seed, first, last = seed_runs(buf, offsets, prefix)
            seeds = prefix(seed, seed + SEED)
            content, check = prefix.checked(first, last + MATCH)
            doc, at, count = ids[row], first - offsets[row], last - first + 1
            # Of equal runs in a slice only the first is exchanged; the others repeat it.
            order, repeated, _ = not_first(content, check, doc, at)
            again, new = order[repeated], order[~repeated]
            marks = to_documents(doc[again], at[again], count[again], np.ones(len(again)))
            yield from marks.set_column(0, "bucket", pc.add(marks["bucket"], n_buckets)).cast(marks.schema).to_batches()
            columns = (seeds >> np.uint64(32)).astype(np.uint32), content, check, doc, at.astype(np.uint32), count.astype(np.uint8)
            yield from deal((seeds[new] % buckets).astype(np.int64), *(c[new] for c in columns)).to_batches()

    def compare_runs(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        if bucket >= n_buckets:  # marks on their way to the documents
            return table.set_column(0, "bucket", pa.array([bucket - n_buckets] * len(table), pa.int32()))
        seed, content, check, doc, first, count = gathered(table, "u4", "u8", "u4", "i8", "u4", "u1")
        order, repeated, heads = not_first(content, check, doc, first)
        seed, doc, first, count = (x[order] for x in (seed, doc, first, count))
        # A seed whose runs differ may still share single windows.
        different, n_contents = np.unique(seed[heads], return_counts=True)
        mixed = n_contents[np.searchsorted(different, seed)] > 1
        marked = repeated | (mixed & ~repeated)
        return to_documents(doc[marked], first[marked], count[marked], repeated[marked])

    def find_windows(texts: pa.Table, marks: pa.Table) -> pa.Table:
        doc, first, count, repeated = gathered(marks, "i8", "u4", "u1", "u1")
        left = np.flatnonzero(repeated == 0)
        left = left[np.lexsort((first[left], doc[left]))]
        doc, first, count = doc[left], first[left].astype(np.int64), count[left].astype(np.int64)
        found = []
        for ids, buf, offsets in slices(texts.to_batches()):
            start, end = np.searchsorted(doc, ids), np.searchsorted(doc, ids, side="right")
            mine, row = ranges(start, end - start), np.repeat(np.arange(len(ids)), end - start)
            at = ranges(first[mine], count[mine])
            row = np.repeat(row, count[mine])
            begin = offsets[row] + at
            hashes, check = PrefixHash(buf).checked(begin, begin + MATCH)
            found.append(deal((hashes % buckets).astype(np.int64), hashes, check, ids[row], at.astype(np.uint32)))
        return pa.concat_tables(found) if found else deal(np.empty(0, np.int64))

    def compare_windows(table: pa.Table) -> pa.Table:
        content, check, doc, at = gathered(table, "u8", "u4", "i8", "u4")
        order, repeated, _ = not_first(content, check, doc, at)
        doc, at = doc[order][repeated], at[order][repeated]
        return to_documents(doc, at, np.ones(len(doc)), np.ones(len(doc)))

    def cut(texts: pa.Table, marks: pa.Table) -> pa.Table:
        doc, first, count, repeated = gathered(marks, "i8", "u4", "u1", "u1")
        sure = np.flatnonzero(repeated)
        sure = sure[np.argsort(doc[sure], kind="stable")]
        doc, first, count = doc[sure], first[sure].astype(np.int64), count[sure].astype(np.int64)
        out = []
        for batch in texts.to_batches():
            for rows in text_slices(batch, "text"):
                buf, offsets = text_bytes(rows["text"])
                known = rows["doc_id"].is_valid().to_numpy(zero_copy_only=False)
                ids = rows["doc_id"].fill_null(0).to_numpy()
                start, end = np.searchsorted(doc, ids), np.searchsorted(doc, ids, side="right")
                hits = np.where(known, end - start, 0)
                mine, row = ranges(start, hits), np.repeat(np.arange(len(ids)), hits)
                begin = offsets[row] + first[mine]
                depth = np.bincount(begin, minlength=len(buf) + 1) - np.bincount(begin + count[mine] + MATCH - 1, minlength=len(buf) + 1)
                gone = np.cumsum(depth)[:-1] > 0
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                opens[offsets[:-1][np.diff(offsets) > 0]] |= gone[offsets[:-1][np.diff(offsets) > 0]]
                removed, spans = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (gone, opens))
                kept = [buf[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
                out.append(
                    pa.table(
                        {
                            "doc_id": rows["doc_id"],
                            "n_bytes": np.diff(offsets),
                            "n_removed": np.diff(removed).astype(np.int64),
                            "n_spans": np.diff(spans).astype(np.int64),
                            "kept": pa.array(kept, pa.binary()),
                        }
                    )
                )
        schema = pa.schema([("doc_id", pa.int64()), *((c, pa.int64()) for c in ("n_bytes", "n_removed", "n_spans")), ("kept", pa.binary())])
        return pa.concat_tables(out).cast(schema) if out else schema.empty_table()

    texts = docs.withColumn("bucket", F.coalesce(F.pmod("doc_id", F.lit(n_buckets)), F.lit(0)).cast("int")).groupBy("bucket")
    runs = written(docs.mapInArrow(find_runs, DEALT).groupBy("bucket").applyInArrow(compare_runs, DEALT), "repeated-runs")
    windows = texts.cogroup(runs.groupBy("bucket")).applyInArrow(find_windows, DEALT)
    marks = runs.union(windows.groupBy("bucket").applyInArrow(compare_windows, DEALT))
    return texts.cogroup(marks.groupBy("bucket")).applyInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated 100-byte passages leaves of every document."""
    return remove_repeats(documents(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
