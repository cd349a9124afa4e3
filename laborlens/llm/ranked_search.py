"""Ranked lexical search of a whole query set over a whole corpus.

A document's score for an item is a sum over the terms they share.  What a
term adds, its share, is the term's weight times a factor of the document.
Postings (document, term) carry the factor and items bring the weights of their
terms, so postings need no join.  The corpus is dealt to slices, and each slice
finds the best documents of every item:

1. A bitmap over the item's terms marks for every document which of them it
   has.  Documents with the same bitmap form a group.
2. No document of a group scores more than the sum of the largest shares of
   its terms in the slice.  Groups are scored by descending bound until the
   wanted number of documents scores above every bound that is left.

Items go to the slices in blocks through a join, so neither the query set nor
the corpus passes through the driver or has to fit into one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborlens.llm.storage import documents, written
from laborlens.sources.tables import table_path

# ASCII characters other than digits and letters part terms.
BETWEEN_TERMS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# About this many documents and items meet in one unit of work.
SLICE_DOCUMENTS = 4096
BLOCK_ITEMS = 1024
# Bits of a bitmap that are grouped at a time.
BITS = 32
# Stands in for a term's number where a posting tells the length of a document.
WHOLE_DOCUMENT = -1


def terms(text: Column) -> Column:
    """The terms of a text in order, with repeats; a null text has none."""
    split = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN_TERMS)
    return F.filter(split, lambda t: t != "")


def mask_groups(present: list[np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Group number of each of ``n`` documents by the terms it has, and the terms of each group.

    ``present`` lists for every term the documents that have it.
    """
    group = np.zeros(n, np.int64)
    for start in range(0, len(present), BITS):
        mask = np.zeros(n, np.int64)
        for bit, docs in enumerate(present[start : start + BITS]):
            mask[docs] |= 1 << bit
        group = np.unique(group << BITS | mask, return_inverse=True)[1]
    n_groups = int(group.max()) + 1
    has = np.zeros((n_groups, len(present)), bool)
    for bit, docs in enumerate(present):
        has[group[docs], bit] = True
    return group, has


def best_documents(postings: list[tuple[np.ndarray, np.ndarray]], n: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of ``n`` documents with a score above 0, and their scores.

    ``postings`` has for every term its documents, ascending, and their shares.
    Of equal scores the smaller document counts as better.
    """
    group, has = mask_groups([docs for docs, _ in postings], n)
    bound = has @ np.array([shares.max() for _, shares in postings], np.int64)
    by_bound = np.argsort(-bound)
    place = np.empty(len(bound), np.int64)
    place[by_bound] = np.arange(len(bound))
    members = np.argsort(place[group], kind="stable")
    ends = np.cumsum(np.bincount(place[group], minlength=len(bound)))
    best, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    done, step = 0, 0
    while step < len(by_bound) and bound[by_bound[step]] > 0 and (len(best) < k or bound[by_bound[step]] >= scores[-1]):
        # As many groups as hold k documents or double what has been scored.
        stop = 1 + int(np.searchsorted(ends, min(done + max(done, k), n)))
        docs = np.sort(members[done : ends[min(stop, len(ends)) - 1]])
        score = np.zeros(len(docs), np.int64)
        for listed, shares in postings:
            at = np.minimum(np.searchsorted(listed, docs), len(listed) - 1)
            score += np.where(listed[at] == docs, shares[at], 0)
        best, scores = np.concatenate([best, docs]), np.concatenate([scores, score])
        order = np.lexsort((best, -scores))[:k]
        best, scores = best[order], scores[order]
        step = min(stop, len(ends))
        done = int(ends[step - 1])
    return best[scores > 0], scores[scores > 0]


def _every(name: str, n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents for each item, over all documents.

    ``docs`` has an integer ``doc_id`` and ``text``, ``items`` an integer
    ``item_id`` and ``text``; other columns are ignored.  Returns ``item_id``,
    ``rank`` (from 1), ``doc_id`` and ``score``; equal scores rank by
    ascending ``doc_id``, and only scores above 0 count.

    A term weighs floor(1000 ln((2N + 2) / (2df + 1))) for N documents with
    terms, df of them with this one.  It adds its weight times
    10^9 tf / (1000 tf + 8m), where m grows from 10 with the document's length
    relative to the average, by 90 at the average.

    Null, empty and term-free texts match nothing.  An item id given several
    times stands for the terms of all its rows; a null item id is an item too.
    Every row of ``docs`` is a document of its own, so a row given twice can
    take two ranks; rows with a null id are left out.  Empty tables give an
    empty result.
    """
    spark = docs.sparkSession
    wanted = items.select("item_id", F.explode(F.array_distinct(terms(F.col("text")))).alias("term")).distinct()
    # Numbers are written once, so every later reader sees the same ones.
    numbered = wanted.select("term").distinct().withColumn("number", F.monotonically_increasing_id())
    vocabulary = written(numbered.union(spark.range(1).select(F.lit(""), F.lit(WHOLE_DOCUMENT))), "search-terms")

    # Rows are told apart by a number that a repeated task gives again.
    rows = docs.where("doc_id is not null").select(F.monotonically_increasing_id().alias("row"), "doc_id", terms(F.col("text")).alias("terms"))
    rows = rows.withColumn("n", F.size("terms").cast("long"))
    # The empty text, which is no term, stands for the document: so one pass over the texts gives postings and lengths.
    tokens = rows.select("row", "doc_id", "n", F.explode(F.array_append("terms", F.lit(""))).alias("term"))
    found = written(tokens.join(vocabulary, "term").groupBy("row", "doc_id", "n", "number").agg(F.count("*").alias("tf")), "search-postings")
    lengths, counts = found.where((F.col("number") == WHOLE_DOCUMENT) & (F.col("n") > 0)), found.where(F.col("number") != WHOLE_DOCUMENT)
    totals = lengths.agg(F.count("*").alias("N"), F.coalesce(F.sum("n"), F.lit(0)).alias("L")).first()
    n_docs, n_terms = F.lit(totals["N"]), F.lit(totals["L"])

    weights = counts.groupBy("number").agg(F.count("*").alias("df")).select(
        "number", F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("df") + 1))).alias("w")
    )
    length = 10 + F.call_function("div", 90 * F.col("n") * n_docs, n_terms)
    factor = F.call_function("div", 1_000_000_000 * F.col("tf"), 1000 * F.col("tf") + 8 * length)
    n_slices = 1 + totals["N"] // SLICE_DOCUMENTS
    n_blocks = 1 + items.count() // BLOCK_ITEMS
    postings = counts.select(
        F.pmod(F.xxhash64("row"), F.lit(n_slices)).cast("int").alias("slice"), "row", "doc_id", "number", factor.alias("factor")
    )
    weighted = wanted.join(vocabulary, "term").join(weights, "number").groupBy("item_id").agg(F.collect_list(F.struct("number", "w")).alias("terms"))
    queries = weighted.select("item_id", F.col("terms.number").alias("numbers"), F.col("terms.w").alias("weights"))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)).cast("int"))

    def search(found: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        if len(found) and len(asked):
            ids, row = found["doc_id"].to_numpy(), found["row"].to_numpy()
            # Documents by id, so that equal scores keep that order.
            order = np.lexsort((row, ids))
            row, ids = row[order], ids[order]
            new = np.append(True, row[1:] != row[:-1])
            doc, doc_ids = np.cumsum(new) - 1, ids[new]
            number, factors = found["number"].to_numpy()[order], found["factor"].to_numpy()[order]
            by_term = np.argsort(number, kind="stable")
            number, doc, factors = number[by_term], doc[by_term], factors[by_term]
            for item, numbers, ws in zip(*(asked[name].to_pylist() for name in ("item_id", "numbers", "weights"))):
                start, end = np.searchsorted(number, numbers), np.searchsorted(number, numbers, side="right")
                lists = [(doc[a:b], w * factors[a:b]) for a, b, w in zip(start, end, ws) if b > a]
                if lists:
                    best, scores = best_documents(lists, len(doc_ids), k)
                    out += [(item, int(d), int(s)) for d, s in zip(doc_ids[best], scores)]
        return pa.table({name: pa.array([r[i] for r in out], pa.int64()) for i, name in enumerate(("item_id", "doc_id", "score"))})

    left = postings.select("*", _every("block", n_blocks)).groupBy("slice", "block")
    right = queries.select("*", _every("slice", n_slices)).groupBy("slice", "block")
    best = left.cogroup(right).applyInArrow(search, "item_id long, doc_id long, score long")
    ranked = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents closest in words to each benchmark item."""
    return ranked_search(documents(spark, root), spark.read.parquet(table_path(root, "benchmark")))
