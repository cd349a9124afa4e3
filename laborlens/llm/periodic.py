"""Periodic runs: the same few words over and over.

A run is a stretch of words that repeats with a smallest period ``q`` at least
four times, six words at least, and that no neighbouring word continues.
Texts that a model or a broken page has looped on consist of them.

Runs come from an enhanced suffix array of the words.  Two suffixes whose
common prefix ends after exactly ``d`` words stand on different sides of an
LCP interval of that depth.  For the suffixes on its smaller side, the inverse
array tells whether the suffix ``d`` words before or behind stands on the
other one; then two equal blocks of ``d`` words lie side by side, and the word
behind them breaks the repetition.  Turning such a square to the left, word by
word, leads to the start of its run.  No tree is built, and taking the smaller
sides bounds the work by n log n.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlens.llm.arrow import ranges, text_slices

MIN_REPEATS = 4
MIN_WORDS = 6
# Suffixes checked at a time, which bounds a task's memory.
CHECKED = 2_000_000

RUNS = "array<struct<start:long,length:long,period:long>>"


def prefix_ranks(words: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4 ... words, until no two are equal.

    ``words`` are numbers from 0.  A rank is the number of suffixes with a
    smaller beginning, so only suffixes that are still equal are sorted again.
    """
    n = len(words)
    counts = np.bincount(words)
    rank = (np.cumsum(counts) - counts)[words]
    levels = [rank]
    equal = np.flatnonzero(counts[words] > 1)
    step = 1
    while len(equal):
        behind = equal + step
        second = np.where(behind < n, rank[np.minimum(behind, n - 1)] + 1, 0)
        key = rank[equal] * (n + 1) + second
        order = np.argsort(key)
        key, equal = key[order], equal[order]
        place = np.arange(len(key))
        old = rank[equal]
        new_group, new_key = np.ones((2, len(key)), bool)
        new_group[1:] = old[1:] != old[:-1]
        new_key[1:] = key[1:] != key[:-1]
        rank = rank.copy()
        group_start, key_start = (np.maximum.accumulate(np.where(x, place, 0)) for x in (new_group, new_key))
        rank[equal] = old + key_start - group_start
        levels.append(rank)
        single = new_key & np.append(new_key[1:], True)
        equal = equal[~single]
        step *= 2
    return levels


def common_words(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, backwards: bool = False) -> np.ndarray:
    """How many words from positions ``a`` and ``b`` on (or before them) are equal."""
    n = len(levels[0])
    common = np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels) - 1)):
        size = 1 << k
        x, y = (a - common - size, b - common - size) if backwards else (a + common, b + common)
        inside = np.flatnonzero((np.minimum(x, y) >= 0) & (np.maximum(x, y) < n))
        common[inside[levels[k][x[inside]] == levels[k][y[inside]]]] += size
    return common


def stretch(values: np.ndarray, at: np.ndarray, least: np.ndarray) -> np.ndarray:
    """How many entries directly behind ``at`` are no smaller than ``least``."""
    n = len(values)
    minima = [values]
    end = at + 1
    going = np.arange(len(at))
    stopped = np.zeros(len(at), np.int64)
    level = 0
    while len(going):
        size = 1 << level
        if level == len(minima):
            half = size // 2
            minima.append(np.minimum(minima[-1][:-half], minima[-1][half:]) if len(minima[-1]) > half else minima[-1][:0])
        fits = end[going] + size <= n
        fits[fits] = minima[level][end[going[fits]]] >= least[going[fits]]
        stopped[going[~fits]] = level
        going = going[fits]
        end[going] += size
        level += 1
    for level in reversed(range(level)):
        size = 1 << level
        left = np.flatnonzero(stopped > level)
        left = left[end[left] + size <= n]
        end[left[minima[level][end[left]] >= least[left]]] += size
    return end - at - 1


def squares(levels: list[np.ndarray], usable: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and periods of all pairs of equal neighbouring blocks that the word behind them breaks.

    Only blocks that begin with a ``usable`` word are looked for.
    """
    rank = levels[-1]
    n = len(rank)
    suffix = np.empty(n, np.int64)
    suffix[rank] = np.arange(n)
    depth = np.zeros(max(n - 1, 0), np.int64)
    candidates = np.flatnonzero(usable[suffix[:-1]])
    depth[candidates] = common_words(levels, suffix[candidates], suffix[candidates + 1])
    split = np.flatnonzero(depth)
    # Equal depths belong to the left side, so every pair of suffixes is parted once.
    left = 1 + stretch(depth[::-1], n - 2 - split, depth[split])
    right = 1 + stretch(depth, split, depth[split] + 1)
    start = np.where(left <= right, split + 1 - left, split + 1)
    size = np.minimum(left, right)
    other_first = np.where(left <= right, split + 1, split + 1 - left)
    other_last = np.where(left <= right, split + right, split)
    found = [np.empty((2, 0), np.int64)]
    work = np.cumsum(size)
    begin = 0
    while begin < len(split):
        end = max(begin + 1, int(np.searchsorted(work, work[begin] - size[begin] + CHECKED, side="right")))
        part = np.repeat(np.arange(begin, end), size[begin:end])
        mine, period = suffix[ranges(start[begin:end], size[begin:end])], depth[split[part]]
        for at, partner in ((mine, mine + period), (mine - period, mine - period)):
            ok = np.flatnonzero((partner >= 0) & (partner < n))
            there = rank[partner[ok]]
            ok = ok[(there >= other_first[part[ok]]) & (there <= other_last[part[ok]])]
            found.append(np.stack([at[ok], period[ok]]))
        begin = end
    return tuple(np.concatenate(found, axis=1))


def find_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of all runs, by start, then period; ``words`` are numbers from 0."""
    if len(words) < MIN_WORDS:
        return (np.empty(0, np.int64),) * 3
    levels = prefix_ranks(words)
    # Every word of a run occurs once in each repetition.
    start, period = squares(levels, np.bincount(words)[words] >= MIN_REPEATS)
    end = start + 2 * period
    start = start - common_words(levels, start, start + period, backwards=True)
    long = end - start >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
    start, end, period = start[long], end[long], period[long]
    # Multiples of the smallest period give the same stretch again.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[first], end[first], period[first]
    order = np.lexsort((period, start))
    return start[order], (end - start)[order], period[order]


def _slice_runs(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Runs and collapsed texts of a few documents, found in one suffix array."""
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(rows["text"].cast(pa.large_string()), "")))
    words, row = split.flatten(), pc.list_parent_indices(split).to_numpy().astype(np.int64)
    real = pc.greater(pc.binary_length(words), 0)
    words, row = words.filter(real), row[real.to_numpy(zero_copy_only=False)]
    bounds = np.searchsorted(row, np.arange(len(rows) + 1))
    encoded = words.dictionary_encode()
    # Numbers differ between documents, so no match leaves one.
    number = row * max(len(encoded.dictionary), 1) + encoded.indices.to_numpy().astype(np.int64)
    start, length, period = find_runs(np.unique(number, return_inverse=True)[1] if len(number) else number)

    change = np.zeros(len(row) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change)[:-1] == 0
    kept_bounds = np.concatenate([[0], np.cumsum(kept)])[bounds]
    texts = pa.LargeListArray.from_arrays(pa.array(kept_bounds, pa.int64()), words.filter(pa.array(kept)))
    owner = np.searchsorted(bounds, start, side="right") - 1
    found = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start - bounds[owner], length, period)], ["start", "length", "period"])
    per_row = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(rows) + 1)), pa.int32()), found)
    collapsed = pc.binary_join(texts, pa.scalar(" ", pa.large_string())).cast(pa.string())
    return pa.RecordBatch.from_arrays([rows["doc_id"], per_row, collapsed], ["doc_id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find all runs of every text, and keep only the first period of each.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    for every row ``doc_id``, ``runs`` (start, length and period in words, by
    start, then period) and ``collapsed``, the words that are left with one
    space between them.  Words are separated by ASCII white space and compared
    as they are.  Null, empty and blank texts have no runs and collapse to the
    empty text.  Rows are independent: repeated rows and null ids get results
    of their own, and an empty table gives an empty result.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                yield _slice_runs(rows)

    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs {RUNS}, collapsed string")


def run_summaries(found: DataFrame) -> DataFrame:
    """Per document the number of runs, its longest run, and digests of the runs and the collapsed text.

    The longest run covers most words; among equals the first counts, then the
    one of smaller period.  ``exponent_milli`` is its length in thousandths of
    its period.  A document without runs has nulls there.
    """
    order = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), -r["start"], -r["period"], r["start"].alias("start"), r["period"].alias("period")))
    longest = F.array_max(order)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return found.withColumn("_longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("_longest.start").alias("start"),
        F.col("_longest.length").alias("length"),
        F.col("_longest.period").alias("period"),
        F.expr("1000 * _longest.length div _longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
