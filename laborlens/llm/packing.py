"""Packing of documents into token sequences of fixed capacity.

Only lengths matter to a packing, and there are at most ``capacity`` of
them.  The plan is therefore made from the count of every length: pairs that
provably belong to a best packing are fixed first (dominance reduction), the
rest is packed best fit, longest first.  Many equal sequences are one
pattern with a count, so the plan stays a few thousand rows however many
documents there are.  Spark then numbers the pieces of each length and every
piece looks up its place.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborlens.llm.arrow import text_slices
from laborlens.llm.storage import documents, written
from laborlens.llm.tokens import encoder, vocabulary_path

CAPACITY = 2048
# Pieces of one length are numbered in so many parts.
SALTS = 64

# A pattern: ((length, copies), ...) in one sequence.
Pattern = tuple[tuple[int, int], ...]


def _largest_pair(lengths: list[int], counts: dict[int, int], room: int) -> int:
    """The largest sum of two remaining lengths that fits into ``room``."""
    best, low, high = 0, 0, len(lengths) - 1
    while low <= high:
        total = lengths[low] + lengths[high]
        if total > room or (low == high and counts[lengths[low]] < 2):
            high -= 1
        else:
            best = max(best, total)
            low += 1
    return best


def fix_dominating(counts: dict[int, int], capacity: int) -> tuple[list[tuple[Pattern, int]], dict[int, int]]:
    """Fix sequences that some best packing contains, and return the rest.

    For the longest piece, let k be the longest partner that fits.  If no
    other set of partners is longer than k, any of them can trade places with
    k in a given packing, so the pair costs nothing.
    """
    counts = dict(counts)
    lengths = sorted(counts)
    fixed: list[tuple[Pattern, int]] = []

    def take(length: int, n: int) -> None:
        counts[length] -= n
        if not counts[length]:
            del counts[length]
            del lengths[bisect_left(lengths, length)]

    for longest in sorted(counts, reverse=True):
        while longest in counts:
            room = capacity - longest
            at = bisect_left(lengths, room + 1) - 1
            if at >= 0 and lengths[at] == longest and counts[longest] == 1:
                at -= 1
            if at < 0:
                fixed.append((((longest, 1),), counts[longest]))
                take(longest, counts[longest])
                break
            partner = lengths[at]
            if partner < room:
                smallest = [x for x in lengths[:3] for _ in range(min(3, counts[x]))][:3]
                pairs_fit = len(smallest) > 1 and sum(smallest[:2]) <= room
                triples_fit = len(smallest) > 2 and sum(smallest) <= room
                if triples_fit or (pairs_fit and _largest_pair(lengths, counts, room) > partner):
                    break
            if partner == longest:
                n = counts[longest] // 2
                fixed.append((((longest, 2),), n))
                take(longest, 2 * n)
            else:
                n = min(counts[longest], counts[partner])
                fixed.append((((longest, 1), (partner, 1)), n))
                take(longest, n)
                take(partner, n)
    return fixed, counts


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Best-fit packing, longest first, of all pieces of a length at once."""
    # Sequences by free room; those packed alike are one entry.
    by_room: dict[int, list[tuple[Pattern, int]]] = {}
    rooms: list[int] = []

    def put(room: int, pattern: Pattern, n: int) -> None:
        if room not in by_room:
            by_room[room] = []
            insort(rooms, room)
        by_room[room].append((pattern, n))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                copies = min(left, capacity // length)
                put(capacity - copies * length, ((length, copies),), left // copies)
                left %= copies
                continue
            room = rooms[at]
            pattern, n = by_room[room].pop()
            if not by_room[room]:
                del by_room[room], rooms[at]
            # A piece that fits best stays the best fit until the room is used up.
            copies = min(left, room // length)
            used = min(n, left // copies)
            if used < n:
                put(room, pattern, n - used)
            put(room - copies * length, (*pattern, (length, copies)), used)
            left -= used * copies
    return [x for group in by_room.values() for x in group]


def plan_places(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for the numbered pieces of every length.

    Rows (length, first number, copies, first sequence, offset), sorted: piece
    number r of a length, counted from ``first``, goes to sequence
    ``first sequence + r // copies``.
    """
    fixed, rest = fix_dominating(counts, capacity)
    used = dict.fromkeys(counts, 0)
    rows, sequence = [], 0
    for pattern, n in [*fixed, *best_fit(rest, capacity)]:
        offset = 0
        for length, copies in pattern:
            rows.append((length, used[length], copies, sequence, offset))
            used[length] += copies * n
            offset += copies * length
        sequence += n
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    ``pieces`` is read more than once and should be a stored table.  Every
    row is a piece of its own, repeated rows too; an input column of an added
    name is replaced.  An empty table stays empty.
    """
    pieces = pieces.drop("sequence_id", "offset")
    names = pieces.columns
    # Any spread over the parts will do; the stored rows keep it stable.
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64(*names), F.lit(SALTS)).cast("int"))
    totals = np.zeros((capacity + 1, SALTS), np.int64)
    for row in salted.groupBy("length", "_salt").agg(F.count("*").alias("n")).collect():
        totals[row["length"], row["_salt"]] = row["n"]
    before = np.cumsum(totals, axis=1) - totals
    counts = {int(x): int(totals[x].sum()) for x in np.flatnonzero(totals.sum(axis=1))}
    plan = plan_places(counts, capacity)
    # One ascending search key over (length, number).
    widest = max(counts.values(), default=0) + 1
    keys = plan[:, 0] * widest + plan[:, 1]

    numbered = salted.withColumn(
        "_number", F.row_number().over(Window.partitionBy("length", "_salt").orderBy(F.lit(0))) - 1
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch["length"].to_numpy().astype(np.int64)
            number = batch["_number"].to_numpy() + before[length, batch["_salt"].to_numpy()]
            at = np.searchsorted(keys, length * widest + number, side="right") - 1
            _, first, copies, sequence, offset = plan[at].T
            number = number - first
            columns = [batch[c] for c in names]
            columns += [pa.array(sequence + number // copies), pa.array(offset + number % copies * length)]
            yield pa.RecordBatch.from_arrays(columns, [*names, "sequence_id", "offset"])

    schema = pieces.withColumn("sequence_id", F.lit(0).cast("bigint")).withColumn("offset", F.lit(0).cast("bigint")).schema
    return numbered.mapInArrow(place, schema)


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None, ids: bool = True) -> DataFrame:
    """Cut documents into pieces of at most ``capacity`` token ids.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Only
    texts of more ids are cut; then all pieces but the first are full.
    Returns ``doc_id``, ``piece`` from 0, ``start``, ``length``, ``ids_crc32``
    and, if asked for, ``ids``.  A null text is empty and is one piece with
    the end id.
    """
    vocabulary = vocabulary or vocabulary_path()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                flat, offsets = encoder(vocabulary).encode(rows["text"])
                sizes = np.diff(offsets)
                n_pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), n_pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
                end = sizes[doc] - (n_pieces[doc] - 1 - piece) * capacity
                start = np.maximum(end - capacity, 0)
                a, b = offsets[doc] + start, offsets[doc] + end
                out = {
                    "doc_id": rows["doc_id"].take(pa.array(doc)),
                    "piece": pa.array(piece, pa.int32()),
                    "start": start,
                    "length": end - start,
                    "ids_crc32": pa.array([zlib.crc32(flat[x:y]) for x, y in zip(a, b)], pa.int64()),
                }
                if ids:
                    out["ids"] = pa.ListArray.from_arrays(np.append(a, b[-1]).astype(np.int32), flat.astype(np.int32))
                yield pa.RecordBatch.from_pydict(out)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + (", ids array<int>" if ids else "")
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences: ``sequence_id`` and its ``ids``, from pieces with ids."""
    return packed.groupBy("sequence_id").agg(
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("offset", "ids"))), lambda p: p["ids"])).alias("ids")
    )


def packed_documents(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Places of all pieces of ``docs``, without their ids."""
    return pack_pieces(written(token_pieces(docs, capacity, ids=False), "pieces"), capacity)


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 2048 token ids."""
    return packed_documents(documents(spark, root))
