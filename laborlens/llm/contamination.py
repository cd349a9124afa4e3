"""Search for benchmark passages in documents under edit distance.

The CGK embedding walks along a text with shared random steps: at each step
it emits the current character and a random function of step and character
decides whether to advance.  Walks over texts that differ by a few edits fall
back into step, so edit distance becomes Hamming distance, and sampling some
of the emitted characters is a locality-sensitive hash.

Walks start at every word of the documents and of the items, and at every
character of scripts written without spaces.  Two starts of an item whose
sampled walks turn up in a document at about the same distance place an
item-sized window, in which the exact edit distance decides.  Sampling is
repeated, and walks are shortened, until enough of the items are found again
after as many random edits as the search allows.  Short items have walks of
their own, so that they don't make the search for long ones dearer.

Of the shortest items, where an edit makes another common phrase, only exact
copies of all their words count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.llm.arrow import ranges, text_bytes, text_slices
from laborlens.llm.hashing import BYTE_VALUE, PrefixHash, mix
from laborlens.llm.storage import documents
from laborlens.sources.tables import table_path

MIN_SIMILARITY = 0.8
# Share of items to find again at the lowest similarity that counts.
TARGET_RECALL = 0.95
TRIAL_ITEMS = 400
# Steps and number of walks, from the cheapest to the most sensitive, and
# whether they start at every character instead of every word.  A step
# advances every other time, so a walk covers about half its steps.
SHAPES = (
    *((steps, walks, False) for steps, walks in ((32, 2), (32, 3), (32, 4), (28, 3), (28, 4), (24, 4), (20, 4), (20, 6), (16, 6), (12, 6), (8, 6))),
    (16, 6, True), (8, 6, True),
)
STEPS, WALKS = (max(x) for x in list(zip(*SHAPES))[:2])
SAMPLED = 0.6
# Items with fewer different walks than this are looked at after a single hit.
FEW_WALKS = 8
# Items are searched in blocks of about this many characters.
BLOCK_CHARS = 8_000_000
# Items up to this size are searched apart from longer ones.
SHORT_ITEM_BYTES = 40
# Only exact copies of shorter items are found.
MIN_ITEM_BYTES = 20

_rng = np.random.default_rng(11)
ADVANCE = _rng.integers(0, 2, (WALKS, STEPS, 256), dtype=np.int64)
TAKEN = _rng.random((WALKS, STEPS)) < SAMPLED
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_IN_WORD = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
FILTER_BITS = 22
# Walks are taken for as many starts at once as fit the processor's cache.
STARTS_AT_ONCE = 1 << 14


def walk_starts(buf: np.ndarray, offsets: np.ndarray, dense: bool = False) -> np.ndarray:
    """Positions of the first byte of every word, or of every character if ``dense``.

    Characters of three and more bytes, which hold all scripts written
    without spaces, are starts of their own.
    """
    inside = buf > 0x20
    if dense:
        return np.flatnonzero(inside & (buf & 0xC0 != 0x80))
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][np.diff(offsets) > 0]
    first[begins] = inside[begins]
    return np.flatnonzero(first | (buf >= 0xE0))


def walk(buf: np.ndarray, starts: np.ndarray, which: int, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Ends of a walk from every start, and hashes of its sampled characters."""
    ends, hashes = np.empty(len(starts), np.int64), np.empty(len(starts), np.uint64)
    for k in range(0, len(starts), STARTS_AT_ONCE):
        at = starts[k : k + STARTS_AT_ONCE].copy()
        state = np.zeros(len(at), np.uint64)
        for step in range(steps):
            char = buf[at]
            if TAKEN[which, step]:
                state ^= BYTE_VALUE[char]
                state *= np.uint64(0x9E3779B97F4A7C15)
                state ^= state >> np.uint64(29)
            at += ADVANCE[which, step][char]
        ends[k : k + STARTS_AT_ONCE], hashes[k : k + STARTS_AT_ONCE] = at, mix(state)
    return ends, hashes


def edit_distance_within(item: str, text: str) -> int:
    """Smallest edit distance between the item and any part of the text (bit-parallel columns)."""
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | (1 << i)
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, score = full, 0, len(item)
    best = score
    for c in text:
        equal = masks.get(c, 0)
        across = (((equal & plus) + plus) ^ plus) | equal | minus
        up = minus | (full & ~(across | plus))
        down = plus & across
        if up & top:
            score += 1
        elif down & top:
            score -= 1
            best = min(best, score)
        up, down = (up << 1) & full, (down << 1) & full
        plus = down | (full & ~(equal | minus | up))
        minus = up & (equal | minus)
    return best


class ShortItemSearch:
    """Finds exact copies of items, without regard to case and the kind of white space.

    A copy may touch punctuation and characters of scripts without spaces,
    but does not begin or end inside a word.
    """

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(i, t.strip()) for i, t in items if t and t.strip()]
        buf, offsets = self._plain(pa.array([t for _, t in self.items], pa.string()))
        self.texts = [buf[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
        sizes, prefix = np.diff(offsets), PrefixHash(buf)
        self.shortest = int(sizes.min()) if len(sizes) else 0
        self.present = np.zeros(1 << FILTER_BITS, bool)
        self.present[self._slot(prefix(offsets[:-1], offsets[:-1] + self.shortest))] = True
        hashes = prefix(offsets[:-1], offsets[1:])
        self.tables = []
        for size in np.unique(sizes):
            mine = np.flatnonzero(sizes == size)
            mine = mine[np.argsort(hashes[mine], kind="stable")]
            self.tables.append((int(size), hashes[mine], mine))

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)

    @staticmethod
    def _plain(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Lower-case bytes with one space for every run of white space."""
        buf, offsets = text_bytes(pc.utf8_lower(texts))
        white = buf <= 0x20
        kept = ~white
        kept[1:] |= ~white[:-1]
        return np.where(white, np.uint8(0x20), buf)[kept], np.concatenate([[0], np.cumsum(kept)])[offsets]

    @staticmethod
    def _edges(buf: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Whether each position, the end included, is outside of words."""
        apart = (buf >= 0xE0) | (buf == 0xC2)
        apart[1:] |= apart[:-1].copy()
        apart[2:] |= buf[:-2] >= 0xE0
        apart[3:] |= buf[:-3] >= 0xF0
        letter = _IN_WORD[buf] & ~apart
        edges = np.ones(len(buf) + 1, bool)
        edges[1:-1] = ~(letter[1:] & letter[:-1])
        edges[offsets] = True
        return edges

    def find(self, texts: pa.Array, found: list[dict[int, float]]) -> None:
        """Add the items that each text holds."""
        buf, offsets = self._plain(texts)
        if not self.items or not len(buf):
            return
        edges, prefix = self._edges(buf, offsets), PrefixHash(buf)
        starts = np.flatnonzero(edges[: max(0, len(buf) - self.shortest + 1)])
        starts = starts[self.present[self._slot(prefix(starts, starts + self.shortest))]]
        for size, hashes, items in self.tables:
            at = starts[starts + size <= len(buf)]
            at = at[edges[at + size]]
            state = prefix(at, at + size)
            low, high = np.searchsorted(hashes, state), np.searchsorted(hashes, state, side="right")
            item, at = items[ranges(low, high - low)], np.repeat(at, high - low)
            row = np.searchsorted(offsets, at, side="right") - 1
            inside = at + size <= offsets[1:][row]
            _, first = np.unique(np.stack([row[inside], item[inside]]), axis=1, return_index=True)
            for k in np.flatnonzero(inside)[first]:
                if buf[at[k] : at[k] + size].tobytes() == self.texts[item[k]]:
                    found[row[k]][self.items[item[k]][0]] = 1.0


class ItemSearch:
    """Finds items in texts by walks; items are (id, text) pairs."""

    def __init__(self, items: list[tuple[int, str]], min_similarity: float, shape: tuple[int, int, bool]):
        self.items = items
        self.min_similarity = min_similarity
        self.steps, n_walks, self.dense = shape
        buf, offsets = text_bytes(pa.array([t for _, t in self.items], pa.string()))
        self.sizes = np.diff(offsets)
        starts = walk_starts(buf, offsets, self.dense)
        item = np.searchsorted(offsets, starts, side="right") - 1
        padded = np.concatenate([_LOWER[buf], np.zeros(STEPS, np.uint8)])
        self.tables, fewest = [], np.full(len(self.items), len(buf))
        for which in range(n_walks if len(starts) else 0):
            ends, hashes = walk(padded, starts, which, self.steps)
            whole = np.flatnonzero(ends <= offsets[1:][item])
            # Text that an item repeats counts once, at its first place.
            order = whole[np.lexsort((starts[whole], item[whole], hashes[whole]))]
            new = np.ones(len(order), bool)
            new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (item[order][1:] != item[order][:-1])
            order = order[new]
            fewest = np.minimum(fewest, np.bincount(item[order], minlength=len(self.items)))
            present = np.zeros(1 << FILTER_BITS, bool)
            present[(hashes[order] >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True
            self.tables.append((present, hashes[order], item[order], (starts - offsets[item])[order]))
        self.single = fewest < FEW_WALKS

    def find(self, texts: pa.Array, found: list[dict[int, float]]) -> None:
        """Add the similarity of the items that each text holds."""
        buf, offsets = text_bytes(texts)
        if len(buf) and self.tables:
            for row, item, begin in zip(*(x.tolist() for x in self._windows(buf, offsets))):
                self._verify(buf, offsets, row, item, begin, found[row])

    def _windows(self, buf: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, item and begin of the places where an item may stand."""
        starts = walk_starts(buf, offsets, self.dense)
        padded = np.concatenate([_LOWER[buf], np.zeros(STEPS, np.uint8)])
        hits = []
        for which, (present, hashes, items, places) in enumerate(self.tables):
            _, state = walk(padded, starts, which, self.steps)
            some = np.flatnonzero(present[(state >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
            low, high = np.searchsorted(hashes, state[some]), np.searchsorted(hashes, state[some], side="right")
            entry = ranges(low, high - low)
            hits.append((np.repeat(starts[some], high - low) - places[entry], np.repeat(starts[some], high - low), items[entry], places[entry]))
        begin, position, item, place = (np.concatenate(x) for x in zip(*hits))
        row = np.searchsorted(offsets, position, side="right") - 1
        order = np.lexsort((place, begin, item, row))
        row, item, begin, place = row[order], item[order], begin[order], place[order]
        # Another start of the item agrees on where it begins, up to the drift by edits.
        near = (row[1:] == row[:-1]) & (item[1:] == item[:-1]) & (place[1:] != place[:-1])
        near &= begin[1:] - begin[:-1] <= np.maximum(4, self.sizes[item[1:]] // 10)
        agreed = self.single[item]
        agreed[1:] |= near
        agreed[:-1] |= near
        row, item, begin = row[agreed], item[agreed], begin[agreed]
        # Windows a quarter item apart or nearer are covered by each other's margin.
        quarter = begin // np.maximum(1, self.sizes[item] // 4)
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (quarter[1:] != quarter[:-1])
        return row[new], item[new], begin[new]

    def _verify(self, buf: np.ndarray, offsets: np.ndarray, row: int, item: int, begin: int, found: dict[int, float]) -> None:
        item_id, text = self.items[item]
        if found.get(item_id) == 1.0:
            return
        size = int(self.sizes[item])
        margin = int(size * (1 - self.min_similarity)) + size // 4 + 1
        low, high = max(int(offsets[row]), begin - margin), min(int(offsets[row + 1]), begin + size + margin)
        part = buf[low:high].tobytes().decode(errors="ignore").lower()
        wanted = text.lower()
        similarity = 1.0 if wanted in part else 1 - edit_distance_within(wanted, part) / len(wanted)
        if similarity >= self.min_similarity:
            found[item_id] = max(similarity, found.get(item_id, 0.0))


def with_edits(text: str, n: int, rng: np.random.Generator) -> str:
    """The text after ``n`` random replacements, insertions and deletions of characters."""
    chars = list(text)
    for kind in rng.integers(0, 3, n):
        at, char = int(rng.integers(0, len(chars))), text[rng.integers(0, len(text))]
        chars[at : at + (kind != 1)] = [char] if kind < 2 or len(chars) == 1 else []
    return "".join(chars)


def walk_shape(items: list[tuple[int, str]], min_similarity: float = MIN_SIMILARITY) -> tuple[int, int, bool]:
    """The cheapest shape that finds TARGET_RECALL of the items after the most edits allowed."""
    rng = np.random.default_rng(12)
    texts = sorted({t for _, t in items})
    texts = [texts[i] for i in sorted(rng.permutation(len(texts))[:TRIAL_ITEMS])]
    # Few items are edited several times, so that one of them doesn't decide.
    trials = [i for _ in range(1 + TRIAL_ITEMS // 4 // len(texts)) for i in range(len(texts))]
    edited = pa.array([with_edits(texts[i], int(len(texts[i]) * (1 - min_similarity)), rng) for i in trials], pa.string())
    recall = 0.0
    for shape in SHAPES:
        found: list[dict[int, float]] = [{} for _ in trials]
        ItemSearch(list(enumerate(texts)), min_similarity, shape).find(edited, found)
        recall = sum(i in f for i, f in zip(trials, found)) / len(trials)
        if recall >= TARGET_RECALL:
            return shape
    raise ValueError(f"edited items are found with a recall of {recall:.2f}, {TARGET_RECALL} is needed; raise min_similarity")


class BlockSearch:
    """Finds items of all sizes; built once, and used by every task."""

    def __init__(self, items: list[tuple[int, str]], min_similarity: float):
        sizes = {i: len(t.strip().encode()) for i, (_, t) in enumerate(items)}
        parts = [[items[i] for i, n in sizes.items() if low <= n < high] for low, high in ((MIN_ITEM_BYTES, SHORT_ITEM_BYTES), (SHORT_ITEM_BYTES, np.inf))]
        self.exact = [items[i] for i, n in sizes.items() if n < MIN_ITEM_BYTES]
        self.walked = [(part, min_similarity, walk_shape(part, min_similarity)) for part in parts if part]

    def finders(self) -> list[ItemSearch | ShortItemSearch]:
        return [ShortItemSearch(self.exact), *(ItemSearch(*x) for x in self.walked)]


def item_blocks(items: DataFrame) -> list[list[tuple[int, str]]]:
    """Items (``item_id``, ``text``) in blocks of bounded size; null ids and texts are left out."""
    items = items.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = 1 + chars // BLOCK_CHARS
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    return [[tuple(r) for r in items.where(block == b).collect()] for b in range(n_blocks)]


def find_items(docs: DataFrame, items: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Add ``found_items``, an array of (item_id, similarity), to documents.

    An item is found where some part of the text has an edit distance of at
    most ``1 - min_similarity`` of the item's length, without regard to case.
    Of items under MIN_ITEM_BYTES only exact copies count.  A ValueError says
    that no setting of the search finds enough of the edited items.  Null and empty
    texts hold nothing, and an item with several texts counts once with the
    best one.  An input column named ``found_items`` is replaced; every row and
    all other columns are kept.
    """
    kind = "array<struct<item_id:bigint,similarity:double>>"
    arrow_kind = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64())]))
    docs = docs.withColumn("found_items", F.array().cast(kind))
    names = docs.columns

    def searched(block: list[tuple[int, str]]):
        plan = BlockSearch(block, min_similarity)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finders = plan.finders()
            for batch in batches:
                for rows in text_slices(batch, "text"):
                    before = rows["found_items"].to_pylist()
                    found: list[dict[int, float]] = [{} for _ in range(len(rows))]
                    for finder in finders:
                        finder.find(rows["text"], found)
                    new = [[{"item_id": i, "similarity": s} for i, s in sorted(f.items())] for f in found]
                    merged = pa.array([a + b for a, b in zip(before, new)], arrow_kind)
                    yield pa.RecordBatch.from_arrays([merged if n == "found_items" else rows[n] for n in names], names)

        return search

    for block in item_blocks(items):
        docs = docs.mapInArrow(searched(block), docs.schema)
    return docs


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents, one row per document and item."""
    items = spark.read.parquet(table_path(root, "benchmark"))
    found = find_items(documents(spark, root).select("doc_id", "text"), items)
    return found.select("doc_id", F.inline("found_items"))
