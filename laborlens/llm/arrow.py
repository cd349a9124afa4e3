"""Views of Arrow text columns as numpy byte buffers.

Operators that work on the bytes of whole texts take a column apart into one
buffer and document offsets, a few megabytes at a time, so a task's memory
depends on its longest text and not on its partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4_000_000

# Rows that carry numpy columns for one bucket through a Spark exchange.
DEALT = "bucket int, columns array<binary>"


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``limit`` bytes of text, one row at least."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        base = ends[start] - sizes[start]
        end = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield batch.slice(start, end - start)
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the offsets of each; nulls are empty."""
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    offs = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    offs = offs.astype(np.int64)
    buf = np.frombuffer(data, dtype=np.uint8)[offs[0] : offs[-1]] if data is not None and len(texts) else np.empty(0, np.uint8)
    return buf, offs - (offs[0] if len(offs) else 0)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(s, s + n)`` for every start and length."""
    before = np.cumsum(lengths) - lengths
    out = np.repeat(starts - before, lengths)
    out += np.arange(len(out))
    return out


def deal(buckets: np.ndarray, *columns: np.ndarray, origin: int | None = None) -> pa.Table:
    """One row per bucket with the raw values of its columns, and the number of the origin if given."""
    order = np.argsort(buckets, kind="stable")
    present, starts = np.unique(buckets[order], return_index=True)
    columns = [c[order] for c in columns]
    ends = np.append(starts[1:], len(order))
    mark = [] if origin is None else [np.int64(origin).tobytes()]
    rows = [[*(c[a:b].tobytes() for c in columns), *mark] for a, b in zip(starts, ends)]
    return pa.table({"bucket": pa.array(present, pa.int32()), "columns": pa.array(rows, pa.list_(pa.binary()))})


def gathered(table: pa.Table, *types: str) -> list[np.ndarray]:
    """The columns of all rows of a bucket."""
    chunks = table["columns"].chunks

    def column(i: int) -> np.ndarray:
        return np.concatenate([np.empty(0, np.uint8), *(text_bytes(pc.list_element(c, i))[0] for c in chunks if len(c))])

    return [column(i).view(t) for i, t in enumerate(types)]
