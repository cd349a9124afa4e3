"""Token ids of whole texts with a public byte-level BPE vocabulary.

A byte-level BPE splits a text into words first and never merges across
them.  Texts are therefore cut at places that are word boundaries for sure,
each distinct piece is encoded once per Python worker, and the ids of a text
are looked up piece by piece.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa

from laborlens.llm.arrow import ranges, text_bytes

END_ID = 0
VOCABULARY_FILE = "byte_bpe_50k.json"
# Pieces an encoder remembers before it starts over; about 200 bytes each.
MAX_PIECES = 1_500_000

LATIN = "".join(c for c in map(chr, range(256)) if c.isalpha() and c not in "ªºµ")
# Pieces that are one word of the vocabulary's word pattern.
SINGLE_WORD = re.compile(rf" ?[{LATIN}]+| ?[0-9]+| ?[.,;:!?]+|\n")


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


# Bytes beside which a single space or line break is a boundary: visible ASCII,
# and the two-byte characters from U+00C0, none of which is white space.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True
_TWO_BYTE = np.zeros(256, bool)
_TWO_BYTE[0xC3:0xE0] = True
_ALNUM = np.zeros(256, bool)
_ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_STOP = np.zeros(256, bool)
_STOP[[ord(c) for c in ".,;:!?"]] = True


def safe_boundaries(buf: np.ndarray) -> np.ndarray:
    """Marks positions where the vocabulary's word pattern always starts a new word."""
    cut = np.zeros(len(buf) + 1, bool)
    if len(buf) < 3:
        return cut
    at, before, after = buf[1:-1], buf[:-2], buf[2:]
    lead = np.concatenate([[np.uint8(0)], buf[:-3]])
    two_byte = _TWO_BYTE[lead] & (before >= 0x80)
    ends_word = _VISIBLE[before] | two_byte
    starts_word = _VISIBLE[after] | _TWO_BYTE[after]
    blank = ends_word & starts_word
    line = blank & (at == 0x0A)
    # U+00D7 and U+00F7 are the only characters of their block that are no letters.
    letter = _ALNUM[before] | ((lead == 0xC3) & (before >= 0x80) & (before != 0x97) & (before != 0xB7))
    cut[1:-2] = line | (blank & (at == 0x20)) | (letter & _STOP[at])
    cut[2:-1] |= line
    return cut


class PieceEncoder:
    """Encodes texts and remembers the ids of pieces seen before."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        # How the vocabulary spells the characters of single words.
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = str.maketrans({c: spell(c)[0][0] for c in f"{LATIN}0123456789.,;:!? \n"})
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str | None, int] = {None: 0}
        self.lengths = np.zeros(1024, np.int64)
        self.starts = np.zeros(1024, np.int64)
        self.ids = np.zeros(4096, np.uint32)
        self.lengths[0], self.ids[0], self.used = 1, END_ID, 1

    def _learn(self, pieces: list[str]) -> None:
        """Add pieces: single words go straight to the BPE model, others through the whole tokenizer."""
        merge, spelling, single = self.model.tokenize, self.spelling, SINGLE_WORD.fullmatch
        ids = [[t.id for t in merge(p.translate(spelling))] if single(p) else None for p in pieces]
        rest = [k for k, x in enumerate(ids) if x is None]
        encoded = self.tokenizer.encode_batch_fast([pieces[k] for k in rest], add_special_tokens=False)
        for k, e in zip(rest, encoded):
            ids[k] = e.ids
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for x in ids for i in x), np.uint32, int(lengths.sum()))
        first, end = len(self.known), len(self.known) + len(pieces)
        while end > len(self.lengths):
            self.lengths, self.starts = (np.concatenate([x, np.zeros_like(x)]) for x in (self.lengths, self.starts))
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.lengths[first:end] = lengths
        self.starts[first:end] = self.used + np.cumsum(lengths) - lengths
        self.ids[self.used : self.used + len(flat)] = flat
        self.used += len(flat)
        self.known.update(zip(pieces, range(first, end)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by END_ID, and the offsets of each text."""
        buf, offsets = text_bytes(texts)
        cut = safe_boundaries(buf)
        cut[offsets] = True
        cuts = np.flatnonzero(cut)
        pieces = pa.StringArray.from_buffers(
            len(cuts) - 1, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(buf))
        ).dictionary_encode()
        words = pieces.dictionary.to_pylist()
        if len(self.known) + len(words) > MAX_PIECES:
            self._forget()
        new = [w for w in words if w not in self.known]
        if new:
            self._learn(new)
        codes = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))[pieces.indices.to_numpy()]
        # The end id is a piece of its own after the last piece of every text.
        last = np.searchsorted(cuts, offsets[1:])
        codes = np.insert(codes, last, 0)
        lengths = self.lengths[codes]
        ends = np.cumsum(lengths)[last + np.arange(len(last))]
        return self.ids[ranges(self.starts[codes], lengths)], np.concatenate([[0], ends])


@lru_cache(maxsize=1)
def encoder(path: str) -> PieceEncoder:
    """The encoder of this Python worker."""
    return PieceEncoder(path)
