"""Words of Arrow text columns as places in their bytes, found for a whole batch at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillroll.llm.pieces import bytes_and_offsets

_BYTES = np.arange(256)
# Bytes that belong to words: all but white space; or ASCII letters and digits and everything beyond ASCII.
VISIBLE = ~np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in _BYTES])
# Each byte with A-Z in lower case.
LOWER = np.array([b + 0x20 if 0x41 <= b <= 0x5A else b for b in _BYTES], np.uint8)


@dataclass
class Words:
    """The words of some texts: where each starts and ends in ``content``, and how many precede each text (and the end)."""

    content: np.ndarray
    offsets: np.ndarray
    inside: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def strings(self) -> pa.Array:
        ends = np.concatenate([[0], np.cumsum(self.end - self.start)]).astype(np.int64)
        return pa.LargeStringArray.from_buffers(len(self.start), pa.py_buffer(ends), pa.py_buffer(self.content[self.inside]))

    def ids(self) -> np.ndarray:
        """A number for each word; equal words have equal ones."""
        return self.strings().dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)

    def windows(self, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """A 64-bit hash of the ``size`` words from each word on, and the places where that many follow in the same text.

        Equal windows of one text have equal hashes; those of different texts don't.
        """
        n = max(len(ids) - size + 1, 0)
        text = self.text
        odd = np.random.default_rng(1).integers(0, 1 << 63, size + 1, np.uint64) * np.uint64(2) + np.uint64(1)
        key = text[:n].astype(np.uint64) * odd[size]
        for k in range(size):
            key = (key ^ key >> np.uint64(29)) * odd[k] + ids[k:k + n].astype(np.uint64)
        return key, np.flatnonzero(text[:n] == text[size - 1:size - 1 + n])

    def per_text(self, counts: np.ndarray) -> np.ndarray:
        """Sums for each text of what ``counts`` holds for each word."""
        return np.diff(np.concatenate([[0], np.cumsum(counts)])[self.first])

    def bytes_per_text(self, counts: np.ndarray) -> np.ndarray:
        """Sums for each text of what ``counts`` holds for each byte."""
        return np.diff(np.concatenate([[0], np.cumsum(counts)])[self.offsets])


def words_of(texts: pa.Array, kind: np.ndarray, lower: bool = False) -> Words:
    """The words of texts: longest runs of bytes of a ``kind`` (see above).  A missing text has none."""
    content, offsets = bytes_and_offsets(texts)
    if lower:
        content = LOWER[content]
    inside = kind[content]
    edge = np.zeros(len(content) + 1, bool)
    edge[offsets] = True
    before, after = np.ones(len(content), bool), np.ones(len(content), bool)
    before[1:], after[:-1] = ~inside[:-1], ~inside[1:]
    start = np.flatnonzero(inside & (before | edge[:-1]))
    end = np.flatnonzero(inside & (after | edge[1:])) + 1
    return Words(content, offsets, inside, start, end, np.searchsorted(start, offsets))
