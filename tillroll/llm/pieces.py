"""Exact byte-level BPE encoding of Arrow text columns that encodes each distinct piece once.

A byte-level tokenizer first splits a text by a pattern in which white space can only begin a match.
A space or line feed after a visible character therefore always starts a new match, and a text cut
there gives the same tokens as the whole text.  The functions here cut whole Arrow batches at such
places with array operations, let the tokenizer encode the distinct pieces, and put the ids together.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that are cut and encoded at a time.
GROUP_BYTES = 16 << 20
# Distinct pieces that an encoder remembers before it starts afresh, which bounds a worker's memory.
REMEMBERED = 1_500_000
# Pieces that are encoded as one text.
JOINED = 10_000


def read_tokenizer(path: str) -> str:
    """The tokenizer file as text, so that executors need no copy of the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, one after another, and the place where each starts (and the last ends).

    Missing texts count as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, wide)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    content = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return content[at[0]:at[-1]], at - at[0]


def safe_places(content: np.ndarray) -> np.ndarray:
    """Marks the spaces and line feeds that follow a visible character: a letter, digit or sign of
    ASCII, or a Latin letter of two bytes.  Other white space may extend a run, so it is left alone."""
    safe = np.zeros(len(content), bool)
    if len(content) < 2:
        return safe
    before = content[:-1]
    visible = (before > 0x20) & (before < 0x7F)
    visible[1:] |= (content[:-2] == 0xC3) & (before[1:] >= 0x80)
    here = content[1:]
    safe[1:] = visible & ((here == 0x20) | (here == 0x0A))
    return safe


def as_strings(content: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The parts of ``content`` that begin at ``starts``, without copying it."""
    ends = np.append(starts, len(content)).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(content))


def by_size(batch: pa.RecordBatch, offsets: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch, of one row at least, whose values take up about ``most`` places between ``offsets``."""
    begin = 0
    while begin < batch.num_rows:
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + most, "right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end


def by_bytes(batch: pa.RecordBatch, column: str = "text", most: int = GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``most`` bytes of text each."""
    return by_size(batch, bytes_and_offsets(batch.column(column))[1], most)


def gather(pool: np.ndarray, first: np.ndarray, length: np.ndarray, block: int = 1 << 20) -> np.ndarray:
    """pool[first[0] : first[0] + length[0]], pool[first[1] : ...], ... one after another.

    Works through about ``block`` elements at a time, to keep the index arrays small.
    """
    ends = np.cumsum(length)
    out = np.empty(int(ends[-1]) if len(ends) else 0, pool.dtype)
    i, done = 0, 0
    while i < len(length):
        j = max(i + 1, int(np.searchsorted(ends, done + block, "right")))
        part = length[i:j]
        shift = first[i:j] - (ends[i:j] - part)
        out[done:ends[j - 1]] = pool[np.repeat(shift, part) + np.arange(done, ends[j - 1])]
        i, done = j, int(ends[j - 1])
    return out


def token_bytes(tokenizer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all tokens of a byte-level vocabulary, one after another; where each starts; its length."""
    # The printable characters stand for themselves, the other bytes for the characters from 256 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    by_id = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        by_id[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
    length = np.array([len(x) for x in by_id], np.int64)
    return np.frombuffer(b"".join(by_id), np.uint8), np.cumsum(length) - length, length


class PieceEncoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does."""

    def __init__(self, tokenizer: str, remembered: int = REMEMBERED):
        self.remembered = remembered
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(tokenizer)
        split = spec.get("pre_tokenizer") or {}
        self.splits = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                       and not split.get("add_prefix_space") and spec.get("normalizer") is None
                       and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or set(t["content"]) & set(" \n")
                                   for t in spec.get("added_tokens", [])))
        self.token_bytes = token_bytes(self.tokenizer)
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.pool, self.first, self.length = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _distinct(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all pieces, where in them each piece's start, and how many it has.

        Pieces that begin with white space and end with a visible sign split from each other in a row as well,
        so they are encoded as long texts; the bytes of the tokens tell which piece each belongs to.
        """
        content, at = bytes_and_offsets(pieces)
        size = np.diff(at)
        begins = np.isin(content[at[:-1]], (0x20, 0x0A))
        last = content[at[1:] - 1]
        ends = (last > 0x20) & (last < 0x7F) | (last >= 0x80) & (size > 1) & (content[np.maximum(at[1:] - 2, 0)] == 0xC3)
        row = np.flatnonzero(begins & ends) if self.splits else np.zeros(0, np.int64)
        alone = np.setdiff1d(np.arange(len(size)), row)
        texts = [content[at[i]:at[i + 1]].tobytes().decode() for i in alone]
        joined, stops = gather(content, at[row], size[row]), np.cumsum(size[row])
        for i in range(0, len(row), JOINED):
            texts.append(joined[stops[i] - size[row[i]]:stops[min(i + JOINED, len(row)) - 1]].tobytes().decode())
        ids, count = [np.zeros(0, np.uint32)], []
        # A few long texts at a time, as the tokenizer keeps over a hundred bytes for each token meanwhile.
        for part in [*(texts[i:min(i + 1000, len(alone))] for i in range(0, len(alone), 1000)), *([t] for t in texts[len(alone):])]:
            for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False):
                ids.append(np.array(e.ids, np.uint32))
                count.append(len(ids[-1]))
        pool, count = np.concatenate(ids), np.array(count, np.int64)
        apart = int(count[:len(alone)].sum())
        length = np.zeros(len(size), np.int64)
        length[alone] = count[:len(alone)]
        read = np.cumsum(self.token_bytes[2][pool[apart:]])
        length[row] = np.diff(np.searchsorted(read, stops, "left") + 1, prepend=0)
        first = np.zeros(len(size), np.int64)
        first[alone] = np.cumsum(length[alone]) - length[alone]
        first[row] = apart + np.cumsum(length[row]) - length[row]
        return pool, first, length

    def _pieces(self, content: np.ndarray, offsets: np.ndarray):
        """Cuts the texts and encodes each distinct piece that isn't known yet.

        Returns a pool of ids, where in it each piece's ids start, how many they are, and the number of pieces
        before each text.
        """
        cut = safe_places(content) if self.splits else np.zeros(len(content), bool)
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        coded = as_strings(content, starts).dictionary_encode()
        if len(self.known) > self.remembered:
            self._forget()
        row = pc.index_in(coded.dictionary, value_set=self.known).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        new = np.flatnonzero(row < 0)
        if len(new):
            row[new] = len(self.known) + np.arange(len(new))
            pieces = coded.dictionary.take(pa.array(new))
            pool, first, length = self._distinct(pieces)
            self.known = pa.concat_arrays([self.known, pieces])
            self.first = np.concatenate([self.first, first + len(self.pool)])
            self.length = np.concatenate([self.length, length])
            self.pool = np.concatenate([self.pool, pool])
        row = row[coded.indices.to_numpy(zero_copy_only=False)]
        return self.pool, self.first[row], self.length[row], np.searchsorted(starts, offsets)

    def count(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each text."""
        _, _, length, at = self._pieces(content, offsets)
        return np.diff(np.concatenate([[0], np.cumsum(length)])[at])

    def encode(self, content: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and the place where each text's ids start."""
        pool, first, length, at = self._pieces(content, offsets)
        return gather(pool, first, length), np.concatenate([[0], np.cumsum(length)])[at]


@functools.lru_cache(maxsize=2)
def encoder(tokenizer: str, remembered: int = REMEMBERED) -> PieceEncoder:
    """The worker's encoder for a tokenizer; it lives as long as the worker."""
    return PieceEncoder(tokenizer, remembered)
