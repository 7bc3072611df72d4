"""Finds stretches of text that repeat with a period of some words, and collapses them to their first period.

A run is a stretch of at least ``LEAST_WORDS`` words and ``LEAST_TIMES`` of its smallest period, which can't be
extended.  Runs are found by matching parts of the text within it.  Blocks of words start at regular places, half a
power of two apart.  For each block the next occurrence in the window behind it is looked up: the suffixes that begin with
the block lie side by side in the order of all suffixes, and a wavelet matrix over their places gives the smallest place beyond
the block's own.  How far on that lies is a candidate for the period.  Blocks in a row with the same candidate
form a progression, which is one run, and comparing words around it gives its ends.

Why no run is missed: a block as long as the period or longer, inside a run, occurs next one period on.  Sizes grow by a
third or a half from one to the next, and each is used for the periods beyond the size before.  So three
periods always hold a whole block and its next occurrence, wherever the run starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.pieces import by_bytes, gather
from tillroll.llm.shared import map_arrow
from tillroll.llm.spans import VISIBLE, Words, words_of

LEAST_WORDS, LEAST_TIMES = 24, 3
# Words of the smallest blocks; the next ones have 12, 16, 24, 32, 48, ...
SMALLEST = 8
# Bytes of text at a time.
GROUP = 1 << 20


class WaveletMatrix:
    """Bit-planes of whole numbers, highest bit first, that answer many range queries at once."""

    def __init__(self, values: np.ndarray):
        self.bits = int(values.max(initial=0) + 1).bit_length()
        self.zeros = []  # for each plane, the zero bits before each place
        for bit in reversed(range(self.bits)):
            one = (values >> bit & 1).astype(bool)
            self.zeros.append(np.concatenate([[0], np.cumsum(~one)]))
            values = np.concatenate([values[~one], values[one]])

    def _step(self, plane: int, low: np.ndarray, high: np.ndarray, one: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        zeros = self.zeros[plane]
        return np.where(one, zeros[-1] + low - zeros[low], zeros[low]), np.where(one, zeros[-1] + high - zeros[high], zeros[high])

    def below(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many of the numbers from place ``low`` to before ``high`` are smaller than ``value``."""
        n = np.zeros(len(low), np.int64)
        for plane, zeros in enumerate(self.zeros):
            one = (value >> (self.bits - 1 - plane) & 1).astype(bool)
            n += np.where(one, zeros[high] - zeros[low], 0)
            low, high = self._step(plane, low, high, one)
        return n

    def smallest(self, low: np.ndarray, high: np.ndarray, skipped: np.ndarray) -> np.ndarray:
        """The smallest number of each range after ``skipped`` smaller ones."""
        out = np.zeros(len(low), np.int64)
        for plane, zeros in enumerate(self.zeros):
            n = zeros[high] - zeros[low]
            one = skipped >= n
            skipped = skipped - np.where(one, n, 0)
            out = out << 1 | one
            low, high = self._step(plane, low, high, one)
        return out

    def successor(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The smallest number of each range that is greater than ``value``, or -1."""
        skipped = self.below(low, high, value + 1)
        some = np.flatnonzero(skipped < high - low)
        out = np.full(len(low), -1)
        out[some] = self.smallest(low[some], high[some], skipped[some])
        return out


def suffix_order(words: Words, ids: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]]:
    """Suffixes of all texts in an order in which those with equal beginnings lie side by side, and the blocks to look up.

    Only suffixes whose first words occur again in their text are sorted, as no other can begin a block that does.  Blocks
    come as (words, words of the size before, places, low, high): the suffixes from ``low`` to before ``high`` begin with the block.
    """
    key, whole = words.windows(ids, SMALLEST)
    order = whole[np.argsort(key[whole], kind="stable")]
    new = np.append(True, key[order][1:] != key[order][:-1])[:len(order)]
    size = np.diff(np.append(np.flatnonzero(new), len(order)))
    order = order[np.repeat(size > 1, size)]
    size = size[size > 1]
    at = np.arange(len(order))  # where in the order those suffixes stand whose block occurs again
    blocks, words_in, before = [], SMALLEST, 0
    while len(at):
        group = np.cumsum(size) - size
        low = np.repeat(at[group], size)
        place = order[at]
        chosen = place % (1 << words_in.bit_length() - 2) == 0
        blocks.append((words_in, before, place[chosen], low[chosen], low[chosen] + np.repeat(size, size)[chosen]))
        # A longer block consists of two overlapping ones: that of its first words and that of its last.
        rank = np.full(len(ids) + 1, -1)
        rank[place] = low
        before, words_in = words_in, 1 << words_in.bit_length() if words_in & words_in - 1 else words_in * 3 // 2
        last = rank[np.minimum(place + words_in - before, len(ids))]
        key = low * (len(ids) + 1) + last
        sort = np.argsort(key, kind="stable")
        order[at] = place[sort]
        key, last = key[sort], last[sort]
        new = np.append(True, (key[1:] != key[:-1]) | (last[1:] < 0))
        size = np.diff(np.append(np.flatnonzero(new), len(at)))
        at, size = at[np.repeat(size > 1, size)], size[size > 1]
    return order, blocks


def runs(words: Words, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start (a place among all words), length and period of each run, in the order of text, start and period."""
    order, blocks = suffix_order(words, ids)
    places = np.sort(order)
    tree = WaveletMatrix(np.searchsorted(places, order))
    found = []
    for size, before, place, low, high in blocks:
        following = tree.successor(low, high, np.searchsorted(places, place))
        period = np.where(following < 0, 0, places[following] - place)
        some = np.flatnonzero((period > before) & (period <= size))
        some = some[np.lexsort((place[some], period[some]))]
        place, period, step = place[some], period[some], 1 << size.bit_length() - 2
        starts = np.flatnonzero(np.append(True, (np.diff(period) != 0) | (np.diff(place) != step))[:len(place)])
        for first, last, q in zip(place[starts].tolist(), place[np.append(starts[1:], len(place)) - 1].tolist() if len(place) else [], period[starts].tolist()):
            end = last + size + q
            if end - first + 2 * step < max(LEAST_WORDS, LEAST_TIMES * q):
                continue
            text = int(np.searchsorted(words.first, first, "right")) - 1
            left, right = max(first - step, int(words.first[text])), min(end + step, int(words.first[text + 1]))
            other = np.flatnonzero(ids[left:first] != ids[left + q:first + q])
            start = left + int(other[-1]) + 1 if len(other) else left
            other = np.flatnonzero(ids[end:right] != ids[end - q:right - q])
            end = end + int(other[0]) if len(other) else right
            if end - start >= max(LEAST_WORDS, LEAST_TIMES * q):
                found.append((text, start, q, end - start))
    text, start, period, length = np.array(sorted(found), np.int64).reshape(-1, 4).T
    return text, start, length, period


def collapsed(words: Words, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> pa.Array:
    """The texts without those words of runs that come after the first period, and with one space between words."""
    inside = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(inside, start + period, 1)
    np.add.at(inside, start + length, -1)
    kept = np.cumsum(inside[:-1]) == 0
    size = (words.end - words.start)[kept] + 1
    content = gather(np.append(words.content, np.uint8(0x20)), words.start[kept], size)
    content[np.cumsum(size) - 1] = 0x20
    ends = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(kept)])[words.first]]
    some = np.diff(ends) > 0  # texts whose last space goes
    content = np.delete(content, ends[1:][some] - 1)
    ends = ends - np.concatenate([[0], np.cumsum(some)])
    return pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(content)).cast(pa.string())


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs (an array of start, length and period, in words) and text (without repeated periods) of each row of ``docs``.

    Words are what white space separates, numbered from 0.  A missing text has no runs and becomes empty; repeated rows are
    kept; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, most=GROUP):
                words = words_of(part.column("text"), VISIBLE)
                text, start, length, period = runs(words, words.ids())
                found = pa.StructArray.from_arrays([pa.array(start - words.first[text]), pa.array(length), pa.array(period)], ["start", "length", "period"])
                at = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(pa.array(at), found), collapsed(words, start, length, period)],
                                                 ["doc_id", "runs", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_arrow(docs.select("doc_id", "text"), run, f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string")


def summary(found: DataFrame) -> DataFrame:
    """What ``periodic_runs`` gives, as n_runs, the run that repeats most often (start, length, period and exponent_milli, thousandths
    of length by period), and digests of all runs and of the text.  Of equally strong runs the first counts."""
    strongest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("order"), r["start"], r["period"], r["length"])))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("best", strongest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
