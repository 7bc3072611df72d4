"""Restores disguised words: look-alike signs, stretched letters, and letters with spaces or signs between them.

The disguise is a noisy channel.  Each character of a disguised word stands for itself or for what it can
hide, which gives a lattice of readings; the Viterbi algorithm finds the one that is likeliest under a
model of three characters, counted over the whole corpus.  Where all letters are apart, the lattice also has a
word break after each.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.pieces import by_bytes, bytes_and_offsets
from tillroll.llm.shared import map_arrow

# Letters that a sign can stand for.
HIDES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
         "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c"}
# What a reading costs, as a negative logarithm: a sign for a letter, a sign that only parts letters, a letter
# that only stretches the one before.
LOOK_ALIKE, PARTING, STRETCHED = 0.5, 1.0, 1.0
# Bytes of the longest words whose readings are remembered.
REMEMBERED = 40
# Signs that may also be plain punctuation at the edge of a word.
PUNCTUATION = ".,;:!?\"'()|+"

# Symbols of the model: 0 is any gap between words, 1 to 26 a to z, 27 a byte of any other letter.
SYMBOLS = 28
SYMBOL = np.zeros(256, np.int64)
SYMBOL[np.arange(97, 123)] = SYMBOL[np.arange(65, 91)] = np.arange(1, 27)
SYMBOL[128:] = 27
SIGN = np.zeros(256, bool)
SIGN[[ord(c) for c in HIDES]] = True


def character_counts(docs: DataFrame) -> DataFrame:
    """gram and n: how often each run of three symbols occurs in all texts; at most 28 ** 3 rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            for part in by_bytes(batch, most=1 << 20):
                content, offsets = bytes_and_offsets(part.column("text"))
                s = np.zeros(len(content) + len(offsets) + 2, np.int64)  # with a gap between texts
                s[np.arange(len(content)) + np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) + 2] = SYMBOL[content]
                n += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS**3)
        found = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(n[found])], ["gram", "n"])

    return map_arrow(docs.select("text"), count, "gram int, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))


def language_model(docs: DataFrame) -> np.ndarray:
    """Costs (negative logarithms) of a symbol after two others, as an array of three dimensions."""
    counts = np.zeros(SYMBOLS**3)
    for gram, n in character_counts(docs).collect():
        counts[gram] = n
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    pairs = counts.sum(axis=0) + 0.5
    after_one = pairs / pairs.sum(axis=1, keepdims=True)
    return -np.log((counts + 5 * after_one) / (counts.sum(axis=2, keepdims=True) + 5)).astype(np.float32)


def _symbol(letter: str) -> int:
    return int(SYMBOL[ord(letter)]) if letter < "\x80" else 27


def readings(word: str, i: int) -> list[tuple[str, float]]:
    """What the i-th character can stand for, with costs."""
    c = word[i]
    again = [("", STRETCHED)] * (i > 0 and word[i - 1] == c)
    if c.isalpha():
        return [(c, 0.0)] + again
    return [(x, LOOK_ALIKE) for x in HIDES[c]] + again if c in HIDES else [("", PARTING)]


def restore(word: str, model: np.ndarray | list, apart: bool = False) -> str:
    """The likeliest reading of a word in lower case; of equal costs the first found holds.

    With ``apart``, the characters may belong to several words, which the reading has spaces between.
    """
    # Each path is its cost and its letters as a linked list, so the work grows with the length alone.
    paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    for i in range(len(word)):
        reached: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        options = [(letter, extra, _symbol(letter) if letter else 0) for letter, extra in readings(word, i)]
        for (a, b), (cost, text) in paths.items():
            for letter, extra, s in options:
                state, new = ((b, s), cost + extra + float(model[a][b][s])) if letter else ((a, b), cost + extra)
                if state not in reached or new < reached[state][0]:
                    reached[state] = new, (text, letter) if letter else text
        if apart and i + 1 < len(word):
            for (a, b), (cost, text) in list(reached.items()):
                new = cost + float(model[a][b][0])
                if b and ((b, 0) not in reached or new < reached[b, 0][0]):
                    reached[b, 0] = new, (text, " ")
        paths = reached
    text = min((cost + float(model[a][b][0]) * (b > 0), k, text) for k, ((a, b), (cost, text)) in enumerate(paths.items()))[2]
    letters = []
    while text:
        text, letter = text
        letters.append(letter)
    return "".join(reversed(letters))


def trimmed(word: str) -> set[str]:
    """The word with and without the punctuation at either edge, which may be part of the disguise."""
    left, right = word.lstrip(PUNCTUATION), word.rstrip(PUNCTUATION)
    return {word, left, right, left.rstrip(PUNCTUATION)} - {""}


class Restorer:
    """Finds disguised words in a batch of texts in lower case, and restores them.

    Word breaks between spaced letters are a guess.  With ``anywhere``, what begins at each such letter is given too,
    so that known words can be found there by their beginnings.
    """

    def __init__(self, model: np.ndarray, anywhere: bool = False):
        self.anywhere = anywhere
        self.model = model.tolist()
        self.remembered = functools.lru_cache(maxsize=50_000)(self.read)

    def read(self, word: str, apart: bool) -> list[str]:
        """All words that a disguised one may be, in alphabetical order."""
        found = [restore(t, self.model, apart) for t in trimmed(word)]
        words = {w for text in found for w in text.split()}
        if apart and self.anywhere:
            for text in found:
                letters = text.replace(" ", "")
                words.update(letters[i:i + 8] for i in range(len(letters) - 3))
        return sorted(words)

    def __call__(self, content: np.ndarray, offsets: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The restored words, and the number of the text that each is in."""
        gap = (content == 0x20) | ((content >= 0x09) & (content <= 0x0D))
        edge = np.zeros(len(content) + 1, bool)
        edge[offsets] = True
        start = np.flatnonzero(~gap & (edge[:-1] | np.append(True, gap[:-1])[:len(content)]))
        end = np.flatnonzero(~gap & (edge[1:] | np.append(gap[1:], True)[:len(content)])) + 1
        if not len(start):
            return [], np.zeros(0, np.int64)
        letter = SYMBOL[content] > 0
        first = letter.copy()
        first[1:] &= ~letter[:-1] | edge[1:-1]
        triple = np.zeros(len(content), bool)
        triple[2:] = letter[2:] & (content[2:] == content[1:-1]) & (content[2:] == content[:-2]) & (content[2:] < 0x80)
        runs, odd = np.add.reduceat(first, start, dtype=np.int64), np.add.reduceat(SIGN[content] | triple, start, dtype=np.int64)
        disguised = (runs > 0) & ((runs > 1) | (odd > 0))
        words = [(int(start[i]), int(end[i]), False) for i in np.flatnonzero(disguised)]
        # Three or more single letters or signs in a row, with any white space between them, are one word or several.
        text = np.searchsorted(offsets, start, "right") - 1
        single = np.add.reduceat(~gap & ((content & 0xC0) != 0x80), start, dtype=np.int64) == 1
        joined = np.zeros(len(start), bool)
        joined[1:] = single[1:] & single[:-1] & (text[1:] == text[:-1])
        heads = np.flatnonzero(single & ~joined)
        tails = np.flatnonzero(single & ~np.append(joined[1:], False))
        words += [(int(start[h]), int(end[t]), True) for h, t in zip(heads, tails) if t - h >= 2]
        out, places = [], []
        for a, b, apart in words:
            word = "".join(content[a:b].tobytes().decode("utf-8", "replace").split())
            found = (self.remembered if len(word) <= REMEMBERED else self.read)(word, apart)
            out += found
            places += [a] * len(found)
        return out, np.searchsorted(offsets, np.array(places, np.int64), "right") - 1
