"""Toxicity of documents, learned from labelled ones.

Disguised words are restored first (see ``deobfuscation``).  Then every word is known by its beginnings of
four, five, six and eight bytes and by its first 24, hashed into a table.  Each entry holds how much likelier a
toxic document is among the labelled ones that have it, drawn towards the average where there are few.  One
few insults make a text toxic however long it is, so only its strongest words decide, and a logistic curve turns
their sum into a score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.deobfuscation import SYMBOL, Restorer, language_model
from tillroll.llm.pieces import by_bytes, bytes_and_offsets
from tillroll.llm.shared import map_arrow, stored, table

THRESHOLD = 0.7
# Labelled documents to learn from at most.
LABELLED = 20_000
TABLE_BITS = 21
BEGINNINGS = (4, 5, 6, 8)
# Documents of average toxicity that are added to each entry's own.
PRIOR = 4.0
STRONGEST = 3
# Bytes of text at a time; its array operations take up many times as much.
GROUP = 1 << 20


def lowered(content: np.ndarray) -> np.ndarray:
    """ASCII and Latin letters in lower case."""
    out = content | (((content >= 0x41) & (content <= 0x5A)) * np.uint8(0x20))
    out[1:] |= ((content[:-1] == 0xC3) & (content[1:] >= 0x80) & (content[1:] <= 0x9E)) * np.uint8(0x20)
    return out


def word_entries(content: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The table entries of each word, a row for a word."""
    padded = np.concatenate([content, np.zeros(24, np.uint8)])
    eight = np.ndarray(len(content) + 17, "<u8", padded, strides=(1,))  # the 8 bytes from each place on
    first = np.array([(1 << 8 * i) - 1 for i in range(9)], np.uint64)
    head = eight[start] & first[np.minimum(size, 8)]
    rest = [eight[start + k] & first[np.clip(size - k, 0, 8)] for k in (8, 16)]
    odd = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
    mixed = head * odd[0] ^ (rest[0] * odd[1] >> np.uint64(7)) ^ (rest[1] * odd[2] >> np.uint64(13))
    keys = [(head & first[k]) + np.uint64(k) for k in BEGINNINGS] + [mixed]
    return (np.stack(keys, axis=1) * odd[1] >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def batch_entries(texts: pa.Array, restorer: Restorer) -> tuple[np.ndarray, np.ndarray, int]:
    """Entries of all words, the text each belongs to, and how many words stand as they are; restored ones follow them."""
    content, offsets = bytes_and_offsets(texts)
    content = lowered(content)
    letter = SYMBOL[content] > 0
    edge = np.zeros(len(content) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(letter & (edge[:-1] | ~np.append(False, letter[:-1])[:len(content)]))
    end = np.flatnonzero(letter & (edge[1:] | ~np.append(letter[1:], False)[:len(content)])) + 1
    entries, text = word_entries(content, start, end - start), np.searchsorted(offsets, start, "right") - 1
    plain = len(entries)
    words, within = restorer(content, offsets)
    if words:
        more = [w.encode() for w in words]
        size = np.array([len(w) for w in more])
        entries = np.concatenate([entries, word_entries(np.frombuffer(b"".join(more), np.uint8), np.cumsum(size) - size, size)])
        text = np.concatenate([text, within])
    return entries, text, plain


def strength(toxic, clean, share: float):
    """How an entry changes the logarithm of the odds that a document is toxic."""
    return np.log((toxic + PRIOR * share) / (clean + PRIOR * (1 - share))) - math.log(share / (1 - share))


@dataclass
class ToxicityModel:
    characters: np.ndarray
    strengths: np.ndarray
    slope: float
    middle: float

    def score(self, peaks: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.slope * (peaks - self.middle)))


def peaks(entries: np.ndarray, text: np.ndarray, plain: int, n: int, strengths: np.ndarray) -> np.ndarray:
    """The strongest entries of the ``STRONGEST`` strongest different words of each text, summed up; zero without any.

    A disguised word has several readings, so restored words with the same strongest entry count once.
    """
    each = strengths[entries]
    which, strong = each.argmax(axis=1), each.max(axis=1, initial=0)
    some = np.flatnonzero(strong > 0)
    same = np.where(some < plain, entries[some, -1], entries[some, which[some]])
    _, once = np.unique(text[some] << TABLE_BITS | same, return_index=True)
    some = some[once]
    some = some[np.lexsort((-strong[some], text[some]))]
    first = np.searchsorted(text[some], text[some], "left")
    best = some[np.arange(len(some)) - first < STRONGEST]
    return np.bincount(text[best], strong[best], minlength=n)


def _curve(found: list[tuple[float, float, int]]) -> tuple[float, float]:
    """Slope and middle of the logistic curve through (peak, share of toxic ones, documents), with a mild pull of the
    slope to 1."""
    x, y, n = (np.array(c, float) for c in zip(*found))
    x1 = np.stack([x, np.ones_like(x)], axis=1)
    pull, rest = np.array([0.05, 0.01]), np.array([1.0, 0.0])

    def loss(w: np.ndarray) -> float:
        z = x1 @ w
        return float((n * (np.logaddexp(0, z) - y * z)).sum() + (pull * (w - rest) ** 2).sum() / 2)

    w = rest.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x1 @ w, -30, 30)))
        step = np.linalg.solve((x1 * (n * p * (1 - p))[:, None]).T @ x1 + np.diag(pull), x1.T @ (n * (p - y)) + pull * (w - rest))
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
            step /= 2
        w = w - step
    slope = max(float(w[0]), 0.1)
    return slope, -float(w[1]) / slope


def train(docs: DataFrame, labels: DataFrame, most: int = LABELLED) -> ToxicityModel:
    """Learns from at most ``most`` rows of ``labels`` (doc_id, toxic), and the characters of all ``docs``.

    Which rows, if there are more, a hash of their ids decides.  Rows without an id or a label are left out;
    of several labels for one id the toxic one holds.  Without any toxic or any clean document all scores are
    the share of toxic ones, or zero without labels.
    """
    characters = language_model(docs)
    restorer_model = characters
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = stored(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most), "labelled")
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic")
    cells = 1 << TABLE_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, n = Restorer(restorer_model), np.zeros((2, cells + 1), np.int32)
        for batch in batches:
            for part in by_bytes(batch, most=GROUP):
                entries, text, _ = batch_entries(part.column("text"), restorer)
                toxic = part.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
                once = np.unique((text[:, None] * cells + entries).ravel())
                for kind in (0, 1):
                    np.add.at(n[kind], once[toxic[once // cells] == kind] % cells, 1)
                    n[kind, cells] += int((toxic == kind).sum())
        found = np.flatnonzero(n.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(n[1, found]), pa.array(n[0, found])], ["entry", "toxic", "clean"])

    counted = map_arrow(sample, count, "entry int, toxic int, clean int").groupBy("entry").agg(
        F.sum("toxic").cast("int").alias("toxic"), F.sum("clean").cast("int").alias("clean")).where("toxic > 0 OR entry = 1 << 21").toArrow()
    n = np.zeros((2, cells + 1), np.float32)
    at = counted["entry"].to_numpy()
    n[1, at], n[0, at] = counted["toxic"].to_numpy(), counted["clean"].to_numpy()
    toxic, clean = n[1, cells], n[0, cells]
    if not toxic or not clean:
        share = float(toxic / max(toxic + clean, 1))
        return ToxicityModel(characters, np.zeros(cells, np.float32), 1.0, -math.log(max(share, 1e-9) / max(1 - share, 1e-9)))
    share = float(toxic / (toxic + clean))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each document is judged by what the others say, as an unknown one would be.
        others = [np.where(n[1, :cells] > 0, strength(n[1, :cells], np.maximum(n[0, :cells] - 1, 0), share), 0),
                  np.where(n[1, :cells] > 1, strength(np.maximum(n[1, :cells] - 1, 0), n[0, :cells], share), 0)]
        restorer = Restorer(restorer_model, anywhere=True)
        for batch in batches:
            for part in by_bytes(batch, most=GROUP):
                found = batch_entries(part.column("text"), restorer)
                label = part.column("toxic").to_numpy(zero_copy_only=False)
                both = np.stack([peaks(*found, len(label), s) for s in others])
                yield pa.RecordBatch.from_arrays([pa.array(np.round(np.where(label > 0, both[1], both[0]), 1).astype(float)), part.column("toxic")], ["peak", "toxic"])

    measured = map_arrow(sample, measure, "peak double, toxic int").groupBy("peak").agg(F.avg("toxic"), F.count("*")).collect()
    strengths = np.where(n[1, :cells] > 0, strength(n[1, :cells], n[0, :cells], share), 0).astype(np.float16)
    return ToxicityModel(characters, strengths, *_curve([tuple(r) for r in measured]))


def _batch_scores(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    restorer, strengths = Restorer(model.characters, anywhere=True), model.strengths.astype(np.float32)
    for batch in batches:
        for part in by_bytes(batch, most=GROUP):
            yield part, model.score(peaks(*batch_entries(part.column("text"), restorer), part.num_rows, strengths))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) of each row; a text without words, or a missing one, scores lowest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, scores in _batch_scores(batches, model):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores.astype(float))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_arrow(docs.select("doc_id", "text"), run, f"doc_id {kind}, score double")


def keep_clean(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all columns, whose score is below the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, scores in _batch_scores(batches, model):
            yield part.filter(pa.array(scores < threshold))

    return map_arrow(docs, run, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for testing: a third of them, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Scores the table ``documents`` with a model from those ``labels`` that aren't held out."""
    docs = table(spark, folder, "documents")
    model = train(docs, table(spark, folder, "labels").where(~held_out()))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
