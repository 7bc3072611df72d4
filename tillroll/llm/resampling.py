"""Draws documents whose words are distributed like those of a target corpus.

A feature is a run of neighbouring words, and its CRC-32 puts it in one of a fixed number of buckets.  How much
commoner a bucket is in the target than in all documents is its gain.  A document's weight is the mean gain of
its features, and random noise added to the weights turns the highest scores into a weighted draw.

The features are read off an automaton.  The words of the first texts that a task meets form its dictionary, each
with a space on either side and with its CRC and length as payload; one scan of a text then gives the payloads of its
words in order.  Words beyond the dictionary get their payload on their own.  The CRC of a run of words follows from the
payloads of its words, without looking at the text again.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.pieces import by_bytes
from tillroll.llm.shared import map_arrow, stored, table
from tillroll.llm.spans import ALPHANUMERIC, Words, words_of

BUCKETS = 10_000
# Words in a row that form the longest feature.
RUN = 1
SEED = 2024
# Per cent of the documents that are drawn, and the words that a document needs to take part.
SHARE, LEAST_WORDS = 10, 20
# Bytes of text at a time.
GROUP = 2 << 20
# Words belong to a task's dictionary if its first texts have them so often.
COMMON = 3


def payload(word: bytes) -> int:
    """CRC and length of a word in one number."""
    return zlib.crc32(word) | len(word) << 32


def _times(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return tables[0][crc & 255] ^ tables[1][crc >> 8 & 255] ^ tables[2][crc >> 16 & 255] ^ tables[3][crc >> 24]


def _zero_tables(powers: int = 31) -> list[np.ndarray]:
    """For 1, 2, 4, ... zero bytes: what they turn each byte of a CRC into."""
    number = np.arange(256, dtype=np.uint32)
    nothing = zlib.crc32(b"\0")
    one = np.array([[zlib.crc32(b"\0", int(x) << 8 * place) ^ nothing for x in number] for place in range(4)], np.uint32)
    out = [one]
    for _ in range(powers - 1):
        out.append(np.stack([_times(out[-1], out[-1][place]) for place in range(4)]))
    return out


ZEROS = _zero_tables()


def joined_crc(left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The CRCs of texts joined from a left part and a right part of ``length`` bytes, from those of the parts."""
    out = left.copy()
    for power in range(int(length.max(initial=0)).bit_length()):
        odd = np.flatnonzero(length >> power & 1)
        out[odd] = _times(ZEROS[power], out[odd])
    return out ^ right


class Dictionary:
    """An automaton that emits the payload of each of its words in a text."""

    def __init__(self, words: Words):
        from ahocorasick import Automaton

        coded = words.strings().dictionary_encode()
        often = np.bincount(coded.indices.to_numpy(zero_copy_only=False), minlength=len(coded.dictionary)) >= COMMON
        self.automaton = Automaton()
        for word in coded.dictionary.filter(pa.array(often)).to_pylist():
            self.automaton.add_word(f" {word.encode().decode('latin-1')} ", payload(word.encode()))
        self.filled = len(self.automaton) > 0
        if self.filled:
            self.automaton.make_automaton()

    def payloads(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """CRC and length of each word."""
        out = np.zeros(len(words.start), np.int64)
        if self.filled:
            # Each byte is a character, so that places are those of bytes; a space stands before each text and for each separator.
            spaced = np.full(len(words.content) + len(words.offsets), 0x20, np.uint8)
            text = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
            letters = np.flatnonzero(words.inside)
            spaced[letters + text[letters] + 1] = words.content[letters]
            found = np.fromiter(self.automaton.iter(spaced.tobytes().decode("latin-1")), np.dtype([("at", np.int64), ("payload", np.int64)]))
            out[np.searchsorted(words.end + words.text + 1, found["at"])] = found["payload"]
        rest = np.flatnonzero(out == 0)
        if len(rest):
            coded = words.strings().take(pa.array(rest)).dictionary_encode()
            own = np.array([payload(word.encode()) for word in coded.dictionary.to_pylist()], np.int64)
            out[rest] = own[coded.indices.to_numpy(zero_copy_only=False)]
        return (out & 0xFFFFFFFF).astype(np.uint32), out >> 32


def features(words: Words, dictionary: Dictionary, run: int = RUN) -> tuple[np.ndarray, np.ndarray]:
    """The CRC of every run of 1 to ``run`` neighbouring words of a text, joined by a space, and the text of each."""
    crc, length = dictionary.payloads(words)
    text = words.text
    spaced = joined_crc(np.full(len(crc), zlib.crc32(b" "), np.uint32), crc, length) if run > 1 else crc
    crcs, texts, so_far = [crc], [text], crc
    for more in range(1, run):
        same = text[:-more] == text[more:]
        so_far = joined_crc(so_far[:len(crc) - more], spaced[more:], length[more:] + 1)
        crcs.append(so_far[same])
        texts.append(text[more:][same])
    return np.concatenate(crcs), np.concatenate(texts)


def _groups(batches: Iterator[pa.RecordBatch], run: int) -> Iterator[tuple[pa.RecordBatch, Words, np.ndarray, np.ndarray]]:
    dictionary = None
    for batch in batches:
        for part in by_bytes(batch, most=GROUP):
            words = words_of(part.column("text"), ALPHANUMERIC, lower=True)
            if dictionary is None or not dictionary.filled:
                dictionary = Dictionary(words)
            yield part, words, *features(words, dictionary, run)


def bucket_counts(docs: DataFrame, run: int = RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket.  Only one sum for each bucket leaves Spark."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(buckets, np.int64)
        for _, _, crc, _ in _groups(batches, run):
            n += np.bincount(crc % buckets, minlength=buckets)
        some = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(n[some])], ["bucket", "n"])

    counted = map_arrow(docs.select("text"), count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much commoner each bucket is in the target, one feature added to each bucket."""
    all_source, all_target = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def noise(doc_id: str, seed: int) -> Column:
    """Thousandths of a Gumbel variate that depends on seed and id alone; a missing id counts as empty."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))


def scored(docs: DataFrame, gain: np.ndarray, run: int = RUN, seed: int = SEED) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of each row of ``docs``; a text without words weighs 0."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words, crc, text in _groups(batches, run):
            n = np.bincount(text, minlength=part.num_rows)
            total = np.zeros(part.num_rows, np.int64)
            np.add.at(total, text, gain[crc % len(gain)])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(words.first)), pa.array(n), pa.array(total // np.maximum(n, 1))],
                                             ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = map_arrow(docs.select("doc_id", "text"), weigh, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint")
    return rows.withColumn("score", F.col("weight") + noise("doc_id", seed))


def drawn(rows: DataFrame, share: int = SHARE, least_words: int = LEAST_WORDS) -> DataFrame:
    """Adds rank: 1, 2, 3, ... for the ``share`` per cent of rows with the highest scores, else NULL.

    Only rows with ``least_words`` words take part; of equal scores the smaller doc_id comes first.  Scores are small
    whole numbers, so counting the rows of each score tells where its ranks begin, and only rows of one score are sorted together.
    """
    rows = stored(rows, "scored")
    counts = rows.where(F.col("n_words") >= least_words).groupBy("score").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy(F.col("score").desc())) - F.col("n")
    starts = counts.select(F.col("score").alias("at"), before.alias("before"), F.floor(F.sum("n").over(Window.partitionBy()) * share / 100).alias("most"))
    placed = rows.join(starts.where("before < most"), (F.col("score") == F.col("at")) & (F.col("n_words") >= least_words), "left")
    rank = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id", "n_features"))
    chosen = placed.where("at IS NOT NULL").withColumn("rank", rank).withColumn("rank", F.when(F.col("rank") <= F.col("most"), F.col("rank")))
    rest = placed.where("at IS NULL").withColumn("rank", F.lit(None).cast("bigint"))
    return chosen.unionByName(rest).drop("at", "before", "most")


def resample(docs: DataFrame, target: DataFrame, run: int = RUN, buckets: int = BUCKETS, seed: int = SEED, share: int = SHARE,
             least_words: int = LEAST_WORDS) -> DataFrame:
    """doc_id, n_words, n_features, weight, score and rank of each row of ``docs`` (doc_id, text), drawn to be like ``target`` (text).

    Missing texts have no words; repeated rows take part one by one; other columns are ignored.
    """
    gain = gains(bucket_counts(docs, run, buckets), bucket_counts(target, run, buckets))
    return drawn(scored(docs, gain, run, seed), share, least_words)


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draws documents of the table ``documents`` whose words are distributed like those of ``benchmark``."""
    return resample(table(spark, folder, "documents"), table(spark, folder, "benchmark")).select("doc_id", "n_features", "weight", "score", "rank")
