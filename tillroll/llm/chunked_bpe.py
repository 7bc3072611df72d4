"""BPE encoding that reuses content-defined chunks, and decoding.

A rolling hash over the last bytes cuts the texts into chunks, so passages that several documents share
fall into the same chunks wherever they stand.  Each distinct chunk of an Arrow batch is encoded once.
A cut may go through a word, so the text across it is encoded anew as one piece: from the last place
before the cut to the first after it where the tokenizer splits in any context.  From there on, the ids
agree exactly with those of the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.pieces import as_strings, by_bytes, by_size, bytes_and_offsets, encoder, gather, read_tokenizer, safe_places
from tillroll.llm.shared import map_arrow, table

# A cut follows one byte in 512 on average, and depends on the 8 bytes up to it.
CHUNK_BITS, WINDOW = 9, 8
# Pieces that a worker remembers; few, as it also holds the ids and decoded texts of a batch.
REMEMBERED = 150_000


def rolling_cuts(content: np.ndarray) -> np.ndarray:
    """Marks the bytes before which the rolling hash of the preceding ``WINDOW`` bytes asks for a cut."""
    mix = np.random.default_rng(1).integers(0, 1 << 32, 256, dtype=np.uint32)[content]
    rolled = mix.copy()
    for back in range(1, WINDOW):
        rolled[back:] += mix[:-back] << np.uint32(2 * back)
    cut = np.zeros(len(content), bool)
    cut[1:] = rolled[:-1] >> np.uint32(32 - CHUNK_BITS) == 0
    return cut


def chunk_starts(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the chunks and the repaired joins between them start."""
    edges = safe_places(content)
    edges[offsets[:-1][np.diff(offsets) > 0]] = True
    places = np.flatnonzero(edges)
    after = np.searchsorted(places, np.flatnonzero(rolling_cuts(content)), "left")
    joins = np.concatenate([places[after - 1], places[after[after < len(places)]]]) if len(places) else places
    return np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], joins]))


def texts_of(ids: np.ndarray, at: np.ndarray, tokens: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.Array:
    """What ``decode(ids, skip_special_tokens=False)`` gives for each list; ``at`` tells where in ``ids`` the lists start.

    Bytes that don't form whole characters become U+FFFD.
    """
    pool, first, size = tokens
    ends = np.concatenate([[0], np.cumsum(size[ids])])[at]
    content = gather(pool, first[ids], size[ids])
    texts = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(content))
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        texts = pa.array([content[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])])
    return texts.cast(pa.string())


def encode(docs: DataFrame, tokenizer_path: str, decoded: bool = False) -> DataFrame:
    """doc_id and ids (array of int) of each row, as ``encode(text, add_special_tokens=False)`` gives them.

    With ``decoded``, also text, decoded from the ids in the same task.  A missing or empty text has an empty
    array; repeated rows and missing ids are kept as they are; other columns are ignored.
    """
    tokenizer = read_tokenizer(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(tokenizer, REMEMBERED)
        for batch in batches:
            for part in by_bytes(batch, most=1 << 20):
                content, offsets = bytes_and_offsets(part.column("text"))
                starts = chunk_starts(content, offsets) if bpe.splits else offsets[:-1][np.diff(offsets) > 0]
                chunks = as_strings(content, starts).dictionary_encode()
                ids, at = bpe.encode(*bytes_and_offsets(chunks.dictionary))
                code = chunks.indices.to_numpy(zero_copy_only=False)
                length = np.diff(at)[code]
                ends = np.concatenate([[0], np.cumsum(length)])[np.searchsorted(starts, offsets)]
                ids = gather(ids, at[code], length).view(np.int32)
                columns = [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))]
                yield pa.RecordBatch.from_arrays(columns + [texts_of(ids, ends, bpe.token_bytes)] * decoded, ["doc_id", "ids", "text"][:2 + decoded])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_arrow(docs.select("doc_id", "text"), run, f"doc_id {kind}, ids array<int>" + ", text string" * decoded)


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Adds text to rows of doc_id and ids; missing ids count as none."""
    tokens = encoder(read_tokenizer(tokenizer_path)).token_bytes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = np.nan_to_num(batch.column("ids").value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            for part in by_size(batch, np.cumsum(np.insert(length, 0, 0)), 2 << 20):
                lists = part.column("ids")
                count = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
                texts = texts_of(lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(np.insert(count, 0, 0)), tokens)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, texts], ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return map_arrow(encoded.select("doc_id", "ids"), run, f"doc_id {kind}, ids array<int>, text string")


def document_round_trip(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encodes and decodes the table ``documents``; returns the token count and digests of both results."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode(table(spark, folder, "documents"), path, decoded=True).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
