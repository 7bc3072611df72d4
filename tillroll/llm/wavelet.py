"""Token files that stay searchable: one wavelet matrix for each shard of a tokenised corpus.

A wavelet matrix keeps a sequence of ids as one plane of bits for each binary digit.  Plane k holds
digit k of all ids, in an order that a stable partition by the digits before it gives.  With counts of
ones for every block of bits, a reader gets any token, counts an id before a place, or finds its
occurrences without unpacking the rest.  The files are Parquet; each row is a shard of whole documents.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.pieces import by_bytes, bytes_and_offsets, encoder, read_tokenizer
from tillroll.llm.shared import map_arrow, table
from tillroll.session import checkpoint_root

END_ID = 0
SHARD_TOKENS = 4 << 20
# Bits between two stored counts of ones.
BLOCK = 512


@dataclass
class WaveletMatrix:
    """``planes``: packed bits, highest digit first; ``zeros``: zeros of each plane; ``ranks``: ones of each
    plane before each block."""

    n: int
    planes: np.ndarray
    zeros: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, digits: int) -> WaveletMatrix:
        n, planes, zeros, ranks = len(ids), [], [], []
        ids = ids.astype(np.uint16 if digits <= 16 else np.uint32)
        for digit in range(digits - 1, -1, -1):
            one = (ids >> digit & 1).astype(bool)
            planes.append(np.packbits(one, bitorder="little"))
            padded = np.zeros(-(-n // BLOCK) * BLOCK // 8, np.uint8)
            padded[:len(planes[-1])] = planes[-1]
            ones = np.bitwise_count(padded.view(np.uint64)).reshape(-1, BLOCK // 64).sum(axis=1, dtype=np.uint32)
            ranks.append(np.cumsum(ones, dtype=np.uint32) - ones)
            ids = np.concatenate([ids[~one], ids[one]])
            zeros.append(n - int(ones.sum()))
        return cls(n, np.array(planes).reshape(digits, -1), np.array(zeros), np.array(ranks).reshape(digits, -1))

    def tokens(self) -> np.ndarray:
        """The whole sequence."""
        ids = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for digit, (plane, zeros) in enumerate(zip(self.planes[::-1], self.zeros[::-1])):
            one = np.unpackbits(plane, count=self.n, bitorder="little").astype(bool)
            back = np.empty_like(ids)
            back[~one], back[one] = ids[:zeros], ids[zeros:] | ids.dtype.type(1 << digit)
            ids = back
        return ids

    def _ones(self, level: int, place: int) -> int:
        """Ones of a plane before ``place``."""
        if place >= self.n:
            return self.n - int(self.zeros[level])
        block = place // BLOCK
        bits = np.unpackbits(self.planes[level][block * BLOCK // 8:place // 8 + 1], bitorder="little")
        return int(self.ranks[level][block]) + int(bits[:place - block * BLOCK].sum())

    def access(self, place: int) -> int:
        """The id at a place."""
        value = 0
        for level in range(len(self.planes)):
            one = int(self.planes[level][place // 8] >> (place % 8) & 1)
            ones = self._ones(level, place)
            place = int(self.zeros[level]) + ones if one else place - ones
            value = value << 1 | one
        return value

    def count(self, token: int, before: int | None = None) -> int:
        """Occurrences of an id before a place, or in all."""
        begin, end = self._range(token, self.n if before is None else before)
        return end - begin

    def _range(self, token: int, before: int) -> tuple[int, int]:
        begin, end = 0, before
        for level in range(len(self.planes)):
            a, b = self._ones(level, begin), self._ones(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                begin, end = int(self.zeros[level]) + a, int(self.zeros[level]) + b
            else:
                begin, end = begin - a, end - b
        return begin, end

    def _select(self, level: int, one: int, k: int) -> int:
        """The place of the k-th (from 0) one or zero of a plane."""
        before = self.ranks[level].astype(np.int64)
        if not one:
            before = np.arange(len(before)) * BLOCK - before
        block = int(np.searchsorted(before, k, "right")) - 1
        bits = np.unpackbits(self.planes[level][block * BLOCK // 8:(block + 1) * BLOCK // 8], bitorder="little")
        return block * BLOCK + int(np.flatnonzero(bits == one)[k - before[block]])

    def find(self, token: int, k: int) -> int | None:
        """The place of the k-th (from 0) occurrence of an id; none if it occurs less often."""
        begin, end = self._range(token, self.n)
        if k < 0 or k >= end - begin:
            return None
        place = begin + k
        for level in range(len(self.planes) - 1, -1, -1):
            one = token >> (len(self.planes) - 1 - level) & 1
            place = self._select(level, one, place - int(self.zeros[level]) * one)
        return place

    @classmethod
    def of_row(cls, row: dict) -> WaveletMatrix:
        """From a row of the token files."""
        digits = len(row["zeros"])
        return cls(row["n"], np.frombuffer(row["planes"], np.uint8).reshape(digits, -1), np.array(row["zeros"]),
                   np.frombuffer(row["ranks"], "<u4").reshape(digits, -1))


SHARDS = "part int, shard int, n bigint, doc_ids array<{}>, ends array<bigint>, zeros array<bigint>, planes binary, ranks binary"


def write_tokens(docs: DataFrame, tokenizer_path: str, path: str) -> None:
    """Writes the ids of all texts, each followed by ``END_ID``, as shards in ascending doc_id order.

    The corpus is dealt by ranges of doc_id, so the order holds across files.  Rows without an id come
    first, rows with the same id in the order of their texts; a missing text has the end id alone.
    """
    tokenizer = read_tokenizer(tokenizer_path)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        bpe, number = encoder(tokenizer), 0
        digits = int(bpe.tokenizer.get_vocab_size(with_added_tokens=True) - 1).bit_length()
        for batch in batches:
            for part in by_bytes(batch):
                ids, at = bpe.encode(*bytes_and_offsets(part.column("text")))
                ends = at[1:] + np.arange(1, len(at))
                all_ids = np.full(int(ends[-1]), END_ID, np.uint32)
                own = np.ones(len(all_ids), bool)
                own[ends - 1] = False
                all_ids[own] = ids
                first = 0
                while first < len(ends):
                    begin = int(ends[first - 1]) if first else 0
                    last = max(first + 1, int(np.searchsorted(ends, begin + SHARD_TOKENS, "right")))
                    matrix = WaveletMatrix.build(all_ids[begin:ends[last - 1]], digits)
                    row = [[TaskContext.get().partitionId()], [number], [matrix.n], None, [ends[first:last] - begin], [matrix.zeros],
                           [matrix.planes.tobytes()], [matrix.ranks.astype("<u4").tobytes()]]
                    row[3] = pa.ListArray.from_arrays(pa.array([0, last - first], pa.int32()), part.column("doc_id").slice(first, last - first))
                    kinds = [pa.int32(), pa.int32(), pa.int64(), None, pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([x if k is None else pa.array(x, k) for x, k in zip(row, kinds)],
                                                     ["part", "shard", "n", "doc_ids", "ends", "zeros", "planes", "ranks"])
                    first, number = last, number + 1

    kind = docs.schema["doc_id"].dataType.simpleString()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (map_arrow(ordered, shards, SHARDS.format(kind)).write.option("compression", "zstd").parquet(path))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32, from the token files.

    Only the counts of the files' parts are numbered in one task; documents are summed within a part.
    """
    shards = spark.read.parquet(path)
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("part_start"))
    starts = shards.select("part", "shard", F.coalesce(F.sum("n").over(before.partitionBy("part").orderBy("shard")), F.lit(0)).alias("shard_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                one = batch.slice(i, 1)
                row = {k: one.column(k)[0].as_py() for k in ("part", "shard", "n", "ends", "zeros", "planes", "ranks")}
                ids = WaveletMatrix.of_row(row).tokens().astype("<u4")
                ends = np.array(row["ends"], np.int64)
                begins = np.concatenate([[0], ends[:-1]])
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(begins, ends)]
                same = [pa.array(np.full(len(ends), row[k], np.int32)) for k in ("part", "shard")]
                yield pa.RecordBatch.from_arrays([*same, one.column("doc_ids").flatten(), pa.array(begins), pa.array(ends - begins), pa.array(crc, pa.int64())],
                                                 ["part", "shard", "doc_id", "at", "n_tokens", "ids_crc32"])

    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()
    rows = map_arrow(shards, documents, f"part int, shard int, doc_id {kind}, at bigint, n_tokens bigint, ids_crc32 bigint")
    return rows.join(starts, ["part", "shard"]).join(parts, "part").select(
        "doc_id", (F.col("part_start") + F.col("shard_start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Writes the table ``documents`` as token files in the shared folder and reads them back."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = f"{checkpoint_root(spark).rstrip('/')}/tokens-{uuid.uuid4().hex}"
    write_tokens(table(spark, folder, "documents"), tokenizer_path, path)
    return read_documents(spark, path)
