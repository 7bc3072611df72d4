"""Near-duplicate documents by SimHash fingerprints, found through tables of distances to pivots.

A fingerprint's distance to a pivot is the sum of its distances within segments of the 64 bits.  Two
fingerprints that differ in at most b bits agree in at least b of 2b segments, and there all their
distances to the pivots agree.  So the distances within each choice of b segments are a join key that
loses no link.  Of the pairs that share a key, those whose distance to any pivot differs by more than b
go (triangle inequality), and the rest are verified bit by bit.

Equal fingerprints are one class from the start.  A key that very many classes share isn't joined in
pairs: its classes meet at fingerprints next to them, which costs a fixed number of rows each.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.pieces import bytes_and_offsets, by_bytes
from tillroll.llm.shared import map_arrow, stored, table

SHINGLE_WORDS, MAX_BITS = 3, 3
PIVOTS = [int(x) for x in np.random.default_rng(64).integers(-(1 << 63), 1 << 63, 16)]
# Classes with a common key up to which pairs are cheaper than meeting at neighbours.
BUCKET = 1000


def shingle_hashes(content: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 (seed 42) of each text's word shingles, and the place where each text's hashes start.

    Words are what white space of ASCII separates, with A-Z in lower case; a text with fewer words than
    ``size`` has one shingle of all of them.
    """
    import xxhash

    gap = (content == 0x20) | ((content >= 0x09) & (content <= 0x0D))
    full = np.diff(offsets) > 0
    first, last = ~gap, ~gap
    first[1:] &= gap[:-1]
    last[:-1] &= gap[1:]
    edges = offsets[:-1][full]
    first[edges] = ~gap[edges]
    edges = offsets[1:][full] - 1
    last[edges] = ~gap[edges]
    # The words once more, each followed by one space, so that every shingle is a slice.
    kept, starts = np.flatnonzero(~gap), np.flatnonzero(first)
    spaced = np.full(len(kept) + len(starts), 0x20, np.uint8)
    upper = (content >= 0x41) & (content <= 0x5A)
    spaced[np.arange(len(kept)) + np.cumsum(first)[kept] - 1] = (content | (upper * np.uint8(0x20)))[kept]
    nth = np.arange(len(starts))
    begin, end = np.searchsorted(kept, starts) + nth, np.searchsorted(kept, np.flatnonzero(last)) + nth + 1
    words = np.searchsorted(starts, offsets)
    n = np.diff(words)
    count = np.where(n == 0, 0, np.maximum(n - size + 1, 1))
    at = np.concatenate([[0], np.cumsum(count)])
    head = np.repeat(words[:-1] - at[:-1], count) + np.arange(at[-1])
    tail = np.minimum(head + size, np.repeat(words[1:], count)) - 1
    data, digest = memoryview(spaced.tobytes()), xxhash.xxh64_intdigest
    return np.fromiter((digest(data[a:b], 42) for a, b in zip(begin[head].tolist(), end[tail].tolist())), np.uint64, len(head)), at


def majority_bits(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each text the number whose bits are set in over half of its hashes; zero without hashes."""
    out = np.zeros(len(at) - 1, np.uint64)
    n = np.diff(at)
    for i in np.flatnonzero(n):
        ones = np.zeros(64, np.int64)
        for j in range(at[i], at[i + 1], 1 << 16):
            part = hashes[j:min(j + (1 << 16), at[i + 1])]
            ones += np.unpackbits(part.astype(">u8").view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
        out[i] = np.packbits(2 * ones > n[i]).view(">u8")[0]
    return out


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, copy (a hash of the text) and fingerprint (a bigint) of each row; without words it is zero."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, most=1 << 20):
                prints = majority_bits(*shingle_hashes(*bytes_and_offsets(part.column("text")), shingle_words))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("copy"), pa.array(prints.view(np.int64))],
                                                      ["doc_id", "copy", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_arrow(docs.select("doc_id", F.xxhash64("text").alias("copy"), "text"), run, f"doc_id {kind}, copy bigint, fingerprint bigint")


def _distance(a: Column, b: Column | int, mask: int = -1) -> Column:
    return F.bit_count(a.bitwiseXOR(b).bitwiseAND(F.lit(mask)))


def _packed(numbers: list[Column], bits: int) -> Column:
    """Small numbers side by side in one bigint."""
    out = numbers[0].cast("bigint")
    for i, x in enumerate(numbers[1:], 1):
        out = out.bitwiseOR(F.shiftleft(x.cast("bigint"), bits * i))
    return out


def pivot_table(classes: DataFrame, max_bits: int) -> DataFrame:
    """A row for each class and choice of segments: key, fingerprint and ``far``, its distances to 8 pivots."""
    edges = [64 * i // (2 * max_bits) for i in range(2 * max_bits + 1)]
    masks = [((1 << b) - (1 << a) + (1 << 63)) % (1 << 64) - (1 << 63) for a, b in zip(edges, edges[1:])]
    own = F.col("fingerprint")
    near = [_packed([_distance(own, p, m) for p in PIVOTS[:12]], 5) for m in masks]
    far = _packed([_distance(own, p) for p in PIVOTS[:8]], 7)
    parts = classes.select("fingerprint", far.alias("far"), *[x.alias(f"near{i}") for i, x in enumerate(near)])
    keys = [F.xxhash64(F.lit(n), *[f"near{i}" for i in chosen]) for n, chosen in enumerate(itertools.combinations(range(2 * max_bits), max_bits))]
    return parts.select(F.explode(F.array(*keys)).alias("key"), "fingerprint", "far")


def _flipped(df: DataFrame, times: int) -> DataFrame:
    """Every fingerprint at most ``times`` bits from one of ``df``, as ``spot``."""
    df = df.withColumn("spot", F.col("fingerprint"))
    for _ in range(times):
        df = df.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(64)))).withColumn(
            "spot", F.expr("CASE WHEN bit = 64 THEN spot ELSE spot ^ shiftleft(1L, bit) END")).drop("bit")
    return df


def links(classes: DataFrame, max_bits: int = MAX_BITS, bucket: int = BUCKET) -> DataFrame:
    """Links (a, b) between distinct fingerprints, which connect all that differ in ``max_bits`` at most."""
    rows = stored(pivot_table(classes, max_bits), "pivots")
    shared = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    rows = rows.join(shared, "key")
    one, two = (rows.where(F.col("n") <= bucket).select("key", *[F.col(c).alias(f"{c}_{x}") for c in ("fingerprint", "far")]) for x in "ab")
    apart = F.greatest(*[F.abs(F.shiftright("far_a", 7 * i).bitwiseAND(127) - F.shiftright("far_b", 7 * i).bitwiseAND(127)) for i in range(8)])
    pairs = one.join(two, "key").where(F.col("fingerprint_a") < F.col("fingerprint_b")).where(apart <= max_bits).where(
        _distance(F.col("fingerprint_a"), F.col("fingerprint_b")) <= max_bits).select(F.col("fingerprint_a").alias("a"), F.col("fingerprint_b").alias("b"))
    # x and y differ in b bits at most if and only if a spot is within b/2 of x and the rest of y.
    crowded = rows.where(F.col("n") > bucket).select("fingerprint").distinct()
    hosts = _flipped(crowded, max_bits // 2).groupBy("spot").agg(F.min("fingerprint").alias("a"))
    met = _flipped(crowded, max_bits - max_bits // 2).join(hosts, "spot").select("a", F.col("fingerprint").alias("b"))
    return pairs.unionByName(met)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, copy (a hash of the text), fingerprint (a bigint), component_id and chosen for each row.

    component_id is the smallest doc_id that links lead to; it is missing if no row of the component has an id.
    ``chosen`` marks the row that stands for its component: the one with that id, and of several texts under it the
    one with the smallest hash.  Repeated rows are marked alike.  Other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    row = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "copy")
    classes = stored(prints.groupBy("fingerprint").agg(F.min(row).alias("first")), "classes")
    roots = stored(components(links(classes, max_bits)), "roots")
    joined = classes.join(roots, F.col("fingerprint") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fingerprint"))
    heads = joined.groupBy("root").agg(F.min("first").alias("head"))
    return prints.join(joined.join(heads, "root").select("fingerprint", "head"), "fingerprint").select(
        "doc_id", "copy", "fingerprint", F.col("head.doc_id").alias("component_id"), row.eqNullSafe(F.col("head")).alias("chosen"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the table ``documents``, with fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
