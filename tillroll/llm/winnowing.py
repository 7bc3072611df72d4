"""Document fingerprints by winnowing.

Every four consecutive words have a rolling hash, and every window of four such hashes keeps its smallest,
the rightmost where several are equal.  So any passage of seven words that two texts share leaves at
least one common hash in both fingerprints.  Each kept hash carries its place among the words.

A fingerprint is an array of bigints in text order: 33 bits of hash above 30 bits that count down with the
place, so that the smallest number of a window is the smallest hash, rightmost on ties.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import unused

PLACE_BITS = 30
LAST = (1 << PLACE_BITS) - 1


def _turned(x: Column, by: int) -> Column:
    """The bits of a bigint rotated to the left."""
    return F.shiftleft(x, by).bitwiseOR(F.shiftrightunsigned(x, 64 - by))


def _paired(column: str, step: int, function) -> Column:
    """Joins each element with the one ``step`` places on."""
    return F.zip_with(column, F.slice(column, step + 1, F.greatest(F.size(column), F.lit(1))), function)


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Adds the fingerprint of column ``text``.

    Words are what white space separates, without regard to case.  A text of fewer than four words has one hash, of
    all its words; one without words, or a missing one, has an empty fingerprint.
    """
    t = unused(df, "_winnow")
    steps = [
        F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"\s+"), ""),
        F.transform(t, lambda word: F.xxhash64(word)),
        F.when(F.size(t).between(1, 3), F.array(F.xxhash64(t))).otherwise(F.col(t)),
        # Rolling hashes of two words, then of four; the last three would go beyond the text.
        _paired(t, 1, lambda a, b: _turned(a, 1).bitwiseXOR(F.coalesce(b, F.lit(0)))),
        _paired(t, 2, lambda a, b: _turned(a, 2).bitwiseXOR(F.coalesce(b, F.lit(0)))),
        F.slice(t, 1, F.greatest(F.size(t) - 3, F.lit(1))),
        F.transform(t, lambda x, i: F.shiftleft(F.shiftrightunsigned(x, 31), PLACE_BITS).bitwiseOR(F.lit(LAST) - i)),
        # Minima of two hashes, then of four; a missing one doesn't count.
        _paired(t, 1, lambda a, b: F.least(a, b)),
        _paired(t, 2, lambda a, b: F.least(a, b)),
        F.array_distinct(F.slice(t, 1, F.greatest(F.size(t) - 3, F.lit(1)))),
    ]
    for step in steps:
        df = df.withColumn(t, step)
    return df.withColumnRenamed(t, name)


def hashes(fingerprint: str) -> Column:
    """The distinct hashes of a fingerprint, without their places."""
    return F.array_distinct(F.transform(fingerprint, lambda x: F.shiftright(x, PLACE_BITS)))


def places(fingerprint: str) -> Column:
    """For each kept hash, the number of words before it."""
    return F.transform(fingerprint, lambda x: F.lit(LAST) - x.bitwiseAND(LAST))


def likeness(a: str, b: str) -> Column:
    """The share of common hashes among all hashes of two fingerprints, from 0 to 1; two empty ones are alike."""
    common = F.size(F.array_intersect(hashes(a), hashes(b)))
    total = F.size(hashes(a)) + F.size(hashes(b)) - common
    return F.when(total == 0, F.lit(1.0)).otherwise(common / total)


def digest(fingerprint: str) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lower(F.lpad(F.hex(F.xxhash64(fingerprint)), 16, "0"))
