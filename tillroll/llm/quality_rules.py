"""Quality rules for documents, learned as a decision list from labelled ones.

Each text is described by counts, such as of its words, signs or repeated lines.  Rules that say which texts are bad
are learned one after another (sequential covering).  A rule grows by the threshold that tells bad texts from good
ones best, until it covers no good one; then conditions at its end that don't hold up on texts it hasn't seen are
pruned.  Texts that it covers are set aside before the next rule is learned.  The list becomes one Spark expression of ordered conditions.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.pieces import by_bytes
from tillroll.llm.shared import map_arrow, stored, table
from tillroll.llm.spans import VISIBLE, Words, words_of
from tillroll.llm.toxicity import held_out

SYMBOLS = "#*$%&|<>"
# Words in a row that count as repeated if they occur again.
WINDOW = 8
# Bytes of text at a time.
GROUP = 2 << 20

# What no text may have, whatever the labels say: too few words, or more than this share of repeated ones in per cent.
LEAST_WORDS, MOST_REPEATED = 20, 30

# Labelled documents to learn from at most.
LABELLED = 20_000
# A rule must be right on so many of the unseen texts that it covers, and a list has so many rules at most.
LEAST_PRECISION, MOST_RULES = 0.9, 12
# Thresholds that are tried for each count: this many, at equal shares of the texts.
STEPS = 64

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks", "n_digits", "n_distinct_words"]
# What the rules look at, as SQL over the counts; each is a share or a mean, so that it means the same for short and long texts.
MEASURES = {
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "capitals_per_character": "n_capitals / greatest(word_chars, 1)",
    "digits_per_character": "n_digits / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "distinct_words": "n_distinct_words / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}

_BYTES = np.arange(256)
_SYMBOL = np.isin(_BYTES, [ord(c) for c in SYMBOLS])
_CAPITAL = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_DIGIT = (_BYTES >= 0x30) & (_BYTES <= 0x39)
_MARK = np.isin(_BYTES, [b for b in range(0x21, 0x7F) if not chr(b).isalnum()])


def distinct_per_text(text: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """How many different ids each of ``n`` texts has."""
    return np.bincount(np.unique(text << 32 | ids) >> 32, minlength=n)


def repeated_words(words: Words, ids: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a run of ``WINDOW`` words which it has twice or more."""
    key, whole = words.windows(ids, WINDOW)
    order = whole[np.argsort(key[whole])]
    same = np.flatnonzero(key[order][1:] == key[order][:-1])
    again = np.zeros(len(key), bool)
    again[order[same]] = again[order[same + 1]] = True
    # Windows begun less windows ended tells where a word lies in one.
    open_windows = np.zeros(len(ids) + 1, np.int64)
    open_windows[:len(key)] += again
    open_windows[WINDOW:WINDOW + len(key)] -= again
    return words.per_text(np.cumsum(open_windows[:-1]) > 0)


def lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """How many lines with a word each text has, and how many of them equal an earlier one."""
    content, offsets, n = words.content, words.offsets, len(words.first) - 1
    feeds = content == 0x0A
    start = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], np.flatnonzero(feeds[:-1]) + 1]))
    text = np.searchsorted(offsets, start, "right") - 1
    ends = np.append(start, len(content))[1:]
    some = np.searchsorted(words.start, ends) > np.searchsorted(words.start, start)
    # Without line feeds, equal lines have equal bytes, also at the end of a text.
    kept = np.concatenate([[0], np.cumsum(~feeds)])
    at = np.append(kept[start], kept[-1])
    strings = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(at.astype(np.int64)), pa.py_buffer(content[~feeds]))
    ids = strings.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    count = np.bincount(text[some], minlength=n)
    return count, count - distinct_per_text(text[some], ids[some], n)


def counts_of(texts: pa.Array) -> list[np.ndarray]:
    """The ``COUNTS`` of each text."""
    words = words_of(texts, VISIBLE)
    ids = words.ids()
    n_lines, n_dup_lines = lines(words)
    per_byte = lambda kind: words.bytes_per_text(kind[words.content])
    return [np.diff(words.first), words.bytes_per_text(words.inside & (words.content & 0xC0 != 0x80)), per_byte(_SYMBOL), n_dup_lines,
            repeated_words(words, ids), n_lines, per_byte(_CAPITAL), per_byte(_MARK), per_byte(_DIGIT),
            distinct_per_text(words.text, ids, len(texts))]


def statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the ``COUNTS`` of each row of ``docs``.

    Words are what white space separates.  A missing text has none; repeated rows are kept; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, most=GROUP):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts_of(part.column("text")))], ["doc_id", *COUNTS])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_arrow(docs.select("doc_id", "text"), run, f"doc_id {kind}, " + ", ".join(f"{c} bigint" for c in COUNTS))


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return values[self.measure] > self.threshold if self.above else values[self.measure] <= self.threshold

    def column(self) -> Column:
        value = F.expr(MEASURES[self.measure])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = list[Condition]


def covered(rule: Rule, values: dict[str, np.ndarray], n: int) -> np.ndarray:
    return functools.reduce(operator.and_, (c.holds(values) for c in rule), np.ones(n, bool))


def grow(values: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Adds conditions while each makes a larger share of what the rule covers bad.

    A condition's worth is how many bad texts it keeps, times what it adds to the logarithm of their share.
    """
    rule, inside = [], np.ones(len(bad), bool)
    while (bad & inside).any() and (~bad & inside).any():
        base, best = np.log(bad[inside].mean()), (1e-9, None)
        for name, column in values.items():
            own, label = column[inside], bad[inside]
            order = np.argsort(own, kind="stable")
            own, below = own[order], np.cumsum(label[order])
            # Thresholds lie half-way between neighbouring values, so unseen texts close to either side are told apart.
            cuts = np.flatnonzero(own[1:] > own[:-1])
            cuts = cuts[np.unique(np.linspace(0, len(cuts) - 1, STEPS).astype(int))] if len(cuts) else cuts
            for above, n, hits in ((False, cuts + 1, below[cuts]), (True, len(own) - cuts - 1, below[-1] - below[cuts])):
                worth = hits * (np.log(np.maximum(hits, 1e-9) / n) - base)
                if len(worth) and worth.max() > best[0]:
                    i = int(worth.argmax())
                    best = worth[i], Condition(name, above, float((own[cuts[i]] + own[cuts[i] + 1]) / 2))
        if best[1] is None:
            break
        rule.append(best[1])
        inside &= best[1].holds(values)
    return rule


def prune(rule: Rule, values: dict[str, np.ndarray], bad: np.ndarray) -> tuple[Rule, float]:
    """The beginning of a rule that does best on texts it hasn't seen, and the share of bad ones among those it covers."""
    best: tuple[float, int, float] = (-1.0, 0, 0.0)
    for size in range(1, len(rule) + 1):
        inside = covered(rule[:size], values, len(bad))
        right, wrong = int((bad & inside).sum()), int((~bad & inside).sum())
        worth = (right - wrong) / (right + wrong) if right + wrong else -1.0
        if worth > best[0]:
            best = worth, size, right / (right + wrong)
    return rule[:best[1]], best[2]


def learn(values: dict[str, np.ndarray], bad: np.ndarray) -> list[Rule]:
    """Rules for bad texts, in the order in which they were found.  Two of three texts grow the rules, the third prunes them."""
    rules, seen = [], np.arange(len(bad)) % 3 < 2
    left = np.ones(len(bad), bool)
    while len(rules) < MOST_RULES and (bad & left & seen).any():
        part = lambda mask: ({k: v[mask] for k, v in values.items()}, bad[mask])
        rule, precision = prune(grow(*part(left & seen)), *part(left & ~seen))
        if not rule or precision < LEAST_PRECISION:
            break
        rules.append([*{(c.measure, c.above): c for c in rule}.values()])  # of several thresholds for a measure the last is the strictest
        left &= ~covered(rule, values, len(bad))
    return rules


def train(rows: DataFrame, labels: DataFrame, most: int = LABELLED) -> list[Rule]:
    """Learns from ``rows`` of statistics and at most ``most`` rows of ``labels`` (doc_id, and quality: 1 for good, 0 for bad).

    Which labels, if there are more, a hash of their ids decides.  Rows without an id or a label are left out; of several
    labels for one id the better one holds.  Without any bad document there are no rules.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    known = stored(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most), "labelled")
    found = rows.join(known, "doc_id").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id")
    found = found.select("quality", *[F.expr(e).alias(m) for m, e in MEASURES.items()]).toArrow()
    return learn({m: found[m].to_numpy() for m in MEASURES}, found["quality"].to_numpy() == 0)


def verdict(rules: list[Rule]) -> Column:
    """Whether a text is kept: false where a rule covers it, tried in order, else true."""
    out = F
    for rule in rules:
        out = out.when(functools.reduce(operator.and_, (c.column() for c in rule)), F.lit(False))
    return out.otherwise(True) if rules else F.lit(True)


def judged(rows: DataFrame, rules: list[Rule]) -> DataFrame:
    """Adds base_failed (see ``LEAST_WORDS`` and ``MOST_REPEATED``) and kept (neither failed nor covered by a rule) to statistics."""
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return rows.withColumn("base_failed", failed).withColumn("kept", ~failed & verdict(rules))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judges the table ``documents`` by rules from those ``labels`` that aren't held out."""
    rows = stored(statistics(table(spark, folder, "documents")), "statistics")
    rules = train(rows, table(spark, folder, "labels").where(~held_out()))
    return judged(rows, rules).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
