"""Benchmark decontamination by a prefix-filtered join of word windows.

A benchmark item is leaked where ten of its words stand in a row in a document (all of them, if it has
fewer).  Such a window is contained as a whole or not at all, so one of its words suffices as the
prefix to join on: the one that is rarest in the documents.  Neighbouring windows mostly share it.  Each
place in a document with such a word is laid against the item around that word, as far as a window
reaches, and the run of equal words is measured there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.shared import stored, table

WINDOW_WORDS = 10
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """64-bit hashes of the words: runs of ASCII letters (A-Z in lower case), digits and all other characters
    beyond ASCII.  A missing text has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.transform(F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), ""), lambda w: F.xxhash64(w))


def rarity(texts: DataFrame, items: DataFrame) -> DataFrame:
    """word and n, its occurrences in all ``texts``, for the words of ``items`` that occur."""
    vocabulary = stored(items.select(F.explode("words").alias("word")).distinct(), "vocabulary")
    return texts.select(F.explode("words").alias("word")).join(vocabulary, "word").groupBy("word").agg(F.count("*").alias("n"))


def prefixes(items: DataFrame, counts: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The rarest word of each window of each item: word, item_id, ``before`` (words to its left, nearest first),
    ``after`` (itself and words to its right) and need, the words that must agree in a row.

    Both sides reach as far as a window with this word can.
    """
    items = items.where(F.size("words") > 0).distinct().withColumn("item", F.xxhash64("item_id", "words"))
    ranked = items.select("item", F.posexplode("words").alias("at", "word")).join(counts, "word", "left").groupBy("item").agg(
        F.array_sort(F.collect_list(F.struct("at", F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "at").alias("rank")))).alias("ranks"))
    rarest = F.transform(F.sequence(F.lit(1), F.greatest(F.size("ranks") - (size - 1), F.lit(1))),
                         lambda i: F.array_min(F.transform(F.slice("ranks", i, size), lambda x: x["rank"]))["at"])
    chosen = ranked.select("item", F.explode(F.array_distinct(rarest)).alias("at"))
    return chosen.join(items, "item").select(F.expr("words[at]").alias("word"), "item_id", *around(size),
                                             F.least(F.size("words"), F.lit(size)).alias("need"))


def around(size: int) -> list[Column]:
    """The words around place ``at`` of ``words``: before, and after with the word itself."""
    return [F.expr(f"reverse(slice(words, greatest(at - {size - 2}, 1), least(at, {size - 1})))").alias("before"),
            F.expr(f"slice(words, at + 1, {size})").alias("after")]


def agreeing(a: str, b: str) -> Column:
    """How many words two lists have in common from their start on."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    return F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)) - 1, F.size(same)).cast("int")


def leaks(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """For each row of ``docs`` (doc_id, text) its doc_id, copy (a hash of the text), n_words, n_hit (words inside
    leaked windows) and items (the sorted item_ids, as text, that leak into it).

    Repeated rows have equal results; repeated items count once, and items without an id are counted in
    n_hit only.  A text without words has no hits.
    """
    texts = stored(docs.select("doc_id", F.xxhash64("text").alias("copy"), words(F.col("text")).alias("words")), "words")
    items = items.select("item_id", words(F.col("text")).alias("words"))
    wanted = stored(prefixes(items, rarity(texts, items), size), "prefixes")
    keys = stored(wanted.select("word").distinct(), "prefix-words")
    places = texts.select("doc_id", "copy", "words", F.posexplode("words").alias("at", "word")).join(keys, "word").select(
        "doc_id", "copy", "word", "at", *[c.alias(n) for c, n in zip(around(size), ("left", "right"))])
    measured = places.join(wanted, "word").select(
        "doc_id", "copy", "item_id", "at", "need", agreeing("left", "before").alias("l"), agreeing("right", "after").alias("r"))
    hits = measured.where(F.col("l") + F.col("r") >= F.col("need")).groupBy("doc_id", "copy").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set(F.sequence(F.col("at") - F.col("l"), F.col("at") + F.col("r") - 1))))).alias("n_hit"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    rows = texts.select("doc_id", "copy", F.size("words").alias("n_words")).alias("t")
    return rows.join(hits.alias("h"), F.col("t.doc_id").eqNullSafe(F.col("h.doc_id")) & (F.col("t.copy") == F.col("h.copy")), "left").select(
        "t.doc_id", "t.copy", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Leaks of the table ``benchmark`` into the table ``documents``, with a digest of the items."""
    found = leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", F.col("n_words").cast("bigint"), F.col("n_hit").cast("bigint"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
