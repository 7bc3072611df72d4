"""Prepares a corpus for training in five stages, each written as a table before the next one reads it.

Toxic documents go; lines that repeat across documents go from all but the first; one document of each group of
near duplicates stays; documents that leak benchmark items go; and what is left is encoded as tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import chunked_bpe, decontamination, line_dedup, simhash, toxicity
from tillroll.llm.shared import stored, table, unused


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below the threshold, by a model from the table ``labels``; those without a text stay."""
    model = toxicity.train(docs, table(spark, folder, "labels").where(~toxicity.held_out()))
    return toxicity.keep_clean(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that repeat earlier ones in runs of three or more."""
    kept = line_dedup.drop_repeated_lines(docs, count=None)
    return kept.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else kept


def _same(docs: DataFrame, others: DataFrame) -> tuple[DataFrame, Column]:
    """``others`` with names that ``docs`` hasn't, and whether a row of each has the same id and text."""
    names = {c: unused(docs, f"_{c}") for c in ("doc_id", "copy")}
    return others.withColumnsRenamed(names), F.col("doc_id").eqNullSafe(F.col(names["doc_id"])) & (F.xxhash64("text") == F.col(names["copy"]))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.  Of repeated rows one stays.

    Texts without words, and missing ones, are duplicates of each other.
    """
    found = simhash.near_duplicates(docs).groupBy("doc_id", "copy", "chosen").agg(F.count("*").alias("n"))
    others = stored(found.where("NOT chosen OR n > 1"), "near-duplicates")
    once, same = _same(docs, others.where("chosen").select("doc_id", "copy"))
    repeated = docs.join(once, same, "left_semi").dropDuplicates(["doc_id", "text"])
    every, same = _same(docs, others.select("doc_id", "copy"))
    return docs.join(every, same, "left_anti").unionByName(repeated)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no part of the table ``benchmark``; those without a text stay."""
    found = decontamination.leaks(docs, table(spark, folder, "benchmark"))
    hit, same = _same(docs, stored(found.where("n_hit > 0").select("doc_id", "copy").distinct(), "leaks"))
    return docs.join(hit, same, "left_anti")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, ids and the text decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return chunked_bpe.encode(docs, path, decoded=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the table ``documents`` of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
