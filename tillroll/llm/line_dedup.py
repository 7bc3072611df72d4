"""Removal of lines that repeat in runs of three or more.

Every three consecutive lines of a document form a window.  Of the windows with equal lines, the first
in order of documents and lines stays, and the lines of all later ones go; overlapping windows
merge, so a repeated passage goes as a whole.  Each line that goes has an equal one further ahead,
so no line is lost from the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.shared import table

WINDOW_LINES = 3
# White space that doesn't count at the ends of a line, such as the carriage return of some line ends.
WHITE = " \t\r\v\f"


def windows(docs: DataFrame) -> DataFrame:
    """window (a hash of three lines), place (doc_id, copy, begin) and end for each window of ``docs``.

    Lines are compared without white space around them; blank ones don't count, but lie within a window.
    """
    lines = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("at"), F.trim(line, F.lit(WHITE)).alias("line")))
    lines = F.transform(F.filter(lines, lambda x: x["line"] != ""), lambda x: F.struct(x["at"], F.xxhash64(x["line"]).alias("hash")))
    docs = docs.select("doc_id", F.xxhash64("text").alias("copy"), lines.alias("lines")).where(F.size("lines") >= WINDOW_LINES)
    run = F.transform(F.sequence(F.lit(1), F.size("lines") - (WINDOW_LINES - 1)), lambda i: F.struct(
        F.xxhash64(*[F.element_at("lines", i + k)["hash"] for k in range(WINDOW_LINES)]).alias("window"),
        F.element_at("lines", i)["at"].alias("begin"), F.element_at("lines", i + (WINDOW_LINES - 1))["at"].alias("end")))
    return docs.select("doc_id", "copy", F.explode(run).alias("run")).select(
        "run.window", F.struct("doc_id", "copy", "run.begin").alias("place"), "run.end")


def drop_repeated_lines(docs: DataFrame, count: str | None = "_removed") -> DataFrame:
    """The rows of ``docs`` with the repeated lines cut from ``text``, and their number in column ``count``, unless that is None.

    Other columns pass through, but for one that is already called like ``count``.  A missing text stays missing; a document whose lines all repeat
    keeps an empty text.  Rows with the same id and text count as one document and get the same text.
    """
    found = windows(docs)
    first = found.groupBy("window").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    later = found.join(first, "window").where(~F.col("place").eqNullSafe(F.col("first")))
    covered = F.array_distinct(F.flatten(F.collect_list(F.sequence("place.begin", "end"))))
    gone = later.groupBy(F.col("place.doc_id").alias("gone_id"), F.col("place.copy").alias("gone_copy")).agg(covered.alias("gone"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    rows = rows.join(gone, F.col("row.doc_id").eqNullSafe(F.col("gone_id")) & (F.xxhash64("row.text") == F.col("gone_copy")), "left")
    lines = F.split("row.text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    number = [F.coalesce(F.size("gone"), F.lit(0)).alias(count)] if count else []
    return rows.withColumn("new", text).select(*[F.col("new").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != count], *number)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The table ``documents`` without repeated lines: doc_id, text and n_removed, the lines that went."""
    return drop_repeated_lines(table(spark, folder, "documents")).select("doc_id", "text", F.col("_removed").alias("n_removed"))
