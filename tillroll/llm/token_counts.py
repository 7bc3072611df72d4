"""Token counts of documents, without keeping the tokens.

Arrow batches, which Spark bounds by bytes, are cut into groups of about equal bytes.  Texts are split
where the tokenizer always splits too (see ``pieces``), each distinct piece of a group is encoded once, and
only the lengths are summed.  No shuffle and no driver work: each row is answered where it is read.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.pieces import by_bytes, bytes_and_offsets, encoder, read_tokenizer
from tillroll.llm.shared import map_arrow, table

CONTEXT_TOKENS = 512


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) for each row of ``docs``.

    A missing text counts as empty and has no tokens; repeated rows and missing ids are kept as they
    are; other columns are ignored.
    """
    tokenizer = read_tokenizer(tokenizer_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch):
                content, offsets = bytes_and_offsets(part.column("text"))
                n = encoder(tokenizer).count(content, offsets)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(offsets), pa.int64()), pa.array(n, pa.int64()), pa.array(n > limit)],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_arrow(docs.select("doc_id", "text"), count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean")


def document_token_counts(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token counts of the table ``documents``."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(table(spark, folder, "documents"), path)
