"""What several corpus operators share: tables in the shared folder, and reading a corpus."""

from __future__ import annotations

import ctypes
import functools
import gc
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.session import checkpoint_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the session's shared folder and read it back.

    This cuts the lineage with files that survive a lost executor, and gives the planner the true
    size, so that it broadcasts the table only if it is below the session's threshold.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def unused(df: DataFrame, name: str) -> str:
    """``name``, or with underscores after it, such that no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_or_empty(column: str = "text") -> Column:
    """The text, where a missing one counts as empty."""
    return F.coalesce(F.col(column), F.lit(""))


@functools.lru_cache(maxsize=1)
def _send_package(application: str) -> None:
    package = Path(__file__).resolve().parents[1]
    target = Path(tempfile.mkdtemp(), f"{package.name}.zip")
    with zipfile.ZipFile(target, "w") as z:
        for f in sorted(package.rglob("*.py")):
            z.write(f, f.relative_to(package.parent))
    SparkSession.active().sparkContext.addPyFile(str(target))


def map_arrow(df: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """``df.mapInArrow``, after Spark has sent this package to the executors, which may not have it installed.

    Spark keeps workers for later tasks, so each task gives back the memory that Python, Arrow and the C library would
    hold for themselves.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        gc.collect()
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    _send_package(df.sparkSession.sparkContext.applicationId)
    return df.mapInArrow(run, schema)
